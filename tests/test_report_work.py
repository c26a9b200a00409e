"""Verify that reports avoid redundant computation across outputs and orders."""

import re

import pytest

from tests.support import count_shuffled_rows, write_tables
from tillroll.ingredients import labels
from tillroll.plans import reports

NOON = "2021-01-01 12:00:00"


def write_pizza_tables(directory, lines, first_id=1):
    id_a, id_b = first_id, first_id + 1
    tables = {
        "customer_orders": lines,
        "pizza_names": [(id_a, "Plain"), (id_b, None)],
        "pizza_recipes": [(id_a, f"{id_a}, {id_b}"), (id_b, f"{id_b}")],
        "pizza_toppings": [(id_a, "Cheese"), (id_b, "basil")],
    }
    return write_tables(directory, tables)


def test_pooled_labels_shuffle_each_line_at_most_twice(spark, tmp_path):
    lines = [(n // 2, 1, n % 2 + 1, "1", f"{n % 3}", NOON) for n in range(1_000)]
    result = labels.pooled_pizza_labels(spark, write_pizza_tables(tmp_path, lines))
    assert count_shuffled_rows(spark, result.collect) <= 2 * len(lines)


def test_identical_orders_are_aggregated_before_formatting(spark, awkward, capsys):
    labels.pooled_ingredient_lists(spark, awkward).explain()
    _, upstream_plan = re.split(
        r"Exchange hashpartitioning\(pizza_ids", capsys.readouterr().out
    )
    assert "lambdafunction" not in upstream_plan


def test_order_descriptions_are_shuffled_only_for_sorting(spark, awkward, capsys):
    labels.pooled_ingredient_lists(spark, awkward).explain()
    exchanges = re.findall(
        r"Exchange (\w+).*order_description", capsys.readouterr().out
    )
    assert exchanges == ["rangepartitioning"]


def test_ingredient_list_handles_large_order(spark, tmp_path):
    pizzas = 40_000
    source = write_pizza_tables(tmp_path, [(1, 1, 1, None, None, NOON)] * pizzas)
    (row,) = labels.pooled_ingredient_lists(spark, source).collect()
    assert row.order_description == "Plain: " + ", ".join(
        ["basil"] * pizzas + ["Cheese"] * pizzas
    )
