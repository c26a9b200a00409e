"""Test null, tie and boundary cases on synthetic tables against hand-calculated results."""

import math
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows, write_tables
from tillroll.couriers import trips
from tillroll.incremental.history import dispatch_history
from tillroll.ingest.cleaning import order_facts
from tillroll.ingredients import changes
from tillroll.orders import volume
from tillroll.streaming.corrections import stream_dispatch_state
from tillroll.streaming.kitchen import stream_topping_usage

TABLES = {
    "menu": [(1, "sushi", "10"), (2, "udon", "5"), (3, "tea", None)],
    "members": [
        ("A", "2021-01-10"),
        ("B", None),
        ("N", "2021-01-20"),
        ("L", "2021-04-01"),
    ],
    "restaurant_sales": [
        # 31 and 30 days before the membership join date, and 6, 7 and 30 days after.
        ("A", "2020-12-10", 2),
        ("A", "2020-12-11", 2),
        ("A", "2021-01-16", 2),
        ("A", "2021-01-17", 2),
        ("A", "2021-02-09", 3),
        ("B", "2021-01-05", 1),
        ("B", "2021-01-05", 2),
        ("B", "2021-01-05", 2),
        ("a", None, 1),
        (None, "2021-01-05", 1),
        ("Z", "2021-03-01", 99),
    ],
    "pizza_names": [(1, "MEATLOVERS"), (2, "Vegetarian")],
    "pizza_recipes": [(1, "1,1"), (2, "2")],
    "pizza_toppings": [(1, "Bacon"), (2, "Olives")],
    "runners": [(1, "2020-12-31"), (5, None)],
    "customer_orders": [
        (1, 7, 1, "1", "2, 02,9", "2021-01-31 12:59:30"),
        (1, 7, 2, None, " null ", "2021-01-31 13:00:00"),
        (2, None, 2, "1", "", "2021-02-02 10:00:00"),
        (3, 7, None, "", "1,2", None),
        (4, 8, 1, "", "", "2021-02-02 10:00:00"),
        (5, 8, 9, "", "", "2021-02-02 10:00:00"),
        (8, 8, 9, "", "", None),
    ],
    "runner_orders": [
        (1, 1, "2021-01-31 13:10:00", "10km", "30 mins", ""),
        (2, 1, "2021-02-02 09:58:30", "5.005 km", "10", None),
        (3, 2, "null", "n/a", "forgot", "NULL"),
        (4, 1, "2021-02-02 10:05:00", "0.04", "5", " Late "),
        (5, 2, "2021-02-02 10:08:30", "6KM", "20", ""),
        (6, None, None, None, None, "LATE"),
        (7, 2, None, None, None, "burnt"),
        (9, None, "2021-02-02 10:20:00", "1", "5", None),
        (10, None, None, None, None, "absent"),
    ],
    "runner_order_updates": [
        (2, 1, "2021-02-03 09:00:00", False, 2, "null", None, None, None),
        (2, 1, "2021-02-03 09:00:00", False, 2, "null", None, None, None),
        (1, 1, "2021-02-03 09:00:00", True, None, None, None, None, None),
        (3, 1, "2021-02-01 09:00:00", False, 5, None, None, None, None),
        (4, 20, "2021-02-01 09:00:00", True, None, None, None, None, None),
    ],
}


def assert_rows(actual_df, expected: str) -> None:
    def format_value(value) -> str:
        if isinstance(value, Decimal | float):
            return f"{float(value):g}"
        return "-" if value is None else str(value)

    expected_rows = [" ".join(line.split()) for line in expected.strip().splitlines()]
    assert sorted(
        " ".join(map(format_value, row)) for row in actual_df.collect()
    ) == sorted(expected_rows)


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path, TABLES)


def test_order_spanning_two_hours_counts_in_each_but_once_per_weekday(spark, source):
    demand_df = volume.weekday_hour_demand(spark, source)
    expected = """
        Sunday  12 1 1
        Sunday  13 1 1
        Sunday   - 2 1
        Tuesday 10 3 3
        Tuesday  - 3 3"""
    assert_rows(demand_df.filter("pizzas > 0"), expected)
    assert demand_df.filter("pizzas = 0 AND order_count = 0").count() == 170


def test_history_handles_late_tied_and_duplicate_updates(spark, source):
    history_df = dispatch_history(spark, source).filter("order_id = 1")
    expected = """
        1 - -                   2021-02-01 09:00:00 False 1
        2 3 2021-02-01 09:00:00 2021-02-03 09:00:00 False 5
        3 1 2021-02-03 09:00:00 2021-02-03 09:00:00 True  -
        4 2 2021-02-03 09:00:00 -                   False 2"""
    assert_rows(history_df.select(history_df.columns[1:7]), expected)


def test_percentiles_are_exact_beyond_double_precision(spark, tmp_path):
    minutes = 2**53 + 1
    source = write_tables(
        tmp_path, {"runner_orders": [(1, 1, "", None, str(minutes), None)]}
    )
    assert collect_sorted_rows(trips.delivery_percentiles(spark, source)) == [
        (1, 1, minutes, minutes, minutes)
    ]
