"""Verify that report outputs share one shuffle of the largest table and match standalone runs."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_sorted_rows,
    count_shuffled_rows,
    settings,
    write_tables,
)
from tests.test_report_work import NOON, write_pizza_tables
from tillroll import open_tables
from tillroll.loyalty import membership
from tillroll.operators import repeats, skew
from tillroll.plans import reports

BROADCAST_LOOKUPS_ONLY = {"spark.sql.autoBroadcastJoinThreshold": "6000"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def assert_matches_standalone(spark, report, source, output):
    report.run(spark, source, output)
    for name, analysis in {
        f"{report.name}_summary": report.summary,
        **report.results,
    }.items():
        published = spark.read.parquet(str(output / name))
        standalone = analysis(spark, source)
        assert published.dtypes == standalone.dtypes and collect_sorted_rows(
            published
        ) == collect_sorted_rows(standalone), name


def test_loyalty_report_shuffles_sales_only_for_reuse_and_sorting(spark, generated):
    sales_count = open_tables(spark, generated)["restaurant_sales"].count()
    with settings(spark, BROADCAST_LOOKUPS_ONLY):
        assert (
            count_shuffled_rows(spark, lambda: reports.loyalty_report(spark, generated))
            < 3 * sales_count
        )


def test_loyalty_report_handles_nulls_and_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    counts = {
        "A": repeats.SMALL_COUNT + 1,
        "B": 2,
        "C": 1,
        "D": 3,
        None: repeats.SMALL_COUNT,
    }
    sales = [
        (customer, day, product)
        for customer, count in counts.items()
        for day in (None, "2021-01-01", "2021-01-05", "2021-02-09")
        for product in [None, 2, 3, 99] + [1] * count
    ]
    tables = {
        "restaurant_sales": sales,
        "menu": [
            (1, "sushi", "10.00"),
            (2, None, "1.50"),
            (3, "tea", None),
            (3, "pie", "2.00"),
        ],
        "members": [
            ("A", "2021-01-05"),
            ("B", "2021-01-02"),
            ("B", "2021-01-06"),
            ("C", None),
        ],
    }
    source = write_tables(tmp_path / "source", tables)
    with settings(spark, NO_BROADCAST):
        assert_matches_standalone(spark, reports.LOYALTY, source, tmp_path / "output")


def test_ingredient_report_shuffles_lines_only_for_reuse_and_sorting(spark, tmp_path):
    lines = [(n // 2, 1, n % 2 + 1, "1", f"{n % 3}", NOON) for n in range(2_000)]
    source = write_pizza_tables(tmp_path, lines)
    assert count_shuffled_rows(
        spark, lambda: reports.ingredient_report(spark, source)
    ) < 3 * len(lines)


def test_ingredient_report_handles_nulls_and_duplicates(spark, tmp_path):
    pizzas = [
        (1, None, "null"),
        (1, "", "2, 02"),
        (2, "1", "3,x"),
        (None, "2", "1"),
        (9, "3", "7"),
    ]
    lines = [
        (order_id, None, *pizza, None)
        for offset, order_id in enumerate([1, None, 2, 3, 4])
        for count, pizza in enumerate(pizzas[offset:], start=1)
        for _ in range(count)
    ]
    pickups = [(1, NOON), (2, "pending"), (2, NOON), (3, None)]
    tables = {
        "customer_orders": lines,
        "runner_orders": [
            (order_id, 1, time, None, None, None) for order_id, time in pickups
        ],
        "pizza_names": [(1, "Plain"), (1, "Simple"), (2, None)],
        "pizza_recipes": [(1, "1, 2, 4, 4"), (2, None)],
        "pizza_toppings": [
            (1, "Cheese"),
            (2, "basil"),
            (2, "Basil"),
            (3, None),
            (4, "Ham"),
        ],
    }
    source = write_tables(tmp_path / "source", tables)
    assert_matches_standalone(spark, reports.INGREDIENTS, source, tmp_path / "output")
    with settings(spark, NO_BROADCAST):
        assert_matches_standalone(
            spark, reports.INGREDIENTS, source, tmp_path / "output"
        )


@pytest.mark.parametrize(
    "report", [reports.LOYALTY, reports.INGREDIENTS], ids=lambda r: r.name
)
def test_report_handles_empty_tables(spark, empty, tmp_path, report):
    assert_matches_standalone(spark, report, empty, tmp_path)


def test_ledger_from_shared_sales_is_sorted(spark, awkward):
    rows = membership.member_ledger(
        spark, open_tables(spark, awkward).storing()
    ).collect()
    keys = [[(value is not None, value) for value in row[:2]] for row in rows]
    assert len(keys) > 1 and keys == sorted(keys)


def test_ledger_sort_distributes_hot_key_across_partitions(spark, tmp_path):
    sales = [("CARD", f"2021-01-{day:02}", 1) for day in range(1, 29)] * 500
    source = write_tables(
        tmp_path, {"restaurant_sales": sales, "menu": [(1, "sushi", "10.00")]}
    )
    ledger = membership.member_ledger(spark, open_tables(spark, source).storing())
    sizes = [
        size for _, size in ledger.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == len(sales) and max(sizes) < len(sales) * 0.6


def test_high_count_row_is_expanded_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_ROWS", 100)
    counts_df = spark.createDataFrame([(1, 20_000), (2, 3)], ["key", repeats.COUNT])
    expanded_df = repeats.expand_counts_locally(counts_df)
    sizes = [
        size
        for _, size in expanded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 20_003 and max(sizes) < 5_000


def test_bucket_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "BUCKET_ROWS", 10)
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert [skew.bucket_count(spark.range(size)) for size in (5_000, 20_000)] == [
            500,
            2_000,
        ]
