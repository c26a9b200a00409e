"""Test that customer profile task sizes stay bounded as order volume grows."""

from tests.support import (
    assert_matches_definition,
    count_shuffled_rows,
    settings,
    write_tables,
)
from tillroll import open_tables
from tillroll.operators import skew
from tillroll.orders.outcomes import delivery_customer_profile

NOON = "2021-01-01 12:00:00"


def shop(source_dir, lines, orders):
    dispatches = [
        (order_id, 1, NOON, f"{order_id % 7}km", "9", None)
        for order_id in range(orders)
    ]
    return write_tables(
        source_dir, {"customer_orders": lines, "runner_orders": dispatches}
    )


def test_does_not_shuffle_per_order_subtotals(spark, tmp_path):
    lines = [
        (n // 2, n % 3, n % 2, "1" * (n % 5 == 0), None, NOON) for n in range(2_000)
    ]
    source = shop(tmp_path, lines, orders=1_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        profile_df = delivery_customer_profile(spark, source)
        assert count_shuffled_rows(spark, profile_df.collect) < len(lines) + 1_000 + 100
    assert_matches_definition(profile_df, delivery_customer_profile, source)


def test_skewed_order_is_aggregated_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1_000)
    lines = [
        (0, n % 2 or None, n % 3 or None, None, "4" * (n % 2), NOON)
        for n in range(5_000)
    ]
    source = shop(tmp_path, [*lines, (1, 1, 2, None, None, NOON)], orders=2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        profile_df = delivery_customer_profile(spark, source)
        assert count_shuffled_rows(spark, profile_df.collect) < 100
    assert_matches_definition(profile_df, delivery_customer_profile, source)


def test_task_count_scales_with_input_size(spark, awkward, monkeypatch):
    lines_df = open_tables(spark, awkward)["customer_orders"]
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        assert skew.task_count(lines_df) == spark.sparkContext.defaultParallelism
        monkeypatch.setattr(skew, "TASK_INPUT_BYTES", 1)
        assert (
            skew.repartition_with_counts(lines_df, "order_id").rdd.getNumPartitions()
            == 500
        )
