"""Validate sketch-based estimates against exact results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import select
from tillroll.couriers.trips import PERCENTILES, delivery_percentiles
from tillroll.ingredients.changes import popular_customizations
from tillroll.orders.audience import active_customers, customers_by_period


@pytest.fixture(params=["generated", "awkward", "empty"])
def location(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, location):
    exact = select(
        location,
        """SELECT period, count(*) AS pizzas, count(DISTINCT customer_id) AS customers
           FROM (SELECT *, unnest([strftime(order_time, '%Y-%m-%d'), strftime(order_time, '%Y-%m'),
                                   'all']) AS period FROM customer_orders)
           WHERE customer_id IS NOT NULL AND order_time IS NOT NULL GROUP BY period""",
    ).set_index("period")
    estimates = active_customers(spark, location).collect()
    assert sorted(row.period for row in estimates) == sorted(exact.index)
    for row in estimates:
        assert row.pizzas == exact.pizzas[row.period]
        assert row.customers == pytest.approx(
            exact.customers[row.period], rel=0.05, abs=2
        )


def test_stored_sketches_can_be_merged_for_a_subset_of_days(spark, generated, tmp_path):
    active_customers(spark, generated, tmp_path)
    sketches = spark.read.parquet(str(tmp_path / "customer_sketches"))
    mondays = customers_by_period(sketches.filter(F.weekday("order_date") == 0))
    exact = select(
        generated,
        "SELECT count(DISTINCT customer_id) AS n FROM customer_orders WHERE isodow(order_time) = 1",
    )
    assert mondays.filter("grain = 'all'").first().customers == pytest.approx(
        exact.n[0], rel=0.05
    )


def test_percentiles_are_observed_values_within_one_percent_rank_error(spark, location):
    exact = select(
        location,
        """SELECT runner_id, list(minutes ORDER BY minutes) AS minutes FROM parsed_dispatches
           WHERE is_delivered AND runner_id IS NOT NULL AND minutes IS NOT NULL
           GROUP BY runner_id""",
    ).set_index("runner_id")
    estimates = delivery_percentiles(spark, location).collect()
    assert sorted(row.runner_id for row in estimates) == sorted(exact.index)
    for row in estimates:
        minutes = list(exact.minutes[row.runner_id])
        assert row.trips == len(minutes)
        assert row.p50_minutes <= row.p90_minutes <= row.p99_minutes
        for name, quantile in PERCENTILES.items():
            min_rank = max(1, math.floor((quantile - 0.01) * row.trips))
            assert (
                row[name]
                in minutes[min_rank - 1 : math.ceil((quantile + 0.01) * row.trips)]
            )


def test_popular_customizations_include_frequent_and_exclude_rare_variants(
    spark, location
):
    variants = select(
        location,
        """SELECT pizza_id, coalesce(array_to_string(list_sort(exclusion_ids), ','), ''),
                  coalesce(array_to_string(list_sort(extra_ids), ','), ''), count(*)
           FROM parsed_lines WHERE pizza_id IS NOT NULL AND len(exclusion_ids || extra_ids) > 0
           GROUP BY ALL""",
    )
    exact = {tuple(variant): count for *variant, count in variants.values}
    total = sum(exact.values())
    rows = popular_customizations(spark, location).collect()
    approx = {tuple(variant): count for *variant, count in rows}
    assert len(approx) == len(rows)
    assert {
        variant for variant, count in exact.items() if count * 1_000 >= total
    } <= approx.keys()
    for variant, count in approx.items():
        assert exact[variant] * 2_000 >= total
        assert abs(count - exact[variant]) * 2_000 <= total
