"""Tests for physical plans: join strategies, scan pushdown, shuffles and skew probes."""

import re

import pytest

from tests.support import job_name, settings
from tillroll.couriers import trips
from tillroll.ingest.warehouse import load_warehouse
from tillroll.ingredients import labels
from tillroll.loyalty import points
from tillroll.operators import skew
from tillroll.orders import outcomes
from tillroll.plans.jobs import ANALYSIS_JOBS
from tillroll.plans.reports import run_all_reports
from tillroll.pricing import profit

BROADCAST_LOOKUPS_ONLY = {"spark.sql.autoBroadcastJoinThreshold": "6000"}
SALES = ("restaurant_sales", "members")
ORDERS = ("customer_orders", "runner_orders")


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def get_plan(job) -> str:
        job(spark, awkward).explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("job", ANALYSIS_JOBS, ids=job_name)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(spark, plan_of, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search("Python|Pandas|Cartesian|Broadcast", plan_of(job))


def test_scans_prune_unused_columns(plan_of):
    assert set(
        re.findall("ReadSchema: struct<(.*)>", plan_of(trips.distance_per_pizza))
    ) == {
        "order_id:bigint,customer_id:bigint",
        "order_id:bigint,pickup_time:string,distance:string,cancellation:string",
    }


def test_filters_are_pushed_down(plan_of):
    assert "LessThanOrEqual(order_date,2021-01-31)" in plan_of(points.promotion_points)
    assert "IsNotNull(pickup_time)" in plan_of(outcomes.delivered_by_pizza)


def test_ingredient_lists_do_not_shuffle(plan_of):
    assert count_shuffles(plan_of(labels.ingredient_lists)) == 0


def test_reports_probe_skew_once_per_table_and_key(spark, generated, monkeypatch):
    probe, probed = skew._probe, []
    monkeypatch.setattr(
        skew, "_probe", lambda df, keys: probed.extend(keys) or probe(df, keys)
    )
    with settings(spark, BROADCAST_LOOKUPS_ONLY):
        run_all_reports(spark, generated)
    assert probed == ["customer_id"]


def test_profit_shuffles_each_order_table_once(spark, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        plan = plan_of(profit.delivered_profit)
    assert (
        "SortMergeJoin" in plan
        and len(re.findall(r"hashpartitioning\(order_id", plan)) == 2
    )
