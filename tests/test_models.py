"""Validate fitted models against holdout data, closed-form solutions and simulated effects."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import job_name, collect_sorted_rows, select, settings, write_tables
from tillroll import open_tables
from tillroll.models.cancellation import predict_cancellation
from tillroll.models.delivery_time import (
    PRIOR_TRIPS,
    courier_adjusted_minutes,
    predict_delivery_minutes,
)
from tillroll.models.demand import forecast_hourly_demand
from tillroll.models.lapses import predict_lapsing_customers
from tillroll.models.suggestions import recommend_products
from tillroll.models.tastes import customer_segments
from tillroll.models.uplift import membership_causal_uplift
from tillroll.operators import effects
from tillroll.sources.schemas import TABLES

# Cutoff dates midway through the orders and sales in the `awkward` fixture.
ORDERS_CUTOFF = date(2021, 3, 15)
SALES_CUTOFF = date(2020, 12, 30)

PREDICTION_COLUMNS = {
    predict_delivery_minutes: "predicted_minutes",
    predict_cancellation: "cancel_probability",
    forecast_hourly_demand: "predicted_pizzas",
}


def area_under_curve(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_delivery_time_model_beats_mean_baseline(spark, generated):
    trips = select(
        generated,
        """SELECT order_id, minutes, pickup_at < DATE '2021-05-01' AS past FROM parsed_dispatches
           WHERE is_delivered AND pickup_at IS NOT NULL AND km > 0 AND minutes > 0""",
    )
    result = predict_delivery_minutes(spark, generated).toPandas()
    assert sorted(result.order_id) == sorted(trips.order_id[~trips.past])
    mae = (result.actual_minutes - result.predicted_minutes).abs().mean()
    assert (
        mae
        < 0.4 * (result.actual_minutes - trips.minutes[trips.past].mean()).abs().mean()
    )


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, generated):
    orders = select(
        generated,
        """SELECT order_id, is_cancelled FROM parsed_dispatches JOIN order_charges USING (order_id)
           WHERE ordered_at >= DATE '2021-05-01'""",
    )
    result = predict_cancellation(spark, generated).toPandas()
    assert dict(zip(result.order_id, result.cancelled)) == dict(orders.values)
    assert area_under_curve(result.cancelled, result.cancel_probability) > 0.7
    assert result.cancel_probability.mean() == pytest.approx(
        result.cancelled.mean(), rel=0.2
    )


def test_demand_forecast_beats_hourly_mean_baseline(spark, generated):
    times = select(
        generated, "SELECT order_time FROM customer_orders"
    ).order_time.dropna()
    hours = pd.date_range(times.min().floor("D"), "2021-06-30 23:00", freq="h")
    demand = times.dt.floor("h").value_counts().reindex(hours, fill_value=0)
    train = demand[:"2021-05-31"]
    holdout = demand["2021-06-01":]
    baseline = train.groupby(train.index.hour).mean()[holdout.index.hour]
    result = forecast_hourly_demand(spark, generated).orderBy("hour_start").toPandas()
    assert list(zip(result.hour_start, result.actual_pizzas)) == list(holdout.items())
    error = np.linalg.norm(holdout.values - result.predicted_pizzas)
    assert error < 0.95 * np.linalg.norm(holdout.values - baseline.values)


@pytest.mark.parametrize("job", PREDICTION_COLUMNS, ids=job_name)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(spark, awkward, job):
    tables = open_tables(spark, awkward)
    frames = {name: tables[name] for name in TABLES}

    def get_predictions():
        rows = job(spark, frames, ORDERS_CUTOFF).collect()
        return {row[0]: row[PREDICTION_COLUMNS[job]] for row in rows}

    before = get_predictions()
    if job is forecast_hourly_demand:
        lines = frames["customer_orders"]
        frames["customer_orders"] = lines.where(
            F.col("order_time").cast("date") < ORDERS_CUTOFF
        )
    else:
        label_col = "duration" if job is predict_delivery_minutes else "cancellation"
        perturbed = F.when(F.col("order_id").isin(list(before)), "777").otherwise(
            F.col(label_col)
        )
        frames["runner_orders"] = frames["runner_orders"].withColumn(
            label_col, perturbed
        )
    assert before and all(0 <= value < float("inf") for value in before.values())
    assert get_predictions() == pytest.approx(before, rel=1e-9)


@pytest.mark.parametrize(
    "cutoff", [date(2021, 1, 1), date(2021, 1, 5)], ids=["none", "one order"]
)
@pytest.mark.parametrize("job", PREDICTION_COLUMNS, ids=job_name)
def test_predictions_are_finite_with_minimal_history(
    spark, worked_example, job, cutoff
):
    predictions = job(spark, worked_example, cutoff).toPandas()[PREDICTION_COLUMNS[job]]
    assert len(predictions) and predictions.between(0, 1_000).all()


@pytest.mark.parametrize(
    "job",
    [
        predict_delivery_minutes,
        predict_cancellation,
        courier_adjusted_minutes,
        customer_segments,
        predict_lapsing_customers,
        recommend_products,
        membership_causal_uplift,
    ],
    ids=job_name,
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_adjusted_minutes_match_closed_form_ridge_solution(spark, generated_small):
    trips = select(
        generated_small,
        """SELECT runner_id, min(customer_id) AS customer, minutes FROM delivered_lines
           WHERE runner_id IS NOT NULL AND customer_id IS NOT NULL AND minutes > 0
           GROUP BY order_id, runner_id, minutes""",
    )
    courier_dummies = pd.get_dummies(trips.runner_id, dtype=float)
    design = np.hstack([courier_dummies, pd.get_dummies(trips.customer, dtype=float)])
    ridge_matrix = design.T @ design + PRIOR_TRIPS * np.eye(design.shape[1])
    mean = trips.minutes.mean()
    coefs = (
        np.linalg.pinv(ridge_matrix, hermitian=True)
        @ design.T
        @ (trips.minutes - mean).values
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = courier_adjusted_minutes(spark, generated_small).collect()
    assert {row.runner_id: row.trips for row in rows} == dict(courier_dummies.sum())
    assert {row.runner_id: row.adjusted_minutes for row in rows} == pytest.approx(
        dict(zip(courier_dummies.columns, mean + coefs)), rel=2e-7
    )


@pytest.mark.parametrize(
    "cells_per_block", [1_000_000, 300], ids=["one block", "three blocks"]
)
def test_adjusted_means_converge_on_chained_groups(spark, monkeypatch, cells_per_block):
    """Customer i is served by couriers i and i + 1, with 2.4 million trips in total."""
    monkeypatch.setattr(effects, "CELLS_PER_BLOCK", cells_per_block)
    rng = random.Random(8)
    pairs = [
        (customer + offset, customer, rng.randint(10, 49), rng.randint(1_500, 4_500))
        for customer in range(399)
        for offset in (0, 1)
    ]
    couriers, customers, minutes, trips = np.array(pairs).T
    design = np.hstack([np.eye(400)[couriers], np.eye(399)[customers]])
    mean = np.average(minutes, weights=trips)
    ridge_matrix = design.T * trips @ design + PRIOR_TRIPS * np.eye(799)
    coefs = (
        np.linalg.pinv(ridge_matrix, hermitian=True)
        @ (design.T * trips)
        @ (minutes - mean)
    )
    df = spark.createDataFrame(
        pairs, "courier long, customer long, minutes long, trips int"
    )
    df = df.withColumn("trip", F.explode(F.sequence(F.lit(1), "trips")))
    result = effects.adjusted_means(df, "courier", "customer", "minutes", PRIOR_TRIPS)
    assert [row[2] for row in collect_sorted_rows(result)] == pytest.approx(
        mean + coefs[:400], rel=2e-7
    )


def test_adjusted_means_are_unchanged_when_group_exceeds_block_size(spark, monkeypatch):
    trips = [(0, n, n * n) for n in range(9)] + [(1, 1, 30), (1, 2, 7), (2, 2, 50)]
    df = spark.createDataFrame(trips, "courier long, customer long, minutes long")

    def get_adjusted_means():
        result = effects.adjusted_means(df, "courier", "customer", "minutes", 1)
        return [row[2] for row in collect_sorted_rows(result)]

    single_block_means = get_adjusted_means()
    monkeypatch.setattr(effects, "CELLS_PER_BLOCK", 8)
    assert get_adjusted_means() == pytest.approx(single_block_means, rel=1e-6)


def test_lapse_model_is_accurate_without_data_leakage(spark, generated):
    expected = select(
        generated,
        """SELECT customer_id, max(order_date) FILTER (order_date < '2021-05-01') AS last_visit,
                  NOT bool_or(order_date BETWEEN '2021-05-01' AND '2021-06-29') AS lapsed
           FROM restaurant_sales WHERE customer_id IS NOT NULL
           GROUP BY ALL HAVING last_visit IS NOT NULL ORDER BY ALL""",
    )
    result = (
        predict_lapsing_customers(spark, generated).orderBy("customer_id").toPandas()
    )
    assert list(result.customer_id) == list(expected.customer_id)
    assert list(result.last_visit) == list(expected.last_visit.dt.date)
    assert list(result.lapsed) == list(expected.lapsed)
    assert area_under_curve(result.lapsed, result.lapse_probability) >= 0.84
    assert (
        (result.lapse_probability - result.lapsed) ** 2
    ).mean() <= 0.7 * result.lapsed.var()

    train_df = open_tables(spark, generated)["restaurant_sales"].where(
        "order_date < '2021-05-01'"
    )
    rows = collect_sorted_rows(
        predict_lapsing_customers(spark, {"restaurant_sales": train_df})
    )
    assert [row[3] for row in rows] == pytest.approx(
        list(result.lapse_probability), rel=1e-9
    )


@pytest.mark.parametrize(
    "cutoff", [date(2021, 1, 5), date(2021, 3, 5), date(2022, 1, 1)]
)
def test_lapse_probability_is_valid_with_single_class_or_no_history(
    spark, worked_example, cutoff
):
    scores = (
        predict_lapsing_customers(spark, worked_example, cutoff)
        .toPandas()
        .lapse_probability
    )
    assert len(scores) and scores.between(0, 1).all()


def test_customer_segments_converge_on_normalized_purchase_vectors(spark, generated):
    sales = select(
        generated, "SELECT customer_id, product_id FROM priced_sales"
    ).dropna()
    counts = pd.crosstab(sales.customer_id, sales.product_id)
    result = (
        customer_segments(spark, generated)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert dict(result.items_bought) == dict(counts.sum(axis=1))
    vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    centroids = vectors.groupby(result.segment).mean()
    assert list(centroids.index) == list(range(6))
    distances = ((vectors.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_distances.sum() < 0.85 * ((vectors - vectors.mean()) ** 2).values.sum()
    )


def test_customers_with_same_product_mix_share_a_segment(spark, tmp_path):
    baskets = {
        "few": [1, 2, 2],
        "many": [1, 2, 2] * 7,
        "other": [3, 99, None],
        None: [1],
    }
    sales = [
        (customer, None, item)
        for customer, basket in baskets.items()
        for item in basket
    ]
    menu = [(product, None, None) for product in (1, 2, 3)]
    source = write_tables(tmp_path, {"restaurant_sales": sales, "menu": menu})
    segments = {
        row.customer_id: row.segment
        for row in customer_segments(spark, source).collect()
    }
    assert (
        len(segments) == 3 and segments["few"] == segments["many"] != segments["other"]
    )


def validate_and_get_recommendations(spark, source, cutoff):
    """Return each customer's validated recommendations, candidates and holdout purchases.

    Candidates are products the customer had not bought before the cutoff, ranked by popularity.
    """
    query = "SELECT customer_id, order_date, product_id FROM priced_sales"
    sales = select(source, query).dropna()
    is_train = sales.order_date < pd.Timestamp(cutoff)
    buyer_counts = sales[is_train].groupby("product_id").customer_id.nunique()
    best_sellers = buyer_counts.sort_values(ascending=False, kind="stable").index
    candidates = {
        customer: [product for product in best_sellers if product not in set(purchased)]
        for customer, purchased in sales[is_train].groupby("customer_id").product_id
    }
    recommendations = {customer: [] for customer in candidates}
    for row in (
        recommend_products(spark, source, cutoff).orderBy("suggestion_rank").collect()
    ):
        recommendations[row.customer_id].append(row.product_id)
        assert row.suggestion_rank == len(set(recommendations[row.customer_id]))
    for customer, products in recommendations.items():
        assert set(products) <= set(candidates[customer])
        assert len(products) == min(5, len(candidates[customer]))
    return (
        recommendations,
        candidates,
        sales[~is_train].groupby("customer_id").product_id.agg(set),
    )


def test_recommendations_beat_popularity_baseline(spark, generated):
    recommendations, baseline, holdout = validate_and_get_recommendations(
        spark, generated, date(2021, 5, 1)
    )

    def count_hits(rankings):
        return sum(
            bool(holdout.get(customer, set()) & set(items[:5]))
            for customer, items in rankings.items()
        )

    assert count_hits(recommendations) > 1.1 * count_hits(baseline)


def test_recommends_all_candidates_when_fewer_than_five(spark, awkward):
    recommendations, _, _ = validate_and_get_recommendations(
        spark, awkward, SALES_CUTOFF
    )
    assert min(map(len, recommendations.values())) < 5


def test_unsold_products_do_not_affect_recommendations(spark, generated_small):
    tables = open_tables(spark, generated_small)
    unsold = spark.range(10_000, 12_000).selectExpr("id", "NULL", "NULL")
    extended = {
        "restaurant_sales": tables["restaurant_sales"],
        "menu": tables["menu"].union(unsold),
    }
    assert collect_sorted_rows(
        recommend_products(spark, extended)
    ) == collect_sorted_rows(recommend_products(spark, tables))


@pytest.mark.parametrize(
    ("extra_items", "misdated_by", "expected"),
    [(0, 0, 0), (3, 0, 30), (3, -40, 0)],
    ids=["no effect", "thirty dollars", "placebo date"],
)
def test_uplift_recovers_simulated_effect_despite_selection_bias(
    spark, tmp_path, extra_items, misdated_by, expected
):
    """Synthetic customers each have a fixed visit rate and may join on a visit or a random day."""
    rng, sales, members = random.Random(6), [], []
    days = [date(2021, 1, 1) + timedelta(day) for day in range(150)]
    for customer in map(str, range(7_000)):
        visit_rate = rng.choice([0.02, 0.05, 0.2])
        visits = [day for day in days if rng.random() < visit_rate]
        sales += [(customer, day, 1) for day in visits]
        fallback_join_date = rng.choice(days[:-1]) if rng.random() < 0.1 else None
        join_date = next(
            (day for day in visits[:-1] if rng.random() < 0.01), fallback_join_date
        )
        if join_date:
            members.append((customer, join_date + timedelta(misdated_by)))
            sales += [(customer, join_date + timedelta(1), 1)] * extra_items
    sales += [
        ("shared card", day, 1)
        for index, day in enumerate(days)
        for _ in range(index * 5)
    ]
    members += [
        ("shared card", days[100]),
        ("never bought", days[70]),
        ("date unknown", None),
    ]
    tables = {
        "restaurant_sales": sales,
        "members": members,
        "menu": [(1, "lunch", "10")],
    }
    cohorts = membership_causal_uplift(spark, write_tables(tmp_path, tables)).collect()
    overall = next(row for row in cohorts if row.cohort == "all")
    assert (
        overall.measured_members == sum(day in days[30:-30] for _, day in members) > 600
    )
    assert overall.measured_members + overall.unmeasured_members == len(members)
    assert sum(row.measured_members for row in cohorts) == 2 * overall.measured_members
    assert overall.standard_error < 2
    assert overall.uplift == pytest.approx(expected, abs=5)
    assert overall.spend_after < 100
