"""Tests against hand-computed results for the worked example."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import sort_rows
from tillroll.couriers import fleet, trips
from tillroll.ingredients import changes
from tillroll.loyalty import points, products
from tillroll.pricing import profit
from tillroll.pricing.tariff import Tariff

RANKED_LEDGER = [
    ("A", "2021-01-02", "gyoza", 6, "N", None),
    ("A", "2021-01-02", "gyoza", 6, "N", None),
    ("A", "2021-01-08", "sushi", 8, "N", None),
    ("A", "2021-01-08", "udon", 11, "N", None),
    ("A", "2021-01-10", "udon", 11, "Y", 1),
    ("A", "2021-01-10", "gyoza", 6, "Y", 1),
    ("A", "2021-01-17", "udon", 11, "Y", 2),
    ("B", "2021-01-05", "udon", 11, "N", None),
    ("B", "2021-01-16", "sushi", 8, "Y", 1),
    ("B", "2021-01-31", "sushi", 8, "Y", 2),
    ("B", "2021-02-01", "udon", 11, "Y", 3),
    ("C", "2021-01-03", "sushi", 8, "N", None),
    ("C", "2021-01-03", "gyoza", 6, "N", None),
]


def collect_normalized_rows(df):
    """Collect sorted rows, with decimals as floats and dates as strings to match expected values."""

    def normalize_value(value):
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    return sort_rows(map(normalize_value, row) for row in df.collect())


def test_promotion_points_filters_by_customer_and_end_date(spark, worked_example):
    result_df = points.promotion_points(
        spark, worked_example, date(2021, 1, 16), ["B", "C"]
    )
    assert collect_normalized_rows(result_df) == [("B", 11 + 2 * 8)]


def test_top_items_break_ties_by_name(spark, worked_example):
    assert products.top_item(spark, worked_example, k=2).collect() == [
        ("udon", 5),
        ("gyoza", 4),
    ]


def test_weekly_signups_uses_custom_anchor_date(spark, worked_example):
    result_df = fleet.weekly_signups(spark, worked_example, anchor=date(2020, 12, 31))
    assert collect_normalized_rows(result_df) == [(1, 2), (2, 2)]


def test_custom_tariff_changes_revenue_and_cost(spark, worked_example):
    tariff = Tariff(
        {"MEATLOVERS": Decimal("12.50")}, extra_price=2, rate_per_km=Decimal("0.5")
    )
    assert collect_normalized_rows(
        profit.delivered_profit(spark, worked_example, tariff)
    ) == [(37.5, 18.45, 19.05)]
    assert collect_normalized_rows(
        profit.delivered_revenue_with_extras(spark, worked_example, tariff)
    ) == [(43.5,)]
