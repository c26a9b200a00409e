"""Test column expressions. All malformed input is synthetic."""

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.datasets import MAX_ID
from tests.support import settings
from tillroll.functions import fulfilment, measures, parsing, text, times


def evaluate(spark, expression, **columns):
    """Evaluate the expression on the given columns and return one value per row."""
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def assert_maps(spark, expression, cases):
    """Assert that the expression maps each key of ``cases``, as column ``x``, to its value."""
    assert dict(zip(cases, evaluate(spark, expression, x=list(cases)))) == cases


def test_is_blank_ignores_only_case_and_surrounding_spaces(spark):
    blank = dict.fromkeys([None, "", "  ", "null", " NuLL "], True)
    non_blank = dict.fromkeys(
        ["0", "nu ll", "nulls", "\t", "null\n", "null null"], False
    )
    assert_maps(spark, text.is_blank("x"), blank | non_blank)


def test_sentinel_is_cleaned_without_trimming(spark):
    assert_maps(
        spark, text.clean_sentinel("x"), {"NULL": "", " null": " null", None: None}
    )
    assert_maps(spark, text.clean_sentinel("x", fill_null=True), {None: "", "4": "4"})


def test_concat_sorted_is_alphabetical_and_keeps_duplicates(spark):
    lists = [["BBQ", "bacon", None, "Bacon", "BBQ"], [""], [None], [], None]
    groups_df = spark.createDataFrame(
        pa.table({"group": range(len(lists)), "x": lists})
    )
    names_df = groups_df.withColumn("x", F.explode_outer("x"))
    rows = (
        names_df.groupBy("group")
        .agg(text.concat_sorted("x", "/"))
        .orderBy("group")
        .collect()
    )
    assert [row[1] for row in rows] == ["Bacon/bacon/BBQ/BBQ", "", None, None, None]


def test_parse_measure_strips_unit_and_rounds_half_up(spark):
    valid = {
        "6.425 km": Decimal("6.43"),
        " 1 2km ": 12,
        "0km": 0,
        "999.994": Decimal("999.99"),
    }
    invalid = dict.fromkeys(
        ["6,4 km", "6KM", "6400", "999.995", "4 mi", "km", "null", None]
    )
    assert_maps(spark, parsing.parse_measure("x"), valid | invalid)
    assert_maps(spark, parsing.parse_measure("x", unit="mi"), {"4 mi": 4})


def test_extract_first_integer_uses_first_run_of_ascii_digits(spark):
    valid = {"about 25mins": 25, "1.5 hours": 1, "-007": 7, str(MAX_ID): MAX_ID}
    invalid = dict.fromkeys(["forgot", "", "٣", str(MAX_ID + 1), None])
    assert_maps(spark, parsing.extract_first_integer("x"), valid | invalid)


def test_parse_timestamp_requires_full_format_and_valid_date(spark):
    valid = "2020-02-29 23:59:59"
    invalid = [
        "2021-02-29 10:00:00",
        "2021-01-01",
        "2021-01-01 24:00:00",
        f"{valid}\n",
        "now",
    ]
    parsed = parsing.parse_timestamp("x").cast("string")
    assert_maps(spark, parsed, {valid: valid} | dict.fromkeys(invalid))


def test_long_lists_are_parsed_in_full(spark):
    ids = list(range(5_000))
    assert evaluate(spark, parsing.parse_ids("x"), x=[", ".join(map(str, ids))]) == [
        ids
    ]


TOKENS = st.one_of(
    st.text("0123456789 ", max_size=4),
    st.integers(MAX_ID - 10**9, MAX_ID + 10**9).map(str),
    st.integers(0, 10**20).map("00{}".format),
    st.text(max_size=3),
    st.just("null"),
)


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(
    lists=st.lists(st.lists(TOKENS, max_size=6).map(",".join), min_size=20, max_size=40)
)
def test_parse_ids_keeps_only_in_range_integer_tokens(spark, lists):
    def expected_ids(raw):
        tokens = raw.replace(" ", "").split(",")
        numbers = [int(token) for token in tokens if re.fullmatch("[0-9]+", token)]
        return [number for number in numbers if number <= MAX_ID]

    assert evaluate(spark, parsing.parse_ids("x"), x=lists) == [
        expected_ids(raw) for raw in lists
    ]


def test_empty_tokens_are_invalid_unless_list_is_blank(spark):
    bad_count = parsing.count_bad_tokens("x", parsing.parse_ids("x"))
    assert_maps(
        spark,
        bad_count,
        {"1, 2": 0, "1,": 1, ",": 2, "4;7,none,3": 2, " NULL ": 0, None: 0},
    )


def test_dispatch_status_uses_raw_pickup_time(spark):
    statuses = evaluate(
        spark,
        fulfilment.dispatch_status(),
        pickup_time=["null", None, "2021-01-01 10:00:00", None],
        cancellation=[" null", "", "rain", "rain"],
    )
    assert statuses == ["delivered", "open", "cancelled", "cancelled"]


def test_first_matching_rule_takes_precedence(spark):
    value = measures.first_matching_value(
        [(F.col("x") > 5, 1), (F.col("x") > 0, 2)], default=3
    )
    assert_maps(spark, value, {9: 1, 1: 2, 0: 3, None: 3})


def test_ratio_rounds_exactly_half_away_from_zero(spark):
    pairs = [(n, d) for n in range(-210, 211) for d in (1, 3, 8, 200, 399)]
    pairs += [(5 * 10**14 - 1, 10**17), (5 * 10**14, 10**17), (1, MAX_ID)]

    def round_ratio(n, d):
        return (
            Decimal(int(Fraction(100 * n, d) + Fraction(1 if n > 0 else -1, 2))) / 100
        )

    n, d = map(list, zip(*pairs))
    assert evaluate(spark, measures.ratio("n", "d"), n=n, d=d) == [
        round_ratio(*pair) for pair in pairs
    ]
    assert evaluate(spark, measures.ratio("n", "d"), n=[1, None], d=[0, 1]) == [
        None,
        None,
    ]


def test_week_number_is_zero_or_negative_before_anchor_date(spark):
    cases = {
        date(2021, 1, 7): 1,
        date(2021, 1, 8): 2,
        date(2020, 12, 25): 0,
        date(2020, 12, 24): -1,
    }
    assert_maps(spark, times.week_number("x"), cases)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_arithmetic_ignores_daylight_saving(spark, zone):
    start, end = (F.col(name).cast("timestamp_ntz") for name in ("start", "end"))
    values = F.struct(
        times.minutes_between(start, end),
        times.minutes_between(end, start),
        times.hour_start(end).cast("string"),
        times.from_seconds(times.to_seconds(end)).cast("string"),
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result = evaluate(
            spark, values, start=["2021-03-14 01:50:00"], end=["2021-03-14 02:10:59"]
        )
    assert result == [(20, -20, "2021-03-14 02:00:00", "2021-03-14 02:10:59")]
