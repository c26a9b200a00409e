"""Validate the table-independent operators against brute-force reference results."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, collect_sorted_rows, settings
from tillroll.functions.times import from_seconds, to_seconds
from tillroll.operators import itemsets, lists, milestones, ranking, skew
from tillroll.operators.intervals import with_run_start
from tillroll.operators.volumes import volume_by

ROWS = 120_000


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def shuffled(spark):
    """Disable auto-broadcast and AQE so joins shuffle without built-in skew handling."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        yield


def create_skewed_facts(spark, hot_key):
    """Create a fact DataFrame in which half of the rows are duplicates with ``hot_key``."""
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(ROWS, numPartitions=32).select(key.alias("key"))


@pytest.mark.usefixtures("shuffled")
class TestSkew:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    @pytest.mark.parametrize(
        "hot_key", [3, 4, None], ids=["matched", "unmatched", "null"]
    )
    def test_salted_join_matches_unsalted_join(self, spark, how, hot_key):
        facts = create_skewed_facts(spark, hot_key)
        narrower_key = F.col("id").cast("int").alias("key")
        dim = spark.range(0, ROWS, 3).select(
            narrower_key, (-F.col("id")).alias("value")
        )
        salted = skew.skew_join(facts, dim, "key", how)
        unsalted = facts.join(dim, "key", how)
        assert salted.columns == unsalted.columns
        assert salted.toArrow().sort_by("key") == unsalted.toArrow().sort_by("key")

    @pytest.mark.parametrize("hot_key", [3, None])
    def test_join_distributes_hot_key_across_partitions(self, spark, hot_key):
        facts = create_skewed_facts(spark, hot_key)
        dim = spark.range(ROWS).toDF("key")
        assert max_partition_share(facts.join(dim, "key", "left")) > 0.5
        assert max_partition_share(skew.skew_join(facts, dim, "key", "left")) < 0.3

    def test_join_without_hot_keys_is_not_salted(self, spark):
        assert skew.hot_key_condition(spark.range(ROWS), ["id"]) is None

    def test_rejects_join_types_that_preserve_replicated_side(self, spark):
        with pytest.raises(ValueError, match="full"):
            skew.skew_join(spark.range(1), spark.range(1), "id", "full")

    def test_sort_distributes_duplicate_rows_across_partitions(self, spark):
        sorted_df = skew.sort_skewed(create_skewed_facts(spark, 3), "key")
        keys = sorted_df.toArrow()["key"].to_pylist()
        assert keys == sorted(keys) and len(keys) == ROWS
        assert max_partition_share(sorted_df) < 0.2


def test_top_per_group_keeps_or_breaks_ties(spark):
    df = table(
        spark, shop=["a", "a", "a", None], sold=[2, 2, 1, 5], item=["y", "x", "w", "v"]
    )
    with_ties = ranking.top_per_group(df, ["shop"], [F.desc("sold")], ties=True)
    without_ties = ranking.top_per_group(df, ["shop"], [F.desc("sold"), "item"])
    assert collect_sorted_rows(with_ties) == [
        ("a", 2, "x"),
        ("a", 2, "y"),
        (None, 5, "v"),
    ]
    assert collect_sorted_rows(without_ties) == [("a", 2, "x"), (None, 5, "v")]


def test_top_by_count_breaks_ties_with_nulls_last(spark):
    df = table(spark, name=[None, None, "b", "b", "B", "B", "a"])
    assert ranking.top_by_count(df, ["name"], 3).collect() == [
        ("B", 2),
        ("b", 2),
        (None, 2),
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_global_rank_across_orders_of_magnitude(spark, descending):
    rng = random.Random(1)
    values = [
        rng.randint(-3, 9) * 10 ** rng.randrange(12) + rng.randrange(3)
        for _ in range(300)
    ]
    sign = -1 if descending else 1
    expected = [
        (
            value,
            1 + sum(sign * other < sign * value for other in values),
            sum(other for other in values if sign * other <= sign * value),
        )
        for value in values
    ]
    result = ranking.with_global_rank(
        table(spark, value=[*values, None]), "value", descending
    )
    assert collect_sorted_rows(result) == sort_rows([*expected, (None, None, None)])


def test_median_across_group_sizes(spark):
    rng = random.Random(2)
    groups = {size: [rng.randint(-3, 4) for _ in range(size)] for size in range(1, 30)}
    keys, values = zip(
        *((key, value) for key, group in groups.items() for value in group)
    )
    result = ranking.mean_and_median(
        table(spark, key=keys, value=values), "key", "value"
    )
    medians = {row.key: float(row.median) for row in result.collect()}
    assert medians == {key: statistics.median(group) for key, group in groups.items()}


@pytest.mark.parametrize(
    ("direction", "inclusive", "expected"),
    [
        ("forward", True, [5, 5]),
        ("forward", False, [7]),
        ("backward", True, [5, 5]),
        ("backward", False, [3]),
    ],
)
def test_nearest_to_milestone(spark, direction, inclusive, expected):
    days = [date(2021, 1, day) for day in (1, 3, 5, 5, 7, 9)]
    events = table(spark, account=[1] * 7 + [2], on=[*days, None, days[0]])
    accounts = table(spark, account=[1, 2], opened=[date(2021, 1, 5), None])
    timeline = milestones.Timeline("account", "on", "opened")
    args = (events, accounts, timeline, direction, inclusive)
    with_ties = milestones.nearest_to_milestone(*args)
    without_ties = milestones.nearest_to_milestone(*args, tie_break=["account"])
    assert [row.on.day for row in with_ties.collect()] == expected
    assert [row.on.day for row in without_ties.collect()] == expected[:1]


@pytest.mark.parametrize(
    ("remove_added", "expected"), [(False, [1, 1, 2, 4]), (True, [1, 1, 4])]
)
def test_expand_components_preserves_duplicates(spark, remove_added, expected):
    df = table(
        spark, base=[[1, 2, 1, 2], None], without=[[2, 9], None], plus=[[2, 4], None]
    )
    result = lists.expand_components(
        df, "base", "without", "plus", "part", remove_added
    )
    assert sorted(row.part for row in result.dropna().collect()) == expected


def test_run_start_merges_nested_intervals(spark):
    seconds = table(
        spark, who=[1] * 5, start=[0, 10, 50, 105, 111], end=[100, 11, 51, 105, 112]
    )
    intervals = seconds.withColumns(
        {name: from_seconds(name) for name in ("start", "end")}
    )
    runs = with_run_start(intervals, "who", "start", "end", timedelta(seconds=5), "run")
    assert collect_sorted_rows(runs.select(to_seconds("run"))) == [
        (0,),
        (0,),
        (0,),
        (0,),
        (111,),
    ]


def test_rejects_unknown_time_bucket(spark):
    with pytest.raises(ValueError, match="fortnight"):
        volume_by(spark.range(1), "id", "fortnight", F.count("*"))


def test_frequent_itemsets_match_brute_force_for_all_sizes(spark):
    rng = random.Random(3)
    baskets = [sorted(rng.sample(range(9), rng.randint(1, 6))) for _ in range(60)]
    weights = [rng.randint(1, 9) for _ in baskets]
    counts = Counter()
    for basket, weight in zip(baskets, weights):
        for size in range(1, len(basket) + 1):
            counts.update(dict.fromkeys(combinations(basket, size), weight))
    df = table(spark, basket=baskets, times=weights)
    result = itemsets.frequent_itemsets(
        df, "basket", "times", Fraction(12, sum(weights))
    )
    actual = {tuple(row.basket): row.times for row in result.collect()}
    assert actual == {items: count for items, count in counts.items() if count >= 12}
    assert max(map(len, actual)) >= 4


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    slot = F.col("id") % 1_000
    value = F.when(slot < 10, "just").when(slot < 14, "rare").when(slot < 114, "common")
    df = spark.range(200_000, numPartitions=16).select(
        F.coalesce(value, F.col("id").cast("string")).alias("text")
    )
    estimates = dict(itemsets.frequent_values(df, "text", Fraction(1, 100)).collect())
    assert estimates.keys() == {"just", "common"}
    assert 2_000 <= estimates["just"] <= 3_000
    assert 20_000 <= estimates["common"] <= 21_000
