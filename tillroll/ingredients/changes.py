"""Topping extras and exclusions. Cancelled orders are included, as they still show preferences."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import percent, sum_or_zero
from tillroll.functions.parsing import format_ids, parse_ids
from tillroll.functions.text import is_blank
from tillroll.ingredients.labels import get_shared_lines
from tillroll.ingredients.recipes import parse_recipes
from tillroll.operators.itemsets import frequent_itemsets, frequent_values
from tillroll.operators.lists import explode_lookup
from tillroll.operators.ranking import top_by_count
from tillroll.operators.repeats import weight
from tillroll.operators.skew import skew_join
from tillroll.orders.records import parse_lines
from tillroll.sources.tables import Source, Tables, open_tables


def explode_topping_changes(lines: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per known excluded or extra topping, with its name and ``is_extra``."""
    exploded_ids = F.posexplode(F.concat("exclusion_ids", "extra_ids"))
    changes = (
        _filter_changed_lines(lines)
        .select("*", exploded_ids.alias("position", "topping_id"))
        .withColumn("is_extra", F.col("position") >= F.size("exclusion_ids"))
    )
    return skew_join(changes, tables["pizza_toppings"], "topping_id")


def top_extra(spark: SparkSession, source: Source, k: int = 1) -> DataFrame:
    """Return the ``k`` most frequently added toppings."""
    return _get_top_toppings(open_tables(spark, source), "extras", k)


def top_exclusion(spark: SparkSession, source: Source, k: int = 1) -> DataFrame:
    """Return the ``k`` most frequently excluded toppings."""
    return _get_top_toppings(open_tables(spark, source), "exclusions", k)


def topping_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each topping's recipe count and how often it is added and excluded."""
    tables = open_tables(spark, source)
    recipe_counts = (
        parse_recipes(tables)
        .select(F.explode(F.array_distinct("recipe_ids")).alias("topping_id"))
        .groupBy("topping_id")
        .agg(F.count("*").alias("recipe_count"))
    )
    lines = get_shared_lines(tables) or tables["customer_orders"]
    change_counts = (
        explode_topping_changes(lines, tables)
        .groupBy("topping_id")
        .agg(
            sum_or_zero(weight(lines), F.col("is_extra")).alias("times_added"),
            sum_or_zero(weight(lines), ~F.col("is_extra")).alias("times_excluded"),
            F.count_distinct("order_id").alias("orders_changed"),
        )
    )
    return (
        tables["pizza_toppings"]
        .join(recipe_counts, "topping_id", "left")
        .join(change_counts, "topping_id", "left")
        .fillna(0)
    )


def topping_swaps(spark: SparkSession, source: Source) -> DataFrame:
    """For each excluded topping, count how often each other topping is added to the same pizza.

    Ids are deduplicated within each list. Map-side aggregation reduces the pairs to a
    topping-by-topping table, so no task shuffles more than that table.
    """
    tables = open_tables(spark, source)
    toppings = tables["pizza_toppings"].select("topping_id")
    lines = parse_lines(tables["customer_orders"].filter(~is_blank("exclusions")))
    excluded = explode_lookup(
        lines,
        F.array_distinct("exclusion_ids"),
        toppings.toDF("excluded_id"),
        "excluded_id",
    )
    # Also pair each exclusion with itself to get its total line count in the same pass.
    paired_ids = F.array_union("extra_ids", F.array("excluded_id"))
    is_self_pair = F.col("added_id") == F.col("excluded_id")
    total_lines = F.max(F.when(is_self_pair, F.col("swap_lines"))).over(
        Window.partitionBy("excluded_id")
    )
    return (
        explode_lookup(excluded, paired_ids, toppings.toDF("added_id"), "added_id")
        .groupBy("excluded_id", "added_id")
        .agg(F.count("*").alias("swap_lines"))
        .withColumn("excluded_lines", total_lines)
        .filter(~is_self_pair)
        .withColumn("swap_percent", percent("swap_lines", "excluded_lines"))
    )


def frequent_extra_sets(
    spark: SparkSession, source: Source, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find frequent itemsets of extras, of any size, as candidates for new recipes.

    ``min_share`` is the minimum support among pizzas with at least one known extra.
    """
    tables = open_tables(spark, source)
    extra_sets = (
        tables["customer_orders"]
        .filter(~is_blank("extras"))
        .groupBy(F.sort_array(F.array_distinct(parse_ids("extras"))).alias("listed"))
        .agg(F.count("*").alias("line_count"))
    )
    baskets = (
        explode_lookup(extra_sets, "listed", tables["pizza_toppings"], "topping_id")
        .groupBy("listed", "line_count")
        .agg(F.sort_array(F.collect_list("topping_id")).alias("ids"))
    )
    return frequent_itemsets(baskets, "ids", "line_count", min_share).select(
        format_ids("ids").alias("topping_ids"),
        F.size("ids").alias("set_size"),
        "line_count",
    )


def popular_customizations(
    spark: SparkSession, source: Source, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the most frequent combinations of pizza, exclusions and extras, with estimated counts.

    Every variant that accounts for at least ``min_share`` of the customised pizzas is included.
    """
    lines = _filter_changed_lines(
        open_tables(spark, source)["customer_orders"].dropna(subset="pizza_id")
    )
    is_customised = F.size("exclusion_ids") + F.size("extra_ids") > 0
    variant = F.concat_ws(
        "/", "pizza_id", format_ids("exclusion_ids"), format_ids("extra_ids")
    )
    parts = F.split("value", "/")
    return frequent_values(lines, F.when(is_customised, variant), min_share).select(
        parts[0].cast("bigint").alias("pizza_id"),
        parts[1].alias("exclusion_ids"),
        parts[2].alias("extra_ids"),
        F.col("count").alias("estimated_lines"),
    )


def _filter_changed_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with exclusions or extras before parsing, since most have neither."""
    return parse_lines(lines.filter(~(is_blank("exclusions") & is_blank("extras"))))


def _get_top_toppings(tables: Tables, column: str, k: int) -> DataFrame:
    lines = tables["customer_orders"].filter(F.col(column) != "")
    toppings = explode_lookup(
        lines, parse_ids(column), tables["pizza_toppings"], "topping_id"
    )
    return top_by_count(toppings, ["topping_name"], k)
