"""Human-readable customisation labels and ingredient lists for the kitchen.

Toppings are sorted alphabetically, ignoring case. Ids without a name are omitted, and a pizza
without a name gets a null label or description.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_ids
from tillroll.ingredients.recipes import parse_recipes
from tillroll.operators.lists import NameLookup, row_lookup
from tillroll.operators.repeats import (
    CHUNK,
    COUNT,
    collapse_duplicates,
    split_large_counts,
    has_counts,
    expand_chunks,
)
from tillroll.operators.skew import bucket_count, skew_join, sort_skewed, task_count
from tillroll.orders.records import parse_lines
from tillroll.sources.outputs import BucketSpec, materialize
from tillroll.sources.tables import Source, Tables, open_tables

# Label format strings.
EXCLUDE_HEADING = " - Exclude "
EXTRA_HEADING = " - Extra "
INGREDIENTS_HEADING = ": "
SEPARATOR = ", "
QUANTITY_MARKER = "x"

# Smaller buckets than usual, since each line explodes into a row for its pizza and one per change.
LINES_PER_BUCKET = 125_000

_LIST_COLUMNS = ("exclusions", "extras")


def pizza_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label each pizza with its own changes: ``Name - Exclude a, b - Extra c``."""
    tables = open_tables(spark, source)
    # Sort first to shuffle the short id lists instead of the formatted labels.
    lines = sort_skewed(
        _with_pizza_names(tables["customer_orders"], tables), "order_id"
    )
    toppings = _build_topping_lookup(tables)
    changes = _format_changes(
        toppings, *[toppings.ranks(parse_ids(name)) for name in _LIST_COLUMNS]
    )
    return lines.select("order_id", _format_label(changes))


def pooled_pizza_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label each pizza with the combined changes of its whole order."""
    tables = open_tables(spark, source)
    source_lines = get_shared_lines(tables) or _listed_lines(tables)
    # Range-partition up front so the final sort neither shuffles nor recomputes the aggregation.
    lines = _with_pizza_names(
        collapse_duplicates(source_lines).repartitionByRange("order_id"), tables
    )
    id_lists = [
        F.repeat(F.concat(name, F.lit(",")), F.col(COUNT)).alias(name)
        for name in _LIST_COLUMNS
    ]
    toppings = _build_topping_lookup(tables)
    changes = _format_changes(toppings, *map(F.col, _LIST_COLUMNS))
    pizzas = (
        lines.groupBy("order_id")
        .agg(F.collect_list(F.struct("pizza_name", COUNT, *id_lists)).alias("lines"))
        .select(
            "*",
            *[
                toppings.ranks(parse_ids(_concat_order_lists(name))).alias(name)
                for name in _LIST_COLUMNS
            ],
        )
        .select("order_id", "lines", changes.alias("changes"))
        .select("order_id", "changes", F.inline_outer("lines"))
        .select("order_id", _format_label(F.col("changes")), COUNT)
    )
    return expand_chunks(split_large_counts(pizzas).orderBy("order_id"))


def ingredient_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List each pizza's ingredients, with a quantity for multiple portions: ``Name: 2xa, b``."""
    tables = open_tables(spark, source)
    toppings = _build_topping_lookup(tables)
    recipes = _with_ingredients(
        parse_recipes(tables), F.col("recipe_ids"), toppings, "standard"
    )
    lines = parse_lines(_with_pizza_names(tables["customer_orders"], tables))
    # Only customised pizzas need their own description; the rest reuse their recipe's.
    is_customised = F.size("exclusion_ids") + F.size("extra_ids") > 0
    custom_ids = F.when(
        is_customised,
        F.concat(_exclude_ids("recipe_ids", "exclusion_ids"), "extra_ids"),
    )
    pizzas = _with_ingredients(
        skew_join(lines, recipes, "pizza_id"), custom_ids, toppings, "custom"
    )
    return pizzas.select(
        "order_id", _format_description(F.coalesce("custom", "standard"))
    )


def pooled_ingredient_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List each order's combined ingredients, once per distinct pizza name in the order.

    An exclusion removes its topping from the whole order, including extras. Toppings with exactly
    two portions are prefixed with ``2x``, and each entry is repeated for every pizza of that name.
    """
    tables = open_tables(spark, source)
    toppings = _build_topping_lookup(tables, mark=f"2{QUANTITY_MARKER}")
    recipes = tables["pizza_names"].join(parse_recipes(tables), "pizza_id")

    def encode_entry(rank: Column, i: Column) -> Column:
        def matches_at(offset: int) -> Column:
            return F.get("ranks", i + offset).eqNullSafe(rank)

        is_double = matches_at(1) & ~matches_at(2)
        return (
            F.when(matches_at(-1), None)
            .when(is_double, toppings.marked(rank))
            .otherwise(rank)
        )

    source_lines = get_shared_lines(tables) or _listed_lines(tables)
    lines = skew_join(source_lines, tables["pizza_names"], "pizza_id", "left_semi")
    # Collapse orders with identical pizzas and changes into a count, so each is formatted once.
    baskets = collapse_duplicates(
        _partition_by_order(
            skew_join(lines, tables["pizza_recipes"], "pizza_id", "left_semi")
        )
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("pizza_id", *_LIST_COLUMNS)).alias("lines"))
        .select(
            F.sort_array("lines.pizza_id").alias("pizza_ids"),
            *map(_concat_order_lists, _LIST_COLUMNS),
        )
    )
    orders = (
        parse_lines(baskets)
        .withColumn(
            "pizzas",
            F.flatten(F.transform("pizza_ids", row_lookup(recipes, "pizza_id"))),
        )
        .withColumn("portions", F.concat(F.flatten("pizzas.recipe_ids"), "extra_ids"))
        .select(
            COUNT,
            F.col("pizzas.pizza_name").alias("pizzas"),
            toppings.ranks(_exclude_ids("portions", "exclusion_ids")).alias("ranks"),
        )
        .select(
            COUNT,
            "pizzas",
            F.when(F.isnotnull(F.array_max("ranks")), F.array_distinct("pizzas")).alias(
                "names"
            ),
            F.array_compact(F.transform("ranks", encode_entry)).alias("entries"),
        )
    )
    pizza_count = F.size(
        F.filter("pizzas", lambda name: name.eqNullSafe(F.col("pizza_name")))
    )
    # A pizza without a name gets a null description regardless of its entries.
    entries = F.when(F.isnotnull("pizza_name"), F.col("entries"))
    # Group identical lists by their ranks, which are much smaller than the formatted strings.
    list_counts = (
        orders.select("*", F.posexplode_outer("names").alias("listed", "pizza_name"))
        .dropna(subset="listed")
        .groupBy("pizza_name", pizza_count.alias("copies"), entries.alias("entries"))
        .agg(F.sum(COUNT).alias(COUNT))
        .withColumn(
            "entries", F.sort_array(F.flatten(F.array_repeat("entries", "copies")))
        )
    )
    descriptions = list_counts.select(
        _format_description(toppings.listed(F.col("entries"), SEPARATOR)), COUNT
    )
    sort_key = F.lower("order_description")
    partitioned = split_large_counts(descriptions).repartitionByRange(sort_key, CHUNK)
    sorted_df = partitioned.withColumn("folded", sort_key).sortWithinPartitions(
        "folded"
    )
    return expand_chunks(sorted_df.drop("folded"))


def get_shared_lines(tables: Tables) -> DataFrame | None:
    """Return the materialized order lines shared within a report, or ``None`` outside a report.

    Rows hold the order id, pizza id, exclusions, extras and a duplicate count, and are bucketed
    by ``order_id``.
    """
    return tables.stored(_listed_lines, _store_by_order)


def _store_by_order(lines: DataFrame, purpose: str) -> DataFrame:
    """Collapse duplicate lines and materialize the result bucketed by ``order_id``.

    Skips hot key detection, since pooled text needs the whole order in a single task.
    """
    bucket_spec = BucketSpec("order_id", bucket_count(lines, LINES_PER_BUCKET))
    return materialize(
        collapse_duplicates(lines.repartition(bucket_spec.many, bucket_spec.key)),
        purpose,
        bucket_spec,
    )


def _partition_by_order(lines: DataFrame) -> DataFrame:
    """Return one row per line, partitioned by ``order_id``.

    Materialized lines are already bucketed by order, so they only need their counts expanded.
    """
    if has_counts(lines):
        return expand_chunks(split_large_counts(lines))
    return lines.repartition(task_count(lines), "order_id")


def _build_topping_lookup(tables: Tables, mark: str = "") -> NameLookup:
    return NameLookup(tables["pizza_toppings"], "topping_id", "topping_name", mark)


def _with_pizza_names(lines: DataFrame, tables: Tables) -> DataFrame:
    return skew_join(lines, tables["pizza_names"], "pizza_id")


def _listed_lines(tables: Tables) -> DataFrame:
    """Select the order id, pizza id and raw topping lists, setting lists without digits to null."""
    id_lists = [
        F.when(F.col(name).rlike("[0-9]"), F.col(name)).alias(name)
        for name in _LIST_COLUMNS
    ]
    return tables["customer_orders"].select("order_id", "pizza_id", *id_lists)


def _concat_order_lists(name: str) -> Column:
    """Concatenate the ``name`` field of an order's ``lines`` into one comma-separated string."""
    return F.array_join(F.col("lines")[name], ",").alias(name)


def _exclude_ids(ids_col: str, exclusions_col: str) -> Column:
    remaining_ids = F.filter(
        ids_col, lambda topping: ~F.array_contains(exclusions_col, topping)
    )
    return F.when(F.size(exclusions_col) > 0, remaining_ids).otherwise(F.col(ids_col))


def _with_ingredients(
    df: DataFrame, ids: Column, toppings: NameLookup, output_col: str
) -> DataFrame:
    """Add a string column listing each topping in ``ids`` once, with its quantity if above 1."""

    def format_entry(rank: Column, index: Column) -> Column:
        name = toppings.name(rank)
        quantity = F.size("ranks") - F.size(F.array_remove("ranks", rank))
        return (
            F.when(F.get("ranks", index - 1) == rank, None)
            .when(
                F.get("ranks", index + 1) == rank,
                F.concat(quantity, F.lit(QUANTITY_MARKER), name),
            )
            .otherwise(name)
        )

    return df.withColumn("ranks", toppings.ranks(ids)).select(
        *df.columns,
        F.array_join(F.transform("ranks", format_entry), SEPARATOR).alias(output_col),
    )


def _format_changes(
    toppings: NameLookup, exclusion_ranks: Column, extra_ranks: Column
) -> Column:
    """Format the exclusions and extras of a label from their topping ranks."""
    changes = [
        F.concat(F.lit(heading), toppings.listed(ranks, SEPARATOR))
        for heading, ranks in (
            (EXCLUDE_HEADING, exclusion_ranks),
            (EXTRA_HEADING, extra_ranks),
        )
    ]
    return F.concat_ws("", *changes)


def _format_label(changes: Column) -> Column:
    return F.concat("pizza_name", changes).alias("order_item")


def _format_description(ingredients: Column) -> Column:
    text = F.concat("pizza_name", F.lit(INGREDIENTS_HEADING), ingredients)
    return text.alias("order_description")
