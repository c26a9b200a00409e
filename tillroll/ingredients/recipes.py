"""Standard recipes and the topping portions used by each ordered pizza."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_ids
from tillroll.operators.lists import expand_components, explode_lookup
from tillroll.operators.skew import skew_join
from tillroll.sources.tables import Source, Tables, open_tables


def parse_recipes(tables: Tables) -> DataFrame:
    """Parse each pizza's toppings into ``recipe_ids``. A duplicate id means a double portion."""
    return tables["pizza_recipes"].select(
        "pizza_id", parse_ids("toppings").alias("recipe_ids")
    )


def explode_portions(lines: DataFrame, tables: Tables) -> DataFrame:
    """Explode parsed lines into one row per topping portion: recipe minus exclusions plus extras.

    ``topping_id`` may be unknown, and is null on rows that do not represent a portion.
    """
    with_recipe = skew_join(lines, parse_recipes(tables), "pizza_id", "left")
    return expand_components(
        with_recipe, "recipe_ids", "exclusion_ids", "extra_ids", "topping_id"
    )


def standard_toppings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the topping names in each pizza's recipe, sorted alphabetically."""
    tables = open_tables(spark, source)
    recipes = tables["pizza_names"].join(parse_recipes(tables), "pizza_id")
    ids = F.array_distinct("recipe_ids")
    return (
        explode_lookup(recipes, ids, tables["pizza_toppings"], "topping_id")
        .select("pizza_name", "topping_name")
        .orderBy(
            F.lower("pizza_name"), F.lower("topping_name"), "pizza_name", "topping_name"
        )
    )
