"""Product analytics: first purchases, best sellers and market basket analysis.

Results grouped by product name treat products with the same name as one product.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.loyalty.sales import priced_sales, shared_sales, with_menu
from tillroll.operators.ranking import earliest_rows, top_by_count, top_per_group
from tillroll.operators.repeats import weight
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, open_tables


def first_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return all menu items from each customer's first order date, including duplicates."""
    tables = open_tables(spark, source)
    first_sales = earliest_rows(shared_sales(tables), "customer_id", "order_date")
    return with_menu(first_sales, tables["menu"]).select(
        "customer_id", "order_date", "product_name"
    )


def top_item(spark: SparkSession, source: Source, k: int = 1) -> DataFrame:
    """Return the ``k`` best-selling items with their purchase counts."""
    sales = priced_sales(open_tables(spark, source))
    return top_by_count(sales, ["product_name"], k, output="num_purchased")


def favourite_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's most frequently purchased item, including ties."""
    sales = priced_sales(open_tables(spark, source), shared=True)
    purchase_count = F.sum(weight(sales)).alias("purchase_count")
    counts = sales.groupBy("customer_id", "product_name").agg(purchase_count)
    return top_per_group(counts, ["customer_id"], [F.desc("purchase_count")], ties=True)


def product_pair_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the co-occurrence count and lift for each pair of products bought in the same visit.

    A visit is one customer on one day. Each product is counted once per visit.
    """
    sales = priced_sales(open_tables(spark, source)).dropna(
        subset=["customer_id", "order_date"]
    )
    pair_counts = materialize(_co_occurrence(sales), "product-pairs")
    total_visits = pair_counts.agg(F.sum("visits_led")).scalar().cast("double")
    is_self_pair = F.col("product_a") == F.col("product_b")
    product_visits = F.max(F.when(is_self_pair, F.col("visits_together")))
    lift = (
        total_visits * F.col("visits_together") / F.col("visits_a") / F.col("visits_b")
    )
    return (
        pair_counts.withColumn(
            "visits_a", product_visits.over(Window.partitionBy("product_a"))
        )
        .withColumn("visits_b", product_visits.over(Window.partitionBy("product_b")))
        .filter(~is_self_pair)
        .drop("visits_led")
        .withColumn("lift", lift)
    )


def _co_occurrence(sales: DataFrame) -> DataFrame:
    """Count visits for the upper triangle of the product co-occurrence matrix, diagonal included.

    Avoids a self-join on sales. Each visit is reduced to a basket of distinct products, bounded by
    the menu size. Identical baskets are grouped, and each task partially aggregates their pairs.
    ``visits_led`` counts each visit in exactly one cell, so it sums to the total number of visits.
    """
    baskets = (
        sales.groupBy("customer_id", "order_date")
        .agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("visits"))
    )
    basket_suffix = F.slice("basket", F.col("position") + 1, F.size("basket"))
    is_first_pair = F.col("product_b") == F.col("basket")[0]
    return (
        baskets.select("*", F.posexplode("basket").alias("position", "product_a"))
        .withColumn("product_b", F.explode(basket_suffix))
        .groupBy("product_a", "product_b")
        .agg(
            F.sum("visits").alias("visits_together"),
            F.sum(F.when(is_first_pair, F.col("visits"))).alias("visits_led"),
        )
    )
