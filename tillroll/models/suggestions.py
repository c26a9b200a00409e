"""Product recommendations for restaurant customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.loyalty.sales import priced_sales
from tillroll.models.fitting import HOLDOUT_START
from tillroll.operators.skew import skew_join
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, open_tables


def recommend_products(
    spark: SparkSession,
    source: Source,
    cutoff: date = HOLDOUT_START,
    k: int = 5,
    neighbours: int = 20,
) -> DataFrame:
    """Recommend ``k`` products per customer that only other customers bought before ``cutoff``.

    Uses item-based collaborative filtering (Deshpande and Karypis, 2004): each purchased product
    adds to the scores of its ``neighbours`` nearest products by cosine similarity. If that yields
    fewer than ``k`` unpurchased products, the remaining slots fall back to best-sellers.
    """
    sales = priced_sales(open_tables(spark, source)).filter(
        F.col("order_date") < cutoff
    )
    baskets = materialize(_baskets(sales.dropna(subset="customer_id")), "baskets")
    purchases = baskets.select("*", F.inline("basket").alias("own", "own_weight"))
    affinities = materialize(
        purchases.select("own", "own_weight", F.inline("basket"))
        .groupBy("own", "product_id")
        .agg(
            F.sum(F.col("own_weight") * F.col("weight")).alias("affinity"),
            F.count("*").alias("buyers"),
        ),
        "affinities",
    )
    is_self_pair = F.col("own") == F.col("product_id")
    norm_sq = F.max(F.when(is_self_pair, F.col("affinity")))
    norm_product_sq = norm_sq.over(Window.partitionBy("product_id")) * norm_sq.over(
        Window.partitionBy("own")
    )
    similarities = affinities.withColumn(
        "affinity", F.col("affinity") / F.sqrt(norm_product_sq)
    )
    top_neighbours = _top_products(
        similarities.filter(~is_self_pair), "own", "affinity", neighbours
    )
    is_unpurchased = ~F.array_contains("basket.product_id", F.col("product_id"))
    scores = (
        skew_join(purchases, top_neighbours, "own")
        .filter(is_unpurchased)
        .groupBy("customer_id", "product_id")
        .agg(F.sum(F.col("own_weight") * F.col("affinity")).alias("score"))
    )
    top_k = materialize(
        _top_products(scores, "customer_id", "score", k).drop("place"), "suggestions"
    )

    popularity_rank = F.row_number().over(
        Window.orderBy(F.desc("buyers"), "product_id")
    )
    best_sellers = affinities.filter(is_self_pair).select(
        "product_id", popularity_rank.alias("place")
    )
    complete_customers = (
        top_k.groupBy("customer_id").count().filter(F.col("count") == k)
    )
    fallback_baskets = baskets.join(complete_customers, "customer_id", "left_anti")
    fallback_ranks = fallback_baskets.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.size("basket") + k))
    )
    fallbacks = skew_join(fallback_ranks, best_sellers, "place").filter(is_unpurchased)
    candidates = (
        top_k.union(fallbacks.select("customer_id", "product_id", -F.col("place")))
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    return _top_products(candidates, "customer_id", "score", k).select(
        "customer_id", F.col("place").alias("suggestion_rank"), "product_id"
    )


def _baskets(sales: DataFrame) -> DataFrame:
    """Collect each customer's purchased products with L2-normalised weights.

    Basket size is bounded by the menu size, even for a shared loyalty card.
    """
    log_count = F.log1p("count")
    l2_norm = F.sqrt(F.sum(log_count**2).over(Window.partitionBy("customer_id")))
    return (
        sales.groupBy("customer_id", "product_id")
        .count()
        .withColumn("weight", log_count / l2_norm)
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("product_id", "weight")).alias("basket"))
    )


def _top_products(df: DataFrame, key: str, score_col: str, n: int) -> DataFrame:
    """Return the top ``n`` products per key, with their rank in ``place``.

    Scores are cast to single precision so that floating-point noise does not break ties.
    """
    window = Window.partitionBy(key).orderBy(
        F.col(score_col).cast("float").desc(), "product_id"
    )
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )
