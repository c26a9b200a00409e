"""Segmentation of restaurant customers by product preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillroll.operators.skew import skew_join
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, Tables, open_tables


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster customers into segments by running k-means on their taste vectors.

    A taste vector holds a customer's purchase count per product. It is L2-normalised so that
    segments reflect product mix rather than purchase volume.
    """
    vectors = materialize(_taste_vectors(open_tables(spark, source)), "tastes")
    if vectors.isEmpty():
        return vectors.select("customer_id", "items_bought", F.lit(0).alias("segment"))
    kmeans = KMeans(
        featuresCol="taste", predictionCol="segment", k=segments, seed=seed, maxIter=100
    )
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .select("customer_id", "items_bought", "segment")
    )


def _taste_vectors(tables: Tables) -> DataFrame:
    """Build each customer's L2-normalised ``taste`` vector.

    Row size is bounded by the menu size, even for a shared loyalty card.
    """
    product_index = F.row_number().over(Window.orderBy("product_id")) - 1
    products = tables["menu"].select("product_id", product_index.alias("position"))
    weights = F.transform(F.col("entries.count"), lambda count: count / F.col("length"))
    taste_vector = _sparse_vector(tables["menu"].count())
    return (
        skew_join(
            tables["restaurant_sales"].dropna(subset="customer_id"),
            products,
            "product_id",
        )
        .groupBy("customer_id", "position")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("items_bought"),
            F.sqrt(F.sum(F.col("count") ** 2)).alias("length"),
            F.sort_array(F.collect_list(F.struct("position", "count"))).alias(
                "entries"
            ),
        )
        .withColumns({"positions": F.col("entries.position"), "weights": weights})
        .select("customer_id", "items_bought", taste_vector.alias("taste"))
    )


def _sparse_vector(size: int) -> Column:
    """Build a sparse ML vector from the ``positions`` and ``weights`` columns.

    A JSON round trip is the only way to build one without leaving the JVM.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col("positions").alias("indices"),
        F.col("weights").alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]
