"""Filter or replicate documents according to an operator's per-document decisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, copies: Column, id_column: str = "doc_id"
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, according to its id's copy count in ``decisions``.

    ``copies`` is an integer or boolean expression. Rows with a null id or no matching decision are
    dropped. For duplicate ids, the counts are summed and distributed evenly across their rows.
    """
    totals_df = decisions.groupBy("doc_id").agg(
        F.sum(copies.cast("int")).alias("total")
    )
    keyed_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    id_window = Window.partitionBy("doc_id")
    row_number = F.row_number().over(id_window.orderBy("doc_id"))
    row_count = F.count("*").over(id_window)
    return (
        keyed_df.join(totals_df.filter(F.col("total") > 0), "doc_id")
        .withColumn(
            "own",
            F.floor((F.col("total") + row_count - row_number) / row_count).cast("int"),
        )
        .select("row", F.explode(F.array_repeat(F.lit(True), F.col("own"))))
        .select("row.*")
    )
