"""Partition the source tables by month, so each month can be read or rebuilt independently."""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import date_of
from tillroll.operators.skew import skew_join
from tillroll.sources.files import Location, join_path
from tillroll.sources.outputs import (
    materialize,
    output_folder,
    publish,
    require_distinct_locations,
)
from tillroll.sources.schemas import BASE_TABLES, ORDER_TABLES, TABLES
from tillroll.sources.tables import FolderTables, Source, Tables, open_tables

UNDATED, UNDIVIDED = "unknown", "all"

_DATED_TABLES = ("restaurant_sales", *ORDER_TABLES)
_PERIOD_PATTERN = rf"\d{{4}}-(0[1-9]|1[0-2])|{UNDATED}|{UNDIVIDED}"


def build_warehouse(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    period: str | None = None,
) -> DataFrame:
    """Write the nine base tables partitioned by period and return per-partition counts.

    Sales and orders are partitioned by month. An order's lines and dispatch use the month of its
    earliest line. Rows without a date go to the ``unknown`` partition, and the other tables to
    ``all``. If ``period`` is given, such as ``2021-03``, only that partition is overwritten.
    ``output`` can be used as the source of any job. Raises ``RuntimeError`` if the written row
    counts do not match the source.
    """
    if period is not None and not re.fullmatch(_PERIOD_PATTERN, period):
        raise ValueError(
            f"a period is a month like 2021-03, {UNDATED} or {UNDIVIDED}: {period!r}"
        )
    tables = open_tables(spark, source)
    tables.require(BASE_TABLES)
    folder = output_folder(spark, output, "warehouse")
    if isinstance(tables, FolderTables):
        require_distinct_locations(spark, tables.location, folder)

    expected_counts = {}
    for name, rows in _with_periods(tables).items():
        if period is None:
            expected_counts[name] = tables[name].count()
            _write_table(rows, folder, name, is_empty=not expected_counts[name])
        elif (name in _DATED_TABLES) == (period != UNDIVIDED):
            period_rows = rows.filter(F.col("period") == period).drop("period")
            expected_counts[name] = period_rows.count()
            publish(
                period_rows.hint("rebalance"),
                join_path(folder, name),
                f"period={period}",
            )

    period_counts = [
        _count_by_period(read_warehouse_table(spark, folder, name), name)
        for name in BASE_TABLES
    ]
    summary = materialize(reduce(DataFrame.union, period_counts), "warehouse-contents")
    written = summary if period is None else summary.filter(F.col("period") == period)
    actual_counts = dict(written.groupBy("table_name").sum("row_count").collect())
    for name, count in expected_counts.items():
        if actual_counts.get(name, 0) != count:
            raise RuntimeError(
                f"{name} has {count} rows, but {actual_counts.get(name, 0)} were stored"
            )
    return summary


def read_warehouse_table(
    spark: SparkSession, warehouse: Location, name: str
) -> DataFrame:
    """Read a warehouse table with its ``period`` column, which supports partition pruning."""
    schema = f"{TABLES[name].schema.toDDL()}, period string"
    return spark.read.schema(schema).parquet(join_path(warehouse, name))


def _with_periods(tables: Tables) -> dict[str, DataFrame]:
    def to_period(date: Column) -> Column:
        return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))

    order_month = to_period(date_of(F.min("order_time"))).alias("period")
    orders = materialize(
        tables["customer_orders"].groupBy("order_id").agg(order_month), "months"
    )
    dfs = {
        name: tables[name].withColumn("period", F.lit(UNDIVIDED))
        for name in BASE_TABLES
    }
    sales = tables["restaurant_sales"]
    dfs["restaurant_sales"] = sales.withColumn("period", to_period(F.col("order_date")))
    for name in ORDER_TABLES:
        joined = skew_join(tables[name], orders, "order_id", "left")
        dfs[name] = joined.fillna(UNDATED, "period")
    return dfs


def _write_table(rows: DataFrame, folder: str, name: str, is_empty: bool) -> None:
    writer = (
        rows.hint("rebalance", "period").write.mode("overwrite").partitionBy("period")
    )
    writer.option("partitionOverwriteMode", "static").parquet(join_path(folder, name))
    if is_empty:
        # An empty partitioned write produces no data files, so write one to preserve the schema.
        period = UNDATED if name in _DATED_TABLES else UNDIVIDED
        publish(rows.drop("period"), join_path(folder, name), f"period={period}")


def _count_by_period(rows: DataFrame, name: str) -> DataFrame:
    order_count = (
        F.count_distinct("order_id")
        if name in ORDER_TABLES
        else F.lit(None).cast("bigint")
    )
    by_period = rows.groupBy(F.lit(name).alias("table_name"), "period")
    return by_period.agg(
        F.count("*").alias("row_count"), order_count.alias("order_count")
    )
