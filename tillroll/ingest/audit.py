"""Data quality checks to run on the source tables before reporting."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillroll.functions.measures import sum_or_zero
from tillroll.functions.text import is_blank
from tillroll.sources.schemas import BASE_TABLES
from tillroll.sources.tables import Source, SourceError, Tables, open_tables

# (table, column, referenced table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("restaurant_sales", "product_id", "menu"),
    ("customer_orders", "order_id", "runner_orders"),
    ("customer_orders", "pizza_id", "pizza_names"),
    ("runner_orders", "order_id", "customer_orders"),
    ("runner_orders", "runner_id", "runners"),
    ("pizza_recipes", "pizza_id", "pizza_names"),
)


def audit_source_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the nine base tables, register them as views, and profile their missing values.

    Schema and key violations raise :class:`SourceError`. Nulls, blank strings and unmatched
    foreign keys are expected in this data, so they are only reported, with one row per column.
    """
    tables = open_tables(spark, source)
    tables.require(BASE_TABLES)
    check_keys(tables)
    tables.register_views()
    profiles = _union_all(_profile_table(tables[name], name) for name in BASE_TABLES)
    unmatched = _union_all(_count_unmatched_keys(tables, *fk) for fk in FOREIGN_KEYS)
    return profiles.join(unmatched, ["table_name", "column_name"], "left")


def check_keys(tables: Tables) -> None:
    """Raise :class:`SourceError` on duplicate keys or nulls in required columns."""
    checks = []
    for name, spec in BASE_TABLES.items():
        for column in spec.required:
            nulls = tables[name].filter(F.isnull(column))
            checks.append(
                nulls.select(F.lit(f"{name}.{column} is null").alias("fault"))
            )
        if spec.key:
            duplicates = (
                tables[name].groupBy(spec.key).count().filter(F.col("count") > 1)
            )
            checks.append(
                duplicates.select(
                    F.lit(f"{name}.{spec.key} is repeated").alias("fault")
                )
            )
    violations = sorted(_union_all(checks).groupBy("fault").count().collect())
    if violations:
        raise SourceError(
            "; ".join(f"{message} ({count} found)" for message, count in violations)
        )


def _profile_table(df: DataFrame, name: str) -> DataFrame:
    """Compute row, null and blank counts for every column in a single scan."""

    def profile(field: StructField) -> Column:
        column = F.col(field.name)
        is_string = isinstance(field.dataType, StringType)
        is_blank_string = (
            column.isNotNull() & is_blank(column) if is_string else F.lit(False)
        )
        return F.struct(
            *_label_columns(name, field.name),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.count_if(is_blank_string).alias("blank_text_count"),
        )

    return df.agg(F.array(*map(profile, df.schema)).alias("counts")).select(
        F.inline("counts")
    )


def _count_unmatched_keys(
    tables: Tables, name: str, column: str, parent_table: str
) -> DataFrame:
    """Count rows whose non-null foreign key has no match in ``parent_table``.

    Both sides are reduced to distinct keys first, so a hot key cannot skew the join.
    """
    parent_keys = tables[parent_table].select(column)
    if BASE_TABLES[parent_table].key != column:
        parent_keys = parent_keys.distinct()
    key_counts = tables[name].dropna(subset=column).groupBy(column).count()
    orphans = key_counts.join(parent_keys, column, "left_anti")
    return orphans.agg(
        *_label_columns(name, column), sum_or_zero("count").alias("unmatched_count")
    )


def _label_columns(table: str, column: str) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name")]


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
