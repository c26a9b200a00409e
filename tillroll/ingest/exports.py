"""Import database CSV exports as typed source tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.skew import skew_join
from tillroll.sources.csv import MALFORMED_RECORD, read_csv
from tillroll.sources.files import Location, SharedFile, join_path
from tillroll.sources.outputs import output_folder, publish, require_distinct_locations
from tillroll.sources.schemas import ORDER_TABLES, TABLES
from tillroll.sources.tables import SourceError


def import_tables(
    spark: SparkSession, exports: Location, output: Location, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Import each table from ``<name>.csv`` or the CSV folder ``<name>``, overwriting old imports.

    ``output`` can then be used as the source of any job. Records that do not match the schema or
    lack a required value are written to ``<name>_quarantine`` instead.
    """
    require_distinct_locations(spark, exports, output)
    locations = {name: _find_export_path(spark, exports, name) for name in names}
    return {
        name: _import_table(spark, path, output, name)
        for name, path in locations.items()
    }


def import_order_exports(
    spark: SparkSession, source: Location, output: Location | None = None
) -> DataFrame:
    """Import both order table exports and return the full outer join of lines and dispatches.

    No cleaning is applied and unmatched rows from both sides are included, so the result can be
    reconciled with the source database.
    """
    folder = output_folder(spark, output, "csv-import")
    lines, dispatches = import_tables(spark, source, folder, ORDER_TABLES).values()
    # A full outer join cannot split a hot key, so union a skew-aware left join with an anti join.
    unmatched = dispatches.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    joined = skew_join(lines, dispatches, "order_id", "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _find_export_path(spark: SparkSession, exports: Location, name: str) -> str:
    for location in (join_path(exports, f"{name}.csv"), join_path(exports, name)):
        if SharedFile(spark, location).exists():
            return location
    raise SourceError(f"the export of {name} is missing from {exports}")


def _import_table(
    spark: SparkSession, location: str, output: Location, name: str
) -> DataFrame:
    spec = TABLES[name]
    records = read_csv(spark, location, spec.schema)
    is_invalid = reduce(
        or_, map(F.isnull, spec.required), F.isnotnull(MALFORMED_RECORD)
    )
    observation = Observation()
    observed = records.observe(observation, F.count_if(is_invalid).alias("unfit"))
    table = publish(observed.filter(~is_invalid).drop(MALFORMED_RECORD), output, name)
    # Avoid parsing the export a second time when it has no invalid records.
    quarantined = (
        records.filter(is_invalid) if observation.get["unfit"] else records.limit(0)
    )
    publish(quarantined, output, f"{name}_quarantine")
    return table
