"""Lossless CSV reading and writing, in the dialect of a quoted database export.

Files have a header and follow RFC 4180. An empty field is null, ``""`` is an empty string, and
``null`` is a literal string. Quoted fields may contain line breaks, so files are not splittable
and Spark reads each in a single task. Large exports should be split across many files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.sources.files import Location, join_path

# Corrupt record column: the raw text of a record that does not match the schema, otherwise null.
MALFORMED_RECORD = "malformed_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(
    df: DataFrame, output_dir: Location, rows_per_file: int = 2_000_000
) -> None:
    """Write ``df`` as CSV files to a new directory."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        join_path(output_dir)
    )


def read_csv(spark: SparkSession, location: Location, schema: StructType) -> DataFrame:
    """Read CSV files using ``schema`` plus a :data:`MALFORMED_RECORD` column.

    The read fails if a header does not match the schema.
    """
    return (
        spark.read.schema(
            StructType([*schema, StructField(MALFORMED_RECORD, StringType())])
        )
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord=MALFORMED_RECORD,
            # Empty fields are always null. Spark also reads any field equal to nullValue as null,
            # so use a random sentinel: the default would turn empty strings into nulls.
            nullValue=uuid.uuid4().hex,
        )
        .csv(join_path(location))
    )
