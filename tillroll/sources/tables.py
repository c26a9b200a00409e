"""Load source tables by name from a Parquet folder, a catalog database or DataFrames."""

import copy
import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillroll.sources.files import Location, SharedFile, join_path
from tillroll.sources.outputs import materialize
from tillroll.sources.schemas import BASE_TABLES, TABLES

CATALOG_PREFIX = "catalog:"


class SourceError(ValueError):
    """A source table is missing, has an incompatible schema, or violates its key constraint."""


class Tables(ABC):
    """Source tables by name. ``tables["menu"]`` has exactly the declared columns and types."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._loaded: dict[str, DataFrame] = {}
        self._stored: dict[Callable, DataFrame] | None = None
        self._storing = Lock()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self._load(name)
        return self._loaded[name]

    def require(self, names: Iterable[str]) -> None:
        """Eagerly validate the named tables and report all failures in a single error."""
        errors = []
        for name in names:
            try:
                self[name]
            except SourceError as error:
                errors.append(str(error))
        if errors:
            raise SourceError("; ".join(errors))

    def register_views(self, names: Iterable[str] = BASE_TABLES) -> None:
        """Make the named tables available to ``spark.sql`` as temporary views."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def storing(self) -> "Tables":
        """Return a copy with :meth:`stored` enabled, to share results across a run's analyses."""
        tables = copy.copy(self)
        tables._stored, tables._storing = {}, Lock()
        return tables

    def stored(
        self,
        build_fn: Callable[["Tables"], DataFrame],
        write_fn: Callable[[DataFrame, str], DataFrame] = materialize,
    ) -> DataFrame | None:
        """Return the result of ``build_fn``, materialized to a scratch table on first use.

        Return ``None`` unless enabled by :meth:`storing`, as a single analysis would not benefit.
        """
        if self._stored is None:
            return None
        with self._storing:
            if build_fn not in self._stored:
                self._stored[build_fn] = write_fn(build_fn(self), build_fn.__name__)
            return self._stored[build_fn]

    def version(self, names: Iterable[str]) -> str:
        """Return a fingerprint of the named tables, or a random one if changes are undetectable."""
        return uuid.uuid4().hex

    @abstractmethod
    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as an append-only stream, starting from its first row."""

    @abstractmethod
    def _load(self, name: str) -> DataFrame:
        """Load and validate one table."""


class FolderTables(Tables):
    """Parquet files or folders named ``<name>.parquet`` or ``<name>`` in one location."""

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark)
        self.location = os.fspath(location)

    def version(self, names: Iterable[str]) -> str:
        paths = [self._path(name) for name in names]
        files = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files.agg(F.hex(digest)).first()[0]

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        path = self._path(name)
        if not SharedFile(self.spark, path).is_folder():
            # File streams require a directory or glob, so convert a single file's path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return _read_with_declared_schema(reader, name, path)

    def _load(self, name: str) -> DataFrame:
        return _read_with_declared_schema(self.spark.read, name, self._path(name))

    def _path(self, name: str) -> str:
        """Resolve a table's path and validate its stored schema."""
        for path in (
            join_path(self.location, f"{name}.parquet"),
            join_path(self.location, name),
        ):
            candidate = SharedFile(self.spark, path)
            if candidate.exists():
                check_schema(
                    name, _stored_schema(self.spark, path, candidate.first_data_file())
                )
                return path
        raise SourceError(f"table {name} is missing from {self.location}")


class CatalogTables(Tables):
    """Tables or views in one database of the session's catalog."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self._database = database

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return conform_to_schema(name, reader.table(self._qualified(name)))

    def _load(self, name: str) -> DataFrame:
        return conform_to_schema(name, self.spark.table(self._qualified(name)))

    def _qualified(self, name: str) -> str:
        qualified_name = f"{self._database}.{name}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise SourceError(f"table {name} is missing from database {self._database}")
        return qualified_name


class FrameTables(Tables):
    """Source tables backed by caller-supplied DataFrames."""

    def __init__(self, spark: SparkSession, dataframes: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._frames = dataframes

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        if not self[name].isStreaming:
            raise SourceError(f"the DataFrame given for {name} is not a stream")
        return self[name]

    def _load(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise SourceError(f"table {name} is missing from the given DataFrames")
        return conform_to_schema(name, self._frames[name])


Source = Location | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Bind the table names to a Parquet folder, ``"catalog:<database>"`` or named DataFrames."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return FrameTables(spark, source)
    location = os.fspath(source)
    if location.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, location.removeprefix(CATALOG_PREFIX))
    return FolderTables(spark, location)


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate ``df`` against table ``name``, then select and cast the declared columns."""
    check_schema(name, df.schema)
    return df.select(
        *[F.col(field.name).cast(field.dataType) for field in TABLES[name].schema]
    )


def check_schema(name: str, actual_schema: StructType) -> None:
    """Raise :class:`SourceError` if a declared column is missing or has an incompatible type.

    Reading with a declared schema would otherwise fill a missing column with nulls.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in TABLES[name].schema:
        dtype = actual_types.get(field.name)
        if dtype is None:
            errors.append(f"column {name}.{field.name} is missing")
        elif not _is_compatible_type(dtype, field.dataType):
            expected = field.dataType.simpleString()
            errors.append(
                f"column {name}.{field.name} is {dtype.simpleString()}, not {expected}"
            )
    if errors:
        raise SourceError("; ".join(errors))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Accept exact matches, narrower numeric types and timestamps written as UTC-adjusted."""
    if isinstance(expected, LongType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, DecimalType) and isinstance(actual, DecimalType):
        return (
            0 <= expected.scale - actual.scale <= expected.precision - actual.precision
        )
    if isinstance(expected, TimestampNTZType):
        return isinstance(actual, TimestampNTZType | TimestampType)
    return actual == expected


def _read_with_declared_schema(
    reader: DataFrameReader | DataStreamReader, name: str, path: str
) -> DataFrame:
    """Read Parquet and restore the declared column order, as Spark puts partition columns last."""
    schema = TABLES[name].schema
    return reader.schema(schema).parquet(path).select(*schema.names)


@lru_cache(maxsize=256)
def _stored_schema(
    spark: SparkSession, path: str, data_file: tuple | None
) -> StructType:
    """Infer the Parquet schema, cached per ``data_file`` as reading a footer runs a Spark job."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        raise SourceError(f"{path} holds no Parquet table") from error
