"""Keyed Parquet tables with exactly-once batch updates.

Plain Parquet has no ``MERGE``, so each batch writes only its changed rows to new folders (parts),
followed by a small commit file listing the parts of every table. Readers use the latest commit, so
they never see a partial batch and an interrupted batch needs no rollback. A store supports only
one writer at a time.

    <store>/_commits/00000002-<batch id>.json
    <store>/<table>/<part>/*.parquet
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField, StructType

from tillroll.operators.ranking import top_per_group
from tillroll.sources.files import Location, SharedFile, join_path

# Compact a table's newest parts once its part count exceeds this limit.
MAX_PARTS = 8
# Maximum first-key ranges scanned per lookup. A single late row adds only one narrow range.
MAX_LOOKUP_RANGES = 64
# Parquet skips data at page level, so smaller pages reduce the extra rows a lookup reads.
PAGE_ROWS = 2_000

_MATCHED = "_matched"
_REMOVED = "_removed"


@dataclass(frozen=True)
class KeyedTable:
    """A table whose rows are unique by ``keys``, using null-safe equality.

    Files are sorted by the first key. If it is a date or an integer, lookups skip data outside
    the batch's key ranges.

    In an ``additive`` table, batches append increments without reading existing rows. Increments
    are summed on read or compaction, except for columns in ``largest``, which take the maximum.
    """

    name: str
    keys: tuple[str, ...]
    columns: str
    additive: bool = False
    largest: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class _Part(NamedTuple):
    folder: str
    size: int


class Store:
    """The keyed tables in one folder, as of the latest commit this instance loaded or wrote."""

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = join_path(folder)
        commits = self._file("_commits").names()
        self.batches = [
            unquote(name.partition("-")[2].removesuffix(".json")) for name in commits
        ]
        manifest = (
            json.loads(self._file("_commits", commits[-1]).read_text())
            if commits
            else {}
        )
        self._parts = {
            name: [_Part(*part) for part in parts] for name, parts in manifest.items()
        }

    def has(self, table: KeyedTable) -> bool:
        """Return whether any batch has written to ``table``."""
        return table.name in self._parts

    def read(self, table: KeyedTable, predicate: Column | None = None) -> DataFrame:
        """Return the current rows of ``table``.

        ``predicate`` is pushed down to the scan, before row versions are merged. If it matches one
        version of a row, it must match all later versions. Filtering on keys is always safe.
        """
        if not self.has(table):
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in table.schema
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        latest = self._newest_versions(table, self._parts[table.name], predicate)
        return latest.filter(~F.col(_REMOVED)).drop(_REMOVED)

    def apply(
        self, batch_id: str, update_fn: Callable[["Transaction"], object]
    ) -> bool:
        """Run ``update_fn`` and commit its writes. Return False for an already applied batch."""
        if batch_id in self.batches:
            return False
        transaction = Transaction(self)
        try:
            update_fn(transaction)
            parts = self._parts | {
                table.name: self._extended(table, rows)
                for table, rows in transaction.changes.items()
            }
        finally:
            transaction.release()
        if self._file("_commits").names(f"{self._next_number}-*"):
            raise FileExistsError(
                f"another run has committed to {self.folder} meanwhile"
            )
        commit = self._file(
            "_commits", f"{self._next_number}-{quote(batch_id, safe='')}.json"
        )
        commit.create(json.dumps(parts))
        self._parts = parts
        self.batches.append(batch_id)
        return True

    def retired_folders(self) -> list[str]:
        """List folders that no future commit will reference, for a retention job to delete.

        The store never deletes them itself, since a reader may still be using an earlier commit.
        """
        active_folders = {
            part.folder for parts in self._parts.values() for part in parts
        }
        return [
            join_path(self.folder, table, name)
            for table in self._parts
            for name in self._file(table).names()
            if name < self._next_number and join_path(table, name) not in active_folders
        ]

    @property
    def _next_number(self) -> str:
        """The zero-padded sequence number that prefixes the next commit and its parts."""
        return f"{len(self.batches):08}"

    def _extended(self, table: KeyedTable, rows: DataFrame) -> list[_Part]:
        """Write ``rows`` as a new part, compact if needed, and return the table's parts.

        Compaction stops at a part larger than all newer parts combined, so a large part is
        rewritten only after at least as much new data has accumulated.
        """
        parts = [*self._parts.get(table.name, []), self._write(table, rows)]
        if len(parts) <= MAX_PARTS:
            return parts
        cutoff = len(parts) - 2
        while cutoff and parts[cutoff - 1].size <= sum(
            part.size for part in parts[cutoff:]
        ):
            cutoff -= 1
        compacted = self._newest_versions(table, parts[cutoff:])
        if not cutoff:
            compacted = compacted.filter(~F.col(_REMOVED))
        return [
            *parts[:cutoff],
            self._write(table, compacted.repartitionByRange(*table.keys)),
        ]

    def _write(self, table: KeyedTable, rows: DataFrame) -> _Part:
        folder = join_path(table.name, f"{self._next_number}-{uuid.uuid4().hex[:12]}")
        writer = rows.sortWithinPartitions(*table.keys).write
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            join_path(self.folder, folder)
        )
        return _Part(folder, self._file(folder).size())

    def _newest_versions(
        self, table: KeyedTable, parts: Sequence[_Part], predicate: Column | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{table.columns}, {_REMOVED} boolean")
        scans = [reader.parquet(join_path(self.folder, part.folder)) for part in parts]
        base, *deltas = (
            scans if predicate is None else [scan.filter(predicate) for scan in scans]
        )
        if not deltas:
            return base
        if table.additive:
            return _apply_increments(table, reduce(DataFrame.union, deltas, base))
        changes = reduce(
            DataFrame.union,
            [scan.withColumn("_part", F.lit(i)) for i, scan in enumerate(deltas)],
        )
        latest = top_per_group(changes, table.keys, [F.desc("_part")]).drop("_part")
        return _null_safe_join(base, changes, table.keys, "left_anti").union(latest)

    def _file(self, *names: str) -> SharedFile:
        return SharedFile(self.spark, join_path(self.folder, *names))


class Transaction:
    """One batch's view of a store: reads see the last commit, and each table can change once."""

    def __init__(self, store: Store):
        self.store = store
        self.changes: dict[KeyedTable, DataFrame] = {}
        self._cached: list[DataFrame] = []

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows`` until the batch ends."""
        if not rows.is_cached:
            self._cached.append(rows.persist())
        return rows

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()

    def lookup(self, table: KeyedTable, probe: DataFrame) -> DataFrame:
        """Return stored rows matching ``probe`` on the key columns it shares with ``table``."""
        if not self.store.has(table):
            return self.store.read(table)
        keys = [key for key in table.keys if key in probe.columns]
        candidates = self.store.read(
            table, _range_pushdown_filter(self.cache(probe), keys[0])
        )
        return _null_safe_join(candidates, probe, keys, "left_semi")

    def upsert(
        self, table: KeyedTable, rows: DataFrame, remove: Column | None = None
    ) -> None:
        """Upsert ``rows``, one per key, or append them as increments to an additive table.

        For non-additive tables, rows matching ``remove`` delete their key instead.
        """
        if table in self.changes:
            raise ValueError(f"this batch has already changed {table.name}")
        columns = [F.col(field.name).cast(field.dataType) for field in table.schema]
        is_tombstone = (
            F.lit(False) if remove is None else F.coalesce(remove, F.lit(False))
        )
        self.changes[table] = rows.select(*columns, is_tombstone.alias(_REMOVED))

    def mark_new(self, seen: KeyedTable, rows: DataFrame) -> DataFrame:
        """Add an ``is_new`` flag to ``rows`` (one per key of ``seen``) and record the new keys.

        This keeps distinct counts exact when the same key appears in multiple batches.
        """
        existing = self.lookup(seen, self.cache(rows))
        is_new = F.isnull(_MATCHED).alias("is_new")
        flagged = self.cache(
            _null_safe_join(rows, existing, seen.keys, "left").select(
                *rows.columns, is_new
            )
        )
        self.upsert(seen, flagged.filter("is_new"))
        return flagged

    def added_to_stored(self, table: KeyedTable, increments: DataFrame) -> DataFrame:
        """Return the stored totals plus ``increments``, for the keys in ``increments`` only."""
        if not self.store.has(table):
            return increments
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in table.keys
        ]
        existing = self.lookup(table, increments).select(*increments.columns)
        return existing.union(increments).groupBy(*table.keys).agg(*sums)


def _apply_increments(table: KeyedTable, increments: DataFrame) -> DataFrame:
    def aggregate_field(field: StructField) -> Column:
        agg_fn = F.max if field.name in table.largest else F.sum
        return agg_fn(field.name).cast(field.dataType).alias(field.name)

    value_fields = [field for field in table.schema if field.name not in table.keys]
    totals = increments.groupBy(*table.keys).agg(*map(aggregate_field, value_fields))
    return totals.select(*table.schema.names, F.lit(False).alias(_REMOVED))


def _range_pushdown_filter(probe: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate covering every value of ``key`` in ``probe``."""
    key_col = F.col(key)
    dtype = probe.schema[key].dataType
    if not isinstance(dtype, DateType | IntegralType):
        return F.lit(True)
    numeric_key = (
        F.unix_date(key_col) if isinstance(dtype, DateType) else key_col
    ).cast("double")
    low, high = probe.agg(F.min(numeric_key), F.max(numeric_key)).first()
    bucket = F.width_bucket(numeric_key, F.lit(low), F.lit(high), MAX_LOOKUP_RANGES - 1)
    ranges = (
        probe.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    return reduce(
        or_, [key_col.between(start, end) for _, start, end in ranges], key_col.isNull()
    )


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to the key columns of ``other`` using null-safe equality."""
    other_keys = [F.col(key).alias(f"_other_{key}") for key in keys]
    conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return rows.join(
        other.select(*other_keys, F.lit(True).alias(_MATCHED)), conditions, how
    )
