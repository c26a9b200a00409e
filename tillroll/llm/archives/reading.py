"""Read records directly from archives using the byte ranges in their indexes."""

import json
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.archives import zips
from tillroll.llm.archives.records import decode
from tillroll.llm.archives.zips import ArchiveError
from tillroll.llm.support.tasks import Batches, arrow_schema, map_batches
from tillroll.sources.files import Location

# Input split size. Records that start in the same split of an archive are read by one task.
SPLIT_BYTES = 4 << 20

_ENTRIES_PER_BATCH = 10_000
_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_ENTRY_SCHEMA = "archive string, url string, offset long, length long"
_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, url string, date string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def find_archives(spark: SparkSession, folder: Location) -> DataFrame:
    """Recursively list the ``.wacz`` files in a folder, with their URIs in column ``archive``."""
    options = {"pathGlobFilter": "*.wacz", "recursiveFileLookup": True}
    files = spark.read.load(str(folder), "binaryFile", **options)
    return files.select(F.col("path").alias("archive"))


def read_archives(archives: DataFrame, where: Column | None = None) -> DataFrame:
    """Read all indexed records from the files in column ``archive``, without extracting them.

    ``where`` is a predicate on ``url`` that is pushed down to the index, so non-matching records
    are never read. Returns ``archive``, ``offset`` and the fields of a :class:`.Record`. Large
    archives are split across tasks. Null paths are skipped and duplicates are read once. Raises
    :class:`.ArchiveError` for a corrupt archive, a ZIP-compressed WARC member or a missing index.
    """
    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows are tiny but expensive to process, so pin the partition count to prevent coalescing.
    paths = (
        archives.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .distinct()
    )
    entries = map_batches(paths, _list_entries, _ENTRY_SCHEMA)
    filtered = entries if where is None else entries.filter(where)
    splits = filtered.select("archive", "offset", "length").withColumn(
        "split", F.floor(F.col("offset") / SPLIT_BYTES)
    )
    partitioned = splits.repartition(num_partitions, "archive", "split")
    return map_batches(
        partitioned.sortWithinPartitions("archive", "offset"),
        _read_ranges,
        _RECORD_SCHEMA,
    )


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    filesystem, path = zips.resolve_file_system(archive)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except ArchiveError as error:
            raise ArchiveError(f"{archive}: {error}") from error


def _list_entries(batches: Batches) -> Batches:
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        with _open_archive(archive) as file:
            entries = (
                {"archive": archive} | entry for entry in _read_index_entries(file)
            )
            while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema(_ENTRY_SCHEMA))


def _read_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    members = zips.read_members(file)
    warcs = {
        m.name.removeprefix("archive/"): m
        for m in members
        if m.name.startswith("archive/")
    }
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise ArchiveError("there is no index")
    for index in indexes:
        chunks = zips.stream(file, index)
        for line in _split_lines(
            _decompress_gzip(chunks) if index.name.endswith(".gz") else chunks
        ):
            if line.strip() and not line.startswith(b"!"):
                yield _parse_index_line(line, warcs)


def _parse_index_line(line: bytes, warcs: dict[str, zips.Member]) -> dict:
    try:
        entry = json.loads(line.split(b" ", 2)[2])
        warc = warcs[entry["filename"]]
        offset = int(entry["offset"])
        length = int(entry["length"])
    except (LookupError, ValueError) as error:
        raise ArchiveError(f"an index line leads nowhere: {line[:200]!r}") from error
    if warc.method != zips.STORED or not 0 <= offset <= warc.size - length:
        raise ArchiveError(f"{warc.name} has no stored record at {offset}")
    return {"url": entry.get("url"), "offset": warc.offset + offset, "length": length}


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a multi-member gzip stream, the format used by compressed indexes."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _split_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _read_ranges(batches: Batches) -> Batches:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (archive, _), split in groupby(entries, itemgetter("archive", "split")):
        rows = []
        with _open_archive(archive) as file:
            for group in _group_contiguous_entries(split):
                start, end = (
                    group[0]["offset"],
                    group[-1]["offset"] + group[-1]["length"],
                )
                data = file.read_at(end - start, start)
                for entry in group:
                    pos = entry["offset"] - start
                    rows.append(
                        entry | decode(data[pos : pos + entry["length"]])._asdict()
                    )
        yield pa.RecordBatch.from_pylist(rows, arrow_schema(_RECORD_SCHEMA))


def _group_contiguous_entries(entries: Iterable[dict]) -> list[list[dict]]:
    """Group entries with contiguous byte ranges, so each group can be fetched in one request."""
    groups: list[list[dict]] = []
    end = None
    for entry in entries:
        if entry["offset"] != end:
            groups.append([])
        groups[-1].append(entry)
        end = entry["offset"] + entry["length"]
    return groups
