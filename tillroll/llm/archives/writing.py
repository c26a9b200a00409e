"""Write pages to WACZ archives with payload deduplication."""

import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.archives.records import Record, compute_digest, encode
from tillroll.llm.archives.zips import resolve_file_system
from tillroll.llm.support.scratch import store
from tillroll.llm.support.tasks import Batches, map_batches
from tillroll.llm.support.texts import chunk_batches, text_or_empty
from tillroll.operators.skew import skew_join
from tillroll.sources.files import Location, SharedFile, join_path

RECORD_ID_PREFIX = "urn:x-page:"

_WARC_NAME = "data.warc.gz"


def write_archives(
    pages: DataFrame,
    folder: Location,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per page to archives in an empty shared folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the largest
    id are written as responses, and the rest as revisits. The record id is ``urn:x-page:<id>``,
    which is also the fallback for a null URL. Null HTML becomes an empty payload, rows with a null
    id are dropped, and empty input produces no archives.

    Each task writes one archive to a hidden temporary file and renames it on completion, so an
    executor failure cannot leave a partial or duplicate archive.

    Returns one row per archive with its path (``archive``) and record count (``records``).
    """
    target = SharedFile(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    payloads_df = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("string").alias("url"),
        text_or_empty(html_column).cast("binary").alias("text"),
    )
    payloads_df = payloads_df.dropna(subset="page_id").withColumn(
        "content", F.unhex(F.sha2("text", 256))
    )
    duplicates_df = (
        payloads_df.filter(F.length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("original"))
        .filter(F.col("first") < F.col("original"))
    )
    joined_df = skew_join(
        payloads_df,
        store("shared-payloads", duplicates_df.drop("first")),
        "content",
        "left",
    )
    date = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(_write_archive, target.uri(), date)
    return store(
        "archives",
        map_batches(joined_df, write_partition, "archive string, records long"),
    )


def _write_archive(folder: str, date: datetime, batches: Batches) -> Batches:
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunk_batches(batches))
    if (first_page := next(pages, None)) is None:
        return
    fs, path = resolve_file_system(folder)
    name = f"part-{TaskContext.get().partitionId():05}.wacz"
    temp_path = join_path(path, f".draft-{uuid.uuid4().hex}")
    index: list[bytes] = []
    fs.create_dir(path)
    file = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    with file, zipfile.ZipFile(file, "w") as archive:
        resources = [
            _add_zip_member(
                archive,
                f"archive/{_WARC_NAME}",
                _encode_records(chain([first_page], pages), date, index),
            ),
            _add_zip_member(archive, "indexes/index.cdxj", sorted(index)),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_zip_member(archive, "datapackage.json", [json.dumps(manifest).encode()])
    fs.move(temp_path, join_path(path, name))
    yield pa.record_batch(
        {"archive": [join_path(folder, name)], "records": [len(index)]}
    )


def _add_zip_member(
    archive: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict[str, object]:
    """Write an uncompressed ZIP member and return its manifest entry."""
    digest, size = hashlib.sha256(), 0
    with archive.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _encode_records(
    pages: Iterable[dict], date: datetime, index: list[bytes]
) -> Iterator[bytes]:
    """Yield encoded WARC records, appending a CDXJ line for each to ``index``."""
    timestamp = f"{date:%Y%m%d%H%M%S}"
    offset = 0
    iso_date = f"{date:%Y-%m-%dT%H:%M:%SZ}"
    for page in pages:
        record = _build_record(page, iso_date)
        data = encode(record)
        location = {"filename": _WARC_NAME, "offset": offset, "length": len(data)}
        entry = json.dumps(
            {"url": record.url, "digest": record.payload_digest} | location
        )
        index.append(f"{_to_surt_key(record.url)} {timestamp} {entry}\n".encode())
        offset += len(data)
        yield data


def _build_record(page: dict, date: str) -> Record:
    record_id = f"{RECORD_ID_PREFIX}{page['page_id']}"
    payload = page["text"]
    is_revisit = page["original"] not in (None, page["page_id"])
    return Record(
        record_type="revisit" if is_revisit else "response",
        record_id=record_id,
        url=quote(page["url"] or record_id, safe=string.punctuation),
        date=date,
        refers_to=f"{RECORD_ID_PREFIX}{page['original']}" if is_revisit else None,
        payload_bytes=len(payload),
        payload_digest=compute_digest(payload),
        payload=None if is_revisit else payload,
    )


def _to_surt_key(url: str) -> str:
    """Return a SURT key that sorts by site: ``http://www.example.com/a`` -> ``com,example)/a``."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path
