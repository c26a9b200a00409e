"""Manifest that tracks which results a report run has completed.

    <output>/_manifest/000003/run.txt          the run ID
    <output>/_manifest/000003/<result>.json    written once that result is complete

Only the latest run is read. A new run is registered before it overwrites any output, so a result
that is being rewritten is never listed as complete.
"""

import json
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillroll.sources.files import SharedFile, join_path


class ManifestEntry(NamedTuple):
    """Metadata for one published result."""

    result_name: str
    report: str
    row_count: int


class Manifest:
    """Run manifest. Resumes the latest run if ``run_id`` matches, otherwise starts a new one."""

    def __init__(self, spark: SparkSession, output: str, run_id: str):
        self._spark = spark
        self._output = output
        run_dirs = SharedFile(spark, join_path(output, "_manifest")).names()
        self._run = int(run_dirs[-1]) if run_dirs else 0
        run_id_file = self._file("run.txt")
        if not (run_id_file.exists() and run_id_file.read_text() == run_id):
            self._run += 1
            self._file("run.txt").create(run_id)

    def finished(self, result_name: str) -> ManifestEntry | None:
        """Return a result's entry if this run completed it and its ``_SUCCESS`` marker exists."""
        entry_file = self._file(f"{result_name}.json")
        success_marker = SharedFile(
            self._spark, join_path(self._output, result_name, "_SUCCESS")
        )
        if entry_file.exists() and success_marker.exists():
            return ManifestEntry(**json.loads(entry_file.read_text()))
        return None

    def record(self, entry: ManifestEntry) -> None:
        """Record a fully written result, unless it is already in the manifest."""
        entry_file = self._file(f"{entry.result_name}.json")
        if not entry_file.exists():
            entry_file.create(json.dumps(entry._asdict()))

    def _file(self, name: str) -> SharedFile:
        return SharedFile(
            self._spark, join_path(self._output, "_manifest", f"{self._run:06}", name)
        )
