"""File utilities for any file system Spark can read, using the Hadoop FileSystem API."""

import os
import uuid

from pyspark.sql import SparkSession

Location = str | os.PathLike


def join_path(base_dir: Location, *parts: str) -> str:
    """Join ``parts`` onto ``base_dir``, which may be a path or a URI."""
    return "/".join([os.fspath(base_dir).rstrip("/"), *parts])


class SharedFile:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: Location):
        self._spark = spark
        self._location = os.fspath(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def first_data_file(self) -> tuple[str, int, int] | None:
        """Return the path, size and mtime of the first non-hidden file at or under this path."""
        statuses = self._system.listFiles(self._path, True)
        while statuses.hasNext():
            status = statuses.next()
            if not status.getPath().getName().startswith((".", "_")):
                return (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
        return None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted matching names, excluding dotfiles. Empty if the directory is missing."""
        statuses = self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create this file containing ``text``. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        temp_file = SharedFile(
            self._spark, join_path(self._path.getParent().toString(), temp_name)
        )
        stream = self._system.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self._location} was written by another run")

    def remove(self) -> None:
        """Recursively delete this path now. Use only on paths created by this run."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this path on application exit. Use only on paths this run has just created."""
        self._system.deleteOnExit(self._path)
