"""Web archives: WARC records, packaged with their index in ZIP files (WACZ)."""

from tillroll.llm.archives.reading import find_archives, read_archives
from tillroll.llm.archives.writing import write_archives
from tillroll.llm.archives.zips import ArchiveError

__all__ = ["ArchiveError", "find_archives", "read_archives", "write_archives"]
