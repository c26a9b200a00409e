"""Word- and byte-level deduplication of text that already appears in an earlier document."""

from tillroll.llm.repeats.passages import remove_repeated_passages
from tillroll.llm.repeats.strings import remove_repeated_strings

__all__ = ["remove_repeated_passages", "remove_repeated_strings"]
