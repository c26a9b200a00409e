"""Null sentinel handling for manually entered text, and case-insensitive sorting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

_BLANK_PATTERN = r"(?i)\A *+(null *+)?\z"


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, ``''`` or ``'null'``, ignoring case and outer spaces. Never null."""
    text = as_column(text)
    return text.isNull() | text.rlike(_BLANK_PATTERN)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return F.when(~is_blank(text), as_column(text))


def clean_sentinel(text: ColumnOrName, fill_null: bool = False) -> Column:
    """Replace the string ``'null'`` with ``''``, ignoring case but without trimming.

    If ``fill_null`` is set, SQL nulls are replaced too.
    """
    text = as_column(text)
    cleaned = F.when(F.lower(text) == "null", "").otherwise(text)
    return F.coalesce(cleaned, F.lit("")) if fill_null else cleaned


def case_insensitive_sort_key(text: ColumnOrName) -> Column:
    """Wrap ``text`` in a struct that sorts case-insensitively, then by code point.

    Spark's default collation is binary and would put ``BBQ`` before ``Bacon``.
    """
    return F.struct(F.lower(text).alias("folded"), as_column(text).alias("text"))


def concat_sorted(text: ColumnOrName, separator: str = ", ") -> Column:
    """Aggregate: concatenate a group's strings in alphabetical order, keeping duplicates.

    Nulls are skipped, and the result is null if there are no non-null values.
    """
    sorted_values = F.sort_array(F.collect_list(case_insensitive_sort_key(text)))[
        "text"
    ]
    return F.when(F.count(text) > 0, F.array_join(sorted_values, separator))
