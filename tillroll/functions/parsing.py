"""Parsers for manually entered text. Malformed input yields null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.functions.text import is_blank

MEASURE_TYPE = "decimal(5,2)"


def _build_number_range_regex(max_value: int) -> str:
    """Build a regex matching integers from 0 to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    shorter_pattern = rf"\d{{1,{len(digits) - 1}}}"
    same_length_patterns = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return rf"(?=\d)0*(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"


# The regex rejects ids that overflow bigint, so there are no nulls to filter out after the cast.
# That filter would need a lambda, which disables whole-stage code generation for the projection.
_ID_TOKEN_PATTERN = rf"(?<![^,]){_build_number_range_regex(2**63 - 1)}(?![^,])"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _remove_substring(text: ColumnOrName, substring: str) -> Column:
    return F.replace(text, F.lit(substring))


def parse_measure(
    text: ColumnOrName, unit: str = "km", dtype: str = MEASURE_TYPE
) -> Column:
    """Parse a number with an optional, case-sensitive unit: ``'6.425 km'`` yields 6.43."""
    return _remove_substring(_remove_substring(text, unit), " ").try_cast(dtype)


def extract_first_integer(text: ColumnOrName) -> Column:
    """Extract the first integer: ``'about 25mins'`` yields 25 and ``'1.5 hours'`` yields 1."""
    return F.regexp_substr(text, F.lit(r"\d+")).try_cast("bigint")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; otherwise return null."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def parse_ids(text: ColumnOrName) -> Column:
    """Parse comma-separated ids into an array, preserving order and duplicates. Never null.

    Spaces are removed, and tokens that are not non-negative integers are skipped:
    ``'07, 7,none,'`` yields ``[7, 7]``.
    """
    text = as_column(text)
    tokens = F.regexp_extract_all(
        _remove_substring(text, " "), F.lit(_ID_TOKEN_PATTERN), 0
    )
    # Most lists are blank, and skipping the regex for them halves the cost of parsing.
    is_populated = (text != "") & (text != "null")
    return F.when(is_populated, tokens).otherwise(F.array()).cast("array<bigint>")


def count_bad_tokens(text: ColumnOrName, ids: ColumnOrName) -> Column:
    """Count the tokens in ``text`` that were not parsed into ``ids``; 0 for a blank list."""
    token_count = F.length(text) - F.length(_remove_substring(text, ",")) + 1
    return F.when(is_blank(text), 0).otherwise(token_count - F.size(ids))


def format_ids(ids: ColumnOrName) -> Column:
    """Format ids as a canonical string: sorted ascending and comma-separated, without spaces."""
    return F.array_join(F.sort_array(ids).cast("array<string>"), ",")
