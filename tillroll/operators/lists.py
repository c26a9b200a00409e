"""Operators for ID array columns: lookups and bill-of-materials expansion."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.operators.skew import skew_join

# Lookup tables are embedded in the query plan. This limit far exceeds any menu but is only a few MB.
MAX_LOOKUP_ROWS = 100_000


def explode_lookup(
    df: DataFrame, ids: ColumnOrName, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Explode ``ids`` and join to ``lookup_df`` on ``key``, dropping unmatched IDs."""
    # A plain explode makes Spark add a size filter, which parses the list a second time.
    return skew_join(df.withColumn(key, F.explode_outer(ids)), lookup_df, key)


class NameLookup:
    """Resolve arrays of IDs to names from a static lookup table, without a join.

    Each ID is encoded as the *rank* of its name, so sorts and comparisons use small integers.
    Names are ordered case-insensitively, then by code point, with nulls first. Each name also
    has a rank for its variant prefixed with ``mark``.
    """

    def __init__(self, lookup_df: DataFrame, key: str, name: str, mark: str = ""):
        names_by_id = dict(lookup_df.select(key, name).take(MAX_LOOKUP_ROWS + 1))
        if len(names_by_id) > MAX_LOOKUP_ROWS:
            raise ValueError(
                f"a table of over {MAX_LOOKUP_ROWS} {name}s is no lookup table"
            )
        names = set(names_by_id.values()) - {None}
        labels = sorted(
            names | {mark + label for label in names}, key=lambda s: (s.lower(), s)
        )
        ranks = {label: rank for rank, label in enumerate([None, *labels])}
        self._texts = _array_literal(list(ranks), "string")
        self._marked = _array_literal(
            [0, *(ranks.get(mark + label) for label in labels)], "int"
        )
        self._rank_of = _id_lookup(
            {item_id: ranks[label] for item_id, label in names_by_id.items()}
        )

    def ranks(self, ids: ColumnOrName) -> Column:
        """Map an array of IDs to ascending ranks. Unknown IDs become nulls and sort first."""
        return F.sort_array(F.transform(ids, self._rank_of))

    def name(self, rank: Column) -> Column:
        return self._texts[rank]

    def marked(self, rank: Column) -> Column:
        return self._marked[rank]

    def listed(self, ranks: Column, separator: str) -> Column:
        """Concatenate the non-null names for ``ranks``, or return null if there are none."""
        names = F.array_join(
            F.transform(ranks, lambda rank: self.name(rank)), separator
        )
        return F.when(F.array_max(ranks) > 0, names)


def row_lookup(lookup_df: DataFrame, key: str) -> Callable[[Column], Column]:
    """Build a function mapping an ID to its rows in a lookup table embedded in the query plan."""
    rows = lookup_df.take(MAX_LOOKUP_ROWS + 1)
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError(f"a table of over {MAX_LOOKUP_ROWS} {key}s is no lookup table")
    rows_by_id: dict[int, list[dict]] = {}
    for row in rows:
        rows_by_id.setdefault(row[key], []).append(row.asDict())
    get_index = _id_lookup({item_id: index for index, item_id in enumerate(rows_by_id)})
    lookup_array = _array_literal(
        list(rows_by_id.values()), f"array<{lookup_df.schema.simpleString()}>"
    )
    return lambda item_id: lookup_array[get_index(item_id)]


def expand_components(
    df: DataFrame,
    standard_col: str,
    removed_col: str,
    added_col: str,
    output_col: str,
    remove_added: bool = False,
) -> DataFrame:
    """Explode to one row per component: standard IDs, minus removed IDs, plus added IDs.

    Duplicate IDs are preserved and null arrays are treated as empty. With ``remove_added``,
    removals also apply to additions. ``output_col`` is null for removed components and for rows
    without components, so no input row is dropped.
    """
    standard_ids = F.coalesce(standard_col, F.array())
    added_ids = F.coalesce(added_col, F.array())
    exploded = df.select(
        "*",
        F.posexplode_outer(F.concat(standard_ids, added_ids)).alias(
            "_position", output_col
        ),
    )
    is_removed = F.array_contains(removed_col, F.col(output_col))
    if not remove_added:
        is_removed = (F.col("_position") < F.size(standard_ids)) & is_removed
    component_id = F.when(is_removed, None).otherwise(F.col(output_col))
    return exploded.withColumn(output_col, component_id).drop(
        "_position", standard_col, removed_col, added_col
    )


def _id_lookup(mapping: Mapping[int, int]) -> Callable[[Column], Column]:
    """Build a function mapping an ID to its integer value, or to null if the ID is unknown.

    Spark map lookups are linear scans, so small IDs are used as array indexes instead.
    """
    if not all(
        item_id is not None and 0 <= item_id < MAX_LOOKUP_ROWS for item_id in mapping
    ):
        keys = _array_literal(list(mapping), "long")
        values = _array_literal(list(mapping.values()), "int")
        return lambda item_id: F.map_from_arrays(keys, values)[item_id]
    max_id = max(mapping, default=0)
    lookup_array = _array_literal(
        [mapping.get(item_id) for item_id in range(max_id + 1)], "int"
    )
    return lambda item_id: F.when(
        (item_id >= 0) & (item_id <= max_id), lookup_array[item_id.cast("int")]
    )


def _array_literal(items: list, dtype: str) -> Column:
    """Build an array literal with a single JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(items)), f"array<{dtype}>")
