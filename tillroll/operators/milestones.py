"""Compare dated events with one milestone per key, such as a customer's join date.

Events may be counted rows (see :mod:`.repeats`). Results are always individual rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.operators.ranking import top_per_group
from tillroll.operators.repeats import (
    COUNT,
    collapse_duplicates,
    expand_counts,
    expand_counts_locally,
    has_counts,
)
from tillroll.operators.skew import skew_join

Direction = Literal["forward", "backward"]


@dataclass(frozen=True)
class Timeline:
    """Column names for the join ``key``, the event date (``day``) and the ``milestone`` date."""

    key: str
    day: str
    milestone: str

    def lies(self, direction: Direction, inclusive: bool) -> Column:
        """Check if an event is on the given side of its milestone; null if either date is null."""
        event_date = F.col(self.day)
        milestone_date = F.col(self.milestone)
        if direction == "forward":
            return (
                event_date >= milestone_date
                if inclusive
                else event_date > milestone_date
            )
        if direction == "backward":
            return (
                event_date <= milestone_date
                if inclusive
                else event_date < milestone_date
            )
        raise ValueError(
            f"direction must be 'forward' or 'backward', not {direction!r}"
        )


def nearest_to_milestone(
    events: DataFrame,
    milestones: DataFrame,
    timeline: Timeline,
    direction: Direction,
    inclusive: bool,
    tie_break: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return each key's events nearest to its milestone in ``direction`` (an as-of join).

    Returns all events on the nearest date, or only the first in ``tie_break`` order if given.
    """
    key = timeline.key
    date_filter = timeline.lies(direction, inclusive)
    order_by = [
        F.asc(timeline.day) if direction == "forward" else F.desc(timeline.day),
        *tie_break,
    ]
    if tie_break:
        candidates = _with_milestones(events, milestones, key, "inner").filter(
            date_filter
        )
        return top_per_group(candidates, [key], order_by).select(*_data_columns(events))
    candidates = collapse_duplicates(events).join(milestones, key).filter(date_filter)
    nearest = top_per_group(candidates, [key], order_by, ties=True)
    return expand_counts(nearest.select(*_data_columns(events), COUNT))


def flag_since(
    events: DataFrame, milestones: DataFrame, timeline: Timeline, output_col: str
) -> DataFrame:
    """Add a flag that is true for events on or after their milestone and false for all others."""
    is_on_or_after = F.coalesce(timeline.lies("forward", inclusive=True), F.lit(False))
    joined = _with_milestones(events, milestones, timeline.key, "left")
    flagged = joined.select(*events.columns, is_on_or_after.alias(output_col))
    return expand_counts_locally(flagged) if has_counts(events) else flagged


def rank_since(
    events: DataFrame, milestones: DataFrame, timeline: Timeline, output_col: str
) -> DataFrame:
    """Dense-rank each key's events on or after its milestone by date. Other events get null.

    Duplicate events are collapsed before sorting, so they do not enlarge the window partition.
    """
    is_on_or_after = timeline.lies("forward", inclusive=True)
    window = Window.partitionBy(timeline.key).orderBy(F.desc("_reached"), timeline.day)
    rank = F.when(F.col("_reached"), F.dense_rank().over(window)).cast("bigint")
    joined = collapse_duplicates(events).join(milestones, timeline.key, "left")
    flagged = joined.withColumn("_reached", is_on_or_after)
    ranked = flagged.select(*_data_columns(events), rank.alias(output_col), COUNT)
    return (
        expand_counts_locally(ranked) if has_counts(events) else expand_counts(ranked)
    )


def _data_columns(events: DataFrame) -> list[str]:
    return events.drop(COUNT).columns


def _with_milestones(
    events: DataFrame, milestones: DataFrame, key: str, how: Literal["inner", "left"]
) -> DataFrame:
    """Join events to milestones. Counted events skip salting, as even hot keys have few rows."""
    if has_counts(events):
        return events.join(milestones, key, how)
    return skew_join(events, milestones, key, how)
