"""Array expressions that are not built into Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark does not eliminate common subexpressions across lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return zero followed by the running result of ``combine`` over an integer array.

    Appending to an array copies it, so results are appended per block rather than per element.
    """

    def scan_block(result: Column, block: Column) -> Column:
        block_result = F.aggregate(
            block,
            F.slice(result, -1, 1),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )
        return F.concat(result, F.slice(block_result, 2, _BLOCK))

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_BLOCK))
        return F.transform(starts, lambda start: F.slice(items, start, _BLOCK))

    return F.aggregate(let(values, split_into_blocks), F.array(F.lit(0)), scan_block)
