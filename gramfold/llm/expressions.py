"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    transform,
)

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside a lambda."""
    return get(transform(F.array(value), lambda x: body(x)), 0)


def optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream expressions.

    Spark fails when deeply nested lambdas are inlined into the argument of a Python UDF.
    """
    return explode(F.array(value))


def _running_sums_from(initial: Column, values: Column) -> Column:
    return aggregate(
        values,
        F.array(initial),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )


def running_sums(values: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Each append copies the array, so sums are computed in blocks to limit the cost on long arrays.
    """

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _BLOCK_SIZE))

    def accumulate_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return let(
            _running_sums_from(lit(0), totals),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(
                    _running_sums_from(offsets[i], block), 2, _BLOCK_SIZE
                ),
            ),
        )

    return flatten(let(let(values, split_into_blocks), accumulate_blocks))
