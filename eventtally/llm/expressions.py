"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used,
    also inside the functions applied to array elements."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, add: Callable[[Column, Column], Column], block: int = 128) -> Column:
    """``add`` folded over all integers of an array up to each one, from 0. An
    array grown by one element at a time is copied each time, so it is done by
    blocks: the time stays nearly proportional to the size."""

    def sums(of: Column, start: Column) -> Column:
        one_more = lambda done, value: F.concat(done, F.array(add(F.element_at(done, -1), value)))
        return F.aggregate(of, F.array(start), one_more)

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: add(a, x)))
        of_block = lambda starts: F.transform(blocks, lambda b, i: F.slice(sums(b, F.get(starts, i)), 2, block))
        return F.flatten(let(sums(totals, F.lit(0)), of_block))

    def cut(all_values: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(all_values), F.lit(1)), F.lit(block))
        return F.transform(begins, lambda at: F.slice(all_values, at, block))

    return let(let(values, cut), joined)
