"""Native Spark column expressions shared by the text operators."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # Splitting on a single literal character bypasses the regex engine.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", dividend, lit(divisor))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark re-evaluates expressions in a lambda for every element."""
    return transform(array(value), lambda bound: func(bound))[0]


def doubling_steps(count: Column) -> Column:
    """Return step indices 0, 1, 2, ..., enough to double from 1 up to ``count`` or halve from ``count`` down to 1."""
    return sequence(lit(0), log2(greatest(count, lit(1))).cast("int"))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    Doubling the offset at each step takes O(n log n), whereas appending to an accumulator would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, i: when(
                i >= offset, combine(get(acc, i - offset), value)
            ).otherwise(value),
        )

    return bind_once(
        values, lambda bound: aggregate(doubling_steps(size(bound)), bound, scan_step)
    )


def merge_span_array(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of ``start`` and exclusive ``end`` structs."""

    def merge(endpoints: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: make_struct(start=start, end=end),
        )

    def sort_endpoints(bound_spans: Column) -> Column:
        return make_struct(
            starts=sort_array(bound_spans["start"]), ends=sort_array(bound_spans["end"])
        )

    return bind_once(bind_once(spans, sort_endpoints), merge)


def total_span_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
