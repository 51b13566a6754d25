"""Array expressions that Spark lacks: let bindings, prefix scans, binary search and span arithmetic.

All run in O(n log n) or better, so cost stays near-linear even for texts with very many matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_POWERS_OF_TWO = f"array{tuple(1 << power for power in range(31))}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass. ``combine`` must be associative."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    return let(
        values,
        lambda values: F.aggregate(_powers_of_two(F.size(values)), values, scan_step),
    )


def count_below(sorted_values: Column, threshold: Column) -> Column:
    """Count the values less than ``threshold`` in an ascending array, using binary search.

    Both arguments should be column references or bound by :func:`let`.
    """

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + step - 1) < threshold, count + step
        ).otherwise(count)

    return F.aggregate(
        F.reverse(_powers_of_two(F.size(sorted_values))), F.lit(0), advance
    )


def _powers_of_two(size: Column) -> Column:
    """Return the shortest sequence 1, 2, 4, ... that sums to at least ``size``."""
    return F.slice(F.expr(_POWERS_OF_TWO), 1, F.ceil(F.log2(size + 1)).cast("int"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` and return them sorted.

    A span is a struct whose first fields are ``start`` and an exclusive ``end``. Each merged span keeps the
    other fields of its first input span.
    """

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        start_markers = F.transform(
            sorted_spans,
            lambda span, i: F.when((i == 0) | (span.start > F.get(max_ends, i - 1)), i),
        )

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(group_start: Column, group_index: Column) -> Column:
                group_end = F.coalesce(
                    F.get(group_starts, group_index + 1), F.size(sorted_spans)
                )
                return F.get(sorted_spans, group_start).withField(
                    "end", F.get(max_ends, group_end - 1)
                )

            return F.transform(group_starts, merge_group)

        return let(F.filter(start_markers, lambda i: i.isNotNull()), merge_groups)

    def merge(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans.end, F.greatest),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        )

    return let(F.sort_array(spans), merge)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the ``start`` and ``end`` of the gaps before, between and after sorted, disjoint ``spans``."""
    return F.zip_with(
        F.concat(F.array(F.lit(0)), spans.end),
        F.concat(spans.start, F.array(length)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of disjoint ``spans``."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove the bytes covered by sorted, disjoint ``spans`` from ``content``."""

    def concat_gaps(content: Column) -> Column:
        gaps = gaps_between(spans, F.length(content))
        # array_join only accepts strings. The casts preserve the underlying bytes.
        segments = F.transform(
            gaps,
            lambda gap: F.substring(content, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )
        return F.array_join(segments, "").cast("binary")

    return let(content, concat_gaps)
