"""Column expressions over arrays of half-open spans, which are structs of `start` and `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct with integer `start` and `end` fields."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the maximal ranges between 0 and `length` that no span covers, in order.

    Spans may overlap and be unsorted; null is treated as empty. With starts and ends sorted
    independently, there is a gap wherever the n-th end precedes the (n + 1)-th start.
    """
    spans = coalesce(spans, array().cast(SPANS_SCHEMA))
    gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["start"]), array(length.cast("int")))
    return F.filter(
        zip_with(gap_starts, gap_ends, span), lambda gap: gap["start"] < gap["end"]
    )


def merge_spans(spans: Column, length: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in order."""
    return bind_once(
        complement_spans(spans, length), lambda gaps: complement_spans(gaps, length)
    )


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, s: acc + s["end"] - s["start"])


def extract_span_bytes(text: Column, spans: Column) -> Column:
    """Extract and concatenate the UTF-8 bytes of `text` within each span."""

    def slice_spans(data: Column) -> Column:
        return transform(
            spans, lambda s: data.substr(s["start"] + 1, s["end"] - s["start"])
        )

    return array_join(
        bind_once(text.cast("binary"), slice_spans).cast("array<string>"), ""
    ).cast("binary")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` reads it in a loop."""
    return transform(array(value), func)[0]
