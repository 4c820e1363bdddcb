"""Where a pattern matches in a text, with built-in functions alone."""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tiltbook.llm.columns import let

Measure = Callable[[Column], Column]


def find_matches(text: Column, pattern: str, measure: Measure = length) -> Column:
    """The leftmost, non-overlapping matches of ``pattern``, which must not match an empty string.

    Each has its ``value``, its ``start`` and exclusive ``end`` in code points or another ``measure``, and the
    text ``before`` and ``after`` it as far as the neighbouring matches.
    """

    def placed(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: measure(gaps[i]) + measure(value)), add
        )
        return transform(
            ends,
            lambda end, i: struct(
                values[i].alias("value"),
                (end - measure(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: placed(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def prefix_scan(counts: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of an array of counts. Each pass doubles its reach, so long arrays are cheap."""

    def double(values: Column, step: Column) -> Column:
        reach = F.pow(2, step).cast("int")
        return transform(
            values,
            lambda value, i: combine(value, coalesce(get(values, i - reach), lit(0))),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, double
        )

    return let(counts, scan)


def kind_rank(span: Column, kinds: Sequence[str]) -> Column:
    """The place of a span's kind among ``kinds``."""
    return array_position(lit(list(kinds)), span["kind"])


def sort_spans(spans: Column, key: Callable[[Column], Column]) -> Column:
    """``spans`` in the order of ``key``."""
    return sort_array(
        transform(
            spans, lambda span: struct(key(span).alias("key"), span.alias("span"))
        )
    )["span"]
