"""Column expressions that scale to very large arrays in a single row."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it at each reference inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open range ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, passed to Spark as a single literal regardless of its size."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def array_indices(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(values, lambda _, i: i)


def prefix_scan(
    numbers: Column,
    combine: Callable[[Column, Column], Column] = lambda acc, x: acc + x,
) -> Column:
    """Return 0 followed by the running results of ``combine`` over an integer array (prefix sums by default).

    Appending copies the array, so the scan runs within chunks first and then across them.
    """

    def scan(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)),
            lambda acc, value: F.concat(
                acc, F.array(combine(_last_element(acc), value))
            ),
        )

    def apply_offset(chunk: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(chunk, 2, F.size(chunk)), lambda value: combine(offset, value)
        )

    def merge_chunks(chunks: Column) -> Column:
        offsets = F.slice(scan(F.transform(chunks, _last_element)), 1, F.size(chunks))
        return F.concat(
            F.array(F.lit(0)), F.flatten(F.zip_with(chunks, offsets, apply_offset))
        )

    return let(F.transform(_chunk_array(numbers), scan), merge_chunks)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint spans in a text of the given length."""
    return let(
        spans,
        lambda bound_spans: F.zip_with(
            F.concat(F.array(F.lit(0)), bound_spans["end"]),
            F.concat(bound_spans["start"], F.array(length)),
            span,
        ),
    )


def extract_substrings(text: Column, spans: Column) -> Column:
    """Return the substring for each of the sorted, disjoint spans.

    Seeking to a position scans the string from its start, so the range covered by each chunk of spans is sliced first.
    """

    def slice_text(source: Column, start: Column, end: Column) -> Column:
        return F.substring(source, start + 1, end - start)

    def extract_chunk(chunk: Column) -> Column:
        chunk_start = chunk[0]["start"]
        return let(
            slice_text(text, chunk_start, _last_element(chunk)["end"]),
            lambda chunk_text: F.transform(
                chunk,
                lambda s: slice_text(
                    chunk_text, s["start"] - chunk_start, s["end"] - chunk_start
                ),
            ),
        )

    return F.flatten(F.transform(_chunk_array(spans), extract_chunk))


def _chunk_array(values: Column) -> Column:
    """Split an array of n elements into consecutive, non-empty chunks of up to max(sqrt(n), 32) elements."""

    def split_into_chunks(array: Column) -> Column:
        chunk_size = F.greatest(F.sqrt(F.size(array)).cast("int"), F.lit(32))
        starts = F.filter(
            F.sequence(F.lit(0), F.size(array), chunk_size),
            lambda start: start < F.size(array),
        )
        return F.transform(starts, lambda start: F.slice(array, start + 1, chunk_size))

    return let(values, split_into_chunks)


def _last_element(values: Column) -> Column:
    return F.element_at(values, -1)
