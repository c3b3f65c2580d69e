"""Column expressions for text and spans, implemented with Spark built-in functions only.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code point positions,
and ``end`` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    concat,
    element_at,
    flatten,
    floor,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

_BLOCK = 128
_BLOCK_CHARS = 512


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would recompute it in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Return the inclusive cumulative sum of an integer array.

    Spark copies an array on every append, so the sums are computed in blocks and then concatenated.
    """

    def prefix_sums(initial: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(initial).cast("array<int>"),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK))

    def accumulate_blocks(blocks: Column) -> Column:
        sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        return bind(
            prefix_sums(lit(0), sums),
            lambda offsets: flatten(
                transform(
                    blocks,
                    lambda block, i: F.slice(prefix_sums(offsets[i], block), 2, _BLOCK),
                )
            ),
        )

    return bind(bind(numbers, split_into_blocks), accumulate_blocks)


def match_spans(text: Column, pattern: str) -> Column:
    """Return each leftmost regex match as a struct of ``value``, ``start``, ``end`` and ``before``.

    ``before`` is the text since the previous match. The pattern must not match an empty string.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            running_totals(lengths),
            lambda end, i: struct(
                matches[i].alias("value"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
            ),
        )

    def spans_or_empty(matches: Column) -> Column:
        spans = bind(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), spans_or_empty)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[kind]``. ``spans`` must be sorted by start offset.

    Overlapping spans produce a single placeholder, using the first span's kind. Runtime is linear
    in the text length, regardless of the number of spans.
    """

    def replace_spans(blocks: Column, ends: Column) -> Column:
        # A span overlaps no earlier span if and only if as many spans have ended as have started.
        def build_segment(span: Column, i: Column) -> Column:
            prefix = _substring_from_blocks(blocks, ends[i], span["start"])
            segment = concat(prefix, lit("["), span["kind"], lit("]"))
            return when(span["start"] >= ends[i], segment)

        suffix = _substring_from_blocks(blocks, element_at(ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    sorted_ends = array_prepend(sort_array(spans["end"]), 0)
    redacted = bind(
        text_blocks,
        lambda blocks: bind(sorted_ends, lambda ends: replace_spans(blocks, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Slice a text stored as ``blocks``; a plain ``substring`` would scan from the beginning."""
    first_block = floor(start / _BLOCK_CHARS).cast("int")
    covering_blocks = F.slice(
        blocks, first_block + 1, ceil(end / _BLOCK_CHARS).cast("int") - first_block
    )
    return substring(
        array_join(covering_blocks, ""), start % _BLOCK_CHARS + 1, end - start
    )
