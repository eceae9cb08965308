"""Find and replace pattern matches using only built-in Spark functions.

A span is a struct `(start, rank, end, kind, score, base)`. Positions are zero-based code point
offsets and the end is exclusive. `rank` orders the kinds that start at the same position, and
`base` marks a fixed-rule match, which is reported regardless of its score. All operations are
row-level and take near-linear time in the text length, so there is no shuffle or skew.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 128
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


class Match(NamedTuple):
    """A match and its surrounding context, which may contain other matches."""

    value: Column
    before: Column
    after: Column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_spans(
    text: Column,
    pattern: str,
    score_fn: Callable[[Match], Column],
    kind: str,
    rank: int,
    base: bool,
    context: int = 0,
) -> Column:
    """Return spans for the leftmost non-overlapping matches of `pattern`, dropping null scores.

    `score_fn` receives each match with up to `context` characters on either side.
    """

    def locate_matches(matches: Column, gaps: Column, wide: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            start = end - F.length(matches[index])
            before = _utf32_substring(
                wide, F.greatest(start - context, F.lit(0)), start
            )
            match = Match(
                matches[index], before, _utf32_substring(wide, end, end + context)
            )
            return F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                score_fn(match).cast("double").alias("score"),
                F.lit(base).alias("base"),
            )

        lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        ends = prefix_scan(lengths, lambda acc, length: acc + length)
        return F.filter(
            F.transform(ends, build_span), lambda span: span["score"].isNotNull()
        )

    def locate_if_matched(matches: Column) -> Column:
        wide = _encode_utf32(text if context else F.lit(""))
        spans = let(
            F.split(text, pattern),
            lambda gaps: let(wide, partial(locate_matches, matches, gaps)),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_matched)


def sort_and_deduplicate(*span_lists: Column) -> Column:
    """Sort all spans by start, then rank, keeping the first for each `(kind, start, end)`."""

    def deduplicate(spans: Column) -> Column:
        def is_first_occurrence(span: Column, index: Column) -> Column:
            previous = F.get(spans, index - 1)
            same_kind, same_start, same_end = (
                span[name] == previous[name] for name in ("kind", "start", "end")
            )
            return (index == 0) | ~(same_kind & same_start & same_end)

        return F.filter(spans, is_first_occurrence)

    return let(F.sort_array(F.concat(*span_lists)), deduplicate)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with `[KIND]`. Overlapping spans are merged and use the first's kind."""

    def build_redacted_text(wide: Column, max_ends: Column) -> Column:
        substring = partial(_utf32_substring, wide)

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            label = F.format_string("[%S]", span["kind"])
            return F.when(
                span["start"] >= prev_end,
                F.concat(substring(prev_end, span["start"]), label),
            )

        suffix = substring(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end))
    redacted = let(
        _encode_utf32(text),
        lambda wide: let(max_ends, lambda ends: build_redacted_text(wide, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end`."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty integer array, with initial value 0.

    `combine` must be associative. Appending to an array copies it, so the scan runs within blocks
    and then across them.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.aggregate(items, F.array(initial), append_next)

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items), F.lit(_SCAN_BLOCK))
        return F.transform(
            block_starts, lambda block_start: F.slice(items, block_start, _SCAN_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        carries = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.zip_with(
            blocks,
            carries,
            lambda block, carry: F.slice(scan(block, carry), 2, _SCAN_BLOCK),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))


def _encode_utf32(text: Column) -> Column:
    """Encode as UTF-32 for constant-time indexing; UTF-8 has to be scanned from the start."""
    return F.encode(text, "UTF-32")


def _utf32_substring(wide: Column, start: Column, end: Column) -> Column:
    byte_slice = F.substring(wide, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32")
