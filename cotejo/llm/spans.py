"""Column expressions for text spans, given as zero-based code point offsets with an exclusive end.

These expressions avoid rescanning the text for each span, so their cost stays close to linear in the text length even
with many spans.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_MATCHES_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string>>"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it repeatedly or in a loop."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(levels, lambda level: F.pow(2, level).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def find_regex_spans(
    text: Column, kind: str, pattern: str, prefilter: Column | None = None
) -> Column:
    """Return the leftmost non-overlapping matches as an array of ``kind``, ``start``, ``end`` and ``value`` structs.

    The pattern must not match the empty string. ``prefilter`` is a cheap predicate that must hold for any matching text.
    A null text has no matches.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(F.lit(kind), end - F.length(value), end, value),
        )
        return F.when(F.size(matches) > 0, spans.cast(_MATCHES_SCHEMA))

    spans = let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)
    return F.coalesce(
        spans if prefilter is None else F.when(prefilter, spans),
        F.array().cast(_MATCHES_SCHEMA),
    )


def drop_span_values(spans: Column) -> Column:
    """Keep only each span's ``kind``, ``start`` and ``end``, so that reports do not leak the matched values."""
    return F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def sort_spans(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    """Sort the spans by ``key``."""
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(*key(span), span.alias("span")))
    )["span"]


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. Overlapping spans are merged and use the first span's replacement."""

    def rewrite(utf32: Column, ordered: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK),
                    utf32.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def concat_segments(max_ends: Column) -> Column:
            segments = F.transform(
                ordered,
                lambda span, i: F.when(
                    span.start >= max_ends[i],
                    F.concat(slice_text(max_ends[i], span.start), replacement(span)),
                ),
            )
            return F.concat(
                F.array_join(segments, ""),
                slice_text(F.element_at(max_ends, -1), F.length(text)),
            )

        return let(
            prefix_scan(F.array_prepend(ordered["end"], 0), F.greatest), concat_segments
        )

    sorted_spans = sort_spans(spans, lambda span: [span.start, -span.end])
    # UTF-32 uses four bytes per code point, so offsets can be indexed directly without scanning the text.
    rewritten = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(sorted_spans, lambda ordered: rewrite(utf32, ordered)),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
