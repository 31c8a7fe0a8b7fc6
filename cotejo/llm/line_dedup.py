"""Remove lines that are exact or fuzzy duplicates of an earlier line in the corpus.

Two lines within ``k`` edits become equal when at most ``k`` characters are deleted from each (Mor and Fraenkel, 1982;
Bocek, Hunt and Stiller, 2007), so the hashes of these deletion variants serve as join keys. A line has as many variants
as characters, so two lossless steps reduce the input first: exact duplicates are collapsed, and lines that share no
unedited segment with any other line, and therefore cannot match one, are filtered out.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotejo.llm.batches import Columns, map_batches, matrix_to_list_array, slices
from cotejo.llm.selection import (
    DOCUMENT_KEY,
    apply_preserving_columns,
    filter_by_ids,
    find_rows_with_duplicate_keys,
    select_versioned_texts,
)
from cotejo.llm.spans import let
from cotejo.llm.words import mix64
from cotejo.operators.frames import null_safe_join
from cotejo.runtime import Stage, scratch_tables, stage

_LINE_KEY = [*DOCUMENT_KEY, "number"]
_VARIANTS_PER_BATCH = 2**18


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_length: int = 1
) -> DataFrame:
    """Remove from ``text`` every line that is within ``max_edits`` of an earlier line in any document.

    Lines are split on line feeds, ordered by ``doc_id`` and then position, and compared by Levenshtein distance over
    code points, ignoring leading and trailing spaces, tabs and carriage returns. Fuzzy matching applies at every length
    by default; lines shorter than ``min_fuzzy_length`` only match exactly. Blank lines are always kept.

    Every row is returned with its updated ``text``, plus ``n_lines`` (non-blank lines), ``n_exact`` and ``n_near``
    (exact and fuzzy duplicates removed); existing columns with those names are overwritten. Null or empty text is
    unchanged. Null ids sort first. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash.
    """
    texts = select_versioned_texts(docs)
    with scratch_tables(docs.sparkSession) as scratch:
        lines = scratch(
            _fingerprint_lines(_explode_lines(texts), max_edits, min_fuzzy_length),
            "lines",
        )
        hash_cols = [name for name in lines.columns if name not in _LINE_KEY]
        grouped = lines.groupBy(*hash_cols).agg(
            F.min(F.struct(*_LINE_KEY)).alias("place"), F.count("*").alias("copies")
        )
        distinct_lines = scratch(grouped, "distinct-lines")
        repeated_lines = distinct_lines.where("copies > 1").select(
            "low", "high", "place"
        )
        exact_dups = lines.join(repeated_lines, ["low", "high"]).where(
            F.struct(*_LINE_KEY) != F.col("place")
        )
        fuzzy_dups = _find_fuzzy_duplicates(
            _find_candidate_lines(texts, distinct_lines, scratch), max_edits, scratch
        )
        duplicates = exact_dups.select(*_LINE_KEY, F.lit(True).alias("exact")).union(
            fuzzy_dups.select("place.*", F.lit(False))
        )
        removals = stage(
            duplicates.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set(F.when(F.col("exact"), F.col("number"))).alias("exact"),
                F.collect_set(F.when(~F.col("exact"), F.col("number"))).alias("near"),
            ),
            "removed-lines",
        )
    return _apply_line_removals(docs.drop("n_lines", "n_exact", "n_near"), removals)


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Apply ``dedup_lines``, keeping only the input columns and dropping documents whose lines were all removed."""
    should_keep = F.expr("n_lines = 0 OR n_lines > n_exact + n_near")
    return apply_preserving_columns(
        docs,
        ["doc_id", "text"],
        lambda df: dedup_lines(df, max_edits).where(should_keep),
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.withColumn("line", _trim_line(F.col("line"))).where("line <> ''")


def _fingerprint_lines(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Compute each line's 128-bit hash and blocking keys (anchors). Lines within ``max_edits`` share an anchor.

    At least one of ``max_edits + 1`` segments is unedited. The first and last segments stay aligned with their end of
    the line, and an inner one shifts by at most ``max_edits``. Segment width is based on the shorter of the two lines.
    """
    line, length = F.col("line"), F.col("length")
    anchors = []
    for length_diff in range(max_edits + 1):
        shorter_len = length - length_diff
        width = (shorter_len / (max_edits + 1)).cast("int")
        starts = [(0, F.lit(0)), (max_edits, length - width)] + [
            (segment, segment * width + shift)
            for segment in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        anchors += [
            F.when(
                shorter_len >= min_length,
                F.xxhash64(shorter_len, F.lit(segment), line.substr(start + 1, width)),
            )
            for segment, start in starts
        ]
    return lines.withColumn("length", F.length(line)).select(
        *_LINE_KEY,
        F.xxhash64(line).alias("low"),
        F.xxhash64(length, line).alias("high"),
        *[anchor.alias(f"anchor_{i}") for i, anchor in enumerate(anchors)],
    )


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, scratch: Stage
) -> DataFrame:
    """Return the line key (``place``) and ``text`` of each distinct line that shares an anchor with another."""
    anchors = F.array(
        *[name for name in distinct_lines.columns if name.startswith("anchor_")]
    )
    line_anchors = distinct_lines.select(
        "place.*", F.explode(anchors).alias("anchor")
    ).where("anchor IS NOT NULL")
    line_numbers = (
        find_rows_with_duplicate_keys(line_anchors, "anchor", scratch)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("number").alias("numbers"))
    )
    candidates = scratch(line_numbers, "suspect-numbers")
    candidate_docs = filter_by_ids(texts, candidates.select("doc_id")).union(
        texts.where("doc_id IS NULL")
    )

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda n: F.struct(n.alias("number"), _trim_line(lines[n]).alias("text")),
        )

    joined = null_safe_join(candidate_docs, candidates, DOCUMENT_KEY)
    lines = joined.select(
        *DOCUMENT_KEY, F.inline(let(F.split("text", "\n"), extract_lines))
    )
    return scratch(
        lines.select(F.struct(*_LINE_KEY).alias("place"), "text"), "suspects"
    )


def deletion_variants(
    line: str, deletions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of all variants with ``deletions`` characters removed, and the gap positions in each variant.

    A hash is the sum of mixed (character, position) pairs, so prefix sums give each variant's hash in constant time.
    """
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.int64)
    prefix_sums = np.zeros((deletions + 1, len(codes) + 1), np.uint64)
    positions = np.arange(len(codes)) - np.arange(deletions + 1)[:, None]
    np.cumsum(mix64((positions << 21) + codes), axis=1, out=prefix_sums[:, 1:])

    def delete_from(
        start: int, acc: np.ndarray, gaps: tuple[int, ...]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n_deleted = len(gaps)
        prefix_hashes = (
            acc + prefix_sums[n_deleted, start:-1] - prefix_sums[n_deleted, start]
        )
        new_gaps = np.arange(start, len(codes)) - n_deleted
        if n_deleted + 1 == deletions:
            prev_gaps = np.tile(np.array(gaps, np.int64), (len(prefix_hashes), 1))
            yield prefix_hashes + prefix_sums[-1, -1] - prefix_sums[
                -1, start + 1 :
            ], np.column_stack([prev_gaps, new_gaps])
        else:
            for step, gap in enumerate(new_gaps):
                yield from delete_from(
                    start + step + 1, prefix_hashes[step : step + 1], (*gaps, gap)
                )

    if deletions:
        yield from delete_from(0, np.zeros(1, np.uint64), ())
    else:
        yield prefix_sums[0, -1:], np.zeros((1, 0), np.int64)


def _explode_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Emit each ``variant`` and its ``gaps``. A run of equal characters yields duplicates; the first is ``novel``."""

    def build_columns(
        batch: pa.RecordBatch, buffer: list[tuple[int, np.ndarray, np.ndarray]]
    ) -> Columns:
        rows, hashes, gaps = zip(*buffer)
        rows, hashes = np.repeat(
            rows, [len(chunk) for chunk in hashes]
        ), np.concatenate(hashes).view(np.int64)
        is_first = (np.diff(hashes, prepend=0) != 0) | (np.diff(rows, prepend=-1) != 0)
        return [
            *batch.select(_LINE_KEY).take(rows).columns,
            hashes,
            matrix_to_list_array(np.concatenate(gaps)),
            is_first,
        ]

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches):
            for deletions in range(max_edits + 1):
                buffer, size = [], 0
                for row, line in enumerate(batch["text"].to_pylist()):
                    for hashes, gaps in deletion_variants(line, deletions):
                        buffer.append((row, hashes, gaps))
                        if (size := size + len(hashes)) >= _VARIANTS_PER_BATCH:
                            yield build_columns(batch, buffer)
                            buffer, size = [], 0
                if buffer:
                    yield build_columns(batch, buffer)

    schema = "doc_id bigint, version int, number int, variant bigint, gaps array<int>, novel boolean"
    return map_batches(candidates.select("place.*", "text"), emit_variants, schema)


def _find_fuzzy_duplicates(
    candidates: DataFrame, max_edits: int, scratch: Stage
) -> DataFrame:
    """Return the line key (``place``) of each candidate that is within ``max_edits`` of an earlier one.

    When two lines share a variant, a gap in both is one substitution, and any other gap is one insertion or deletion.
    For each subset of its gaps, a line therefore only needs to be compared with the earliest lines that have those gaps
    and few enough others. This avoids an all-pairs join, however many lines share a variant.
    """
    variants = _explode_deletion_variants(candidates, max_edits)
    shared = scratch(
        find_rows_with_duplicate_keys(
            variants.drop("novel"), "variant", scratch, variants.where("novel")
        ),
        "shared-variants",
    )
    subsets_sql = "transform(sequence(0, shiftleft(1, size(gaps)) - 1), m -> filter(gaps, (_, i) -> getbit(m, i) = 1))"
    gap_subsets = shared.select(
        "variant",
        F.struct(*_LINE_KEY).alias("place"),
        "gaps",
        F.explode(F.expr(subsets_sql)).alias("common"),
    )
    n_other_gaps = (F.size("gaps") - F.size("common")).alias("others")
    earliest = scratch(
        gap_subsets.groupBy("variant", "common", n_other_gaps).agg(
            F.min("place").alias("leader")
        ),
        "leaders",
    )
    matches = gap_subsets.join(earliest, ["variant", "common"]).where(
        f"leader < place AND size(gaps) + others <= {max_edits}"
    )
    candidate_pairs = matches.select("place", "leader").distinct()
    pairs = candidate_pairs.join(candidates, "place").join(
        candidates.toDF("leader", "earlier"), "leader"
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            text_pairs = zip(batch["text"].to_pylist(), batch["earlier"].to_pylist())
            yield [
                batch["place"].filter(
                    [
                        is_within_edit_distance(left, right, max_edits)
                        for left, right in text_pairs
                    ]
                )
            ]

    return map_batches(
        pairs.select("place", "text", "earlier"),
        verify_pairs,
        candidates.select("place").schema,
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, in time linear in the string length."""
    if left == right:
        return True
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _apply_line_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    join_condition = docs["doc_id"].eqNullSafe(removals["doc_id"]) & (
        F.hash(docs["text"]) == removals["version"]
    )
    exact, near = (F.coalesce(removals[kind], F.array()) for kind in ("exact", "near"))

    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.concat(exact, near)
        )
        return F.array_join(
            F.transform(line_numbers, lambda number: lines[number]), "\n"
        )

    lines = F.split(F.coalesce(docs["text"], F.lit("")), "\n")
    text = F.when(removals["version"].isNull(), docs["text"]).otherwise(
        let(lines, rebuild_text)
    )
    return docs.join(removals, join_condition, "left").select(
        *[
            text.alias(name) if name == "text" else docs[f"`{name}`"]
            for name in docs.columns
        ],
        F.size(F.filter(lines, lambda line: _trim_line(line) != ""))
        .cast("bigint")
        .alias("n_lines"),
        F.size(exact).cast("bigint").alias("n_exact"),
        F.size(near).cast("bigint").alias("n_near"),
    )
