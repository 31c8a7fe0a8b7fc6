"""Identify the languages in a text and estimate their proportions.

Each text is modelled as a mixture: every segment of a few words draws a language from the text's proportions, then
draws its byte n-grams from that language (based on Lui, Lau and Baldwin, 2014). Expectation-maximisation (EM)
estimates the proportions, and a language is selected only if its log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    ranges,
    slices,
    wrap_texts,
    to_utf8_buffer,
    with_arrow_columns,
)
from cotejo.llm.selection import apply_preserving_columns
from cotejo.llm.words import SPACE
from cotejo.runtime import scratch_tables

UNDETERMINED = "und"
# The model uses 1 MB per language, and every task holds it in memory.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 4)
_BITS_PER_ORDER = 17
_SMOOTHING = 0.1
_WORDS_PER_SEGMENT = 4
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else SPACE for byte in range(256)
)


@dataclass(frozen=True)
class _NormalizedTexts:
    """Lowercased, space-padded texts in one buffer, with each run of non-letter ASCII collapsed to a single space."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _NormalizedTexts:
        raw, offsets = to_utf8_buffer(wrap_texts(pc.utf8_lower(texts), " ", " "))
        data = np.frombuffer(raw.translate(_LETTERS_ONLY), np.uint8)
        keep_mask = data != SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[offsets[:-1]] = True
        return cls(
            data[keep_mask],
            lengths_to_offsets(
                np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
            ),
        )

    def grams(self, order: int) -> np.ndarray:
        """Return the hash bucket of the n-gram at each byte offset, or 0 if it would cross a text boundary."""
        byte_windows = np.ndarray(
            len(self.data), "<u4", self.data.tobytes() + bytes(3), strides=1
        )
        hashes = (byte_windows & np.uint32(256**order - 1)) * np.uint32(0x9E3779B1)
        buckets = (hashes >> np.uint32(32 - _BITS_PER_ORDER)).astype(np.intp)
        for offset_from_end in range(1, order):
            buckets[
                np.maximum(self.offsets[1:] - offset_from_end, self.offsets[:-1])
            ] = 0
        return buckets

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each word segment and the number of segments per text (at least one)."""
        spaces = np.flatnonzero(self.data == SPACE)
        first_space = np.searchsorted(spaces, self.offsets)
        segment_counts = np.maximum((np.diff(first_space) - 1) // _WORDS_PER_SEGMENT, 1)
        return (
            spaces[
                np.repeat(first_space[:-1], segment_counts)
                + _WORDS_PER_SEGMENT * ranges(0, segment_counts)
            ],
            segment_counts,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram hash buckets, indexed by language and n-gram order."""

    languages: list[str]
    log_probabilities: np.ndarray

    def proportions(self, texts: pa.Array, penalty: float) -> np.ndarray:
        """Return language proportions as an array of shape (languages, texts).

        Languages are added greedily, ordered by their share in the full mixture. A language is accepted if its
        log-likelihood gain exceeds ``penalty`` plus half the log of the segment count, as in Schwarz's criterion (BIC).
        """
        normalized = _NormalizedTexts.of(texts)
        segment_starts, segment_counts = normalized.stretches()
        ngrams = [normalized.grams(order) for order in _NGRAM_ORDERS]
        scores = np.array(
            [
                np.add.reduceat(sum(map(np.take, tables, ngrams)), segment_starts)
                for tables in self.log_probabilities
            ],
            float,
        )
        # Each byte appears in sum(_NGRAM_ORDERS) n-grams, so divide by that to avoid overcounting its evidence.
        likelihoods = np.exp(
            np.maximum((scores - scores.max(axis=0)) / sum(_NGRAM_ORDERS), -50)
        )

        full_mixture, _ = _fit_mixture_proportions(
            likelihoods, segment_counts, np.ones((len(scores), len(segment_counts)))
        )
        ranking = np.argsort(-full_mixture, axis=0, kind="stable")
        best_shares = np.zeros_like(full_mixture)
        best_log_likelihood = np.full(len(segment_counts), -np.inf)
        active = np.arange(len(segment_counts))
        offsets = lengths_to_offsets(segment_counts)
        for candidates in ranking:
            initial_shares = best_shares[:, active]
            initial_shares[candidates[active], np.arange(len(active))] = full_mixture[
                candidates[active], active
            ]
            shares, log_likelihood = _fit_mixture_proportions(
                likelihoods[:, ranges(offsets[active], segment_counts[active])],
                segment_counts[active],
                initial_shares,
            )
            improved = (
                log_likelihood - best_log_likelihood[active]
                > penalty + np.log(segment_counts[active]) / 2
            )
            active = active[improved]
            best_shares[:, active], best_log_likelihood[active] = (
                shares[:, improved],
                log_likelihood[improved],
            )
            if not len(active):
                break
        return best_shares


def _fit_mixture_proportions(
    likelihoods: np.ndarray, segment_counts: np.ndarray, initial_shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each text's proportions and log-likelihood. Shares initialized to 0 remain 0."""
    shares = initial_shares / initial_shares.sum(axis=0)
    log_likelihood = np.zeros(len(segment_counts))
    active = np.arange(len(segment_counts))
    for _ in range(_MAX_ITERATIONS):
        active_counts = segment_counts[active]
        offsets = lengths_to_offsets(active_counts)[:-1]
        joint = likelihoods * np.repeat(shares[:, active], active_counts, axis=1)
        evidence = joint.sum(axis=0)
        updated_shares = (
            np.add.reduceat(joint / evidence, offsets, axis=1) / active_counts
        )
        unconverged = (
            np.abs(updated_shares - shares[:, active]).max(axis=0) > _TOLERANCE
        )
        shares[:, active], log_likelihood[active] = updated_shares, np.add.reduceat(
            np.log(evidence), offsets
        )
        if not unconverged.any():
            break
        active = active[unconverged]
        likelihoods = likelihoods[:, np.repeat(unconverged, active_counts)]
    return shares, log_likelihood


def train_language_identifier(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text``, grouped by ``lang``. Skip rows where either is null."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(
            lambda: np.zeros((len(_NGRAM_ORDERS), 2**_BITS_PER_ORDER), np.int64)
        )
        for batch in slices(batches, 2**20):
            for language in pc.unique(batch["lang"]):
                normalized = _NormalizedTexts.of(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for bucket_counts, order in zip(
                    totals[language.as_py()], _NGRAM_ORDERS
                ):
                    np.add.at(bucket_counts, normalized.grams(order), 1)
        for language, bucket_counts in totals.items():
            bucket_counts[:, 0] = 0
            cells = np.flatnonzero(bucket_counts)
            yield [[language] * len(cells), cells, bucket_counts.ravel()[cells]]

    partial_counts = map_batches(
        labelled_docs.select("lang", "text").dropna(),
        count_ngrams,
        "lang string, cell int, n bigint",
    )
    with scratch_tables(labelled_docs.sparkSession) as scratch:
        ngram_counts = scratch(
            partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")),
            "gram-counts",
        )
        languages = sorted(
            row.lang
            for row in ngram_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
        table = ngram_counts.toArrow()
    counts = np.zeros(
        (len(languages), len(_NGRAM_ORDERS), 2**_BITS_PER_ORDER), np.float32
    )
    language_indices = pc.index_in(
        table["lang"], pa.array(languages, table["lang"].type)
    ).to_numpy()
    counts[language_indices, *np.divmod(table["cell"].to_numpy(), counts.shape[2])] = (
        table["n"].to_numpy()
    )
    # Give unseen n-grams the same probability in every language to avoid biasing unknown text towards rare languages.
    totals = np.maximum(counts.sum(axis=2, keepdims=True), 1)
    log_probabilities = np.log(
        counts / totals + _SMOOTHING / totals.min(initial=2.0**20)
    )
    log_probabilities[:, :, 0] = 0
    return LanguageModel(languages, log_probabilities)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Add ``languages`` (each language's share of ``text``), ``lang_pred`` (the top one) and ``score`` (its share).

    Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if the model has no
    languages. Ties are broken by language name. Predictions depend only on the text, so duplicate rows get the same
    result. Existing columns with the output names are overwritten.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].fill_null("")
        shares = np.zeros((len(texts), len(labels)))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if model.languages and has_letters.any():
            shares[has_letters, :-1] = model.proportions(
                texts.filter(has_letters), penalty
            ).T
        ranking = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.minimum(np.take_along_axis(shares, ranking, axis=1), 1)
        is_present = sorted_shares > 0
        language_structs = pa.StructArray.from_arrays(
            [labels.take(ranking[is_present]), sorted_shares[is_present]],
            ["lang", "share"],
        )
        top_indices = np.where(is_present[:, 0], ranking[:, 0], len(model.languages))
        return [
            labels.take(top_indices),
            sorted_shares[:, 0],
            to_list_array(language_structs, lengths_to_offsets(is_present.sum(axis=1))),
        ]

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return with_arrow_columns(docs, ["text"], lambda: predict_batch, schema)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose top known language has a share of at least ``min_score``, leaving their columns unchanged.

    Texts that are null or contain no letters are dropped. If the model has no languages, all other documents are kept.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    meets_min_score = (F.col("score") > 0) & (F.col("score") >= min_score)
    return apply_preserving_columns(
        docs, ["text"], lambda df: identify_languages(df, model).where(meets_min_score)
    )
