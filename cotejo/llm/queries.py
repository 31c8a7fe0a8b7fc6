"""Queries that run each operator on its table in a data directory with production settings and summarise the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.llm import credentials, personal_data
from cotejo.llm.byte_pairs import encode_texts, read_ranks
from cotejo.llm.decontamination import find_contamination
from cotejo.llm.embedding_dedup import find_similar_vector_groups
from cotejo.llm.language import identify_languages, train_language_identifier
from cotejo.llm.language_model import score_texts, train_text_model
from cotejo.llm.line_dedup import dedup_lines
from cotejo.llm.minhash import MinHashConfig, find_near_duplicate_groups
from cotejo.llm.spans import format_spans
from cotejo.llm.url_rules import apply_url_rules
from cotejo.operators.frames import create_literal_df

RANK_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = [
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the 50,000-token byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _is_held_out(num_folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def _span_summary_columns(kinds: tuple[str, ...]) -> list[Column]:
    """Return columns with the span count for each of ``kinds``, a digest of those spans, and all ``spans`` as text."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    return [
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]


def token_summary_columns() -> list[Column]:
    """Return columns with the token count and the digests of ``token_ids`` and the ``decoded`` bytes."""
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and report the number removed per document."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on the labels of 75% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        train_language_identifier(docs.where(~_is_held_out(4))),
    )
    mixture = F.transform(
        "languages", lambda entry: F.format_string("%s:%.3f", entry.lang, entry.share)
    )
    return predictions.select(
        "doc_id",
        _is_held_out(4),
        "lang_pred",
        "score",
        F.array_join(mixture, ",").alias("mixture"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII and quasi-identifier spans in each document."""
    redacted = personal_data.redact_pii(read_corpus_table(spark, data_dir))
    return redacted.select("doc_id", *_span_summary_columns(personal_data.PII_KINDS))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and are connected by a cosine similarity of at least 0.93."""
    return find_similar_vector_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a word-bigram Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir),
        MinHashConfig(shingle_words=2, threshold=0.8),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the spans of secrets and their associated credential fields in each document."""
    detections = credentials.find_secrets(read_corpus_table(spark, data_dir))
    return detections.select("doc_id", *_span_summary_columns(credentials.STRONG_KINDS))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum similarity."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("passages").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("passages.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(F.col("passages.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 6/7 of the documents."""
    docs = read_corpus_table(spark, data_dir)
    model = train_text_model(docs.where(~_is_held_out(7)))
    train_tokens = F.lit(model.unigrams.total).cast("bigint").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning the token count and two digests."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return encode_texts(
        docs, load_default_ranks(tokenizer_dir), round_trip=True
    ).select("doc_id", *token_summary_columns())
