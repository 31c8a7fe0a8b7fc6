"""Corpus preprocessing pipeline: language filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last preserve
their input columns. ``run`` materializes each result to shared storage and reads it back for the next stage, so losing
an executor only reruns its active tasks. Shuffles leave the executor heaps full for all later stages, so texts are
sent to Python in small Arrow batches to limit off-heap memory use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotejo.llm.batches import limit_arrow_batch_size
from cotejo.llm.byte_pairs import encode_texts
from cotejo.llm.decontamination import drop_contaminated
from cotejo.llm.language import filter_by_language_score, train_language_identifier
from cotejo.llm.line_dedup import drop_repeated_lines
from cotejo.llm.minhash import drop_near_duplicates
from cotejo.llm.queries import (
    load_default_ranks,
    read_corpus_table,
    token_summary_columns,
)
from cotejo.runtime import scratch_tables, stage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least 50% in one language, using a model trained on all non-null labels.

    Texts that are null or contain no letters are dropped. A null label does not exclude a document.
    """
    with limit_arrow_batch_size(spark):
        model = train_language_identifier(docs)
    return filter_by_language_score(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that lose all their lines.

    ``n_chars`` is recomputed from the remaining text. Null and blank texts have no lines to remove and are kept.
    """
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles.

    Duplicate rows are kept once. Rows with a null text, no words or no ID are not clustered and are always kept.
    """
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table. Null and empty texts are kept."""
    with limit_arrow_batch_size(spark):
        return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the token count, and digests of the IDs and decoded bytes for each row.

    Null texts are treated as empty and produce no tokens. The result is eagerly materialized to shared storage.
    """
    encoded_df = encode_texts(
        docs.select("doc_id", "text"), load_default_ranks(), round_trip=True
    )
    with limit_arrow_batch_size(spark):
        return stage(
            encoded_df.select("doc_id", *token_summary_columns(), "token_ids"), "tokens"
        )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table. Only the final result is retained."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with limit_arrow_batch_size(spark), scratch_tables(spark) as scratch:
        for name, stage_fn in filter_stages:
            docs = scratch(stage_fn(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)
