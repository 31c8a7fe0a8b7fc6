"""Test the corpus pipeline, running each stage on the previous stage's output."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cotejo.llm import batches, decontamination, minhash
from cotejo.llm.byte_pairs import decode_tokens
from cotejo.llm.queries import load_default_ranks
from cotejo.runtime import stage
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    with_extra_columns,
    replace_words,
)
from tests.support import create_df

ITEM = generate_text(500, 30)
FOOTER = generate_text(501, 8)
CLEAN_DOCS = {n: generate_text(n, 150, "aa" if n % 2 else "bb") for n in range(20)}
DIRTY_DOCS = {
    30: None,
    31: "404 !!",
    40: CLEAN_DOCS[1],
    41: f"{generate_text(41, 50)}\n{FOOTER}",
    42: f"{generate_text(42, 50)}\n{FOOTER}.",
    50: replace_words(CLEAN_DOCS[3], [70]),
    60: f"{generate_text(60, 40)} {ITEM} {generate_text(61, 40)}",
}


def write_corpus(spark, data_dir, texts):
    rows = [
        (n, text, None if n > 20 else "aa" if n % 2 else "bb", None, len(text or ""))
        for n, text in texts
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), (5, CLEAN_DOCS[5])],
    )


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, corpus):
    docs = with_extra_columns(
        spark.read.parquet(f"{corpus}/documents.parquet"),
        "score n_lines kept version token_ids",
    )
    removed_ids = []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        result_df = stage(transform(spark, docs, corpus), name)
        assert (
            result_df.dtypes == docs.dtypes
            and result_df.where(F.length("text") != F.col("n_chars")).isEmpty()
        )
        removed_ids.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(result_df.select("doc_id"))
                .collect()
            )
        )
        docs = result_df
    assert removed_ids == [[30, 31], [40], [5, 50], [60]]
    assert corpus_pipeline.tokenize(spark, docs, corpus).count() == 22


def test_tokens_decode_to_cleaned_corpus(spark, corpus):
    results = decode_tokens(
        corpus_pipeline.run(spark, corpus), load_default_ranks()
    ).collect()
    assert {row.doc_id: row.decoded.decode() for row in results} == {
        **CLEAN_DOCS,
        41: DIRTY_DOCS[41],
        42: generate_text(42, 50),
    }


@pytest.mark.parametrize(
    "name, module",
    [
        ("minhash_dedup", minhash),
        ("decontamination", decontamination),
        ("bpe_encoding", batches),
    ],
)
def test_large_partition_is_split_into_small_arrow_batches(
    spark, corpus, monkeypatch, name, module
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_slices = batches.slices

    def slice_with_size_check(input_batches, *args):
        for batch in input_batches:
            if batch.nbytes > 3 * 2**20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes arrived.")
            yield from original_slices([batch], *args)

    monkeypatch.setattr(module, "slices", slice_with_size_check)
    docs = spark.range(100, 200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(' word' || id, 8000) AS text"
    )
    original_limit = spark.conf.get(config_key)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus)
    assert sorted(row.doc_id for row in result_df.select("doc_id").collect()) == list(
        range(100, 200)
    )
    assert spark.conf.get(config_key) == original_limit


def test_text_exceeding_batch_size_is_fully_encoded(spark, corpus):
    text = " word" * 500_000
    docs = create_df(spark, "doc_id bigint, text string", [(1, text)])
    results = (
        corpus_pipeline.tokenize(spark, docs, corpus)
        .select("n_tokens", "decoded_sha256")
        .collect()
    )
    assert list(map(tuple, results)) == [
        (500_000, hashlib.sha256(text.encode()).hexdigest())
    ]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
