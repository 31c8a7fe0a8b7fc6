"""Tests for the utilities shared by multiple operators."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cotejo.llm import selection
from cotejo.llm.batches import slices
from cotejo.llm.components import connected_components
from cotejo.llm.spans import find_regex_spans, replace_spans
from cotejo.llm.words import hash_whitespace_tokens, hash_alphanumeric_tokens
from cotejo.runtime import scratch_tables
from tests.llm.support import reference_connected_components, create_texts_df
from tests.support import to_multiset, override_settings, create_df


@hypothesis_settings(deadline=None, database=None)
@given(st.lists(st.text("abAB\0é \t\n\x0b\xa0", max_size=40), min_size=1, max_size=6))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    expected = [text.encode().lower().split() for text in texts]
    hashes = hash_whitespace_tokens(pa.array(["skipped", *texts]).slice(1))
    tokens = [token for doc_tokens in expected for token in doc_tokens]
    assert hashes.lengths.tolist() == [len(doc_tokens) for doc_tokens in expected]
    assert (
        len(set(zip(tokens, hashes.values)))
        == len(set(tokens))
        == len(set(hashes.values))
    )


def test_alphanumeric_token_hashes_ignore_case_and_punctuation():
    hashes = hash_alphanumeric_tokens(
        pa.array(["Die Straße, «été» 42!", "DIE STRASSE—ÉTÉ\n42"])
    )
    assert np.array_equal(*np.split(hashes.values, 2)) and hashes.lengths.tolist() == [
        4,
        4,
    ]


def test_batch_slicing_preserves_rows():
    batch = pa.record_batch({"text": ["a" * 700, None, "", "b" * 5000, "c"]})
    sub_batches = list(slices([batch, batch.slice(0, 0)], 1000))
    assert len(sub_batches) > 1 and pa.concat_batches(sub_batches) == batch


@pytest.mark.parametrize("edges_per_batch", ["7", "10000"])
def test_connected_components_handles_paths_stars_and_duplicate_edges(
    spark, edges_per_batch
):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(leaf, 900) for leaf in range(500, 800)],
        (1000, -5),
        (-5, 1000),
    ]
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        with scratch_tables(spark) as scratch:
            actual = connected_components(
                create_df(spark, "a bigint, b bigint", edges), scratch
            ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


@pytest.mark.parametrize("most", [0, 100])
def test_id_filters_match_with_and_without_broadcast(spark, monkeypatch, most):
    monkeypatch.setattr(selection, "MOST_IDS_BROADCAST", most)
    docs_df = create_texts_df(spark, [(1, "a"), (2, "b"), (2, "b"), (None, "c")])
    ids_df = create_df(spark, "id bigint", [(2,), (2,), (None,)])
    assert to_multiset(selection.filter_by_ids(docs_df, ids_df)) == to_multiset(
        [(2, "b"), (2, "b")]
    )
    assert to_multiset(selection.exclude_ids(docs_df, ids_df)) == to_multiset(
        [(1, "a"), (None, "c")]
    )


def test_spans_use_code_point_offsets_and_are_replaced_in_place(spark):
    texts = ["12", "\ufeff😀 1 é22\ufeff333", "none", "", None, "7 " * 1025]
    spans_col = find_regex_spans(F.col("text"), "n", "[0-9]+")
    df = create_texts_df(spark, enumerate(texts)).select("text", spans_col)
    for text, actual_spans, replaced_text in df.select(
        "*", replace_spans(df.text, spans_col, lambda span: span.kind)
    ).collect():
        assert [(span.start, span.end) for span in actual_spans] == [
            m.span() for m in re.finditer("[0-9]+", text or "")
        ]
        assert replaced_text == (text and re.sub("[0-9]+", "n", text))
