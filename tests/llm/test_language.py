"""Tests for language identification on held-out documents and mixed-language texts with known proportions."""

import zlib

import pytest

from cotejo.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_identifier,
)
from cotejo.llm.queries import document_languages
from tests.llm.support import (
    SYLLABLES,
    generate_text,
    read_sample_rows,
    create_texts_df,
    with_extra_columns,
)
from tests.support import to_multiset, create_df


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(seed, 200, language))
        for language in SYLLABLES
        for seed in range(10)
    ]
    return train_language_identifier(
        create_df(
            spark,
            "lang string, text string",
            [*rows, (None, "x"), ("aa", None), ("aa", "")],
        )
    )


def test_accuracy_on_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample)}
    predictions = document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"aa": 400},
        {"bb": 280, "aa": 120},
        {"cc": 200, "aa": 120, "bb": 80},
        {"aa": 380, "cc": 20},
    ]
    texts = [
        " ".join(
            generate_text(99, num_words, language)
            for language, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    for row in identify_languages(
        create_texts_df(spark, enumerate(texts)), model
    ).collect():
        expected = {
            language: num_words / 400
            for language, num_words in mixtures[row.doc_id].items()
        }
        assert dict(row.languages) == pytest.approx(expected, abs=0.02)
        assert (row.lang_pred, row.score) == tuple(
            row.languages[0]
        ) and row.lang_pred == next(iter(expected))


def test_higher_penalty_detects_fewer_languages(spark, model):
    docs_df = create_texts_df(
        spark, [(1, generate_text(99, 380) + " " + generate_text(99, 20, "cc"))]
    )
    assert dict(identify_languages(docs_df, model, penalty=1000).first().languages) == {
        "aa": 1.0
    }


def test_handles_edge_case_rows_and_long_text_without_truncation(spark, model):
    long_text = generate_text(1, 20_000) + " " + generate_text(2, 80_000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — ?! 😀"),
        (None, "SCHUNG"),
        (5, "ский"),
        (5, "ский"),
        (6, long_text),
    ]
    result_df = identify_languages(
        with_extra_columns(create_texts_df(spark, rows), "score lang a.b"), model
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "a.b",
        "lang_pred",
        "score",
        "languages",
    ]
    assert to_multiset(
        result_df.selectExpr("doc_id", "lang_pred", "round(score, 2)")
    ) == to_multiset(
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (None, "bb", 1),
            (5, "cc", 1),
            (5, "cc", 1),
            (6, "bb", 0.8),
        ]
    )


def test_filter_drops_texts_without_a_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(7, 100, language) for language in SYLLABLES)
    docs_df = with_extra_columns(
        create_texts_df(
            spark, [(1, generate_text(7, 3)), (2, mixed_text), (3, "404"), (4, None)]
        ),
        "score",
    )
    assert to_multiset(filter_by_language_score(docs_df, model)) == to_multiset(
        [(1, generate_text(7, 3), "score")]
    )


def test_handles_empty_training_data_or_input(spark, model):
    untrained_model = train_language_identifier(
        create_df(spark, "lang string, text string", [])
    )
    docs_df = create_texts_df(spark, [(1, "words"), (2, "404")])
    assert {
        row.lang_pred for row in identify_languages(docs_df, untrained_model).collect()
    } == {"und"}
    assert to_multiset(
        filter_by_language_score(docs_df, untrained_model)
    ) == to_multiset([(1, "words")])
    assert identify_languages(create_texts_df(spark, []), model).isEmpty()
