"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import os
import random
from sys import getsizeof

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cotejo.llm import byte_pairs
from cotejo.llm.byte_pairs import (
    SPLIT_PATTERN,
    Tokenizer,
    apply_edits,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from cotejo.llm.queries import load_default_ranks, token_round_trip
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    create_texts_df,
    with_extra_columns,
)
from tests.support import create_df

EDGE_CASE_TEXT = st.text("aest'lA1 \n\t\r\x1c\x85\xa0\u2003\ufeff.é中😀\0", max_size=40)


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return load_default_ranks()


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def encoders(request):
    merge_ranks = read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken")
    )
    return Tokenizer(merge_ranks), make_tiktoken_encoder(merge_ranks)


@settings(deadline=None, database=None, max_examples=500)
@given(EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x52F)))
def test_encode_matches_tiktoken(encoders, text):
    assert encoders[0].encode(text).tolist() == encoders[1](text)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5))
def test_batch_encoding_matches_per_text_encoding(encoders, texts):
    assert encoders[0].encode_all(pa.array(texts)).to_pylist() == list(
        map(encoders[1], texts)
    )


def test_batch_encoding_does_not_split_whitespace_runs(encoders):
    texts = [
        f"word{char}\n\n\nx{char} \n"
        for char in map(chr, range(0x110000))
        if char.isspace()
    ]
    assert encoders[0].encode_all(pa.array(texts)).to_pylist() == list(
        map(encoders[1], texts)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT)
def test_incremental_edit_matches_full_reencoding(encoders, prefix, old, suffix, new):
    text = prefix + old + suffix
    edited_ids = encoders[0].edit(
        text, encoders[0].encode(text), len(prefix), len(prefix + old), new
    )
    assert edited_ids.tolist() == encoders[1](prefix + new + suffix)


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    merge_ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    tokenizer = Tokenizer(merge_ranks)
    reference_encode = make_tiktoken_encoder(merge_ranks)
    for _ in range(200):
        text = "".join(rng.choices("abc", k=rng.randint(1, 30)))
        assert tokenizer.encode(text).tolist() == reference_encode(text)


def test_last_token_table_encodes_every_prefix_and_is_resumable(ranks):
    tokenizer = Tokenizer(ranks)
    reference_encode = make_tiktoken_encoder(ranks, "(?s).+")
    text = "unbelievably aaaaaaa thethethe"
    table = tokenizer.last_tokens(text.encode())
    for end in range(len(text)):
        assert tokenizer.tokens_of(table[: end + 1]) == reference_encode(text[:end])
        extended_table = tokenizer.last_tokens(
            f"{text[:end]}ing".encode(), table[: end + 1]
        )
        assert tokenizer.tokens_of(extended_table) == reference_encode(
            f"{text[:end]}ing"
        )


def test_cache_stays_near_memory_budget_including_dict_overhead(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_BYTES_PER_MEMO", budget_bytes := 2**15)
    cache = byte_pairs._BoundedCache(str.encode)
    for word in map(str, range(2000)):
        assert cache[word] == word.encode()
        assert (
            sum(map(getsizeof, [cache, *cache, *cache.values()])) < 1.2 * budget_bytes
        )


def test_round_trip_matches_tiktoken_on_sample_data(spark, sample, ranks):
    reference_encode = make_tiktoken_encoder(ranks)
    expected = set()
    for doc in read_sample_rows(sample):
        token_ids = reference_encode(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), doc["text"])
        )
        expected.add((doc["doc_id"], len(token_ids), *digests))
    assert set(map(tuple, token_round_trip(spark, sample).collect())) == expected


def test_round_trip_handles_edge_case_rows(spark, ranks):
    rows = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|>"),
        (3, "😀"),
        (3, "😀"),
        (4, generate_text(1, 40_000).replace(" ", "")),
    ]
    encoded_df = encode_texts(
        with_extra_columns(
            create_texts_df(spark, [*rows, (5, " " * 100_000 + "x")]), "token_ids a.b"
        ),
        ranks,
    )
    assert encoded_df.columns == ["doc_id", "text", "a.b", "token_ids"]
    decoded_rows = decode_tokens(encoded_df, ranks).collect()
    assert len(decoded_rows) == 7 and all(
        row.decoded == (row.text or "").encode() for row in decoded_rows
    )


def test_decode_returns_null_for_invalid_token_ids(spark, ranks):
    tokens_df = create_df(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([64, 65],), ([64, None],), ([-1],), ([10**6],)],
    )
    assert [row.decoded for row in decode_tokens(tokens_df, ranks).collect()] == [
        None,
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_apply_edits_updates_text_and_token_ids(spark, ranks):
    rows = [
        ("one two", None, None, "fold"),
        ("one two three", 4, 7, None),
        (None, 5, 2, "x"),
        ("abc", -4, 99, "é"),
    ]
    docs_df = create_df(
        spark, "text string, edit_start int, edit_end int, replacement string", rows
    )
    edited_rows = apply_edits(encode_texts(docs_df, ranks), ranks).collect()
    assert [row.edited_text for row in edited_rows] == [
        "one twofold",
        "one  three",
        "x",
        "é",
    ]
    assert all(
        row.edited_ids == make_tiktoken_encoder(ranks)(row.edited_text)
        for row in edited_rows
    )


def test_handles_empty_input(spark, ranks):
    assert encode_texts(create_texts_df(spark, []), ranks).isEmpty()
