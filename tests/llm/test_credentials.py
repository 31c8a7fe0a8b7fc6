"""Tests for secret scanning. All keys, passwords and hosts are fake."""

import hashlib
import random
import re

from cotejo.llm.credentials import STRONG_KINDS, find_secrets, mask_secrets
from cotejo.llm.queries import secret_spans
from tests.llm.support import (
    get_physical_plan,
    read_sample_rows,
    create_texts_df,
    with_extra_columns,
)
from tests.support import to_multiset

FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRET_KEY = "Zz9/" * 10
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_credential_kinds(spark, texts, **options):
    rows = (
        find_secrets(create_texts_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [span.kind + "+" * (span.partner is not None) for span in row.spans]
        for row in rows
    ]


def test_strong_spans_match_reference_regexes(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "AKIA",
        "X7" * 4,
        "0f" * 6,
        "😀",
    ]
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(
                [*fragments, "secret=", "\n\n", FAKE_ACCESS_KEY], k=rng.randint(0, 16)
            )
        )
        for _ in range(2000)
    ]
    result_df = find_secrets(create_texts_df(spark, enumerate(texts)))
    strong_spans = {
        row.doc_id: [span[:3] for span in row.spans if span.kind in STRONG_KINDS]
        for row in result_df.collect()
    }
    assert strong_spans == dict(enumerate(map(reference_spans, texts)))
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_secret_spans_match_reference_on_sample_data(spark, sample):
    rows_by_id = {row.doc_id: row for row in secret_spans(spark, sample).collect()}
    for doc in read_sample_rows(sample):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(doc["text"])
        )
        row = rows_by_id.pop(doc["doc_id"])
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in STRONG_KINDS] == [
            serialized_spans.count(kind) for kind in STRONG_KINDS
        ]
    assert not rows_by_id


def test_weak_candidates_require_a_paired_credential(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "see https://example.org and user=alice": [],
        f"pwd=hunter22 {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET_KEY}": ["access+", "opaque+"],
        "host=db.example.org user=alice pwd=hunter22": [
            "endpoint+",
            "account+",
            "key+",
        ],
        "login: alice\npassword: hunter22": ["account+", "assign+"],
        "postgres://alice:hunter22@db.example.org:5432/x": [
            "endpoint+",
            "url_password+",
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": ["access"],
        f"[one]\n{FAKE_ACCESS_KEY}\n[two]\n{FAKE_SECRET_KEY}": ["access"],
    }
    assert detect_credential_kinds(spark, cases) == list(cases.values())


def test_pairs_each_span_with_nearest_complementary_span(spark):
    text = "user=alice pwd=hunter22, and user=bobby pwd=hunter33"
    spans = find_secrets(create_texts_df(spark, [(1, text)])).first().spans
    assert {span.start: span.partner for span in spans} == {
        0: 11,
        11: 0,
        29: 40,
        40: 29,
    }


def test_max_pairing_distance_is_exact_across_bucket_boundaries(spark):
    layouts = [
        (offset, gap, direction)
        for offset in range(0, 60, 7)
        for gap in (49, 50, 51)
        for direction in (1, -1)
    ]
    texts = [
        " " * offset + (" " * gap).join([FAKE_ACCESS_KEY, FAKE_SECRET_KEY][::direction])
        for offset, gap, direction in layouts
    ]
    expected = [
        ["access+", "opaque+"][::direction] if gap <= 50 else ["access"]
        for _, gap, direction in layouts
    ]
    assert detect_credential_kinds(spark, texts, reach=50) == expected


def test_masking_handles_edge_case_rows_and_long_scopes(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, f"é {FAKE_ACCESS_KEY}"),
        (3, "user=alice pwd=hunter22\n" * 5000),
        (4, "f" * 300_000),
    ]
    rows += [(5, FAKE_ACCESS_KEY), (5, FAKE_ACCESS_KEY), (5, FAKE_SECRET_KEY)]
    expected = [
        (1, None),
        (2, ""),
        (None, "é [IDENTIFIER]"),
        (3, "[IDENTIFIER] [SECRET]\n" * 5000),
        (4, "[SECRET]"),
    ]
    expected += [(5, "[IDENTIFIER]"), (5, "[IDENTIFIER]"), (5, FAKE_SECRET_KEY)]
    assert to_multiset(
        mask_secrets(with_extra_columns(create_texts_df(spark, rows), "spans version"))
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert mask_secrets(create_texts_df(spark, [])).isEmpty()
