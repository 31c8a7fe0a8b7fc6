"""PII detection and redaction tests. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

from cotejo.llm.personal_data import redact_pii
from cotejo.llm.queries import personal_data_spans
from tests.llm.support import (
    get_physical_plan,
    read_sample_rows,
    create_texts_df,
    with_extra_columns,
)
from tests.support import to_multiset


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_identifier_spans_match_reference_patterns(spark):
    parts = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "-",
        " ",
        "😀",
        "é",
        "1",
        "256",
        "0000000000007",
        "10.0.0.1",
        "+",
        "(",
        "\n",
    ]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0000", "x"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)]
    result_df = redact_pii(create_texts_df(spark, enumerate(texts)), min_support=10_000)
    assert {row.doc_id: row.spans for row in result_df.collect()} == dict(
        enumerate(map(reference_spans, texts))
    )
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))


def test_sample_spans_match_reference(spark, sample):
    results_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample).collect()
    }
    for doc in read_sample_rows(sample):
        spans, row = reference_spans(doc["text"]), results_by_id.pop(doc["doc_id"])
        spans_str = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(spans_str.encode()).hexdigest()
        assert row.spans.startswith(spans_str) and bool(row.spans) == bool(spans)
        assert [row[f"n_{pii_type}"] for pii_type in REFERENCE_RULES] == [
            spans_str.count(pii_type) for pii_type in REFERENCE_RULES
        ]
    assert not results_by_id


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    clean_texts = [f"note {i}: write to the market office today" for i in range(200)]
    pii_texts = [
        f"Write to Marwick{'!' * i} (Zyxel office) at jo@example.org" for i in range(3)
    ]
    duplicates = ["Quill is at q@example.org"] * 5
    results = (
        redact_pii(
            create_texts_df(spark, enumerate([*pii_texts, *duplicates, *clean_texts]))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert results[1].text == "Write to mar*! ([REDACTED] office) at [EMAIL]"
    assert list(map(tuple, results[0].spans)) == [
        ("email", 35, 49),
        ("term", 9, 16),
        ("term", 18, 23),
    ]
    assert [row.text for row in results[3:]] == [
        "Quill is at [EMAIL]"
    ] * 5 + clean_texts


def test_redacts_name_cooccurring_with_same_email_in_two_distinct_texts(spark):
    clean_texts = [f"note {i}: write to us or ask at the office" for i in range(200)]
    pii_texts = [
        "Write to Zyxel at jo@example.org",
        *["Ask Zyxel at jo@example.org"] * 3,
    ]
    results = (
        redact_pii(create_texts_df(spark, enumerate(pii_texts + clean_texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in results] == [
        "Write to [REDACTED] at [EMAIL]",
        *["Ask [REDACTED] at [EMAIL]"] * 3,
        *clean_texts,
    ]


def test_lower_disclosure_threshold_redacts_weaker_quasi_identifiers(spark):
    texts = (
        [f"hint{'.' * n} jo@example.org" for n in range(3)]
        + ["hint"] * 7
        + ["other"] * 290
    )
    docs = create_texts_df(spark, enumerate(texts))
    # The term "hint" raises the email's probability from 1/100 to 3/10, disclosing 74% of its information content.
    assert (
        redact_pii(docs, max_disclosure=0.75).orderBy("doc_id").first().text
        == "hint [EMAIL]"
    )
    assert (
        redact_pii(docs, max_disclosure=0.73).orderBy("doc_id").first().text
        == "[REDACTED] [EMAIL]"
    )


def test_edge_case_rows_and_long_repeated_patterns(spark):
    clean_texts = ["1 " * 100_000, "7" * 200_000, "a" * 200_000 + " @", None, ""]
    rows = [
        *enumerate(clean_texts),
        (None, "é a@b.c"),
        (7, "a@b" + ".c" * 50_000),
        (8, "😀 a@b.c " * 20_000),
    ]
    rows += [(9, "+1 10.20.30.40 x")] * 2
    result_df = redact_pii(
        with_extra_columns(create_texts_df(spark, rows), "spans digest terms")
    ).select("doc_id", "text")
    expected = [
        *enumerate(clean_texts),
        (None, "é [EMAIL]"),
        (7, "[EMAIL]"),
        (8, "😀 [EMAIL] " * 20_000),
    ]
    assert to_multiset(result_df) == to_multiset(expected + [(9, "[PHONE] x")] * 2)


def test_empty_input(spark):
    assert redact_pii(create_texts_df(spark, [])).isEmpty()
