"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from itertools import combinations

import pytest

from cotejo.llm.line_dedup import (
    dedup_lines,
    deletion_variants,
    drop_repeated_lines,
    is_within_edit_distance,
)
from cotejo.llm.queries import deduplicated_lines
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    create_texts_df,
    with_extra_columns,
)
from tests.support import to_multiset


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force(rows, max_edits, min_length):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        n_lines = 0
        n_exact = 0
        n_near = 0
        for raw in text.split("\n"):
            line = raw.strip(" \t\r")
            n_lines += bool(line)
            candidates = (
                other for other in seen if min(len(other), len(line)) >= min_length
            )
            if line and line in seen:
                n_exact += 1
            elif line and any(
                levenshtein(line, other) <= max_edits for other in candidates
            ):
                n_near += 1
            else:
                retained_lines.append(raw)
            seen |= {line} - {""}
        result.append((doc_id, "\n".join(retained_lines), n_lines, n_exact, n_near))
    return result


def mutate_line(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(("max_edits", "min_length"), [(0, 6), (1, 6), (2, 6), (1, 1)])
def test_matches_brute_force(spark, max_edits, min_length):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé😀", k=rng.randint(1, 14))) for _ in range(25)
    ]
    lines = [
        mutate_line(rng, rng.choice(base_lines), rng.randint(0, 3)) + " \r" * (n % 2)
        for n in range(300)
    ]
    rows = [(40 - i, "\n".join(lines[i::60])) for i in range(60)]
    expected = brute_force(rows, max_edits, min_length)
    assert to_multiset(
        dedup_lines(create_texts_df(spark, rows), max_edits, min_length)
    ) == to_multiset(expected)
    assert max_edits == 0 or sum(row[4] for row in expected) > 30


@pytest.mark.parametrize("deletions", [1, 2, 3])
def test_deletion_variant_hashes_match_direct_hashes(deletions):
    line = "abbé😀a"
    variants = [
        "".join(c for i, c in enumerate(line) if i not in deleted)
        for deleted in combinations(range(6), deletions)
    ]
    actual = [
        value for hashes, _ in deletion_variants(line, deletions) for value in hashes
    ]
    assert actual == [next(deletion_variants(variant, 0))[0][0] for variant in variants]


def test_bounded_edit_distance_matches_levenshtein():
    rng = random.Random(3)
    for _ in range(2000):
        left, right = (
            "".join(rng.choices("ab", k=rng.randint(0, 7))) for _ in range(2)
        )
        assert all(
            is_within_edit_distance(left, right, k) == (levenshtein(left, right) <= k)
            for k in range(4)
        )


def test_edge_case_rows_and_very_long_line(spark):
    long = generate_text(1, 30_000)
    short = generate_text(2, 10)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, long),
        (5, long[:-9] + "#" + long[-8:]),
        (None, short),
    ]
    rows += [(6, f"own\n{short}!\n\nown")] * 2 + [(6, "other")]
    result_df = dedup_lines(
        with_extra_columns(create_texts_df(spark, rows), "version exact n_near a.b")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "version",
        "exact",
        "a.b",
        "n_lines",
        "n_exact",
        "n_near",
    ]
    expected = [
        (1, None, 0, 0, 0),
        (2, "", 0, 0, 0),
        (3, " \n\n", 0, 0, 0),
        (4, long, 1, 0, 0),
        (5, "", 1, 0, 1),
    ]
    expected += [
        (None, short, 1, 0, 0),
        (6, "own\n", 3, 1, 1),
        (6, "own\n", 3, 1, 1),
        (6, "other", 1, 0, 0),
    ]
    assert to_multiset(
        result_df.select("doc_id", "text", "n_lines", "n_exact", "n_near")
    ) == to_multiset(expected)


def test_keeps_first_of_many_lines_sharing_a_deletion_variant(spark):
    rows = [
        (i, f"the same heading but for {chr(0x4E00 + i)} one character")
        for i in range(3000)
    ]
    deduped_df = drop_repeated_lines(
        with_extra_columns(create_texts_df(spark, [*rows, (-1, None)]), "n_lines")
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(*rows[0], "n_lines"), (-1, None, "n_lines")]
    )


def test_removes_short_lines_within_one_edit(spark):
    docs = create_texts_df(
        spark,
        [(1, "Page 1 of 9\n7"), (2, "Page 2 of 9\nown\n17"), (3, "Page 2 of 19\n8")],
    )
    assert to_multiset(drop_repeated_lines(docs)) == to_multiset(
        [(1, "Page 1 of 9\n7"), (2, "own")]
    )


def test_empty_input(spark):
    assert dedup_lines(create_texts_df(spark, [])).isEmpty()


def test_removes_all_duplicate_lines_from_sample(spark, sample):
    results = deduplicated_lines(spark, sample).collect()
    before = [
        line.strip()
        for row in read_sample_rows(sample)
        for line in row["text"].split("\n")
        if line.strip()
    ]
    after = [
        line.strip() for row in results for line in row.text.split("\n") if line.strip()
    ]
    assert sum(row.n_exact for row in results) == len(before) - len(set(before))
    assert (
        len(after)
        == len(set(after))
        == len(set(before)) - sum(row.n_near for row in results)
    )
