"""Test the range join of URLs and rules against brute-force matching of every rule to every URL."""

import random
import re

import pytest

from cotejo import definitions
from cotejo.llm.queries import URL_RULES, url_verdicts
from cotejo.llm.url_rules import apply_url_rules
from tests.llm.support import read_sample_rows, with_extra_columns
from tests.support import (
    assert_tables_equal,
    to_multiset,
    run_statement,
    override_settings,
    create_df,
)

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def brute_force(pages, rules, default="allow"):
    for page_id, url in pages:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, _, verdict, rule = max(matching_rules, default=(0, 0, default, None))
        yield page_id, host, path, rule, verdict


@pytest.mark.parametrize("partitions", ["1", "23"])
def test_matches_brute_force_with_nested_rules_and_skewed_urls(spark, partitions):
    rng = random.Random(1)

    def generate_host():
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é", "😀"], k=rng.randint(1, 3))
        )

    def generate_path():
        return rng.choice(["", "/", "/x", "/x/", "/xy", "/x/y", "/\uffff", "/😀"])

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(120)
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(2000)
    ]
    pages = list(enumerate(urls + [f"http://{rules[0][1]}{rules[0][2]}"] * 1000))
    with override_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        result_df = apply_url_rules(
            create_df(spark, PAGES_SCHEMA, pages),
            create_df(spark, RULES_SCHEMA, rules),
            default="block",
        )
        assert to_multiset(result_df) == to_multiset(brute_force(pages, rules, "block"))


def test_sample_matches_brute_force(spark, sample):
    pages = [(row["page_id"], row["url"]) for row in read_sample_rows(sample, "pages")]
    assert to_multiset(url_verdicts(spark, sample)) == to_multiset(
        brute_force(pages, [tuple(rule.values()) for rule in URL_RULES])
    )


def test_sample_matches_sql_definition(spark, sample):
    expected = run_statement(
        sample, definitions.get_definition_sql("url_verdicts"), ["pages"]
    )
    assert_tables_equal(url_verdicts(spark, sample), expected)


def test_edge_case_rows_and_rules(spark):
    urls = [
        None,
        "",
        "a.net/x",
        "://",
        "x:///a",
        "HTTP://É.A.NET/X?u=http://b.org/",
        "http://a.net",
        "http://anet/",
    ]
    urls += ["http://a.net:80/", "http://a.net./", "x://.net/\n"]
    urls += ["http://a.net/" + "p" * 200_000, "x://" + "a." * 5000 + "org"]
    pages = [*enumerate(urls), (None, "x://net/"), (1, "x://net/"), (1, "x://net/")]
    rules = [
        ("block", "NET", "/"),
        ("allow", "net", "/"),
        *[("block", "org", None)] * 2,
    ]
    rules += [
        (None, "a.net", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("allow", "net", "a."),
    ]
    result_df = apply_url_rules(
        with_extra_columns(create_df(spark, PAGES_SCHEMA, pages), "host rule row"),
        create_df(spark, RULES_SCHEMA, rules),
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force(pages, [("block", "net", "/"), ("block", "org", "")])
    )


def test_empty_input_or_empty_rules(spark):
    assert apply_url_rules(
        create_df(spark, PAGES_SCHEMA, []),
        create_df(spark, RULES_SCHEMA, [("block", "net", "/")]),
    ).isEmpty()
    result_df = apply_url_rules(
        create_df(spark, PAGES_SCHEMA, [(1, "x://a/b")]),
        create_df(spark, RULES_SCHEMA, []),
    )
    assert to_multiset(result_df) == to_multiset([(1, "a", "/b", None, "allow")])
