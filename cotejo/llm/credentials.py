"""Find secrets, and link the parts of a credential, with built-in functions only.

A usable credential has several parts: who (an identifier), the proof (a secret) and where (an endpoint). Some
patterns are telling enough to report on their own. Others, such as a user name, a URL or a random-looking word, are
everywhere in harmless text, and are reported only if a complementary part stands near them in the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotejo.llm.selection import DOCUMENT_KEY, select_versioned_texts
from cotejo.llm.spans import (
    let,
    find_regex_spans,
    replace_spans,
    sort_spans,
    drop_span_values,
)
from cotejo.operators.frames import null_safe_join
from cotejo.runtime import stage

STRONG_KINDS = ("assign", "access", "hex")
# Every kind of span, in the order in which ties are listed, and the part that it plays in a credential.
ROLES = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "account": "identifier",
    "key": "secret",
    "opaque": "secret",
    "url_password": "secret",
    "endpoint": "endpoint",
}

# The patterns of the kinds, and of the line that ends a scope: a blank one, or the heading of a section.
_ASSIGN_OPERATOR_PATTERN = r"""["']? *+[:=] *+["']?"""
_SECRET_ASSIGNMENT_PATTERN = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_AWS_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_ACCOUNT_PATTERN = rf"(?i:user(?:_?name)?|login|uid|(?:client|account|app|key)_?s?id){_ASSIGN_OPERATOR_PATTERN}[A-Za-z0-9@_.-]{{3,}}"
_KEY_PATTERN = rf"(?i:pwd|pass(?:phrase)?|auth|credentials?|key(?<!apikey|api_key)){_ASSIGN_OPERATOR_PATTERN}[^\s\"',;]{{6,}}"
_OPAQUE_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{32,}+={0,2}"
_URL_PASSWORD_PATTERN = r":(?<=://[^\s:/@]{0,64}:)[^\s:/@]++@"
_URL_HOST_PATTERN = r"://(?:[^\s/@]++@)?+[A-Za-z0-9.-]++(?::[0-9]++)?"
_ENDPOINT_PATTERN = rf"{_URL_HOST_PATTERN}|(?i:host(?:name)?|server|endpoint){_ASSIGN_OPERATOR_PATTERN}[A-Za-z0-9.-]{{4,}}+(?!:/)"
_SCOPE_END_PATTERN = r"\n[ \t\r]*+(?:(?=\n)|\[[^\[\]\n]++\])"


def _find_candidate_spans(text: Column) -> Column:
    """The spans of all kinds, and of the ends of scopes if there is any other."""

    def has_long_value(span: Column) -> Column:
        return (
            F.length(F.regexp_extract(span.value, _SECRET_ASSIGNMENT_PATTERN, 1)) >= 6
        )

    def looks_random(span: Column) -> Column:
        return (
            span.value.rlike("[a-z]")
            & span.value.rlike("[A-Z]")
            & span.value.rlike("[0-9]")
        )

    def find(has_sign: Column, has_long_word: Column) -> Column:
        return F.concat(
            F.filter(
                find_regex_spans(text, "assign", _SECRET_ASSIGNMENT_PATTERN, has_sign),
                has_long_value,
            ),
            find_regex_spans(text, "access", _AWS_ACCESS_KEY_PATTERN, has_long_word),
            find_regex_spans(text, "hex", _HEX_PATTERN, has_long_word),
            find_regex_spans(text, "account", _ACCOUNT_PATTERN, has_sign),
            find_regex_spans(text, "key", _KEY_PATTERN, has_sign),
            F.filter(
                find_regex_spans(text, "opaque", _OPAQUE_TOKEN_PATTERN, has_long_word),
                looks_random,
            ),
            find_regex_spans(text, "url_password", _URL_PASSWORD_PATTERN, has_sign),
            find_regex_spans(text, "endpoint", _ENDPOINT_PATTERN, has_sign),
        )

    def with_scope_ends(parts: Column) -> Column:
        return F.concat(
            parts, find_regex_spans(text, "end", _SCOPE_END_PATTERN, F.size(parts) > 1)
        )

    hints = F.array(text.contains("=") | text.contains(":"), text.rlike(r"[\w+/-]{20}"))
    return drop_span_values(
        let(let(hints, lambda hint: find(hint[0], hint[1])), with_scope_ends)
    )


def _role_for_kind(kind: Column) -> Column:
    return F.create_map(*[F.lit(name) for pair in ROLES.items() for name in pair])[kind]


def _link_credential_parts(scanned: DataFrame, reach: int) -> DataFrame:
    """Every part with its ``partner``: the start of the nearest complementary part within ``reach`` in its scope.

    The interval join is an equi-join on cells of ``reach`` characters. Parts of one kind do not overlap, so a cell
    holds a bounded number of them, however long its scope is.
    """
    spans = scanned.select(*DOCUMENT_KEY, F.inline("candidates")).distinct()
    before = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    scoped = spans.withColumn(
        "scope", F.count_if(F.col("kind") == "end").over(before)
    ).where("kind <> 'end'")
    parts = scoped.withColumn("is_secret", _role_for_kind(F.col("kind")) == "secret")

    def cells(margin: int) -> Column:
        return F.explode(
            F.expr(
                f"sequence(greatest(start - {margin}, 0) DIV {reach}, (end + {margin}) DIV {reach})"
            )
        )

    partners = parts.select(
        *DOCUMENT_KEY,
        "scope",
        (~F.col("is_secret")).alias("is_secret"),
        F.col("start").alias("partner_start"),
        F.col("end").alias("partner_end"),
        cells(0).alias("cell"),
    )
    near = F.expr(f"partner_start <= end + {reach} AND partner_end >= start - {reach}")
    keys = [*DOCUMENT_KEY, "scope", "is_secret", "cell"]
    met = null_safe_join(
        parts.withColumn("cell", cells(reach)), partners, keys, "left", near
    )
    gap = F.expr("greatest(partner_start - end, start - partner_end)")
    nearest = F.min_by(
        "partner_start", F.when(gap.isNotNull(), F.struct(gap, "partner_start"))
    )
    return met.groupBy(*DOCUMENT_KEY, "kind", "start", "end").agg(
        nearest.alias("partner")
    )


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Per row: ``doc_id``, ``version`` (a hash of the text) and ``spans``, by start and then in the order of ``ROLES``.

    A span has ``kind``, ``start``, ``end`` and ``partner``. A secret's partner is the nearest identifier or endpoint
    within ``reach`` characters, and theirs is the nearest secret; it is named by its start, the earlier one on a tie.
    Blank lines and section headings cut such links. Spans of the ``STRONG_KINDS`` are always reported, and others only
    if they have a partner.

    Null and empty texts have no spans. Results follow from the text alone, so ids may be null or repeated. Other
    columns are ignored.
    """
    scanned = stage(
        select_versioned_texts(docs).select(
            *DOCUMENT_KEY, _find_candidate_spans(F.col("text")).alias("candidates")
        ),
        "parts",
    )
    reported = _link_credential_parts(scanned, reach).where(
        F.isnotnull("partner") | F.col("kind").isin(*STRONG_KINDS)
    )
    found = reported.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("kind", "start", "end", "partner")).alias("spans")
    )
    kinds = F.array(*map(F.lit, ROLES))
    spans = sort_spans(
        F.coalesce("spans", F.array()),
        lambda span: [span.start, F.array_position(kinds, span.kind)],
    )
    return null_safe_join(
        scanned.select(*DOCUMENT_KEY), found, DOCUMENT_KEY, "left"
    ).withColumn("spans", spans)


def mask_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Per row: ``doc_id``, and the ``text`` with each span of ``find_secrets`` replaced by its role."""
    found = (
        find_secrets(docs, reach)
        .where(F.size("spans") > 0)
        .dropDuplicates(DOCUMENT_KEY)
    )
    joined = null_safe_join(select_versioned_texts(docs), found, DOCUMENT_KEY, "left")
    masked = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span: F.format_string("[%S]", _role_for_kind(span.kind)),
    )
    return joined.select("doc_id", masked.alias("text"))
