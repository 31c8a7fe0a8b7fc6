"""Find personal identifiers, and the words that would give them away, with built-in functions only.

Masking an address is of little use if the text keeps a word that occurs only beside that address. What a term tells
about an identifier is their pointwise mutual information over the documents of the corpus. Where that comes close to
the identifier's whole information content, the term is generalised or removed (Sánchez and Batet, 2016).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotejo.llm.spans import let, find_regex_spans, replace_spans, drop_span_values
from cotejo.runtime import Stage, scratch_tables, stage

PII_KINDS = ("email", "ip", "card", "phone")

# The identifiers' patterns. Possessive repeats and the checks on where a run starts change no match; they keep the
# search linear, and off the stack, on very long runs.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_TERM_PATTERN = r"[\p{L}\p{N}]+"
_STEM_LENGTH = 3


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    weighted = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda total, n: total + F.when(n > 9, n - 9).otherwise(n),
        )
        % 10
        == 0
    )


def find_pii_spans(text: Column) -> Column:
    """The spans of e-mail addresses, IPv4 addresses, card numbers and phone numbers, in that order and then by start.

    Each kind is matched on its own, so spans of different kinds may overlap. A match that fails its check is dropped.
    """

    def is_address(span: Column) -> Column:
        return F.forall(
            F.split(span.value, r"\."), lambda part: part.try_cast("int") <= 255
        )

    def is_card(span: Column) -> Column:
        return let(
            _extract_digits(span.value),
            lambda digits: F.length(digits).between(16, 19) & _passes_luhn(digits),
        )

    def is_phone(span: Column) -> Column:
        return F.length(_extract_digits(span.value)).between(8, 15)

    def find(has_digit: Column) -> Column:
        return F.concat(
            find_regex_spans(text, "email", _EMAIL_PATTERN, text.contains("@")),
            F.filter(find_regex_spans(text, "ip", _IP_PATTERN, has_digit), is_address),
            F.filter(find_regex_spans(text, "card", _CARD_PATTERN, has_digit), is_card),
            F.filter(
                find_regex_spans(text, "phone", _PHONE_PATTERN, has_digit), is_phone
            ),
        )

    return let(text.rlike("[0-9]"), find)


def redact_pii(
    docs: DataFrame, max_disclosure: float = 0.9, min_support: int = 2
) -> DataFrame:
    """Per row: ``doc_id``, the ``spans`` of personal data, and the ``text`` without them.

    An identifier is replaced by its kind. In a document that holds it, a word is a span of kind ``term`` if it
    discloses at least ``max_disclosure`` of the identifier's information, and the two occur together in at least
    ``min_support`` different texts. Such a word is cut to its first letters if those are common enough to be safe,
    and removed otherwise. A document without an identifier has none to give away, and is left as it is.

    Null and empty texts have no spans. Results follow from the text alone, so ids may be null or repeated; every row
    counts in the statistics. An identifier that all rows hold carries no information. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    digest = F.sha2("text", 256).alias("digest")
    found = texts.select(
        "doc_id",
        "text",
        F.explode(F.array(find_pii_spans(F.col("text")))).alias("spans"),
    )
    holders = stage(
        found.where(F.size("spans") > 0).select("*", digest), "identifier-holders"
    )
    with scratch_tables(docs.sparkSession) as scratch:
        terms = stage(
            _find_quasi_identifiers(
                texts, holders, max_disclosure, min_support, scratch
            ),
            "revealing-terms",
        )

    def placeholder(span: Column) -> Column:
        return F.when(span.kind == "term", span.value).otherwise(
            F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        )

    marked = holders.join(terms, "digest", "left").withColumn(
        "spans", F.expr("spans || coalesce(terms, array())")
    )
    cleaned = marked.withColumn(
        "text", replace_spans(F.col("text"), F.col("spans"), placeholder)
    )
    together = cleaned.select(*found.columns).union(found.where(F.size("spans") == 0))
    return together.select(
        "doc_id", drop_span_values(F.col("spans")).alias("spans"), "text"
    )


def _compute_document_frequencies(texts: DataFrame) -> DataFrame:
    """Every lower-cased ``term`` of the corpus, with its ``stem`` and the number of documents that have it."""
    spellings = F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0))
    terms = F.array_distinct(F.split(F.lower(F.array_join(spellings, " ")), " "))
    counted = (
        texts.select(F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
    )
    return counted.withColumn("stem", F.substring("term", 1, _STEM_LENGTH))


def _find_term_positions(distinct: DataFrame) -> DataFrame:
    """For each text's ``digest``, every ``term`` outside its identifiers with the ``places`` where it stands."""
    blanked = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span: F.repeat(F.lit(" "), span.end - span.start),
    )
    words = distinct.select(
        "digest",
        "copies",
        F.inline(
            let(blanked, lambda text: find_regex_spans(text, "term", _TERM_PATTERN))
        ),
    )
    places = F.collect_list(F.struct("start", "end")).alias("places")
    return words.groupBy("digest", "copies", F.lower("value").alias("term")).agg(places)


def _find_frequent_entities(
    distinct: DataFrame, min_support: int, scratch: Stage
) -> DataFrame:
    """For each text's ``digest``, the well-supported identifiers in it as ``entity``, and ``entity_docs`` in all.

    Identifiers that occur in exactly the same texts are revealed by the same terms, and count as one entity. A copied
    directory of thousands of addresses thus costs no more than a single address.
    """

    def canonical(span: Column) -> Column:
        value = F.when(
            span.kind.isin("card", "phone"), _extract_digits(span.value)
        ).otherwise(F.lower(span.value))
        return F.concat_ws(":", span.kind, value)

    named = F.explode(F.array_distinct(F.transform("spans", canonical))).alias(
        "identifier"
    )
    mentions = distinct.select("digest", "copies", named)
    totals = mentions.groupBy("identifier").agg(
        F.bit_xor(F.xxhash64("digest")).alias("entity"),
        F.sum("copies").alias("entity_docs"),
        F.count("*").alias("n"),
    )
    supported = scratch(totals.where(F.col("n") >= min_support), "identifiers")
    return (
        mentions.join(supported, "identifier")
        .select("digest", "entity", "entity_docs")
        .distinct()
    )


def _find_quasi_identifiers(
    texts: DataFrame,
    holders: DataFrame,
    max_disclosure: float,
    min_support: int,
    scratch: Stage,
) -> DataFrame:
    """For each text's ``digest``, the spans of its revealing ``terms``, with what is to replace each as its value."""
    total = float(texts.count())

    def discloses(joint_docs: str, term_docs: str) -> Column:
        information = F.log(total / F.col("entity_docs"))
        mutual = information + F.log(F.col(joint_docs) / F.col(term_docs))
        return (information > 0) & (mutual >= max_disclosure * information)

    alike = [F.first(name).alias(name) for name in ("text", "spans")]
    distinct = scratch(
        holders.groupBy("digest").agg(F.count("*").alias("copies"), *alike),
        "distinct-holders",
    )
    entities = scratch(
        _find_frequent_entities(distinct, min_support, scratch), "entities"
    )
    vocabulary = scratch(
        _compute_document_frequencies(texts).where(F.col("term_docs") >= min_support),
        "term-frequencies",
    )

    # A term only meets the entities that it would disclose if it stood in every one of their documents.
    terms = _find_term_positions(distinct.join(entities, "digest", "left_semi")).join(
        vocabulary, "term"
    )
    beside = scratch(
        terms.join(entities, "digest").where(discloses("entity_docs", "term_docs")),
        "co-occurrences",
    )
    together = beside.groupBy("entity", "entity_docs", "term", "term_docs", "stem").agg(
        F.sum("copies").alias("joint_docs"), F.count("*").alias("support")
    )
    risky = together.where(
        (F.col("support") >= min_support) & discloses("joint_docs", "term_docs")
    )

    # A stem is in at least as many documents as its commonest word, so this never understates what it discloses.
    stems = scratch(
        vocabulary.groupBy("stem").agg(F.max("term_docs").alias("stem_docs")),
        "stem-frequencies",
    )
    unsafe = (
        discloses("entity_docs", "stem_docs") | (F.col("stem") == F.col("term"))
    ).alias("unsafe")
    judged = scratch(
        risky.join(stems, "stem").select("entity", "term", unsafe), "risky-terms"
    )
    verdicts = (
        beside.join(judged, ["entity", "term"])
        .groupBy("digest", "stem", "places")
        .agg(F.expr("if(bool_or(unsafe), '[REDACTED]', stem || '*') AS value"))
    )
    span = F.struct(F.lit("term").alias("kind"), "start", "end", "value")
    occurrences = verdicts.select("digest", "value", F.inline("places"))
    return occurrences.groupBy("digest").agg(
        F.sort_array(F.collect_list(span)).alias("terms")
    )
