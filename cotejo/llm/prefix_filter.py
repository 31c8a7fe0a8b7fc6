"""Prefix filtering: bucket sets by their rarest elements, so that common elements generate no candidate pairs.

With each set's shingles sorted by ascending frequency, the overlap of two sets is bounded by the length of their
suffixes starting at the first shared shingle (Xiao, Wang, Lin and Yu, 2008). For pages that share only a template, the
boilerplate shingles fall outside the prefix, so those pages are not assigned to any bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotejo.llm.selection import DOCUMENT_KEY
from cotejo.runtime import Stage


def build_prefix_buckets(
    shingle_sets: DataFrame, threshold: tuple[int, int], scratch: Stage
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``centre``; any two sets meeting the Jaccard ``threshold`` share a bucket.

    ``shingle_sets`` has one row of distinct ``shingles`` per ``DOCUMENT_KEY`` and is scanned twice. Shingles that occur
    in exactly the same sets form one bucket. Its centre is the member with the most slack against the threshold, and
    therefore the most likely to match the others.
    """
    numerator, denominator = threshold
    with_size = shingle_sets.withColumn("size", F.size("shingles"))
    postings = with_size.select(
        *DOCUMENT_KEY, "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        F.bit_xor(F.xxhash64(*DOCUMENT_KEY)).alias("bucket"),
    )
    shared_postings = postings.join(
        scratch(shingle_stats.where("frequency > 1"), "shared-shingles"), "shingle"
    )
    bucket_counts = shared_postings.groupBy(
        *DOCUMENT_KEY, "size", "frequency", "bucket"
    ).count()
    suffix_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        F.desc("frequency"), "bucket"
    )
    prefix_rows = bucket_counts.withColumn(
        "rest", F.sum("count").over(suffix_window)
    ).where(f"rest * {denominator} >= size * {numerator}L")

    # `reach` is the size of the largest set that would still meet the threshold if the entire suffix overlapped.
    max_size_expr = f"rest * {numerator + denominator} DIV {numerator} - size AS reach"
    prefixes = scratch(
        prefix_rows.selectExpr("bucket", "doc_id", "size", max_size_expr), "prefixes"
    )
    bucket_stats = prefixes.groupBy("bucket").agg(
        F.max_by("doc_id", F.struct(F.col("reach") - F.col("size"), "doc_id")).alias(
            "centre"
        ),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.count("*").alias("members"),
    )
    candidates = prefixes.join(
        scratch(bucket_stats.where("members > 1"), "prefix-centres"), "bucket"
    )
    return candidates.where("reach >= smallest AND size <= farthest").select(
        "bucket", "doc_id", "centre"
    )
