"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka ki ku ta te to na no mi ma ra ri".split(),
    "bb": "sch ung ber lich keit ein ü ß pf zw".split(),
    "cc": "ной ский ова ени про ств ры же".split(),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random words from the syllables of a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with numbered placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def create_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a literal column for each whitespace-separated name, using the name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in column_names.split()])


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample Parquet table into a list of dicts without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find(src), find(dst)])
        parent[max_root] = min_root
    return {node: find(node) for node in parent}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
