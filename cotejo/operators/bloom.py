"""A Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

This is the split-block variant (Putze, Sanders and Singler, 2007): each key maps to one block, a row of eight 64-bit
words, and sets one bit in each word. Building the filter takes one aggregation and probing it takes one equi-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WORDS_PER_BLOCK = 8

# Gives a false positive rate of about 1 in 500.
BITS_PER_KEY = 14


def _block(hash_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(hash_col), F.lit(num_blocks))


def _bit_mask_sql(hash_col: str, word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(`{hash_col}`, {6 * word_index}) & 63))"


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter, represented by its non-empty blocks and its total block count."""

    words: DataFrame
    blocks: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        hash_col: str,
        capacity: int,
        bits_per_key: int = BITS_PER_KEY,
    ) -> BloomTable:
        """Build a filter from a column of 64-bit hashes with at most ``capacity`` distinct values."""
        num_blocks = capacity * bits_per_key // (64 * _WORDS_PER_BLOCK) + 1
        words = [
            F.expr(f"bit_or({_bit_mask_sql(hash_col, i)}) AS word_{i}")
            for i in range(_WORDS_PER_BLOCK)
        ]
        return cls(
            df.groupBy(_block(hash_col, num_blocks).alias("block")).agg(*words),
            num_blocks,
        )

    def save(self, path: str) -> None:
        """Write the filter as Parquet."""
        self.words.withColumn(
            "blocks", F.lit(self.blocks).cast("bigint")
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomTable:
        """Read a filter written by :meth:`save`."""
        words_ddl = ", ".join(f"word_{i} bigint" for i in range(_WORDS_PER_BLOCK))
        df = spark.read.schema(f"block bigint, {words_ddl}, blocks bigint").parquet(
            path
        )
        first_row = df.select("blocks").first()
        return cls(df.drop("blocks"), first_row.blocks if first_row else 1)

    def certainly_absent(self, df: DataFrame, hash_col: str) -> DataFrame:
        """Return rows whose hash is definitely not in the filter. False positives may hide a few absent rows."""
        all_bits_set = F.expr(
            " AND ".join(
                f"word_{i} & {_bit_mask_sql(hash_col, i)} <> 0"
                for i in range(_WORDS_PER_BLOCK)
            )
        )
        return df.join(
            self.words,
            (_block(hash_col, self.blocks) == F.col("block")) & all_bits_set,
            "left_anti",
        )
