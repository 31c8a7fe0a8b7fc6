"""Write-once Parquet output that is safe to retry after a failure."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cotejo.sources import files


@dataclass(frozen=True)
class WriteOnceOutput:
    """Writes each attempt to its own directory under ``path``; a ``_FINISHED`` marker names the successful one.

    A retry therefore supersedes the partial output of a failed attempt instead of appending to it.
    """

    spark: SparkSession
    path: str

    @property
    def finished(self) -> bool:
        """Whether an attempt has completed successfully."""
        return files.exists(self.spark, f"{self.path}/_FINISHED")

    @property
    def folder(self) -> str:
        """The output directory of the successful attempt."""
        attempt_dir = files.read_text(self.spark, f"{self.path}/_FINISHED")
        return f"{self.path}/{attempt_dir}"

    def write(self, df: DataFrame) -> None:
        """Write ``df`` and commit it by creating the ``_FINISHED`` marker."""
        attempt_dir = f"attempt-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{attempt_dir}")
        files.write_text_atomically(self.spark, f"{self.path}/_FINISHED", attempt_dir)
