"""Upserts on plain Parquet."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotejo.operators.frames import null_safe_join, create_literal_df
from cotejo.sources import files

# A row with this column set to true is a tombstone: it deletes its key's earlier rows and is hidden from reads.
TOMBSTONE_COLUMN = "_retired"

Progress = int | str | None


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    progress: Progress = None


class StoredTable:
    """A single-writer, merge-on-read table that supports upserts by key.

    An upsert writes only its changes to a new directory, then publishes a numbered commit record listing the active
    directories and the writer's ``progress``. Data and progress are therefore committed atomically, and a failure at
    any point leaves the previous version readable.

    Compaction is tiered: every ``merge_every`` directories of one tier are merged into one directory of the next, so
    a row is rewritten only a logarithmic number of times. Files are never deleted: directories not listed in the
    latest commit can be left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        merge_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = tuple(key)
        self.merge_every = max(merge_every, 2)

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return files.exists(self.spark, self._record_path(1))

    @property
    def progress(self) -> Progress:
        """The writer's progress marker at the latest commit: a batch ID, a load time or a run date."""
        return self._last_commit().progress

    def has_reached(self, progress: int | str) -> bool:
        """Return whether the work up to ``progress`` has already been committed."""
        committed_progress = self.progress
        return committed_progress is not None and committed_progress >= progress

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later upserts do not affect the returned DataFrame."""
        folders = self._last_commit().folders
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return (
            self._latest(folders)
            .where(f"NOT {TOMBSTONE_COLUMN}")
            .drop(TOMBSTONE_COLUMN)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the staged ``keys_df``. A small key set filters this table without shuffling it."""
        return null_safe_join(
            self.read(), keys_df.select(*self.key), self.key, "left_semi"
        )

    def upsert(self, changes: DataFrame, progress: Progress = None) -> None:
        """For each key in ``changes``, replace all existing rows with that key's rows in ``changes``."""
        last_commit = self._last_commit()
        version = last_commit.number + 1
        compaction_interval = self.merge_every
        folders = self._append(last_commit.folders, changes, version)
        while version % compaction_interval == 0:
            unchanged = folders[: -self.merge_every]
            to_compact = folders[-self.merge_every :]
            folders = self._append(unchanged, self._latest(to_compact), version)
            compaction_interval *= self.merge_every
        commit_json = json.dumps(asdict(_Commit(version, folders, progress)))
        files.write_text_atomically(self.spark, self._record_path(version), commit_json)

    def _record_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _last_commit(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so a binary search avoids listing every commit."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._record_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )
        return (
            _Commit(
                **json.loads(files.read_text(self.spark, self._record_path(latest)))
            )
            if latest
            else _Commit()
        )

    def _append(self, folders: list[str], df: DataFrame, version: int) -> list[str]:
        """Write ``df`` to a new directory and return ``folders`` with that directory appended.

        Tombstones are dropped from the base directory, since there are no earlier rows to delete.
        """
        folder = f"data/{version:010d}-{uuid.uuid4().hex}"
        cast_exprs = [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            for column in self.schema
        ]
        tombstone_expr = (
            f"{TOMBSTONE_COLUMN} IS TRUE" if TOMBSTONE_COLUMN in df.columns else "false"
        )
        output = df.selectExpr(
            *cast_exprs,
            f"{tombstone_expr} AS {TOMBSTONE_COLUMN}",
            f"{version}L AS _commit",
        )
        (output if folders else output.where(f"NOT {TOMBSTONE_COLUMN}")).write.parquet(
            f"{self.path}/{folder}"
        )
        return [*folders, folder]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add("_commit", "long")
        )
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )

    def _latest(self, folders: Sequence[str]) -> DataFrame:
        """Return each key's latest change. Only the deltas' keys are aggregated; the large base is just filtered."""
        df = self._scan(folders)
        if len(folders) > 1:
            latest_commits = (
                self._scan(folders[1:])
                .groupBy(*self.key)
                .agg(F.max("_commit").alias("_changed_in"))
            )
            df = null_safe_join(
                df,
                latest_commits,
                self.key,
                "left_anti",
                F.col("_commit") < F.col("_changed_in"),
            )
        return df.drop("_commit")
