"""Tests for delimited files, date-partitioned folders, stored tables and the checkpoint directory."""

import subprocess
import sys
from datetime import date, datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from cotejo.operators.gaussian import GaussianModels
from cotejo.runtime import run_concurrently, scratch_tables, get_checkpoint_dir, stage
from cotejo.sources import files
from cotejo.sources.dated_folders import read_runs, write_run
from cotejo.sources.delimited import (
    read_delimited,
    write_delimited,
    write_delimited_if_nonempty,
)
from cotejo.sources.paging import HttpPortalClient, Pager
from cotejo.sources.stored_table import TOMBSTONE_COLUMN, StoredTable
from tests.support import to_multiset, read_delimited_rows, get_file_mtimes, create_df

KEY_VALUE_SCHEMA = "key int, value string"


def test_special_characters_round_trip_through_delimited_files(spark, tmp_path):
    # Build synthetic strings from characters that often get lost in delimited files.
    rng, tokens = Random(5), [
        *"|\"\\\n\r \t\0#',aé",
        "\r\n",
        "é",
        "﻿",
        " ",
        "null",
        "😀",
    ]

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    rows = [
        (
            generate_text(),
            generate_text(),
            datetime(2024, 3, 10, 2, 30, 0, microsecond),
            generate_text(),
        )
        for microsecond in range(5000)
    ]
    rows += [("x" * 200_000, None, None, None), (None, None, None, None)]
    schema = "a string, b string, at timestamp_ntz, c string"
    write_delimited(create_df(spark, schema, rows), f"{tmp_path}/out")
    round_trip_df = read_delimited(spark, f"{tmp_path}/out", schema)
    assert to_multiset(round_trip_df) == to_multiset(
        tuple(value or None for value in row) for row in rows
    )
    external_reader_rows = [
        (row["a"], row["c"]) for row in read_delimited_rows(tmp_path / "out")
    ]
    assert to_multiset(external_reader_rows) == to_multiset(
        (a or "", c or "") for a, _, _, c in rows
    )


def test_empty_outputs_have_a_header_or_are_skipped(spark, tmp_path):
    empty_df = create_df(spark, KEY_VALUE_SCHEMA, [])
    assert write_delimited_if_nonempty(empty_df, f"{tmp_path}/skipped") is None
    assert not (tmp_path / "skipped").exists()
    write_delimited(empty_df, f"{tmp_path}/written")
    assert [part.read_text() for part in (tmp_path / "written").glob("*.csv")] == [
        "key|value\n"
    ]


@pytest.mark.parametrize("content", ["value|key\na|1\n", "key|value\nx|a\n"])
def test_read_delimited_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "file.txt").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, f"{tmp_path}/file.txt", KEY_VALUE_SCHEMA).collect()


def test_rerun_overwrites_only_its_date_partition_even_when_empty(spark, tmp_path):
    def write_daily_run(day, rows):
        return write_run(
            create_df(spark, KEY_VALUE_SCHEMA, rows),
            str(tmp_path),
            523,
            date(2024, 1, day),
        )

    other_day_dir = Path(write_daily_run(9, [(1, "a")]))
    mtimes_before = get_file_mtimes(other_day_dir)
    write_daily_run(11, [(2, "b"), (3, "c")])
    write_daily_run(11, [(4, "d")])
    jan_9_row = (date(2024, 1, 9), "F-523/2024/01_Enero/09", 1, "a")
    jan_11_row = (date(2024, 1, 11), "F-523/2024/01_Enero/11", 4, "d")
    assert to_multiset(
        read_runs(spark, str(tmp_path), 523, KEY_VALUE_SCHEMA)
    ) == to_multiset([jan_9_row, jan_11_row])
    write_daily_run(11, [])
    assert to_multiset(
        read_runs(spark, str(tmp_path), 523, KEY_VALUE_SCHEMA)
    ) == to_multiset([jan_9_row])
    assert get_file_mtimes(other_day_dir) == mtimes_before


def test_stored_table_matches_a_reference_dict_across_upserts_and_compactions(
    spark, tmp_path
):
    rng, expected = Random(6), {}
    for batch_id in range(14):
        table = StoredTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_every=2
        )
        assert table.exists == (batch_id > 0) and table.progress == (
            batch_id - 1 if batch_id else None
        )
        assert to_multiset(table.read()) == to_multiset(
            (key, value) for key, values in expected.items() for value in values
        )
        changes = {
            key: [f"v{batch_id}"] * rng.randrange(3)
            for key in rng.sample([None, 1, 2, 3, 4], 3)
        }
        rows = [
            (key, value, value is None)
            for key, values in changes.items()
            for value in values or [None]
        ]
        table.upsert(
            create_df(spark, f"{KEY_VALUE_SCHEMA}, {TOMBSTONE_COLUMN} boolean", rows),
            progress=batch_id,
        )
        expected |= changes
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 3


def test_failed_upsert_leaves_the_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]), progress=1)
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS key", "if(id = 7, raise_error('stop'), 'b') AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, progress=2)
    assert (table.progress, to_multiset(table.read())) == (1, to_multiset([(1, "a")]))


def test_atomic_write_does_not_overwrite_an_existing_file(spark, tmp_path):
    files.write_text_atomically(spark, f"{tmp_path}/new/note", "año")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, f"{tmp_path}/new/note", "other")
    assert files.read_text(spark, f"{tmp_path}/new/note") == "año"


def test_staged_tables_are_written_to_the_checkpoint_dir(spark):
    staged_df = stage(spark.range(3).withColumn("noise", F.rand()), "noise")
    assert to_multiset(staged_df) == to_multiset(staged_df)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in name
        for name in staged_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_a_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_local_mode_defaults_to_a_single_temporary_checkpoint_dir(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        [get_checkpoint_dir(session)]
        == [get_checkpoint_dir(session)]
        == [str(path) for path in tmp_path.iterdir()]
    )


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_scratch_tables_are_deleted_on_exit_even_after_an_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as stage_scratch:
        scratch_df = stage_scratch(spark.range(3), "brief")
        staged_df = stage(scratch_df, "lasting")
        raise ZeroDivisionError
    assert staged_df.count() == 3 and not any(
        files.exists(spark, path) for path in scratch_df.inputFiles()
    )


@pytest.mark.parametrize(
    "kernel",
    [
        GaussianModels(width=2, noise=0.1),
        Pager(HttpPortalClient("https://portal.invalid")),
    ],
)
def test_executor_code_unpickles_without_the_package_installed(kernel):
    unpickle_script = "import pickle, sys; sys.modules['cotejo'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(kernel),
        check=True,
    )
