"""Tests for scratch storage and table sinks."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from accountwire.concurrency import map_concurrently
from accountwire.schemas import INT, STRING, build_schema
from accountwire.sinks.files import write_csv
from accountwire.sinks.tables import (
    BatchTable,
    KeyedTable,
    assign_bucket,
    overwrite_partitions,
    store,
)
from accountwire.storage import (
    REPLACED_DIR,
    materialize,
    create_rolling_materializer,
    scratch_folder,
    scratch_scope,
)
from tests.support import bag, create_df

ROW_SCHEMA = build_schema(key=STRING, value=INT)


def make_failing_df(spark):
    """Return a DataFrame whose last task raises, simulating a mid-job failure."""
    df = spark.range(0, 4, numPartitions=4)
    return df.selectExpr(
        "string(id) AS key", "int(if(id = 3, raise_error('stop'), id)) AS value"
    )


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or "/"
    assert urlparse(scratch_folder(spark, "x")).path.startswith(
        urlparse(checkpoint_dir).path
    )


def test_rolling_materializer_retains_version_until_next_write_succeeds(spark):
    materialize_next = create_rolling_materializer()
    first_df = materialize_next(spark.range(3))
    first_files = get_input_files(first_df)
    with pytest.raises(PySparkException):
        materialize_next(make_failing_df(spark))
    assert first_files and all(path.exists() for path in first_files)
    second_df = materialize_next(first_df.selectExpr("id + 10 AS id"))
    assert not any(path.exists() for path in first_files)
    assert sorted(row.id for row in second_df.collect()) == [10, 11, 12]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = map_concurrently(
            spark, lambda n: materialize(spark.range(n)), [1, 2]
        )
        assert [df.count() for df in scoped_dfs] == [1, 2]
    assert not any(file.exists() for df in scoped_dfs for file in get_input_files(df))
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("write", [store, write_csv])
def test_write_overwrites_only_previous_output(spark, tmp_path, write):
    df = create_df(spark, [("a", 1)], ROW_SCHEMA)
    output_dir = tmp_path / "out"
    write(df, str(output_dir))
    first_files = set(output_dir.glob("part-*"))
    write(df, str(output_dir))
    assert first_files and not first_files & set(output_dir.glob("part-*"))

    (output_dir / "notes.txt").write_text("kept")
    files_before = set(output_dir.iterdir())
    for path in (output_dir, output_dir / "notes.txt", tmp_path):
        with pytest.raises(FileExistsError, match="not replaced"):
            write(df, str(path))
    assert set(output_dir.iterdir()) == files_before


@pytest.mark.parametrize("write", [store, write_csv])
def test_previous_output_is_preserved_on_failure_and_backed_up_on_success(
    spark, tmp_path, write
):
    def read_part_files(directory):
        return {file.name: file.read_bytes() for file in directory.glob("part-*")}

    output_dir = tmp_path / "out"
    write(create_df(spark, [("a", 1)], ROW_SCHEMA), str(output_dir))
    original = read_part_files(output_dir)
    with pytest.raises(PySparkException, match="stop"):
        write(make_failing_df(spark).coalesce(1), str(output_dir))
    assert read_part_files(output_dir) == original and list(tmp_path.iterdir()) == [
        output_dir
    ]

    write(create_df(spark, [("b", 2)], ROW_SCHEMA), str(output_dir))
    assert read_part_files(output_dir) and read_part_files(output_dir) != original
    assert [
        read_part_files(backup) for backup in (tmp_path / REPLACED_DIR).iterdir()
    ] == [original]


def test_overwritten_partitions_are_backed_up_and_hidden_from_readers(spark, tmp_path):
    path = tmp_path / "table"
    initial_df = create_df(
        spark, [("stays", 1), ("changes", 2), ("goes", 3)], ROW_SCHEMA
    )
    overwrite_partitions(initial_df, str(path), "value", [1, 2, 3])
    updates_df = create_df(spark, [("changed", 2), ("new", 4)], ROW_SCHEMA)
    overwrite_partitions(updates_df, str(path), "value", [2, 3, 4])
    assert bag(spark.read.parquet(str(path))) == {
        ("stays", 1): 1,
        ("changed", 2): 1,
        ("new", 4): 1,
    }
    backup_df = spark.read.option("recursiveFileLookup", True).parquet(
        *map(str, (path / REPLACED_DIR).iterdir())
    )
    assert bag(backup_df) == {("changes",): 1, ("goes",): 1}


def test_batch_table_appends_idempotently_and_ignores_incomplete_batches(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), ROW_SCHEMA)
    assert bag(table.read()) == {}
    table.append(create_df(spark, [("a", 1)], ROW_SCHEMA), 0)
    table.append(create_df(spark, [("again", 1)], ROW_SCHEMA), 0)
    table.append(create_df(spark, [("partial", 1)], ROW_SCHEMA), 1)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert bag(table.read()) == {("a", 1, 0): 1}
    table.append(create_df(spark, [("b", 2)], ROW_SCHEMA), 1)
    assert bag(table.read()) == {("a", 1, 0): 1, ("b", 2, 1): 1}


def test_merges_match_reference_dict_across_snapshots(spark, tmp_path):
    rng, expected = random.Random(5), {}
    for version in range(8):
        table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], snapshot_every=3)
        changes = [
            (key, version, rng.random() < 0.3)
            for key in rng.sample([None, *"abcdef"], 4)
        ]
        assert table.next_version() == version
        table.merge(
            create_df(spark, changes, "key string, value int, _deleted boolean"),
            version,
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert bag(table.read()) == Counter(
            row for row in expected.items() if row[1] is not None
        )
    assert all(
        "=5" in str(file) or "=6" in str(file) or "=7" in str(file)
        for file in get_input_files(table.read())
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.merge(create_df(spark, [("0", 7)], ROW_SCHEMA), 0)
    with pytest.raises(PySparkException, match="stop"):
        table.merge(make_failing_df(spark), 1)
    assert bag(table.read()) == {("0", 7): 1}
    table.merge(create_df(spark, [("0", 8)], ROW_SCHEMA), table.next_version())
    assert bag(table.read()) == {("0", 8): 1}


def test_merge_replaces_all_rows_for_key_and_keeps_old_versions_readable(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), ROW_SCHEMA, ["key"], 2, part=assign_bucket("key", 4)
    )
    batches = [[("a", 1), ("a", 2), ("b", 3)], [("a", 4), ("a", 4)], [("b", 5)]]
    for version, rows in enumerate(batches):
        table.merge(create_df(spark, rows, ROW_SCHEMA), 10 * version)
    assert bag(table.read()) == {("a", 4): 2, ("b", 5): 1}
    assert bag(table.read(before=10)) == Counter(batches[0])
    assert table.superseded() == [f"{tmp_path}/merges/_version=0"]


def test_append_only_table_writes_each_row_at_most_twice(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, [], snapshot_every=4)
    for version in range(22):
        table.merge(create_df(spark, [("a", version)], ROW_SCHEMA), version)
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 22 + 20
    )
    assert bag(table.read(before=14), "value") == Counter((n,) for n in range(14))
    active_dirs = {str(file.parent) for file in get_input_files(table.read())}
    assert bag(table.read(), "value") == Counter((n,) for n in range(22))
    assert len(active_dirs) == 5 + 2 and not active_dirs & set(table.superseded())
