"""Test that stored table writes are atomic and rewrite only the affected partitions."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from ridgecast.sources import stored_table
from ridgecast.sources.stored_table import StoredTable, partition_by_day
from ridgecast.sources.workspace import materialise, scratch_folder, short_lived_copies
from tests.support import create_df, collect_sorted, count_written_rows

SCHEMA = "day date, key string, amount bigint"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
INITIAL_ROWS = [(None, "a", 1), (MONDAY, "a", 1), (MONDAY, "b", 1), (TUESDAY, "a", 1)]


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = StoredTable(spark, str(tmp_path), partition_by_day("day"))
    partitioned_table.append(create_df(spark, SCHEMA, INITIAL_ROWS), batch_id=0)
    return partitioned_table


def add_up(rows):
    return rows.groupBy("day", "key").agg(F.sum("amount").alias("amount"))


def test_merge_rewrites_only_affected_partitions_and_skips_replayed_batch(spark, table):
    before_df = table.read()
    for _ in range(2):
        table.merge(create_df(spark, SCHEMA, [(MONDAY, "a", 5)]), add_up, batch_id=1)
    assert collect_sorted(table.read()) == [
        (None, "a", 1),
        (MONDAY, "a", 6),
        (MONDAY, "b", 1),
        (TUESDAY, "a", 1),
    ]
    assert all(
        str(MONDAY) in file
        for file in set(before_df.inputFiles()) ^ set(table.read().inputFiles())
    )
    assert collect_sorted(before_df) == INITIAL_ROWS


def test_upsert_can_delete_entire_partition(spark, table):
    keys_df = create_df(spark, "day date, key string", [(MONDAY, "a"), (TUESDAY, "a")])
    table.upsert(create_df(spark, SCHEMA, [(MONDAY, "a", 9)]), keys_df)
    assert collect_sorted(table.read()) == [
        (None, "a", 1),
        (MONDAY, "a", 9),
        (MONDAY, "b", 1),
    ]


def test_failed_overwrite_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "amount", raise_error("made-up failure").cast("bigint")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.overwrite(failing_df)
    assert (table.version, collect_sorted(table.read())) == (1, INITIAL_ROWS)


def test_small_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "_FOLDERS_PER_GENERATION", 3)
    for amount in range(4):
        table.append(create_df(spark, SCHEMA, [(TUESDAY, "b", amount)]))
    tuesday_df = table.read([str(TUESDAY)])
    assert collect_sorted(tuesday_df, "amount") == [(0,), (1,), (1,), (2,), (3,)]
    assert len(tuesday_df.inputFiles()) == 3
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 2
    assert not any(
        folder in file
        for folder in unused_folders
        for file in table.read().inputFiles()
    )


@pytest.mark.parametrize(("divided", "rows_written"), [(False, 9), (True, 9 + 8 + 4)])
def test_compaction_only_merges_folders_of_same_generation(
    spark, tmp_path, monkeypatch, divided, rows_written
):
    monkeypatch.setattr(stored_table, "_FOLDERS_PER_GENERATION", 2)
    table = StoredTable(
        spark, str(tmp_path), partition_by_day("day") if divided else None
    )
    for amount in range(9):
        table.append(create_df(spark, SCHEMA, [(MONDAY, "a", amount)]))
    assert collect_sorted(table.read(), "amount") == [(amount,) for amount in range(9)]
    assert count_written_rows(tmp_path) == rows_written


def test_merge_on_read_results_are_unaffected_by_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "_FOLDERS_PER_GENERATION", 2)
    log_table = StoredTable(spark, str(tmp_path), resolve=add_up)
    for append_count in range(1, 5):
        log_table.append(create_df(spark, SCHEMA, [(MONDAY, "a", 1)]))
        assert collect_sorted(log_table.read()) == [(MONDAY, "a", append_count)]


def test_missing_table_reads_empty_with_schema_and_raises_without(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), schema=SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/test-"
    )


def test_cleanup_removes_only_copies_materialised_in_scope(spark):
    persistent_df = materialise(spark.range(3), "lasting")
    with short_lived_copies(spark):
        assert materialise(persistent_df, "passing").count() == 3
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("passing-*"))
    assert persistent_df.count() == 3


def test_materialise_with_keep_defers_cleanup_to_outer_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with short_lived_copies(spark):
        with short_lived_copies(spark):
            result_df = materialise(spark.range(3), "handed-on", keep=True)
        assert result_df.count() == 3
    assert not list(checkpoint_dir.glob("handed-on-*"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(stub_session, "test")
