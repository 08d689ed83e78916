"""Tests for atomic table writes, keyed tables and scratch directories on shared cluster storage."""

from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.plans.history.states import merge_order_changes
from rowtide.sources import folders
from rowtide.sources.tables import (
    append_once,
    finalize_replacement,
    read_parquet,
    replace_table,
)
from rowtide.streaming.keyed import KeyedTable, hash_bucket
from tests.support.tables import assert_same_rows, get_physical_plan, collect_rows


def ids(df):
    return sorted(row.id for row in df.collect())


def inject_failure(df):
    return df.filter(F.assert_true(F.col("id") < 99, "made-up").isNull())


@contextmanager
def dying_at_move(number):
    original_move = folders.move
    call_counter = count(1)

    def move_or_fail(*args):
        if next(call_counter) == number:
            raise RuntimeError("made-up crash")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(folders, "move", move_or_fail)
        yield


def test_parquet_reader_sees_each_batch_once_and_only_latest_overwrite(spark, tmp_path):
    path = str(tmp_path / "a [table]")
    assert ids(read_parquet(spark, path, "id bigint")) == []
    append_once(spark.range(2), path, 0)
    append_once(spark.range(2, 3), path, 1)
    append_once(spark.range(50, 60), path, 1)
    assert ids(read_parquet(spark, path, "id bigint")) == [0, 1, 2]
    assert pq.read_table(path).sort_by("id").to_pydict() == {"id": [0, 1, 2]}

    assert ids(replace_table(spark.range(7, 8), path)) == [7]
    assert pq.read_table(path).to_pydict() == {"id": [7]}
    (backup_dir,) = tmp_path.glob("_replaced/*/*")
    assert pq.read_table(backup_dir).num_rows == 3


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(2), path)
    for write in (replace_table, partial(append_once, number=0)):
        with pytest.raises(Exception, match="made-up"):
            write(inject_failure(spark.range(100)), path)
    append_once(spark.range(9, 10), path, 0)
    assert ids(spark.read.parquet(path)) == [0, 1, 9]


def test_write_interrupted_during_file_moves_is_recovered(spark, tmp_path):
    path = str(tmp_path / "table")
    with dying_at_move(3):
        append_once(spark.range(4, numPartitions=4), path, 0)
    append_once(spark.range(50, 60), path, 0)
    assert ids(spark.read.parquet(path)) == [0, 1, 2, 3]
    with dying_at_move(3):
        replace_table(spark.range(7, 8), path)
    finalize_replacement(spark, path)
    assert ids(spark.read.parquet(path)) == [7]


def test_compaction_keeps_latest_entry_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "COMPACT_EVERY", 4)
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        "id bigint, value bigint",
        ["id"],
        live=F.isnotnull("value"),
    )
    for batch_id in range(9):
        changes_df = spark.range(batch_id, batch_id + 2, numPartitions=1)
        table.merge(
            changes_df.withColumn("value", F.lit(batch_id if batch_id % 3 else None)),
            batch_id,
        )
    assert_same_rows(
        table.read(),
        [{"id": key, "value": min(key, 8)} for key in (1, 2, 4, 5, 7, 8, 9)],
    )
    assert pq.read_table(table.path).num_rows == 9 + 2


def test_lookup_prunes_by_key_range(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    for batch_id, value in enumerate((1, 2)):
        table.merge(
            spark.range(0, 100, value).withColumn("value", F.lit(value)), batch_id
        )
    matched_df = table.entries(spark.range(40, 42))
    assert_same_rows(matched_df, [{"id": 40, "value": 2}, {"id": 41, "value": 1}])
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,41)" in get_physical_plan(
        matched_df
    )


def test_lookup_prunes_buckets_and_rejects_mismatched_bucket_count(spark, tmp_path):
    table, mismatched_table = (
        KeyedTable(
            spark, str(tmp_path), "id bigint", ["id"], bucket=hash_bucket("id", n)
        )
        for n in (8, 9)
    )
    table.merge(spark.range(100), 0)
    matched_df = table.entries(spark.range(40, 41))
    assert (
        ids(matched_df) == [40]
        and len({Path(file).parent for file in matched_df.inputFiles()}) == 1
    )
    with pytest.raises(ValueError, match="number of buckets"):
        mismatched_table.entries(spark.range(1))


def test_merge_rejects_stale_batch_id_after_checkpoint_loss(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    for batch_id in (0, 1, 1):
        table.merge(spark.range(1), batch_id)
    with pytest.raises(ValueError, match="new checkpoint"):
        table.merge(spark.range(1), 0)


def test_merge_order_changes_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_rows(merge_order_changes(spark, odd_dir, str(tmp_path)))
    rerun_df = merge_order_changes(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        rerun_df, [{**row, "merge_action": "kept"} for row in first_run_rows]
    )


def test_scratch_tables_are_written_under_shared_root(spark):
    (file,) = folders.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert urlparse(file).path.startswith(urlparse(folders.shared_root(spark)).path)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/x/"}, sparkContext=spark_context
    )
    assert folders.shared_root(configured_spark) == "hdfs:/x"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
