"""Shared folders, fresh output paths, partition overwrite and the batch-keyed upsert log."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from crease.session import DROP_SHUFFLES_CONF, checkpoint_root, keep_by, new_output_path, output_root, store_rows
from crease.sources.sinks import materialize
from crease.streaming.feed import read_upsert_log, upsert_log_writer


def test_output_paths_are_fresh_and_shared(spark):
    assert checkpoint_root(spark)
    root = output_root(spark)
    first, second = new_output_path(spark, "job"), new_output_path(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/job/") and second.startswith(f"{root}/job/")


def test_partition_overwrite_replaces_only_written_partitions(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    base = spark.createDataFrame([(1, "a"), (2, "b")], "season int, v string")
    materialize(base, target, mode="overwrite", partition_by=["season"])
    update = spark.createDataFrame([(2, "c")], "season int, v string")
    got = materialize(update, target, mode="overwrite", partition_by=["season"])
    # The stored table, read back whole, keeps season 1 and has season 2 replaced.
    assert sorted(tuple(r) for r in got.select("season", "v").collect()) == [(1, "a"), (2, "c")]


def test_upsert_log_keeps_latest_batch_per_key_and_tolerates_replays(spark, scratch_dir):
    target = os.path.join(scratch_dir, "log")
    write = upsert_log_writer(target)
    write(spark.createDataFrame([(1, 10), (2, 20)], "match_id bigint, runs bigint"), 0)
    write(spark.createDataFrame([(1, 11)], "match_id bigint, runs bigint"), 1)
    # A replay of batch 1 after a restart overwrites its own partition.
    write(spark.createDataFrame([(1, 11)], "match_id bigint, runs bigint"), 1)
    rows = sorted(tuple(r) for r in read_upsert_log(spark, target, ["match_id"]).select("match_id", "runs").collect())
    assert rows == [(1, 11), (2, 20)]


def test_kept_rows_are_not_dealt_out_again(spark, capsys):
    kept = keep_by(spark.range(1000).selectExpr("id % 50 AS player", "id AS n"), "player")
    kept.count()
    joined = kept.hint("merge").join(spark.range(50).withColumnRenamed("id", "player"), "player")
    joined.explain()
    plan = capsys.readouterr().out
    kept.unpersist()
    # The join deals out the players that come to the kept rows, and nothing else.
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_stored_rows_leave_no_shuffled_data_on_disk(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for f in disk.getAllFiles().mkString("\n").split("\n") if (name := os.path.basename(f)).startswith("shuffle_")}

    before = shuffled()
    setting = spark.conf.get(DROP_SHUFFLES_CONF, None)
    stored = store_rows(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "shuffled")
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.conf.get(DROP_SHUFFLES_CONF, None) == setting
    assert sorted(map(tuple, stored.collect())) == [(k, 100) for k in range(10)]
