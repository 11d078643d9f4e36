"""Streaming jobs: exactly-once results across a stop and a restart."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from crease.plans import feed_jobs
from crease.schemas import FEED_COLUMNS, FEED_SCHEMA
from crease.sources.tables import read_balls, read_feed
from crease.streaming import ball_store
from crease.streaming import feed as live
from tests.conftest import assert_same_rows

PARTS = 3


def _land_feed_parts(small_dir, source, parts):
    """Write the feed's rows, in arrival order, as ``PARTS`` files; land the listed parts."""
    table = pq.read_table(os.path.join(small_dir, "ball_feed.parquet"))
    table = table.take(pc.sort_indices(table, [("received_at", "ascending"), ("msg_id", "ascending")]))
    size = -(-table.num_rows // PARTS)
    for i in parts:
        pq.write_table(table.slice(i * size, size), os.path.join(source, f"feed-{i}.parquet"))


def test_ingest_is_exactly_once_across_restart(spark, small_dir, scratch_dir):
    source = os.path.join(scratch_dir, "feed")
    os.makedirs(source)
    target, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    _land_feed_parts(small_dir, source, [0, 1])
    first = feed_jobs.run_feed_ingest(spark, live.read_feed_stream(spark, source), target, checkpoint)
    first_count = first.count()
    _land_feed_parts(small_dir, source, [2])
    final = feed_jobs.run_feed_ingest(spark, live.read_feed_stream(spark, source), target, checkpoint)
    expected = read_feed(spark, small_dir).distinct().select(*FEED_COLUMNS)
    assert 0 < first_count < final.count()
    assert_same_rows(final.collect(), expected.collect())


def test_live_innings_score_survives_restart(spark, small_dir, scratch_dir):
    source = os.path.join(scratch_dir, "feed")
    os.makedirs(source)
    target, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    _land_feed_parts(small_dir, source, [0])
    feed_jobs.run_live_summary(spark, live.read_feed_stream(spark, source), "innings", target, checkpoint)
    _land_feed_parts(small_dir, source, [1, 2])
    got = feed_jobs.run_live_summary(spark, live.read_feed_stream(spark, source), "innings", target, checkpoint)
    expected = live.innings_score(live.final_ball_states(read_feed(spark, small_dir)))
    assert_same_rows(got.collect(), expected.collect())


# Made-up messages of one innings.
def _message(msg_id, received_at, ball=1, revision=0, runs=1):
    row = dict.fromkeys(FEED_COLUMNS)
    event = datetime(2020, 4, 1, 14, 0)
    return row | {"msg_id": msg_id, "revision": revision, "event_time": event, "received_at": received_at, "match_id": 1,
                  "inning": 1, "over": 0, "ball": ball, "batsman_runs": runs, "total_runs": runs, "batting_team": "T"}


def test_late_messages_and_corrections_change_only_their_ball(spark, scratch_dir):
    source, target, checkpoint = (os.path.join(scratch_dir, n) for n in ("feed", "table", "checkpoint"))
    start = datetime(2020, 4, 1, 14, 0)
    landings = [
        [_message(1, start, ball=1, runs=4), _message(2, start + timedelta(minutes=1), ball=2, runs=6)],
        [_message(3, start - timedelta(hours=3), ball=3, runs=2), _message(1, start, ball=1, runs=4)],  # late, and a copy
        [_message(4, start + timedelta(days=30), ball=2, revision=1, runs=1)],  # a correction weeks later
    ]
    totals = []
    for messages in landings:
        spark.createDataFrame(messages, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        got = feed_jobs.run_live_summary(spark, live.read_feed_stream(spark, source), "innings", target, checkpoint)
        totals += [r.runs for r in got.collect()]
    assert totals == [10, 12, 7]
    # Ball 2 has its correction in place of its first report.
    assert sorted(r.msg_id for r in ball_store.read_ball_store(spark, f"{target}/balls").collect()) == [1, 3, 4]


def test_live_bowler_figures_match_batch(spark, small_dir, scratch_dir):
    target, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    stream = live.feed_table_stream(spark, small_dir)
    got = feed_jobs.run_live_summary(spark, stream, "bowler", target, checkpoint)
    expected = live.bowler_figures(live.final_ball_states(read_feed(spark, small_dir)))
    assert_same_rows(got.collect(), expected.collect())


def test_windows_lie_between_on_time_and_all_messages(spark, small_dir, scratch_dir):
    source = os.path.join(scratch_dir, "feed")
    os.makedirs(source)
    _land_feed_parts(small_dir, source, range(PARTS))
    target, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    feed = read_feed(spark, small_dir)
    got = {
        r.window_start: (r.runs, r.balls)
        for r in feed_jobs.run_runs_per_window(
            spark, live.read_feed_stream(spark, source, max_files_per_trigger=1), feed, target, checkpoint
        ).collect()
    }
    messages = live.distinct_messages(feed)
    on_time = messages.where(F.col("received_at") <= F.col("event_time") + F.expr("INTERVAL 10 MINUTES"))
    low = {r.window_start: (r.runs or 0, r.balls) for r in live.runs_per_window(on_time).collect()}
    high = {r.window_start: (r.runs or 0, r.balls) for r in live.runs_per_window(messages).collect()}
    assert set(low) <= set(got)
    assert len(got) == len(set(got))
    for start, (runs, balls) in got.items():
        lo = low.get(start, (0, 0))
        hi = high[start]
        assert lo[0] <= (runs or 0) <= hi[0] and lo[1] <= balls <= hi[1]


def _stored_files(path):
    return {os.path.relpath(os.path.join(folder, f), path) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_feed_merge_is_idempotent(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    ball_store.create_ball_store(read_balls(spark, small_dir), table)
    stream = live.feed_table_stream(spark, small_dir)
    once = sorted(map(str, feed_jobs.run_feed_upsert(spark, stream, table, f"{scratch_dir}/one").collect()))
    files = _stored_files(table)
    # A new checkpoint: every message comes again.
    twice = sorted(map(str, feed_jobs.run_feed_upsert(spark, stream, table, f"{scratch_dir}/two").collect()))
    assert once == twice and _stored_files(table) == files


def test_feed_merge_rewrites_only_touched_partitions(spark, scratch_dir):
    table, start = os.path.join(scratch_dir, "table"), datetime(2020, 4, 1, 14, 0)
    balls = [_message(None, None, ball=b) | {"match_id": m} for m in (1, 1, 5, None) for b in (1, 1, 2, None)]
    ball_store.create_ball_store(spark.createDataFrame(balls, FEED_SCHEMA), table, matches_per_partition=2)
    before = _stored_files(table)
    feed = spark.createDataFrame([_message(1, start, runs=6), _message(2, start, ball=9), _message(3, start, revision=1, runs=4)], FEED_SCHEMA)
    ball_store.merge_feed(spark, feed, table, matches_per_partition=2)
    new = _stored_files(table) - before
    assert before <= _stored_files(table) and new and all(f.startswith("match_group=0/") for f in new)
    rows = ball_store.read_ball_store(spark, table).where("match_id = 1").select("ball", "total_runs").collect()
    # The four stored copies of ball 1 became its corrected report; ball 2 and the balls without a number stay.
    assert sorted(map(tuple, rows), key=str) == sorted([(1, 4), (9, 1), *[(2, 1)] * 2, *[(None, 1)] * 2], key=str)
    assert ball_store.read_ball_store(spark, table).count() == 6 + 8


def _write_lines(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as handle:
        handle.write("\n".join(lines))


def test_match_ids_with_gaps_make_few_partitions(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    balls = spark.createDataFrame([_message(None, None) | {"match_id": 1_000_000_000 + 300 * i} for i in range(100)], FEED_SCHEMA)
    ball_store.create_ball_store(balls, table)
    assert ball_store.read_ball_store(spark, table).count() == 100
    assert len({f.split("/")[0] for f in _stored_files(table)}) < 10
