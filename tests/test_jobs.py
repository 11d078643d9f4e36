"""Restart-safe batch jobs, stored tables, audits and models."""

from __future__ import annotations

import os
from datetime import date

from crease.operators import models
from crease.plans import incremental_profile, tables_jobs
from crease.schemas import BALL_SCHEMA, MATCH_SCHEMA
from tests.conftest import assert_same_rows
from tests.fixtures import ball_row, match_row


def _write_tables(spark, folder, balls, matches):
    spark.createDataFrame(balls, BALL_SCHEMA).write.parquet(os.path.join(folder, "ball_records.parquet"))
    spark.createDataFrame(matches, MATCH_SCHEMA).write.parquet(os.path.join(folder, "match_records.parquet"))
    return folder


def test_incremental_profile_takes_in_new_seasons_and_late_balls(spark, scratch_dir):
    first, second = (ball_row(match_id=m, batsman="A", ball=1) for m in (1, 2))
    days = [match_row(match_id=1, match_date=date(2019, 4, 1)), match_row(match_id=2, match_date=date(2020, 4, 1))]
    before = _write_tables(spark, os.path.join(scratch_dir, "before"), [first], days)
    after = _write_tables(spark, os.path.join(scratch_dir, "after"), [first, ball_row(match_id=1, batsman="A", ball=2), second], days)
    root = os.path.join(scratch_dir, "profile")
    for tables, balls in ((before, 1), (after, 3), (after, 3)):
        table = incremental_profile.run_incremental_profile(spark, tables, root)
        assert table.where("player = 'A'").first().total_balls_faced == balls


def test_enriched_deliveries_drop_a_season_without_matches(spark, scratch_dir):
    balls = [ball_row(match_id=1), ball_row(match_id=2)]
    before = _write_tables(spark, os.path.join(scratch_dir, "before"), balls, [match_row(match_id=1, match_date=date(2019, 4, 1)), match_row(match_id=2, match_date=date(2020, 4, 1))])
    after = _write_tables(spark, os.path.join(scratch_dir, "after"), balls, [match_row(match_id=1, match_date=date(2020, 3, 1)), match_row(match_id=2, match_date=date(2020, 4, 1))])
    target = os.path.join(scratch_dir, "enriched")
    tables_jobs.run_enriched_deliveries(spark, before, target)
    assert [r.season for r in tables_jobs.run_enriched_deliveries(spark, after, target).collect()] == [2020, 2020]


def test_enriched_deliveries_rerun_replaces_partitions(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "enriched")
    first = tables_jobs.run_enriched_deliveries(spark, small_dir, target).collect()
    seasons = sorted({r.season for r in first if r.season is not None})
    partial = tables_jobs.run_enriched_deliveries(spark, small_dir, target, seasons=seasons[:2]).collect()
    assert_same_rows(partial, first)
    again = tables_jobs.run_enriched_deliveries(spark, small_dir, target).collect()
    assert_same_rows(again, first)


def test_spearman_is_rank_correlation(spark):
    df = spark.createDataFrame([(1.0, 10.0), (2.0, 100.0), (3.0, 1000.0), (4.0, 5.0)], "a double, b double")
    # Ranks of b are 2, 3, 4, 1 against 1, 2, 3, 4.
    assert abs(models.spearman(df, "a", "b") + 0.2) < 1e-9
