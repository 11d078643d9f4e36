"""Threshold limits, repeated matches, NULL names, empty input and stored tables."""

from __future__ import annotations

import datetime
import os

import pytest

from crease.operators import enrich, reports, shortlists
from crease.schemas import BALL_SCHEMA, MATCH_SCHEMA
from crease.sources.sinks import materialize
from crease.sources.tables import read_balls
from crease.streaming.feed import by_fed_match
from tests.conftest import assert_same_rows
from tests.fixtures import ball_row, match_row


def _balls(spark, rows):
    return spark.createDataFrame(rows, BALL_SCHEMA)


def test_ball_minimums_are_inclusive(spark):
    rows = [ball_row(batsman="X", bowler="Q", batsman_runs=1, total_runs=1)] * 500
    rows += [ball_row(batsman="Y", bowler="R", batsman_runs=1, total_runs=1)] * 499
    balls = _balls(spark, rows)
    assert [r.batsman for r in shortlists.aggressive_batsmen(balls).collect()] == ["X"]
    assert [r.bowler for r in shortlists.economical_bowlers(balls).collect()] == ["Q"]


def test_all_rounder_bowling_minimum_is_inclusive(spark):
    # X and Y both face 500 balls; X bowls 300 and Y 299. V only bats, W only bowls.
    rows = [ball_row(batsman="X", bowler="W", batsman_runs=1)] * 500
    rows += [ball_row(batsman="Y", bowler="W", batsman_runs=1)] * 500
    rows += [ball_row(batsman="V", bowler="X", batsman_runs=0)] * 300
    rows += [ball_row(batsman="V", bowler="Y", batsman_runs=0)] * 299
    players = [r.player for r in shortlists.all_rounders(_balls(spark, rows)).collect()]
    assert players == ["X"]


def test_anchor_strike_rate_of_exactly_130_qualifies(spark):
    matches = spark.createDataFrame(
        [match_row(match_id=i, match_date=datetime.date(2010 + i, 5, 1)) for i in range(3)], MATCH_SCHEMA
    )
    # 13 runs in 10 balls is a strike rate of exactly 130.
    rows = []
    for i in range(50):
        for j in range(10):
            rows.append(ball_row(match_id=i % 3, batsman="X", batsman_runs=4 if j < 3 else (1 if j == 3 else 0)))
    got = shortlists.anchor_batsmen(_balls(spark, rows), matches).collect()
    assert [(r.batsman, r.strike_rate) for r in got] == [("X", 130.0)]


def test_duplicate_match_rows(spark):
    matches = spark.createDataFrame(
        [
            match_row(match_id=1, match_date=datetime.date(2015, 4, 1), match_venue="V"),
            match_row(match_id=1, match_date=datetime.date(2014, 4, 1), match_venue="V"),
        ],
        MATCH_SCHEMA,
    )
    balls = _balls(spark, [ball_row(match_id=1, batsman="A", total_runs=4), ball_row(match_id=2, batsman="A")])
    seasoned = enrich.with_season(balls, matches)
    assert seasoned.count() == 2
    assert sorted((r.match_id, r.season) for r in seasoned.collect()) == [(1, 2014), (2, None)]
    venue = enrich.enriched_deliveries(balls, matches)
    assert venue.count() == 2
    assert sorted(r.match_date.year for r in venue.collect()) == [2014, 2015]
    assert {r.season for r in venue.collect()} == {2014}
    assert reports.runs_by_venue(balls, matches).collect()[0].total_runs_scored == 8


def test_null_total_runs_is_other(spark):
    balls = _balls(spark, [ball_row(total_runs=None)])
    matches = spark.createDataFrame([], MATCH_SCHEMA)
    assert enrich.labelled_balls(balls, matches).collect()[0].ball_result == "other"


def test_team_without_boundaries_is_listed(spark):
    balls = _balls(spark, [ball_row(batting_team="T", total_runs=1), ball_row(batting_team="U", total_runs=6)])
    assert_same_rows(reports.boundaries_by_team(balls).collect(), [("U", 1), ("T", 0)], ordered=True)


def test_empty_input_gives_zero_rows_of_totals(spark):
    balls = _balls(spark, [])
    matches = spark.createDataFrame([], MATCH_SCHEMA)
    assert [tuple(r) for r in reports.city_count(matches).collect()] == [(0,)]
    assert [tuple(r) for r in reports.boundary_dot_totals(balls).collect()] == [(0, 0)]
    assert reports.boundaries_by_team(balls).count() == 0


def test_materialize_fails_when_target_exists(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "x int")
    target = os.path.join(scratch_dir, "table")
    assert materialize(df, target).count() == 1
    with pytest.raises(Exception):
        materialize(df, target)


def test_invariants(spark, small_dir):
    from crease.sources.tables import read_matches

    balls, matches = read_balls(spark, small_dir), read_matches(spark, small_dir)
    labelled = enrich.labelled_balls(balls, matches)
    assert labelled.count() == balls.count()
    totals = reports.boundary_dot_totals(labelled).first()
    by_team = sum(r.total_boundaries for r in reports.boundaries_by_team(labelled).collect())
    dots = sum(r.total_dot_balls for r in reports.dot_balls_by_team(labelled).collect())
    assert (by_team, dots) == (totals.total_boundaries, totals.total_dot_balls)
    enriched = enrich.enriched_deliveries(balls, matches)
    venue_total = sum(r.total_runs_scored or 0 for r in reports.runs_by_venue(balls, matches).collect())
    assert venue_total == enriched.agg({"total_runs": "sum"}).first()[0]
    hitters = shortlists.hard_hitters(balls, matches, k=1000).collect()
    assert all(r.runs_from_fours + r.runs_from_sixes == r.total_boundary_runs for r in hitters)


def test_balls_of_matches_outside_the_feed_are_not_joined_by_ball(spark):
    balls = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (None, 1)], "match_id long, ball int")
    fed = spark.createDataFrame([(1, 1), (1, 1), (3, 1)], "match_id long, ball int")
    in_feed, others = by_fed_match(balls, fed)
    assert sorted(map(tuple, in_feed.collect())) == [(1, 1), (1, 2)]
    assert sorted(map(tuple, others.collect()), key=str) == [(2, 1), (None, 1)]
