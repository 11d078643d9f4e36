"""Forecasts, run values, column profiles, frequent names and model features against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crease.operators import careers, models, profiling, run_values, sketches
from crease.plans import report_jobs, tables_jobs
from crease.schemas import BALL_COLUMNS, BALL_SCHEMA, MATCH_COLUMNS, MATCH_SCHEMA
from crease.sources.tables import read_balls, read_matches
from tests.conftest import data_dir, duckdb_rows


def _ball(**values):
    return dict.fromkeys(BALL_COLUMNS) | values


def _match(**values):
    return dict.fromkeys(MATCH_COLUMNS) | values


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_values_match_reference_sql(spark, scale):
    tables = data_dir(scale)
    got = {(r.player, r.side): r[2:] for r in report_jobs.run_value_ratings(spark, tables).collect()}
    expected = {(player, side): rest for player, side, *rest in duckdb_rows(run_values.RUN_VALUE_RATINGS_SQL, tables)}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=1e-6) for k in expected)


def test_run_values_of_one_innings(spark):
    """With one innings, what follows each ball is exactly what is usual, so nobody adds anything."""
    rows = [_ball(match_id=1, inning=1, over=0, ball=b, batsman="a", bowler="b", total_runs=r) for b, r in ((1, 4), (2, None), (3, 1))]
    got = run_values.run_value_ratings(spark.createDataFrame([*rows, rows[0]], BALL_SCHEMA)).collect()
    assert {(r.player, r.side, r.balls, r.run_value) for r in got} == {("a", "batting", 3, 0.0), ("b", "bowling", 3, 0.0)}


def test_profile_matches_plain_python(spark):
    tables = data_dir("odd")
    got = {(r.table_name, r.column_name): tuple(r[2:]) for r in report_jobs.raw_data_profile(spark, tables).collect()}
    for name, table in (("match_records", read_matches(spark, tables)), ("ball_records", read_balls(spark, tables))):
        rows = table.collect()
        for column in table.columns:
            values = [r[column] for r in rows if r[column] is not None]
            counts = Counter(values)
            top = min(counts, key=lambda v: (-counts[v], v))
            expected = (len(rows), len(rows) - len(values), counts.get("NA", 0), len(counts), str(min(values)), str(max(values)), str(top), counts[top])
            assert got.pop((name, column)) == expected
    assert not got


def test_profile_of_an_empty_table_has_every_column(spark):
    rows = profiling.profile_columns(spark.createDataFrame([], MATCH_SCHEMA), "m").collect()
    assert {r.column_name for r in rows} == set(MATCH_COLUMNS)
    assert all(tuple(r[2:]) == (0, 0, 0, 0, None, None, None, 0) for r in rows)


def test_forecasts_rest_on_earlier_seasons_and_rank_players(spark, small_dir):
    balls, matches = read_balls(spark, small_dir), read_matches(spark, small_dir)
    forecast = careers.next_season_forecast(balls, matches).toPandas()
    known = matches.groupBy("match_id").agg(F.year(F.min("match_date")).alias("season"))
    with_season = balls.join(known, "match_id").where("season is not null")
    actual = with_season.groupBy("season", F.col("batsman").alias("player")).agg(F.sum("batsman_runs").alias("runs")).toPandas()
    seasons = sorted(actual["season"].unique())
    assert sorted(forecast["season"].unique()) == [*seasons[1:], seasons[-1] + 1]
    assert (forecast[["predicted_runs", "predicted_wickets"]] >= 0).all().all() and not forecast.duplicated(["season", "player"]).any()
    both = forecast[forecast["season"] <= seasons[-1]].merge(actual, how="left", on=["season", "player"]).fillna({"runs": 0})
    assert both["predicted_runs"].rank().corr(both["runs"].rank()) >= 0.6

    cut = seasons[5]
    changed = with_season.withColumn("batsman_runs", F.when(F.col("season") >= cut, 6).otherwise(F.col("batsman_runs"))).select(*BALL_COLUMNS)
    again = careers.next_season_forecast(changed, matches).toPandas()
    early = [f[f["season"] <= cut].sort_values(["season", "player"]).reset_index(drop=True) for f in (forecast, again)]
    pd.testing.assert_frame_equal(*early)


def test_frequent_hitters_with_more_names_than_counters(spark):
    share = 0.05
    names = F.expr("case when id % 100 < 7 then 'often' when id % 100 < 11 then 'less' when id % 100 = 11 then null else cast(id as string) end")
    balls = spark.range(60_000).repartition(6).select(names.alias("batsman"), F.lit(4).alias("batsman_runs"))
    found = {r.batsman: r.boundaries for r in sketches.approx_top_boundary_hitters(balls, share).collect()}
    assert found.keys() == {"often"} and abs(found["often"] - 4200) <= share / 10 * 60_000
    assert sketches.approx_top_boundary_hitters(balls.limit(0)).collect() == []


def test_wicket_rates_leave_out_own_and_held_out_matches(spark):
    rows = [
        _ball(match_id=m, inning=1, over=0, ball=b, batsman=f"p{b % 3}", bowler="q", total_runs=1, is_wicket=0, dismissal_kind="bowled" if (m * b) % 7 == 0 else "NA")
        for m in range(1, 31) for b in range(1, 7)
    ]
    got = models.wicket_features(spark.createDataFrame(rows, BALL_SCHEMA)).collect()
    folds = {r.match_id: r.fold for r in got}
    assert len(got) == len(rows) and len(set(folds.values())) == models.WICKET_FOLDS
    for r in got:
        others = [x for x in rows if x["batsman"] == r.batsman and folds[x["match_id"]] not in (0, r.fold)]
        outs = sum(x["dismissal_kind"] == "bowled" for x in others)
        assert r.batsman_out_rate == pytest.approx((outs + 0.05 * 60) / (len(others) + 60))
        assert r.runs_before == r.ball - 1


def test_winner_features_know_only_earlier_days(spark):
    teams, start = ["a", "b", "c"], date(2015, 4, 1)
    rows = []
    for m in range(40):
        one, two = teams[m % 3], teams[(m + 1) % 3]
        rows.append(_match(match_id=m, match_date=start + timedelta(days=m // 2 * 30), team1=one, team2=two, winner=one if m % 5 else two, toss_winner=one, toss_decision="bat", match_venue=f"v{m % 2}"))
    got = models.match_winner_features(spark.createDataFrame([*rows, rows[3]], MATCH_SCHEMA)).collect()
    assert len(got) == len(rows)
    played = defaultdict(list)
    for row in rows:
        for team in (row["team1"], row["team2"]):
            played[team].append((row["match_date"], row["match_venue"], row["winner"] == team))
    for r in got:
        earlier = [x for x in played[r.team1] if x[0] < r.match_date]
        lately = [x for x in earlier if (r.match_date - x[0]).days <= models.FORM_DAYS]
        here = [x for x in earlier if x[1] == r.venue]
        expected = [(sum(x[2] for x in own) + 2) / (len(own) + 4) for own in (lately, earlier, here)]
        assert [r.team1_form, r.team1_strength, r.team1_at_venue] == pytest.approx(expected)


def test_previews_show_rows_of_the_tables(spark, tiny_dir):
    for preview, table, n in ((tables_jobs.preview_matches, read_matches, 5), (tables_jobs.preview_deliveries, read_balls, 5)):
        shown = preview(spark, tiny_dir).collect()
        assert len(shown) == n and set(shown) <= set(table(spark, tiny_dir).collect())
    years = {r.match_id: r.season for r in read_matches(spark, tiny_dir).groupBy("match_id").agg(F.year(F.min("match_date")).alias("season")).collect()}
    shown = tables_jobs.preview_season(spark, tiny_dir).collect()
    assert len(shown) == 10 and all(r.season == years.get(r.match_id) for r in shown)
