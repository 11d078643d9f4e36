"""Hand-computed results on a 13-ball fixture: order, NULL placement, ties and orphans."""

from __future__ import annotations

import pytest

from crease.operators import enrich, reports, shortlists
from tests.fixtures import ball_frame, match_frame


@pytest.fixture(scope="module")
def balls(spark):
    return ball_frame(spark)


@pytest.fixture(scope="module")
def matches(spark):
    return match_frame(spark)


def rows(df, digits=2):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_with_season_keeps_orphans(balls, matches):
    seasoned = enrich.with_season(balls, matches)
    assert seasoned.count() == 13
    assert [r.season for r in seasoned.where("match_id = 99").collect()] == [None]


def test_aggressive_batsmen_breaks_ties_by_name(balls):
    got = rows(shortlists.aggressive_batsmen(balls, min_balls=3))
    assert got == [("A", 16, 4, 400.0), ("C", 12, 3, 400.0), ("B", 5, 3, 166.67), ("D", 1, 3, 33.33)]


def test_anchor_batsmen_null_average_first(balls, matches):
    got = rows(shortlists.anchor_batsmen(balls, matches, min_balls=3))
    assert got == [("B", 5, 3, 0, 166.67, None), ("A", 10, 3, 1, 333.33, 10.0)]


def test_hard_hitters_counts_orphan_six(balls, matches):
    got = rows(shortlists.hard_hitters(balls, matches))
    assert got == [("A", 4, 12, 16), ("B", 4, 0, 4), ("D", 0, 0, 0)]


def test_economical_bowlers_extras_count(balls):
    got = rows(shortlists.economical_bowlers(balls, min_balls=3))
    assert got == [("C", 3, 7, 14.0), ("B", 4, 12, 18.0), ("A", 6, 21, 21.0)]


def test_wicket_takers_count_run_out_and_na(balls):
    got = rows(shortlists.wicket_taking_bowlers(balls, min_balls=3))
    assert got == [("C", 3, 2, 1.5), ("B", 4, 1, 4.0), ("A", 6, 1, 6.0)]


def test_wicket_takers_wicketless_last(balls):
    cleaned = balls.replace("NA", None, subset=["dismissal_kind"])
    got = rows(shortlists.wicket_taking_bowlers(cleaned, min_balls=3))
    assert got == [("C", 3, 2, 1.5), ("B", 4, 1, 4.0), ("A", 6, 0, None)]


def test_all_rounders_bowling_breaks_tie(balls):
    got = rows(shortlists.all_rounders(balls, min_faced=3, min_bowled=3))
    assert got == [
        ("C", 12, 3, 400.0, 3, 2, 1.5),
        ("A", 16, 4, 400.0, 6, 1, 6.0),
        ("B", 5, 3, 166.67, 4, 1, 4.0),
    ]


def test_city_count_counts_na_text(matches):
    assert rows(reports.city_count(matches)) == [(2,)]


def test_ball_result_labels(balls, matches):
    labelled = enrich.labelled_balls(balls, matches)
    counts = {r.ball_result: r["count"] for r in labelled.groupBy("ball_result").count().collect()}
    assert counts == {"boundary": 7, "dot": 3, "other": 3}
    assert rows(reports.boundary_dot_totals(labelled)) == [(7, 3)]


def test_team_reports(balls, matches):
    labelled = enrich.labelled_balls(balls, matches)
    assert rows(reports.boundaries_by_team(labelled)) == [("Blue", 4), ("Red", 3)]
    assert rows(reports.dot_balls_by_team(labelled)) == [("Blue", 2), ("Red", 1)]


def test_dismissals_by_kind_excludes_na(balls):
    assert sorted(rows(reports.dismissals_by_kind(balls))) == [("bowled", 1), ("caught", 1), ("run out", 1)]


def test_top_extras_bowlers(balls):
    assert rows(reports.top_extras_bowlers(balls)) == [("A", 4), ("B", 1), ("C", 1)]


def test_with_venue_drops_orphans(balls, matches):
    assert enrich.enriched_deliveries(balls, matches).count() == 12


def test_runs_by_venue_and_year(balls, matches):
    assert rows(reports.runs_by_venue(balls, matches)) == [("Eden Gardens", 29), ("Stadium, North", 4)]
    assert rows(reports.venue_runs_by_year(balls, matches)) == [(2019, 17), (2018, 12)]


def test_bid_list_ranks_each_list(balls, matches):
    entries = shortlists.bid_list(balls, matches).collect()
    by_category = {}
    for e in entries:
        by_category.setdefault(e.category, []).append((e.rank, e.player))
    assert sorted(by_category["hard_hitters"]) == [(1, "A"), (2, "B"), (3, "D")]
    assert set(by_category) == {"hard_hitters"}
