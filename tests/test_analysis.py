"""Sketch accuracy, sampling, PageRank and nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators import enrich, graph, models, similarity, sketches
from crease.sources.tables import read_balls, read_matches
from tests.conftest import data_dir


def test_approx_distinct_within_five_percent(spark, small_dir):
    balls, matches = read_balls(spark, small_dir), read_matches(spark, small_dir)
    seasoned = enrich.with_season(balls, matches)
    got = {r.season: r.batsmen for r in sketches.approx_distinct_batsmen_per_season(balls, matches).collect()}
    exact = {
        r.season: r.n
        for r in seasoned.where("season IS NOT NULL")
        .groupBy("season")
        .agg(F.count_distinct("batsman").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_percentiles_bracket_their_rank(spark, small_dir):
    balls = read_balls(spark, small_dir)
    rates = [
        r.sr
        for r in balls.where("batsman IS NOT NULL")
        .groupBy("batsman")
        .agg((F.sum("batsman_runs") * 100.0 / F.count(F.lit(1))).alias("sr"), F.count(F.lit(1)).alias("n"))
        .where("n >= 100")
        .collect()
    ]
    n = len(rates)
    for row in sketches.approx_strike_rate_percentiles(balls).collect():
        at_most = sum(1 for r in rates if r <= row.value) / n
        below = sum(1 for r in rates if r < row.value) / n
        assert below - 0.01 <= row.p <= at_most + 0.01


def test_heavy_hitters_are_exact(spark, small_dir):
    balls = read_balls(spark, small_dir)
    got = {r.batsman: r.boundaries for r in sketches.approx_top_boundary_hitters(balls).collect()}
    hits = balls.where(F.col("batsman_runs").isin(4, 6))
    total = hits.count()
    exact = {
        r.batsman: r.n
        for r in hits.where("batsman IS NOT NULL").groupBy("batsman").agg(F.count(F.lit(1)).alias("n")).collect()
        if r.n >= 0.01 * total
    }
    assert got == exact


def test_sample_keeps_about_one_percent_of_each_large_season(spark):
    big = data_dir("sf0.1")
    balls, matches = read_balls(spark, big), read_matches(spark, big)
    sizes = {r.season: r["count"] for r in enrich.with_season(balls, matches).groupBy("season").count().collect()}
    sample = sketches.stratified_ball_sample(balls, matches)
    kept = {r.season: r["count"] for r in sample.groupBy("season").count().collect()}
    large = [s for s, n in sizes.items() if n >= 10_000]
    assert large
    for season in large:
        assert 0.008 * sizes[season] <= kept.get(season, 0) <= 0.012 * sizes[season]


def _numpy_pagerank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    matrix = np.zeros((n, n))
    for s, d, w in edges:
        matrix[index[d], index[s]] += w
        out[index[s]] += w
    for j in range(n):
        if out[j] > 0:
            matrix[:, j] /= out[j]
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        rank = (1 - damping) / n + damping * (matrix @ rank + dangling / n)
    return dict(zip(nodes, rank))


def test_pagerank_matches_power_iteration(spark):
    # Made-up dismissal edges, including a node with no out-edges.
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0), ("b", "e", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.player: r.rank for r in graph.pagerank(df).collect()}
    want = _numpy_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[k] - want[k]) < 1e-8 for k in want)


def test_pagerank_edges_skip_na_and_missing_names(spark):
    from tests.fixtures import ball_row
    from crease.schemas import BALL_SCHEMA

    rows = [
        ball_row(batsman="a", bowler="b", dismissal_kind="caught"),
        ball_row(batsman="a", bowler="b", dismissal_kind="caught"),
        ball_row(batsman="a", bowler="c", dismissal_kind="NA"),
        ball_row(batsman=None, bowler="c", dismissal_kind="bowled"),
    ]
    edges = graph.dismissal_edges(spark.createDataFrame(rows, BALL_SCHEMA)).collect()
    assert [(e.src, e.dst, e.weight) for e in edges] == [("a", "b", 2.0)]


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_neighbours_match_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(300, 3))
    points[10] = points[11]  # an exact duplicate, so distances tie
    points[20:40] = np.round(points[20:40], 1)
    names = [f"p{i:03d}" for i in range(len(points))]
    df = spark.createDataFrame(
        [(n, *map(float, p)) for n, p in zip(names, points)],
        "player string, strike_rate double, boundary_share double, dot_share double",
    )
    got = {(r.player, r.rank): (r.neighbour, r.distance) for r in similarity.nearest_neighbours(df).collect()}
    for i, name in enumerate(names):
        dist = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        best = sorted((dist[j], names[j]) for j in range(len(names)) if j != i)[:5]
        for rank, (d, neighbour) in enumerate(best, start=1):
            got_neighbour, got_distance = got[(name, rank)]
            assert abs(got_distance - d) < 1e-9
            assert got_neighbour == neighbour or abs(got_distance - d) < 1e-12
    assert len(got) == 5 * len(names)


def test_similar_players_are_regular_batsmen(spark, small_dir):
    balls = read_balls(spark, small_dir)
    got = similarity.similar_players(balls).collect()
    regular = {r.batsman for r in balls.groupBy("batsman").count().where("count >= 500 AND batsman IS NOT NULL").collect()}
    assert {r.player for r in got} == regular
    assert {r.neighbour for r in got} <= regular
    assert all(r.player != r.neighbour for r in got)


def test_team_strength_orders_a_clear_hierarchy(spark):
    import datetime

    from crease.operators import models
    from crease.schemas import MATCH_SCHEMA
    from tests.fixtures import match_row

    # Made-up results: A usually beats B, B usually beats C, A usually beats C.
    results = [("A", "B", "A")] * 8 + [("A", "B", "B")] * 2 + [("B", "C", "B")] * 8 + [("B", "C", "C")] * 2
    results += [("C", "A", "A")] * 9 + [("C", "A", "C")]
    rows = [
        match_row(match_id=i, match_date=datetime.date(2020, 1, 1) + datetime.timedelta(days=i), team1=t1, team2=t2, winner=w)
        for i, (t1, t2, w) in enumerate(results)
    ]
    # A repeat with a conflicting winner makes its match undecided.
    rows.append(match_row(match_id=0, match_date=datetime.date(2020, 1, 1), team1="A", team2="B", winner="B"))
    got = {r.team: (r.strength, r.matches) for r in models.team_strength_ratings(spark.createDataFrame(rows, MATCH_SCHEMA)).collect()}
    assert got["A"][0] > got["B"][0] > got["C"][0]
    assert abs(sum(v[0] for v in got.values())) < 1e-9
    assert got["A"][1] == 19 and got["B"][1] == 19


def test_crowded_batsmen_get_small_cubes(spark):
    crowd = [(f"p{i}", *(np.random.default_rng(i).normal(0, 0.01, 3).tolist())) for i in range(400)]
    points = spark.createDataFrame([*crowd, ("far", 50.0, 50.0, 50.0)], "player string, strike_rate double, boundary_share double, dot_share double")
    side = similarity._first_side(points, 10.0, 5.0)
    met = similarity._cells(points, side).groupBy("c0", "c1", "c2").count().agg(F.sum(F.col("count") ** 2) / F.sum("count")).first()[0]
    assert met <= 5
    assert similarity.nearest_neighbours(points).count() == 401 * 5
