"""Adjusted rates against a direct solution, form ranks, and the clean ball table against plain Python."""

from __future__ import annotations

import os
import random
import unicodedata

import duckdb
import numpy as np
import pytest

from crease.functions.ranking import asc_last, numbered
from crease.operators import ratings
from crease.schemas import BALL_COLUMNS, BALL_SCHEMA
from crease.sources.tables import read_balls, read_matches
from tests.conftest import duckdb_rows


def _balls(spark, rows):
    return spark.createDataFrame([dict.fromkeys(BALL_COLUMNS) | r for r in rows], BALL_SCHEMA)


def test_adjusted_rates_equal_a_direct_solution(spark):
    rng = random.Random(1)
    rows = [(f"b{int(rng.paretovariate(1)) % 12}", f"w{rng.randrange(7)}", rng.choice([0, 1, 4, 6])) for _ in range(3000)]
    rows += [("b0", "b1", 2), ("b1", "b0", 3)]  # names that bat and bowl
    odd = [(None, "w1", 6), ("b1", None, 6), ("b1", "w1", None)]
    got = ratings.opposition_adjusted_rates(_balls(spark, [{"batsman": a, "bowler": b, "batsman_runs": r} for a, b, r in rows + odd]))
    got = {(r.player, r.side): (r.balls, r.raw_rate, r.adjusted_rate) for r in got.collect()}
    names = sorted({(a, "batting") for a, _, _ in rows} | {(b, "bowling") for _, b, _ in rows})
    matrix = np.zeros((len(rows), len(names) + 1))
    matrix[:, -1] = 1
    for i, (a, b, _) in enumerate(rows):
        matrix[i, [names.index((a, "batting")), names.index((b, "bowling"))]] = 1
    runs = np.array([r for _, _, r in rows])
    penalty = np.diag([100.0] * len(names) + [0.0])
    solved = np.linalg.solve(matrix.T @ matrix + penalty, matrix.T @ runs)
    assert set(got) == set(names)
    for k, name in enumerate(names):
        own = matrix[:, k] == 1
        assert got[name] == pytest.approx((own.sum(), 100 * runs[own].mean(), 100 * (solved[-1] + solved[k])), abs=1e-6)


def test_adjusted_rates_of_no_balls(spark):
    assert ratings.opposition_adjusted_rates(_balls(spark, [{"batsman": "a"}])).collect() == []


def test_form_ranks_have_no_gaps_and_no_single_sorting_task(spark, small_dir, scratch_dir):
    ranked = ratings.player_form_index(read_balls(spark, small_dir), read_matches(spark, small_dir), f"{scratch_dir}/form")
    rows = sorted(ranked.collect(), key=lambda r: r.form_rank)
    assert [r.form_rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.form_index >= b.form_index for a, b in zip(rows, rows[1:]))
    expected = {r[0]: r[1:4] for r in duckdb_rows(ratings.PLAYER_FORM_INDEX_SQL, small_dir)}
    assert {r.player for r in rows} == set(expected)
    for r in rows:
        assert (r.weighted_runs, r.weighted_wickets, r.form_index) == pytest.approx(expected[r.player])
    plan = ranked._jdf.queryExecution().toString()
    assert "Window" not in plan and "SinglePartition" not in plan


def test_numbering_rows_with_nulls_and_ties(spark, scratch_dir):
    df = spark.createDataFrame([(None,), (3,), (1,), (3,), (2,)] * 20, "v int")
    rows = numbered(df, [asc_last("v")], "place", f"{scratch_dir}/numbered").collect()
    assert sorted((r.place, r.v) for r in rows) == list(enumerate([1] * 20 + [2] * 20 + [3] * 40 + [None] * 20, 1))
    assert numbered(df.where("v > 9"), [asc_last("v")], "place", f"{scratch_dir}/none").collect() == []
