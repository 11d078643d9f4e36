"""Squads against trying all of them, and chase chances against plain counting and held-out outcomes."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from crease.operators import squad
from crease.plans.tables_jobs import run_enriched_deliveries
from crease.schemas import BALL_COLUMNS, BALL_SCHEMA, MATCH_SCHEMA

PLACES = {"batsman": 3, "bowler": 2, "all_rounder": 1}


def _best_value(players, purse):
    """The most that any squad is worth, by trying all."""
    choices = []
    for role, places in PLACES.items():
        own = [p for p in players if p[1] == role]
        choices.append([(sum(p[2] for p in c), sum(p[3] for p in c)) for n in range(places + 1) for c in itertools.combinations(own, n)])
    return max(sum(v for _, v in c) for c in itertools.product(*choices) if sum(p for p, _ in c) <= purse)


@pytest.mark.parametrize("seed", range(6))
def test_squad_is_the_best_the_purse_buys(spark, seed):
    rng = random.Random(seed)
    roles = [*["batsman"] * 7, *["bowler"] * 6, *["all_rounder"] * 4]
    players = [(f"p{i}", role, rng.choice([10.0, 20.0, 75.0, rng.uniform(5, 300)]), rng.choice([50.0, rng.uniform(1, 900)])) for i, role in enumerate(roles)]
    purse = [5.0, 60.0, 200.0, 400.0, 700.0, 5000.0][seed]
    chosen = squad.best_squad(spark.createDataFrame(players, "player string, role string, price double, value double"), purse, PLACES).collect()
    assert set(map(tuple, chosen)) <= set(players) and len({p.player for p in chosen}) == len(chosen)
    assert sum(p.price for p in chosen) <= purse
    assert all(sum(p.role == role for p in chosen) <= places for role, places in PLACES.items())
    assert sum(p.value for p in chosen) >= 0.999 * _best_value(players, purse)


def test_no_candidates_make_an_empty_squad(spark):
    assert squad.best_squad(spark.createDataFrame([], "player string, role string, price double, value double")).collect() == []


def _ball(**values):
    return dict.fromkeys(BALL_COLUMNS) | values


def test_rerun_of_seasons_leaves_no_old_rows(spark, scratch_dir):
    def land(day, folder):
        match = dict.fromkeys(MATCH_SCHEMA.fieldNames())
        rows = [match | {"match_id": 1, "match_date": day}, match | {"match_id": 2, "match_date": "2018-05-01"}]
        frame = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if c == 'match_date' else t}" for c, t in ((f.name, f.dataType.simpleString()) for f in MATCH_SCHEMA.fields)))
        frame.withColumn("match_date", F.to_date("match_date")).write.parquet(f"{folder}/match_records.parquet")
        spark.createDataFrame([_ball(match_id=m, ball=b) for m in (1, 2) for b in (1, 2)], BALL_SCHEMA).write.parquet(f"{folder}/ball_records.parquet")

    land("2019-05-01", f"{scratch_dir}/before")
    land("2020-05-01", f"{scratch_dir}/after")
    assert run_enriched_deliveries(spark, f"{scratch_dir}/before", f"{scratch_dir}/table").count() == 4
    rerun = run_enriched_deliveries(spark, f"{scratch_dir}/after", f"{scratch_dir}/table", seasons=[2019, 2020])
    assert sorted(tuple(r) for r in rerun.select("match_id", "season").collect()) == [(1, 2020)] * 2 + [(2, 2018)] * 2


def test_squad_is_found_among_thousands_of_nearly_equal_players(spark):
    nearly = ("concat('p', id) AS player", "element_at(array('batsman', 'bowler', 'all_rounder'), int(id % 3) + 1) AS role",
              "100.0D + id % 101 / 100 AS price", "1000.0D + id % 9973 / 2000 AS value")
    chosen = squad.best_squad(spark.range(20_000).selectExpr(*nearly), 700.0, PLACES).collect()
    assert len(chosen) == 6 and sum(p.value for p in chosen) >= 0.999 * 6 * 1005
