"""Approximate summaries and samples for quick exploration of large ball tables.

Distinct counts use HyperLogLog++ and percentiles the Greenwald-Khanna
summary that ``percentile_approx`` keeps; both merge partial sketches
from every task, so memory per task is fixed by the accuracy asked for,
not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.operators.enrich import with_season

# Quantiles reported for batting strike rate.
STRIKE_RATE_QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_distinct_batsmen_per_season(balls: DataFrame, matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct batsmen per non-NULL season (relative std. error ``rsd``)."""
    appearances = balls.select("match_id", "batsman").distinct()
    return (
        with_season(appearances, matches)
        .where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.approx_count_distinct("batsman", rsd).alias("batsmen"))
    )


def approx_strike_rate_percentiles(
    balls: DataFrame,
    min_balls: int = 100,
    quantiles: tuple[float, ...] = STRIKE_RATE_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of strike rate over batsmen with at least ``min_balls``.

    ``accuracy`` bounds the rank error at 1/accuracy of the batsmen.
    """
    rates = (
        balls.where(F.col("batsman").isNotNull())
        .groupBy("batsman")
        .agg(M.runs_off_bat().alias("runs"), M.balls().alias("balls"))
        .where(F.col("balls") >= min_balls)
        .select(M.strike_rate("runs", "balls").alias("strike_rate"))
    )
    values = rates.agg(F.percentile_approx("strike_rate", list(quantiles), accuracy).alias("values"))
    return values.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("p"), "values"))
    ).select(F.col("col.p").alias("p"), F.col("col.values").cast("double").alias("value"))


def approx_top_boundary_hitters(balls: DataFrame, share: float = 0.01) -> DataFrame:
    """Batsmen who hit at least ``share`` of all boundary balls, with their estimated counts.

    One pass keeps a summary of frequent names per task and merges the summaries. A summary holds up to
    100 / share names, however many there are, which keeps every estimate within share / 20 of all
    boundaries and never below the true count. With fewer names than that, counts are exact. ``share`` is at
    least 0.0001.
    """
    hits = balls.where(F.col("batsman_runs").isin(*M.BOUNDARY_VALUES))
    reported, tracked = math.ceil(1.1 / share), math.ceil(100 / share)
    top = F.expr(f"approx_top_k(batsman, {reported}, {tracked}) filter (where batsman is not null)")
    summary = hits.agg(F.count("*").alias("total"), top.alias("top"))
    return (
        summary.select("total", F.explode("top").alias("found"))
        .where(F.col("found.count") >= F.lit(float(share)) * F.col("total"))
        .select(F.col("found.item").alias("batsman"), F.col("found.count").alias("boundaries"))
    )


def stratified_ball_sample(balls: DataFrame, matches: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each ball independently with probability ``fraction``, and add its season.

    Every season stratum, the NULL season included, keeps the same
    expected share, whatever its size; no row is repeated. Only sampled
    balls are joined.
    """
    return with_season(balls.sample(withReplacement=False, fraction=fraction, seed=seed), matches)


# Reference SQL (DuckDB) stating the exact values the estimates approximate.

EXACT_DISTINCT_BATSMEN_PER_SEASON_SQL = """
WITH s AS (SELECT match_id, CAST(year(min(match_date)) AS INTEGER) AS season FROM match_records
           WHERE match_id IS NOT NULL GROUP BY match_id)
SELECT s.season, count(DISTINCT b.batsman) AS batsmen
FROM ball_records b JOIN s ON b.match_id = s.match_id
WHERE s.season IS NOT NULL GROUP BY s.season
"""

EXACT_TOP_BOUNDARY_HITTERS_SQL = """
WITH b AS (SELECT batsman FROM ball_records WHERE batsman_runs IN (4, 6)),
total AS (SELECT count(*) AS n FROM b)
SELECT batsman, count(*) AS boundaries FROM b, total
WHERE batsman IS NOT NULL GROUP BY batsman, total.n HAVING count(*) >= CAST(0.01 AS DOUBLE) * total.n
"""
