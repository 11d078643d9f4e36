"""Maintain the player statistics table incrementally, season by season.

The stored table holds additive totals per season and player (counts and
sums) in one partition per season, with a mark of the balls they were made
from. A run compares each season's mark with that of the current balls and
rebuilds only seasons that are new or changed, whether by new matches, late
balls or corrections. Rates are derived when the totals are summed, so the
result equals a full recomputation. A partition is replaced whole, so a run
that stops partway leaves nothing half counted, and the next run goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import metrics as M
from crease.operators.enrich import with_season
from crease.operators.player_stats import PROFILE_COLUMNS
from crease.session import new_output_path
from crease.sources.sinks import read_or_empty
from crease.sources.tables import read_balls, read_matches

TOTAL_COLUMNS = [
    "runs_sum",
    "total_balls_faced",
    "outs",
    "boundary_sum",
    "total_balls_bowled",
    "conceded_sum",
    "total_wickets",
]


def batch_totals(balls: DataFrame) -> DataFrame:
    """Additive totals per season and player."""
    zero = F.lit(0).cast("bigint")
    null_long = F.lit(None).cast("bigint")
    batting = balls.where(F.col("batsman").isNotNull()).select(
        "season",
        F.col("batsman").alias("player"),
        F.col("batsman_runs").cast("bigint").alias("runs_sum"),
        F.lit(1).cast("bigint").alias("total_balls_faced"),
        F.col("dismissal_kind").isNotNull().cast("bigint").alias("outs"),
        F.when(F.col("batsman_runs").isin(*M.BOUNDARY_VALUES), F.col("batsman_runs")).otherwise(0)
        .cast("bigint").alias("boundary_sum"),
        zero.alias("total_balls_bowled"),
        null_long.alias("conceded_sum"),
        zero.alias("total_wickets"),
    )
    bowling = balls.where(F.col("bowler").isNotNull()).select(
        "season",
        F.col("bowler").alias("player"),
        null_long.alias("runs_sum"),
        zero.alias("total_balls_faced"),
        zero.alias("outs"),
        null_long.alias("boundary_sum"),
        F.lit(1).cast("bigint").alias("total_balls_bowled"),
        F.col("total_runs").cast("bigint").alias("conceded_sum"),
        F.col("dismissal_kind").isNotNull().cast("bigint").alias("total_wickets"),
    )
    return merge_totals(batting.unionByName(bowling), "season", "player")


def merge_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum totals per key; a sum stays NULL only while all its inputs are NULL."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS])


def profile_from_totals(totals: DataFrame) -> DataFrame:
    """The statistics table from stored totals; a missing side gives 0 and NULL rates."""
    faced, bowled = F.col("total_balls_faced"), F.col("total_balls_bowled")
    runs = F.when(faced == 0, F.lit(0)).otherwise(F.col("runs_sum")).cast("bigint")
    boundary = F.when(faced == 0, F.lit(0)).otherwise(F.col("boundary_sum")).cast("bigint")
    conceded = F.when(bowled == 0, F.lit(0)).otherwise(F.col("conceded_sum")).cast("bigint")
    table = totals.select(
        "player",
        runs.alias("total_runs"),
        "total_balls_faced",
        "outs",
        boundary.alias("total_boundary_runs"),
        "total_balls_bowled",
        conceded.alias("total_runs_conceded"),
        "total_wickets",
    )
    return table.select(
        "player",
        "total_runs",
        "total_balls_faced",
        "outs",
        "total_boundary_runs",
        M.strike_rate("total_runs", "total_balls_faced").alias("batting_strike_rate"),
        M.batting_average("total_runs", "outs").alias("batting_average"),
        "total_balls_bowled",
        "total_runs_conceded",
        "total_wickets",
        M.economy_rate("total_runs_conceded", "total_balls_bowled").alias("economy_rate"),
        M.bowling_strike_rate("total_balls_bowled", "total_wickets").alias("bowling_strike_rate"),
    ).select(*PROFILE_COLUMNS)


def season_marks(balls_with_season: DataFrame) -> DataFrame:
    """A mark per season that changes with any of its balls."""
    row = F.xxhash64(*sorted(balls_with_season.columns)).cast("decimal(38,0)")
    return balls_with_season.groupBy("season").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).alias("mark"))


def run_incremental_profile(
    spark: SparkSession, tables_dir: str, root: str, stop_after: int | None = None
) -> DataFrame:
    """Bring the totals under ``root`` up to date with the tables and return the statistics.

    ``stop_after`` ends the run after that many seasons, oldest first, as an interrupted run would.
    """
    path = f"{root}/season_totals"
    balls = with_season(read_balls(spark, tables_dir), read_matches(spark, tables_dir))
    current = {r.season: r.mark for r in season_marks(balls).collect()}  # one row per season
    schema = T.StructType.fromDDL("player string, " + ", ".join(f"{c} bigint" for c in TOTAL_COLUMNS) + ", mark string, season int")
    stored = {r.season: r.mark for r in read_or_empty(spark, path, schema).select("season", "mark").distinct().collect()}
    changed = sorted((s for s in current if stored.get(s) != current[s]), key=lambda s: (s is None, s))[:stop_after]
    if changed:
        marks = spark.createDataFrame([(s, current[s]) for s in changed], "changed int, mark string")
        batch = batch_totals(balls.where(_in_seasons(changed)))
        (
            batch.join(F.broadcast(marks), F.col("season").eqNullSafe(F.col("changed")))
            .select(*schema.fieldNames())
            .hint("rebalance", "season")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("season")
            .parquet(path)
        )
    totals = read_or_empty(spark, path, schema).where(_in_seasons(list(current)))
    return profile_from_totals(merge_totals(totals, "player"))


def _in_seasons(seasons: list[int | None]) -> Column:
    known = F.col("season").isin([s for s in seasons if s is not None])
    return F.coalesce(known, F.lit(None in seasons))


def incremental_player_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the statistics table season by season in a new folder."""
    return run_incremental_profile(spark, tables_dir, new_output_path(spark, "incremental_profile"))
