"""Auction jobs: each reads the stored tables from a folder and runs one list.

``tables_dir`` holds ``match_records.parquet``, ``ball_records.parquet``
and the other stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import shortlists as S
from crease.operators import squad
from crease.session import new_output_path
from crease.sources.sinks import materialize
from crease.sources.tables import read_balls, read_matches, read_prices


def aggressive_batsmen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.aggressive_batsmen(read_balls(spark, tables_dir))


def anchor_batsmen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.anchor_batsmen(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def hard_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hard_hitters(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def economical_bowlers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.economical_bowlers(read_balls(spark, tables_dir))


def wicket_taking_bowlers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.wicket_taking_bowlers(read_balls(spark, tables_dir))


def all_rounders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.all_rounders(read_balls(spark, tables_dir))


def run_bid_list(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Compute all six shortlists in one run, store them at ``target`` and read them back.

    The batting and bowling summaries (one row per player) are
    checkpointed to the shared checkpoint folder, so the ball table is
    scanned once per summary and the six lists read the small summaries.
    """
    balls, matches = read_balls(spark, tables_dir), read_matches(spark, tables_dir)
    batting = S.batting_summary(balls, matches).checkpoint()
    bowling = S.bowling_summary(balls).checkpoint()
    return materialize(S.bid_list_from_summaries(batting, bowling), target)


def auction_squad_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most valuable balanced squad within the auction purse."""
    return squad.best_squad(squad.squad_candidates(read_balls(spark, tables_dir), read_prices(spark, tables_dir)))


def bid_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship run: the stored bid list, in a new folder for this run."""
    return run_bid_list(spark, tables_dir, new_output_path(spark, "bid_list"))
