"""Jobs for approximate summaries, samples and graph ranking of players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import graph, similarity, sketches
from crease.sources.tables import read_balls, read_matches


def approx_distinct_batsmen_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_batsmen_per_season(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def approx_strike_rate_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_strike_rate_percentiles(read_balls(spark, tables_dir))


def approx_top_boundary_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_boundary_hitters(read_balls(spark, tables_dir))


def stratified_ball_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.stratified_ball_sample(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def batsman_bowler_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank(graph.dismissal_edges(read_balls(spark, tables_dir)))


def similar_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_players(read_balls(spark, tables_dir))
