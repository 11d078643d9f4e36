"""Jobs over the stored tables: enrichment, previews, reports and player statistics.

Each takes (spark, tables_dir). Jobs that store a table write it to a new
folder under the session's shared output folder and return the table as
read back, so the returned rows are exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import enrich, player_stats, reports
from crease.session import new_output_path
from crease.sources.sinks import export_csv, materialize, read_exported_csv
from crease.sources.tables import read_balls, read_matches, read_prices


def _balls_and_matches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_balls(spark, tables_dir), read_matches(spark, tables_dir)


# Loads and previews.


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, for checking a load by eye; reads only as many splits as needed."""
    return df.limit(n)


def preview_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(read_matches(spark, tables_dir), 5)


def preview_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(read_balls(spark, tables_dir), 5)


def preview_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    balls, matches = _balls_and_matches(spark, tables_dir)
    seasoned = enrich.with_season(balls, matches).select("match_id", "inning", "batsman", "bowler", "season")
    return preview(seasoned, 10)


# Enrichment, stored as new tables.


def with_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    balls, matches = _balls_and_matches(spark, tables_dir)
    return materialize(enrich.with_season(balls, matches), new_output_path(spark, "balls_with_season"))


def with_ball_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    balls, matches = _balls_and_matches(spark, tables_dir)
    return materialize(enrich.labelled_balls(balls, matches), new_output_path(spark, "labelled_balls"))


def with_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    balls, matches = _balls_and_matches(spark, tables_dir)
    return materialize(enrich.enriched_deliveries(balls, matches), new_output_path(spark, "balls_with_venue"))


def run_enriched_deliveries(
    spark: SparkSession, tables_dir: str, target: str, seasons: list[int] | None = None
) -> DataFrame:
    """Store the venue-enriched balls partitioned by season; safe to rerun.

    A full run replaces the table, so a season that lost its last match goes
    too. ``seasons`` limits the run to some seasons, and replaces only
    theirs: one that has no balls left is emptied. Rows are gathered by season first, which gives few files each.
    """
    balls, matches = _balls_and_matches(spark, tables_dir)
    enriched = enrich.enriched_deliveries(balls, matches)
    if seasons is not None:
        enriched = enriched.where(enriched.season.isin(*seasons))
    if seasons is not None:
        # A partition is only replaced by rows of its own, so an emptied season gets one without a ball.
        empty = spark.createDataFrame([(s,) for s in seasons], "season int").join(enriched.select("season").distinct(), "season", "left_anti")
        marks = empty.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "season" else F.col("season") for f in enriched.schema.fields])
        enriched = enriched.unionByName(marks)
    (
        enriched.hint("rebalance", "season")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if seasons is None else "dynamic")
        .partitionBy("season")
        .parquet(target)
    )
    stored = spark.read.schema(enriched.schema).parquet(target).select(*enriched.columns)
    # Every ball that was paired with a match has its match_id.
    return stored.where("match_id is not null")


def build_enriched_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_enriched_deliveries(spark, tables_dir, new_output_path(spark, "enriched_deliveries"))


# Reports.


def city_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_count(read_matches(spark, tables_dir))


def boundary_dot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.boundary_dot_totals(reports.with_result_label(read_balls(spark, tables_dir)))


def boundaries_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.boundaries_by_team(reports.with_result_label(read_balls(spark, tables_dir)))


def dot_balls_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dot_balls_by_team(reports.with_result_label(read_balls(spark, tables_dir)))


def dismissals_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dismissals_by_kind(read_balls(spark, tables_dir))


def top_extras_bowlers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_extras_bowlers(read_balls(spark, tables_dir))


def runs_by_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.runs_by_venue(*_balls_and_matches(spark, tables_dir))


def venue_runs_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.venue_runs_by_year(*_balls_and_matches(spark, tables_dir))


# Player statistics and chart datasets.


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_stats.player_profile(read_balls(spark, tables_dir))


def player_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, tables_dir)


def season_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    balls, matches = _balls_and_matches(spark, tables_dir)
    return player_stats.season_performance(balls, matches)


def strike_rate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_stats.strike_rate_pairs(_profile(spark, tables_dir))


def average_vs_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_stats.average_vs_economy(_profile(spark, tables_dir))


def strike_rate_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_stats.strike_rate_heatmap(_profile(spark, tables_dir))


def player_radar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_stats.player_radar(_profile(spark, tables_dir))


def boundary_runs_vs_wickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_stats.boundary_runs_vs_wickets(_profile(spark, tables_dir))


def strike_rate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_stats.strike_rate_histogram(_profile(spark, tables_dir))


def role_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_stats.role_distribution(_profile(spark, tables_dir))


def player_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_stats.player_value(_profile(spark, tables_dir), read_prices(spark, tables_dir))


def export_chart_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statistics table as CSV files with a header and read them back."""
    profile = _profile(spark, tables_dir)
    target = new_output_path(spark, "player_profile_csv")
    export_csv(profile, target)
    return read_exported_csv(profile.schema, spark, target)
