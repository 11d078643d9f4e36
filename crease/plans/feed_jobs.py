"""Jobs over the live ball feed.

Streaming jobs read the stored ``ball_feed`` table as a file stream,
checkpoint under a new folder of the session's shared output area, run
until the available input is processed and return the table they wrote.
Started again with the same checkpoint, each resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.schemas import BALL_COLUMNS
from crease.session import new_output_path
from crease.sources.tables import read_balls, read_feed
from crease.streaming import ball_store
from crease.streaming import feed as live


def run_feed_ingest(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    live.ingest_feed(stream, target, checkpoint).awaitTermination()
    return live.read_messages(spark, target)


def feed_ingest_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_output_path(spark, "feed_ingest")
    return run_feed_ingest(spark, live.feed_table_stream(spark, tables_dir), f"{base}/table", f"{base}/checkpoint")


def run_live_summary(spark: SparkSession, stream: DataFrame, summary: str, target: str, checkpoint: str) -> DataFrame:
    """Take in new messages and bring the stored scores of their matches up to date."""
    ball_store.keep_scores(stream, live.SUMMARIES[summary], target, checkpoint).awaitTermination()
    return ball_store.read_scores(spark, target)


def live_innings_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_output_path(spark, "live_innings_score")
    stream = live.feed_table_stream(spark, tables_dir)
    return run_live_summary(spark, stream, "innings", f"{base}/table", f"{base}/checkpoint")


def live_bowler_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_output_path(spark, "live_bowler_figures")
    stream = live.feed_table_stream(spark, tables_dir)
    return run_live_summary(spark, stream, "bowler", f"{base}/table", f"{base}/checkpoint")


def run_runs_per_window(
    spark: SparkSession, stream: DataFrame, feed: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    live.window_stream(stream, target, checkpoint).awaitTermination()
    return live.windows_with_open(spark, target, feed)


def live_runs_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_output_path(spark, "live_runs_per_window")
    stream = live.feed_table_stream(spark, tables_dir)
    return run_runs_per_window(spark, stream, read_feed(spark, tables_dir), f"{base}/table", f"{base}/checkpoint")


def feed_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.feed_lateness_report(read_feed(spark, tables_dir))


def feed_corrections_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.feed_corrections_log(read_feed(spark, tables_dir))


def run_feed_upsert(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Merge new messages into the ball table stored at ``target``: every fed ball is replaced by its final state."""
    ball_store.merge_feed_stream(stream, target, checkpoint).awaitTermination()
    return ball_store.read_ball_store(spark, target).select(*BALL_COLUMNS)


def feed_upsert_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ball table, then merge the live feed into it."""
    base = new_output_path(spark, "balls_with_feed")
    ball_store.create_ball_store(read_balls(spark, tables_dir), f"{base}/table")
    return run_feed_upsert(spark, live.feed_table_stream(spark, tables_dir), f"{base}/table", f"{base}/checkpoint")
