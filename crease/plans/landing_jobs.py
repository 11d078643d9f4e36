"""Jobs that load landed CSV files into typed tables.

A load stores the typed rows of accepted files and a report of the
rejected ones, both under one new folder of the session's output area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.schemas import BALL_COLUMNS, BALL_KEY
from crease.session import new_output_path
from crease.sources import landing_csv
from crease.sources.sinks import materialize
from crease.sources.tables import read_balls, read_csv_lines, read_feed
from crease.streaming.feed import FINAL_STATES_SQL, by_fed_match, final_ball_states


def run_landing_load(spark: SparkSession, lines: DataFrame, kind: str, target: str) -> DataFrame:
    """Store the loaded ``kind`` table at ``target`` and its rejected files beside it.

    Lines are parsed once into a stored table; the per-file verdicts, the
    rejected-file report and the accepted rows are all read from it.
    """
    of_kind = landing_csv.lines_of_kind(lines, kind)
    schema = landing_csv.KINDS[kind][1]
    parsed = materialize(landing_csv.parse_lines(of_kind, schema), f"{target}-parsed")
    verdicts = landing_csv.file_verdicts(parsed)
    audit = landing_csv.audit_rows(of_kind.select("file_name").distinct(), verdicts, kind)
    materialize(landing_csv.rejected_files(audit), f"{target}-rejected")
    return materialize(landing_csv.accepted_rows(parsed, verdicts, schema), target)


def load_matches_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_csv_lines(spark, tables_dir)
    return run_landing_load(spark, lines, "matches", new_output_path(spark, "landed_matches"))


def load_deliveries_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_csv_lines(spark, tables_dir)
    return run_landing_load(spark, lines, "deliveries", new_output_path(spark, "landed_deliveries"))


def csv_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_csv.load_audit(read_csv_lines(spark, tables_dir))


def run_combined_ball_table(balls: DataFrame, lines: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Store one table of all balls at ``target``, each with its source: stored, file or feed.

    A ball that the feed reports replaces all stored and landed rows of the same match, innings, over and
    position by its final state; rows without one of these are never replaced. Files with a broken line are
    left out whole and listed at ``target``-files-rejected.
    """
    landed = run_landing_load(balls.sparkSession, lines, "deliveries", f"{target}-files")
    fed = materialize(final_ball_states(feed), f"{target}-fed")
    loaded = balls.select(F.lit("stored").alias("source"), *BALL_COLUMNS).unionByName(landed.select(F.lit("file").alias("source"), *BALL_COLUMNS))
    in_feed, others = by_fed_match(loaded, fed)
    kept = in_feed.join(fed.select(*BALL_KEY), BALL_KEY, "left_anti").select("source", *BALL_COLUMNS)
    return materialize(others.unionByName(kept).unionByName(fed.select(F.lit("feed").alias("source"), *BALL_COLUMNS)), target)


def combined_ball_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored balls, landed ball files and the live feed in one table, so that no match is missing from it."""
    sources = (read(spark, tables_dir) for read in (read_balls, read_csv_lines, read_feed))
    return run_combined_ball_table(*sources, new_output_path(spark, "combined_balls"))


COMBINED_BALL_TABLE_SQL = f"""
WITH {FINAL_STATES_SQL},
landed AS ({landing_csv.LOAD_DELIVERIES_CSV_SQL}),
loaded AS (SELECT 'stored' AS source, {", ".join(BALL_COLUMNS)} FROM ball_records
           UNION ALL SELECT 'file', {", ".join(BALL_COLUMNS)} FROM landed)
SELECT * FROM loaded b
WHERE NOT EXISTS (SELECT 1 FROM final_states f WHERE f.match_id = b.match_id AND f.inning = b.inning
                  AND f.over = b.over AND f.ball = b.ball)
UNION ALL SELECT 'feed', {", ".join(BALL_COLUMNS)} FROM final_states
"""
