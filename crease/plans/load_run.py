"""The whole load run: CSV files to named tables, and the labelled and venue tables built from those.

Every step reads its input from the catalog by name, as later queries do, so each can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import enrich
from crease.schemas import BALL_SCHEMA, MATCH_SCHEMA
from crease.sources.csv_files import read_csv_table

MATCHES = "matches"
DELIVERIES = "deliveries"
#: Deliveries with season and ball result, and those paired with their match's venue and date.
LABELLED = "deliveries_v02"
WITH_VENUE = "deliveries_v03"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """A new database whose tables lie under ``location``, in storage that all executors share."""
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")


def load_csv(spark: SparkSession, paths: str | list[str], table: str, schema, null_marker: str | None = None) -> None:
    """Load CSV files into a new named table; fails if the table exists."""
    read_csv_table(spark, paths, schema, null_marker).write.saveAsTable(table)


def label_deliveries(spark: SparkSession, database: str) -> None:
    balls, matches = spark.table(f"{database}.{DELIVERIES}"), spark.table(f"{database}.{MATCHES}")
    enrich.labelled_balls(balls, matches).write.saveAsTable(f"{database}.{LABELLED}")


def add_venues(spark: SparkSession, database: str) -> None:
    labelled, matches = spark.table(f"{database}.{LABELLED}"), spark.table(f"{database}.{MATCHES}")
    enrich.with_venue(labelled, matches).write.saveAsTable(f"{database}.{WITH_VENUE}")


def load_and_build_tables(spark: SparkSession, match_files: str, ball_files: str, database: str, null_marker: str | None = None) -> DataFrame:
    """Load match and ball files into ``database`` and build the two enriched tables; gives the last one."""
    load_csv(spark, match_files, f"{database}.{MATCHES}", MATCH_SCHEMA, null_marker)
    load_csv(spark, ball_files, f"{database}.{DELIVERIES}", BALL_SCHEMA, null_marker)
    label_deliveries(spark, database)
    add_venues(spark, database)
    return spark.table(f"{database}.{WITH_VENUE}")
