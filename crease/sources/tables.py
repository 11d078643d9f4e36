"""Readers for the stored Parquet tables.

Each reader binds the fixed schema and projects the declared columns in
order, so Parquet column pruning and filter pushdown apply to every query
built on top of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.schemas import (
    BALL_SCHEMA,
    CSV_LINES_SCHEMA,
    FEED_SCHEMA,
    MATCH_SCHEMA,
    PRICE_SCHEMA,
)

MATCH_TABLE = "match_records"
BALL_TABLE = "ball_records"
FEED_TABLE = "ball_feed"
CSV_LINES_TABLE = "csv_lines"
PRICE_TABLE = "player_prices"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match as entered; match_id is not unique."""
    return _read(spark, tables_dir, MATCH_TABLE, MATCH_SCHEMA)


def read_balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ball bowled, the largest table."""
    return _read(spark, tables_dir, BALL_TABLE, BALL_SCHEMA)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live scoring feed as a batch table."""
    return _read(spark, tables_dir, FEED_TABLE, FEED_SCHEMA)


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landed CSV files."""
    return _read(spark, tables_dir, CSV_LINES_TABLE, CSV_LINES_SCHEMA)


def read_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auction catalogue: one row per priced player."""
    return _read(spark, tables_dir, PRICE_TABLE, PRICE_SCHEMA)
