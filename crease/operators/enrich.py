"""Enrichment of ball rows with season, ball outcome, venue and date.

A ball's season is the calendar year of the earliest ``match_date`` among
the match rows of its ``match_id``. The match table is reduced to one row
per ``match_id`` first (its row count and earliest date), so the lookup
join is many-to-one and never multiplies ball rows; Spark picks a
broadcast or a shuffle join for it from measured sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.schemas import BALL_COLUMNS


def match_lookup(matches: DataFrame) -> DataFrame:
    """One row per non-NULL match_id: ``match_rows``, ``first_date``, ``season``."""
    return (
        matches.where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("match_rows"), F.min("match_date").alias("first_date"))
        .withColumn("season", F.year("first_date").cast("int"))
    )


def with_season(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Every ball row plus ``season``; row count unchanged, orphans get NULL.

    Works on any table with a match_id. Reports by season sum balls per
    match first and look up the season of those sums, so the ball table
    itself is never shuffled for this join.
    """
    seasons = match_lookup(matches).select("match_id", "season")
    return balls.join(seasons, "match_id", "left").select(*balls.columns, "season")


def with_match_weight(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Balls, or sums of balls per match, plus ``season`` and ``match_rows`` (0 for orphans).

    ``match_rows`` is the number of match rows that share the match_id.
    Pairing a ball with each of its match rows and counting the pairs
    equals weighting the ball by ``match_rows``, without the join
    multiplying rows.
    """
    lookup = match_lookup(matches).select("match_id", "season", "match_rows")
    return (
        balls.join(lookup, "match_id", "left")
        .withColumn("match_rows", F.coalesce(F.col("match_rows"), F.lit(0)))
    )


def ball_result() -> F.Column:
    """boundary when total_runs >= 4, dot when 0, otherwise other (NULL too)."""
    runs = F.col("total_runs")
    return F.when(runs >= 4, "boundary").when(runs == 0, "dot").otherwise("other")


def with_ball_result(balls_with_season: DataFrame) -> DataFrame:
    """Add ``ball_result`` to each ball row."""
    return balls_with_season.withColumn("ball_result", ball_result())


def labelled_balls(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Ball rows with season and ball result."""
    return with_ball_result(with_season(balls, matches))


def with_venue(labelled: DataFrame, matches: DataFrame) -> DataFrame:
    """Pair each labelled ball with every match row of its match_id.

    Adds ``match_venue`` and ``match_date``. Orphan balls and NULL ids drop
    out; a match_id entered twice doubles its balls, as a relational join
    of the two tables does.
    """
    venue = matches.where(F.col("match_id").isNotNull()).select("match_id", "match_venue", "match_date")
    return labelled.join(venue, "match_id", "inner").select(*labelled.columns, "match_venue", "match_date")


def enriched_deliveries(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Season, ball result, venue and date for every matched ball pair.

    The same rows as ``with_venue(labelled_balls(...))`` with one join of
    the balls: the season lookup is joined to the match rows first, on the
    match side, which is far smaller than the balls.
    """
    seasons = match_lookup(matches).select("match_id", "season")
    rows = (
        matches.where(F.col("match_id").isNotNull())
        .select("match_id", "match_venue", "match_date")
        .join(seasons, "match_id")
    )
    paired = balls.join(rows, "match_id", "inner")
    return paired.select(*BALL_COLUMNS, "season", ball_result().alias("ball_result"), "match_venue", "match_date")


# Reference SQL (DuckDB) stating what the enrichment steps return.

_BALL_COLUMNS_SQL = ", ".join(f"b.{c}" for c in BALL_COLUMNS)

WITH_SEASON_SQL = f"""
WITH season_lookup AS (
    SELECT match_id, CAST(year(min(match_date)) AS INTEGER) AS season
    FROM match_records WHERE match_id IS NOT NULL GROUP BY match_id
)
SELECT {_BALL_COLUMNS_SQL}, s.season
FROM ball_records b LEFT JOIN season_lookup s ON b.match_id = s.match_id
"""

WITH_BALL_RESULT_SQL = f"""
SELECT *, CASE WHEN total_runs >= 4 THEN 'boundary' WHEN total_runs = 0 THEN 'dot' ELSE 'other' END
          AS ball_result
FROM ({WITH_SEASON_SQL})
"""

WITH_VENUE_SQL = f"""
SELECT l.*, m.match_venue, m.match_date
FROM ({WITH_BALL_RESULT_SQL}) l JOIN match_records m ON l.match_id = m.match_id
"""
