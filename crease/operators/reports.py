"""Team, dismissal, extras and venue reports.

Venue reports pair each ball with every match row of its match_id. Balls
are first summed per match_id, so the join sees one row per match instead
of one per ball; the per-match sums are then spread over the match rows,
which gives the same totals as a ball-by-ball pairing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.functions.ranking import asc_last, desc_first, top_k
from crease.operators.enrich import ball_result


def city_count(matches: DataFrame) -> DataFrame:
    """Distinct non-NULL host cities; the text NA counts as a city."""
    return matches.agg(F.count_distinct("match_city").alias("city_count"))


def boundary_dot_totals(labelled: DataFrame) -> DataFrame:
    """All boundary balls (total_runs >= 4, extras count) and all dot balls."""
    return labelled.agg(
        F.count_if(F.col("total_runs") >= 4).alias("total_boundaries"),
        F.count_if(F.col("total_runs") == 0).alias("total_dot_balls"),
    )


def boundaries_by_team(labelled: DataFrame) -> DataFrame:
    """Boundary balls per batting team, most first; teams with none stay."""
    return (
        labelled.groupBy("batting_team")
        .agg(F.count_if(F.col("total_runs") >= 4).alias("total_boundaries"))
        .orderBy(desc_first("total_boundaries"), asc_last("batting_team"))
    )


def dot_balls_by_team(labelled: DataFrame) -> DataFrame:
    """Dot balls per bowling team, most first; teams with none stay."""
    return (
        labelled.groupBy("bowling_team")
        .agg(F.count_if(F.col("total_runs") == 0).alias("total_dot_balls"))
        .orderBy(desc_first("total_dot_balls"), asc_last("bowling_team"))
    )


def dismissals_by_kind(balls: DataFrame) -> DataFrame:
    """Balls per dismissal kind, leaving out NULL and the NA marker."""
    return (
        balls.where(M.is_real_dismissal())
        .groupBy("dismissal_kind")
        .agg(M.balls().alias("total_dismissals"))
    )


def top_extras_bowlers(balls: DataFrame, k: int = 5) -> DataFrame:
    """The k bowlers who conceded the most extra runs."""
    per_bowler = balls.groupBy("bowler").agg(F.sum("extra_runs").alias("total_extra_runs"))
    return top_k(per_bowler, [desc_first("total_extra_runs"), asc_last("bowler")], k)


def runs_per_match(balls: DataFrame) -> DataFrame:
    """Per non-NULL match_id: balls, runs and other sums used by venue reports."""
    return (
        balls.where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            M.balls().alias("balls"),
            M.runs_total().alias("runs"),
            F.count_if(F.col("batsman_runs").isin(*M.BOUNDARY_VALUES)).alias("boundaries"),
            F.sum(F.when(F.col("inning") == 1, F.col("total_runs"))).alias("first_innings_runs"),
            F.count_if(F.col("inning") == 1).alias("first_innings_balls"),
        )
    )


def runs_by_venue(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs per venue over matched ball pairs, most first."""
    per_match = runs_per_match(balls).select("match_id", "runs")
    rows = matches.where(F.col("match_id").isNotNull()).select("match_id", "match_venue")
    return (
        rows.join(per_match, "match_id", "inner")
        .groupBy("match_venue")
        .agg(F.sum("runs").alias("total_runs_scored"))
        .orderBy(desc_first("total_runs_scored"), asc_last("match_venue"))
    )


def venue_runs_by_year(balls: DataFrame, matches: DataFrame, venue: str = "Eden Gardens") -> DataFrame:
    """Runs per calendar year at one venue, by runs descending.

    The venue filter is pushed into the match scan before the join.
    """
    per_match = runs_per_match(balls).select("match_id", "runs")
    rows = matches.where(F.col("match_id").isNotNull() & (F.col("match_venue") == venue)).select(
        "match_id", F.year("match_date").cast("int").alias("year")
    )
    return (
        rows.join(per_match, "match_id", "inner")
        .groupBy("year")
        .agg(F.sum("runs").alias("total_runs_scored"))
        .orderBy(desc_first("total_runs_scored"), asc_last("year"))
    )


def with_result_label(balls: DataFrame) -> DataFrame:
    return balls.withColumn("ball_result", ball_result())


# Reference SQL (DuckDB) stating what each report returns.

CITY_COUNT_SQL = "SELECT count(DISTINCT match_city) AS city_count FROM match_records"

BOUNDARY_DOT_TOTALS_SQL = """
SELECT count(*) FILTER (WHERE total_runs >= 4) AS total_boundaries,
       count(*) FILTER (WHERE total_runs = 0) AS total_dot_balls
FROM ball_records
"""

BOUNDARIES_BY_TEAM_SQL = """
SELECT batting_team, count(*) FILTER (WHERE total_runs >= 4) AS total_boundaries
FROM ball_records GROUP BY batting_team
ORDER BY total_boundaries DESC, batting_team ASC NULLS LAST
"""

DOT_BALLS_BY_TEAM_SQL = """
SELECT bowling_team, count(*) FILTER (WHERE total_runs = 0) AS total_dot_balls
FROM ball_records GROUP BY bowling_team
ORDER BY total_dot_balls DESC, bowling_team ASC NULLS LAST
"""

DISMISSALS_BY_KIND_SQL = """
SELECT dismissal_kind, count(*) AS total_dismissals
FROM ball_records WHERE dismissal_kind IS NOT NULL AND dismissal_kind <> 'NA'
GROUP BY dismissal_kind
"""

TOP_EXTRAS_BOWLERS_SQL = """
SELECT bowler, CAST(sum(extra_runs) AS BIGINT) AS total_extra_runs
FROM ball_records GROUP BY bowler
ORDER BY total_extra_runs DESC NULLS FIRST, bowler ASC NULLS LAST
LIMIT 5
"""

RUNS_BY_VENUE_SQL = """
SELECT m.match_venue, CAST(sum(b.total_runs) AS BIGINT) AS total_runs_scored
FROM ball_records b JOIN match_records m ON b.match_id = m.match_id
GROUP BY m.match_venue
ORDER BY total_runs_scored DESC NULLS FIRST, m.match_venue ASC NULLS LAST
"""

VENUE_RUNS_BY_YEAR_SQL = """
SELECT CAST(year(m.match_date) AS INTEGER) AS year, CAST(sum(b.total_runs) AS BIGINT) AS total_runs_scored
FROM ball_records b JOIN match_records m ON b.match_id = m.match_id
WHERE m.match_venue = 'Eden Gardens'
GROUP BY 1
ORDER BY total_runs_scored DESC NULLS FIRST, year ASC NULLS LAST
"""
