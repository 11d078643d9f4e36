"""Match-level reports: results, tosses, rivalries, venues, awards and officials.

The match table holds repeated and re-entered rows, so counts of matches
are distinct ``match_id`` counts. Venue figures join per-match ball sums,
not single balls, to the match rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.functions.ranking import asc_last, desc_first
from crease.operators.reports import runs_per_match


def _distinct_ids_where(cond: F.Column) -> F.Column:
    return F.count_distinct(F.when(cond, F.col("match_id")))


def _earliest_rows(matches: DataFrame) -> DataFrame:
    """Match rows of the earliest date of each non-NULL match_id, with ``season``."""
    keyed = matches.where(F.col("match_id").isNotNull())
    first = keyed.groupBy("match_id").agg(F.min("match_date").alias("first_date"))
    return (
        keyed.join(first, "match_id")
        .where(F.col("match_date").eqNullSafe(F.col("first_date")))
        .withColumn("season", F.year("first_date").cast("int"))
    )


def team_season_summary(matches: DataFrame) -> DataFrame:
    """Matches played, won and without result per (season, team)."""
    rows = _earliest_rows(matches)
    per_team = rows.select(
        "season",
        "match_id",
        "winner",
        "result",
        F.explode(F.array("team1", "team2")).alias("team"),
    ).where(F.col("team").isNotNull())
    no_result = (F.col("result") == "no result") | F.col("winner").isNull() | (F.col("winner") == M.NA_MARKER)
    return per_team.groupBy("season", "team").agg(
        F.count_distinct("match_id").alias("played"),
        _distinct_ids_where(F.col("winner") == F.col("team")).alias("won"),
        _distinct_ids_where(no_result).alias("no_result"),
    )


def toss_impact(matches: DataFrame) -> DataFrame:
    """How often the toss winner also wins, per toss decision."""
    decided = matches.where(
        F.col("toss_decision").isNotNull()
        & F.col("toss_winner").isNotNull()
        & F.col("winner").isNotNull()
        & (F.col("winner") != M.NA_MARKER)
    )
    return (
        decided.groupBy("toss_decision")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            _distinct_ids_where(F.col("winner") == F.col("toss_winner")).alias("toss_winner_won"),
        )
        .withColumn("win_share", M.ratio("toss_winner_won", "matches"))
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Win-loss record of every pair of teams, the pair in name order."""
    pairs = matches.where(
        F.col("team1").isNotNull() & F.col("team2").isNotNull() & (F.col("team1") != F.col("team2"))
    ).select(
        "match_id",
        "winner",
        F.least("team1", "team2").alias("team_a"),
        F.greatest("team1", "team2").alias("team_b"),
    )
    return (
        pairs.groupBy("team_a", "team_b")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            _distinct_ids_where(F.col("winner") == F.col("team_a")).alias("wins_a"),
            _distinct_ids_where(F.col("winner") == F.col("team_b")).alias("wins_b"),
        )
        .withColumn("no_decision", F.col("matches") - F.col("wins_a") - F.col("wins_b"))
    )


def venue_profile(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches, balls, runs, boundaries and average first-innings total per venue."""
    per_match = runs_per_match(balls)
    rows = matches.where(F.col("match_id").isNotNull()).select("match_id", "match_venue")
    joined = rows.join(per_match, "match_id", "inner")
    return joined.groupBy("match_venue").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum("balls").alias("balls"),
        F.sum("runs").alias("runs"),
        F.sum("boundaries").alias("boundaries"),
        F.try_divide(
            F.sum("first_innings_runs").cast("double"),
            _distinct_ids_where(F.col("first_innings_balls") > 0).cast("double"),
        ).alias("avg_first_innings"),
    )


def player_of_match_counts(matches: DataFrame) -> DataFrame:
    """Player-of-the-match awards per player, most first."""
    return (
        matches.where(F.col("player_of_the_match").isNotNull())
        .groupBy(F.col("player_of_the_match").alias("player"))
        .agg(F.count_distinct("match_id").alias("awards"))
        .orderBy(desc_first("awards"), asc_last("player"))
    )


def umpire_workload(matches: DataFrame) -> DataFrame:
    """Distinct matches officiated per umpire, from both umpire columns."""
    named = matches.select("match_id", F.explode(F.array("umpire1", "umpire2")).alias("umpire"))
    return (
        named.where(F.col("umpire").isNotNull())
        .groupBy("umpire")
        .agg(F.count_distinct("match_id").alias("matches"))
    )


def close_matches(matches: DataFrame, max_runs: int = 10, max_wickets: int = 2) -> DataFrame:
    """Matches won by at most ``max_runs`` runs or ``max_wickets`` wickets."""
    by_runs = (F.col("result") == "runs") & F.col("win_by_runs").between(1, max_runs)
    by_wickets = (F.col("result") == "wickets") & F.col("win_by_wickets").between(1, max_wickets)
    margin = F.when(by_runs, F.col("win_by_runs")).otherwise(F.col("win_by_wickets"))
    return (
        matches.where(by_runs | by_wickets)
        .select("match_id", "match_date", "winner", "result", margin.cast("int").alias("margin"))
        .distinct()
    )


def match_result_summary(matches: DataFrame) -> DataFrame:
    """Per season (year of each row's date): matches, ties, no-results, rain-rule results."""
    dated = matches.where(F.col("match_date").isNotNull()).withColumn(
        "season", F.year("match_date").cast("int")
    )
    return dated.groupBy("season").agg(
        F.count_distinct("match_id").alias("matches"),
        _distinct_ids_where(F.col("match_tied") == 1).alias("ties"),
        _distinct_ids_where(F.col("result") == "no result").alias("no_results"),
        _distinct_ids_where(F.col("dl_applied") == 1).alias("dl_matches"),
    )


# Reference SQL (DuckDB) stating what each match report returns.

TEAM_SEASON_SUMMARY_SQL = """
WITH first AS (
    SELECT match_id, min(match_date) AS first_date FROM match_records
    WHERE match_id IS NOT NULL GROUP BY match_id
),
rows_ AS (
    SELECT m.*, CAST(year(f.first_date) AS INTEGER) AS season
    FROM match_records m JOIN first f ON m.match_id = f.match_id
    WHERE m.match_date IS NOT DISTINCT FROM f.first_date
),
teams AS (
    SELECT season, match_id, winner, result, team1 AS team FROM rows_
    UNION ALL SELECT season, match_id, winner, result, team2 FROM rows_
)
SELECT season, team, count(DISTINCT match_id) AS played,
       count(DISTINCT match_id) FILTER (WHERE winner = team) AS won,
       count(DISTINCT match_id) FILTER (WHERE result = 'no result' OR winner IS NULL OR winner = 'NA')
           AS no_result
FROM teams WHERE team IS NOT NULL GROUP BY season, team
"""

TOSS_IMPACT_SQL = """
SELECT toss_decision, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (WHERE winner = toss_winner) AS toss_winner_won,
       CAST(count(DISTINCT match_id) FILTER (WHERE winner = toss_winner) AS DOUBLE)
           / CAST(NULLIF(count(DISTINCT match_id), 0) AS DOUBLE) AS win_share
FROM (SELECT DISTINCT * FROM match_records)
WHERE toss_decision IS NOT NULL AND toss_winner IS NOT NULL AND winner IS NOT NULL AND winner <> 'NA'
GROUP BY toss_decision
"""

HEAD_TO_HEAD_SQL = """
WITH p AS (
    SELECT match_id, winner, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b
    FROM (SELECT DISTINCT * FROM match_records)
    WHERE team1 IS NOT NULL AND team2 IS NOT NULL AND team1 <> team2
)
SELECT team_a, team_b, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (WHERE winner = team_a) AS wins_a,
       count(DISTINCT match_id) FILTER (WHERE winner = team_b) AS wins_b,
       count(DISTINCT match_id) - count(DISTINCT match_id) FILTER (WHERE winner = team_a)
           - count(DISTINCT match_id) FILTER (WHERE winner = team_b) AS no_decision
FROM p GROUP BY team_a, team_b
"""

VENUE_PROFILE_SQL = """
WITH pairs AS (
    SELECT m.match_venue, b.match_id, b.inning, b.total_runs, b.batsman_runs
    FROM ball_records b JOIN match_records m ON b.match_id = m.match_id
)
SELECT match_venue, count(DISTINCT match_id) AS matches, count(*) AS balls,
       CAST(sum(total_runs) AS BIGINT) AS runs,
       count(*) FILTER (WHERE batsman_runs IN (4, 6)) AS boundaries,
       CAST(sum(total_runs) FILTER (WHERE inning = 1) AS DOUBLE)
           / CAST(NULLIF(count(DISTINCT match_id) FILTER (WHERE inning = 1), 0) AS DOUBLE) AS avg_first_innings
FROM pairs GROUP BY match_venue
"""

PLAYER_OF_MATCH_COUNTS_SQL = """
SELECT player_of_the_match AS player, count(DISTINCT match_id) AS awards
FROM match_records WHERE player_of_the_match IS NOT NULL
GROUP BY player_of_the_match ORDER BY awards DESC, player
"""

UMPIRE_WORKLOAD_SQL = """
SELECT umpire, count(DISTINCT match_id) AS matches FROM (
    SELECT match_id, umpire1 AS umpire FROM match_records
    UNION ALL SELECT match_id, umpire2 FROM match_records
) WHERE umpire IS NOT NULL GROUP BY umpire
"""

CLOSE_MATCHES_SQL = """
SELECT DISTINCT match_id, match_date, winner, result,
       CAST(CASE WHEN result = 'runs' THEN win_by_runs ELSE win_by_wickets END AS INTEGER) AS margin
FROM match_records
WHERE (result = 'runs' AND win_by_runs BETWEEN 1 AND 10)
   OR (result = 'wickets' AND win_by_wickets BETWEEN 1 AND 2)
"""

MATCH_RESULT_SUMMARY_SQL = """
SELECT CAST(year(match_date) AS INTEGER) AS season, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (WHERE match_tied = 1) AS ties,
       count(DISTINCT match_id) FILTER (WHERE result = 'no result') AS no_results,
       count(DISTINCT match_id) FILTER (WHERE dl_applied = 1) AS dl_matches
FROM match_records WHERE match_date IS NOT NULL GROUP BY 1
"""
