"""Player reports: phases of an innings, form over seasons, matchups and value.

Every report aggregates ball rows per player key first; season lookups and
the windows used for ranks and running totals then see one row per
(player, match), (player, season) or (bowler, kind), never one per ball.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.functions.ranking import asc_last, desc_first, top_k
from crease.operators.enrich import match_lookup, with_season

# Overs of the powerplay, middle and death phases of a 20-over innings.
POWERPLAY_OVERS = (0, 5)
MIDDLE_OVERS = (6, 14)
DEATH_OVERS = (15, 19)


def fielder_dismissals(balls: DataFrame) -> DataFrame:
    """Catches, run-outs and stumpings per fielder name as stored."""
    kind = F.col("dismissal_kind")
    return (
        balls.where(F.col("fielder").isNotNull() & (F.col("fielder") != M.NA_MARKER))
        .groupBy("fielder")
        .agg(
            F.count_if(kind == "caught").alias("catches"),
            F.count_if(kind == "run out").alias("run_outs"),
            F.count_if(kind == "stumped").alias("stumpings"),
        )
    )


def death_over_specialists(balls: DataFrame, min_balls: int = 120, k: int = 10) -> DataFrame:
    """Most economical bowlers in the death overs."""
    lo, hi = DEATH_OVERS
    per_bowler = (
        balls.where(F.col("over").between(lo, hi) & F.col("bowler").isNotNull())
        .groupBy("bowler")
        .agg(M.balls().alias("balls"), M.runs_total().alias("runs_conceded"))
        .where(F.col("balls") >= min_balls)
        .withColumn("economy_rate", M.economy_rate("runs_conceded", "balls"))
    )
    return top_k(per_bowler, [asc_last("economy_rate"), asc_last("bowler")], k)


def powerplay_strike_rate(balls: DataFrame, min_balls: int = 120, k: int = 10) -> DataFrame:
    """Fastest-scoring batsmen in the powerplay overs."""
    lo, hi = POWERPLAY_OVERS
    per_batsman = (
        balls.where(F.col("over").between(lo, hi) & F.col("batsman").isNotNull())
        .groupBy("batsman")
        .agg(M.balls().alias("balls"), M.runs_off_bat().alias("runs"))
        .where(F.col("balls") >= min_balls)
        .withColumn("strike_rate", M.strike_rate("runs", "balls"))
    )
    return top_k(per_batsman, [desc_first("strike_rate"), asc_last("batsman")], k)


def dot_ball_pressure(balls: DataFrame, min_balls: int = 500, k: int = 10) -> DataFrame:
    """Bowlers with the highest share of dot balls."""
    per_bowler = (
        balls.where(F.col("bowler").isNotNull())
        .groupBy("bowler")
        .agg(M.balls().alias("balls"), F.count_if(F.col("total_runs") == 0).alias("dots"))
        .where(F.col("balls") >= min_balls)
        .withColumn("dot_pct", M.ratio("dots", "balls", 100.0))
    )
    return top_k(per_bowler, [desc_first("dot_pct"), asc_last("bowler")], k)


def extras_by_type(balls: DataFrame) -> DataFrame:
    """Balls and runs per (bowling team, type of extra)."""
    return (
        balls.where(F.col("extras").isNotNull() & (F.col("extras") != M.NA_MARKER))
        .groupBy("bowling_team", "extras")
        .agg(M.balls().alias("balls"), F.sum("extra_runs").alias("runs"))
    )


def _season_runs(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs and balls per (season, batsman), the NULL name included."""
    per_match = balls.groupBy("match_id", "batsman").agg(M.runs_off_bat().alias("runs"), M.balls().alias("balls"))
    return (
        with_season(per_match, matches)
        .where(F.col("season").isNotNull())
        .groupBy("season", "batsman")
        .agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
    )


def season_rank_batsmen(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Dense rank of batsmen by runs within each season.

    A dense rank is the position of the runs value among the season's
    distinct runs values. Those values are few (bounded by the highest
    season total), so they are ranked in a small window and joined back;
    no task ever holds all the batsmen of a season.
    """
    per_batsman = _season_runs(balls, matches).where(F.col("batsman").isNotNull())
    values = per_batsman.select("season", "runs").distinct()
    per_season = Window.partitionBy("season").orderBy(F.col("runs").desc_nulls_last())
    ranks = values.select(
        F.col("season").alias("ranked_season"),
        F.col("runs").alias("ranked_runs"),
        F.dense_rank().over(per_season).cast("int").alias("rank"),
    )
    matched = (F.col("season") == F.col("ranked_season")) & F.col("runs").eqNullSafe(F.col("ranked_runs"))
    return per_batsman.join(ranks, matched).select("season", "batsman", "runs", "balls", "rank")


def cumulative_career_runs(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs per (batsman, season) and the running career total."""
    career = Window.partitionBy("batsman").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    return _season_runs(balls, matches).where(F.col("batsman").isNotNull()).select(
        "batsman",
        "season",
        F.col("runs").alias("season_runs"),
        F.sum("runs").over(career).alias("career_runs"),
    )


def dismissal_mix_by_bowler(balls: DataFrame) -> DataFrame:
    """Each bowler's dismissals by kind and the share of each kind."""
    per_kind = (
        balls.where(F.col("bowler").isNotNull() & M.is_real_dismissal())
        .groupBy("bowler", "dismissal_kind")
        .agg(M.balls().alias("dismissals"))
    )
    bowler_total = F.sum("dismissals").over(Window.partitionBy("bowler"))
    return per_kind.withColumn("share", M.ratio(F.col("dismissals"), bowler_total))


def recent_form(balls: DataFrame, matches: DataFrame, recent_seasons: int = 3) -> DataFrame:
    """Strike rate over the latest seasons against the career figure.

    Runs per season and batsman are checkpointed to the shared checkpoint
    folder, so that finding the latest season costs no second pass over
    the balls.
    """
    per_season = _season_runs(balls, matches).checkpoint()
    latest = per_season.agg(F.max("season")).first()[0]
    if latest is None:
        latest = 0
    recent = F.col("season") >= F.lit(int(latest) - (recent_seasons - 1))
    stats = (
        per_season.where(F.col("batsman").isNotNull())
        .groupBy("batsman")
        .agg(
            F.sum("balls").alias("career_balls"),
            F.sum("runs").alias("career_runs"),
            F.sum(F.when(recent, F.col("balls")).otherwise(0)).alias("recent_balls"),
            F.sum(F.when(recent, F.col("runs"))).alias("recent_runs"),
        )
    )
    return stats.select(
        "batsman",
        "career_balls",
        M.strike_rate("career_runs", "career_balls").alias("career_strike_rate"),
        "recent_balls",
        M.strike_rate("recent_runs", "recent_balls").alias("recent_strike_rate"),
    ).withColumn("form_delta", F.col("recent_strike_rate") - F.col("career_strike_rate"))


def batsman_vs_bowler(balls: DataFrame) -> DataFrame:
    """Head-to-head record of each batsman against each bowler faced."""
    return (
        balls.where(F.col("batsman").isNotNull() & F.col("bowler").isNotNull())
        .groupBy("batsman", "bowler")
        .agg(M.balls().alias("balls"), M.runs_off_bat().alias("runs"), M.dismissals().alias("dismissals"))
        .withColumn("strike_rate", M.strike_rate("runs", "balls"))
    )


def innings_phase() -> F.Column:
    over = F.col("over")
    return (
        F.when(over.between(*POWERPLAY_OVERS), "powerplay")
        .when(over.between(*MIDDLE_OVERS), "middle")
        .when(over.between(*DEATH_OVERS), "death")
    )


def phase_scoring(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs, wickets and run rate per (batting team, season, phase)."""
    per_match = (
        balls.where(F.col("inning").isin(1, 2) & F.col("over").between(0, 19))
        .groupBy("match_id", "batting_team", innings_phase().alias("phase"))
        .agg(
            M.balls().alias("balls"),
            M.runs_total().alias("runs"),
            F.count_if(F.col("is_wicket") == 1).alias("wickets"),
        )
    )
    return (
        with_season(per_match, matches)
        .where(F.col("season").isNotNull())
        .groupBy("batting_team", "season", "phase")
        .agg(*[F.sum(c).alias(c) for c in ("balls", "runs", "wickets")])
        .withColumn("run_rate", M.ratio("runs", "balls", 6.0))
    )


def franchise_name_history(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """First and last season and matches of every team name seen batting."""
    appearances = balls.where(F.col("batting_team").isNotNull()).select("match_id", "batting_team").distinct()
    return (
        with_season(appearances, matches)
        .where(F.col("season").isNotNull())
        .groupBy(F.col("batting_team").alias("team"))
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.count(F.lit(1)).alias("matches"),
        )
    )


def best_value_picks(balls: DataFrame, prices: DataFrame, min_balls: int = 500, k: int = 10) -> DataFrame:
    """Priced batsmen ranked by runs bought per lakh of auction value."""
    batting = (
        balls.where(F.col("batsman").isNotNull())
        .groupBy(F.col("batsman").alias("player"))
        .agg(M.runs_off_bat().alias("total_runs"), M.balls().alias("total_balls"))
        .where(F.col("total_balls") >= min_balls)
    )
    sold = prices.where(F.col("auction_value") > 0).select("player", "auction_value")
    picks = (
        batting.join(sold, "player", "inner")
        .withColumn("strike_rate", M.strike_rate("total_runs", "total_balls"))
        .withColumn("runs_per_lakh", M.ratio("total_runs", "auction_value"))
    )
    return top_k(picks, [desc_first("runs_per_lakh"), asc_last("player")], k).select(
        "player", "total_runs", "total_balls", "strike_rate", "auction_value", "runs_per_lakh"
    )


def bowler_phase_economy(balls: DataFrame) -> DataFrame:
    """Balls, runs, bowler wickets and economy per (bowler, innings phase).

    Innings 1 and 2 and overs 0-19 only; picks out powerplay and death
    specialists for the auction.
    """
    return (
        balls.where(F.col("bowler").isNotNull() & F.col("inning").isin(1, 2) & F.col("over").between(0, 19))
        .groupBy("bowler", innings_phase().alias("phase"))
        .agg(
            M.balls().alias("balls"),
            M.runs_total().alias("runs_conceded"),
            F.count_if(M.is_bowler_wicket()).alias("wickets"),
        )
        .withColumn("economy_rate", M.economy_rate("runs_conceded", "balls"))
    )


def venue_par_scores(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """First-innings totals per (venue, season): matches, average, lowest and highest.

    A match counts once per distinct venue spelling among its rows; its
    season is the year of its earliest date.
    """
    first_innings = (
        balls.where(F.col("match_id").isNotNull() & (F.col("inning") == 1))
        .groupBy("match_id")
        .agg(M.runs_total().alias("total"))
    )
    venues = (
        matches.where(F.col("match_id").isNotNull())
        .select("match_id", "match_venue")
        .distinct()
        .join(match_lookup(matches).select("match_id", "season"), "match_id")
    )
    return (
        venues.join(first_innings, "match_id")
        .groupBy("match_venue", "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg("total").alias("avg_first_innings"),
            F.min("total").alias("lowest"),
            F.max("total").alias("highest"),
        )
    )


# Reference SQL (DuckDB) stating what each player report returns.

SEASONED_BALLS_SQL = """
seasoned AS (
    SELECT b.*, s.season FROM ball_records b
    LEFT JOIN (SELECT match_id, CAST(year(min(match_date)) AS INTEGER) AS season
               FROM match_records WHERE match_id IS NOT NULL GROUP BY match_id) s
      ON b.match_id = s.match_id
)"""

FIELDER_DISMISSALS_SQL = """
SELECT fielder, count(*) FILTER (WHERE dismissal_kind = 'caught') AS catches,
       count(*) FILTER (WHERE dismissal_kind = 'run out') AS run_outs,
       count(*) FILTER (WHERE dismissal_kind = 'stumped') AS stumpings
FROM ball_records WHERE fielder IS NOT NULL AND fielder <> 'NA' GROUP BY fielder
"""

DEATH_OVER_SPECIALISTS_SQL = """
SELECT bowler, balls, runs_conceded,
       CAST(runs_conceded AS DOUBLE) * 6.0 / CAST(balls AS DOUBLE) AS economy_rate
FROM (SELECT bowler, count(*) AS balls, CAST(sum(total_runs) AS BIGINT) AS runs_conceded
      FROM ball_records WHERE over BETWEEN 15 AND 19 AND bowler IS NOT NULL
      GROUP BY bowler HAVING count(*) >= 120)
ORDER BY economy_rate ASC NULLS LAST, bowler ASC
LIMIT 10
"""

POWERPLAY_STRIKE_RATE_SQL = """
SELECT batsman, balls, runs, CAST(runs AS DOUBLE) * 100.0 / CAST(balls AS DOUBLE) AS strike_rate
FROM (SELECT batsman, count(*) AS balls, CAST(sum(batsman_runs) AS BIGINT) AS runs
      FROM ball_records WHERE over BETWEEN 0 AND 5 AND batsman IS NOT NULL
      GROUP BY batsman HAVING count(*) >= 120)
ORDER BY strike_rate DESC NULLS FIRST, batsman ASC
LIMIT 10
"""

DOT_BALL_PRESSURE_SQL = """
SELECT bowler, balls, dots, CAST(dots AS DOUBLE) * 100.0 / CAST(balls AS DOUBLE) AS dot_pct
FROM (SELECT bowler, count(*) AS balls, count(*) FILTER (WHERE total_runs = 0) AS dots
      FROM ball_records WHERE bowler IS NOT NULL GROUP BY bowler HAVING count(*) >= 500)
ORDER BY dot_pct DESC NULLS FIRST, bowler ASC
LIMIT 10
"""

EXTRAS_BY_TYPE_SQL = """
SELECT bowling_team, extras, count(*) AS balls, CAST(sum(extra_runs) AS BIGINT) AS runs
FROM ball_records WHERE extras IS NOT NULL AND extras <> 'NA' GROUP BY bowling_team, extras
"""

SEASON_RANK_BATSMEN_SQL = f"""
WITH {SEASONED_BALLS_SQL},
per AS (SELECT season, batsman, CAST(sum(batsman_runs) AS BIGINT) AS runs, count(*) AS balls
        FROM seasoned WHERE season IS NOT NULL AND batsman IS NOT NULL GROUP BY season, batsman)
SELECT season, batsman, runs, balls,
       CAST(dense_rank() OVER (PARTITION BY season ORDER BY runs DESC NULLS LAST) AS INTEGER) AS rank
FROM per
"""

CUMULATIVE_CAREER_RUNS_SQL = f"""
WITH {SEASONED_BALLS_SQL},
per AS (SELECT season, batsman, CAST(sum(batsman_runs) AS BIGINT) AS runs
        FROM seasoned WHERE season IS NOT NULL AND batsman IS NOT NULL GROUP BY season, batsman)
SELECT batsman, season, runs AS season_runs,
       CAST(sum(runs) OVER (PARTITION BY batsman ORDER BY season
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS career_runs
FROM per
"""

DISMISSAL_MIX_BY_BOWLER_SQL = """
WITH per AS (
    SELECT bowler, dismissal_kind, count(*) AS dismissals FROM ball_records
    WHERE bowler IS NOT NULL AND dismissal_kind IS NOT NULL AND dismissal_kind <> 'NA'
    GROUP BY bowler, dismissal_kind
)
SELECT bowler, dismissal_kind, dismissals,
       CAST(dismissals AS DOUBLE) / CAST(sum(dismissals) OVER (PARTITION BY bowler) AS DOUBLE) AS share
FROM per
"""

RECENT_FORM_SQL = f"""
WITH {SEASONED_BALLS_SQL},
dated AS (SELECT * FROM seasoned WHERE season IS NOT NULL),
latest AS (SELECT max(season) AS latest FROM dated),
stats AS (
    SELECT batsman, count(*) AS career_balls, CAST(sum(batsman_runs) AS BIGINT) AS career_runs,
           count(*) FILTER (WHERE season >= latest - 2) AS recent_balls,
           CAST(sum(batsman_runs) FILTER (WHERE season >= latest - 2) AS BIGINT) AS recent_runs
    FROM dated, latest WHERE batsman IS NOT NULL GROUP BY batsman
)
SELECT batsman, career_balls,
       CAST(career_runs AS DOUBLE) * 100.0 / CAST(career_balls AS DOUBLE) AS career_strike_rate,
       recent_balls,
       CAST(recent_runs AS DOUBLE) * 100.0 / CAST(NULLIF(recent_balls, 0) AS DOUBLE) AS recent_strike_rate,
       CAST(recent_runs AS DOUBLE) * 100.0 / CAST(NULLIF(recent_balls, 0) AS DOUBLE)
           - CAST(career_runs AS DOUBLE) * 100.0 / CAST(career_balls AS DOUBLE) AS form_delta
FROM stats
"""

BATSMAN_VS_BOWLER_SQL = """
SELECT batsman, bowler, count(*) AS balls, CAST(sum(batsman_runs) AS BIGINT) AS runs,
       count(*) FILTER (WHERE dismissal_kind IS NOT NULL) AS dismissals,
       CAST(sum(batsman_runs) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS strike_rate
FROM ball_records WHERE batsman IS NOT NULL AND bowler IS NOT NULL GROUP BY batsman, bowler
"""

PHASE_SCORING_SQL = f"""
WITH {SEASONED_BALLS_SQL}
SELECT batting_team, season,
       CASE WHEN over BETWEEN 0 AND 5 THEN 'powerplay' WHEN over BETWEEN 6 AND 14 THEN 'middle'
            ELSE 'death' END AS phase,
       count(*) AS balls, CAST(sum(total_runs) AS BIGINT) AS runs,
       count(*) FILTER (WHERE is_wicket = 1) AS wickets,
       CAST(sum(total_runs) AS DOUBLE) * 6.0 / CAST(count(*) AS DOUBLE) AS run_rate
FROM seasoned WHERE inning IN (1, 2) AND season IS NOT NULL AND over BETWEEN 0 AND 19
GROUP BY 1, 2, 3
"""

FRANCHISE_NAME_HISTORY_SQL = f"""
WITH {SEASONED_BALLS_SQL}
SELECT batting_team AS team, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT match_id) AS matches
FROM seasoned WHERE season IS NOT NULL AND batting_team IS NOT NULL GROUP BY batting_team
"""

BEST_VALUE_PICKS_SQL = """
WITH bat AS (
    SELECT batsman AS player, CAST(sum(batsman_runs) AS BIGINT) AS total_runs, count(*) AS total_balls
    FROM ball_records WHERE batsman IS NOT NULL GROUP BY batsman HAVING count(*) >= 500
)
SELECT b.player, total_runs, total_balls,
       CAST(total_runs AS DOUBLE) * 100.0 / CAST(total_balls AS DOUBLE) AS strike_rate,
       p.auction_value, CAST(total_runs AS DOUBLE) / p.auction_value AS runs_per_lakh
FROM bat b JOIN player_prices p ON b.player = p.player
WHERE p.auction_value > 0
ORDER BY runs_per_lakh DESC NULLS FIRST, b.player ASC
LIMIT 10
"""

BOWLER_PHASE_ECONOMY_SQL = """
SELECT bowler,
       CASE WHEN over BETWEEN 0 AND 5 THEN 'powerplay' WHEN over BETWEEN 6 AND 14 THEN 'middle'
            ELSE 'death' END AS phase,
       count(*) AS balls, CAST(sum(total_runs) AS BIGINT) AS runs_conceded,
       count(*) FILTER (WHERE is_wicket = 1 AND dismissal_kind IS NOT NULL
                        AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')) AS wickets,
       CAST(sum(total_runs) AS DOUBLE) * 6.0 / CAST(count(*) AS DOUBLE) AS economy_rate
FROM ball_records WHERE bowler IS NOT NULL AND inning IN (1, 2) AND over BETWEEN 0 AND 19
GROUP BY 1, 2
"""

VENUE_PAR_SCORES_SQL = """
WITH first_innings AS (
    SELECT match_id, CAST(sum(total_runs) AS BIGINT) AS total FROM ball_records
    WHERE match_id IS NOT NULL AND inning = 1 GROUP BY match_id
),
seasons AS (
    SELECT match_id, CAST(year(min(match_date)) AS INTEGER) AS season FROM match_records
    WHERE match_id IS NOT NULL GROUP BY match_id
),
venues AS (SELECT DISTINCT match_id, match_venue FROM match_records WHERE match_id IS NOT NULL)
SELECT v.match_venue, s.season, count(*) AS matches, avg(f.total) AS avg_first_innings,
       min(f.total) AS lowest, max(f.total) AS highest
FROM venues v JOIN seasons s ON v.match_id = s.match_id JOIN first_innings f ON v.match_id = f.match_id
GROUP BY v.match_venue, s.season
"""
