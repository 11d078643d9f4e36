"""Auction shortlists of batsmen, bowlers and all-rounders.

Each shortlist ranks players from one per-player summary: batting
summaries are grouped by ``batsman``, bowling summaries by ``bowler``.
Partial aggregation runs before the shuffle, so a name that holds a large
share of all balls costs one row per task, not one hot task. The bid list
computes both summaries once and derives all six lists from them.

Names compare exactly and a NULL name is its own group. Every ranking ends
with the name ascending, NULL last, to break ties at the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.functions.ranking import asc_last, desc_first, top_k
from crease.operators.enrich import with_match_weight


def batting_summary(balls: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Per batsman: runs, balls, outs and boundary counts over all rows.

    With ``matches``, also ``seasons`` and the ``matched_*`` totals, which
    count each ball once per match row of its match_id (orphan balls 0).
    Those are looked up for the sums of each match, not for every ball.
    """
    aggs = {
        "total_runs": M.runs_off_bat(),
        "total_balls": M.balls(),
        "outs": M.dismissals(),
        "fours": M.count_runs_of(4),
        "sixes": M.count_runs_of(6),
    }
    totals = [total.alias(name) for name, total in aggs.items()]
    if matches is None:
        return balls.groupBy("batsman").agg(*totals)
    per_match = with_match_weight(balls.groupBy("match_id", "batsman").agg(*totals), matches)
    weight = F.col("match_rows")
    return per_match.groupBy("batsman").agg(
        *[F.sum(name).alias(name) for name in aggs],
        M.seasons_played().alias("seasons"),
        F.sum(F.col("total_balls") * weight).alias("matched_balls"),
        F.sum(F.col("total_runs") * weight).alias("matched_runs"),
        F.sum(F.col("outs") * weight).alias("matched_outs"),
    )


def bowling_summary(balls: DataFrame) -> DataFrame:
    """Per bowler: balls, runs conceded (all extras count), wickets, extras."""
    return balls.groupBy("bowler").agg(
        M.balls().alias("total_balls"),
        M.runs_total().alias("total_runs_conceded"),
        M.dismissals().alias("total_wickets"),
        F.sum("extra_runs").alias("total_extra_runs"),
    )


# Rankings over summaries.


def rank_aggressive(batting: DataFrame, min_balls: int = 500, k: int = 10) -> DataFrame:
    ranked = batting.where(F.col("total_balls") >= min_balls).withColumn("strike_rate", M.strike_rate())
    return top_k(ranked, [desc_first("strike_rate"), asc_last("batsman")], k).select(
        "batsman", "total_runs", "total_balls", "strike_rate"
    )


def rank_anchor(
    batting: DataFrame, min_seasons: int = 3, min_balls: int = 500, min_strike_rate: float = 130.0, k: int = 10
) -> DataFrame:
    ranked = (
        batting.where(F.col("matched_balls") > 0)
        .select(
            "batsman",
            "seasons",
            F.col("matched_runs").alias("total_runs"),
            F.col("matched_balls").alias("total_balls"),
            F.col("matched_outs").alias("outs"),
        )
        .withColumn("strike_rate", M.strike_rate())
        .withColumn("average", M.batting_average())
        .where(
            (F.col("seasons") >= min_seasons)
            & (F.col("total_balls") >= min_balls)
            & (F.col("strike_rate") >= float(min_strike_rate))
        )
    )
    return top_k(ranked, [desc_first("average"), asc_last("batsman")], k).select(
        "batsman", "total_runs", "total_balls", "outs", "strike_rate", "average"
    )


def rank_hard_hitters(batting: DataFrame, min_seasons: int = 3, k: int = 10) -> DataFrame:
    ranked = (
        batting.where(F.col("seasons") >= min_seasons)
        .withColumn("runs_from_fours", F.col("fours") * 4)
        .withColumn("runs_from_sixes", F.col("sixes") * 6)
        .withColumn("total_boundary_runs", F.col("runs_from_fours") + F.col("runs_from_sixes"))
    )
    return top_k(ranked, [desc_first("total_boundary_runs"), asc_last("batsman")], k).select(
        "batsman", "runs_from_fours", "runs_from_sixes", "total_boundary_runs"
    )


def rank_economical(bowling: DataFrame, min_balls: int = 500, k: int = 10) -> DataFrame:
    ranked = bowling.where(F.col("total_balls") >= min_balls).withColumn(
        "economy_rate", M.economy_rate("total_runs_conceded", "total_balls")
    )
    return top_k(ranked, [asc_last("economy_rate"), asc_last("bowler")], k).select(
        "bowler", "total_balls", "total_runs_conceded", "economy_rate"
    )


def rank_wicket_takers(bowling: DataFrame, min_balls: int = 500, k: int = 10) -> DataFrame:
    ranked = bowling.where(F.col("total_balls") >= min_balls).withColumn(
        "strike_rate", M.bowling_strike_rate("total_balls", "total_wickets")
    )
    return top_k(ranked, [asc_last("strike_rate"), asc_last("bowler")], k).select(
        "bowler", "total_balls", "total_wickets", "strike_rate"
    )


def rank_all_rounders(
    batting: DataFrame, bowling: DataFrame, min_faced: int = 500, min_bowled: int = 300, k: int = 10
) -> DataFrame:
    bat = batting.where(F.col("batsman").isNotNull() & (F.col("total_balls") >= min_faced)).select(
        F.col("batsman").alias("player"),
        "total_runs",
        F.col("total_balls").alias("total_balls_faced"),
    )
    bowl = bowling.where(F.col("bowler").isNotNull() & (F.col("total_balls") >= min_bowled)).select(
        F.col("bowler").alias("player"),
        F.col("total_balls").alias("total_balls_bowled"),
        "total_wickets",
    )
    joined = (
        bat.join(bowl, "player", "inner")
        .withColumn("batting_strike_rate", M.strike_rate("total_runs", "total_balls_faced"))
        .withColumn("bowling_strike_rate", M.bowling_strike_rate("total_balls_bowled", "total_wickets"))
    )
    order = [desc_first("batting_strike_rate"), asc_last("bowling_strike_rate"), asc_last("player")]
    return top_k(joined, order, k).select(
        "player",
        "total_runs",
        "total_balls_faced",
        "batting_strike_rate",
        "total_balls_bowled",
        "total_wickets",
        "bowling_strike_rate",
    )


# Public shortlists over ball rows.


def aggressive_batsmen(balls: DataFrame, min_balls: int = 500, k: int = 10) -> DataFrame:
    """Highest strike rate among batsmen who faced at least ``min_balls``."""
    return rank_aggressive(batting_summary(balls), min_balls, k)


def anchor_batsmen(
    balls: DataFrame,
    matches: DataFrame,
    min_seasons: int = 3,
    min_balls: int = 500,
    min_strike_rate: float = 130.0,
    k: int = 10,
) -> DataFrame:
    """Best average on matched balls, for batsmen with enough seasons, balls and pace.

    Never-dismissed batsmen have a NULL average and rank first.
    """
    return rank_anchor(batting_summary(balls, matches), min_seasons, min_balls, min_strike_rate, k)


def hard_hitters(balls: DataFrame, matches: DataFrame, min_seasons: int = 3, k: int = 10) -> DataFrame:
    """Most runs from fours and sixes among batsmen with enough seasons; orphan balls count."""
    return rank_hard_hitters(batting_summary(balls, matches), min_seasons, k)


def economical_bowlers(balls: DataFrame, min_balls: int = 500, k: int = 10) -> DataFrame:
    """Lowest runs per six balls among bowlers with at least ``min_balls``."""
    return rank_economical(bowling_summary(balls), min_balls, k)


def wicket_taking_bowlers(balls: DataFrame, min_balls: int = 500, k: int = 10) -> DataFrame:
    """Fewest balls per wicket; wicketless bowlers rank last."""
    return rank_wicket_takers(bowling_summary(balls), min_balls, k)


def all_rounders(balls: DataFrame, min_faced: int = 500, min_bowled: int = 300, k: int = 10) -> DataFrame:
    """Players in both summaries, by batting strike rate, ties by bowling strike rate."""
    return rank_all_rounders(batting_summary(balls), bowling_summary(balls), min_faced, min_bowled, k)


def _ranked_entries(shortlist: DataFrame, category: str, player: str, value: str, order) -> DataFrame:
    """Number a k-row shortlist 1..k in its own order; the window sees only k rows."""
    return shortlist.select(
        F.lit(category).alias("category"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(player).alias("player"),
        F.col(value).cast("double").alias("value"),
    )


def bid_list(balls: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    """All six shortlists at default thresholds as one ranked list.

    ``value`` is each list's first sort key.
    """
    return bid_list_from_summaries(batting_summary(balls, matches), bowling_summary(balls), k)


def bid_list_from_summaries(batting: DataFrame, bowling: DataFrame, k: int = 10) -> DataFrame:
    """The bid list from stored batting and bowling summaries.

    The summaries hold one row per player; storing them first lets the six
    lists read them instead of scanning the ball table six times.
    """
    parts = [
        _ranked_entries(
            rank_aggressive(batting, k=k), "aggressive_batsmen", "batsman", "strike_rate",
            [desc_first("strike_rate"), asc_last("batsman")],
        ),
        _ranked_entries(
            rank_anchor(batting, k=k), "anchor_batsmen", "batsman", "average",
            [desc_first("average"), asc_last("batsman")],
        ),
        _ranked_entries(
            rank_hard_hitters(batting, k=k), "hard_hitters", "batsman", "total_boundary_runs",
            [desc_first("total_boundary_runs"), asc_last("batsman")],
        ),
        _ranked_entries(
            rank_economical(bowling, k=k), "economical_bowlers", "bowler", "economy_rate",
            [asc_last("economy_rate"), asc_last("bowler")],
        ),
        _ranked_entries(
            rank_wicket_takers(bowling, k=k), "wicket_taking_bowlers", "bowler", "strike_rate",
            [asc_last("strike_rate"), asc_last("bowler")],
        ),
        _ranked_entries(
            rank_all_rounders(batting, bowling, k=k), "all_rounders", "player", "batting_strike_rate",
            [desc_first("batting_strike_rate"), asc_last("bowling_strike_rate"), asc_last("player")],
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) stating what each shortlist returns.

SEASON_LOOKUP_SQL = """
season_lookup AS (
    SELECT match_id, CAST(year(min(match_date)) AS INTEGER) AS season
    FROM match_records WHERE match_id IS NOT NULL GROUP BY match_id
)"""

AGGRESSIVE_BATSMEN_SQL = """
SELECT batsman, total_runs, total_balls,
       CAST(total_runs AS DOUBLE) * 100.0 / CAST(total_balls AS DOUBLE) AS strike_rate
FROM (SELECT batsman, CAST(sum(batsman_runs) AS BIGINT) AS total_runs, count(*) AS total_balls
      FROM ball_records GROUP BY batsman HAVING count(*) >= 500)
ORDER BY strike_rate DESC NULLS FIRST, batsman ASC NULLS LAST
LIMIT 10
"""

ANCHOR_BATSMEN_SQL = f"""
WITH {SEASON_LOOKUP_SQL},
pairs AS (
    SELECT b.batsman, b.batsman_runs, b.dismissal_kind, s.season
    FROM ball_records b
    JOIN match_records m ON b.match_id = m.match_id
    LEFT JOIN season_lookup s ON b.match_id = s.match_id
),
stats AS (
    SELECT batsman, count(DISTINCT season) AS seasons,
           CAST(sum(batsman_runs) AS BIGINT) AS total_runs, count(*) AS total_balls,
           count(*) FILTER (WHERE dismissal_kind IS NOT NULL) AS outs
    FROM pairs GROUP BY batsman
)
SELECT batsman, total_runs, total_balls, outs,
       CAST(total_runs AS DOUBLE) * 100.0 / CAST(total_balls AS DOUBLE) AS strike_rate,
       CAST(total_runs AS DOUBLE) / CAST(NULLIF(outs, 0) AS DOUBLE) AS average
FROM stats
WHERE seasons >= 3 AND total_balls >= 500
  AND CAST(total_runs AS DOUBLE) * 100.0 / CAST(total_balls AS DOUBLE) >= 130
ORDER BY average DESC NULLS FIRST, batsman ASC NULLS LAST
LIMIT 10
"""

HARD_HITTERS_SQL = f"""
WITH {SEASON_LOOKUP_SQL},
stats AS (
    SELECT b.batsman, count(DISTINCT s.season) AS seasons,
           4 * count(*) FILTER (WHERE b.batsman_runs = 4) AS runs_from_fours,
           6 * count(*) FILTER (WHERE b.batsman_runs = 6) AS runs_from_sixes
    FROM ball_records b LEFT JOIN season_lookup s ON b.match_id = s.match_id
    GROUP BY b.batsman
)
SELECT batsman, runs_from_fours, runs_from_sixes, runs_from_fours + runs_from_sixes AS total_boundary_runs
FROM stats WHERE seasons >= 3
ORDER BY total_boundary_runs DESC NULLS FIRST, batsman ASC NULLS LAST
LIMIT 10
"""

ECONOMICAL_BOWLERS_SQL = """
SELECT bowler, total_balls, total_runs_conceded,
       CAST(total_runs_conceded AS DOUBLE) * 6.0 / CAST(total_balls AS DOUBLE) AS economy_rate
FROM (SELECT bowler, count(*) AS total_balls, CAST(sum(total_runs) AS BIGINT) AS total_runs_conceded
      FROM ball_records GROUP BY bowler HAVING count(*) >= 500)
ORDER BY economy_rate ASC NULLS LAST, bowler ASC NULLS LAST
LIMIT 10
"""

WICKET_TAKING_BOWLERS_SQL = """
SELECT bowler, total_balls, total_wickets,
       CAST(total_balls AS DOUBLE) / CAST(NULLIF(total_wickets, 0) AS DOUBLE) AS strike_rate
FROM (SELECT bowler, count(*) AS total_balls,
             count(*) FILTER (WHERE dismissal_kind IS NOT NULL) AS total_wickets
      FROM ball_records GROUP BY bowler HAVING count(*) >= 500)
ORDER BY strike_rate ASC NULLS LAST, bowler ASC NULLS LAST
LIMIT 10
"""

ALL_ROUNDERS_SQL = """
WITH bat AS (
    SELECT batsman AS player, CAST(sum(batsman_runs) AS BIGINT) AS total_runs, count(*) AS total_balls_faced
    FROM ball_records WHERE batsman IS NOT NULL GROUP BY batsman HAVING count(*) >= 500
),
bowl AS (
    SELECT bowler AS player, count(*) AS total_balls_bowled,
           count(*) FILTER (WHERE dismissal_kind IS NOT NULL) AS total_wickets
    FROM ball_records WHERE bowler IS NOT NULL GROUP BY bowler HAVING count(*) >= 300
)
SELECT bat.player, total_runs, total_balls_faced,
       CAST(total_runs AS DOUBLE) * 100.0 / CAST(total_balls_faced AS DOUBLE) AS batting_strike_rate,
       total_balls_bowled, total_wickets,
       CAST(total_balls_bowled AS DOUBLE) / CAST(NULLIF(total_wickets, 0) AS DOUBLE) AS bowling_strike_rate
FROM bat JOIN bowl ON bat.player = bowl.player
ORDER BY batting_strike_rate DESC NULLS FIRST, bowling_strike_rate ASC NULLS LAST, bat.player ASC NULLS LAST
LIMIT 10
"""

BID_LIST_SQL = f"""
WITH a AS ({AGGRESSIVE_BATSMEN_SQL}),
an AS ({ANCHOR_BATSMEN_SQL}),
h AS ({HARD_HITTERS_SQL}),
e AS ({ECONOMICAL_BOWLERS_SQL}),
w AS ({WICKET_TAKING_BOWLERS_SQL}),
r AS ({ALL_ROUNDERS_SQL})
SELECT 'aggressive_batsmen' AS category,
       CAST(row_number() OVER (ORDER BY strike_rate DESC NULLS FIRST, batsman ASC NULLS LAST) AS INTEGER) AS rank,
       batsman AS player, CAST(strike_rate AS DOUBLE) AS value FROM a
UNION ALL
SELECT 'anchor_batsmen',
       CAST(row_number() OVER (ORDER BY average DESC NULLS FIRST, batsman ASC NULLS LAST) AS INTEGER),
       batsman, CAST(average AS DOUBLE) FROM an
UNION ALL
SELECT 'hard_hitters',
       CAST(row_number() OVER (ORDER BY total_boundary_runs DESC NULLS FIRST, batsman ASC NULLS LAST) AS INTEGER),
       batsman, CAST(total_boundary_runs AS DOUBLE) FROM h
UNION ALL
SELECT 'economical_bowlers',
       CAST(row_number() OVER (ORDER BY economy_rate ASC NULLS LAST, bowler ASC NULLS LAST) AS INTEGER),
       bowler, CAST(economy_rate AS DOUBLE) FROM e
UNION ALL
SELECT 'wicket_taking_bowlers',
       CAST(row_number() OVER (ORDER BY strike_rate ASC NULLS LAST, bowler ASC NULLS LAST) AS INTEGER),
       bowler, CAST(strike_rate AS DOUBLE) FROM w
UNION ALL
SELECT 'all_rounders',
       CAST(row_number() OVER (ORDER BY batting_strike_rate DESC NULLS FIRST,
                                        bowling_strike_rate ASC NULLS LAST, player ASC NULLS LAST) AS INTEGER),
       player, CAST(batting_strike_rate AS DOUBLE) FROM r
"""
