"""Players over the seasons: their spells with teams, and what the next season may bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.operators.enrich import match_lookup

#: Weight of a season in a forecast, against the one after it.
FADE = 0.5


def _seasons(matches: DataFrame) -> DataFrame:
    return match_lookup(matches).where("season is not null").select("match_id", "season")


def player_team_spells(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Each player's unbroken runs of league seasons with a team, and whether the team still has them.

    A player appears for the batting team at either end and for the bowling team as bowler. Seasons in which the
    league had no balls don't break a spell. The balls are reduced to one row per match, player and
    team before anything is looked up.
    """
    seasons = _seasons(matches)
    # One value per year of play.
    league = sorted(r.season for r in balls.select("match_id").distinct().join(seasons, "match_id").select("season").distinct().collect())
    roles = (("batsman", "batting_team"), ("non_striker", "batting_team"), ("bowler", "bowling_team"))
    sides = F.array(*[F.struct(F.col(name).alias("player"), F.col(team).alias("team")) for name, team in roles])
    seen = balls.select("match_id", F.explode(sides).alias("side")).select("match_id", "side.*").where("player is not null and team is not null").distinct()
    by_season = seen.join(seasons, "match_id").groupBy("player", "team", "season").agg(F.count("*").alias("matches"))
    number = F.array_position(F.array(*map(F.lit, league)).cast("array<int>"), F.col("season"))
    by_season = by_season.withColumn("spell", number - F.row_number().over(Window.partitionBy("player", "team").orderBy("season")))
    spells = by_season.groupBy("player", "team", "spell").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"), F.count("*").alias("seasons"), F.sum("matches").alias("matches")
    )
    is_current = F.col("last_season") == F.lit(league[-1] if league else None).cast("int")
    return spells.select("player", "team", "first_season", "last_season", "seasons", "matches", is_current.alias("is_current"))


PLAYER_TEAM_SPELLS_SQL = """
WITH m AS (SELECT match_id, CAST(year(min(match_date)) AS INTEGER) AS season FROM match_records GROUP BY match_id),
b AS (SELECT * FROM ball_records JOIN m USING (match_id) WHERE season IS NOT NULL),
league AS (SELECT season, row_number() OVER (ORDER BY season) AS number FROM (SELECT DISTINCT season FROM b)),
a AS (SELECT match_id, season, batsman AS player, batting_team AS team FROM b
      UNION SELECT match_id, season, non_striker, batting_team FROM b
      UNION SELECT match_id, season, bowler, bowling_team FROM b),
s AS (SELECT player, team, season, number, count(*) AS matches FROM a JOIN league USING (season)
      WHERE player IS NOT NULL AND team IS NOT NULL GROUP BY ALL),
g AS (SELECT *, number - row_number() OVER (PARTITION BY player, team ORDER BY season) AS spell FROM s)
SELECT player, team, min(season) AS first_season, max(season) AS last_season, count(*) AS seasons,
       CAST(sum(matches) AS BIGINT) AS matches, max(season) = (SELECT max(season) FROM league) AS is_current
FROM g GROUP BY player, team, spell
"""


def next_season_forecast(balls: DataFrame, matches: DataFrame, fade: float = FADE) -> DataFrame:
    """season, player, predicted_runs and predicted_wickets, for every season but the first and the one to come.

    A player's earlier seasons are added up, each counting ``fade`` times as much as the one after it. How
    much of such a sum players really reach is learned from all forecasts of earlier seasons, so no forecast
    looks at its own season or a later one. Everyone seen before a season has a forecast for it.
    """
    measures = {"runs": F.sum(F.coalesce("batsman_runs", F.lit(0))), "wickets": F.count_if(M.is_real_dismissal())}
    nothing = F.lit(0).cast("long")
    batting = balls.where("batsman is not null").groupBy("match_id", F.col("batsman").alias("player")).agg(measures["runs"].alias("runs"), nothing.alias("wickets"))
    bowling = balls.where("bowler is not null").groupBy("match_id", F.col("bowler").alias("player")).agg(nothing.alias("runs"), measures["wickets"].alias("wickets"))
    known = _seasons(matches)
    by_season = batting.unionByName(bowling).join(known, "match_id").groupBy("player", "season").agg(*[F.sum(m).cast("double").alias(m) for m in measures])
    # One value per year of play; balls without a player still make a season.
    league = sorted(r.season for r in balls.select("match_id").distinct().join(known, "match_id").select("season").distinct().collect())
    ahead = F.array(*map(F.lit, [*league[1:], *[year + 1 for year in league[-1:]]])).cast("array<int>")

    later = by_season.withColumn("target", F.explode(F.filter(ahead, lambda s: s > F.col("season"))))
    weight = F.pow(F.lit(float(fade)), F.col("target") - F.col("season"))
    sums = later.groupBy("player", F.col("target").alias("season")).agg(*[F.greatest(F.sum(F.col(m) * weight), F.lit(0.0)).alias(f"past_{m}") for m in measures])

    # Per season how actual figures went with the sums, then for each season what all earlier ones show.
    actual = sums.join(by_season, ["player", "season"], "left")
    fits = actual.groupBy("season").agg(
        *[F.sum(F.coalesce(m, F.lit(0.0)) * F.col(f"past_{m}")).alias(f"with_{m}") for m in measures],
        *[F.sum(F.col(f"past_{m}") * F.col(f"past_{m}")).alias(f"square_{m}") for m in measures],
    )
    learned = fits.withColumn("target", F.explode(F.filter(ahead, lambda s: s > F.col("season")))).groupBy(F.col("target").alias("season"))
    learned = learned.agg(*[F.greatest(F.try_divide(F.sum(f"with_{m}"), F.sum(f"square_{m}")), F.lit(0.01)).alias(f"reach_{m}") for m in measures])
    return sums.join(learned, "season", "left").select(
        "season", "player", *[(F.col(f"past_{m}") * F.coalesce(f"reach_{m}", F.lit(1.0))).alias(f"predicted_{m}") for m in measures]
    )
