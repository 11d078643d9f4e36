"""Player ratings that look past raw totals: strength of opposition taken out, and recent seasons counting more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.functions.ranking import desc_first, numbered
from crease.operators.enrich import match_lookup
from crease.session import keep_by

BATTING, BOWLING = "batting", "bowling"


def opposition_adjusted_rates(balls: DataFrame, penalty: float = 100.0, tolerance: float = 1e-10, max_rounds: int = 1000) -> DataFrame:
    """Runs per 100 balls of every batsman and bowler, raw and against an average opponent.

    Runs off a ball are taken as a common mean plus a number for the batsman and one for the bowler: those that
    minimise the squared errors plus ``penalty`` times all squared player numbers. Only sums per pair of players
    enter the solution. They are solved for by conjugate gradients: each round joins the pairs with one number
    per player, so the work follows the number of pairs, and no player's balls meet in one task. Pairs carry
    numbers for names and stay dealt out by player over all rounds.

    Columns: player, side (batting or bowling), balls, raw_rate and adjusted_rate.
    """
    known = balls.where("batsman is not null and bowler is not null and batsman_runs is not null")
    pairs = known.groupBy("batsman", "bowler").agg(F.count("*").cast("double").alias("n"), F.sum("batsman_runs").cast("double").alias("runs")).checkpoint()
    links = pairs.select(F.lit(BATTING).alias("side"), F.col("batsman").alias("player"), F.lit(BOWLING).alias("other_side"), F.col("bowler").alias("other"), "n", "runs")
    links = links.union(pairs.select(F.lit(BOWLING), "bowler", F.lit(BATTING), "batsman", "n", "runs"))
    players = links.groupBy("side", "player").agg(F.sum("n").alias("n"), F.sum("runs").alias("runs")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    totals = pairs.agg(F.sum("n"), F.sum("runs")).first()
    all_balls, mean_gap = totals[0] or 1.0, totals[1] or 0.0

    # Each player's number x, what is left of their equation (gap) and the direction of the next step; the mean has its own.
    scale = F.col("n") + penalty
    batsmen, bowlers = (players.where(F.col("side") == side).select(F.col("player").alias(name), F.col("id").alias(id)) for side, name, id in ((BATTING, "batsman", "id"), (BOWLING, "bowler", "other")))
    numbered_pairs = pairs.join(batsmen, "batsman").join(bowlers, "bowler").select("id", "other", "n").checkpoint()
    links = keep_by(numbered_pairs.union(numbered_pairs.select("other", "id", "n")), "other")
    state = players.select("id", "n", F.lit(0.0).alias("x"), F.col("runs").alias("gap"), (F.col("runs") / scale).alias("step"))
    mean, mean_step, first = 0.0, mean_gap / all_balls, None
    for _ in range(max_rounds):
        steps = state.select(F.col("id").alias("other"), "step")
        met = links.join(steps, "other").groupBy("id").agg(F.sum(F.col("n") * F.col("step")).alias("met"))
        effect = scale * F.col("step") + F.col("n") * mean_step + F.coalesce("met", F.lit(0.0))
        state = state.join(met, "id", "left").withColumn("effect", effect).drop("met").checkpoint()
        sums = state.agg(
            F.sum(F.col("gap") ** 2 / scale).alias("left"), F.sum(F.col("step") * F.col("effect")).alias("along"), F.sum(F.col("n") * F.col("step")).alias("mean"),
            F.sum(F.col("gap") * F.col("effect") / scale).alias("across"), F.sum(F.col("effect") ** 2 / scale).alias("size"),
        ).first()
        if sums["left"] is None:
            break
        mean_effect = all_balls * mean_step + sums["mean"]
        left = sums["left"] + mean_gap**2 / all_balls
        first = first or left
        if left <= tolerance**2 * first:
            break
        length = left / (sums["along"] + mean_step * mean_effect)
        after = left - 2 * length * (sums["across"] + mean_gap * mean_effect / all_balls) + length**2 * (sums["size"] + mean_effect**2 / all_balls)
        turn = max(after, 0.0) / left
        mean, mean_gap = mean + length * mean_step, mean_gap - length * mean_effect
        mean_step = mean_gap / all_balls + turn * mean_step
        gap = F.col("gap") - length * F.col("effect")
        state = state.select("id", "n", (F.col("x") + length * F.col("step")).alias("x"), gap.alias("gap"), (gap / scale + turn * F.col("step")).alias("step"))
    else:
        raise RuntimeError(f"player numbers still change after {max_rounds} rounds")
    links.unpersist()
    return players.join(state.select("id", "x"), "id").select(
        "player", "side", F.col("n").cast("long").alias("balls"), (F.col("runs") * 100 / F.col("n")).alias("raw_rate"), (100 * (F.lit(mean) + F.col("x"))).alias("adjusted_rate")
    )


def player_form(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Weighted runs and wickets of every player, and the form index that adds them up.

    A season counts 1, the one before it 1/2, then 1/3 and so on. A wicket is worth the runs that all matched
    balls cost per wicket. Balls are summed per match and player before their season is looked up.
    """
    wicket = M.is_real_dismissal().cast("long")
    runs = F.coalesce("batsman_runs", F.lit(0))
    sides = [("batsman", runs, F.lit(0)), ("bowler", F.lit(0), wicket)]
    sums = None
    for player, made, taken in sides:
        side = balls.groupBy("match_id", F.col(player).alias("player")).agg(F.sum(made).alias("runs"), F.sum(taken).alias("wickets"))
        sums = side if sums is None else sums.unionByName(side)
    seasons = match_lookup(matches).select("match_id", "season").where("season is not null")
    per_season = sums.join(seasons, "match_id").groupBy("player", "season").agg(F.sum("runs").alias("runs"), F.sum("wickets").alias("wickets"))
    overall = per_season.agg(F.max("season").alias("latest"), F.coalesce(F.try_divide(F.sum("runs"), F.sum("wickets")), F.lit(0.0)).alias("worth"))
    latest, worth = overall.first()
    weight = F.lit(1.0) / (F.lit(latest) + 1 - F.col("season"))
    form = per_season.where("player is not null").groupBy("player").agg(F.sum(F.col("runs") * weight).alias("weighted_runs"), F.sum(F.col("wickets") * weight).alias("weighted_wickets"))
    return form.withColumn("form_index", F.col("weighted_runs") + F.col("weighted_wickets") * worth)


def player_form_index(balls: DataFrame, matches: DataFrame, path: str) -> DataFrame:
    """All players by form index, highest first, numbered from 1; ties in name order. The order is stored at ``path``."""
    return numbered(player_form(balls, matches), [desc_first("form_index"), F.asc("player")], "form_rank", path)


PLAYER_FORM_INDEX_SQL = """
WITH seasons AS (SELECT match_id, year(min(match_date)) AS season FROM match_records WHERE match_id IS NOT NULL AND match_date IS NOT NULL GROUP BY match_id),
b AS (
    SELECT batsman, bowler, coalesce(batsman_runs, 0) AS runs, season,
           CASE WHEN dismissal_kind <> 'NA' THEN 1 ELSE 0 END AS wicket
    FROM ball_records JOIN seasons USING (match_id)
),
weighted AS (SELECT *, 1.0::DOUBLE / (1 + (SELECT max(season) FROM b) - season) AS weight FROM b),
sides AS (
    SELECT batsman AS player, runs * weight AS runs, 0 AS wickets FROM weighted
    UNION ALL SELECT bowler, 0, wicket * weight FROM weighted
),
form AS (
    SELECT player, sum(runs) AS weighted_runs, sum(wickets) AS weighted_wickets,
           sum(runs) + sum(wickets) * (SELECT coalesce(sum(runs)::DOUBLE / nullif(sum(wicket), 0), 0) FROM b) AS form_index
    FROM sides WHERE player IS NOT NULL GROUP BY player
)
SELECT *, row_number() OVER (ORDER BY round(form_index, 6) DESC, player) AS form_rank FROM form
"""
