"""Runs that players add or save against what is usual in the same match situation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.schemas import BALL_COLUMNS


def valued_balls(balls: DataFrame) -> DataFrame:
    """Every ball of a first or second innings with what it was worth: batsman, bowler and worth.

    A situation is the innings number with the legal balls and wickets so far; usual is the average of the runs
    still to come over all balls in it. A ball is worth its runs and the change in what is usual. Equal
    rows are one ball; balls that share a position are in one situation. Balls are brought together once, by
    innings, of which each has a few hundred.
    """
    rows = balls.where("inning in (1, 2) and match_id is not null and over is not null and ball is not null")
    rows = rows.select(*BALL_COLUMNS).repartition("match_id", "inning").distinct()
    innings, position = Window.partitionBy("match_id", "inning"), Window.partitionBy("match_id", "inning", "over", "ball")
    so_far = innings.orderBy("over", "ball")  # up to this position, which is included whole
    measures = {"runs": F.coalesce("total_runs", F.lit(0)), "legal": M.is_legal_ball().cast("int"), "out": F.coalesce((F.col("is_wicket") == 1).cast("int"), F.lit(0)), "rows": F.lit(1)}
    rows = rows.select("match_id", "inning", "over", "ball", "batsman", "bowler", *[c.alias(n) for n, c in measures.items()])
    rows = rows.select("*", *[F.sum(n).over(so_far).alias(f"{n}_after") for n in measures], *[F.sum(n).over(position).alias(f"{n}_here") for n in measures])
    rows = rows.select(
        "inning", "batsman", "bowler", "runs",
        (F.col("legal_after") - F.col("legal_here")).alias("legal"), (F.col("out_after") - F.col("out_here")).alias("out"),
        "legal_after", "out_after",
        (F.sum("runs").over(innings) - F.col("runs_after") + F.col("runs_here")).alias("to_come"),
        (F.col("rows_after") == F.sum("rows").over(innings)).alias("is_last"),
    )
    usual = rows.groupBy("inning", "legal", "out").agg(F.avg("to_come").alias("usual"))
    following = usual.select("inning", F.col("legal").alias("legal_after"), F.col("out").alias("out_after"), F.col("usual").alias("usual_after"))
    worth = F.col("runs") + F.when(F.col("is_last"), 0.0).otherwise(F.col("usual_after")) - F.col("usual")
    return rows.join(usual, ["inning", "legal", "out"]).join(following, ["inning", "legal_after", "out_after"], "left").select("batsman", "bowler", worth.alias("worth"))


def run_value_ratings(balls: DataFrame) -> DataFrame:
    """player, side (batting or bowling), balls, run_value and per_100_balls; bowlers are credited with runs saved."""
    sides = F.array(
        F.struct(F.col("batsman").alias("player"), F.lit("batting").alias("side"), F.col("worth")),
        F.struct(F.col("bowler").alias("player"), F.lit("bowling").alias("side"), (-F.col("worth")).alias("worth")),
    )
    credited = valued_balls(balls).select(F.explode(sides).alias("side")).select("side.*").where("player is not null")
    totals = credited.groupBy("player", "side").agg(F.count("*").alias("balls"), F.sum("worth").alias("run_value"))
    return totals.withColumn("per_100_balls", F.col("run_value") * 100 / F.col("balls"))


RUN_VALUE_RATINGS_SQL = """
WITH b AS (SELECT DISTINCT * FROM ball_records
           WHERE inning IN (1, 2) AND match_id IS NOT NULL AND over IS NOT NULL AND ball IS NOT NULL),
p AS (SELECT match_id, inning, over, ball, sum(coalesce(total_runs, 0)) AS runs, count(*) AS n,
             count(*) FILTER (extras IS NULL OR extras NOT IN ('wides', 'noballs')) AS legal,
             count(*) FILTER (is_wicket = 1) AS wickets
      FROM b GROUP BY ALL),
s AS (SELECT match_id, inning, over, ball, n,
             coalesce(sum(legal) OVER before, 0) AS legal, coalesce(sum(wickets) OVER before, 0) AS wickets,
             sum(runs) OVER (PARTITION BY match_id, inning ORDER BY over, ball
                             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_come
      FROM p WINDOW before AS (PARTITION BY match_id, inning ORDER BY over, ball
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
u AS (SELECT inning, legal, wickets, sum(to_come * n)::DOUBLE / sum(n) AS usual FROM s GROUP BY ALL),
v AS (SELECT s.match_id, s.inning, s.over, s.ball, u.usual,
             lead(u.usual, 1, 0) OVER (PARTITION BY s.match_id, s.inning ORDER BY s.over, s.ball) AS usual_next
      FROM s JOIN u USING (inning, legal, wickets)),
w AS (SELECT b.batsman, b.bowler, coalesce(b.total_runs, 0) + v.usual_next - v.usual AS worth
      FROM b JOIN v USING (match_id, inning, over, ball)),
t AS (SELECT batsman AS player, 'batting' AS side, worth FROM w UNION ALL SELECT bowler, 'bowling', -worth FROM w)
SELECT player, side, count(*) AS balls, sum(worth) AS run_value, sum(worth) * 100 / count(*) AS per_100_balls
FROM t WHERE player IS NOT NULL GROUP BY player, side
"""
