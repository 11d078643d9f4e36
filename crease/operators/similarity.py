"""Exact nearest batsmen by scoring profile, found with a grid join.

Batsmen are points in a three-dimensional standardised feature space.
Each point is placed in a cube of side ``h``, small enough that cubes in
crowded places hold few points; a query is joined only with
the points of its own and the 26 surrounding cubes. Every point within
distance ``h`` of the query lies in those cubes, so when the query's k-th
nearest candidate is within ``h`` its k nearest are exact. Queries not
yet settled are retried with doubled cubes, until the cubes cover all
points. Work per query is bounded by the points near it, never by all
pairs of batsmen.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import metrics as M

FEATURES = ("strike_rate", "boundary_share", "dot_share")

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def batting_profiles(balls: DataFrame, min_balls: int = 500) -> DataFrame:
    """Per batsman with at least ``min_balls`` rows: strike rate, boundary share, dot share."""
    stats = (
        balls.where(F.col("batsman").isNotNull())
        .groupBy(F.col("batsman").alias("player"))
        .agg(
            M.runs_off_bat().alias("runs"),
            M.balls().alias("balls"),
            M.boundary_runs().alias("boundary_runs"),
            F.count_if(F.col("batsman_runs") == 0).alias("dots"),
        )
        .where(F.col("balls") >= min_balls)
    )
    runs = F.coalesce(F.col("runs"), F.lit(0))
    return stats.select(
        "player",
        M.strike_rate("runs", "balls").alias("strike_rate"),
        F.when(runs == 0, F.lit(0.0)).otherwise(F.col("boundary_runs") / runs).alias("boundary_share"),
        M.ratio("dots", "balls").alias("dot_share"),
    )


def standardise(profiles: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Centre each feature and divide by its population standard deviation (0 if that is 0).

    The means and deviations are six scalars from one aggregate.
    """
    moments = profiles.agg(
        *[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]
    ).first()
    cols = []
    for c in features:
        mean, sd = moments[f"m_{c}"], moments[f"s_{c}"]
        if mean is None or not sd:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return profiles.select("player", *cols)


def _cells(points: DataFrame, h: float) -> DataFrame:
    return points.select(
        "player", *FEATURES, *[F.floor(F.col(c) / F.lit(h)).cast("long").alias(f"c{i}") for i, c in enumerate(FEATURES)]
    )


def _first_side(points: DataFrame, side: float, most: float) -> float:
    """``side``, halved until a place shares its cube with fewer than ``most`` places on average, itself included.

    Batsmen crowd around the average, so cubes that suit evenly spread points would hold far too many there.
    Points that coincide count as one place, as no cube parts them.
    """
    places = points.select(F.lit("").alias("player"), *FEATURES).distinct().checkpoint()
    while side > 1e-9:
        count = _cells(places, side).groupBy("c0", "c1", "c2").count()
        if count.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] <= most:
            break
        side /= 2
    return side


def nearest_neighbours(points: DataFrame, k: int = 5, max_rounds: int = 64) -> DataFrame:
    """(player, rank, neighbour, distance) for the k nearest other points, ties by name."""
    points = points.checkpoint()
    n = points.count()
    if n <= 1:
        return points.select(
            "player",
            F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("neighbour"),
            F.lit(None).cast("double").alias("distance"),
        ).where(F.lit(False))
    extent = points.agg(*[(F.max(c) - F.min(c)).alias(c) for c in FEATURES]).first()
    diameter = math.sqrt(sum((extent[c] or 0.0) ** 2 for c in FEATURES)) or 1.0
    # Cube side for about 4k points per 27-cube neighbourhood at uniform density.
    h = _first_side(points, max(diameter * (4.0 * k / (27.0 * n)) ** (1.0 / 3.0), 1e-9), float(k))
    pending = points.select("player")
    results = None
    for _ in range(max_rounds):
        covers_all = h >= diameter
        cells = _cells(points, h)
        offsets = F.array(*[F.array(*[F.lit(v) for v in off]) for off in _OFFSETS])
        others = cells.select(F.col("player").alias("neighbour"), *[F.col(c).alias(f"n_{c}") for c in FEATURES], "c0", "c1", "c2")
        # Only the queries still open are copied to the cubes around them.
        queries = (
            cells.join(pending, "player", "left_semi")
            .withColumn("off", F.explode(offsets))
            .select("player", *FEATURES, *[(F.col(f"c{i}") + F.col("off")[i]).alias(f"c{i}") for i in range(3)])
        )
        pairs = queries.join(others, ["c0", "c1", "c2"]).where(F.col("player") != F.col("neighbour"))
        distance = F.sqrt(sum((F.col(c) - F.col(f"n_{c}")) ** 2 for c in FEATURES))
        order = Window.partitionBy("player").orderBy(F.col("distance"), F.col("neighbour"))
        ranked = (
            pairs.select("player", "neighbour", distance.alias("distance"))
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .checkpoint()
        )
        settled_if = (F.col("found") >= F.lit(min(k, n - 1))) & ((F.col("kth") <= F.lit(h)) | F.lit(covers_all))
        verdict = ranked.groupBy("player").agg(F.count(F.lit(1)).alias("found"), F.max("distance").alias("kth"))
        settled = verdict.where(settled_if).select("player")
        done = ranked.join(settled, "player", "left_semi").select("player", "rank", "neighbour", "distance")
        results = done if results is None else results.unionByName(done)
        pending = pending.join(settled, "player", "left_anti").checkpoint()
        if pending.count() == 0:
            break
        h *= 2.0
    else:
        raise RuntimeError(f"some players have no neighbours yet after {max_rounds} rounds")
    return results


def similar_players(balls: DataFrame, min_balls: int = 500, k: int = 5) -> DataFrame:
    """For each regular batsman, the k most similar batsmen by scoring profile."""
    return nearest_neighbours(standardise(batting_profiles(balls, min_balls).checkpoint()), k)
