"""PageRank over the graph of who dismissed whom.

An edge batsman -> bowler carries the number of real dismissals (kind
neither NULL nor NA) of that batsman by that bowler. Each iteration is a
join of the rank vector with the weighted edges and a sum per target.
Edges carry numbers for names and stay dealt out by source, so that an
iteration moves only ranks and sums;
rank held by nodes without out-edges is spread evenly over all nodes.
The rank table is checkpointed every few iterations into the session's
shared checkpoint folder, so lineage stays short and a lost executor
costs at most those iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import metrics as M
from crease.session import keep_by


def dismissal_edges(balls: DataFrame) -> DataFrame:
    """(src, dst, weight): batsman -> bowler, weight = real dismissals."""
    return (
        balls.where(F.col("batsman").isNotNull() & F.col("bowler").isNotNull() & M.is_real_dismissal())
        .groupBy(F.col("batsman").alias("src"), F.col("bowler").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300) -> DataFrame:
    """(player, rank) for every node on some edge; ranks sum to 1.

    Iterates until the L1 change of the rank vector is below ``tol``.
    Each iteration's ranks are checkpointed, and the change and the rank
    held by dangling nodes are read from them in one small aggregate.
    """
    edges = edges.checkpoint()
    names = edges.select(F.col("src").alias("name")).union(edges.select(F.col("dst").alias("name"))).distinct()
    names = names.select("name", F.monotonically_increasing_id().alias("player")).checkpoint()
    n = names.count()
    if n == 0:
        return names.select(F.col("name").alias("player"), F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    sources, targets = names.toDF("src", "src_id"), names.toDF("dst", "dst_id")
    shares = edges.join(out_weight.join(sources, "src"), "src").join(targets, "dst")
    shares = keep_by(shares.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), (F.col("weight") / F.col("out_weight")).alias("share")), "src")
    has_out = shares.select(F.col("src").alias("player"), F.lit(True).alias("has_out")).distinct()
    ranks = (
        names.join(has_out, "player", "left")
        .select("player", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        base = (1.0 - damping) / n + damping * dangling / n
        incoming = (
            shares.join(ranks.select(F.col("player").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("player"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("incoming"))
        )
        updated = (
            ranks.join(incoming, "player", "left")
            .select(
                "player",
                "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("incoming"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("previous"),
            )
            .checkpoint()
        )
        stats = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("previous"))).alias("change"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = updated.select("player", "has_out", "rank")
        dangling = stats["dangling"]
        if stats["change"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['change']} after {max_iter} rounds")
    shares.unpersist()
    return names.join(ranks, "player").select(F.col("name").alias("player"), "rank")
