"""A stored ball table that takes in the live feed, and live scores kept beside it.

The table lies in partitions of neighbouring matches. A merge writes a new version of those partitions whose
balls changed and leaves all other files alone; readers take the newest version of each partition. A merge
compares states, not batches: one that was interrupted, or is run again, changes only what is still missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.schemas import BALL_COLUMNS, BALL_KEY, BALL_SCHEMA, FEED_SCHEMA
from crease.sources.sinks import read_or_empty
from crease.streaming.feed import by_fed_match, final_ball_states, read_upsert_log, upsert_log_writer

#: What ranks the reports of one ball; empty for balls that didn't come from the feed.
STATE = ["revision", "received_at", "msg_id"]
STORED_COLUMNS = [*BALL_COLUMNS, "event_time", *STATE]
STORED_SCHEMA = T.StructType(
    [*BALL_SCHEMA.fields, *(FEED_SCHEMA[c] for c in STORED_COLUMNS[len(BALL_COLUMNS) :]), T.StructField("match_group", T.LongType()), T.StructField("version", T.LongType())]
)
#: A partition's span of match ids. Ids leave wide gaps, so it holds far fewer matches.
MATCHES_PER_PARTITION = 8192


def _match_group(matches_per_partition: int) -> Column:
    return F.coalesce(F.floor(F.col("match_id") / matches_per_partition), F.lit(-1)).cast("long").alias("match_group")


def _write(balls: DataFrame, path: str, version: int) -> None:
    """Rows are gathered by partition first, which gives few files each."""
    rows = balls.select(*STORED_COLUMNS, "match_group", F.lit(version).cast("long").alias("version"))
    rows.hint("rebalance", "match_group").write.mode("append").partitionBy("match_group", "version").parquet(path)


def create_ball_store(balls: DataFrame, path: str, matches_per_partition: int = MATCHES_PER_PARTITION) -> None:
    """Store a ball table so that feeds can be merged into it."""
    fed = [F.lit(None).cast(STORED_SCHEMA[c].dataType).alias(c) for c in ("event_time", *STATE)]
    _write(balls.select(*BALL_COLUMNS, *fed, _match_group(matches_per_partition)), path, 0)


def read_ball_store(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of every partition; no rows before anything is stored."""
    stored = read_or_empty(spark, path, STORED_SCHEMA)
    newest = stored.groupBy("match_group").agg(F.max("version").alias("version"))
    # One row per partition: sent to all tasks, so that no ball is moved to look up its version.
    return stored.join(F.broadcast(newest), ["match_group", "version"], "left_semi")


def merge_feed(spark: SparkSession, messages: DataFrame, path: str, matches_per_partition: int = MATCHES_PER_PARTITION) -> None:
    """Replace all stored rows of every ball that ``messages`` report anew by the one row of its final report.

    Stored rows with a NULL in the ball's key never equal a ball of the feed, unless they came from it.
    """
    stored = read_ball_store(spark, path)
    state = F.struct(*STATE)
    new = final_ball_states(messages).select(*STORED_COLUMNS, _match_group(matches_per_partition))
    known = stored.where("msg_id is not null").select(*[F.col(c).alias(f"known_{c}") for c in BALL_KEY], state.alias("known_state"))
    same = F.lit(True)
    for c in BALL_KEY:
        same &= F.col(c).eqNullSafe(F.col(f"known_{c}"))
    changed = new.join(known, same, "left").where(F.col("known_state").isNull() | (state > F.col("known_state"))).select(new.columns)
    changed = changed.persist()
    try:
        if changed.isEmpty():
            return
        version = (stored.agg(F.max("version")).first()[0] or 0) + 1
        keys = changed.select(*[F.col(c).alias(f"known_{c}") for c in BALL_KEY])
        has_key = F.lit(True)
        for c in BALL_KEY:
            has_key &= F.col(c).isNotNull()
        touched = stored.join(F.broadcast(changed.select("match_group").distinct()), "match_group", "left_semi")
        in_feed, others = by_fed_match(touched, changed)
        kept = in_feed.join(keys, same & (has_key | F.col("msg_id").isNotNull()), "left_anti")
        _write(others.select(changed.columns).union(kept.select(changed.columns)).union(changed), path, version)
    finally:
        changed.unpersist()


def merge_feed_stream(stream: DataFrame, path: str, checkpoint: str, matches_per_partition: int = MATCHES_PER_PARTITION):
    """Start merging a stream of feed messages into the stored ball table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_feed(batch.sparkSession, batch, path, matches_per_partition)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def keep_scores(stream: DataFrame, summary: Callable[[DataFrame], DataFrame], target: str, checkpoint: str, matches_per_partition: int = MATCHES_PER_PARTITION):
    """Start merging the feed into a ball table under ``target``, and storing the scores of each batch's matches anew.

    ``summary`` makes score rows with a match_id from final ball states. Matches that a batch doesn't mention
    keep the rows that they have, so a late correction costs one match.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_feed(spark, batch, f"{target}/balls", matches_per_partition)
        matches = batch.select("match_id", _match_group(matches_per_partition)).distinct()
        balls = read_ball_store(spark, f"{target}/balls").join(matches, ["match_group", "match_id"], "left_semi")
        upsert_log_writer(f"{target}/scores")(summary(balls), batch_id)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    """The current scores of all matches."""
    return read_upsert_log(spark, f"{target}/scores", ["match_id"])
