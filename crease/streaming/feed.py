"""Live ball feed: exactly-once ingest, live scores and event-time windows.

A ball is (match_id, inning, over, ball). Its final state is its message
with the highest revision, ties broken by later ``received_at`` and then
by larger ``msg_id``. Taking the maximum of that ranking is independent of
arrival order and unchanged by redelivered copies, so corrections and
duplicates need no special handling beyond it.

Streaming jobs keep their progress in a checkpoint folder, which must be
on shared storage (by default under ``spark.checkpoint.dir``). The final state
of every ball is kept for good (see ``ball_store``), so a correction that comes
weeks late changes its own ball and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import metrics as M
from crease.schemas import BALL_COLUMNS, BALL_KEY, FEED_COLUMNS, FEED_SCHEMA
from crease.sources.sinks import read_or_empty

#: Matches that are sent to every task, as one number each.
MAX_SENT_MATCHES = 5_000_000

def read_feed_stream(
    spark: SparkSession, path: str, base_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as a stream of Parquet files with the fixed feed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def feed_table_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored ``ball_feed`` table, whether it is one file or a folder."""
    root = tables_dir.rstrip("/")
    # A pattern that only this name fits: a stream reads a single file by pattern, not by path.
    return read_feed_stream(spark, f"{root}/ball_feed.parque[t]", root, max_files_per_trigger)


# Batch views of the feed.


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per msg_id; redelivered copies are identical."""
    return feed.dropDuplicates(["msg_id"])


def final_ball_states(feed: DataFrame) -> DataFrame:
    """One row per fed ball: the columns of its final message."""
    others = [c for c in FEED_COLUMNS if c not in ("revision", "received_at", "msg_id")]
    best = F.max(F.struct("revision", "received_at", "msg_id", *others)).alias("best")
    return feed.groupBy(*BALL_KEY).agg(best).select("best.*").select(*FEED_COLUMNS)


def by_fed_match(balls: DataFrame, fed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``balls`` whose match ``fed`` mentions, and all others.

    Only the first can hold a ball of the feed. The others need no join by ball, so they stay where they are.
    """
    matches = fed.select(F.col("match_id").alias("_fed_match")).distinct()
    if matches.count() <= MAX_SENT_MATCHES:
        matches = F.broadcast(matches)
    same = F.col("match_id").eqNullSafe(F.col("_fed_match"))
    return balls.join(matches, same, "left_semi"), balls.join(matches, same, "left_anti")


def feed_lateness_report(feed: DataFrame, late_after_seconds: float = 300.0) -> DataFrame:
    """Per match: messages, late messages, their share and the worst delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    msgs = distinct_messages(feed).select("match_id", delay.alias("delay"))
    return (
        msgs.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("delay") > late_after_seconds).alias("late_messages"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .select(
            "match_id",
            "messages",
            "late_messages",
            M.ratio("late_messages", "messages").alias("share_late"),
            "max_delay_seconds",
        )
    )


def feed_corrections_log(feed: DataFrame) -> DataFrame:
    """Every corrected ball with its first and final total runs."""
    first = F.min(F.struct("revision", "received_at", "msg_id", "total_runs"))
    last = F.max(F.struct("revision", "received_at", "msg_id", "total_runs"))
    return (
        feed.groupBy(*BALL_KEY)
        .agg(F.count_distinct("revision").alias("revisions"), first.alias("first"), last.alias("last"))
        .where(F.col("revisions") >= 2)
        .select(
            *BALL_KEY,
            "revisions",
            F.col("first.total_runs").alias("first_total_runs"),
            F.col("last.total_runs").alias("final_total_runs"),
            F.col("last.received_at").alias("corrected_at"),
        )
    )


def innings_score(final_states: DataFrame) -> DataFrame:
    """Runs, wickets, legal balls and last event time per innings."""
    return final_states.groupBy("match_id", "inning", "batting_team").agg(
        M.runs_total().alias("runs"),
        F.count_if(F.col("is_wicket") == 1).alias("wickets"),
        F.count_if(M.is_legal_ball()).alias("legal_balls"),
        F.max("event_time").alias("last_event_time"),
    )


def bowler_figures(final_states: DataFrame) -> DataFrame:
    """Legal balls, runs conceded, wickets and economy per (match, bowler)."""
    return (
        final_states.groupBy("match_id", "bowler")
        .agg(
            F.count_if(M.is_legal_ball()).alias("legal_balls"),
            M.runs_total().alias("runs_conceded"),
            F.count_if(M.is_bowler_wicket()).alias("wickets"),
        )
        .withColumn("economy_rate", M.economy_rate("runs_conceded", "legal_balls"))
    )


def runs_per_window(messages: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Runs and first-report balls per event-time window (batch or stream)."""
    return (
        messages.where(F.col("revision") == 0)
        .groupBy(F.window("event_time", width))
        .agg(M.runs_total().alias("runs"), F.count(F.lit(1)).alias("balls"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "runs",
            "balls",
        )
    )


# Streaming jobs.


def message_writer(target: str):
    """A foreachBatch function storing each message once, however late a copy of it comes.

    Messages lie in partitions by the day they were received and by batch. Copies of a message are
    identical, so a batch is compared with the stored messages of its own days only, and a replayed
    batch overwrites its own partitions.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = distinct_messages(batch.select(*FEED_COLUMNS)).withColumn("day", F.to_date("received_at"))
        first, last = new.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        schema = T.StructType([*FEED_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])
        stored = read_or_empty(batch.sparkSession, target, schema)
        stored = stored.where(F.col("day").between(first, last) & (F.col("batch_id") != batch_id))
        (
            new.join(stored.select("day", "msg_id"), ["day", "msg_id"], "left_anti")
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(target)
        )

    return write


def ingest_feed(stream: DataFrame, target: str, checkpoint: str):
    """Start adding each distinct message of the feed to the message table, exactly once across restarts."""
    return (
        stream.writeStream.foreachBatch(message_writer(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_messages(spark: SparkSession, target: str) -> DataFrame:
    """All messages stored so far."""
    return spark.read.parquet(target).select(*FEED_COLUMNS)


def window_stream(
    stream: DataFrame, target: str, checkpoint: str, width: str = "5 minutes", lateness: str = "10 minutes"
):
    """Append each event-time window once the watermark closes it.

    Messages later than ``lateness`` behind the newest event time may be
    dropped; every message within it is counted.
    """
    watermarked = stream.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["msg_id"])
    return (
        runs_per_window(watermarked, width)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )


def windows_with_open(spark: SparkSession, closed_path: str, feed: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Closed windows from the stream plus the windows still open when it stopped.

    Open windows are those the watermark had not yet passed; their current
    totals come from one batch pass over the feed.
    """
    closed = spark.read.parquet(closed_path)
    current = runs_per_window(distinct_messages(feed), width)
    still_open = current.join(closed.select("window_start"), "window_start", "left_anti")
    return closed.select(*current.columns).unionByName(still_open)


def upsert_log_writer(target: str):
    """A foreachBatch function storing each batch under its batch id.

    A replayed batch overwrites only its own partition, so restarts never
    double rows. Readers take each key's rows from its latest batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(target)
        )

    return write


def read_upsert_log(spark: SparkSession, target: str, key: list[str]) -> DataFrame:
    """The current table of an upsert log: each key's rows from its latest batch."""
    log = spark.read.parquet(target)
    latest = log.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, [*key, "batch_id"], "left_semi").drop("batch_id")


#: Live summaries by name, each made from final ball states.
SUMMARIES = {"innings": innings_score, "bowler": bowler_figures}


# Reference SQL (DuckDB) stating what the feed reports return.

FINAL_STATES_SQL = """
final_states AS (
    SELECT * FROM (
        SELECT f.*, row_number() OVER (PARTITION BY match_id, inning, over, ball
                                       ORDER BY revision DESC, received_at DESC, msg_id DESC) AS rn
        FROM ball_feed f
    ) WHERE rn = 1
)"""

FEED_INGEST_DEDUP_SQL = """
SELECT DISTINCT * FROM ball_feed
"""

LIVE_INNINGS_SCORE_SQL = f"""
WITH {FINAL_STATES_SQL}
SELECT match_id, inning, batting_team, CAST(sum(total_runs) AS BIGINT) AS runs,
       count(*) FILTER (WHERE is_wicket = 1) AS wickets,
       count(*) FILTER (WHERE extras IS NULL OR extras NOT IN ('wides', 'noballs')) AS legal_balls,
       max(event_time) AS last_event_time
FROM final_states GROUP BY match_id, inning, batting_team
"""

LIVE_BOWLER_FIGURES_SQL = f"""
WITH {FINAL_STATES_SQL}
SELECT match_id, bowler,
       count(*) FILTER (WHERE extras IS NULL OR extras NOT IN ('wides', 'noballs')) AS legal_balls,
       CAST(sum(total_runs) AS BIGINT) AS runs_conceded,
       count(*) FILTER (WHERE is_wicket = 1
                        AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field')) AS wickets,
       CAST(sum(total_runs) AS DOUBLE) * 6.0
           / CAST(NULLIF(count(*) FILTER (WHERE extras IS NULL OR extras NOT IN ('wides', 'noballs')), 0) AS DOUBLE)
           AS economy_rate
FROM final_states GROUP BY match_id, bowler
"""

FEED_LATENESS_REPORT_SQL = """
WITH msgs AS (
    SELECT DISTINCT msg_id, match_id,
           (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS delay
    FROM ball_feed
)
SELECT match_id, count(*) AS messages, count(*) FILTER (WHERE delay > 300) AS late_messages,
       CAST(count(*) FILTER (WHERE delay > 300) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share_late,
       CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM msgs GROUP BY match_id
"""

FEED_CORRECTIONS_LOG_SQL = """
WITH ranked AS (
    SELECT match_id, inning, over, ball, revision, total_runs, received_at,
           row_number() OVER (PARTITION BY match_id, inning, over, ball
                              ORDER BY revision, received_at, msg_id) AS first_rn,
           row_number() OVER (PARTITION BY match_id, inning, over, ball
                              ORDER BY revision DESC, received_at DESC, msg_id DESC) AS last_rn,
           count(DISTINCT revision) OVER (PARTITION BY match_id, inning, over, ball) AS revisions
    FROM ball_feed
)
SELECT f.match_id, f.inning, f.over, f.ball, f.revisions, f.total_runs AS first_total_runs,
       l.total_runs AS final_total_runs, l.received_at AS corrected_at
FROM ranked f JOIN ranked l
  ON f.match_id = l.match_id AND f.inning = l.inning AND f.over = l.over AND f.ball = l.ball
WHERE f.first_rn = 1 AND l.last_rn = 1 AND f.revisions >= 2
"""

FEED_UPSERT_DELIVERIES_SQL = f"""
WITH {FINAL_STATES_SQL}
SELECT {", ".join(BALL_COLUMNS)} FROM ball_records b
WHERE NOT EXISTS (SELECT 1 FROM final_states f WHERE f.match_id = b.match_id AND f.inning = b.inning
                  AND f.over = b.over AND f.ball = b.ball)
UNION ALL
SELECT {", ".join(BALL_COLUMNS)} FROM final_states
"""
