"""Session construction and shared storage locations.

Jobs that write tables or streaming checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``; that folder is
visible to every executor, so a lost executor never takes written state
with it. ``spark.crease.output.dir`` overrides it for output tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.crease.output.dir"
DROP_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None,
    app_name: str = "crease",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings this library relies on.

    Adaptive execution re-plans joins from measured sizes, coalesces small
    shuffle partitions and splits skewed ones. The master and the number of
    shuffle partitions stay as submitted unless given here. ``checkpoint_dir`` is only
    applied when the cluster has not set ``spark.checkpoint.dir`` itself.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends a random child folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def output_root(spark: SparkSession) -> str:
    """Base folder for tables written by jobs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir or "
            f"{OUTPUT_DIR_CONF} before running jobs that write tables"
        )
    return f"{root}/crease-tables"


def keep_by(df: DataFrame, column: str) -> DataFrame:
    """Persist ``df`` dealt out by ``column``, so that repeated joins on it leave these rows where they are."""
    # Only a given number of partitions keeps adaptive execution from merging them, after which joins would deal again.
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column).persist()


def new_output_path(spark: SparkSession, name: str) -> str:
    """A folder that does not exist yet, for one run of a writing job."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def store_rows(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it from there; what was shuffled for it leaves the disk at once.

    Otherwise shuffled data stays until the driver happens to collect its garbage, so that a job of many steps
    needs disk for all of them together.
    """
    spark = df.sparkSession
    path, before = new_output_path(spark, name), spark.conf.get(DROP_SHUFFLES_CONF, None)
    spark.conf.set(DROP_SHUFFLES_CONF, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES_CONF)
        else:
            spark.conf.set(DROP_SHUFFLES_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
