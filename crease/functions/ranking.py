"""Deterministic top-k ranking.

Spark sorts NULL first when ascending and last when descending; every key
here spells its NULL placement out, and a ranking always ends with the
name ascending so that ties at the cut are resolved the same way on every
run. ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task
keeps only its best k rows, so no full sort or single-task gather of the
input happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_first(name: str) -> Column:
    """Descending, NULL first (largest-first with NULL as the largest)."""
    return F.col(name).desc_nulls_first()


def asc_last(name: str) -> Column:
    """Ascending, NULL last."""
    return F.col(name).asc_nulls_last()


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of ``df`` under ``order``."""
    return df.orderBy(*order).limit(k)


def numbered(df: DataFrame, order: list[Column], name: str, path: str) -> DataFrame:
    """Add ``name``, the place of every row under ``order``, from 1 without gaps.

    Rows are dealt to tasks by ranges of the order and stored at ``path`` with their place in their range; a
    range's rows then only need the number of rows in earlier ranges. No task sorts more than its range.
    """
    spark = df.sparkSession
    # This id is the task's number, shifted by 33 bits, plus the row's place in the task.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    ranged.write.parquet(path)
    stored = spark.read.schema(ranged.schema).parquet(path)
    part = F.shiftright("_place", 33)
    # One row per range, as many as there are shuffle partitions.
    before, offsets = 0, []
    for row in stored.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["count"]
    ranges = spark.createDataFrame(offsets, "_part long, _before long")
    place = (F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).alias(name)
    return stored.join(F.broadcast(ranges), part == F.col("_part")).select(*df.columns, place)
