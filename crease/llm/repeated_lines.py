"""Finding lines that many documents share, and marking per document which lines stay.

Lines travel as hashes. They are partitioned by ranges of hashes and sorted by document and position, so
that one pass meets the lines of each hash together, the occurrence that stays first. The result is a
bitmap per document, 64 lines to a number; texts are only touched where lines are cut from them.

A line that makes up a large share of all lines would fill one range. Such lines are few, whatever the size
of the corpus: a sketch names them, and they are looked up where they stand instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import new_output_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACE = " \t\n\x0b\x0c\r"
#: Lines with more than this share of all occurrences are looked up; there can be at most 1 / COMMON of them.
COMMON = 0.001
#: Counters of the sketch; its error is a small part of COMMON.
COUNTERS = 100_000


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _text_key() -> Column:
    """Tells apart rows that share a doc_id but not a text."""
    return F.xxhash64("text")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_output_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _common_lines(lines: DataFrame, common: float) -> DataFrame:
    """Hashes that hold more than a share of ``common`` of all lines; bounded in number, so fit to broadcast."""
    most = int(2 / common)
    sketch = lines.agg(F.expr(f"approx_top_k(line, {most}, {max(COUNTERS, 2 * most)})").alias("top"), F.count("*").alias("total"))
    return sketch.select(F.explode("top").alias("top"), "total").where(F.col("top.count") > F.col("total") * common * 0.9).select(F.col("top.item").alias("line"))


def _dropped_of_common(lines: DataFrame, common: DataFrame, min_documents: int) -> DataFrame:
    found = lines.join(F.broadcast(common), "line")
    last = found.groupBy("line", "line2").agg(F.max("doc_id").alias("last"), F.count_distinct(F.struct("doc_id")).alias("holders"))
    last = F.broadcast(last.where(F.col("holders") >= min_documents))
    return found.join(last, ["line", "line2"]).where(~F.col("doc_id").eqNullSafe(F.col("last"))).select("doc_id", "text_key", "position")


def _dropped_of_others(lines: DataFrame, common: DataFrame, min_documents: int) -> DataFrame:
    others = lines.join(F.broadcast(common), "line", "left_anti").repartitionByRange("line", "line2")
    others = others.sortWithinPartitions("line", "line2", F.desc_nulls_last("doc_id"), "position")
    equal = Window.partitionBy("line", "line2")
    ranked = others.withColumn("place", F.dense_rank().over(equal.orderBy(F.desc_nulls_last("doc_id"))))
    dropped = ranked.withColumn("holders", F.max("place").over(equal)).where((F.col("place") > 1) & (F.col("holders") >= min_documents))
    return dropped.select("doc_id", "text_key", "position")


def mark_repeated_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3, common: float = COMMON) -> DataFrame:
    """One row for each document that loses lines: doc_id, text_key, n_dropped and keep.

    Lines are equal if they are so without outer white space and with A-Z in lower case. Those of at least
    ``min_length`` characters that at least ``min_documents`` documents hold stay only in the document with
    the largest doc_id among them, as often as it has them. ``keep`` is a bitmap: line i stays if bit i % 64
    of number i / 64 is set, or if the bitmap ends before it. Documents not returned keep all lines.

    A null or empty text is one empty line. Rows with one doc_id count as one document; a null doc_id is
    smaller than all others. An empty table gives no row. Other columns are ignored.
    """
    trimmed = F.transform(_lines(), lambda line: F.btrim(line, F.lit(SPACE)))
    lines = docs.select("doc_id", "text", F.posexplode(trimmed).alias("position", "key")).where(F.length("key") >= min_length)
    key = F.translate("key", UPPER, UPPER.lower())
    lines = lines.select("doc_id", _text_key().alias("text_key"), "position", F.xxhash64(key).alias("line"), F.xxhash64(F.lit(1), key).alias("line2"))
    lines = _stored(lines, "line-hashes")
    frequent = _stored(_common_lines(lines, common), "common-lines")
    dropped = _dropped_of_common(lines, frequent, min_documents).union(_dropped_of_others(lines, frequent, min_documents))

    bit = F.expr("shiftleft(1L, position % 64)")
    words = dropped.groupBy("doc_id", "text_key", F.floor(F.col("position") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    marks = words.groupBy("doc_id", "text_key").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"), F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words")
    )

    def with_gap(word: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("words", i - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word["word"] - before - 1), F.array(F.bitwise_not(word["bits"])))

    return marks.select("doc_id", "text_key", "n_dropped", F.flatten(F.transform("words", with_gap)).alias("keep"))


def drop_marked_lines(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept (the lines that stay, joined again) for every row of ``docs``."""
    texts = docs.select("doc_id", "text", _text_key().alias("text_key"))
    marks = marks.select(F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_key"), "n_dropped", "keep")
    joined = texts.join(marks, F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.col("text_key") == F.col("marked_key")), "left")

    def stays(_: Column, i: Column) -> Column:
        return F.getbit(F.coalesce(F.get("keep", F.shiftright(i, 6)), F.lit(-1).cast("long")), i.bitwiseAND(63)) == 1

    kept = F.when(F.col("keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.filter(_lines(), stays), "\n"))
    return joined.select("doc_id", F.size(_lines()).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept"))
