"""Loading CSV files of any size into typed tables.

Files are read by byte ranges, so one file larger than any machine's memory is loaded by many tasks. A
quoted field may hold line breaks: a line with an odd number of quotes opens such a field or closes it. One
pass counts those lines per byte range; with the counts of earlier ranges, every task then knows for each of
its lines whether it begins inside a field, and only the lines of broken-up records are brought together.

Fields are separated by commas; a quote inside a quoted field is doubled. An unquoted empty field is NULL, a
quoted one empty text. Header lines repeat the column names. A line that doesn't fit its table stops the load.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What a quoted empty field reads as before it becomes empty text; no field holds this control character.
EMPTY_MARK = "\x01"
FIELD_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": EMPTY_MARK, "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1",
}
INTEGER = "^[+-]?[0-9]+$"
DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BAD = "_bad_record"

NUMBERED = "file string, record long, block long, place long, value string"


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines with their file, the byte range that they were read from, and whether their quotes are odd."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value", (quotes % 2).alias("odd"))


def _odd_lines_before(lines: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """By file: the byte ranges that hold odd lines, and how many there are up to the end of each.

    At most one row per byte range, fewer than the splits that the Spark driver schedules anyway.
    """
    counts: dict[str, list[tuple[int, int]]] = {}
    for row in lines.where("odd = 1").groupBy("file", "block").count().toLocalIterator():
        counts.setdefault(row["file"], []).append((row["block"], row["count"]))
    found = {}
    for file, blocks in counts.items():
        starts, numbers = np.array(sorted(blocks)).T
        found[file] = starts, np.cumsum(numbers)
    return found


def _joined_records(lines: DataFrame, before: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Every record as one text, those with line breaks put together from their lines."""
    known = lines.sparkSession.sparkContext.broadcast(before)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give lines of broken-up records the number of their record in the file, and others none."""
        current, seen, place = None, 0, 0
        for batch in batches:
            files, blocks = batch["file"].to_pylist(), batch["block"].to_numpy()
            odd = batch["odd"].to_numpy().astype(np.int64)
            starts = [0, *(np.flatnonzero((blocks[1:] != blocks[:-1]) | np.array([a != b for a, b in zip(files, files[1:])], dtype=bool)) + 1).tolist(), len(files)]
            records, places = np.empty(len(files), dtype=np.int64), np.empty(len(files), dtype=np.int64)
            for begin, end in zip(starts, starts[1:]):
                if begin == end:
                    continue
                if (files[begin], blocks[begin]) != current:
                    current, place = (files[begin], blocks[begin]), 0
                    ranges, totals = known.value.get(files[begin], (np.empty(0), np.empty(0)))
                    earlier = int(np.searchsorted(ranges, blocks[begin]))
                    seen = int(totals[earlier - 1]) if earlier else 0
                part = odd[begin:end]
                upto = seen + np.cumsum(part)
                inside = (upto - part) % 2 == 1
                records[begin:end] = np.where(inside | (part == 1), (upto - part) // 2, -1)
                places[begin:end] = place + np.arange(end - begin)
                seen, place = int(upto[-1]), place + end - begin
            yield pa.RecordBatch.from_arrays([batch["file"], pa.array(records), batch["block"], pa.array(places), batch["value"]], names=["file", "record", "block", "place", "value"])

    numbered = lines.mapInArrow(number, NUMBERED)
    pieces = F.array_sort(F.collect_list(F.struct("block", "place", "value")))
    joined = numbered.where("record >= 0").groupBy("file", "record").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("value"))
    return numbered.where("record < 0").select("value").union(joined.select("value"))


def _typed(text: Column, field: T.StructField) -> Column:
    """The typed value of a field's text; a text that doesn't parse stops the load."""
    if isinstance(field.dataType, T.StringType):
        return F.when(text == EMPTY_MARK, "").otherwise(text)
    pattern = DATE if isinstance(field.dataType, T.DateType) else INTEGER
    value = F.when(text.rlike(pattern), text.try_cast(field.dataType))
    wrong = F.raise_error(F.concat(F.lit(f"{field.name}: not a {field.dataType.simpleString()}: "), text)).cast(field.dataType)
    return F.coalesce(value, F.when(text.isNotNull(), wrong))


def read_csv_table(spark: SparkSession, paths: str | list[str], schema: T.StructType, null_marker: str | None = None) -> DataFrame:
    """The rows of header-led CSV files with the columns of ``schema`` (text, whole numbers and dates).

    With ``null_marker``, a field that is exactly this text is NULL, in any column. All other values and
    repeated rows stay as they are. Lines end with a line feed, or a carriage return and a line feed.
    """
    lines = _lines(spark, paths)
    before = _odd_lines_before(lines)
    records = _joined_records(lines, before) if before else lines.select("value")
    text = F.regexp_replace("value", "^﻿|\r\\z", "")
    names = schema.fieldNames()
    texts = T.StructType([*(T.StructField(n, T.StringType()) for n in names), T.StructField(BAD, T.StringType())])
    fields = records.select(text.alias("value")).where("value != ''").select("value", F.from_csv("value", _ddl(texts), FIELD_OPTIONS | {"columnNameOfCorruptRecord": BAD}).alias("f"))
    # Few lines but headers hold a column's name, so other lines needn't be parsed to tell. Quotes in a name are doubled.
    is_header = F.contains(F.col("value"), F.lit(names[0].split('"')[0]))
    for name in names:
        is_header &= F.col("f")[name].eqNullSafe(F.lit(name))
    wrong = F.raise_error(F.concat(F.lit(f"not {len(names)} fields: "), "value")).cast("string")
    # The check sits in the first column's text, so that no plan can leave it out.
    values = [F.when(F.col("f")[BAD].isNotNull(), wrong).otherwise(F.col("f")[names[0]]), *(F.col("f")[n] for n in names[1:])]
    if null_marker is not None:
        values = [F.nullif(v, F.lit(null_marker)) for v in values]
    plain = fields.where(~is_header).select(*[v.alias(n) for v, n in zip(values, names, strict=True)])
    return plain.select(*[_typed(F.col(f"`{f.name}`"), f).alias(f.name) for f in schema.fields])


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
