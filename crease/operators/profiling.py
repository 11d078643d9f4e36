"""Profiles of raw tables: what every column holds, before anyone relies on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

NA_MARKER = "NA"


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column: missing values, markers, distinct values, range and most frequent value.

    Columns may hold integers, dates or text. All rows are read once: equal values of a column are counted
    together in every task before they are shuffled, so frequent values cost as little as rare ones. Of
    equally frequent values the smallest counts. min_value, max_value and top_value are NULL, and top_count
    is 0, for a column without values; an empty table still has a row for every column.
    """

    def cell(field) -> F.Column:
        value, nothing = F.col(f"`{field.name}`"), F.lit(None)
        number = nothing if isinstance(field.dataType, StringType) else F.unix_date(value) if isinstance(field.dataType, DateType) else value
        text = value if isinstance(field.dataType, StringType) else nothing
        return F.struct(F.lit(field.name).alias("column_name"), number.cast("long").alias("number"), text.cast("string").alias("text"))

    cells = table.select(F.explode(F.array(*[cell(f) for f in table.schema])).alias("cell")).select("cell.*")
    values = cells.groupBy("column_name", "number", "text").agg(F.count("*").alias("n"))
    value = F.struct("number", "text")
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~present, F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("text") == NA_MARKER, F.col("n"))).alias("na_count"),
        F.count_if(present).alias("distinct_count"),
        F.min(F.when(present, value)).alias("least"),
        F.max(F.when(present, value)).alias("most"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("minus_n"), value.alias("value")))).alias("top"),
    )
    columns = table.sparkSession.createDataFrame(
        [(f.name, isinstance(f.dataType, DateType)) for f in table.schema], "column_name string, is_date boolean"
    )

    def shown(held: str) -> F.Column:
        number = F.when(F.col("is_date"), F.date_from_unix_date(F.col(f"{held}.number").cast("int")).cast("string")).otherwise(F.col(f"{held}.number").cast("string"))
        return F.coalesce(f"{held}.text", number)

    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "na_count", "distinct_count")]
    return columns.join(found, "column_name", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        *counts,
        shown("least").alias("min_value"),
        shown("most").alias("max_value"),
        shown("top.value").alias("top_value"),
        F.coalesce(-F.col("top.minus_n"), F.lit(0)).alias("top_count"),
    )
