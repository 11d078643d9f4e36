"""Writers for result tables and chart exports.

Writes go through Spark's committer: a task lost mid-write is retried and
only committed files become visible, so a lost executor never leaves
partial rows behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect for chart exports: comma-separated, one header line, fields
# with commas or quotes double-quoted with inner quotes doubled, NULL as an
# empty field and an empty string as a quoted empty field.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: What a quoted empty field reads as before it becomes empty text; no name holds this control character.
EMPTY_MARK = "\x01"


def materialize(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Store ``df`` as a Parquet table and return the stored table.

    The default mode fails when the target exists, as creating a new table
    does. With ``partition_by`` and mode ``overwrite``, the write uses
    dynamic partition overwrite: only the partitions present in ``df`` are
    replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header-led CSV files for charting tools."""
    df.write.mode(mode).options(**CSV_EXPORT_OPTIONS).csv(path)


def read_exported_csv(df_schema, spark, path: str) -> DataFrame:
    """Read files written by :func:`export_csv` back with their schema; empty text stays apart from NULL."""
    back = (
        spark.read.schema(df_schema)
        .options(**CSV_EXPORT_OPTIONS | {"emptyValue": EMPTY_MARK})
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(path)
    )
    texts = {f.name for f in df_schema.fields if isinstance(f.dataType, T.StringType)}
    return back.select(*[F.when(F.col(c) == EMPTY_MARK, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in back.columns])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or no rows while nothing has been written to ``path``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
