"""CSV loads by byte range: quoted line breaks, NULL markers, bad lines and named tables."""

from __future__ import annotations

import csv
import datetime
import os
import random
import uuid

import pytest
from pyspark.sql import types as T

from crease.plans import load_run
from crease.schemas import BALL_SCHEMA, MATCH_SCHEMA
from crease.sources.csv_files import read_csv_table

SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("day", T.DateType()), T.StructField("runs", T.IntegerType())]
)


def _write(path, rows, line_end="\n"):
    """Nulls unquoted, all text quoted."""
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("id,note,day,runs" + line_end)
        for row in rows:
            file.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v) for v in row) + line_end)


def _rows(seed, n):
    rng = random.Random(seed)
    parts = ["a", '"', ",", "\n", "\n\n", " ", "NA", "é", "\r\n", "漢"]
    day = datetime.date(2020, 2, 29)
    return [(i, rng.choice([None, "NA", "", "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))]), rng.choice([day, None]), rng.choice([None, 4])) for i in range(n)]


@pytest.mark.parametrize("split_bytes", ["97b", "1k", "128m"])
def test_line_breaks_in_fields_survive_splits(spark, scratch_dir, split_bytes):
    rows = _rows(1, 400)
    _write(f"{scratch_dir}/a.csv", rows)
    _write(f"{scratch_dir}/b.csv", rows[:150], line_end="\r\n")
    _write(f"{scratch_dir}/c.csv", [])
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        table = read_csv_table(spark, scratch_dir, SCHEMA)
        assert table.rdd.getNumPartitions() > 1 or split_bytes == "128m"
        got = table.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, rows + rows[:150]))


def test_null_marker_counts_in_every_column_and_only_on_request(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w") as file:
        file.write("﻿id,note,day,runs\n1,NA,NA,NA\n\n2,NAN,2020-01-02,3\n")
    path = f"{scratch_dir}/a.csv"
    assert sorted(map(tuple, read_csv_table(spark, path, SCHEMA, "NA").collect())) == [(1, None, None, None), (2, "NAN", datetime.date(2020, 1, 2), 3)]
    with pytest.raises(Exception, match="not a date: NA|not a int: NA"):
        read_csv_table(spark, path, SCHEMA).collect()


@pytest.mark.parametrize("line", ["1,a,2020-01-01", "1,a,2020-01-01,2,3", "1,a,2020-01-01,1.0", "x,a,,", "1,a,2020-02-30,1"])
def test_a_bad_line_stops_the_load(spark, scratch_dir, line):
    with open(f"{scratch_dir}/a.csv", "w") as file:
        file.write(f"id,note,day,runs\n7,b,,\n{line}\n")
    with pytest.raises(Exception, match="not a|not 4 fields"):
        read_csv_table(spark, f"{scratch_dir}/a.csv", SCHEMA).collect()


def test_tables_are_read_by_name(spark, scratch_dir):
    day = datetime.date(2019, 5, 1)
    match = {f.name: None for f in MATCH_SCHEMA.fields}
    ball = {f.name: None for f in BALL_SCHEMA.fields}
    matches = [match | {"match_id": 1, "match_date": day, "match_venue": "NA"}, match | {"match_id": 1, "match_date": day.replace(year=2018), "match_venue": "Old, Ground"}]
    balls = [ball | {"match_id": 1, "total_runs": 4}, ball | {"match_id": 2, "total_runs": 0}]
    for name, rows in (("m.csv", matches), ("b.csv", balls)):
        with open(f"{scratch_dir}/{name}", "w", newline="") as file:
            writer = csv.DictWriter(file, rows[0])
            writer.writeheader()
            writer.writerows(rows)
    database = f"league_{uuid.uuid4().hex}"
    load_run.create_database(spark, database, f"{scratch_dir}/tables")
    load_run.load_and_build_tables(spark, f"{scratch_dir}/m.csv", f"{scratch_dir}/b.csv", database, "NA")
    count = {t: spark.table(f"{database}.{t}").count() for t in ("matches", "deliveries", "deliveries_v02", "deliveries_v03")}
    assert count == {"matches": 2, "deliveries": 2, "deliveries_v02": 2, "deliveries_v03": 2}
    rows = spark.sql(f"SELECT season, ball_result, match_venue, match_date FROM {database}.deliveries_v03").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(2018, "boundary", None, day), (2018, "boundary", "Old, Ground", day.replace(year=2018))], key=str)
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_data_lines_are_told_from_headers_before_they_are_parsed(spark, scratch_dir, capsys):
    path = os.path.join(scratch_dir, "names.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('"name",runs\nname,1\nmy name,2\n,3\n')
    rows = read_csv_table(spark, path, T.StructType([T.StructField("name", T.StringType()), T.StructField("runs", T.IntegerType())]))
    assert sorted(map(tuple, rows.collect()), key=str) == [("my name", 2), ("name", 1), (None, 3)]
    rows.explain()
    assert "Contains(" in capsys.readouterr().out
