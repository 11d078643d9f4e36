"""Physical plans: top-k without a full sort, pruned scans, pushed filters, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

from crease.operators import enrich, graph, player_reports, reports, shortlists
from crease.sources.tables import read_balls, read_matches


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_shortlist_is_top_k_over_a_pruned_scan(spark, small_dir):
    text = plan(shortlists.aggressive_batsmen(read_balls(spark, small_dir)))
    assert "TakeOrderedAndProject" in text
    assert "Sort " not in text.replace("TakeOrderedAndProject", "")
    assert read_schemas(text) == ["batsman:string,batsman_runs:int"]


def test_venue_filter_reaches_the_match_scan(spark, small_dir):
    text = plan(reports.venue_runs_by_year(read_balls(spark, small_dir), read_matches(spark, small_dir)))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(match_venue,Eden Gardens\)", text)
    assert "ReadSchema: struct<match_id:bigint,total_runs:int>" in text


def test_venue_join_reads_balls_once(spark, small_dir):
    text = plan(enrich.enriched_deliveries(read_balls(spark, small_dir), read_matches(spark, small_dir)))
    assert text.count("ball_records.parquet") == 1


def test_recent_form_reads_the_balls_once(spark, small_dir):
    form = player_reports.recent_form(read_balls(spark, small_dir), read_matches(spark, small_dir))
    assert "ball_records" not in plan(form)


def test_ranking_rounds_join_numbers_not_names(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(graph, "keep_by", lambda df, column: kept.append((column, df.dtypes)) or df.persist())
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 2.0)], "src string, dst string, weight double")
    ranks = dict(map(tuple, graph.pagerank(edges).collect()))
    assert kept == [("src", [("src", "bigint"), ("dst", "bigint"), ("share", "double")])]
    assert set(ranks) == {"a", "b", "c"} and abs(sum(ranks.values()) - 1) < 1e-9 and abs(ranks["c"] - 0.05) < 1e-9
