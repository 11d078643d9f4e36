"""Corpus operators against brute-force versions, exact round trips and hand-made cases.

All texts, vectors and records are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import threading
import time
from collections import defaultdict
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from crease.llm import  repeated_text, revisits, token_files, vector_tree
from crease.llm.text import byte_level_encoder, tokenizer_file

VOCABULARY = tokenizer_file("byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, start long, quality string, node long"


def _documents(spark, texts, langs=None, sources=None):
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", len(t or ""), 7, 7, "x", 7) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdfglmnprst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = _prose(1, 300)
    words = base.split(" ")
    near = [" ".join(w if k != at else "changed" for k, w in enumerate(words)) for at in (5, 100, 200)]
    odd = [None, "", " \n\t", "one", "two words", "a" * 3000, "ab" * 500, "É ß 漢字 " * 40, "x y  z \n\n w"]
    return [base, base, *near, base.upper(), *odd, *(_prose(k, 30 * k) for k in range(2, 12)), _prose(99, 9000), base[500:900] + _prose(98, 40)]


def test_ids_equal_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "a", "bc", ".", ",", "'s", "1", "é", "\x1c", "\xa0", "　", " x", "<|endoftext|>", "漢"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    got = byte_level_encoder(VOCABULARY).encode(texts)
    assert [g.tolist() for g in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark, scratch_dir, texts):
    path = f"{scratch_dir}/tokens"
    token_files.write_token_files(_documents(spark, texts), VOCABULARY, 0, path)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_code_lengths_are_limited_and_as_good_as_huffman():
    counts = np.array([2**k for k in range(30)] + [0])
    lengths = token_files.limited_code_lengths(counts, 16).astype(int)
    assert lengths.max() <= 16 and lengths[-1] == 0
    assert sum(2.0 ** -n for n in lengths[:-1]) <= 1
    # These counts need at most 3 bits, so the limit costs nothing: 5*1 + 2*2 + 1*3 + 1*3.
    assert (token_files.limited_code_lengths(np.array([1, 2, 5, 1])) * [1, 2, 5, 1]).sum() == 15
    assert token_files.limited_code_lengths(np.array([0, 9])).tolist() == [0, 1]


def _components_by_force(sets):
    parent = list(range(len(sets)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return [find(i) for i in range(len(sets))]


def test_repeated_text_equals_brute_force(spark, texts):
    seen, expected = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(window)
        spans = len(re.findall(b"\1+", gone))
        expected.append((len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone, strict=True) if not g)))
    docs = _documents(spark, texts)
    rows = sorted(repeated_text.remove_repeated_text(docs).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == expected
    doubled = sorted(repeated_text.remove_repeated_text(docs.union(docs)).collect())
    assert doubled[::2] == rows and doubled[1::2] == rows


def test_repeated_text_leaves_little_shuffled_data_on_disk(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        paths = files.getAllFiles().mkString("\n").split("\n")
        return {p: os.path.getsize(p) for p in paths if "/shuffle_" in p and os.path.exists(p)}

    texts = [f"{_prose(k, 200)} {_prose(k % 9, 40)} {_prose(-k, 200)}" for k in range(100)]
    docs, before = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shuffled()
    repeated_text.remove_repeated_text(docs)
    deadline = time.time() + 20
    while (left := sum(size for path, size in shuffled().items() if path not in before)) > sum(map(len, texts)) / 4 and time.time() < deadline:
        time.sleep(0.1)
    assert left <= sum(map(len, texts)) / 4


def test_windows_of_many_phrases_take_turns(monkeypatch):
    shared = _prose(3, 30).encode()[:110]
    content = [b"%03d" % (k % 40) + shared + b"%03d" % (k % 7) for k in range(80)]
    table = pa.table({"doc_id": [k // 2 for k in range(80)], "start": [k % 2 * 500 for k in range(80)], "gram": [1] * 80, "content": content})
    at_once = repeated_text._settle_windows((0,), table)
    monkeypatch.setattr(repeated_text, "BATCH_WINDOWS", 100)
    monkeypatch.setattr(repeated_text, "HASHED_PHRASES", 7)
    in_turns = repeated_text._settle_windows((0,), table)
    windows = [sorted((d, s + k) for d, s, n in zip(*(t[c].to_pylist() for c in ("doc_id", "start", "windows")), strict=True) for k in range(n)) for t in (at_once, in_turns)]
    seen, expected = set(), []
    for k, data in enumerate(content):
        places = [(k // 2, k % 2 * 500 + i, data[i : i + 100]) for i in range(len(data) - 99)]
        expected += [p[:2] for p in places if p[2] in seen]
        seen.update(p[2] for p in places)
    assert windows == [expected, expected]


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[300:330] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1100, [0.0] * 8, 1), (1200, [math.nan] * 8, 1), (1300, [1.0, None] * 4, 1), (1400, [1.0], 1), rows[1]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = defaultdict(list)
    for r in vector_tree.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 600, 20):
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort([np.arange(600), distance]) if i != q][:10]
        assert len(found[q]) == 10
        assert all(distance[i] == pytest.approx(s, abs=1e-12) for i, s in found[q])
        hits += len(set(best) & {i for i, _ in found[q]})
    assert hits >= 0.9 * 300 and len(found) == 30
    assert [i for i, _ in found[0]] == list(range(300, 310))


def test_revisits_take_the_latest_earlier_response(spark):
    def record(n, kind, url, day, headers, payload=None, status=200):
        return (n, kind, url, datetime(2024, 1, day), status, headers, payload)

    rows = [
        record(1, "response", "http://A.example/x/", 1, {"ETag": '"1"', "Server": "s", "Date": "d1"}, "first"),
        record(2, "response", "https://a.example:443/x#top", 3, {"ETag": '"2"'}, "second"),
        record(3, "response", "http://a.example/x", 4, {}, None, 500),
        record(10, "revisit", "http://a.example/x?utm_source=f", 2, {"etag": 'W/"1"', "date": "d2", "server": "t"}),
        record(11, "revisit", "http://a.example/x", 3, {"etag": '"1"'}),
        record(12, "revisit", "http://a.example/x", 5, {"etag": '"1"'}),
        record(13, "revisit", "http://a.example/x", 1, {}),
        record(14, "revisit", None, 5, None),
    ]
    schema = "record_id long, record_type string, url string, captured_at timestamp, status int, headers map<string,string>, payload string"
    found = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.outcome, r.payload) for k, r in found.items()} == {
        10: ("resolved", "first"), 11: ("resolved", "first"), 12: ("changed", None), 13: ("missing", None), 14: ("missing", None),
    }
    assert found[10].headers == {"server": "s", "date": "d2", "etag": 'W/"1"'}


def test_far_vectors_get_all_their_neighbours(spark):
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(size=(300, 4)), 1000 * np.eye(4)])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    found = vector_tree.nearest_neighbours(vectors, F.col("vec_id") >= 290, recall=0.1).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {i: 10 for i in range(290, 304)}
