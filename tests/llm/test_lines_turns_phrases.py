"""Shared lines, conversation repair and phrase mining against brute-force versions.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from crease.llm import collocations, conversation_repair, repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}
#: Extra columns bear names that the operators use themselves.
EXTRA = "line long, key string, n_dropped long, size long, a long"
WORDS = "the cat sat on a mat É straße 漢字 New York".split(" ")


def _documents(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2, 3, 4) for r in rows], f"doc_id long, lang string, text string, {EXTRA}").repartition(3)


def _line_texts():
    rng = random.Random(4)
    common = [f"This line number {k} stands in many documents" for k in range(6)]
    texts = [None, "", "\n\n", "  THIS LINE NUMBER 0 STANDS IN MANY DOCUMENTS \r\nshort\nshort", f"{common[1]}\n" * 200 + "end"]
    for k in range(40):
        lines = [rng.choice([*common, "", "short line", f"A line that only document {k} holds"]) for _ in range(rng.randint(1, 150))]
        texts.append("\n".join(lines))
    return texts


@pytest.mark.parametrize("common", [0.001, 0.19, 0.5])
def test_shared_lines_stay_in_the_last_document_only(spark, common):
    texts = _line_texts()
    rows = [(i, "en", t) for i, t in enumerate(texts)]
    docs = _documents(spark, [*rows, rows[7]])

    def key(line):
        return line.strip(SPACE).translate(LOWER)

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    expected = []
    for i, _, text in [*rows, rows[7]]:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    marks = repeated_lines.mark_repeated_lines(docs, common=common)
    got = repeated_lines.drop_marked_lines(docs, marks).collect()
    # The repeated row loses its lines twice over, so only its first copy's count is compared.
    assert sorted((r.doc_id, r.n_lines, r.kept) for r in got) == sorted((i, n, kept) for i, n, _, kept in expected)
    assert {(r.doc_id, r.n_dropped) for r in got} == {(i, dropped) for i, _, dropped, _ in expected}


def test_lines_of_an_empty_table(spark):
    docs = _documents(spark, []).where("false")
    assert repeated_lines.drop_marked_lines(docs, repeated_lines.mark_repeated_lines(docs)).collect() == []


def _turns():
    rng = random.Random(5)
    rows = []
    for conv_id in [None, *range(120)]:
        for turn in range(rng.randint(0, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = rng.choice(["Well.", "Well.", "Is it so?", f"Turn {turn}!", "broken off", " \n", "", None, "Done.  "])
            rows.append((conv_id, rng.choice([turn, turn, turn + 3, None]), role, text, 1, "x"))
    return rows


def _cheapest_repair(turns):
    """Least cost, edits and repaired turns, by search over all edits; states are the last role's initial."""
    awaited, roles = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, out = heapq.heappop(queue)
        if at == len(turns) and state in ("", "a"):
            return cost, edits, out
        if (at, state) in done:
            continue
        done.add((at, state))
        role = awaited[state]
        heapq.heappush(queue, (cost + 3, edits + "I", at, role, (*out, (roles[role], ""))))
        if at < len(turns):
            must_go, broken, own, text = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, state, out))
            if not must_go:
                heapq.heappush(queue, (cost + 3 + 3 * broken, edits + "R", at + 1, role, (*out, (roles[role], text))))
                if own[:1] == role or (own[:1] == "s" and state == ""):
                    heapq.heappush(queue, (cost + 3 * broken, edits + "K", at + 1, own[0], (*out, (own, text))))


def test_conversations_get_the_cheapest_repair(spark):
    rows = _turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step long, edit string").repartition(4)
    named = spark.createDataFrame([(None,), *((i,) for i in range(125))], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.report_repairs(turns, named).collect()}
    assert len(got) == 126
    for conv_id, report in got.items():
        own = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text, *_ in rows if c == conv_id)
        faults, seen, marked = Counter(), set(), []
        for _, _, role, text in own:
            end = text.rstrip(SPACE)
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults[fault] += 1
            marked.append((fault in ("blank", "duplicate"), fault == "truncated", role, text))
        numbers = [t for known, t, _, _ in own if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum((a[2][:1] + b[2][:1]) not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, edits, repaired = _cheapest_repair(marked)
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert report == (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())


def test_edits_of_a_conversation_longer_than_a_batch(spark):
    rows = [(7, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(5000) if t != 2500]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    edits = sorted(conversation_repair.repair_conversations(turns).collect(), key=lambda r: r.step)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "".join(r.edit for r in edits) == "K" * 2500 + "I" + "K" * 2499
    assert (edits[2500].new_role, edits[2500].text) == ("user", None)


def _collocations_by_force(rows, min_count, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        found = {p: c for p, c in found.items() if c >= min_count}
        scored = []
        for phrase, a in found.items():
            words = phrase.split(" ")
            if len(words) < 2 or any(c >= a and p != phrase and f" {phrase} " in f" {p} " for p, c in found.items()):
                continue
            parts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((1000 * a * totals[lang] // (x * y), k) for k, (x, y) in enumerate(parts))
            scored.append((-score, -a, phrase.encode(), *parts[k]))
        for rank, (score, a, phrase, x, y) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, x, y, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_collocations_do_not_depend_on_the_sample(spark, monkeypatch, sample):
    monkeypatch.setattr(collocations, "CHUNK", 500)
    rng = random.Random(6)
    rows = [(0, "en", None), (1, None, ""), (2, "en", " .,\t\n")]
    for i in range(3, 90):
        words = [rng.choice([*WORDS, "new york", "new\t  york city", "a a a a a a", "end.", "so, "]) for _ in range(rng.randint(1, 60))]
        rows.append((i, rng.choice(["en", "de", None]), rng.choice([" ", "  "]).join(words)))
    rows.append((90, "en", " ".join(WORDS) * 3 + "," + " ".join(WORDS * 40)))
    got = collocations.mine_collocations(_documents(spark, rows), min_count=9, most=40, sample=sample).collect()
    assert sorted(map(tuple, got)) == _collocations_by_force(rows, 9, 40)


def test_collocations_of_an_empty_table(spark):
    assert collocations.mine_collocations(_documents(spark, []).where("false")).collect() == []
