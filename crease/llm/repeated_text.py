"""Removing byte strings that a corpus has held before, by parsing it into phrases.

Rolling-hash triggers cut each text into phrases: every window of MATCH bytes belongs to the position in
it where a short gram has the smallest hash, and a phrase is a run of windows that belong to one position.
Equal windows find their trigger at the same place, so repeated passages give equal phrases. The
dictionary of distinct phrases settles whole phrases at once: all but the first occurrence of a phrase
(with the bytes that its last window reaches) are repeats. Where different phrases share a trigger, as at
the edges of a repeated passage, their bytes are brought together and their windows put in corpus order one
by one. Equal windows have equal triggers, so the bytes of each phrase travel once and not with every window.

A full suffix order of the corpus isn't needed: windows are compared to a depth of MATCH bytes only, and
to that depth equal hashes stand for neighbours in the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.hashing import StretchHashes
from crease.session import store_rows

MATCH = 100
GRAM = 32
#: Long texts are parsed in parts of this many windows; positions within a part fit 20 bits.
PART = (1 << 20) - 2 * MATCH
POSITION = np.uint64((1 << 20) - 1)
#: Bytes of text whose phrases, one for about 35 bytes, are settled together.
GROUP_BYTES = 8_000_000
#: Phrases, about 35 windows each, whose windows are hashed together.
HASHED_PHRASES = 5_000
#: Windows that are put in order together; more of them take turns by their hash.
BATCH_WINDOWS = 2_000_000

PHRASE = "doc_id long, start long, windows long, gram long, phrase long, repeat boolean"
FIELDS = ["doc_id", "start", "windows", "gram", "phrase", "repeat"]


def phrases(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of a text's bytes: each phrase's first window, number of windows, gram hash and content hash."""
    found = []
    for begin in range(0, len(data) - MATCH + 1, PART):
        part = data[begin : begin + PART + MATCH - 1]
        hashes = StretchHashes(part)
        at = np.arange(len(part) - GRAM + 1)
        grams = hashes.of(at, at + GRAM)
        # The smallest hash in a window, the rightmost among equals, found by doubling the width looked at.
        keys = (grams & ~POSITION) | (POSITION - at.astype(np.uint64))
        width, wanted = 1, MATCH - GRAM + 1
        while 2 * width <= wanted:
            keys = np.minimum(keys[:-width], keys[width:])
            width *= 2
        keys = np.minimum(keys[: len(keys) - (wanted - width)], keys[wanted - width :])
        trigger = (POSITION - (keys & POSITION)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        windows = np.diff(np.append(first, len(trigger)))
        content = hashes.of(first, first + windows + MATCH - 1)
        found.append((first + begin, windows, grams[trigger[first]].view(np.int64), content.view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, dtype=np.int64),) * 4


def _equals_last(columns: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Whether each of ``rows`` equals the one before it in all columns."""
    equal = np.ones(len(rows), dtype=bool)
    equal[:1] = False
    for column in columns:
        equal[1:] &= column[rows][1:] == column[rows][:-1]
    return equal


def _joined_runs(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge runs of windows that follow each other in one document."""
    rows = np.lexsort([start, doc])
    doc, start, windows = doc[rows], start[rows], windows[rows]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != (start + windows)[:-1])
    first = np.flatnonzero(new)
    return doc[first], start[first], np.add.reduceat(windows, first) if len(first) else windows


def _table(columns: list[np.ndarray]) -> pa.RecordBatch:
    types = [pa.int64()] * 5 + [pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=FIELDS)


def _split(columns: list[np.ndarray]) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Merged runs of all later copies of these phrases, and the rows of the first ones, by gram."""
    doc, start, windows, gram, phrase = columns
    rows = np.lexsort([start, doc, phrase, gram])
    rows = rows[~_equals_last([gram, phrase, doc, start], rows)]  # a repeated row is no second place
    later = _equals_last([gram, phrase], rows)
    return _joined_runs(*(c[rows[later]] for c in (doc, start, windows))), rows[~later]


def _dictionary(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The first of all equal phrases found so far, and merged runs of the others."""
    (doc, start, windows), firsts = _split(columns)
    firsts.sort()  # neighbours in a document compress better on their way to other tasks
    yield _table([*(c[firsts] for c in columns), np.zeros(len(firsts), dtype=bool)])
    # Copies found here go on as they are; their document spreads them over the tasks.
    yield _table([doc, start, windows, doc, np.zeros_like(doc), np.ones(len(doc), dtype=bool)])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc_id, text in zip(batch.column(0).to_numpy(), batch.column(1), strict=True):
            columns = phrases(np.frombuffer(text.as_buffer(), dtype=np.uint8))
            found.append((np.full(len(columns[0]), doc_id, dtype=np.int64), *columns))
        if found:
            yield from _dictionary([np.concatenate(c) for c in zip(*found, strict=True)])


def _settle(key: tuple, table: pa.Table) -> pa.Table:
    """Runs of repeated windows, and as ``repeat`` = false the phrases that share a gram with a different phrase."""
    known = table.filter(table["repeat"])
    columns = [table.filter(pc.invert(table["repeat"]))[c].to_numpy() for c in FIELDS[:5]]
    (doc, start, windows), firsts = _split(columns)
    doc, start, windows = (np.concatenate([x, known[c].to_numpy()]) for x, c in zip((doc, start, windows), FIELDS, strict=False))
    gram = columns[3][firsts]  # in order, as phrases are sorted by gram
    shared = np.zeros(len(gram), dtype=bool)
    shared[1:] = gram[1:] == gram[:-1]
    shared[:-1] |= shared[1:]
    open_rows = firsts[shared]
    none, yes = np.zeros_like(doc), np.ones(len(doc), dtype=bool)
    return pa.Table.from_batches([_table([doc, start, windows, none, none, yes]), _table([*(c[open_rows] for c in columns), ~np.ones(len(open_rows), dtype=bool)])])


def _phrase_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the windows of the given phrases of a document cover."""
    for batch in batches:
        for doc_id, text, found in zip(*batch.columns, strict=True):
            data = text.as_py()
            start, count, gram = (found.values.field(k) for k in range(3))
            content = [data[s : s + n + MATCH - 1] for s, n in zip(start.to_pylist(), count.to_pylist(), strict=True)]
            doc = pa.array(np.full(len(start), doc_id.as_py()))
            yield pa.RecordBatch.from_arrays([doc, start, gram, pa.array(content, pa.binary())], names=["doc_id", "start", "gram", "content"])


def _window_hashes(content: list[bytes]) -> tuple[np.ndarray, ...]:
    """Of every window in some phrases: the phrase's number, its place there, and two hashes, 96 bits in all."""
    sizes = np.array([len(c) for c in content])
    count = sizes - MATCH + 1
    phrase = np.repeat(np.arange(len(content), dtype=np.int32), count)
    place = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(sizes) - sizes, count) + place
    data = np.frombuffer(b"".join(content), dtype=np.uint8)
    first, second = (StretchHashes(data, k).of(at, at + MATCH) for k in range(2))
    return phrase, place.astype(np.int32), first, (second >> np.uint64(32)).astype(np.uint32)


def _settle_windows(key: tuple, table: pa.Table) -> pa.Table:
    """Runs of windows that an earlier phrase has too."""
    doc, start = (table[c].to_numpy() for c in ("doc_id", "start"))
    rows = np.lexsort([start, doc])
    rows = rows[~_equals_last([doc, start], rows)]  # a repeated row is no second place
    doc, start, content = doc[rows], start[rows], table["content"].take(pa.array(rows)).to_pylist()
    n_windows = sum(map(len, content)) - (MATCH - 1) * len(content)
    turns = n_windows // BATCH_WINDOWS + 1
    repeats = []
    for turn in range(turns):
        found = []
        for begin in range(0, len(content), HASHED_PHRASES):
            phrase, place, first, second = _window_hashes(content[begin : begin + HASHED_PHRASES])
            mine = first % np.uint64(turns) == turn
            found.append([c[mine] for c in (phrase + np.int32(begin), place, first, second)])
        phrase, place, first, second = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort([second, first])  # keeps equal windows in corpus order
        later = order[_equals_last([first, second], order)]
        repeats.append((phrase[later], place[later]))
    phrase, place = (np.concatenate(c) for c in zip(*repeats, strict=True))
    runs = _joined_runs(doc[phrase], start[phrase] + place, np.ones(len(phrase), dtype=np.int64))
    return pa.table(dict(zip(FIELDS, runs, strict=False)))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the bytes of its repeated windows."""
    for batch in batches:
        sizes, removed, spans, texts = [], [], [], []
        for text, runs in zip(*batch.columns[1:], strict=True):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            if runs.is_valid:
                start, count = (runs.values.field(k).to_numpy() for k in range(2))
                np.add.at(edges, start, 1)
                np.add.at(edges, start + count + MATCH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            texts.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(texts, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _by_document(found: DataFrame, *columns: str) -> DataFrame:
    return found.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("found"))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the bytes left) for every row of ``docs``.

    A byte goes if some string of 100 bytes that covers it also starts earlier in the corpus: in a document
    with a smaller doc_id, or further ahead in the same one. Strings don't reach across documents and are
    judged on the input. doc_id is an integer that names one text: equal rows count as one document, and
    rows without a doc_id are neither compared nor cut. A null text is empty. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    named = texts.where("doc_id is not null")
    parsed = named.mapInArrow(_parse, PHRASE)
    n_bytes = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("gram"), F.lit(n_bytes // GROUP_BYTES + 1)).alias("part")
    settled = store_rows(parsed.groupBy(part).applyInArrow(_settle, PHRASE), "repeated-phrases")
    shared = named.join(_by_document(settled.where("not repeat"), "start", "windows", "gram"), "doc_id")
    shared = shared.mapInArrow(_phrase_bytes, "doc_id long, start long, gram long, content binary")
    single = store_rows(shared.groupBy(part).applyInArrow(_settle_windows, "doc_id long, start long, windows long"), "repeated-windows")
    runs = _by_document(settled.where("repeat").select(*single.columns).union(single), "start", "windows")
    return texts.join(runs, "doc_id", "left").mapInArrow(_kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
