"""Mining phrases whose words stand together more often than chance has it.

Frequent phrases are found by Toivonen's method. A sample of the documents proposes phrases; one pass over
all documents then counts these and their negative border exactly, that is every phrase that was not
proposed itself although its parts were. Where a border phrase turns out frequent, longer ones may have been
missed: further passes count what it opens up, until nothing new is frequent. So the sample decides how
much work there is, never the result.

Tasks know proposed phrases by a bitmap of fixed size. Phrases that share a bit with a proposed one are
counted too, which costs time and changes nothing. Phrases are told apart by 92 bits of hashes, and get
their text back at the end, when only frequent ones are left.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.hashing import StretchHashes
from crease.session import store_rows

#: Documents to draw for the sample, and the part of the expected count at which the sample proposes a phrase.
SAMPLE = 0.2
LOWERED = 0.75
#: Bits of the bitmap, as a power of two: 16 MB.
FILTER_BITS = 27
#: Bits that one row of the bitmap holds.
ROW_BITS = 15
#: Bytes of text handled at once, and counts held back before they leave a task; small, as workers share an executor's memory.
CHUNK = 400_000
MAX_HELD = 120_000

BREAK = re.compile(rb"[.,;:!?\x0a-\x0d]")
#: By byte: 0 in words, 1 between words, 2 between pieces that no phrase crosses.
CLASSES = np.zeros(256, dtype=np.uint8)
CLASSES[list(b" \t")] = 1
CLASSES[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

#: A phrase's name: a hash of 64 bits, and 28 bits of a second one with its size and whether its key was in the bitmap.
#: The tag thus fills four bytes; the zeros above them hardly take room in a shuffle.
COUNTS = "key long, tag long, count long"
SIZE = "int(shiftright(tag, 1) & 7)"
KNOWN = "tag & 1 = 1"
#: Phrases that a task remembers having named.
NAMED_BITS = 21


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, joined to chunks; very long ones are cut where no phrase can be."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data, begin = memoryview(text.as_buffer()), 0
            while begin <= len(data):
                cut = BREAK.search(data, begin + CHUNK) if len(data) - begin > CHUNK else None
                end = cut.start() if cut else len(data)
                held.setdefault(lang, []).append(data[begin:end])
                sizes[lang] = sizes.get(lang, 0) + end - begin
                if sizes[lang] >= CHUNK:
                    yield lang, b"\n".join(held.pop(lang))
                    del sizes[lang]
                begin = end + 1
        for lang, parts in held.items():
            yield lang, b"\n".join(parts)


class Words:
    """The words of a chunk with one space between them, and the hashes of phrases in it."""

    def __init__(self, lang: str, text: bytes):
        data = np.frombuffer(text.translate(LOWER), dtype=np.uint8)
        classes = CLASSES[data]
        inside = np.concatenate([[False], classes == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        keep = inside[1:-1] | inside[:-2]
        self.text = np.where(inside[1:-1], data, np.uint8(32))[keep]
        self.starts = np.concatenate([[0], np.cumsum(last - first + 1)[:-1]]).astype(np.int64)[: len(first)]
        self.ends = self.starts + last - first
        self.piece = np.searchsorted(np.flatnonzero(classes == 2), first)
        #: Added to all hashes, so that each language counts its own phrases; alone, it stands for all its words.
        self.salt = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=16).digest(), dtype=np.uint64)
        self.hashes = [StretchHashes(self.text, which) for which in range(2)]

    def keys(self, at: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        return self.hashes[which].of(self.starts[at], self.ends[at + size - 1]) ^ self.salt[which]

    def whole(self, at: np.ndarray, size: int) -> np.ndarray:
        """Those of the phrases that begin at these words and lie in one piece."""
        at = at[at <= len(self.starts) - size]
        return at[self.piece[at] == self.piece[at + size - 1]]


def _packed(bitmap: np.ndarray) -> bytes:
    """A bitmap as it travels to the tasks: mostly zeros, so compressed."""
    return pa.compress(bitmap.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 1 << (FILTER_BITS - 3), "zstd"), dtype=np.uint8)


def _passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _tags(check: np.ndarray, size: int, known: np.ndarray) -> np.ndarray:
    return (check >> np.uint64(36) << np.uint64(4)) | np.uint64(size << 1) | known.astype(np.uint64)


def _summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Rows of key, tag and count, added up over equal phrases."""
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    rows = np.argsort(columns[0])
    key, tag, count = (c[rows] for c in columns)
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (tag[1:] != tag[:-1])
    first = np.flatnonzero(new)
    return key[first], tag[first], np.add.reduceat(count, first) if len(first) else count


def _count_phrases(docs: DataFrame, sizes: range, bitmap: np.ndarray, counted: np.ndarray | None = None) -> DataFrame:
    """Exact counts of phrases of these sizes whose parts are in ``bitmap``, without those counted for an earlier one.

    A phrase's parts are all its words but the last, and all but the first. Single words and, as size 0, the
    words of a language altogether have no parts; the first pass counts them. ``known``: in the bitmap itself.
    """
    context = docs.sparkSession.sparkContext
    shared, before = context.broadcast(_packed(bitmap)), None if counted is None else context.broadcast(_packed(counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        proposed, earlier = _unpacked(shared.value), None if before is None else _unpacked(before.value)
        for lang, text in _texts(batches):
            words = Words(lang, text)
            n = len(words.starts)
            if not n:
                continue
            if 1 in sizes and earlier is None:
                held.append((words.salt[:1], _tags(words.salt[1:], 0, np.ones(1)), np.array([n])))
            open_now = open_before = np.ones(n + 1, dtype=bool)
            for size in range(1, sizes[-1] + 1):
                at = words.whole(np.flatnonzero(open_now[:-1] & open_now[1:]), size)
                if not len(at):
                    break
                keys = words.keys(at, size)
                known = _passes(proposed, keys)
                if earlier is not None:
                    old = open_before[at] & open_before[at + 1]
                    open_before = np.zeros(n + 1, dtype=bool)
                    open_before[at[old & _passes(earlier, keys)]] = True
                    new = ~old
                else:
                    new = np.ones(len(at), dtype=bool)
                open_now = np.zeros(n + 1, dtype=bool)
                open_now[at[known]] = True
                if size in sizes and new.any():
                    tags = _tags(words.keys(at[new], size, 1), size, known[new])
                    held.append(_summed([(keys[new], tags, np.ones(len(tags), dtype=np.int64))]))
                    n_held += len(held[-1][0])
            if n_held > MAX_HELD:
                held = [_summed(held)]
                n_held = len(held[0][0])
                if n_held > MAX_HELD // 2:
                    yield _batch(held[0])
                    held, n_held = [], 0
        if held:
            yield _batch(_summed(held))

    rows = docs.mapInArrow(count, COUNTS)
    return rows.groupBy("key", "tag").agg(F.sum("count").alias("count"))


def _batch(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["key", "tag", "count"])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bitmap of these phrases' keys, put together from rows of 4 KB."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    rows = phrases.groupBy(F.shiftright(slot, ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << ROW_BITS) - 1)).alias("bits"))
    bitmap = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    width = 1 << (ROW_BITS - 3)
    for row in rows.toLocalIterator():
        bitmap[row["row"] * width : (row["row"] + 1) * width] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap


def _names(docs: DataFrame, frequent: np.ndarray, left: DataFrame, max_words: int) -> DataFrame:
    """key, check, lang and phrase of the phrases left to name that these documents hold; ``frequent`` is the bitmap of all."""
    context = docs.sparkSession.sparkContext
    shared, wanted = context.broadcast(_packed(frequent)), context.broadcast(_packed(_bitmap(left)))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, unnamed = _unpacked(shared.value), _unpacked(wanted.value)
        named = np.zeros(1 << NAMED_BITS, dtype=np.uint64)
        named[0] = ~named[0]  # no key that belongs there
        for lang, text in _texts(batches):
            words = Words(lang, text)
            found = [(words.salt[:1], words.salt[1:], [""])]
            is_open = np.ones(len(words.starts) + 1, dtype=bool)
            for size in range(1, max_words + 1):
                at = words.whole(np.flatnonzero(is_open[:-1] & is_open[1:]), size)
                keys = words.keys(at, size)
                passed = _passes(bitmap, keys)
                at, keys = at[passed], keys[passed]
                is_open = np.zeros(len(words.starts) + 1, dtype=bool)
                is_open[at] = True
                asked = _passes(unnamed, keys)
                at = at[asked]
                keys, first = np.unique(keys[asked], return_index=True)
                slots = keys >> np.uint64(64 - NAMED_BITS)
                new = named[slots] != keys
                named[slots[new]] = keys[new]
                at = at[first[new]]
                places = zip(words.starts[at].tolist(), words.ends[at + size - 1].tolist(), strict=True)
                found.append((keys[new], words.keys(at, size, 1), [words.text[b:e].tobytes().decode() for b, e in places]))
            keys, checks = (np.concatenate([f[k] for f in found]) for k in range(2))
            texts = pa.array([t for f in found for t in f[2]], pa.string())
            arrays = [pa.array(keys.view(np.int64)), pa.array((checks >> np.uint64(36)).view(np.int64)), pa.array([lang] * len(keys), pa.string()), texts]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "check", "lang", "phrase"])

    names = docs.mapInArrow(name, "key long, check long, lang string, phrase string")
    return names.groupBy("key", "check").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))


def _named(parts: list[DataFrame], frequent: DataFrame, max_words: int) -> DataFrame:
    """lang, phrase, size and count of the frequent phrases; the phrase of size 0 is empty.

    ``parts`` are documents from few to all. The first ones hold most frequent phrases, so the many tasks over
    all documents have few left to name, instead of each naming all that it meets.
    """
    counts = left = frequent.select("key", F.shiftright("tag", 4).alias("check"), F.expr(SIZE).alias("size"), "count")
    bitmap, names = _bitmap(frequent), None
    for part in parts:
        found = store_rows(_names(part, bitmap, left, max_words).join(left.select("key", "check"), ["key", "check"], "left_semi"), "phrase-names")
        names = found if names is None else names.union(found)
        left = left.join(found, ["key", "check"], "left_anti")
        if left.isEmpty():
            break
    return counts.join(names, ["key", "check"]).select("lang", "phrase", "size", "count")


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, sample: float = SAMPLE, seed: int = 7) -> DataFrame:
    """lang, phrase, size and count of every phrase of up to ``max_words`` words that occurs ``min_count`` times.

    Phrases lie within pieces of text between punctuation marks or line breaks, are counted per language with
    overlaps, and have A-Z in lower case and one space between words. The empty phrase, of size 0, is there
    for every language that has words, whatever their number; its count is that of all its words.
    A null lang is ``und``, a null text empty; other columns are ignored, and each of several equal rows counts.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    drawn = store_rows(texts.sample(sample, seed), "phrase-sample")
    bitmap = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    least = max(2, min_count * sample * LOWERED)
    for size in range(1, max_words):
        proposed = _count_phrases(drawn, range(size, size + 1), bitmap).where(f"{SIZE} = {size} and count >= {least}")
        bitmap |= _bitmap(store_rows(proposed, "proposed-phrases"))

    wanted = f"count >= {min_count} or {SIZE} = 0"
    found = store_rows(_count_phrases(texts, range(1, max_words + 1), bitmap).where(wanted), "frequent-phrases")
    frequent = found
    while True:
        missed = found.where(f"{SIZE} < {max_words} and not {KNOWN}")
        if missed.isEmpty():
            return _named([drawn.sample(0.1, seed), drawn, texts], frequent, max_words)
        counted, bitmap = bitmap, bitmap | _bitmap(missed)
        found = store_rows(_count_phrases(texts, range(2, max_words + 1), bitmap, counted).where(wanted), "frequent-phrases")
        frequent = frequent.union(found)


def mine_collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, most: int = 2000, sample: float = SAMPLE) -> DataFrame:
    """Each language's ``most`` strongest phrases of two words or more: lang, rank, phrase, a, l, r, n and score.

    A phrase that occurs ``a`` times is cut in two where that makes it least surprising: with parts that
    occur l and r times among n words, its score is 1000 * a * n / (l * r), rounded down. Phrases that only
    occur inside one longer phrase are left out. See :func:`frequent_phrases` for how phrases are counted.
    """
    named = store_rows(frequent_phrases(docs, min_count, max_words, sample), "named-phrases")
    phrases = named.where("size >= 2")
    words = F.split("phrase", " ")

    longer = phrases.where("size >= 3")
    inner = F.explode(F.array(F.array_join(F.slice(words, 2, F.col("size")), " "), F.array_join(F.slice(words, 1, F.col("size") - 1), " ")))
    covered = longer.select("lang", inner.alias("phrase"), "count")
    candidates = phrases.join(covered, ["lang", "phrase", "count"], "left_anti")

    cuts = candidates.select("lang", "phrase", "size", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.array_join(F.slice(words, 1, F.col("cut")), " ")).withColumn("right", F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " "))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(named.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    cuts = cuts.join(named.where("size = 0").select("lang", F.col("count").alias("n")), "lang")
    score = F.expr("(1000 * cast(a as decimal(16, 0)) * n) div (cast(l as decimal(19, 0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
