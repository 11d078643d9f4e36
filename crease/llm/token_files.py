"""Token ids of a corpus in compressed blocks, in document order.

Ids are written with a canonical Huffman code made from their counts over the whole corpus, with code
lengths of at most 16 bits. A block holds whole documents and a bit offset for every 256 ids, so blocks
decode independently, and within a block all these stretches decode side by side from one table.

A stored corpus is a folder with two Parquet tables. ``blocks``: part and block (their order), ids_before
(ids of earlier blocks in the part), doc_ids, n_tokens (per document), offsets (in bits) and bits.
``code``: one row, the code length of every id, which determines the canonical code.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from crease.llm.text import byte_level_encoder
from crease.session import new_output_path

MAX_BITS = 16
N_IDS = 1 << 16
STRETCH = 256
#: Ids that fill a block; a longer document has a block of its own.
BLOCK_IDS = 1 << 17
#: Documents tokenised at once: few, so that their words stay in the processor's cache.
BATCH = 64


def limited_code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code lengths of at most ``max_bits`` with the least total size (package-merge); 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids have no code of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    symbols = used[np.argsort(counts[used], kind="stable")]
    leaves = [(int(counts[s]), 1) for s in symbols]
    # Each level holds (weight, leaves among the items up to here); a package pairs two items of the level below.
    levels, packages = [], []
    for _ in range(max_bits):
        merged = list(heapq.merge(leaves, packages, key=lambda x: x[0]))
        levels.append([is_leaf for _, is_leaf in merged])
        packages = [(merged[k][0] + merged[k + 1][0], 0) for k in range(0, len(merged) - 1, 2)]
    take = 2 * len(symbols) - 2
    for level in reversed(levels):
        n_leaves = sum(level[:take])
        lengths[symbols[:n_leaves]] += 1
        take = 2 * (take - n_leaves)
    return lengths


class CanonicalCode:
    """Codes in the order of length and id, with a table that decodes any 16 bits at once."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, dtype=np.int64)
        used = np.flatnonzero(self.lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        span = 1 << (MAX_BITS - self.lengths[order])
        start = np.cumsum(span) - span
        self.codes = np.zeros(len(self.lengths), dtype=np.int64)
        self.codes[order] = start >> (MAX_BITS - self.lengths[order])
        self.symbol = np.zeros(1 << MAX_BITS, dtype="<u2")
        filled = np.repeat(order, span)
        self.symbol[: len(filled)] = filled

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the bit offset of every stretch."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        begins = ends - size
        n_words = int(ends[-1] if len(ids) else 0) // 32 + 2
        # A code lies within 64 bits from its 32-bit word on; codes share no bit, so adding them joins them.
        shifted = self.codes[ids].astype(np.uint64) << (64 - (begins & 31) - size).astype(np.uint64)
        word = begins >> 5
        high = np.bincount(word, weights=(shifted >> np.uint64(32)).astype(np.float64), minlength=n_words)
        low = np.bincount(word + 1, weights=(shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=n_words)
        return (high + low).astype(">u4").tobytes(), begins[::STRETCH]

    def decode(self, bits: bytes, offsets: np.ndarray, n_ids: int) -> np.ndarray:
        """The ids of a block; every step reads one id of each stretch."""
        data = np.frombuffer(bits, dtype=np.uint8).astype(np.uint32)
        triple = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        out = np.zeros((len(offsets), STRETCH), dtype="<u2")
        at, last = np.array(offsets, dtype=np.int64), 8 * len(triple) - 1
        for step in range(min(STRETCH, n_ids)):
            np.minimum(at, last, out=at)  # the last stretch may be shorter; what it reads beyond its end is cut off
            ids = self.symbol[(triple[at >> 3] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF]
            out[:, step] = ids
            at += self.lengths[ids]
        return out.reshape(-1)[:n_ids]


@lru_cache(maxsize=2)
def _code(lengths: bytes) -> CanonicalCode:
    return CanonicalCode(np.frombuffer(lengths, dtype=np.uint8))


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Write the ids of every document, each followed by ``end_id``, in ascending doc_id order to a new folder.

    A null or empty text has its end id alone. Rows with equal doc_id follow each other by their ids, a
    null doc_id comes first, and other columns are ignored. An empty table gives empty files.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType
    id_name, arrow_id = id_type.simpleString(), to_arrow_type(id_type)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, totals = byte_level_encoder(tokenizer_path), np.array([end_id], dtype="<u2").tobytes(), np.zeros(N_IDS, dtype=np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, BATCH):
                part = batch.slice(k, BATCH)
                ids = [i.tobytes() + end for i in encoder.encode(part.column(1).to_pylist())]
                totals += np.bincount(np.frombuffer(b"".join(ids), dtype="<u2"), minlength=N_IDS)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], names=["doc_id", "ids", "totals"])
        # Each task's last row says how often it met every id.
        yield pa.RecordBatch.from_arrays([pa.nulls(1, arrow_id), pa.nulls(1, pa.binary()), pa.array([totals.tobytes()], pa.binary())], names=["doc_id", "ids", "totals"])

    # Stored before they are sorted: sorting looks at its input twice.
    tokens_path, tokens_schema = new_output_path(spark, "document-ids"), f"doc_id {id_name}, ids binary, totals binary"
    docs.select("doc_id", "text").mapInArrow(tokenise, tokens_schema).write.option("compression", "zstd").parquet(tokens_path)
    stored = spark.read.schema(tokens_schema).parquet(tokens_path)
    tokens = stored.where("ids is not null").select("doc_id", "ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_IDS, dtype=np.int64)
        for batch in batches:
            for counted in batch.column(0):
                totals += np.frombuffer(counted.as_buffer(), dtype=np.int64)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(totals[seen])], names=["id", "n"])

    # At most 65,536 rows, whatever the size of the corpus.
    counts = np.zeros(N_IDS, dtype=np.int64)
    for row in stored.where("totals is not null").select("totals").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["id"]] = row["n"]
    lengths = limited_code_lengths(counts).tobytes()
    spark.createDataFrame([(bytearray(lengths),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part = _code(lengths), TaskContext.get().partitionId()
        block, before, size, doc_ids, texts = 0, 0, 0, [], []

        def done() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            bits, offsets = code.encode(ids)
            values = [part, block, before, doc_ids, list(map(len, texts)), offsets.tolist(), bits]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids, dtype="<u2"))
                size += len(texts[-1])
                if size >= BLOCK_IDS:
                    yield done()
                    block, before, size, doc_ids, texts = block + 1, before + size, 0, [], []
        if texts:
            yield done()

    names = ["part", "block", "ids_before", "doc_ids", "n_tokens", "offsets", "bits"]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(arrow_id), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    schema = f"part int, block int, ids_before long, doc_ids array<{id_name}>, n_tokens array<long>, offsets array<long>, bits binary"
    in_order = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    in_order.mapInArrow(encode, schema).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a stored corpus: doc_id, start (ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit, the end id included)."""
    lengths = bytes(spark.read.parquet(f"{path}/code").first()["lengths"])
    blocks = spark.read.parquet(f"{path}/blocks")
    id_type = blocks.schema["doc_ids"].dataType.elementType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _code(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                sizes = np.array(row["n_tokens"], dtype=np.int64)
                ids = code.decode(row["bits"], row["offsets"], int(sizes.sum()))
                ends = np.cumsum(sizes)
                texts = [t.astype("<u4").tobytes() for t in np.split(ids, ends[:-1])]
                columns = [pa.array(row["doc_ids"], to_arrow_type(id_type)), pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    # One row for each part, so the running total over parts is small.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("parts_before"))
    placed = blocks.join(parts, "part").select("doc_ids", "n_tokens", "offsets", "bits", (F.col("parts_before") + F.col("ids_before")).alias("start"))
    return placed.mapInArrow(decode, f"doc_id {id_type.simpleString()}, start long, n_tokens long, ids binary")
