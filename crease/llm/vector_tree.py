"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and sorts every vector into a leaf. A query walks the tree best
bin first: a priority queue holds the branches seen, and the one with the nearest centre is opened next,
so leaves come in the order in which neighbours are likely. How many leaves a query visits is widened
until calibration queries, whose true neighbours are found by comparing them with all vectors, reach the
wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import new_output_path

BRANCHES = 8
#: Vectors that the tree is fitted on, and queries that set the number of leaves to visit, at most.
SAMPLE_VECTORS, CALIBRATION_QUERIES = 20_000, 200
#: Wanted vectors in a leaf; with the sample, this bounds the number of leaves.
LEAF_VECTORS = 500
#: Vectors, and queries that meet them, compared in one group: neighbouring leaves together, or part of a large leaf.
BLOCK_VECTORS, BLOCK_QUERIES = 4000, 10_000
#: Queries in one matrix product.
QUERIES_AT_ONCE = 500
SEED = 11


@dataclass
class Node:
    """Centres of a node's branches, and for each branch a node or a leaf number."""

    centres: np.ndarray
    branches: list[Node | int] = field(default_factory=list)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _k_means(vectors: np.ndarray, k: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centres = np.unique(vectors[np.random.default_rng(SEED).permutation(len(vectors))[:k]], axis=0)
    for _ in range(rounds):
        own = _nearest(vectors, centres)
        used = np.unique(own)
        centres = np.stack([vectors[own == c].mean(axis=0) for c in used])
    return centres, _nearest(vectors, centres)


class VectorTree:
    """A k-means tree over a sample, with leaves of at most ``leaf_sample`` sample vectors where they can be told apart."""

    def __init__(self, sample: np.ndarray, leaf_sample: int):
        self.n_leaves = 0
        self.root = self._grow(sample, leaf_sample)

    def _grow(self, vectors: np.ndarray, leaf_sample: int) -> Node | int:
        if len(vectors) > leaf_sample:
            centres, own = _k_means(vectors, BRANCHES)
            if len(centres) > 1 and len(np.unique(own)) > 1:
                return Node(centres, [self._grow(vectors[own == c], leaf_sample) for c in range(len(centres))])
        self.n_leaves += 1
        return self.n_leaves - 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf under the nearest centre of every level."""
        leaves = np.zeros(len(vectors), dtype=np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, Node):
                own = _nearest(vectors[rows], node.centres)
                todo += [(branch, rows[own == c]) for c, branch in enumerate(node.branches)]
            else:
                leaves[rows] = node
        return leaves

    def leaves_by_promise(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue, n = [(0.0, 0, self.root)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if not isinstance(node, Node):
                yield node
                continue
            for distance, branch in zip(((node.centres - vector) ** 2).sum(axis=1).tolist(), node.branches, strict=True):
                n += 1
                heapq.heappush(queue, (distance, n, branch))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column).astype(np.float64) if len(column) else np.empty((0, 0))


def _closest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, met: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and distances of the k nearest vectors, ties to the smaller id.

    ``met`` tells which vectors each query may find. One matrix product for many queries picks the vectors
    that can be among the nearest; their distances are then computed from the differences.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        norms = (vectors**2).sum(axis=1)
        for begin in range(0, len(queries), QUERIES_AT_ONCE):
            part = queries[begin : begin + QUERIES_AT_ONCE]
            rough = norms - 2 * part @ vectors.T
            rounding = 1e-9 * (norms.max(initial=0) + (part**2).sum(axis=1))
            for number, query in enumerate(part):
                open_to = np.arange(len(ids)) if met is None else np.flatnonzero(met[begin + number])
                if len(open_to) > k and np.isfinite(rounding[number]):
                    own = rough[number, open_to]
                    open_to = open_to[own <= np.partition(own, k - 1)[k - 1] + rounding[number]]
                distances = np.sqrt(((vectors[open_to] - query) ** 2).sum(axis=1))
                nearest = np.lexsort([ids[open_to], distances])[:k]
                yield open_to[nearest], distances[nearest]


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(held: dict[int, int]) -> dict[int, tuple[int, int]]:
    """First block and number of blocks of each leaf; leaves follow each other in the tree, so neighbours share a block."""
    blocks, block, size = {}, 0, 0
    for leaf in sorted(held):
        if size and size + held[leaf] > BLOCK_VECTORS:
            block, size = block + 1, 0
        n = max(1, -(-held[leaf] // BLOCK_VECTORS))
        blocks[leaf] = (block, n)
        block, size = (block + n, 0) if n > 1 else (block, size + held[leaf])
    return blocks


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's ``k`` nearest vectors by Euclidean distance, nearest first.

    ``vectors`` has vec_id and embedding; queries are its rows where ``is_query`` holds. A query's own row
    is no candidate, ties go to the smaller vec_id, and fewer candidates give fewer rows. Vectors that
    are null, zero or hold null, NaN or infinite components take no part, nor do those of another length
    than most. Equal vectors are compared once, however many rows share them, and found under all their
    ids. Rows repeated with one vec_id count once. Distances are exact; ``recall`` is the share of true
    neighbours that the calibration queries reach. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    code = [F.xxhash64("embedding").alias("code"), F.xxhash64(F.lit(1), "embedding").alias("code2")]
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (length["n"] if length else 0))
    rows = rows.select("vec_id", "embedding", is_query.alias("is_query"), *code)

    # A vector's k + 1 smallest ids are all that any query can need of its copies; each task keeps no more.
    by_code = Window.partitionBy("code", "code2").orderBy("vec_id")
    first_ids = rows.select("vec_id", "code", "code2").distinct().withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1)
    first_ids = first_ids.groupBy("code", "code2").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    content = rows.groupBy("code", "code2").agg(F.first("embedding").alias("embedding"), F.max("is_query").alias("asked"))
    points = _stored(content.join(first_ids, ["code", "code2"]).select(F.col("ids")[0].alias("point"), "ids", "embedding", "asked", "code", "code2"), "distinct-vectors")
    n_points = points.count()

    def drawn(df: DataFrame, n: int, seed: int) -> pd.DataFrame:
        """A bounded sample, the same in every run."""
        return df.select("point", "embedding").orderBy(F.xxhash64("point", F.lit(seed)), "point").limit(n).toPandas()

    sample = _matrix(drawn(points, SAMPLE_VECTORS, SEED)["embedding"])
    tree = VectorTree(sample, max(BRANCHES, round(LEAF_VECTORS * len(sample) / max(n_points, 1))))

    def sort_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaf_of(_matrix(batch.column("embedding")))))

    placed = _stored(points.mapInArrow(sort_in, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema) + ", leaf long"), "vectors-by-leaf")
    asked = drawn(points.where("asked"), CALIBRATION_QUERIES, SEED + 1)
    visits = _visits_for(recall, tree, placed, asked, k) if len(asked) else 1

    # One number per leaf, and the tree has no more leaves than its sample has vectors.
    held = {row["leaf"]: row["count"] for row in placed.groupBy("leaf").count().toLocalIterator()}
    blocks = _blocks(held)

    def visited(query: np.ndarray) -> dict[int, list[int]]:
        """The most promising leaves by block: as many as calibrated, and on until they hold k others."""
        leaves, found, by_block = 0, 0, {}
        for leaf in tree.leaves_by_promise(query):
            if leaves >= visits and found > k:
                break
            leaves += 1
            found += held.get(leaf, 0)
            if leaf in blocks:
                first, n = blocks[leaf]
                for block in range(first, first + n):
                    by_block.setdefault(block, []).append(leaf)
        return by_block

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(_matrix(batch.column("embedding"))):
                by_block = visited(query)
                asker = batch.take(pa.array([row] * len(by_block), pa.int64()))
                columns = [*asker.columns, pa.array(list(by_block), pa.int64()), pa.array(list(by_block.values()), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["point", "embedding", "block", "leaves"])

    embedding_type = points.schema["embedding"].dataType.simpleString()
    id_type = points.schema["point"].dataType.simpleString()
    probes = placed.where("asked").select("point", "embedding").mapInArrow(probe, f"point {id_type}, embedding {embedding_type}, block long, leaves array<long>")
    probes = _stored(probes, "queries-by-block")
    # Where many queries meet a block, they are dealt over several groups, each with the block's vectors.
    groups = probes.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("groups"))
    probes = probes.join(groups, "block").withColumn("part", F.pmod(F.xxhash64("point"), "groups")).drop("groups")
    places = spark.createDataFrame([(leaf, *place) for leaf, place in blocks.items()], "leaf long, first long, n long")
    hosts = placed.join(places, "leaf").select("point", "embedding", "leaf", (F.col("first") + F.pmod(F.xxhash64("point"), "n")).alias("block"))
    hosts = hosts.join(groups, "block").select("point", "embedding", "leaf", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"query": [], "point": [], "score": []})
        vectors, ids, leaves = _matrix(block["embedding"]), block["point"].to_numpy(), block["leaf"].to_numpy()
        leaf_numbers, leaf_number = np.unique(leaves, return_inverse=True)
        found = []
        for begin in range(0, len(queries), QUERIES_AT_ONCE):
            part = queries.iloc[begin : begin + QUERIES_AT_ONCE]
            met = np.stack([np.isin(leaf_numbers, own) for own in part["leaves"]])[:, leaf_number]
            for point, (near, distances) in zip(part["point"], _closest(_matrix(part["embedding"]), vectors, ids, k + 1, met), strict=True):
                found.append(pd.DataFrame({"query": point, "point": ids[near], "score": distances}))
        return pd.concat(found)

    met = probes.groupBy("block", "part").cogroup(hosts.groupBy("block", "part")).applyInPandas(search, f"query {id_type}, point {id_type}, score double")
    # A vector is named by its smallest id, so the first k + 1 vectors hold the first k + 1 ids.
    nearest = Window.partitionBy("query").orderBy("score", "point")
    met = met.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1).drop("n")
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    listed = (
        met.join(placed.select("point", "ids"), "point")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("n", F.row_number().over(best))
        .where(F.col("n") <= k + 1)
        .drop("n")
    )
    # Every query row takes the list of its vector, without itself.
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "code", "code2").distinct()
    queries = queries.join(placed.select("code", "code2", F.col("point").alias("query")), ["code", "code2"]).select("query_id", "query")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        queries.join(listed, "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _visits_for(recall: float, tree: VectorTree, placed: DataFrame, asked: pd.DataFrame, k: int) -> int:
    """Leaves to visit so that the calibration queries find this share of their true neighbours."""
    queries = _matrix(asked["embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix, ids, leaves = _matrix(batch.column("embedding")), batch.column("point").to_numpy(), batch.column("leaf").to_numpy()
            for number, (near, distances) in enumerate(_closest(queries, matrix, ids, k + 1)):
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(near)), pa.array(distances), pa.array(ids[near]), pa.array(leaves[near])], names=["query", "score", "point", "leaf"])

    id_type = placed.schema["point"].dataType.simpleString()
    near = placed.select("point", "embedding", "leaf").mapInArrow(compare, f"query long, score double, point {id_type}, leaf long")
    best = Window.partitionBy("query").orderBy("score", "point")
    truth = near.withColumn("n", F.row_number().over(best)).where(F.col("n").between(2, k + 1)).select("query", "leaf").toPandas()
    if truth.empty:
        return 1
    places = {number: {leaf: place for place, leaf in enumerate(tree.leaves_by_promise(q), 1)} for number, q in enumerate(queries)}
    needed = sorted(places[q][leaf] for q, leaf in zip(truth["query"], truth["leaf"], strict=True))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]
