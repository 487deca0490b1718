"""Exact search for the vectors with the largest inner products, with M-trees.

Vectors are dealt into pages by their nearest pivot, and each page is bulk-loaded into an
M-tree: metric nodes with a routing vector, a covering radius and the distance to the
parent's routing vector. An extra coordinate gives all vectors of a page the same length;
the nearest vectors are then those with the largest inner products. Queries go through a
page in blocks, each query from its most promising node to the next, until no node can hold
a better vector. Stored distances rule out nodes and vectors, by the triangle inequality,
before their own distance is computed."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.common import map_values, read_corpus, saved

PAGE = 4096  # vectors in a page, about
LEAF = 256  # vectors in a leaf, at most
FANOUT = 8
PIVOTS = 256  # at most; larger tables split a pivot's vectors over several pages
QUERY_BLOCK = 1024
PAGES_AT_ONCE = 16  # pages that a task searches with one block of queries
NOTHING = -np.iinfo(np.int64).max  # below any score, and its negative is a long too


@dataclass
class Node:
    """`children` are node numbers; a leaf has `rows` of the page instead, with their
    `distances` to its `center`. `away` is the distance to the parent's center."""
    center: np.ndarray
    radius: float
    away: float
    children: list[int]
    rows: np.ndarray
    distances: np.ndarray


class MTree:
    """An M-tree over the rows of an integer matrix."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors.astype(float) ** 2).sum(1)
        self.reach = float(squares.max())
        self.points = np.column_stack([vectors.astype(float), np.sqrt(self.reach - squares)])
        self.nodes: list[Node] = []
        self._load(np.arange(len(ids)), self.points[0], 0.0)
        del self.points

    def to_bytes(self) -> bytes:
        return pickle.dumps((self.ids, self.vectors, self.reach, [vars(n) for n in self.nodes]))

    @classmethod
    def from_bytes(cls, data: bytes) -> MTree:
        tree = cls.__new__(cls)
        tree.ids, tree.vectors, tree.reach, nodes = pickle.loads(data)
        tree.nodes = [Node(**n) for n in nodes]
        return tree

    def _load(self, rows: np.ndarray, center: np.ndarray, away: float) -> int:
        distances = np.linalg.norm(self.points[rows] - center, axis=1)
        number = len(self.nodes)
        node = Node(center, float(distances.max()), away, [], rows[:0], distances[:0])
        self.nodes.append(node)
        if len(rows) <= LEAF:
            node.rows, node.distances = rows, distances
            return number
        seeds, nearest, group = [int(distances.argmax())], np.full(len(rows), np.inf), np.zeros(len(rows), int)
        for i in range(FANOUT):  # each further seed is the point farthest from those before it
            apart = np.linalg.norm(self.points[rows] - self.points[rows[seeds[i]]], axis=1)
            closer = apart < nearest
            group[closer], nearest[closer] = i, apart[closer]
            seeds.append(int(nearest.argmax()))
        if np.bincount(group).max() > 0.9 * len(rows):  # nearly all alike: any split will do
            group = np.arange(len(rows)) * FANOUT // len(rows)
            seeds = [int(np.flatnonzero(group == i)[0]) for i in range(FANOUT)]
        for i in range(FANOUT):
            if (group == i).any():
                middle = self.points[rows[seeds[i]]]
                node.children.append(self._load(rows[group == i], middle, float(np.linalg.norm(middle - center))))
        return number

    def search(self, own: np.ndarray, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Improve each query's best `scores` and their `ids`, ordered from the best, with
        this tree's vectors. A query does not find the id in `own`."""
        width = max(queries.shape[1], self.vectors.shape[1])
        queries, vectors = _widen(queries, width), _widen(self.vectors, width)
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
        exact = np.float64 if largest < 2 ** 53 else np.int64
        asked, stored = queries.astype(exact), vectors.astype(exact)
        plain = queries.astype(float)
        base = (plain ** 2).sum(1) + self.reach
        slack = 1e-6 * (1 + np.sqrt(base))
        bound = np.full((len(queries), len(self.nodes)), np.inf)
        to_center = np.zeros_like(bound)
        to_center[:, 0] = self._distances(plain, base, [0])[:, 0]
        bound[:, 0] = 0
        everyone = np.arange(len(queries))
        while True:
            best = bound.argmin(1)
            kth = scores[:, -1]
            limit = np.where(kth == NOTHING, np.inf, np.sqrt(np.maximum(base - 2.0 * kth, 0))) + slack
            active = (bound[everyone, best] <= limit) & np.isfinite(bound[everyone, best])
            if not active.any():
                return
            for number in np.unique(best[active]):
                rows = np.flatnonzero(active & (best == number))
                node = self.nodes[number]
                bound[rows, number] = np.inf
                here, far = to_center[rows, number], limit[rows]
                if node.children:
                    away = np.array([self.nodes[c].away for c in node.children])
                    radii = np.array([self.nodes[c].radius for c in node.children])
                    needed = np.abs(here[:, None] - away) - radii <= far[:, None]
                    chosen = np.flatnonzero(needed.any(0))
                    if len(chosen):
                        columns = np.array(node.children)[chosen]
                        d = self._distances(plain[rows], base[rows], columns)
                        to_center[np.ix_(rows, columns)] = d
                        bound[np.ix_(rows, columns)] = np.maximum(d - radii[chosen], 0)
                else:
                    needed = np.abs(here[:, None] - node.distances) <= far[:, None]
                    chosen = node.rows[needed.any(0)]
                    if len(chosen):
                        found = (asked[rows] @ stored[chosen].T).astype(np.int64)
                        found[own[rows][:, None] == self.ids[chosen]] = NOTHING
                        better = found.max(1) >= scores[rows, -1]
                        rows, found = rows[better], found[better]
                        all_scores = np.hstack([scores[rows], found])
                        all_ids = np.hstack([ids[rows], np.broadcast_to(self.ids[chosen], found.shape)])
                        order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :scores.shape[1]]
                        scores[rows] = np.take_along_axis(all_scores, order, 1)
                        ids[rows] = np.take_along_axis(all_ids, order, 1)

    def _distances(self, queries: np.ndarray, base: np.ndarray, nodes) -> np.ndarray:
        centers = np.stack([self.nodes[n].center[:-1] for n in nodes])
        width = max(queries.shape[1], centers.shape[1])
        return np.sqrt(np.maximum(base[:, None] - 2 * (_widen(queries, width) @ _widen(centers, width).T), 0))


def _widen(matrix: np.ndarray, width: int) -> np.ndarray:
    """Vectors of fewer components count as having zeros after them."""
    return matrix if matrix.shape[1] == width else np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = [v.values.to_numpy() for chunk in vectors.chunks for v in chunk]
    width = max(map(len, rows), default=0)
    if all(len(r) == width for r in rows):
        return np.stack(rows)
    return np.stack([np.pad(r, (0, width - len(r))) for r in rows])


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """`vec_id` and the vector with each component x as floor(`scale` * x). Rows without an
    id, and vectors that are null or hold nulls or non-finite components, are left out."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def search_top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Each query's `k` vectors with the largest inner products, ties to the smaller id.

    Both tables have `vec_id` and an integer array `vector`; scores must fit a long. A
    query does not find its own id. Of queries that repeat an id, the one with the largest
    vector counts; candidates that repeat an id count each. A query with fewer than `k`
    candidates returns them all. Returns `query_id`, `rank`, `vec_id`, `score`."""
    pages = saved(_pages(vectors))
    groups = max(1, -(-pages.count() // PAGES_AT_ONCE))
    queries = saved(queries.groupBy("vec_id").agg(F.max("vector").alias("vector")))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def block_of(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        return pa.table({"block": table["block"][:1], "queries": pa.array([pickle.dumps((ids, _matrix(table["vector"])))])})

    blocked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block")
               .applyInArrow(block_of, "block long, queries binary"))
    asked = blocked.select("block", "queries", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("turn"))
    trees = pages.select(F.pmod(F.xxhash64("page"), F.lit(groups)).cast("int").alias("turn"), "tree")

    def search(table: pa.Table) -> pa.Table:
        own, matrix = pickle.loads(table["queries"][0].as_py())
        scores = np.full((len(own), k), NOTHING)
        ids = np.full((len(own), k), np.iinfo(np.int64).max)
        for tree in table["tree"]:
            MTree.from_bytes(tree.as_py()).search(own, matrix, scores, ids)
        found = scores > NOTHING
        return pa.table({"query_id": np.repeat(own, found.sum(1)), "vec_id": ids[found], "score": scores[found]})

    found = (asked.join(trees, "turn").repartition(blocks * groups, "block", "turn").groupBy("block", "turn")
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _pages(vectors: DataFrame) -> DataFrame:
    """The vectors as M-trees of about PAGE each: `page` and `tree`.

    The pivots are a sample; every vector is in the page of its nearest one. Hashes split
    pivots with more vectors than a page holds."""
    count = vectors.count()
    pivots = [r.vector for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        min(PIVOTS, max(1, count // PAGE))).collect()]
    width = max(map(len, pivots), default=0)
    centers = np.array([p + [0] * (width - len(p)) for p in pivots], float).reshape(len(pivots), width)

    def nearest(vector: list[int]) -> int:
        v = np.zeros(width)
        v[:min(width, len(vector))] = vector[:width]
        return int(((centers - v) ** 2).sum(1).argmin())

    placed = saved(vectors.withColumn("pivot", map_values(nearest, "int")("vector")))
    sizes = {r.pivot: r["count"] for r in placed.groupBy("pivot").count().collect()}
    parts = F.element_at(F.array(*[F.lit(-(-sizes.get(i, 1) // PAGE)) for i in range(max(1, len(pivots)))]), F.col("pivot") + 1)

    def build(table: pa.Table) -> pa.Table:
        matrix = _matrix(table["vector"])
        small = next(t for t in (np.int8, np.int16, np.int32, np.int64)
                     if np.iinfo(t).min <= matrix.min(initial=0) and matrix.max(initial=0) <= np.iinfo(t).max)
        tree = MTree(table["vec_id"].to_numpy(), matrix.astype(small))
        return pa.table({"page": table["page"][:1], "tree": pa.array([tree.to_bytes()])})

    page = F.col("pivot").cast("long") * (1 << 32) + F.pmod(F.xxhash64("vec_id", "vector"), parts)
    return placed.withColumn("page", page).select("page", "vec_id", "vector").groupBy("page").applyInArrow(
        build, "page long, tree binary")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best of all vectors for every twentieth one."""
    vectors = quantised(read_corpus(spark, folder, "embeddings"))
    return search_top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
