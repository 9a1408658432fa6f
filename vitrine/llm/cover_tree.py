"""Exact highest inner products by a dual search of two cover trees.

Queries and vectors each get a cover tree: the radii of its nodes shrink by a
fixed factor from level to level, a node's children cover its points, and their
centres lie apart by more than the radius they cover. For two nodes the radii
bound every inner product between their points, so a pair of nodes, inner ones
included, is left with all below it when its bound cannot reach the worst k-th
score of the query node's points.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.vector_blocks import best_of, matrix, nearest, usable_vectors

#: What a child's radius is of its parent's, at most, and points of a leaf.
SHRINK, LEAF = 0.7, 64
#: Points that more children would be needed to cover lie too far apart for
#: bounds to tell them apart; they stay one leaf and are scored together.
FAN_OUT = 128


@dataclass(eq=False)
class Node:
    centre: np.ndarray
    radius: float
    points: np.ndarray  # rows of the matrix that it covers
    children: list[Node] = field(default_factory=list)


def cover(points: np.ndarray, rows: np.ndarray | None = None, centre: np.ndarray | None = None, leaf: int = LEAF) -> Node:
    """The tree over the given rows. Centres are chosen farthest first until
    they cover all points at the next level's radius, so each is farther than
    that from those before it."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own[0] if centre is None else centre
    away = np.linalg.norm(own - centre, axis=1)
    node = Node(centre, float(away.max()), rows)
    if len(rows) <= leaf or not node.radius:
        return node
    nearest_centre, centres = np.zeros(len(rows), np.int64), [centre]
    while away.max() > SHRINK * node.radius:
        if len(centres) == FAN_OUT:
            return node
        centres.append(own[away.argmax()])
        new = np.linalg.norm(own - centres[-1], axis=1)
        nearest_centre[new < away] = len(centres) - 1
        away = np.minimum(away, new)
    node.children = [cover(points, rows[nearest_centre == k], c, leaf) for k, c in enumerate(centres) if (nearest_centre == k).any()]
    return node


def leaves(node: Node) -> list[Node]:
    return [x for child in node.children for x in leaves(child)] or [node]


def _bounds(a: Node, nodes: list[Node]) -> np.ndarray:
    """No inner product between a's points and a node's is higher."""
    centres, radii = np.stack([x.centre for x in nodes]), np.array([x.radius for x in nodes])
    size, sizes = np.linalg.norm(a.centre), np.linalg.norm(centres, axis=1)
    bound = centres @ a.centre + radii * size + a.radius * (sizes + radii)
    return bound + 1e-9 * (size + a.radius) * (sizes + radii) + 1e-9  # rounding


class DualSearch:
    """The k best vectors of each query, kept while pairs of nodes are met."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.query_ids, self.ids, self.k = query_ids, ids, k
        self.queries, self.vectors = queries, vectors
        # Whole numbers add up exactly as doubles below 2 ** 53, and as 64-bit integers above.
        self.exact = (lambda x: x) if highest_sum(queries, vectors) < 2**53 else (lambda x: x.astype(np.int64))
        self.best = [(np.zeros(0, np.int64), self.exact(np.zeros(0))) for _ in query_ids]
        self.worst = np.full(len(query_ids), -np.inf)
        self.first: dict[Node, Node] = {}
        self.scored = 0  # pairs of a query and a vector

    def run(self) -> None:
        asks, held = cover(self.queries, leaf=32), cover(self.vectors)
        for leaf in leaves(asks):  # a first k-th score for every query, so that inner nodes can be left too
            node = held
            while node.children:
                node = node.children[int(_bounds(leaf, node.children).argmax())]
            self.first[leaf] = node
            self.score(leaf, [node])
        self.meet(asks, [held])

    def meet(self, asks: Node, nodes: list[Node]) -> None:
        """Nodes of the vectors' tree against one node of the queries' tree,
        most promising first."""
        while nodes:
            bounds = _bounds(asks, nodes)
            order = [i for i in np.argsort(-bounds) if bounds[i] >= self.worst[asks.points].min()]
            if asks.children:
                below = [y for i in order for y in nodes[i].children or [nodes[i]]]
                for child in asks.children:
                    self.meet(child, below)
                return
            for i in order:
                if not nodes[i].children and nodes[i] is not self.first[asks] and bounds[i] >= self.worst[asks.points].min():
                    self.score(asks, [nodes[i]])
            nodes = [y for i in order for y in nodes[i].children]

    def score(self, asks: Node, nodes: list[Node]) -> None:
        rows = np.concatenate([x.points for x in nodes])
        scores = self.exact(self.queries[asks.points]) @ self.exact(self.vectors[rows]).T
        self.scored += scores.size
        for place, own in zip(asks.points, scores, strict=True):
            new = np.flatnonzero((own >= self.worst[place]) & (self.ids[rows] != self.query_ids[place]))
            if len(new):
                ids, had = self.best[place]
                ids, had = np.concatenate((ids, self.ids[rows[new]])), np.concatenate((had, own[new]))
                kept = best_of(ids, had, self.k)
                self.best[place] = ids[kept], had[kept]
                if len(kept) == self.k:
                    self.worst[place] = had[kept[-1]]


def highest_sum(queries: np.ndarray, vectors: np.ndarray) -> float:
    """No partial sum of an inner product is larger."""
    return float(np.abs(queries).max() * np.abs(vectors).max() * vectors.shape[1])


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k highest inner
    products, exactly. vectors, queries: vec_id and vector, whose components
    are whole numbers; products must fit 64-bit integers."""

    def search(asks: pa.Table, held: pa.Table):
        asked, own = matrix(asks.column("vector")), matrix(held.column("vector"))
        if highest_sum(asked, own) >= 2**63:
            raise ValueError("inner products may not fit 64-bit integers")
        found = DualSearch(asks.column("vec_id").to_numpy(), asked, held.column("vec_id").to_numpy(), own, k)
        found.run()
        counts = [len(x) for x, _ in found.best]
        return np.repeat(found.query_ids, counts), *(np.concatenate(x) for x in zip(*found.best, strict=True))

    return nearest(vectors, queries, k, "long", search)


def highest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the highest product with every fiftieth one, in
    steps of 1/256."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    steps = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return highest_products(steps, steps.where("vec_id % 50 = 0"), 5)
