"""Approximate nearest neighbours through randomly rotated one-bit codes.

A vector's direction from the centre is rotated at random, several times over,
and only the signs of its components are kept, one bit each, with two
correction scalars. From the bits and the scalars follow an unbiased estimate
of any inner product and a bound on the estimate's error. Only vectors whose
upper bound reaches a query's k-th lower bound are reranked by their exact inner
product. Codes are made once, before vectors meet queries.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.vector_blocks import best_of, matrix, nearest, usable_vectors
from vitrine.session import checkpointed

#: Rotations of each vector, so bits per component; their errors average out.
ROTATIONS = 4


@functools.lru_cache(4)
def rotations(length: int, seed: int) -> np.ndarray:
    """ROTATIONS random orthogonal matrices side by side."""
    draw = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(draw.standard_normal((length, length)))[0] for _ in range(ROTATIONS)])


def encode(vectors: np.ndarray, centre: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector its packed signs, the factor that turns what they say of
    an inner product into an estimate, and the estimate's standard deviation for
    a query of length 1."""
    turns, n = rotations(len(centre), seed), len(centre)
    radius = np.linalg.norm(vectors - centre, axis=1)
    directions = (vectors - centre) / np.where(radius, radius, 1)[:, None]
    signs = directions @ turns > 0
    told = (2.0 * signs - 1) @ turns.T  # the signs turned back and added up
    agreement = (told * directions).sum(1)
    agreement = np.where(radius, agreement, 1)
    aside = np.sqrt(np.maximum((told ** 2).sum(1) - agreement ** 2, 0) / max(n - 1, 1))
    return np.packbits(signs, axis=1), radius / agreement, radius / agreement * aside


def estimates(queries: np.ndarray, bits: np.ndarray, scale: np.ndarray, centre: np.ndarray, seed: int) -> np.ndarray:
    """Estimated inner products of every query (rows) and coded vector (columns)."""
    turned = (queries @ rotations(len(centre), seed)).astype(np.float32)
    signs = np.unpackbits(bits, axis=1, count=turned.shape[1]).astype(np.float32) * 2 - 1
    return turned @ signs.T * scale.astype(np.float32) + (queries @ centre).astype(np.float32)[:, None]


def vector_centre(vectors: DataFrame, most: int = 10_000) -> dict[int, np.ndarray]:
    """The mean vector for each vector length, over at most `most` vectors
    chosen by hash of their id."""
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(most).toPandas()
    return {n: np.stack(x["vector"]).mean(0) for n, x in rows.groupby(rows["vector"].map(len))}


def coded_vectors(vectors: DataFrame, centres: dict[int, np.ndarray], seed: int) -> DataFrame:
    """vectors plus bits, scale and spread, as encode() gives them."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for n in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == n))
                bits, scale, spread = encode(matrix(own.column("vector")), centres.get(n, np.zeros(n)), seed)
                yield pa.RecordBatch.from_arrays([own.column("vec_id"), own.column("vector"), pa.array([x.tobytes() for x in bits], pa.binary()), pa.array(scale), pa.array(spread)],
                                                 names=["vec_id", "vector", "bits", "scale", "spread"])

    return vectors.select("vec_id", "vector", F.size("vector").alias("length")).mapInArrow(
        code, "vec_id long, vector array<double>, bits binary, scale double, spread double")


def candidates(queries: np.ndarray, query_ids: np.ndarray, held: pa.Table, centre: np.ndarray, k: int, width: float, seed: int) -> Iterator[np.ndarray]:
    """For each query the places of the coded vectors to rerank."""
    ids, scale, spread = (held.column(x).to_numpy() for x in ("vec_id", "scale", "spread"))
    bits = np.frombuffer(b"".join(held.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
    for start in range(0, len(queries), 256):
        asked = queries[start:start + 256]
        error = width * np.linalg.norm(asked, axis=1)[:, None] * spread
        for query_id, about, off in zip(query_ids[start:start + 256], estimates(asked, bits, scale, centre, seed), error, strict=True):
            low = np.where(ids == query_id, -np.inf, about - off)
            least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            yield np.flatnonzero((about + off >= least) & (ids != query_id))


def approximate_neighbours(vectors: DataFrame, queries: DataFrame, k: int, width: float = 1.2, seed: int = 0) -> DataFrame:
    """query_id, rank, vec_id and score (inner product) of each query's k
    nearest found.

    vectors, queries: vec_id and vector, as usable_vectors() gives them. width:
    how many standard deviations of the estimate count as its error; more
    finds more and reranks more.
    """
    centres = vector_centre(vectors)

    def search(asks: pa.Table, held: pa.Table):
        query_ids, asked, ids, own = asks.column("vec_id").to_numpy(), matrix(asks.column("vector")), held.column("vec_id").to_numpy(), matrix(held.column("vector"))
        found = []
        for query_id, query, near in zip(query_ids, asked, candidates(asked, query_ids, held, centres.get(own.shape[1], np.zeros(own.shape[1])), k, width, seed), strict=True):
            scores = own[near] @ query
            best = best_of(ids[near], scores, k)
            found.append((np.full(len(best), query_id), ids[near[best]], scores[best]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    return nearest(checkpointed(coded_vectors(vectors, centres, seed)), queries, k, "double", search)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding", zero=False)
    return approximate_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
