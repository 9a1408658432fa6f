"""Search a table of vectors with a large set of queries, in blocks.

Queries and vectors are dealt to blocks of bounded size by a hash of their id,
and every block of queries meets every block of vectors in a task of its own.
Each meeting returns a query's best few, from which the overall best follow.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score "


def usable_vectors(table: DataFrame, id_column: str, vector_column: str, zero: bool = True) -> DataFrame:
    """vec_id and vector (doubles) of the rows that can be searched: no null
    id, no null, empty or non-finite vector, and unless `zero` no zero vector.
    Rows that share an id count once, with the least of their vectors."""
    vector = F.col(vector_column).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if not zero:
        fine &= F.exists(vector, lambda x: x != 0)
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), fine.alias("fine"))
    return rows.where("vec_id is not null and size(vector) > 0 and fine").groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, all of one length, as rows."""
    return np.stack(column.to_numpy(zero_copy_only=False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, score: str,
            search: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
            block: int = 8192, query_block: int = 4096) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k highest
    scores, ties to the smaller vec_id; all, if there are fewer.

    vectors, queries: vec_id and vector; a vector meets only vectors of its
    own length, and never its own id. search gets a block of queries and a
    block of vectors, with all columns, and returns query ids, vector ids and
    scores that hold each query's k best of that block.
    """
    rows, asked = vectors.count(), queries.count()
    blocks, query_blocks = -(-rows // block) or 1, -(-asked // query_block) or 1

    def dealt(table: DataFrame, own: str, n: int, other: str, others: int, is_query: bool) -> DataFrame:
        return table.select(*table.columns, F.size("vector").alias("length"), F.lit(is_query).alias("asks"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def meet(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks").to_numpy()
        sides = [rows.filter(pa.array(x)) for x in (asks, ~asks)]
        found = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        if all(map(len, sides)):
            found = search(*sides)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.int64() if score == "long" else pa.float64())})

    both = (dealt(vectors, "part", blocks, "query_part", query_blocks, False)
            .unionByName(dealt(queries, "query_part", query_blocks, "part", blocks, True), allowMissingColumns=True))
    found = both.groupBy("length", "part", "query_part").applyInArrow(meet, FOUND + score)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(ids) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))
