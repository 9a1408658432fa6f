"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpointed


#: Edges that one task takes, and the most edges of a graph that counts as small.
TASK_EDGES, SMALL_GRAPH = 50_000, 1_000_000


def _stars(edges: DataFrame, both_ways: bool, tasks: int | None = None) -> DataFrame:
    """Links neighbours of each node to the least of them and itself: those
    above the node, or (not both_ways) those below it and the node itself.

    With `tasks`, every step runs in at most so many: each task of a shuffle
    writes files of its own, which for a small graph are larger than its edges."""
    few = lambda df: df.coalesce(tasks) if tasks else df
    near = edges.select("a", "b")
    if both_ways:
        near = near.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = few(near)
    # Partial minima keep a node with very many neighbours out of one task.
    least = few(near.groupBy("a").agg(F.min("b").alias("least"))).select("a", F.least("a", "least").alias("least"))
    if both_ways:
        linked = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return few(few(linked.where("a > b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the component's least node) for every node with an edge
    except the roots themselves.

    edges: columns a and b of one sortable type; loops, repeats and either
    direction are fine. Alternating large and small stars halves the distance
    to the root, so rounds grow with the logarithm of a component's length.
    """
    now = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        tasks = seen[0] // TASK_EDGES + 1 if seen[0] <= SMALL_GRAPH else None
        now = checkpointed(_stars(_stars(now, True, tasks), False, tasks))
