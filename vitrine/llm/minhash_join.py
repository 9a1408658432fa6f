"""Group near copies by a multi-index Hamming join of MinHash signatures.

A signature holds the low bits of a set's least hash under each of 98 hash
functions; two sets agree in a value about as often as their Jaccard similarity.
Signatures are split into chunks. Two that differ in few values have a chunk in
which at most one value differs, so a set is listed under every chunk with
every one of its values left out, and near copies meet under a common key.

Sets that meet are not paired with each other but with the most typical set of
their key, and the link is confirmed on the full sets. Where a key still holds
several components, the sets outside the largest are held against all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.ngram_join import fingerprint, ngram_sets
from vitrine.llm.text_batches import by_bytes
from vitrine.operators.components import connected_components
from vitrine.session import checkpointed, held_against

#: Chunks of a signature and values in each. Any two signatures that differ in at
#: most 2 * CHUNKS - 1 values meet; of sets with a Jaccard of 0.8, six in a
#: million do not.
CHUNKS, CHUNK_VALUES = 14, 7
VALUES = CHUNKS * CHUNK_VALUES
#: Signatures that differ in more values are not compared further; at a Jaccard
#: of 0.8, three pairs in ten million do.
MOST_UNLIKE = 41
#: A set's text is copied for every so many partners.
PARTNERS = 200
#: N-grams of each side that a task holds when components are compared.
TASK_NGRAMS = 1_000_000


def _multipliers(n: int, seed: int = 7) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of VALUES 16-bit codes per set of hashes; sets are not empty."""
    found = np.empty((len(sets), VALUES), np.uint16)
    if sets:
        every, starts = np.concatenate(sets), np.cumsum([0, *(len(x) for x in sets[:-1])])
        for k, factor in enumerate(_multipliers(VALUES)):
            found[:, k] = np.minimum.reduceat(every * factor, starts) >> np.uint64(16) & np.uint64(0xFFFF)
    return found


def chunk_keys(codes: np.ndarray) -> np.ndarray:
    """For each signature, a key per value: its chunk without that value."""
    factors = _multipliers(VALUES, seed=8)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * factors
    mixed = ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)).reshape(-1, CHUNKS, CHUNK_VALUES)
    left = (mixed.sum(2, keepdims=True) - mixed).reshape(-1, VALUES) + factors
    left = (left ^ left >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (left ^ left >> np.uint64(32)).view(np.int64)


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)


def _keys(nodes: DataFrame) -> DataFrame:
    """node and key, VALUES rows for each node."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column("node").to_numpy(), VALUES)), pa.array(chunk_keys(_codes(batch.column("signature"))).ravel())], names=["node", "key"])

    return nodes.select("node", "signature").mapInArrow(keys, "node long, key long")


def _close(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """a, b and unlike, the number of values that differ, of the pairs a, b
    whose signatures differ in at most MOST_UNLIKE."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unlike = pa.array((_codes(batch.column("a_codes")) != _codes(batch.column("b_codes"))).sum(1))
            found = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), unlike], names=["a", "b", "unlike"])
            yield found.filter(pa.array(unlike.to_numpy() <= MOST_UNLIKE))

    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("signature").alias(f"{side}_codes")), side)
    return pairs.select("a", "b", "a_codes", "b_codes").mapInArrow(compare, "a long, b long, unlike long")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, share: tuple[int, int]) -> DataFrame:
    """The pairs a, b whose n-gram sets reach the share. texts: node and text;
    a node may come with texts of other sets too."""
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    copies = texts.join(parts, texts.node == parts.b).select(
        "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("text").alias("b_text"))
    dealt = pairs.join(parts, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("parts")).alias("part"))
    both = dealt.join(texts.withColumnRenamed("node", "a"), "a").join(copies, ["b", "part"]).select("a", "b", "text", "b_text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            ids = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            linked, other_texts = [], batch.column("b_text").dictionary_encode()
            own, theirs = ngram_sets(batch.column("text"), words), ngram_sets(other_texts.dictionary.cast(pa.large_string()), words)
            for a, b, x, k in zip(*ids, own, other_texts.indices.to_pylist(), strict=True):
                y = theirs[k]
                same = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(share[1] * same >= share[0] * (len(x) + len(y) - same) and fingerprint(x) == a and fingerprint(y) == b)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def _meetings(nodes: DataFrame) -> DataFrame:
    """key, node and weight for the keys of several nodes; a node's weight is the
    number of nodes that it meets, over all its keys. An original shares more
    with its edited copies than they do with each other."""
    # A window, not a join with the counts, which would shuffle all keys twice.
    shared = _keys(nodes).withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    return shared.select("key", "node", F.sum("n").over(Window.partitionBy("node")).alias("weight"))


def overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set of hashes, how many it shares with each of the others."""
    sizes = [len(x) for x in others]
    every = np.concatenate([np.zeros(0, np.uint64), *others])
    order = np.argsort(every, kind="stable")
    owner, hashes = np.repeat(np.arange(len(others)), sizes)[order], every[order]
    for own in sets:
        starts, ends = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
        counts = ends - starts
        places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        yield np.bincount(owner[places], minlength=len(others))


def _unsettled(meetings: DataFrame, links: DataFrame) -> DataFrame:
    """node, `root`, `cluster` and stray for the nodes under keys that hold nodes
    of several roots.

    Each node a has one link to a hub b, and its root is the hub of its hub: nodes of one
    root are connected. The largest root under a key names the cluster that its
    nodes belong to; strays are those of other roots. A node can be in several clusters.
    """
    above = links.select(F.col("a").alias("b"), F.col("b").alias("next"))
    roots = links.join(above, "b", "left").select(F.col("a").alias("node"), F.coalesce("next", "b").alias("root"))
    roots = meetings.select("node").distinct().join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    roots = roots.join(roots.groupBy("root").agg(F.count("*").alias("n")), "root")
    members = meetings.select("key", "node").join(roots, "node")
    mixed = members.groupBy("key").agg(F.max(F.struct("n", "root"))["root"].alias("cluster"), F.min("root").alias("least"), F.max("root").alias("most"))
    return members.select("key", "node", "root").join(mixed.where("least != most").select("key", "cluster"), "key").select(
        "node", "root", "cluster", (F.col("root") != F.col("cluster")).alias("stray")).distinct()


def _links_across(unsettled: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, share: tuple[int, int]) -> DataFrame:
    """Links a, b between the roots of each cluster, on full sets: for each stray
    one link to every root that it links with.

    Strays are dealt to rows and all nodes to columns of a grid, so a task holds
    a bounded part of each, and a large root's nodes are sent once where strays are few.
    """
    sized = unsettled.join(nodes.select("node", "size"), "node")
    blocks = lambda size: F.ceil(F.coalesce(F.sum(size), F.lit(0)) / TASK_NGRAMS)
    grid = sized.groupBy("cluster").agg(blocks(F.when(F.col("stray"), F.col("size"))).alias("rows"), blocks(F.col("size")).alias("columns"))
    placed = checkpointed(sized.join(grid, "cluster"))
    one = lambda n: F.pmod(F.xxhash64("node"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = placed.where("stray").select("cluster", "node", "root", "stray", one("rows").alias("row"), every("columns").alias("column")).unionByName(
        placed.select("cluster", "node", "root", F.lit(False).alias("stray"), every("rows").alias("row"), one("columns").alias("column")))

    def compare(block: pa.Table) -> pa.Table:
        sides: dict[bool, list[tuple]] = {True: [], False: []}
        for batch in by_bytes(block.combine_chunks().to_batches()):
            for node, root, stray, own in zip(*(batch.column(x).to_pylist() for x in ("node", "root", "stray")), ngram_sets(batch.column("text"), words), strict=True):
                if len(own) and fingerprint(own) == node:  # else another row with this doc_id
                    sides[stray].append((node, root, own))
        others, links = sides[False], {}
        sizes, roots = np.array([len(x) for _, _, x in others], np.int64), np.array([x for _, x, _ in others], np.int64)
        for (node, root, own), same in zip(sides[True], overlaps([x for _, _, x in sides[True]], [x for _, _, x in others]), strict=True):
            for k in np.flatnonzero((share[1] * same >= share[0] * (len(own) + sizes - same)) & (roots != root)).tolist():
                links[node, others[k][1]] = others[k][0]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array(links.values(), pa.int64())})

    rows = dealt.join(texts, "node").select("cluster", "row", "column", "node", "root", "stray", "text")
    return rows.groupBy("cluster", "row", "column").applyInArrow(compare, "a long, b long")


def minhash_duplicates(docs: DataFrame, words: int = 5, share: tuple[int, int] = (8, 10), id_column: str = "doc_id") -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs.

    Words lie between ASCII white space and ignore ASCII case. Texts link when
    their sets of `words`-word n-grams have a Jaccard similarity of at least
    share[0] / share[1], which is 0.8 or more; a component's id is its smallest
    doc_id, whose rows are kept. A text of fewer words is one n-gram. Null and
    empty texts have no n-grams and link with nothing. A row without doc_id
    links with nothing, has no component and is kept. Rows that share a doc_id
    count one by one. Other columns are ignored.
    """
    if 10 * share[0] < 8 * share[1]:
        raise ValueError("signatures are made for shares of 0.8 or more")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            sets, given = ngram_sets(batch.column("text"), words), batch.column("doc_id").is_valid().to_pylist()
            used = [bool(len(x) and y) for x, y in zip(sets, given, strict=True)]
            codes = iter(signatures([x for x, y in zip(sets, used, strict=True) if y]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array([fingerprint(x) if y else None for x, y in zip(sets, used, strict=True)], pa.int64()),
                pa.array([next(codes).tobytes() if y else None for y in used], pa.binary())], names=["doc_id", "n_shingles", "node", "signature"])

    signed = checkpointed(texts.mapInArrow(sign, "doc_id long, n_shingles long, node long, signature binary"))
    nodes = checkpointed(signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("size"), F.any_value("signature").alias("signature")))
    meetings = checkpointed(_meetings(nodes))
    named = checkpointed(meetings.select("node").distinct().join(nodes, "node").select("node", "doc_id"))
    met = checkpointed(named.join(held_against(texts, named, "doc_id", "left_semi"), "doc_id").select("node", "text"))

    typical = meetings.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    hubs = meetings.select("key", "node").join(typical, "key").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    nearest = checkpointed(_close(hubs, nodes).groupBy("a").agg(F.min(F.struct("unlike", "b"))["b"].alias("b")))
    links = checkpointed(_confirmed(nearest, met, words, share))
    unsettled = checkpointed(_unsettled(meetings, links))
    groups = connected_components(links.unionByName(_links_across(unsettled, nodes, met, words, share)))

    labelled = nodes.join(groups, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.drop("signature").join(labelled.join(smallest, "root").select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def minhash_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the documents whose four-word n-grams agree to 80 percent."""
    return minhash_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, share=(80, 100))
