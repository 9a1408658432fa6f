"""Group documents whose sets of word n-grams overlap, by exact Jaccard.

An n-gram set is kept in one global order, that of its hashes. Two sets can
differ in few n-grams only, so when the order is cut into more slices than
that, they agree on a whole slice: documents that share a slice are
candidates. Candidates that hang together are joined in one trie of their
ordered sets: a search shares the overlap of common beginnings, and leaves a
subtree once its longest remainder cannot reach the threshold.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.text_batches import by_bytes, offsets_of, words_of
from vitrine.operators.components import connected_components
from vitrine.session import checkpointed, held_against

#: N-grams of one cluster that a task holds; larger clusters are cut up.
TASK_NGRAMS = 4_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams. A text with
    fewer words is one n-gram; without words its set is empty."""
    found, counts = words_of(pc.ascii_lower(texts))
    distinct = pd.util.hash_array(np.array(found.dictionary.to_pylist(), object), categorize=False) if len(found) else np.zeros(0, np.uint64)
    one = distinct[found.indices.to_numpy()]
    grams = _mix(one + np.uint64(words))
    for k in range(1, min(words, len(grams))):
        grams[:len(grams) - k] = _mix(grams[:len(grams) - k] + one[k:])
    sets = []
    for start, n in zip(offsets_of(counts)[:-1].tolist(), counts.tolist(), strict=True):
        if n >= words:
            own = np.sort(grams[start:start + n - words + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = np.full(min(n, 1), n, np.uint64)
            for x in one[start:start + n]:
                whole = _mix(whole + x)
            sets.append(whole)
    return sets


def fingerprint(ngrams: np.ndarray) -> int:
    """A signed 64-bit number for the whole set."""
    return int(_mix(_mix(ngrams).sum(keepdims=True) + np.uint64(len(ngrams))).view(np.int64)[0])


def slice_keys(ngrams: np.ndarray, share: tuple[int, int]) -> np.ndarray:
    """Keys of slices of one set, such that sets at or above the share have a
    key in common.

    Sets are sliced alike within a level, from one power of two to the next; a
    set that may link with smaller ones of levels below is sliced their way
    too. Linked sets differ in at most `most` n-grams, each in one slice, so of
    any `most` + 1 slices one is whole in both. The first of them in the order
    of their keys suffice, counting only slices of two n-grams or more where
    there are enough; else smaller and then empty slices count too.
    """
    keys, size = [], len(ngrams)
    high, mixed, most = ngrams >> np.uint64(32), _mix(ngrams), size * (share[1] - share[0]) // share[0]
    own = size.bit_length() - 1
    lower = [x for x in range(own) if share[0] * size <= share[1] * ((2 << x) - 1)]
    for level in [own, *lower]:
        longest = ((2 << level) - 1) * (share[1] - share[0]) // share[0]
        slices = longest + longest // 3 + 1
        place = (high * np.uint64(slices)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        sums, sizes, place = np.add.reduceat(mixed, starts), np.diff(np.append(starts, size)), place[starts]
        enough = (sizes > 1).sum() > most
        if enough:
            sums, place = sums[sizes > 1], place[sizes > 1]
        elif len(place) <= most:
            empty = np.setdiff1d(np.arange(slices, dtype=np.uint64), place)
            sums, place = np.append(sums, np.zeros(len(empty), np.uint64)), np.append(place, empty)
        found = _mix(sums + _mix(place + np.uint64(level << 32) + np.uint64(1))).view(np.int64)
        keys.append(np.partition(found, most)[:most + 1] if enough else found)
    return np.concatenate(keys)


def combine(keys: list[np.ndarray], nodes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For a batch of sets, the keys that each is the first to have, and the
    nodes that had its other keys first. However many sets share a key, one
    of the batch goes on with it."""
    sizes = [len(x) for x in keys]
    found, owner = np.concatenate(keys), np.repeat(np.arange(len(keys)), sizes)
    order = np.argsort(found, kind="stable")
    new = np.append(True, found[order][1:] != found[order][:-1])[:len(found)]
    first = np.empty(len(found), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    ends, hub, leads = offsets_of(sizes), nodes[owner[first]], first == np.arange(len(found))
    kept = [found[a:b][leads[a:b]] for a, b in itertools.pairwise(ends.tolist())]
    return kept, [np.setdiff1d(hub[a:b], nodes[k:k + 1]) for k, (a, b) in enumerate(itertools.pairwise(ends.tolist()))]


class NgramTrie:
    """Ordered sets in a compressed trie, searched for sets not yet found."""

    def __init__(self, sets: list[np.ndarray]):
        """sets: distinct, not empty, sorted."""
        _, coded, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.empty(len(seen), np.int64)  # common n-grams first, so that near copies share long paths
        order[np.argsort(-seen, kind="stable")] = np.arange(len(seen))
        coded, ends = order[coded], offsets_of([len(x) for x in sets])
        self.sets = [np.sort(coded[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.sizes, self.marks = np.diff(ends), np.zeros(len(seen), np.int64)
        by_path = sorted(range(len(sets)), key=lambda k: self.sets[k].astype(">u4").tobytes())
        parents, depths, edges, leaf, path = [-1], [0], [np.zeros(0, np.int64)], {}, [0]
        last = np.zeros(0, np.int64)
        for k in by_path:
            own = self.sets[k]
            n = min(len(last), len(own))
            unlike = np.flatnonzero(last[:n] != own[:n])
            shared = int(unlike[0]) if len(unlike) else n
            below = None
            while depths[path[-1]] > shared:
                below = path.pop()
            if depths[path[-1]] < shared:  # split the edge where the paths part
                top = path[-1]
                parents.append(top)
                depths.append(shared)
                edges.append(edges[below][:shared - depths[top]])
                parents[below], edges[below] = len(parents) - 1, edges[below][shared - depths[top]:]
                path.append(len(parents) - 1)
            if len(own) > depths[path[-1]]:
                parents.append(path[-1])
                depths.append(len(own))
                edges.append(own[depths[path[-1]]:])
                path.append(len(parents) - 1)
            leaf[path[-1]], last = k, own
        self.parents, self.depths = np.array(parents), np.array(depths)
        self.starts, self.tokens = offsets_of([len(x) for x in edges]), np.concatenate(edges)
        self.set_at = np.full(len(parents), -1)
        self.set_at[list(leaf)] = list(leaf.values())
        self.node_of = np.empty(len(sets), np.int64)
        self.node_of[self.set_at[self.set_at >= 0]] = np.flatnonzero(self.set_at >= 0)
        by_parent = np.argsort(self.parents, kind="stable")
        self.children, self.child_at = by_parent, np.searchsorted(self.parents[by_parent], np.arange(len(parents) + 1))
        self.open, self.longest = np.zeros(len(parents), np.int64), np.zeros(len(parents), np.int64)
        for k, node in enumerate(self.node_of.tolist()):
            while node >= 0:
                self.open[node] += 1
                self.longest[node] = max(self.longest[node], self.sizes[k])
                node = parents[node]

    def found(self, k: int) -> None:
        """Leaves set k out of later searches."""
        node = int(self.node_of[k])
        while node >= 0:
            self.open[node] -= 1
            node = int(self.parents[node])

    def _ranges(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.repeat(starts - offsets_of(counts)[:-1], counts) + np.arange(counts.sum())

    def search(self, k: int, share: tuple[int, int]) -> np.ndarray:
        """Sets not yet found whose Jaccard with set k reaches the share."""
        own, size, hits = self.sets[k], self.sizes[k], []
        self.marks[own] = 1
        nodes, overlap = np.zeros(1, np.int64), np.zeros(1, np.int64)
        while len(nodes):
            counts = self.child_at[nodes + 1] - self.child_at[nodes]
            overlap = np.repeat(overlap, counts)
            nodes = self.children[self._ranges(self.child_at[nodes], counts)]
            wanted = self.open[nodes] > 0
            nodes, overlap = nodes[wanted], overlap[wanted]
            lengths = self.starts[nodes + 1] - self.starts[nodes]
            shared = np.append(0, np.cumsum(self.marks[self.tokens[self._ranges(self.starts[nodes], lengths)]]))
            overlap = overlap + np.diff(shared[offsets_of(lengths)])
            depth = self.depths[nodes]
            most = np.minimum(size, overlap + self.longest[nodes] - depth)
            able = share[1] * most >= share[0] * (size + depth - overlap)
            nodes, overlap, depth = nodes[able], overlap[able], depth[able]
            sets = self.set_at[nodes]
            linked = (sets >= 0) & (share[1] * overlap >= share[0] * (size + depth - overlap))
            hits.append(sets[linked])
        self.marks[own] = 0
        return np.concatenate(hits)


def linked_groups(sets: list[np.ndarray], share: tuple[int, int]) -> np.ndarray:
    """For each set, the first set of its component under links at the share."""
    trie, root = NgramTrie(sets), np.full(len(sets), -1)
    waiting = np.ones(len(sets), bool)
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        queue, root[seed], waiting[seed] = [seed], seed, False
        trie.found(seed)
        while queue and trie.open[0]:
            for k in trie.search(queue.pop(), share).tolist():
                if waiting[k]:
                    root[k], waiting[k] = seed, False
                    trie.found(k)
                    queue.append(k)
    return root


def _candidate_clusters(sets: DataFrame) -> DataFrame:
    """node and root for sets that share slices, directly or through others."""
    keys = sets.select("node", F.explode("keys").alias("key"))
    across = keys.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("key")).alias("b"))
    return connected_components(across.where("a != b").unionByName(sets.select(F.col("node").alias("a"), F.explode("hubs").alias("b"))))


def near_duplicates(docs: DataFrame, words: int = 5, share: tuple[int, int] = (8, 10), id_column: str = "doc_id") -> DataFrame:
    """doc_id, n_shingles and component_id of every row of docs.

    Words lie between ASCII white space and ignore ASCII case. Texts link when
    their sets of `words`-word n-grams have a Jaccard similarity of at least
    share[0] / share[1]; a component's id is its smallest doc_id. Null and
    empty texts have no n-grams and link with nothing. A row without doc_id
    links with nothing and has no component. Rows that share a doc_id count
    one by one. N-grams are compared by 64-bit hashes. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col("text"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            sets, given = ngram_sets(batch.column("text"), words), batch.column("doc_id").is_valid().to_pylist()
            used = [bool(len(x) and y) for x, y in zip(sets, given, strict=True)]
            nodes = np.array([fingerprint(x) for x in sets], np.int64)
            keys, hubs = combine([slice_keys(x, share) if y else np.zeros(0, np.int64) for x, y in zip(sets, used, strict=True)], nodes)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(nodes, mask=~np.array(used)),
                pa.array(keys, pa.list_(pa.int64())), pa.array(hubs, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "node", "keys", "hubs"])

    sets = checkpointed(texts.mapInArrow(prepare, "doc_id long, n_shingles long, node long, keys array<long>, hubs array<long>"))
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"))
    candidates = checkpointed(_candidate_clusters(sets))
    members = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct()).join(nodes, "node")
    # A cluster too large for a task is cut into parts, and every two parts meet.
    parts = members.groupBy("root").agg(F.ceil(2 * F.sum("size") / TASK_NGRAMS).alias("n")).select(
        "root", F.when(F.col("n") > 2, F.col("n")).otherwise(1).alias("parts"))
    members = checkpointed(members.join(parts, "root"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    dealt = (members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("root", "node", F.col("first_id").alias("doc_id"), F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high")))

    def join(cluster: pa.Table) -> pa.Table:
        sets: dict[int, np.ndarray] = {}
        for batch in by_bytes(cluster.combine_chunks().to_batches()):
            for node, own in zip(batch.column("node").to_pylist(), ngram_sets(batch.column("text"), words), strict=True):
                if node not in sets and len(own) and fingerprint(own) == node:  # else another row with this doc_id
                    sets[node] = own
        names = np.array([*sets], np.int64)
        roots = linked_groups([*sets.values()], share) if sets else names
        return pa.table({"a": names, "b": names[roots] if sets else names})

    wanted = held_against(texts, members.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    links = dealt.join(wanted, "doc_id").select("root", "low", "high", "node", "text").groupBy("root", "low", "high").applyInArrow(join, "a long, b long")
    groups = connected_components(links)
    labelled = nodes.join(groups, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (sets.drop("keys", "hubs").join(labelled.join(smallest, "root").select("node", "component_id"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the documents whose three-word n-grams agree to 90 percent."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, share=(90, 100))
