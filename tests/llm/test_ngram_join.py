import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus_rows import documents, with_clashes
from vitrine.llm import ngram_join
from vitrine.llm.ngram_join import combine, linked_groups, near_duplicates, ngram_sets, slice_keys
from vitrine.operators import components as components_module
from vitrine.operators.components import connected_components


def near_copies(seed):
    draw = random.Random(seed)
    for _ in range(25):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([1, 2, 4, 9, 20, 80, 200]))]
        for _ in range(5):
            words = list(base)
            for _ in range(draw.randint(0, len(words) // 12 + 1)):
                words.insert(draw.randint(0, len(words)), f"v{draw.randint(0, 99)}")
            yield " ".join(words)


def components(sets, share):
    root = list(range(len(sets)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and share[1] * both >= share[0] * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return [top(k) for k in range(len(sets))]


@pytest.mark.parametrize("share", [(9, 10), (8, 10), (1, 2), (1, 1)])
def test_linked_sets_share_a_slice_and_a_trie_finds_them(share):
    found = [x for x in {x.tobytes(): x for x in ngram_sets(pa.array(near_copies(1), pa.large_string()), 3)}.values() if len(x)]
    sets = [set(x.tolist()) for x in found]
    keys = [set(slice_keys(x, share).tolist()) for x in found]
    for a in range(len(sets)):
        for b in range(a):
            if share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b]):
                assert keys[a] & keys[b]
    assert linked_groups(found, share).tolist() == components(sets, share)


def test_sets_of_far_sizes_share_a_slice():
    draw = np.random.default_rng(3)
    for _ in range(50):
        large = np.sort(draw.integers(0, 2**64, 100, np.uint64))
        small = np.sort(draw.choice(large, 30, replace=False))
        assert {*slice_keys(large, (3, 10)).tolist()} & {*slice_keys(small, (3, 10)).tolist()}


@pytest.mark.parametrize("n", range(5))
def test_a_text_of_few_words_alone_in_its_batch(n):
    assert [len(x) for x in ngram_sets(pa.array([" ".join("abcd"[:n])], pa.large_string()), 5)] == [min(n, 1)]


def test_a_batch_passes_each_key_on_once():
    keys, hubs = combine([np.array([3, 1]), np.array([1, 2]), np.zeros(0, int), np.array([2, 1, 4])], np.array([10, 11, 12, 10]))
    assert [x.tolist() for x in keys] == [[3, 1], [2], [], [4]] and [x.tolist() for x in hubs] == [[], [10], [], [11]]


@pytest.mark.parametrize("held", [ngram_join.TASK_NGRAMS, 500])
def test_documents_against_every_pair(spark, monkeypatch, held):
    monkeypatch.setattr(ngram_join, "TASK_NGRAMS", held)  # 500: clusters are cut up
    texts = [None, "", " ", "Same Words", "same  words\n", *near_copies(2)]
    found = near_duplicates(with_clashes(documents(spark, [(k, x, "en", "a", 1) for k, x in enumerate(texts)]), "node", "root"), words=3, share=(9, 10)).collect()
    words = [(x or "").lower().split() for x in texts]
    sets = [{tuple(w[k:k + 3]) for k in range(max(len(w) - 2, min(len(w), 1)))} for w in words]
    assert [(x.n_shingles, x.component_id) for x in sorted(found)] == [*zip(map(len, sets), components(sets, (9, 10)), strict=True)]


def test_odd_rows(spark):
    found = near_duplicates(documents(spark)).collect()
    assert len(found) == 9 and [x.component_id for x in found if x.doc_id is None] == [None]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_a_long_shuffled_chain_is_one_component(spark):
    names = np.random.default_rng(0).permutation(200).tolist()
    edges = spark.createDataFrame([*zip(names, names[1:], strict=False)], "a long, b long")
    assert {(x.node, x.root) for x in connected_components(edges).collect()} == {(k, 0) for k in range(1, 200)}


@pytest.mark.parametrize(("small", "parts"), [(1000, 1), (0, 8)])
def test_a_small_graph_takes_few_tasks(spark, monkeypatch, small, parts):
    monkeypatch.setattr(components_module, "SMALL_GRAPH", small)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        found = connected_components(spark.createDataFrame([(k + 1, k) for k in range(40) if k != 20], "a long, b long"))
        assert found.rdd.getNumPartitions() == parts
        assert {(x.node, x.root) for x in found.collect()} == {(k, 0 if k <= 20 else 21) for k in range(1, 41) if k != 21}
    finally:
        spark.conf.set(merged, before)
