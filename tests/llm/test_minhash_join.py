import numpy as np
import pytest

from tests.llm.corpus_rows import documents, with_clashes
from tests.llm.test_ngram_join import components, near_copies
from vitrine.llm import minhash_join
from vitrine.llm.minhash_join import CHUNKS, VALUES, chunk_keys, minhash_duplicates, overlaps, signatures


def test_signatures_that_differ_in_few_values_share_a_key():
    draw = np.random.default_rng(5)
    for _ in range(300):
        codes = np.repeat(draw.integers(0, 1 << 16, (1, VALUES), np.uint16), 2, axis=0)
        codes[1, draw.choice(VALUES, 2 * CHUNKS - 1, replace=False)] ^= np.uint16(1 << 5)
        a, b = chunk_keys(codes)
        assert {*a.tolist()} & {*b.tolist()} and len({*a.tolist()}) == VALUES


def test_codes_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(6)
    shares = []
    for _ in range(200):
        every = draw.integers(0, 2**64, 100, np.uint64)
        a, b = signatures([np.sort(every[:90]), np.sort(every[10:])])  # Jaccard 0.8
        shares.append((a == b).mean())
    assert abs(np.mean(shares) - 0.8) < 0.02 and np.std(shares) < 0.06


def sets_of(texts, n):
    words = [(x or "").lower().split() for x in texts]
    return [{tuple(w[k:k + n]) for k in range(max(len(w) - n + 1, min(len(w), 1)))} for w in words]


def test_overlaps_count_common_hashes():
    draw = np.random.default_rng(8)
    sets = [np.unique(draw.integers(0, 60, n, np.uint64)) for n in (1, 5, 30, 60)]
    others = [np.unique(draw.integers(0, 60, n, np.uint64)) for n in (1, 20, 60)]
    assert [x.tolist() for x in overlaps(sets, others)] == [[len(np.intersect1d(a, b)) for b in others] for a in sets]
    assert [*overlaps(sets[:1], [])][0].tolist() == []


@pytest.mark.parametrize("held", [minhash_join.TASK_NGRAMS, 100])
def test_documents_against_every_pair(spark, monkeypatch, held):
    monkeypatch.setattr(minhash_join, "TASK_NGRAMS", held)  # 100: components are compared in many blocks
    seed = held % 7
    texts = [None, "", " ", "Same Words", "same  words\n", *near_copies(seed)]
    found = minhash_duplicates(with_clashes(documents(spark, [(k, x, "en", "a", 1) for k, x in enumerate(texts)]), "node", "kept"), words=4).collect()
    sets = sets_of(texts, 4)
    want = components(sets, (8, 10))
    assert [tuple(x) for x in sorted(found)] == [(k, len(s), c, k == c) for k, (s, c) in enumerate(zip(sets, want, strict=True))]


def test_a_chain_whose_ends_do_not_link(spark):
    base = [f"w{k}" for k in range(200)]  # each text shifts by ten words: neighbours link, others do not
    texts = [" ".join(base[k:k + 120]) for k in range(0, 80, 10)]
    found = minhash_duplicates(documents(spark, [(9 - k, x, "en", "a", 1) for k, x in enumerate(texts)]), words=4).collect()
    assert {x.component_id for x in found} == {2} and sum(x.kept for x in found) == 1


def test_components_that_meet_are_linked_by_a_stray(spark):
    draw = np.random.default_rng(9)  # edited copies of one text: many pairs lie just above or below the limit
    base, texts = [f"w{k}" for k in range(300)], []
    for _ in range(120):
        words = list(base)
        for k in draw.choice(300, draw.integers(2, 14), replace=False):
            words[k] = f"v{draw.integers(0, 9999)}"
        texts.append(" ".join(words))
    found = minhash_duplicates(documents(spark, [(k, x, "en", "a", 1) for k, x in enumerate(texts)]), words=4).collect()
    assert [x.component_id for x in sorted(found)] == components(sets_of(texts, 4), (8, 10))


def test_keys_are_made_and_shuffled_once(spark):
    nodes = spark.createDataFrame([(k, bytearray(np.full(VALUES, k // 2, np.uint16).tobytes())) for k in range(4)] + [(9, bytearray(2 * VALUES))], "node long, signature binary")
    found = minhash_join._meetings(nodes)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {(x.node, x.weight) for x in found.collect()} == {(0, 3 * VALUES), (1, 3 * VALUES), (9, 3 * VALUES), (2, 2 * VALUES), (3, 2 * VALUES)}


def test_odd_rows(spark):
    found = minhash_duplicates(documents(spark)).collect()
    assert len(found) == 9 and [tuple(x)[2:] for x in found if x.doc_id is None] == [(None, True)]
    assert minhash_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match=r"0\.8"):
        minhash_duplicates(documents(spark), share=(1, 2))
