import numpy as np
import pytest

from vitrine.llm.cover_tree import SHRINK, DualSearch, cover, highest_products
from vitrine.llm.one_bit_codes import approximate_neighbours, candidates, coded_vectors
from vitrine.llm.vector_blocks import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string"


def table(spark, rows):
    return spark.createDataFrame([(k, None if x is None else [None if y is None else float(y) for y in x], "clash") for k, x in rows], SCHEMA)


def brute_force(ids, vectors, queries, k):
    out = []
    for q in queries:
        scores = vectors @ vectors[ids.tolist().index(q)]
        order = [x for x in np.lexsort((ids, -scores)) if ids[x] != q][:k]
        out += [(q, rank, int(ids[x]), scores[x]) for rank, x in enumerate(order, 1)]
    return out


@pytest.fixture(scope="module")
def clustered():
    draw = np.random.default_rng(1)
    rows = draw.standard_normal((12, 32))[draw.integers(0, 12, 900)] + 0.3 * draw.standard_normal((900, 32))
    rows[5] = rows[6] = rows[7]  # ties
    return rows.astype(np.float32).astype(float)


def test_one_bit_codes_find_nine_tenths(spark, clustered):
    vectors = usable_vectors(table(spark, enumerate(clustered.tolist())), "vec_id", "embedding", zero=False)
    found = approximate_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    want = brute_force(np.arange(900), clustered, range(0, 900, 20), 10)
    assert len({(x.query_id, x.vec_id) for x in found} & {(q, v) for q, _, v, _ in want}) >= 0.9 * len(want) == 0.9 * len(found)
    assert all(abs(x.score - clustered[x.query_id] @ clustered[x.vec_id]) < 1e-9 for x in found)


def test_codes_leave_few_vectors_to_rerank(spark, data_root):
    vectors = usable_vectors(spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet"), "vec_id", "embedding", zero=False)
    held, centre = coded_vectors(vectors, {}, 0).toArrow(), np.zeros(64)
    ids, own = held.column("vec_id").to_numpy(), np.stack(held.column("vector").to_numpy())
    asked = ids % 20 == 0
    near = [*candidates(own[asked], ids[asked], held, centre, 20, 1.2, 0)]
    best = [[x for x in np.argsort(-(own @ query)) if ids[x] != query_id][:20] for query_id, query in zip(ids[asked], own[asked], strict=True)]
    assert np.mean([len(x) for x in near]) < 0.1 * len(ids)
    assert np.mean([len(np.intersect1d(x, y)) for x, y in zip(near, best, strict=True)]) > 0.95 * 20


def test_a_cover_tree_keeps_its_promises(clustered):
    def look(node):
        assert np.linalg.norm(clustered[node.points] - node.centre, axis=1).max() <= node.radius
        centres = np.stack([x.centre for x in node.children]) if node.children else np.zeros((0, 32))
        apart = np.linalg.norm(centres[:, None] - centres, axis=2)[np.triu_indices(len(centres), 1)]
        assert all(apart > SHRINK * node.radius) and all(x.radius <= SHRINK * node.radius for x in node.children)
        assert sorted(np.concatenate([x.points for x in node.children] or [node.points])) == sorted(node.points)
        return 1 + max(map(look, node.children), default=0)

    assert look(cover(clustered)) > 1


def test_pairs_of_nodes_are_left():
    draw = np.random.default_rng(2)
    whole = np.floor(64 * (draw.standard_normal((12, 32))[draw.integers(0, 12, 900)] + 0.1 * draw.standard_normal((900, 32))))
    found = DualSearch(np.arange(900), whole, np.arange(900), whole, 5)
    found.run()
    assert found.scored < 0.2 * 900 * 900
    assert [(q, rank, v, s) for q, (ids, scores) in enumerate(found.best) for rank, (v, s) in enumerate(zip(ids, scores, strict=True), 1)] == brute_force(np.arange(900), whole, range(900), 5)


def test_large_components_stay_exact(spark):
    rows = [(k, [3e7 + k % 5, 1e8 - k, (-1) ** k * 2e7]) for k in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = highest_products(vectors, vectors.where("vec_id < 9"), 5).collect()
    for q in range(9):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(rows[q][1], x, strict=True)), v) for v, x in rows if v != q)[:5]
        assert [(-s, v) for s, v in scores] == [(x.score, x.vec_id) for x in sorted(found) if x.query_id == q]


def test_cover_trees_are_exact(spark, clustered):
    whole = np.floor(clustered * 64)
    vectors = usable_vectors(table(spark, enumerate(whole.tolist())), "vec_id", "embedding")
    found = sorted(map(tuple, highest_products(vectors, vectors.where("vec_id % 7 = 0"), 5).collect()))
    assert found == brute_force(np.arange(900), whole, range(0, 900, 7), 5)


def test_odd_vectors(spark):
    rows = [(0, [1, 2]), (1, [2, 1]), (1, [2, 1]), (2, None), (3, []), (4, [0, 0]), (5, [float("nan"), 1]), (6, [float("inf"), 1]), (7, [None, 1]), (8, [1, 2, 3]), (None, [1, 1])]
    for search, zero, others in ((approximate_neighbours, False, [1]), (highest_products, True, [1, 4])):
        vectors = usable_vectors(table(spark, rows), "vec_id", "embedding", zero)
        found = search(vectors, vectors, 5).orderBy("query_id", "rank").collect()
        assert [x.vec_id for x in found if x.query_id == 0] == others and not [x for x in found if x.query_id == 8]
        assert search(vectors.limit(0), vectors.limit(0), 5).count() == 0
