from collections import Counter

from tests.llm.corpus_rows import ODD, documents, with_clashes
from vitrine.llm.sharding import interleaved_shards


def test_every_shard_has_the_mixture(spark):
    sources = ["hot"] * 400 + ["b"] * 200 + ["c"] * 100 + [None] * 100
    rows = [(k, "x", "en", source, 1) for k, source in enumerate(sources)]
    dealt = interleaved_shards(with_clashes(documents(spark, rows), "slot", "position", "row"), "source", "doc_id", 8).collect()
    assert sorted(x.doc_id for x in dealt) == list(range(800))
    for shard in range(8):
        own = [x for x in dealt if x.shard == shard]
        assert sorted(x.slot for x in own) == list(range(100))
        mixture = Counter(x.source for x in own)
        assert all(abs(mixture[s] - n) <= 1 for s, n in (("hot", 50), ("b", 25), ("c", 12.5), (None, 12.5)))


def test_odd_rows_and_few_rows(spark):
    dealt = interleaved_shards(documents(spark), "source", "doc_id", 4).collect()
    assert sorted(Counter(x.shard for x in dealt).values()) == [2, 2, 2, 3] and len(dealt) == len(ODD)
    few = interleaved_shards(documents(spark, ODD[:2]), "source", "doc_id", 8).collect()
    assert [x.slot for x in few] == [0, 0] and few[0].shard != few[1].shard
    assert interleaved_shards(documents(spark, []), "source", "doc_id", 8).count() == 0
