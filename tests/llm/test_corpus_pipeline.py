"""The texts and the credential are made up for the test."""

import numpy as np

import corpus_pipeline
from tests.llm.corpus_rows import ODD, documents


def test_one_row_of_near_copies_stays(spark, scratch):
    one, other = (" ".join(f"{x}{k}" for k in range(40)) for x in "ab")
    rows = [(7, one), (7, one), (7, other), (3, f"{one} more"), (None, one), (None, f"{other} more"), (None, "no copy of it"), (8, ""), (8, "")]
    found = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, [(*x, "en", "a", 1) for x in rows]), scratch).collect()
    assert sorted((repr(x.doc_id), x.text) for x in found) == sorted([("3", f"{one} more"), ("7", other), ("None", "no copy of it"), ("8", ""), ("8", "")])


def test_texts_are_not_shuffled_while_copies_are_few(spark, scratch):
    rows = [(k, f"one two three four five six seven eight {k % 2}", "en", "a", 1) for k in range(4)]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, rows), scratch)
    assert sorted(x.doc_id for x in kept.collect()) == [0, 1]
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_stages_on_small_tables(spark, scratch):
    prose = [" ".join(np.random.default_rng(k).choice(["river", "stone", "light", "maps", "cold", "seven", "of"], 40)) for k in range(60)]
    rows = [(100 + k, f"{text}.\nA line that every text has.", "en", "a", 300) for k, text in enumerate(prose)]
    rows += [(200 + k, f"{text.upper()}!!!###", "en", "a", 300) for k, text in enumerate(prose[:20])]
    rows += [(300, f"{prose[0]} token = abcdef0123456789abcdef and more", "en", "b", 300), (301, f"{prose[0]} token = abcdef0123456789abcdef and less", "en", "b", 300)]
    documents(spark, [*rows, *ODD]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 200)) for r in rows if r[0] < 300], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {x.doc_id: x.text for x in docs.collect()}
    assert {*range(100, 160)} <= kept["quality classifier"].keys() and not {*range(200, 220)} & kept["quality classifier"].keys()
    assert sum("every text" in (x or "") for x in kept["line dedup"].values()) == 1
    assert 300 in kept["n-gram Jaccard join"] and 301 not in kept["n-gram Jaccard join"]
    assert "[secret]" in kept["secret scan"][300] and "abcdef0123" not in kept["secret scan"][300]
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == len(kept["secret scan"])
