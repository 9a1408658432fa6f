import itertools
import random
import re

from tests.llm.corpus_rows import documents, with_clashes
from vitrine.llm.filter_audit import FILTERS, audit_filters, document_filter_audit, failed_filters, order_steps


def failures(rows):
    """The filters that each (doc_id, text, ...) fails, by the plain rules."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        capitals = sum("A" <= x <= "Z" for x in text)
        failed = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text),
                  bool(set(text) & set("#$%&*|")), doc_id is not None and doc_id > first[text]]
        out.append({x for x, y in zip(FILTERS, failed, strict=True) if y})
    return out


def replay(rows, good, toxic):
    """Every order applied document by document."""
    failed, out, sums = failures(rows), [], {}
    parts = {(r[2] or "") for r in rows}
    for part in parts:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        for order in itertools.permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in failed[k]]
                left = [k for k in left if name not in failed[k]]
                sums[part, name] = sums.get((part, name), 0) + len(gone)
                out.append((part, name, ("".join(order), step, len(left), len(gone), sum(name in failed[k] for k in own) - len(gone),
                                         sum(failed[k] == {name} for k in own), sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone))))
    return sorted((part, *row, sums[part, name]) for part, name, row in out)


def made_up_rows():
    draw = random.Random(3)
    texts = [None, "", "SHOUT", "a $ b", "é É é", " ".join(f"w{k}" for k in range(100)), " ".join(f"W{k}" for k in range(99)), "again " * 150, "x\x0by\x1cz",
             " ".join(f"w{k % 80}" for k in range(100)), "\t".join(f"w{k % 79}" for k in range(100))]
    return [(k // 2 if k % 9 == 0 else k, draw.choice(texts), draw.choice(["en", "de", None, ""]), "a", 1) for k in range(120)] + [(None, "SHOUT", "en", "a", 1)] * 2


def test_audit_equals_a_replay_of_all_orders(spark, scratch):
    rows = made_up_rows()
    labels = [(k, k % 3 == 0, k % 5 == 0) for k in range(0, 120, 2)]
    with_clashes(documents(spark, rows), "failed", "digest", "good", "part").write.parquet(f"{scratch}/documents.parquet")
    extra = [(4, None, None), (6, 1, 1), (None, 1, 1)]
    spark.createDataFrame([(k, int(a), int(b)) for k, a, b in labels] + extra, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    good, toxic = {k for k, a, _ in labels if a} | {6}, {k for k, _, b in labels if b} | {6}
    assert sorted(map(tuple, document_filter_audit(spark, scratch).collect())) == replay(rows, good, toxic)


def test_odd_rows(spark):
    rows = [(r.doc_id, r.failed) for r in failed_filters(documents(spark)).collect()]
    assert len(rows) == 9 and dict(rows)[5] in (0b00001, 0b00010)
    assert [doc_id for doc_id, failed in rows if failed >> 4] == [1]  # an empty text after a null one
    assert failed_filters(documents(spark, [])).count() == 0
    assert audit_filters(spark.createDataFrame([], "part string, failed int, good boolean, toxic boolean"), "AB").count() == 0


def test_nulls_count_as_nothing_failed(spark):
    found = audit_filters(spark.createDataFrame([(None, None, None, None), ("", 3, True, None)], "part string, failed int, good boolean, toxic boolean"), "AB")
    assert sorted(map(tuple, found.collect())) == sorted(order_steps("", "AB", [1, 0, 0, 1], [0, 0, 0, 1], [0] * 4))
