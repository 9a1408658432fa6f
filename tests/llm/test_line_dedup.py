import random

import pytest

from tests.llm.corpus_rows import documents, with_clashes
from vitrine.llm.line_dedup import LAST_ID, LineRuns, dedup_lines

LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def expected(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    order = lambda doc_id: LAST_ID if doc_id is None else doc_id
    first = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), LAST_ID), order(doc_id))
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == order(doc_id)]
        out.append((repr(doc_id), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_lines_stay_in_the_first_document(spark):
    draw = random.Random(5)
    lines = ["", "short", "ééééé", "  Ten letters! ", "ten letters!", "ÉTUDE un peu longue", "étude un peu longue", *(f"line number {k}" for k in range(20))]
    rows = [(draw.choice([None, *range(25)]), draw.choice([None, "\n".join(draw.choices(lines, k=draw.randint(0, 8)))]), "en", "a", 1) for _ in range(60)]
    found = dedup_lines(with_clashes(documents(spark, rows), "n_lines", "_repeated", "key")).collect()
    assert sorted((repr(x.doc_id), x.text, x.n_lines, x.n_dropped) for x in found) == expected(rows)
    assert found[0].key == "clash"


def test_odd_rows_and_no_rows(spark):
    found = dedup_lines(documents(spark)).collect()
    assert {x.text for x in found if x.doc_id == 4} == {"something else altogether"}
    assert dedup_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize("largest", [None, LAST_ID])
def test_many_rows_without_id_or_with_the_largest(spark, largest):
    rows = [(k if k < 10 else largest, f"line number {k}\nline number {k % 15}\nline number {k % 4}", "en", "a", 1) for k in range(40)]
    found = dedup_lines(documents(spark, rows)).collect()
    assert sorted((repr(x.doc_id), x.text, x.n_lines, x.n_dropped) for x in found) == expected(rows)


def test_full_levels_are_compacted(spark):
    runs = LineRuns(partitions=2, fan_out=2)
    for k in range(4):
        runs.add(spark.createDataFrame([(k, bytes([x])) for x in range(k + 3)], "doc_id long, key binary"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    firsts = {x.key[0]: x.first_id for x in runs.first_holders().collect()}
    assert firsts == {0: 0, 1: 0, 2: 0, 3: 1, 4: 2, 5: 3}
