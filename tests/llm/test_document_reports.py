"""The corpus reports over whole tables, each column against a plain version."""

import hashlib
import itertools
import re
import struct
import zlib

import numpy as np
import pyarrow.parquet
import pytest

from tests.llm.test_byte_bpe import LIBRARY
from tests.llm.test_line_dedup import expected as deduplicated
from tests.llm.test_minhash_join import sets_of
from tests.llm.test_ngram_join import components
from tests.llm.test_vectors import brute_force
from vitrine.llm import byte_bpe, cover_tree, licences, line_dedup, minhash_join, ngram_join, one_bit_codes, sharding
from vitrine.llm.licence_texts import templates


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(folder):
    return pyarrow.parquet.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def vectors(folder):
    rows = pyarrow.parquet.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id").to_pylist()
    rows = [r for r in rows if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    return np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def by_id(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("report, words, share", [(ngram_join.near_duplicate_documents, 3, (90, 100)), (minhash_join.minhash_duplicate_documents, 4, (80, 100))])
def test_near_duplicates(spark, folder, docs, report, words, share):
    sets = sets_of([r["text"] for r in docs], words)
    first = [docs[k]["doc_id"] for k in components(sets, share)]
    assert [r[:3] for r in by_id(report(spark, folder))] == [(r["doc_id"], len(s), c) for r, s, c in zip(docs, sets, first, strict=True)]


def test_nearest_embeddings(spark, folder, vectors):
    ids, own = vectors
    want = brute_force(ids, own, ids[ids % 20 == 0].tolist(), 20)
    found = by_id(one_bit_codes.nearest_embeddings(spark, folder))
    assert [r[:2] for r in found] == [r[:2] for r in want]
    assert len({(r[0], r[2]) for r in found} & {(r[0], r[2]) for r in want}) >= 0.9 * len(want)
    at = {x: k for k, x in enumerate(ids.tolist())}
    assert all(abs(score - own[at[q]] @ own[at[v]]) < 1e-12 for q, _, v, score in found)


def test_highest_embeddings(spark, folder, vectors):
    ids, own = vectors
    assert by_id(cover_tree.highest_embeddings(spark, folder)) == brute_force(ids, np.floor(own * 256), ids[ids % 50 == 0].tolist(), 5)


def test_document_licences(spark, folder, docs):
    bank = licences.LicenceTemplates(templates(), 0.8)
    plain = [[(x["licence"], x["first_line"]) for x in bank.matches((r["text"] or "").encode())] for r in docs]
    found = by_id(licences.document_licences(spark, folder))
    assert found == [(r["doc_id"], x[0][0] if x else None, len(x), ",".join(f"{a}:{b}" for a, b in x)) for r, x in zip(docs, plain, strict=True)]
    assert any(plain)
    for r, matches in zip(docs, plain, strict=True):  # a whole line that is a notice by itself is always among them
        lines = (r["text"] or "").split("\n")
        alone = [k for k, line in enumerate(lines) if re.fullmatch(r"\W*(released|licensed) under the (mit|apache) license\W*", line.lower())]
        assert {*alone} <= {line for _, line in matches}


def test_sharded_documents(spark, folder, docs):
    found = by_id(sharding.sharded_documents(spark, folder))
    assert [r[:4] for r in found] == [(r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode()), "rows") for r in docs]
    slots = [sorted(r[5] for r in found if r[4] == shard) for shard in range(8)]
    assert all(x == [*range(len(x))] for x in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert {r[6] for r in found} == {None}
    for source in {r["source"] for r in docs}:  # every shard has the mixture
        ids = {r["doc_id"] for r in docs if r["source"] == source}
        counts = [sum(r[0] in ids for r in found if r[4] == shard) for shard in range(8)]
        assert max(counts) - min(counts) <= 2


def test_tokenized_documents(spark, folder, docs):
    want = []
    for r in docs:
        ids = LIBRARY.encode_ordinary(r["text"] or "")
        want.append((r["doc_id"], len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(r["text"] or "")))
    assert by_id(byte_bpe.tokenized_documents(spark, folder)) == want


def test_deduplicated_lines(spark, folder, docs):
    want = sorted((int(i), n, dropped, sha(text)) for i, text, n, dropped in deduplicated([(r["doc_id"], r["text"]) for r in docs]))
    assert by_id(line_dedup.deduplicated_lines(spark, folder)) == want
