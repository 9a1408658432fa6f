import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.corpus_rows import ODD, documents, with_clashes
from vitrine.llm.packing import _lower_and_apart, pack_documents, packed_documents, piece_lengths, write_buckets
from vitrine.llm.text_batches import by_bytes, tokenizer_path, words_of

FILE = tokenizer_path("word_bpe_49k.json")


def expected(text):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_piece_lengths_are_binary():
    assert piece_lengths(0, 8) == []
    assert piece_lengths(21, 8) == [8, 8, 4, 1]
    assert piece_lengths(8, 8) == [8]


def test_pieces_hold_each_token_once(spark):
    rows = [*ODD, (9, "It's 42!! (really), x.'s <|endoftext|> \x01 ÉTÉ can't.", "en", "a", 1)]
    packed = pack_documents(with_clashes(documents(spark, rows), "ids", "length"), FILE, longest=64).collect()
    assert len({x.sequence_id for x in packed}) == len(packed)
    assert all(x.offset == 0 and x.length <= 64 and not x.length & (x.length - 1) for x in packed)
    found, open_document = [], []
    for piece in packed:
        assert piece.start == sum(len(x) for x in open_document) and piece.length == len(piece.ids) // 4
        open_document.append(np.frombuffer(piece.ids, "<u4").tolist())
        if sum(map(len, open_document)) == piece.doc_tokens:
            found.append((piece.doc_id, sum(open_document, [])))
            open_document = []
    assert sorted(found, key=repr) == sorted(((r[0], expected(r[1])) for r in rows), key=repr)


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), FILE).count() == 0


def test_buckets_read_back(spark, scratch):
    packed = pack_documents(documents(spark), FILE)
    write_buckets(packed, f"{scratch}/packed")
    assert spark.read.parquet(f"{scratch}/packed/length=1").count() == packed.where("length = 1").count() > 0


def test_packed_documents_against_the_tokenizer(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {x.doc_id: expected(x.text) for x in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces = packed_documents(spark, folder).collect()
    assert sum(x.length for x in pieces) == sum(map(len, texts.values()))
    for x in pieces:
        ids = np.array(texts[x.doc_id][x.start:x.start + x.length], "<u4")
        assert (zlib.crc32(ids.tobytes()), len(texts[x.doc_id])) == (x.ids_crc32, x.doc_tokens)


def test_batches_of_text_leave_no_memory_behind():
    def held():
        return int(re.search(r"Pss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024

    texts = [" ".join(f"w{k * n % 99_991}" for k in range(400)) for n in range(1, 10_001)]  # made up for the test
    whole = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    pa.default_memory_pool().release_unused()
    before = held()
    for batch in by_bytes([whole, whole]):
        words_of(_lower_and_apart(batch.column("text")))
    del batch
    assert held() - before < 30
