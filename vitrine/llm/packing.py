"""Pack documents into training sequences that never cross documents.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then one for each binary digit of the rest.
Each piece is a sequence of its own, so attention never sees another document,
no sequence needs padding, and sequences of one length form a bucket that
trains as full batches.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_batches import PieceIds, by_bytes, offsets_of, tokenizer_path, words_of

#: A control character, between words that are encoded in one call.
MARK = "\x01"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def _lower_and_apart(texts: pa.Array) -> pa.Array:
    """ASCII lower case, with the marks that end a word set apart from it, so
    that fewer distinct words have to be encoded."""
    return pc.replace_substring_regex(pc.ascii_lower(texts), r"([0-9a-z])([!#$%&*,.:;?|]+)(\s|$)", r"\1 \2\3")


@functools.cache
def _word_ids(path: str) -> PieceIds:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids

    def encode(words: list[str]) -> Iterator[bytes]:
        """Many words in one call, told apart by the mark's id between them."""
        for at in range(0, len(words), 1000):
            part = words[at:at + 1000]
            ids = np.array(tokenizer.encode(f" {MARK} ".join(part), add_special_tokens=False).ids, "<u4")
            cuts = 4 * np.flatnonzero(ids == mark[0])
            if len(mark) == 1 and len(cuts) == len(part) - 1:
                coded = ids.tobytes()
                yield from (coded[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(coded)], strict=True))
            else:  # a word holds the mark
                yield from (np.array(tokenizer.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in part)

    return PieceIds(encode)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to `tokens`, none above `longest`."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, longest: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece: doc_id, start (tokens of its document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens (with the closing
    `end_id`), sequence_id and offset (always 0: a sequence is one piece).

    The tokenizer must ignore case, drop white space, and split there and
    between letters and marks, so that a text's ids are those of its words in
    order. Null and empty texts give the closing id
    alone. Rows that repeat, and rows without doc_id, are packed like any
    other. Other columns of `docs` are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _word_ids(tokenizer_file), np.uint32(end_id).astype("<u4").tobytes()
        for batch in by_bytes(batches):
            words, counts = words_of(_lower_and_apart(batch.column("text")))
            data, at = encoder.ids(words)
            ends = at[offsets_of(counts)]
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                ids, start = bytes(data[a:b]) + end, 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
                    start += length
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).mapInArrow(pack, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(packed: DataFrame, folder: str) -> None:
    """Write the sequences with one folder for each length."""
    packed.write.partitionBy("length").parquet(folder)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed, with a checksum in place of the ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
