"""Byte-level BPE over whole texts, encoding and decoding.

Pre-tokens are found without a regular expression. Each code point becomes a
symbol (its class and what follows it); a symbol is a function from the
scanner's state to its next state. Composing functions is associative, and a
composition of REACH of them no longer depends on the state they start from,
so the state before every code point of a batch comes from a few array
look-ups. The slices between boundaries are merged pair by pair once per
distinct slice.
"""

from __future__ import annotations

import base64
import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_batches import PieceIds, by_bytes, offsets_of, tokenizer_path

#: Code points with the Unicode property White_Space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)

# Symbols. A blank is U+0020, which joins the word after it; a break is any
# other white space. SHORT and LONG are apostrophes before s, t, m, d and
# before re, ve, ll.
LETTER, NUMBER, OTHER, SHORT, LONG, LAST_BLANK, LAST_BREAK, SPACE = range(8)
FIRST = 8  # added to the symbol of a text's first code point

# States: what the token so far may still take.
CLOSED, BLANK, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, ONE_MORE, TWO_MORE = range(8)

REACH = 4


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a token begins, by 16 * state + symbol."""
    opened = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SHORT: ONE_MORE, LONG: TWO_MORE,
              LAST_BLANK: BLANK, LAST_BREAK: CLOSED, SPACE: IN_SPACE}
    joined = {(s, LETTER): IN_LETTERS for s in (BLANK, IN_LETTERS)} | {(s, NUMBER): IN_NUMBERS for s in (BLANK, IN_NUMBERS)}
    joined |= {(s, x): IN_OTHERS for s in (BLANK, IN_OTHERS) for x in (OTHER, SHORT, LONG)} | {(IN_SPACE, SPACE): IN_SPACE}
    joined |= {(ONE_MORE, x): CLOSED for x in opened} | {(TWO_MORE, x): ONE_MORE for x in opened}
    after, begins = np.zeros(128, np.uint8), np.zeros(128, bool)
    for state in range(8):
        for symbol, fresh in opened.items():
            after[16 * state + symbol] = joined.get((state, symbol), fresh)
            begins[16 * state + symbol] = (state, symbol) not in joined
            after[16 * state + symbol + FIRST], begins[16 * state + symbol + FIRST] = fresh, True
    return after, begins


AFTER, BEGINS = _transitions()


@functools.cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    first = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((first.get(unicodedata.category(chr(x))[0], OTHER) for x in range(0x110000)), np.uint8, 0x110000)
    table[list(WHITE_SPACE)] = SPACE
    return table


def pre_token_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions where a pre-token begins, in texts laid end to end.

    points: code points; text_starts: where each non-empty text begins.
    """
    if not len(points):
        return np.zeros(0, np.int64)
    symbols = _classes()[points]
    ends = np.zeros(len(points) + 2, bool)  # whether a text ends before this position
    ends[text_starts], ends[len(points):] = True, True
    padded = np.concatenate((points, np.zeros(2, points.dtype)))
    last = np.append(symbols[1:] != SPACE, False) & ~ends[1:-1]  # white space before something else
    space = np.flatnonzero(symbols == SPACE)
    symbols[space] = np.where(last[space], np.where(points[space] == 0x20, LAST_BLANK, LAST_BREAK), SPACE)
    quotes = np.flatnonzero(points == ord("'"))
    one, two = padded[quotes + 1], padded[np.minimum(quotes + 2, len(points) + 1)]
    within = ~ends[quotes + 1]
    symbols[quotes[within & np.isin(one, [*map(ord, "stmd")])]] = SHORT
    pair = one.astype(np.uint64) << np.uint64(32) | two
    within &= ~ends[np.minimum(quotes + 2, len(points) + 1)]
    symbols[quotes[within & np.isin(pair, np.array([ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")], np.uint64))]] = LONG
    symbols[text_starts] += FIRST
    before = np.concatenate((np.full(REACH, LETTER + FIRST, np.uint8), symbols))
    state = np.zeros(len(points), np.uint8)
    for k in range(REACH):
        state = AFTER[(state << 4) | before[k:k + len(points)]]
    return np.flatnonzero(BEGINS[(state << 4) | symbols])


def pre_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts' pre-tokens in one array, and how many each text has."""
    texts = pa.concat_arrays([texts])  # drops what a slice leaves out
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    raw = memoryview(data or b"")[at[0]:at[-1]]
    points = np.frombuffer(str(raw, "utf-8").encode("utf-32-le"), np.uint32)
    place = offsets_of(1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000))
    filled = np.flatnonzero(np.diff(at))
    starts = pre_token_starts(points, np.searchsorted(place, at[filled] - at[0]))
    cuts = np.append(place[starts], place[-1])
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(raw))
    return pieces.dictionary_encode(), np.diff(np.searchsorted(cuts[:-1], at - at[0]))


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _slice_ids(path: str) -> PieceIds:
    import tiktoken

    merge = tiktoken.Encoding("slices", pat_str="(?s:.+)", mergeable_ranks=read_ranks(path), special_tokens={})
    return PieceIds(lambda slices: (np.array(merge.encode_ordinary(x), "<u4").tobytes() for x in slices))


@functools.cache
def _token_bytes(path: str) -> pa.Array:
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


def _with(batch: pa.RecordBatch, drop: str, **columns: pa.Array) -> pa.RecordBatch:
    kept = {name: batch.column(name) for name in batch.schema.names if name != drop}
    return pa.RecordBatch.from_pydict(kept | columns)


def _cut(data: memoryview, ends: np.ndarray) -> pa.Array:
    return pa.array([bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and ids: the text's token ids, as little-endian unsigned 32-bit
    integers. Null and empty texts have no ids; rows that repeat are encoded
    one by one; other columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            slices, counts = pre_tokens(batch.column("text"))
            data, at = _slice_ids(ranks_file).ids(slices)
            yield _with(batch, "text", ids=_cut(data, at[offsets_of(counts)]))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Adds decoded: the bytes that a row's ids stand for (null ids: none).
    The vocabulary is one array of bytes with an offset for each id; decoding
    takes its slices in order."""
    schema = "doc_id long, ids binary, decoded binary"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _token_bytes(ranks_file)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [x or b"" for x in part.column("ids").to_pylist()]
                taken = vocabulary.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
                _, offsets, data = taken.buffers()
                at = np.frombuffer(offsets, np.int64, len(taken) + 1)
                yield _with(part, "decoded", decoded=_cut(memoryview(data or b""), at[offsets_of([len(x) // 4 for x in ids])]))

    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    coded = decode_ids(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
