"""Work on whole batches of texts inside Arrow functions.

The helpers keep a task's memory in proportion to a fixed number of text bytes
(or to one text, where a single text is longer) and touch words through Arrow
arrays, so that each distinct word is handled once per batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def by_bytes(batches: Iterable[pa.RecordBatch], column: str = "text",
             limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of text; null texts
    become empty ones."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
            pa.default_memory_pool().release_unused()  # else each worker keeps its largest batch's memory


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words between ASCII white space, all texts' in one array coded by
    distinct word, and the number of words of each text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    kept = pc.greater(pc.binary_length(words), 0)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    counts = np.bincount(owner[kept.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return words.filter(kept).dictionary_encode(), counts


def offsets_of(counts: np.ndarray) -> np.ndarray:
    """Where each group starts, and the end of the last one."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


class PieceIds:
    """Token ids of short strings, remembered between batches.

    Texts repeat their words, so most strings are encoded once per Python
    worker. Strings longer than LONG are not remembered, since a text without
    spaces can be one word, and the memory is emptied when it holds about
    `most` bytes.
    """

    LONG, OVERHEAD = 64, 200  # characters; bytes that an entry takes beside its string and ids

    def __init__(self, encode_many, most: int = 96 << 20):
        """encode_many: from a list of strings to the ids of each, as
        little-endian unsigned 32-bit integers in bytes."""
        self.encode_many, self.most, self.known, self.size = encode_many, most, {}, 0

    def ids(self, pieces: pa.DictionaryArray) -> tuple[memoryview, np.ndarray]:
        """Ids of all pieces in order, as little-endian unsigned 32-bit
        integers, and the byte offset of each piece's ids."""
        strings, once = pieces.dictionary.to_pylist(), {}
        if self.size > self.most:
            self.known.clear()
            self.size = 0
        new = [x for x in strings if x not in self.known]
        for x, coded in zip(new, self.encode_many(new), strict=True):
            if len(x) > self.LONG:
                once[x] = coded
            else:
                self.known[x] = coded
                self.size += self.OVERHEAD + len(x) + len(coded)
        coded = pa.array([once[x] if x in once else self.known[x] for x in strings], pa.large_binary()).take(pieces.indices)
        _, offsets, data = coded.buffers()
        return memoryview(data or b""), np.frombuffer(offsets, np.int64, len(coded) + 1)
