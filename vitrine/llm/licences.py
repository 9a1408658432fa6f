"""Find licence notices in texts by their word pairs.

A notice may stand anywhere: within a line, or across several. Every passage of
a text that begins and ends with pairs of a licence template is compared to it
by the Dice coefficient of their sets of neighbouring word pairs. Sizes come
first: a passage can only agree with a template when it holds most of the
template's pairs within a bounded length, so most texts are left at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.licence_texts import templates
from vitrine.llm.text_batches import by_bytes, offsets_of

_NORMAL = bytes(x + 32 if 65 <= x <= 90 else x if x >= 128 or x == 10 or chr(x).isalnum() else 32 for x in range(256))
#: Words that name a licence or its version: without them the rest of a notice fits any licence.
_TELLING = re.compile(rb"v?[1-9]|mit|apache|bsd|isc|mpl|mozilla|gnu|[la]?gpl|lesser|affero|cc0?|creative|sa|nc|nd|sharealike|noncommercial|noderivatives")
MATCH = "array<struct<licence:string,dice:double,first_line:int,last_line:int>>"
#: A template of at most so many words with "under" among them cites a licence
#: by its name. Other texts mention that name too, without putting anything under it.
CITATION = 20
#: Passages of one text that are compared to a template at a time.
STARTS = 1000


def word_pairs(passage: bytes) -> set[tuple[bytes, bytes]]:
    """Neighbouring words; a passage of one word has one pair, with nothing."""
    words = passage.split()
    return {*zip(words, words[1:] or [b""], strict=False)}


class LicenceTemplates:
    def __init__(self, texts: list[tuple[str, str]], least: float):
        """texts: licence id and text of each template, of two words or more."""
        self.least, self.licences = least, [licence for licence, _ in texts]
        plain = [text.encode().translate(_NORMAL) for _, text in texts]
        self.pairs = [word_pairs(x) for x in plain]
        self.telling = [{x for x in text.split() if _TELLING.fullmatch(x)} for text in plain]
        self.cites = [b"under" in x.split() and len(x.split()) <= CITATION for x in plain]
        self.sizes = np.array([len(x) for x in self.pairs])
        # 2 * shared >= least * (size + own) and size >= shared
        self.needed = np.ceil(least * self.sizes / (2 - least) - 1e-9).astype(int)
        self.spans = [int(len(x.split()) * (2 / least - 1)) + 1 for x in plain]
        known = sorted(set().union(*self.pairs))
        self.codes = {x: k for k, x in enumerate(sorted({x for pair in known for x in pair}), 1)}
        self.pair_at = np.full((len(self.codes) + 1, len(self.codes) + 1), len(known), np.int32)
        self.holds = np.zeros((len(known) + 1, len(texts)), bool)  # the last row is for all other pairs
        for k, (a, b) in enumerate(known):
            self.pair_at[self.codes[a], self.codes[b]] = k
            self.holds[k] = [(a, b) in own for own in self.pairs]

    def best(self, passage: bytes) -> tuple[str, float] | None:
        """The licence of the most similar template (ties to the first by
        name) whose telling words the passage has, if it reaches the least
        similarity."""
        words, pairs = {*passage.split()}, word_pairs(passage)
        found = [(2 * len(pairs & own) / (len(own) + len(pairs)), licence)
                 for licence, own, telling in zip(self.licences, self.pairs, self.telling, strict=True) if telling <= words]
        dice, licence = min(found, key=lambda x: (-x[0], x[1]), default=(0, ""))
        return (licence, dice) if dice >= self.least else None

    def _passages(self, k: int, words: np.ndarray, pairs: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """For each place where a passage like template k can begin, the one
        that shares most with it: its lead, first and last word. The lead
        counts shared pairs less those that only one side has.

        words and pairs: codes; last: where each pair stood before.
        """
        own, span, needed = self.holds[pairs, k], self.spans[k], self.needed[k]
        hits = np.flatnonzero(own)
        starts = hits[:len(hits) - needed + 1]
        starts = starts[hits[needed - 1:] - starts < span]
        reach = np.zeros(len(starts), np.int64)  # the first word by which all telling words have come
        for word in self.telling[k]:
            places = np.append(np.flatnonzero(words == self.codes[word]), len(words) + span)
            reach = np.maximum(reach, places[np.searchsorted(places, starts)])
        for at in range(0, len(starts), STARTS):
            first = starts[at:at + STARTS, None]
            place = first + np.arange(span)
            inside = np.minimum(place, len(pairs) - 1)
            new = last[inside] < first
            size, shared = np.cumsum(new, 1), np.cumsum(new & own[inside], 1)
            fits = (2 * shared >= self.least * (size + self.sizes[k])) & (place < len(pairs)) & (place + 1 >= reach[at:at + STARTS, None])
            lead = np.where(fits, 3 * shared - size - self.sizes[k], -1)
            end = lead.argmax(1)
            for a, b, x in zip(first[:, 0].tolist(), end.tolist(), lead[np.arange(len(end)), end].tolist(), strict=True):
                if x >= 0:
                    yield x, a, a + b + 1

    def matches(self, text: bytes) -> list[dict]:
        """Notices that do not overlap, in their order; of passages that do,
        the one with the largest lead stays. A licence's bare name counts when
        its lines by themselves are like a notice."""
        plain = text.translate(_NORMAL)
        words = plain.split()
        coded = np.fromiter((self.codes.get(x, 0) for x in words), np.int64, len(words))
        pairs = self.pair_at[coded[:-1], coded[1:]]
        present = np.unique(pairs[pairs < len(self.holds) - 1])
        likely = np.flatnonzero(self.holds[present].sum(0) >= self.needed) if len(present) else present
        if not len(likely):
            return []
        seen: dict[tuple[bytes, bytes], int] = {}
        last = np.empty(len(pairs), np.int64)
        for k, pair in enumerate(zip(words, words[1:], strict=False)):
            last[k], seen[pair] = seen.get(pair, -1), k
        lines = plain.split(b"\n")
        ends = offsets_of([len(line.split()) for line in lines])[1:]
        found = {(*x, self.cites[k]) for k in likely.tolist() for x in self._passages(k, coded, pairs, last)}
        taken, out = np.zeros(len(words), bool), []
        for _, a, b, cites in sorted(found, key=lambda x: (-x[0], *x[1:])):
            if taken[a:b + 1].any():
                continue
            first, final = np.searchsorted(ends, [a, b], "right").tolist()
            if cites and b"under" not in words[a:b + 1] and not self.best(b" ".join(lines[first:final + 1])):
                continue
            taken[a:b + 1] = True
            licence, dice = self.best(b" ".join(words[a:b + 1]))
            out.append((a, {"licence": licence, "dice": dice, "first_line": first, "last_line": final}))
        return [x for _, x in sorted(out, key=lambda x: x[0])]


def find_licences(docs: DataFrame, texts: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """doc_id and licences: the matching passages of the text, as licence,
    dice, first_line and last_line (from 0), in their order.

    Case, punctuation, white space and line ends do not count; a passage has at
    most 2 / least - 1 times as many words as its template. Null and empty texts have
    no matches; rows that repeat are searched one by one; other columns are
    ignored. texts: licence id and text of each template.
    """
    bank = LicenceTemplates(texts or templates(), least)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())]))
        for batch in by_bytes(batches):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([bank.matches(x) for x in texts], kind)], names=["doc_id", "licences"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, f"doc_id long, licences {MATCH}")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its first licence, how many notices it has, and all
    of them as licence:first line."""
    found = find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.get("licences", F.lit(0))["licence"].alias("licence"), F.size("licences").cast("long").alias("n_notices"),
                        F.array_join(F.transform("licences", lambda x: F.concat_ws(":", x["licence"], x["first_line"])), ",").alias("notices"))
