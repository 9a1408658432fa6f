"""Remove lines that an earlier document already has.

The lines seen so far are kept as levelled sorted runs: each batch of
documents is merged against every run, and the keys that none of them holds
become a new run. Full levels are compacted into one run of the next level, so
a batch meets few runs however many came before it. Runs stay hash-dealt and
sorted by key, so that adding a batch moves the batch and not the runs.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.text_batches import by_bytes
from vitrine.session import checkpointed

BLANKS = b" \t\n\x0b\x0c\r"
#: The largest doc_id.
LAST_ID = 2**63 - 1


def line_key(line: bytes, least: int) -> bytes | None:
    """Digest of the line without outer white space and ASCII case; None if
    fewer than `least` code points are left."""
    key = line.strip(BLANKS).lower()
    if len(key) < least or len(key) < 4 * least and len(key.decode()) < least:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


class LineRuns:
    """Line keys with the first document that holds each, in sorted runs.

    Batches must come in ascending order of doc_id.
    """

    def __init__(self, partitions: int, fan_out: int = 3):
        self.partitions, self.fan_out = partitions, fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def _sorted(self, keys: DataFrame) -> DataFrame:
        return checkpointed(keys.repartition(self.partitions, "key").sortWithinPartitions("key"))

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """batch: key and doc_id of every line; repeated rows are fine."""
        fresh = batch.groupBy("key").agg(F.min("doc_id").alias("first_id"))
        for run in self.runs():
            fresh = fresh.join(run.hint("merge"), "key", "left_anti")
        self.levels[0].append(self._sorted(fresh))
        for depth, level in enumerate(self.levels):
            if len(level) < self.fan_out:
                break
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._sorted(functools.reduce(DataFrame.unionByName, level)))
            level.clear()

    def first_holders(self) -> DataFrame:
        """key and first_id of every line added so far."""
        return functools.reduce(DataFrame.unionByName, self.runs())


#: Names a row's document: its doc_id, or for a row without one a hash of its
#: text. Rows of equal hash may share their repeated lines: these are all lines
#: of numbered documents, which every row without doc_id gives way to.
DOCUMENT = {"_id": "coalesce(cast(doc_id as long), xxhash64(text))", "_numbered": "cast(doc_id as long) is not null"}


def line_keys(docs: DataFrame, least: int) -> DataFrame:
    """_id, _numbered and key of each distinct line of a document that is long
    enough to count."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            ids, numbered, found = [], [], []
            for doc_id, given, text in zip(batch.column("_id").to_pylist(), batch.column("_numbered").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
                own = {line_key(line, least) for line in text.split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                numbered += [given] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbered, pa.bool_()), pa.array(found, pa.binary())], names=["_id", "_numbered", "key"])

    return docs.select(*[F.expr(x).alias(name) for name, x in DOCUMENT.items()], "text").mapInArrow(keys, "_id long, _numbered boolean, key binary")


def dedup_lines(docs: DataFrame, least: int = 10, batches: int = 4) -> DataFrame:
    """docs with its repeated lines removed from text, plus n_lines (before)
    and n_dropped; input columns of those two names are replaced.

    Lines are compared without outer white space and ASCII case. One of at
    least `least` code points stays only in the smallest doc_id that holds it,
    there as often as it occurs. Null text counts as one empty line and
    becomes empty. Rows that share a doc_id are one document; rows without one
    give way to every numbered document, but not to each other.
    """
    spark = docs.sparkSession
    lines = checkpointed(line_keys(docs, least))
    numbered = lines.where("_numbered").select(F.col("_id").alias("doc_id"), "key")
    cuts = numbered.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    runs = LineRuns(int(spark.conf.get("spark.sql.shuffle.partitions")))
    low = None
    for high in [*sorted({min(int(x), LAST_ID) for x in cuts}), None]:  # as doubles, the largest ids round up past a long
        batch = numbered if low is None else numbered.where(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))
        low = high
    repeated = (lines.join(runs.first_holders(), "key").where("first_id < _id or not _numbered")
                .groupBy(*DOCUMENT).agg(F.collect_set("key").alias("_repeated")))
    kept = [f for f in docs.schema.fields if f.name not in ("n_lines", "n_dropped", "_repeated", *DOCUMENT)]
    joined = (docs.select(*[f.name for f in kept], *[F.expr(x).alias(name) for name, x in DOCUMENT.items()])
              .join(repeated, [*DOCUMENT], "left").drop(*DOCUMENT))
    schema = T.StructType([*kept, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            texts, before, dropped = [], [], []
            for text, repeated in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("_repeated").to_pylist(), strict=True):
                own, gone = text.split(b"\n"), set(repeated or ())
                left = [x for x in own if line_key(x, least) not in gone] if gone else own
                texts.append(b"\n".join(left) if gone else text)
                before.append(len(own))
                dropped.append(len(own) - len(left))
            new = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[f.name] if f.name in new else batch.column(f.name) for f in schema.fields], names=schema.names)

    return joined.mapInArrow(rewrite, schema)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines of earlier ones, as a digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
