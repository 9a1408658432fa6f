"""What each of several filters removes, alone, after others and on average.

A filter's effect depends on what ran before it. Documents are counted by the
set of filters that they fail, so the documents a coalition of filters removes
are known for every coalition, and with them every order of the filters. The
average over all orders is the Shapley value of the removal game; it follows
from the game's potential, found coalition by coalition.
"""

from __future__ import annotations

import itertools
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import checkpointed

#: The filters of `failed_filters`, in the order of their bits.
FILTERS = "ABCDE"

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def removed_by_coalition(counts: list[int]) -> list[int]:
    """For each set of filters, as bits, how many documents fail any of them;
    counts: documents by the exact set of filters that they fail."""
    return [sum(n for failed, n in enumerate(counts) if failed & filters) for filters in range(len(counts))]


def potentials(removed: list[int]) -> list[int]:
    """The potential of each coalition times the factorial of its size, which
    makes it whole: P(S) = (removed(S) + the sum of P(S without i)) / |S|."""
    scaled = [0]
    for filters in range(1, len(removed)):
        smaller = [filters ^ 1 << k for k in range(filters.bit_length()) if filters >> k & 1]
        scaled.append(math.factorial(len(smaller) - 1) * removed[filters] + sum(scaled[x] for x in smaller))
    return scaled


def order_steps(part: str, filters: str, documents: list[int], good: list[int], toxic: list[int]) -> list[tuple]:
    """Rows of AUDIT for one part, from its counts by failed filters."""
    removed, good_lost, toxic_lost = (removed_by_coalition(x) for x in (documents, good, toxic))
    potential, every, bits = potentials(removed), len(documents) - 1, {x: 1 << k for k, x in enumerate(filters)}
    rows = []
    for order in itertools.permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            own, after = bits[name], before | bits[name]
            here = removed[after] - removed[before]
            rows.append((part, "".join(order), step, sum(documents) - removed[after], here, removed[own] - here,
                         removed[every] - removed[every ^ own], good_lost[after] - good_lost[before],
                         toxic_lost[after] - toxic_lost[before], potential[every] - len(filters) * potential[every ^ own]))
            before = after
    return rows


def audit_filters(documents: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, as AUDIT names them.

    documents has the columns part, failed (a bit per filter, the first one
    lowest), good and toxic (booleans); others are ignored. kept, removed:
    documents left after the step and taken by it; redundant: failing its
    filter but removed before; unique_fails: failing no other filter;
    shapley: removed by its filter, summed over all orders. Null counts as an
    empty part, as no failed filter and as false. No documents, no rows.
    """
    counts = documents.groupBy(F.coalesce("part", F.lit("")).alias("part"), F.coalesce("failed", F.lit(0)).cast("int").alias("failed")).agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def steps(rows: pa.Table) -> pa.Table:  # one row per set of failed filters
        by_failed = [[0] * (1 << len(filters)) for _ in range(3)]
        for row in rows.to_pylist():
            for known, name in zip(by_failed, ("documents", "good", "toxic"), strict=True):
                known[row["failed"]] = row[name]
        found = order_steps(rows["part"][0].as_py(), filters, *by_failed)
        names = [x.split()[0] for x in AUDIT.split(", ")]
        table = pa.table(dict(zip(names, zip(*found, strict=True), strict=True)))
        return table.set_column(2, "step", table["step"].cast(pa.int32()))

    return counts.groupBy("part").applyInArrow(steps, AUDIT)


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, lang and failed for every row of docs. The bits of FILTERS:

    A fewer than 100 words; B fewer than 80 distinct words in a hundred; C
    more than 10 capitals A-Z in a hundred characters; D one of #$%&*|; E the
    text of a smaller doc_id. Words lie between ASCII white space. Null text
    is empty. A row without doc_id never fails E, nor makes another fail;
    repeated rows count one by one.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "")
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", text.alias("text"), words.alias("words"))
    tests = [
        F.size("words") < 100,
        100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    failed = sum(F.when(test, 1 << k).otherwise(0) for k, test in enumerate(tests))
    known = checkpointed(own.select("doc_id", "lang", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")))
    # A text's first holder is found by partial minima and met by doc_id, so copies, however many, stay spread.
    first = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return known.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "lang", (F.col("failed") + F.when(copy, 1 << len(tests)).otherwise(0)).alias("failed"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five filters over the documents of each language. A
    document is good or toxic if any of its labels says so."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = failed_filters(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return audit_filters(docs.withColumnRenamed("lang", "part").join(labels, "doc_id", "left"), FILTERS)
