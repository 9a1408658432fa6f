"""Deal documents to training shards so that each has the corpus's mixture.

Proportional stratified interleaving: the rows of each source are shuffled by
a seeded hash and ranked; a row's fractional rank says how far through its
source it lies. Sorted by fractional rank, the sources interleave in
proportion, so any contiguous cut of that order holds the mixture. The cuts
give shards whose row counts are at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.positions import with_position


def interleaved_shards(rows: DataFrame, source: str, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Adds shard (from 0) and slot (place within the shard, gapless from 0);
    input columns of those names are replaced.

    Rows without a source form a source of their own. Rows with equal keys tie
    in the shuffle and are ordered by a hash of all their columns; fully equal
    rows are interchangeable. Fewer rows than shards leave some shards empty.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    shuffled = rows.select(F.struct(*[c for c in rows.columns if c not in ("shard", "slot")]).alias("row"),
                           F.col(source).alias("source"), F.xxhash64(F.lit(seed), F.col(key)).alias("seeded"),
                           F.xxhash64(*rows.columns).alias("rest"))
    ranked = with_position(shuffled, [F.col("source"), F.col("seeded"), F.col("rest")])
    sources = ranked.groupBy("source").agg(F.min("position").alias("first"), F.count("*").alias("rows"))
    mixed = (ranked.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
             .select("row", "r.source", "seeded", "rest",
                     ((F.col("position") - F.col("first") + 0.5) / F.col("rows")).alias("through")))
    placed = with_position(mixed, [F.col("through"), F.col("source"), F.col("seeded"), F.col("rest")])
    total = ranked.count()
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    # The first place of shard s is the smallest p with p * shards >= s * total.
    return (placed.withColumn("shard", shard)
            .select("row.*", F.col("shard").cast("int").alias("shard"),
                    F.expr(f"position - (shard * {total} + {shards - 1}) div {shards}").alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards with near-equal row counts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return interleaved_shards(docs, "source", "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
