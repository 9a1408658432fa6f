"""Turn raw documents into training sequences, stage by stage.

Poor documents go, then lines that an earlier document has, then near copies
of whole documents; credentials are blanked out; what is left is packed. Each
stage is written before the next one reads it, so a stopped run loses no more
than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.line_dedup import dedup_lines
from vitrine.llm.ngram_join import near_duplicates
from vitrine.llm.packing import pack_documents
from vitrine.llm.quality import ACCEPTED, learn_quality, score_quality
from vitrine.llm.secrets import find_secrets, redact
from vitrine.llm.text_batches import tokenizer_path
from vitrine.session import checkpointed, held_against, run_dir


def _rewritten(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("quality_score") >= ACCEPTED).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has."""
    return _rewritten(dedup_lines(docs), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row, by doc_id, of each group whose five-word n-grams agree to
    80 percent. Rows without an id come last; rows that share one count one by
    one. Row keys are written with the rows, so that every read has the same.
    Only the keys of copies move between tasks, not the texts."""
    folder = run_dir(spark, "corpus-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    linked = checkpointed(near_duplicates(rows, id_column="_row").where("doc_id != component_id").select(F.col("doc_id").alias("_row"), "component_id"))
    members = linked.unionByName(linked.select(F.col("component_id").alias("_row"), "component_id").distinct())
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = rows.select("_row", "doc_id").join(members, "_row").groupBy("component_id").agg(F.min(place)["_row"].alias("_row"))
    copies = checkpointed(members.join(firsts, "_row", "left_anti").select("_row"))
    return held_against(rows, copies, "_row", "left_anti").select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every credential replaced by a mark."""
    return _rewritten(redact(find_secrets(docs, "source", "source")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of token ids, none of them across documents."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("secret scan", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents table, each written as Parquet in a
    new folder under the session's shared one."""
    folder, docs = run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
