"""Find credentials in texts and judge them by who else has them.

Three patterns find assignments, access keys and hexadecimal strings. Other
long mixed strings are only candidates: a value that many repositories or
owners share is a copied example, while one that a single owner has looks like
a live credential and is reported too. Everything here is built from Spark's
own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import checkpointed

#: Kinds in the order of equal starts: pattern, group of the value, least length of the value.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "opaque": (r"[A-Za-z0-9+/_-]{24,}", 0, 24),
}
BASE = ("assign", "access", "hex")


def _finds(text: Column, kind: str) -> Column:
    """Each match with the code points between it and the one before."""
    pattern, group, _ = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    both = F.zip_with(gaps, F.arrays_zip(whole.alias("whole"), values.alias("value")), lambda gap, x: F.struct(
        F.lit([*KINDS].index(kind)).alias("kind"), gap.alias("gap"), F.length(x["whole"]).alias("length"), x["value"].alias("value")))
    return F.when(text.rlike(pattern), F.slice(both, 1, F.size(both) - 1)).otherwise(F.array())


def secret_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row per match: doc_id, text_hash, repository, owner, kind (number),
    start, end and value. Positions count code points."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"), F.flatten(F.array(*[_finds(text, kind) for kind in KINDS])).alias("finds"))
    # Rows that repeat a document in full would count its gaps twice.
    finds = (rows.select("doc_id", "text_hash", "repository", "owner", F.posexplode("finds").alias("place", "find"))
             .select("doc_id", "text_hash", "repository", "owner", "place", "find.*")
             .dropDuplicates(["doc_id", "text_hash", "repository", "owner", "place"]))
    so_far = Window.partitionBy("doc_id", "text_hash", "repository", "owner", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    least = F.element_at(F.array(*[F.lit(n) for _, _, n in KINDS.values()]), F.col("kind") + 1)
    return (finds.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
            .where(F.length("value") >= least).drop("place", "gap", "length"))


def ownership(candidates: DataFrame) -> DataFrame:
    """Per value: how many distinct repositories and owners have it, and how
    often it was found. Copies are merged before values meet, so a common value
    makes no large group."""
    value = F.sha2(F.col("value"), 256).alias("value_hash")
    count = lambda column: (candidates.select(value, column).distinct().groupBy("value_hash").agg(F.count(column).alias(f"n_{column}")))
    finds = candidates.groupBy(value).agg(F.count("*").alias("n_finds"))
    return count("repository").join(count("owner"), "value_hash").join(finds, "value_hash")


def with_ownership(found: DataFrame) -> DataFrame:
    """The candidates beside what `ownership` tells of their value.

    A value that would fill more than a quarter of an even task is broadcast.
    With P shuffle partitions there are at most 4 P of them.
    """
    share = 4 * int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed, owned = found.withColumn("value_hash", F.sha2("value", 256)), checkpointed(ownership(found))
    is_common = F.col("n_finds") * share > owned.agg(F.sum("n_finds")).scalar()
    common = F.broadcast(owned.where(is_common))
    rare = hashed.join(common.select("value_hash"), "value_hash", "left_anti").join(owned.where(~is_common), "value_hash")
    return hashed.join(common, "value_hash").unionByName(rare)


def find_secrets(docs: DataFrame, repository: str, owner: str, most_owners: int = 1) -> DataFrame:
    """docs plus secrets: an array of (start, end, kind, n_repositories,
    n_owners, copied) by start, then kind; an input column of that name is
    replaced.

    copied marks a value that more than `most_owners` owners or repositories
    have. Matches of the three base patterns are always in the array; an
    opaque string only if it is not copied, holds digits and letters of both
    cases and overlaps no base match. Null text has no secrets; rows without
    repository or owner add to no count.
    """
    found = checkpointed(secret_candidates(docs, repository, owner))
    copied = F.greatest("n_repository", "n_owner") > most_owners
    judged = (with_ownership(found)
              .where(f"kind < {len(BASE)} or not greatest(n_repository, n_owner) > {most_owners}"
                     " and value rlike '[0-9]' and value rlike '[a-z]' and value rlike '[A-Z]'"))
    names = F.array(*map(F.lit, KINDS))
    secret = F.struct(F.col("start"), F.col("kind").alias("order"), F.col("end"), F.element_at(names, F.col("kind") + 1).alias("kind"),
                      F.col("n_repository").alias("n_repositories"), F.col("n_owner").alias("n_owners"), copied.alias("copied"))
    spans = judged.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.sort_array(F.collect_set(secret)).alias("_all"))
    base = F.filter("_all", lambda x: x["order"] < len(BASE))
    apart = F.filter("_all", lambda x: (x["order"] < len(BASE)) | ~F.exists(base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    kept = [c for c in docs.columns if c != "secrets"]
    keyed = docs.select(F.struct(*kept).alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return (keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("row.*", F.coalesce(apart, F.array()).alias("secrets")))


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The result of find_secrets with every reported span replaced in text;
    spans that overlap are replaced as one."""
    ends = F.transform("secrets", lambda x, i: F.array_max(F.transform(F.slice("secrets", 1, i + 1), lambda y: y["end"])))
    opens = F.filter(F.transform(F.arrays_zip(F.col("secrets.start").alias("start"), ends.alias("end")), lambda x, i: F.struct(
        F.when(i == 0, 0).otherwise(F.element_at(ends, i)).alias("from"), x["start"].alias("start"))), lambda x: x["start"] >= x["from"])
    pieces = F.transform(opens, lambda x: F.substring("text", x["from"] + 1, x["start"] - x["from"]))
    rest = F.substring("text", F.array_max(ends) + 1, F.length("text"))
    return found.withColumn("text", F.when(F.size("secrets") == 0, F.col("text")).otherwise(F.array_join(F.concat(pieces, F.array(rest)), mark)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts, a digest of the base matches, all
    spans as kind:start:end, and those whose value is a copied example."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    told = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of = lambda kind: F.filter("secrets", lambda x: x["kind"] == kind)
    return find_secrets(docs, "source", "source").select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(told(F.filter("secrets", lambda x: x["order"] < len(BASE))).cast("binary"), 256).alias("base_sha256"),
        told(F.col("secrets")).alias("spans"), told(F.filter("secrets", lambda x: x["copied"])).alias("copied_spans"))
