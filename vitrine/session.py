"""Where jobs keep what they write: a shared folder named by the cluster.

Jobs that write tables put them under the folder that the session names in
`spark.checkpoint.dir`, which on a cluster is shared storage that every
executor and the driver can reach. Each run writes to a new folder of its
own, so runs never overwrite or delete each other's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, also made the folder that
    DataFrame checkpoints write to.

    When none is configured, a local session (one machine, so local disk is
    shared) gets a fresh temporary folder; a cluster session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="vitrine-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


# Settings for large data: adaptive execution re-plans joins and partition
# counts from measured sizes and splits skewed join partitions (a best-selling
# product or a common buyer name); shuffle partitions should be sized so one
# holds roughly 128-256 MB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def shop_session(app_name: str = "vitrine", master: str | None = None,
                 conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` adds or overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize df in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, job: str) -> DataFrame:
    """Materialize df as compressed Parquet in a new folder of the job: for wide
    tables that are read several times, a third of a checkpoint's size."""
    folder = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: So many rows that are sorted for their files go to one task on average, some
#: hundred megabytes of export rows, so that tasks sort them in memory.
SORTED_ROWS = 250_000


def dealt_by(rows: DataFrame, column: str) -> DataFrame:
    """rows with all those of one value of the column in one partition, in as many
    partitions as their number asks for."""
    parts = rows.count() // SORTED_ROWS
    if parts > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(parts, column)
    return rows.repartition(column)


#: So many row keys are broadcast at most, some 30 megabytes.
MOST_BROADCAST_KEYS = 1_000_000


def held_against(rows: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    """rows that have (left_semi) or lack (left_anti) their `column` among the
    materialized keys. The rows stay where they are unless the keys are many."""
    keys = keys.select(column)
    return rows.join(F.broadcast(keys) if keys.count() <= MOST_BROADCAST_KEYS else keys, column, how)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/vitrine-runs/{job}-{uuid.uuid4().hex}"
