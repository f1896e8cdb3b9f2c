"""Spark session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing, skew-join splitting), UTC dates and no web UI.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def _local_cores(master: str) -> int | None:
    """Cores of a ``local[n]`` / ``local[*]`` master, None for a cluster master."""
    if not master.startswith("local"):
        return None
    inside = master[master.find("[") + 1 : master.find("]")] if "[" in master else "1"
    if inside.startswith("*"):
        return os.cpu_count() or 1
    return int(inside.split(",")[0])


def build_session(master: str | None = None, app_name: str = "cartera", **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs expect.

    On a local master, ``spark.sql.shuffle.partitions`` defaults to twice the
    cores (Spark's 200 would make hundreds of tiny tasks); on a cluster it is
    left to the cluster's configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    settings = {**SESSION_SETTINGS, **conf}
    if master:
        builder = builder.master(master)
        cores = _local_cores(master)
        if cores and "spark.sql.shuffle.partitions" not in settings:
            settings["spark.sql.shuffle.partitions"] = str(2 * cores)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Default root for report outputs and snapshots.

    ``cartera.output.dir`` when set, else a ``cartera`` folder inside the
    session's warehouse folder.
    """
    explicit = spark.conf.get("cartera.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cartera"


def state_root(spark: SparkSession) -> str:
    """Root for stream progress: under the checkpoint folder when one is set."""
    base = checkpoint_dir(spark)
    return (base.rstrip("/") + "/cartera") if base else output_root(spark) + "/_state"


def location_tag(*parts: str) -> str:
    """Short stable tag that keeps outputs of different inputs apart."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def durable(df: DataFrame) -> DataFrame:
    """Materialise a result that several actions reuse.

    With a checkpoint folder it is checkpointed there, which also cuts the
    lineage, so a lost executor never forces a recompute from the sources;
    otherwise it is persisted to memory and disk, and a lost block is
    recomputed from its lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
