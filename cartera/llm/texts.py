"""Helpers the corpus operators share: words, white space and settled tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.session import checkpoint_dir, durable, output_root

#: Runs of ASCII white space, which separate words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order: what ASCII white space leaves; none for a null text."""
    return F.array_remove(F.split(whole_text(text), WHITE_SPACE), "")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often and in
    whatever inner function ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the cluster's checkpoint folder, so
    that later steps neither repeat the work nor depend on one executor's disk."""
    return durable(df)


def only_rows(docs: DataFrame, kept: DataFrame, key: Column, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose ``key``, a struct, is a row of ``kept``; nulls are equal.

    With ``once``, of several rows with one key a single one comes back.
    """
    # The row travels as one value, so that no column of it can clash with the key.
    held = docs.select(F.struct("*").alias("row"), key.alias("key"))
    kept = kept.select(F.struct(*[F.col(c) for c in kept.columns]).alias("kept")).distinct()
    rows = held.join(kept, F.col("key").eqNullSafe(F.col("kept")), "left_semi")
    return (rows.dropDuplicates(["key"]) if once else rows).select("row.*")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own in the folder that driver and executors share; what is
    written there goes when the session's process ends."""
    path = f"{(checkpoint_dir(spark) or output_root(spark)).rstrip('/')}/{name}-{uuid4().hex}"
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written now to a new folder and read from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
