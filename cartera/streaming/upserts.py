"""Per-sale tables kept current from a stream of child rows.

New rows arrive as files. Each micro-batch is reduced to one row per sale and
written as a folder of its own beside the earlier ones, never over them; the
current table is what the folders give when combined:

* the reduction is associative and idempotent (a max or min by a key), so
  batches may arrive in any order and a batch seen twice changes nothing;
* a batch's folder is named by the stream and the batch, so one replayed after
  a failure replaces only itself;
* a small batch writes only its own sales, whatever the size of the table;
* :func:`merge_batches` brings what the batches say together into one row per
  sale, so that reads don't slow down with the number of batches;
* the stream's checkpoint records which files were read, so a restart resumes
  where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartera.session import location_tag
from cartera.sources.editions import current, new_edition, publish

# What the merged table is called among the pointers; the others are streams with their last merged batch.
MERGED = "table"

# Reduces rows to one row per sale: raw child rows, or per-sale rows to recombine.
Reducer = Callable[[DataFrame], DataFrame]


def stream_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a dataset as they appear, however old they are.

    ``path`` is a folder of files; a single local file is streamed through its
    folder with a file-name filter.
    """
    # By default Spark passes over files a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def store_changes(changes: DataFrame, table_path: str, batch: str) -> None:
    """Write a batch's per-sale rows as a folder of the table; the same batch replaces itself."""
    changes.write.mode("overwrite").parquet(f"{table_path}/batch={batch}")


def run_upsert_stream(
    source: DataFrame,
    reduce: Reducer,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the stream that keeps the per-sale table current.

    ``reduce`` turns a micro-batch of raw rows into per-sale rows. With
    ``available_now`` the query reads every file present, in batches, and
    stops; otherwise it keeps running on ``processing_time``. Each checkpoint
    folder belongs to one stream: a new stream takes a new one.
    """
    stream = location_tag(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store_changes(reduce(batch), table_path, f"{stream}-{batch_id}")

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _merged_and_later(spark: SparkSession, path: str, schema: StructType) -> tuple[dict[str, str | None], DataFrame, DataFrame]:
    """What was merged, the merged rows, and the batches' rows that aren't all among them.

    A stream writes its batches one after the other, so all but its last one were complete when
    they were merged. The last is read again, which changes nothing.
    """
    merged = current(spark, path)
    table = merged.pop(MERGED, None)
    try:
        batches = spark.read.schema(StructType([*schema.fields, StructField("batch", StringType())])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        batches = spark.createDataFrame([], StructType([*schema.fields, StructField("batch", StringType())]))
    batches = batches.withColumns({"stream": F.substring_index("batch", "-", 1), "n": F.substring_index("batch", "-", -1).cast("long")})
    for stream, last in merged.items():
        batches = batches.where((F.col("stream") != stream) | (F.col("n") >= int(last)))
    rows = spark.read.schema(schema).parquet(f"{path}/{table}") if table else spark.createDataFrame([], schema)
    return merged, rows, batches


def current_table(spark: SparkSession, path: str, schema: StructType, combine: Reducer) -> DataFrame:
    """The per-sale table as it stands: no rows before the first batch.

    ``combine`` merges the rows that different batches hold of a sale.
    """
    _, merged, batches = _merged_and_later(spark, path, schema)
    names = schema.fieldNames()
    return combine(merged.select(*names).union(batches.select(*names))).select(*names)


def merge_batches(spark: SparkSession, path: str, schema: StructType, combine: Reducer) -> None:
    """Store the table anew with one row per sale, which later reads start from.

    It may run while the stream does. Readers see the same rows before and after.
    """
    before, merged, batches = _merged_and_later(spark, path, schema)
    last = {r["stream"]: str(r["n"]) for r in batches.groupBy("stream").agg(F.max("n").alias("n")).collect()}
    if all(before.get(stream) == n for stream, n in last.items()):
        return
    names = schema.fieldNames()
    edition = new_edition()
    combine(merged.select(*names).union(batches.select(*names))).select(*names).write.parquet(f"{path}/{edition}")
    publish(spark, path, {MERGED: edition, **last})
