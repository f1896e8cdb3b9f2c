"""Streaming jobs: per-sale tables kept current as receipts and log entries arrive.

Each job streams the table's files, stores what every micro-batch says of each
sale, merges that into a table of one row per sale and returns it once every file
present has been read. Progress
lives in the checkpoint folder, so running the job again only reads new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartera.session import location_tag, output_root, state_root
from cartera.sources.schemas import SCHEMAS
from cartera.sources.tables import table_path
from cartera.streaming import receipts as facts
from cartera.streaming.upserts import (
    current_table,
    merge_batches,
    run_upsert_stream,
    stream_source,
)


def _run(
    spark: SparkSession,
    job: str,
    source_path: str,
    table: str,
    reduce,
    combine,
    output: str | None,
    checkpoint: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    tag = location_tag(source_path)
    out = output or f"{output_root(spark)}/{job}/{tag}"
    ck = checkpoint or f"{state_root(spark)}/{job}/{location_tag(source_path, out)}"
    source = stream_source(spark, source_path, SCHEMAS[table], max_files_per_trigger)
    query = run_upsert_stream(source, reduce, out, ck)
    query.awaitTermination()
    schema = reduce(spark.createDataFrame([], SCHEMAS[table])).schema
    merge_batches(spark, out, schema, combine)
    return current_table(spark, out, schema, combine)


def latest_receipt_stream(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Last entered approved receipt per sale, kept current from a stream of receipts."""
    return _run(
        spark,
        "latest_receipt_stream",
        source or table_path(tables_dir, "ingreso"),
        "ingreso",
        facts.reduce_receipts,
        facts.combine_latest_receipts,
        output,
        checkpoint,
        max_files_per_trigger,
    )


def legal_approval_stream(
    spark: SparkSession,
    tables_dir: str,
    source: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """First legal-approval date per sale, kept current from a stream of status-log entries."""
    return _run(
        spark,
        "legal_approval_stream",
        source or table_path(tables_dir, "bitacora_venta"),
        "bitacora_venta",
        facts.reduce_status_log,
        facts.combine_legal_approvals,
        output,
        checkpoint,
        max_files_per_trigger,
    )
