"""Streamed per-sale tables end equal to the batch result, whatever the arrival order."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from cartera.jobs import streams
from cartera.operators.summaries import latest_approved_receipt, legal_approval_date
from cartera.sources.tables import read_table


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def area(scratch):
    path = os.path.join(scratch, "stream-" + uuid.uuid4().hex)
    os.makedirs(path)
    return path


def _split(spark, df, folder, parts, seed):
    """Write ``df`` as ``parts`` files with rows spread at random, one file per folder step."""
    staged = f"{folder}/_staged"
    df.withColumn("_part", (F.rand(seed) * parts).cast("int")).write.partitionBy("_part").parquet(staged)
    files = []
    for p in range(parts):
        src = f"{staged}/_part={p}"
        if os.path.isdir(src):
            files += [os.path.join(src, f) for f in sorted(os.listdir(src)) if f.endswith(".parquet")]
    return files


def test_receipts_stream_restart_and_late_rows(spark, small_dir, area):
    receipts = read_table(spark, small_dir, "ingreso")
    files = _split(spark, receipts, area, 6, seed=7)
    # Deliver newest files first so late-entered receipts (low ids) arrive late.
    files = list(reversed(files))
    inbox = f"{area}/inbox"
    os.makedirs(inbox)
    out, ck = f"{area}/table", f"{area}/ck"
    for i, f in enumerate(files[:3]):
        shutil.copy(f, f"{inbox}/{i:03d}.parquet")
    streams.latest_receipt_stream(spark, small_dir, source=inbox, output=out, checkpoint=ck,
                                  max_files_per_trigger=1).count()
    for i, f in enumerate(files[3:], start=3):
        shutil.copy(f, f"{inbox}/{i:03d}.parquet")
    # A restart resumes from the checkpoint and reads only the new files.
    got = streams.latest_receipt_stream(spark, small_dir, source=inbox, output=out, checkpoint=ck,
                                        max_files_per_trigger=2)
    assert _bag(got) == _bag(latest_approved_receipt(receipts))


def test_approvals_stream_equals_batch(spark, small_dir, area):
    log = read_table(spark, small_dir, "bitacora_venta")
    inbox = f"{area}/inbox"
    os.makedirs(inbox)
    for i, f in enumerate(_split(spark, log, area, 4, seed=3)):
        shutil.copy(f, f"{inbox}/{i:03d}.parquet")
    got = streams.legal_approval_stream(spark, small_dir, source=inbox, output=f"{area}/t",
                                        checkpoint=f"{area}/ck", max_files_per_trigger=1)
    assert _bag(got) == _bag(legal_approval_date(log))
    assert set(got.columns) == {"origen", "id_venta", "fecha_firma_contrato"}


def test_continuous_stream_keeps_table_current(spark, small_dir, area):
    from cartera.streaming.receipts import combine_latest_receipts, reduce_receipts
    from cartera.streaming.upserts import current_table, run_upsert_stream, stream_source
    from cartera.sources.schemas import SCHEMAS

    receipts = read_table(spark, small_dir, "ingreso")
    inbox = f"{area}/inbox"
    os.makedirs(inbox)
    files = _split(spark, receipts, area, 3, seed=11)
    shutil.copy(files[0], f"{inbox}/000.parquet")
    source = stream_source(spark, inbox, SCHEMAS["ingreso"], max_files_per_trigger=1)
    query = run_upsert_stream(source, reduce_receipts, f"{area}/t", f"{area}/ck", available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
        for i, f in enumerate(files[1:], start=1):
            shutil.copy(f, f"{inbox}/{i:03d}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    got = current_table(spark, f"{area}/t", reduce_receipts(receipts).schema, combine_latest_receipts)
    assert _bag(got) == _bag(latest_approved_receipt(receipts))


def test_a_file_older_than_the_newest_is_still_read(spark, small_dir, area):
    receipts = read_table(spark, small_dir, "ingreso")
    inbox = f"{area}/inbox"
    os.makedirs(inbox)
    files = _split(spark, receipts, area, 2, seed=5)
    run = lambda: streams.latest_receipt_stream(spark, small_dir, source=inbox, output=f"{area}/t", checkpoint=f"{area}/ck")
    shutil.copy(files[0], f"{inbox}/0.parquet")
    run()
    shutil.copy(files[1], f"{inbox}/1.parquet")
    old = os.stat(f"{inbox}/0.parquet").st_mtime - 10 * 24 * 3600
    os.utime(f"{inbox}/1.parquet", (old, old))
    assert _bag(run()) == _bag(latest_approved_receipt(receipts))


def test_nothing_stored_gives_no_rows(spark, small_dir, area):
    os.makedirs(f"{area}/inbox")
    read_table(spark, small_dir, "bitacora_venta").where("false").write.parquet(f"{area}/inbox/empty")
    for source in (f"{area}/inbox", f"{area}/inbox/empty"):
        got = streams.legal_approval_stream(spark, small_dir, source=source, output=f"{source}-t", checkpoint=f"{source}-ck")
        assert got.collect() == [] and got.columns == ["origen", "id_venta", "fecha_firma_contrato"]


def test_a_replayed_batch_replaces_only_itself(spark, small_dir, area):
    from cartera.streaming.receipts import combine_latest_receipts, reduce_receipts
    from cartera.streaming.upserts import current_table, store_changes

    receipts = read_table(spark, small_dir, "ingreso")
    halves = [receipts.where(F.col("id_ingreso") % 2 == k) for k in (0, 1)]
    schema = reduce_receipts(receipts).schema
    store_changes(reduce_receipts(halves[0]), f"{area}/t", "a-0")
    # A crash while batch 1 is written leaves only unfinished files; then it runs again, and once more.
    os.makedirs(f"{area}/t/batch=a-1/_temporary/0")
    assert _bag(current_table(spark, f"{area}/t", schema, combine_latest_receipts)) == _bag(latest_approved_receipt(halves[0]))
    for _ in range(2):
        store_changes(reduce_receipts(halves[1]), f"{area}/t", "a-1")
    assert _bag(current_table(spark, f"{area}/t", schema, combine_latest_receipts)) == _bag(latest_approved_receipt(receipts))
