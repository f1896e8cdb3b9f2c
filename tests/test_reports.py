"""Report runs, exports and snapshots write what they should and nothing else."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cartera.jobs import reports as report_jobs
from cartera.jobs import schedule as schedule_jobs
from cartera.plans import reports as plan
from cartera.sources.sinks import export_csv, read_csv

AS_OF = dt.date(2026, 12, 20)


@pytest.fixture
def out(scratch):
    path = os.path.join(scratch, "out-" + uuid.uuid4().hex)
    os.makedirs(path)
    return path


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_empty_text_and_blanks(spark, out):
    # Invented rows for the test: empty text, NULL, blanks, a quote, a comma, line breaks and backslashes.
    df = spark.createDataFrame(
        [("", 1, "1.50"), (None, 2, None), ("  x ", 3, "12345678901234567.25"), ('a"b,c', 4, "0.00"),
         ("\\N", 5, "1.00"), ("two\nlines\r\nand \\n", 6, "1.00"), ("ends in \\", 7, None), ("\\\\", 8, None)],
        "s string, n int, m string",
    ).withColumn("m", F.col("m").cast("decimal(28,2)"))
    export_csv(df, f"{out}/csv")
    assert _bag(read_csv(spark, f"{out}/csv", df.schema)) == _bag(df)


def test_report_export_replaces_previous_output(spark, small_dir, out):
    path = f"{out}/export"
    first = report_jobs.report_export(spark, small_dir, as_of=dt.date(2024, 3, 15), output=path)
    first.count()
    back = report_jobs.report_export(spark, small_dir, as_of=AS_OF, output=path)
    assert _bag(back) == _bag(schedule_jobs.sale_arrears(spark, small_dir, as_of=AS_OF))


def test_snapshot_rerun_replaces_only_its_date(spark, small_dir, out):
    loc = f"{out}/snap"
    d1, d2 = dt.date(2024, 3, 15), AS_OF
    report_jobs.sale_arrears_snapshot(spark, small_dir, as_of=d1, location=loc).count()
    report_jobs.sale_arrears_snapshot(spark, small_dir, as_of=d2, location=loc).count()
    snap = report_jobs.sale_arrears_snapshot(spark, small_dir, as_of=d1, location=loc)
    per_date = {r[0]: r[1] for r in snap.groupBy("as_of").count().collect()}
    n = schedule_jobs.sale_arrears(spark, small_dir, as_of=d1).count()
    assert per_date == {d1: n, d2: n}
    assert snap.columns[0] == "as_of"


def _query(df):
    return lambda day, flags: df


def test_batch_isolates_failures_and_empties(spark, out):
    good = spark.createDataFrame([(1, "a")], "k int, v string")
    empty = spark.createDataFrame([], "k int, v string")

    def broken(day, flags):
        raise RuntimeError("source unavailable")

    # An earlier output at the empty report's location must survive.
    good.write.parquet(f"{out}/empty")
    specs = [
        plan.ReportSpec("good", _query(good), f"{out}/good"),
        plan.ReportSpec("empty", _query(empty), f"{out}/empty"),
        plan.ReportSpec("broken", broken, f"{out}/broken"),
    ]
    manifest, outcomes = plan.run_batch(spark, specs, AS_OF)
    rows = {r["report"]: (r["status"], r["rows"], r["path"]) for r in manifest.collect()}
    assert rows == {
        "good": ("ok", 1, f"{out}/good"),
        "empty": ("empty", 0, None),
        "broken": ("failed", None, None),
    }
    assert [o.reason for o in outcomes] == [None, None, "source unavailable"]
    assert spark.read.parquet(f"{out}/empty").count() == 1
    assert not os.path.exists(f"{out}/broken")


def test_hook_failure_raises_by_default_and_passes_through_on_request(spark, out):
    df = spark.createDataFrame([(1, 5)], "k int, dias_atrasado int")

    def bad(x):
        return x.select("missing_column")

    with pytest.raises(Exception):
        plan.guarded_transform(df, bad)
    shipped, hook, reason = plan.guarded_transform(df, bad, on_error="passthrough")
    assert hook == plan.HOOK_SKIPPED and "missing_column" in reason and shipped.columns == df.columns
    aged, hook, _ = plan.guarded_transform(df, plan.aging_buckets)
    assert hook == plan.HOOK_APPLIED and aged.first()["tramo_atraso"] == "1-30"


def test_row_count_is_taken_before_the_hook(spark, out):
    df = spark.createDataFrame([(i,) for i in range(5)], "k int")
    spec = plan.ReportSpec("r", _query(df), f"{out}/r", transform=lambda x: x.where("k < 2"))
    outcome = plan.run_report(spec, AS_OF)
    assert (outcome.status, outcome.rows) == ("ok", 2)
    assert plan.report_row_count(df).first()["report_rows"] == 5


def test_overdue_collections_report_writes_filtered_rows(spark, small_dir, out):
    rows = report_jobs.overdue_collections_report(spark, small_dir, as_of=AS_OF, output=f"{out}/c")
    assert rows.count() > 0
    assert rows.where(F.col("dias_atrasado").isNull() | (F.col("dias_atrasado") < 1)).count() == 0
    none = report_jobs.overdue_collections_report(
        spark, small_dir, as_of=dt.date(2030, 1, 1), flags={"current_year": True}, output=f"{out}/e"
    )
    assert none.count() == 0 and not os.path.exists(f"{out}/e")


def test_pandas_hook_runs_per_batch(spark, small_dir):
    arrears = schedule_jobs.sale_arrears(spark, small_dir, as_of=AS_OF)

    def flag_late(frame):
        frame = frame.copy()
        frame["en_atraso"] = frame["dias_atrasado"].notna()
        return frame

    schema = StructType([*arrears.schema.fields, StructField("en_atraso", BooleanType())])
    hooked, hook, _ = plan.guarded_transform(arrears, plan.pandas_transform(flag_late, schema))
    assert hook == plan.HOOK_APPLIED
    got = {(r["origen"], r["id_venta"]): r["en_atraso"] for r in hooked.collect()}
    want = {(r["origen"], r["id_venta"]): r["dias_atrasado"] is not None for r in arrears.collect()}
    assert got == want


def test_snapshot_slice_round_trips(spark, small_dir, out):
    day = dt.date(2024, 3, 15)
    loc = f"{out}/arrears"
    report_jobs.sale_arrears_snapshot(spark, small_dir, as_of=day, location=loc).count()
    snap = report_jobs.sale_arrears_snapshot(spark, small_dir, as_of=day, location=loc)
    stored = snap.where(F.col("as_of") == day).drop("as_of")
    assert _bag(stored) == _bag(schedule_jobs.sale_arrears(spark, small_dir, as_of=day))


def test_daily_statement_snapshot_round_trips(spark, small_dir, out):
    from cartera.jobs import statement as statement_jobs

    loc = f"{out}/statement"
    report_jobs.daily_statement_snapshot(spark, small_dir, as_of=AS_OF, location=loc).count()
    snap = report_jobs.daily_statement_snapshot(spark, small_dir, as_of=AS_OF, location=loc)
    assert snap.columns[0] == "as_of"
    assert _bag(snap.drop("as_of")) == _bag(statement_jobs.account_statement(spark, small_dir, as_of=AS_OF))


def test_statement_report_job_writes_filtered_statement(spark, small_dir, out):
    from cartera.jobs import statement as statement_jobs
    from cartera.operators.filters import dynamic_filters

    day = dt.date(2026, 11, 20)
    path = f"{out}/report"
    manifest = report_jobs.statement_report_job(spark, small_dir, as_of=day, output=path).first()
    expected = dynamic_filters(
        statement_jobs.account_statement(spark, small_dir, as_of=day),
        report_jobs.STATEMENT_REPORT_FLAGS,
        "Fecha_Contrato",
        day,
    )
    assert (manifest["status"], manifest["rows"], manifest["path"]) == ("ok", expected.count(), path)
    assert _bag(spark.read.parquet(path)) == _bag(expected)
    # A month with no closed sale writes nothing and keeps the previous output.
    empty = report_jobs.statement_report_job(spark, small_dir, as_of=AS_OF, output=path).first()
    assert (empty["status"], empty["rows"], empty["path"]) == ("empty", 0, None)
    assert spark.read.parquet(path).count() == manifest["rows"]


def test_a_hook_that_fails_on_a_row_is_a_failure(spark, out):
    df = spark.createDataFrame([(1, 0)], "k int, n int")
    bad = lambda x: x.withColumn("q", F.assert_true(F.col("n") > 0, "no days"))
    with pytest.raises(plan.TransformError):
        plan.guarded_transform(df, bad)
    specs = [plan.ReportSpec(str(mode), _query(df), f"{out}/{mode}", transform=bad, on_error=mode) for mode in ("raise", "passthrough")]
    _, outcomes = plan.run_batch(spark, specs, AS_OF)
    assert [(o.status, o.hook) for o in outcomes] == [("failed", "failed"), ("ok", "skipped")]
    assert all("no days" in o.reason for o in outcomes)
    plan.append_run_log(spark, f"{out}/log", "one", AS_OF, outcomes)
    history = plan.append_run_log(spark, f"{out}/log", "two", AS_OF, outcomes[:1])
    assert sorted((r.run_id, r.report, r.hook) for r in history.collect()) == [("one", "passthrough", "skipped"), ("one", "raise", "failed"), ("two", "raise", "failed")]


def test_an_empty_snapshot_rerun_leaves_no_old_rows(spark, out):
    from cartera.sources.sinks import read_snapshot, write_snapshot

    df = spark.createDataFrame([(1,)], "k int")
    for day in (dt.date(2026, 1, 1), dt.date(2026, 1, 2)):
        write_snapshot(df, f"{out}/s", day)
    write_snapshot(df.where("false"), f"{out}/s", dt.date(2026, 1, 1))
    assert [tuple(r) for r in read_snapshot(spark, f"{out}/s", df.schema).collect()] == [(dt.date(2026, 1, 2), 1)]
