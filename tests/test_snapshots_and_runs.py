"""Snapshots of many dates, comparisons of stored dates, and report runs started again."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartera.jobs import reports as jobs
from cartera.jobs import schedule
from cartera.plans import reports as plan
from cartera.plans.changes import table_changes
from cartera.sources import sinks

FIRST, LAST = dt.date(2024, 2, 27), dt.date(2024, 3, 2)


@pytest.fixture
def out(scratch):
    return os.path.join(scratch, "snapshots-" + uuid.uuid4().hex)


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_backfill_equals_day_by_day(spark, odd_dir, out):
    days = [FIRST + dt.timedelta(days=n) for n in range((LAST - FIRST).days + 1)]
    jobs.sale_arrears_snapshot(spark, odd_dir, as_of=dt.date(2024, 1, 1), location=out)
    # This day's rows are replaced by the range's.
    sinks.write_snapshot(schedule.sale_arrears(spark, odd_dir, as_of=LAST).limit(3), out, days[1])
    got = jobs.arrears_snapshot_backfill(spark, odd_dir, FIRST, LAST, location=out)
    expected = Counter()
    for day in (dt.date(2024, 1, 1), *days):
        rows = schedule.sale_arrears(spark, odd_dir, as_of=day)
        expected += _bag(rows.select(F.lit(day), "*"))
    assert _bag(got) == expected
    assert got.schema.simpleString() == jobs.sale_arrears_snapshot(spark, odd_dir, as_of=LAST, location=out).schema.simpleString()
    assert _bag(jobs.arrears_snapshot_backfill(spark, odd_dir, days[2], days[2], location=out)) == expected


def test_backfill_refuses_a_range_that_ends_before_it_starts(spark, odd_dir, out):
    with pytest.raises(ValueError):
        jobs.arrears_snapshot_backfill(spark, odd_dir, LAST, FIRST, location=out)


def test_a_run_that_fails_leaves_the_earlier_slices(spark, out, monkeypatch):
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "k int")
    sinks.write_snapshot(rows(1, 2), out, FIRST)
    seen = lambda: sorted(tuple(r) for r in sinks.read_snapshot(spark, out, rows().schema).collect())

    fails = rows(7, 8).where(F.assert_true(F.col("k") < 8, "no such row").isNull())
    with pytest.raises(Exception, match="no such row"):
        sinks.write_snapshot(fails, out, FIRST)
    assert seen() == [(FIRST, 1), (FIRST, 2)]

    def broken(*args):
        raise OSError("the session ended")

    # Everything is written, but the run ends before readers are told.
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "publish", broken)
        with pytest.raises(OSError):
            sinks.write_snapshots(rows(3).withColumn("as_of", F.lit(FIRST)), out, [FIRST, LAST])
    assert seen() == [(FIRST, 1), (FIRST, 2)] and sinks.snapshot_dates(spark, out) == [FIRST]
    sinks.write_snapshots(rows(3).withColumn("as_of", F.lit(FIRST)), out, [FIRST, LAST])
    assert seen() == [(FIRST, 3)] and sinks.snapshot_dates(spark, out) == [FIRST, LAST]


def test_changes_name_the_columns_that_differ(spark):
    schema = "origen string, id int, B string, a int, c string"
    before = spark.createDataFrame([("x", 1, "s", 1, None), ("x", 2, "s", 1, None), ("x", 3, None, 1, ""), ("x", 4, "s", 1, "t")], schema)
    after = spark.createDataFrame([("x", 1, "s", 1, None), ("x", 3, "", 2, None), ("x", 4, "s", None, "t"), ("y", 2, "s", 1, None)], schema)
    changed = {("x", 3, "cambiada", "B, a, c"), ("x", 4, "cambiada", "a")}
    got = lambda a, b: {tuple(r) for r in table_changes(a, b, ("origen", "id")).collect()}
    assert got(before, after) == changed | {("x", 2, "baja", None), ("y", 2, "nueva", None)}
    assert got(after, before) == changed | {("x", 2, "nueva", None), ("y", 2, "baja", None)}
    assert got(after, after) == set()


def test_statement_changes_between_stored_dates(spark, odd_dir, out):
    stored = {}
    for day in (FIRST, LAST):
        snapshot = jobs.daily_statement_snapshot(spark, odd_dir, as_of=day, location=out).where(F.col("as_of") == day)
        stored[day] = {(r["origen"], r["id_venta"]): r.asDict() for r in snapshot.collect()}
    names = sorted(set(next(iter(stored[FIRST].values()))) - {"as_of"})
    differing = {k: [c for c in names if a[c] != stored[LAST][k][c]] for k, a in stored[FIRST].items()}
    expected = {(*k, "cambiada", ", ".join(v)) for k, v in differing.items() if v}
    got = jobs.statement_changes(spark, odd_dir, LAST, FIRST, location=out)
    assert expected and {tuple(r) for r in got.collect()} == expected
    assert {tuple(r) for r in jobs.statement_changes(spark, odd_dir, location=out).collect()} == expected
    with pytest.raises(ValueError, match="2024-02-28"):
        jobs.statement_changes(spark, odd_dir, FIRST, "2024-02-28", location=out)


def test_a_run_started_again_runs_only_what_is_not_finished(spark, odd_dir, out):
    runs = Counter()
    works = set()

    def spec(name, rows):
        def query(day, flags):
            runs[name] += 1
            if name not in works:
                raise RuntimeError("source unavailable")
            return spark.createDataFrame(rows, "k int")

        return plan.ReportSpec(name, query, f"{out}/{name}")

    specs = [spec("a", [(1,)]), spec("b", [(1,), (2,)]), spec("c", [])]
    start = lambda specs, run_id="r", as_of=FIRST: {tuple(r)[:5] for r in jobs.report_batch_resume(spark, odd_dir, as_of, specs, run_id, f"{out}/log").collect()}
    works |= {"a", "c"}
    other = start(specs[:1], "other", LAST)
    assert other == {("other", LAST, "a", "ok", 1)}
    # The first start breaks off before the last report.
    first = start(specs[:2])
    assert first == other | {("r", FIRST, "a", "ok", 1), ("r", FIRST, "b", "failed", None)}
    with pytest.raises(ValueError, match="2024-02-27"):
        start(specs, as_of=LAST)
    works |= {"b"}
    whole = other | {("r", FIRST, "a", "ok", 1), ("r", FIRST, "b", "ok", 2), ("r", FIRST, "c", "empty", 0)}
    assert start(specs, as_of=None) == whole and start(specs) == whole
    assert runs == {"a": 2, "b": 2, "c": 1}
