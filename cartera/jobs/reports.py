"""Report jobs: exports, snapshots, hooks, report runs and batches.

Outputs go to the given location, or by default to a folder under
:func:`cartera.session.output_root` named after the job and tagged by the input
folder, so runs over different inputs never overwrite each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.functions.dates import resolve_as_of, valid_date
from cartera.operators.filters import dynamic_filters, reportable
from cartera.plans import arrears
from cartera.plans import reports as plan
from cartera.plans import statement as statement_plan
from cartera.plans.changes import table_changes
from cartera.session import location_tag, output_root
from cartera.sources.schemas import SALE_KEY
from cartera.sources.sinks import (
    export_csv,
    read_csv,
    read_snapshot,
    snapshot_dates,
    write_snapshot,
    write_snapshots,
)
from cartera.sources.tables import Tables

# Filters the monthly statement report enables: sales closed in the current
# month of the current year.
STATEMENT_REPORT_FLAGS: Mapping[str, bool] = {"current_month": True, "current_year": True}
# Filters enabled by default when counting a report's rows.
COUNT_FLAGS: Mapping[str, bool] = {"current_quarter": True}


def _default_location(spark: SparkSession, job: str, tables_dir: str) -> str:
    return f"{output_root(spark)}/{job}/{location_tag(tables_dir)}"


def _arrears(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    t = Tables(spark, tables_dir)
    return arrears.sale_arrears(t.venta, t.tabla_pagos, as_of)


def report_export(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, output: str | None = None
) -> DataFrame:
    """Write ``sale_arrears`` as CSV with a header, replacing the folder; return it read back."""
    day = resolve_as_of(as_of)
    path = output or _default_location(spark, "report_export", tables_dir)
    result = _arrears(spark, tables_dir, day)
    export_csv(result, path)
    return read_csv(spark, path, result.schema)


def sale_arrears_snapshot(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, location: str | None = None
) -> DataFrame:
    """Store ``sale_arrears`` as the ``as_of`` slice of a snapshot table; return the table."""
    day = resolve_as_of(as_of)
    path = location or _default_location(spark, "sale_arrears_snapshot", tables_dir)
    result = _arrears(spark, tables_dir, day)
    write_snapshot(result, path, day)
    return read_snapshot(spark, path, result.schema)


def daily_statement_snapshot(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, location: str | None = None
) -> DataFrame:
    """Recompute the account statement for a date and store it as that date's slice."""
    day = resolve_as_of(as_of)
    path = location or _default_location(spark, "daily_statement_snapshot", tables_dir)
    result = statement_plan.account_statement(Tables(spark, tables_dir), day)
    write_snapshot(result, path, day)
    return read_snapshot(spark, path, result.schema)


def arrears_snapshot_backfill(
    spark: SparkSession,
    tables_dir: str,
    desde: dt.date | str | None = None,
    hasta: dt.date | str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Store the ``sale_arrears`` slices of all days from ``desde`` to ``hasta`` in one run; return the table.

    ``hasta`` defaults to today and ``desde`` to six days earlier.
    """
    last = resolve_as_of(hasta)
    first = last - dt.timedelta(days=6) if desde is None else resolve_as_of(desde)
    if first > last:
        raise ValueError(f"{first} is after {last}")
    path = location or _default_location(spark, "sale_arrears_snapshot", tables_dir)
    t = Tables(spark, tables_dir)
    result = arrears.sale_arrears_between(t.venta, t.tabla_pagos, first, last)
    write_snapshots(result, path, [first + dt.timedelta(days=n) for n in range((last - first).days + 1)])
    return read_snapshot(spark, path, result.drop("as_of").schema)


def statement_changes(
    spark: SparkSession,
    tables_dir: str,
    desde: dt.date | str | None = None,
    hasta: dt.date | str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Sales that are new, gone or different between two dates stored by ``daily_statement_snapshot``.

    Without dates, the last two stored ones are compared. A date never stored is a ``ValueError``.
    """
    path = location or _default_location(spark, "daily_statement_snapshot", tables_dir)
    stored = snapshot_dates(spark, path)
    if None in (desde, hasta) and len(stored) < 2:
        raise ValueError(f"{path} has fewer than two snapshots")
    days = [resolve_as_of(day) if day is not None else stored[n] for n, day in ((-2, desde), (-1, hasta))]
    schema = statement_plan.account_statement(Tables(spark, tables_dir), days[1]).schema
    before, after = (read_snapshot(spark, path, schema, [day]).drop("as_of") for day in days)
    return table_changes(before, after, SALE_KEY)


def transform_hook(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    transform: plan.Transform | None = plan.aging_buckets,
) -> DataFrame:
    """``sale_arrears`` passed through the report's transform (receivables aging by default)."""
    return plan.apply_transform(_arrears(spark, tables_dir, resolve_as_of(as_of)), transform)


def transform_fallback(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    transform: plan.Transform | None = plan.aging_buckets,
    on_error: str = "raise",
) -> DataFrame:
    """The guarded hook: the result, transformed or not, with the hook's outcome in ``hook``."""
    out, hook, _ = plan.guarded_transform(_arrears(spark, tables_dir, resolve_as_of(as_of)), transform, on_error)
    return out.withColumn("hook", F.lit(hook))


def report_row_count(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    flags: Mapping[str, bool] | None = COUNT_FLAGS,
) -> DataFrame:
    """Rows of the filtered sales report before any transform, and whether it is empty."""
    day = resolve_as_of(as_of)
    sales = reportable(Tables(spark, tables_dir).venta).select(
        valid_date("fecha_cierre_venta").alias("fecha_contrato")
    )
    return plan.report_row_count(dynamic_filters(sales, flags, "fecha_contrato", day))


def _statement_query(spark: SparkSession, tables_dir: str) -> plan.ReportQuery:
    def build(day: dt.date, flags: Mapping[str, bool]) -> DataFrame:
        selected = statement_plan.of_selected_sales(Tables(spark, tables_dir), flags, day)
        return statement_plan.account_statement(selected, day)

    return build


def _collections_query(spark: SparkSession, tables_dir: str) -> plan.ReportQuery:
    def build(day: dt.date, flags: Mapping[str, bool]) -> DataFrame:
        t = Tables(spark, tables_dir)
        return plan.overdue_collections(t.venta, t.tabla_pagos, t.cliente, t.seguimiento, day, flags)

    return build


def statement_report_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    flags: Mapping[str, bool] | None = None,
    output: str | None = None,
    transform: plan.Transform | None = None,
    on_error: str = "raise",
) -> DataFrame:
    """The statement report run; returns its one-row manifest (report, status, rows, path).

    Flags default to the monthly report's current month and year.
    """
    spec = plan.ReportSpec(
        name="estado_de_cuenta",
        query=_statement_query(spark, tables_dir),
        output=output or _default_location(spark, "statement_report_job", tables_dir),
        flags=STATEMENT_REPORT_FLAGS if flags is None else flags,
        transform=transform,
        on_error=on_error,
    )
    return plan.manifest_of(spark, plan.run_report(spec, resolve_as_of(as_of)))


def overdue_collections_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    flags: Mapping[str, bool] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Collections worklist written as a report; returns the rows written (none when empty)."""
    day = resolve_as_of(as_of)
    path = output or _default_location(spark, "overdue_collections_report", tables_dir)
    query = _collections_query(spark, tables_dir)
    outcome = plan.run_report(plan.ReportSpec("cobranza_vencida", query, path, flags or {}), day)
    if outcome.status == plan.STATUS_OK:
        return spark.read.parquet(path)
    return spark.createDataFrame([], query(day, {}).schema)


def default_batch(spark: SparkSession, tables_dir: str, root: str) -> tuple[list[plan.ReportSpec], plan.SharedInput]:
    """The reports produced together every day, and the worklist base they share."""

    def build_base(day: dt.date) -> DataFrame:
        t = Tables(spark, tables_dir)
        return plan.overdue_collections_base(t.venta, t.tabla_pagos, t.cliente, t.seguimiento, day)

    base = plan.SharedInput(build_base)

    def collections(day: dt.date, flags: Mapping[str, bool]) -> DataFrame:
        return plan.filter_collections(base(day), flags, day)

    specs = [
        plan.ReportSpec(
            "estado_de_cuenta", _statement_query(spark, tables_dir), f"{root}/estado_de_cuenta", STATEMENT_REPORT_FLAGS
        ),
        plan.ReportSpec("cobranza_vencida", collections, f"{root}/cobranza_vencida"),
        plan.ReportSpec(
            "cobranza_vencida_trimestre", collections, f"{root}/cobranza_vencida_trimestre", {"current_quarter": True}
        ),
    ]
    return specs, base


def report_batch_manifest(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    specs: Sequence[plan.ReportSpec] | None = None,
) -> DataFrame:
    """Run several reports; one failing or empty never stops the others. Returns the manifest."""
    root = _default_location(spark, "report_batch_manifest", tables_dir)
    shared = None
    if specs is None:
        specs, shared = default_batch(spark, tables_dir, root)
    try:
        manifest, _ = plan.run_batch(spark, specs, resolve_as_of(as_of))
    finally:
        if shared is not None:
            shared.release()
    return manifest


def report_run_log(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    specs: Sequence[plan.ReportSpec] | None = None,
    run_id: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Run several reports and add their outcomes, with reasons, to the history of all runs.

    By default the collections worklists run, under a new random run id.
    """
    day = resolve_as_of(as_of)
    root = _default_location(spark, "report_run_log", tables_dir)
    shared = None
    if specs is None:
        specs, shared = default_batch(spark, tables_dir, f"{root}/reports")
        specs = specs[1:]
    try:
        _, outcomes = plan.run_batch(spark, specs, day)
    finally:
        if shared is not None:
            shared.release()
    return plan.append_run_log(spark, history or f"{root}/history", run_id or uuid4().hex, day, outcomes)


def report_batch_resume(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    specs: Sequence[plan.ReportSpec] | None = None,
    run_id: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Start a report batch again under its run id, running only the reports that aren't finished.

    A run id that the history doesn't know is a new run. ``as_of`` defaults to the run's date, or
    today for a new one. Reports and locations default to those of :func:`report_run_log`.
    """
    root = _default_location(spark, "report_run_log", tables_dir)
    shared = None
    if specs is None:
        specs, shared = default_batch(spark, tables_dir, f"{root}/reports")
        specs = specs[1:]
    try:
        return plan.resume_batch(spark, specs, as_of, run_id or uuid4().hex, history or f"{root}/history")
    finally:
        if shared is not None:
            shared.release()
