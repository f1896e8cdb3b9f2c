"""Report runs: query, date filters, empty check, transform hook, write.

A report is a :class:`ReportSpec`. :func:`run_report` turns one into an
outcome row; :func:`run_batch` runs several, isolating failures, and returns a
manifest. The report result is materialised once (checkpointed when the
cluster names a checkpoint folder) so the empty check, the hook and the write
read it without recomputing the statement.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartera.functions.dates import days_past_due, resolve_as_of, valid_date
from cartera.operators.filters import dynamic_filters, reportable
from cartera.operators.summaries import latest_promise_date, schedule_summary, total_required
from cartera.session import durable
from cartera.sources.schemas import SALE_KEY
from cartera.sources.sinks import export_report

Transform = Callable[[DataFrame], DataFrame]
# Builds a report's rows for a date and filter flags.
ReportQuery = Callable[[dt.date, Mapping[str, bool]], DataFrame]

STATUS_OK, STATUS_EMPTY, STATUS_FAILED = "ok", "empty", "failed"
HOOK_NONE, HOOK_APPLIED, HOOK_SKIPPED, HOOK_FAILED = "none", "applied", "skipped", "failed"

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = StructType(
    [
        StructField("report", StringType(), False),
        StructField("status", StringType(), False),
        StructField("rows", LongType(), True),
        StructField("path", StringType(), True),
    ]
)


@dataclass(frozen=True)
class ReportSpec:
    """One report: how to build it, its filters, its hook and where it goes."""

    name: str
    query: ReportQuery
    output: str
    flags: Mapping[str, bool] = field(default_factory=dict)
    transform: Transform | None = None
    on_error: str = "raise"
    fmt: str = "parquet"


@dataclass(frozen=True)
class ReportOutcome:
    """What one report run did.

    ``hook`` is ``none`` without a transform, ``applied``, ``skipped`` or ``failed``, and None
    when the run ended before the transform. ``reason`` says why the report failed or its
    transform was skipped.
    """

    report: str
    status: str
    rows: int | None
    path: str | None
    hook: str | None = HOOK_NONE
    reason: str | None = None


class TransformError(Exception):
    """A report's transform failed."""


def apply_transform(df: DataFrame, transform: Transform | None) -> DataFrame:
    """Apply a table-to-table hook; with none the result passes unchanged."""
    return df if transform is None else df.transform(transform)


def _reason(error: BaseException) -> str:
    return str(error).strip() or type(error).__name__


def guarded_transform(
    df: DataFrame, transform: Transform | None, on_error: str = "raise"
) -> tuple[DataFrame, str, str | None]:
    """Apply a hook; return the result, whether it was applied and why not.

    The transformed rows are computed here, so a hook that fails only on some
    row fails here as well. A failure raises :class:`TransformError`
    (``on_error="raise"``, the default) or is skipped and the untransformed
    result ships (``on_error="passthrough"``).
    """
    if transform is None:
        return df, HOOK_NONE, None
    try:
        out = transform(df)
        if not isinstance(out, DataFrame):
            raise TypeError(f"transform returned {type(out).__name__}, not a DataFrame")
        out = durable(out)
        out.count()
        return out, HOOK_APPLIED, None
    except Exception as error:
        if on_error != "passthrough":
            raise TransformError(_reason(error)) from error
        return df, HOOK_SKIPPED, _reason(error)


def report_row_count(df: DataFrame) -> DataFrame:
    """One-row frame with the number of report rows and whether it is empty."""
    return df.agg(F.count(F.lit(1)).alias("report_rows")).withColumn(
        "is_empty", F.col("report_rows") == 0
    )


def _write_counted(df: DataFrame, path: str, fmt: str) -> int:
    counter = Observation("rows_written")
    export_report(df.observe(counter, F.count(F.lit(1)).alias("n")), path, fmt)
    return int(counter.get["n"])


def run_report(spec: ReportSpec, as_of: dt.date) -> ReportOutcome:
    """Build, filter, check, transform and write one report.

    An empty report writes nothing (an earlier output stays) and is not a
    success. The output is replaced only once the transform has succeeded.
    """
    result = durable(spec.query(as_of, spec.flags))
    if result.isEmpty():
        return ReportOutcome(spec.name, STATUS_EMPTY, 0, None, None if spec.transform else HOOK_NONE)
    shaped, hook, reason = guarded_transform(result, spec.transform, spec.on_error)
    written = _write_counted(shaped, spec.output, spec.fmt)
    return ReportOutcome(spec.name, STATUS_OK, written, spec.output, hook, reason)


def run_batch(
    spark: SparkSession, specs: Sequence[ReportSpec], as_of: dt.date
) -> tuple[DataFrame, list[ReportOutcome]]:
    """Run reports independently; return the manifest and each report's outcome.

    Why a report failed or its transform was skipped is in the outcomes and in the log.
    """
    outcomes = []
    for spec in specs:
        try:
            outcomes.append(run_report(spec, as_of))
        except Exception as error:
            hook = HOOK_NONE if spec.transform is None else HOOK_FAILED if isinstance(error, TransformError) else None
            outcomes.append(ReportOutcome(spec.name, STATUS_FAILED, None, None, hook, _reason(error)))
        if outcomes[-1].reason:
            log.warning("%s: %s, transform %s: %s", spec.name, outcomes[-1].status, outcomes[-1].hook, outcomes[-1].reason)
    manifest = spark.createDataFrame([(o.report, o.status, o.rows, o.path) for o in outcomes], MANIFEST_SCHEMA)
    return manifest, outcomes


RUN_LOG_SCHEMA = "run_id string, as_of date, report string, status string, rows long, hook string, reason string"
# Stored beside them: how often the run had been started when the report ran.
_STARTS = "inicio long"


def run_log(spark: SparkSession, location: str) -> DataFrame:
    """The history of all runs: how each report of each run ended when it was last started."""
    try:
        stored = spark.read.schema(f"{RUN_LOG_SCHEMA}, {_STARTS}").parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], f"{RUN_LOG_SCHEMA}, {_STARTS}")
    outcome = F.struct("as_of", "status", "rows", "hook", "reason")
    last = stored.groupBy("run_id", "report").agg(F.max_by(outcome, F.coalesce("inicio", F.lit(0))).alias("o"), F.max("inicio").alias("inicio"))
    return last.select("run_id", "o.as_of", "report", "o.status", "o.rows", "o.hook", "o.reason", "inicio")


def append_run_log(
    spark: SparkSession, location: str, run_id: str, as_of: dt.date, outcomes: Sequence[ReportOutcome], start: int = 1
) -> DataFrame:
    """Add a run's outcomes to the history of runs and return the whole history."""
    rows = [(run_id, as_of, o.report, o.status, o.rows, o.hook, o.reason, start) for o in outcomes]
    spark.createDataFrame(rows, f"{RUN_LOG_SCHEMA}, {_STARTS}").coalesce(1).write.mode("append").parquet(location)
    return run_log(spark, location).drop("inicio")


def resume_batch(spark: SparkSession, specs: Sequence[ReportSpec], as_of: dt.date | str | None, run_id: str, history: str) -> DataFrame:
    """Run the reports that a run hasn't finished; return the history of all runs.

    A report is finished when it was written or found empty. Each outcome is logged as soon as its
    report ends, so a run that breaks off goes on where it stopped. A run keeps its date: another
    one is a ``ValueError``, without a date the run's own is taken.
    """
    logged = run_log(spark, history).where(F.col("run_id") == run_id).collect()
    dates = {r["as_of"] for r in logged}
    day = dates.pop() if dates and as_of is None else resolve_as_of(as_of)
    if dates - {day}:
        raise ValueError(f"run {run_id} was started for {dates.pop()}, not {day}")
    finished = {r["report"] for r in logged if r["status"] in (STATUS_OK, STATUS_EMPTY)}
    start = max((r["inicio"] or 0 for r in logged), default=0) + 1
    for spec in specs:
        if spec.name not in finished:
            append_run_log(spark, history, run_id, day, run_batch(spark, [spec], day)[1], start)
    return run_log(spark, history).drop("inicio")


class SharedInput:
    """A result built once per report date and kept materialised for several reports.

    Reports of one batch that filter the same base read it from the
    checkpoint (or persisted copy) instead of recomputing it.
    """

    def __init__(self, build: Callable[[dt.date], DataFrame]):
        self._build = build
        self._kept: dict[dt.date, DataFrame] = {}

    def __call__(self, as_of: dt.date) -> DataFrame:
        if as_of not in self._kept:
            self._kept[as_of] = durable(self._build(as_of))
        return self._kept[as_of]

    def release(self) -> None:
        for df in self._kept.values():
            df.unpersist()
        self._kept.clear()


def manifest_of(spark: SparkSession, outcome: ReportOutcome) -> DataFrame:
    """A one-row manifest DataFrame for one report outcome."""
    return spark.createDataFrame([(outcome.report, outcome.status, outcome.rows, outcome.path)], MANIFEST_SCHEMA)


# ----------------------------------------------------------------- hooks


def pandas_transform(fn: Callable, schema: StructType | str | None = None) -> Transform:
    """A report hook written for pandas, applied batch by batch on the executors.

    ``fn`` takes and returns a ``pandas.DataFrame`` and must treat rows
    independently (each Arrow batch of a partition is passed separately).
    ``schema`` is the output schema; by default the input's. The rows never
    pass through the driver.
    """

    def apply(df: DataFrame) -> DataFrame:
        def batches(frames):
            for frame in frames:
                yield fn(frame)

        return df.mapInPandas(batches, schema or df.schema)

    return apply


AGING_BUCKETS = ((30, "1-30"), (60, "31-60"), (90, "61-90"))


def aging_buckets(df: DataFrame, days_col: str = "dias_atrasado") -> DataFrame:
    """Receivables aging: label each row by how many days late it is."""
    days = F.col(days_col)
    label = F.when(days.isNull() | (days <= 0), F.lit("al corriente"))
    for limit, name in AGING_BUCKETS:
        label = label.when(days <= limit, F.lit(name))
    return df.withColumn("tramo_atraso", label.otherwise(F.lit("90+")))


# ----------------------------------------------------------------- reports

COLLECTIONS_COLUMNS = (
    "origen",
    "id_venta",
    "id_cliente",
    "telefono_celular",
    "dias_atrasado",
    "acumulado_vencido",
    "total_requerido",
    "fecha_promesa",
)


def overdue_collections(
    venta: DataFrame,
    tabla_pagos: DataFrame,
    cliente: DataFrame,
    seguimiento: DataFrame,
    as_of: dt.date,
    flags: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Collections worklist: reportable sales in arrears with client contact.

    Filters apply to the contract date before anything else, so the empty
    check sees the filtered rows.
    """
    base = overdue_collections_base(venta, tabla_pagos, cliente, seguimiento, as_of)
    return filter_collections(base, flags, as_of)


def filter_collections(base: DataFrame, flags: Mapping[str, bool] | None, as_of: dt.date) -> DataFrame:
    """The worklist rows of ``base`` whose contract date passes the enabled filters."""
    return dynamic_filters(base, flags, "fecha_contrato", as_of).select(*COLLECTIONS_COLUMNS)


def overdue_collections_base(
    venta: DataFrame,
    tabla_pagos: DataFrame,
    cliente: DataFrame,
    seguimiento: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """The unfiltered worklist with each sale's contract date, shared by filtered reports."""
    sales = reportable(venta).select(
        *SALE_KEY, "id_cliente", valid_date("fecha_cierre_venta").alias("fecha_contrato")
    )
    late = schedule_summary(tabla_pagos, as_of).where(F.col("primera_fecha_vencido").isNotNull())
    contacts = cliente.select("origen", "id_cliente", F.col("id_cliente").alias("cliente_id"), "telefono_celular")
    out = (
        sales.join(late, list(SALE_KEY), "inner")
        .join(contacts, ["origen", "id_cliente"], "left")
        .join(latest_promise_date(seguimiento), list(SALE_KEY), "left")
    )
    return out.select(
        *SALE_KEY,
        F.col("cliente_id").alias("id_cliente"),
        "telefono_celular",
        days_past_due("primera_fecha_vencido", as_of).cast("int").alias("dias_atrasado"),
        "acumulado_vencido",
        total_required(F.col("acumulado_vencido"), F.col("saldo_siguiente")).alias("total_requerido"),
        "fecha_promesa",
        "fecha_contrato",
    )
