"""Installment-schedule jobs: arrears, next installment and monthly terms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.functions.dates import resolve_as_of
from cartera.operators import filters, summaries
from cartera.plans import arrears, delinquency
from cartera.plans.statement import promise_if_overdue as show_promise_if_overdue
from cartera.sources.schemas import SALE_KEY
from cartera.sources.tables import Tables


def _figure(spark: SparkSession, tables_dir: str, as_of, *columns: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return arrears.schedule_figure(t.venta, t.tabla_pagos, resolve_as_of(as_of), *columns)


def monthly_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows that are monthly installments."""
    return filters.monthly_installments(Tables(spark, tables_dir).tabla_pagos)


def installment_classify(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Every schedule row labelled overdue, upcoming or neither."""
    return filters.installment_classify(Tables(spark, tables_dir).tabla_pagos, resolve_as_of(as_of))


def sale_arrears(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Arrears, days late, next installment and amount required per reportable sale."""
    t = Tables(spark, tables_dir)
    return arrears.sale_arrears(t.venta, t.tabla_pagos, resolve_as_of(as_of))


def days_past_due(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per reportable sale, the first overdue due date and the days since it."""
    return _figure(spark, tables_dir, as_of, "primera_fecha_vencido", "dias_atrasado")


def overdue_balance(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per reportable sale, the sum of unpaid balances already due."""
    return _figure(spark, tables_dir, as_of, "acumulado_vencido")


def overdue_scheduled_amount(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per reportable sale, the full scheduled amounts of the overdue installments."""
    return _figure(spark, tables_dir, as_of, "pago_vencido_total")


def next_due_date(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per reportable sale, the earliest due date still unpaid and not yet late."""
    return _figure(spark, tables_dir, as_of, "fecha_proximo_pago")


def next_installment_number(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per reportable sale, the lowest installment number still unpaid and not yet late."""
    return _figure(spark, tables_dir, as_of, "numero_pago")


def total_required(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per reportable sale, arrears plus the balance of the next upcoming installment."""
    return _figure(spark, tables_dir, as_of, "total_requerido")


def payment_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest day of month among a sale's dated monthly installments."""
    return _figure(spark, tables_dir, None, "dia_pago")


def monthly_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount of the lowest-numbered monthly installment of each sale."""
    return _figure(spark, tables_dir, None, "mensualidad")


def next_installment_balance(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per sale with a schedule, the balance of the next upcoming installment, else 0."""
    return summaries.next_installment_balance(Tables(spark, tables_dir).tabla_pagos, resolve_as_of(as_of))


def earliest_upcoming_installment(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Per sale, the whole next upcoming installment row."""
    return summaries.earliest_upcoming_installment(Tables(spark, tables_dir).tabla_pagos, resolve_as_of(as_of))


def paid_toward_overdue(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per reportable sale, the part already paid of the installments that are overdue."""
    t = Tables(spark, tables_dir)
    return arrears.paid_toward_overdue(t.venta, t.tabla_pagos, resolve_as_of(as_of))


def settled_but_overdue(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Audit: finished-and-settled sales whose arrears are not zero."""
    t = Tables(spark, tables_dir)
    return arrears.settled_but_overdue(t.venta, t.tabla_pagos, resolve_as_of(as_of))


def promise_if_overdue(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Latest promise date of each reportable sale, shown only while it is in arrears."""
    t = Tables(spark, tables_dir)
    figures = arrears.schedule_figure(t.venta, t.tabla_pagos, resolve_as_of(as_of), "dias_atrasado")
    promises = summaries.latest_promise_date(t.seguimiento)
    return figures.join(promises, list(SALE_KEY), "left").select(
        *SALE_KEY,
        show_promise_if_overdue(F.col("dias_atrasado"), F.col("fecha_promesa")).alias("fecha_promesa"),
    )


def missed_payment_streaks(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per reportable sale, its longest and its current run of unpaid installments."""
    t = Tables(spark, tables_dir)
    return delinquency.missed_payment_streaks(t.venta, t.tabla_pagos, resolve_as_of(as_of))
