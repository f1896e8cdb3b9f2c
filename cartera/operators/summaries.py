"""Per-sale summaries of the child tables.

Each child table (schedule, receipts, follow-ups, status log, co-owners) is
reduced to one row per sale ``(origen, id_venta)`` by a single ``groupBy``
before it is joined to the sales. Every aggregate is decomposable (min, max,
sum, min_by/max_by, listagg), so Spark combines rows map-side before the
shuffle: a sale holding a large share of the rows (a block sale with millions
of installments) is reduced inside each map task and never lands whole in one
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.functions.dates import date_of, valid_date
from cartera.functions.text import coowner_full_name
from cartera.operators.filters import (
    approved,
    is_monthly,
    overdue_flag,
    upcoming_flag,
)
from cartera.functions.codes import LEGAL_APPROVAL_STATUSES
from cartera.sources.schemas import SALE_KEY

SUM_TYPE = "decimal(28,2)"


def _nulls_last(c: str):
    """Struct fields ordering a column ascending with NULLs after values."""
    return [F.col(c).isNull(), F.col(c)]


def next_installment_order():
    """Order of upcoming installments: earliest due time, then lowest number (NULL last), then lowest balance."""
    return F.struct(F.col("fecha_pago"), *_nulls_last("numero_pago"), F.col("saldo_pago_total"))


def monthly_installment_order():
    """Order of monthly installments: lowest number, then earliest due time, then lowest amount; NULLs last."""
    return F.struct(*_nulls_last("numero_pago"), *_nulls_last("fecha_pago"), *_nulls_last("pago_total"))


def schedule_summary(schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """All schedule figures of a sale in one aggregate over the installment table.

    Arrears figures cover every payment type; payment day and monthly amount
    cover monthly installments only. Exact repeats and reschedules are separate
    rows and count as such.
    """
    overdue = overdue_flag(as_of)
    upcoming = upcoming_flag(as_of)
    monthly = is_monthly()
    due = date_of("fecha_pago")
    zero = F.lit(0).cast("decimal(18,2)")
    return schedule.groupBy(*SALE_KEY).agg(
        F.min(F.when(overdue, due)).alias("primera_fecha_vencido"),
        # Only overdue rows enter the sums (fewer wide-decimal additions); a
        # sale that has schedule rows but nothing overdue gets 0.
        F.coalesce(F.sum(F.when(overdue, F.col("saldo_pago_total"))), zero)
        .cast(SUM_TYPE)
        .alias("acumulado_vencido"),
        F.coalesce(F.sum(F.when(overdue, F.col("pago_total"))), zero)
        .cast(SUM_TYPE)
        .alias("pago_vencido_total"),
        F.min(F.when(upcoming, due)).alias("fecha_proximo_pago"),
        F.min(F.when(upcoming, F.col("numero_pago"))).alias("numero_pago"),
        F.min_by("saldo_pago_total", F.when(upcoming, next_installment_order())).alias(
            "saldo_siguiente"
        ),
        F.max(F.when(monthly, F.dayofmonth("fecha_pago"))).alias("dia_pago"),
        F.min_by("pago_total", F.when(monthly, monthly_installment_order())).alias("mensualidad"),
    )


def total_required(acumulado_vencido, saldo_siguiente):
    """Arrears plus the balance of one upcoming installment (0 when none); no fees."""
    return (acumulado_vencido + F.coalesce(saldo_siguiente, F.lit(0))).cast(SUM_TYPE)


def next_installment_balance(schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """Per sale with a schedule: balance of the next upcoming installment, else 0."""
    upcoming = upcoming_flag(as_of)
    return schedule.groupBy(*SALE_KEY).agg(
        F.coalesce(
            F.min_by("saldo_pago_total", F.when(upcoming, next_installment_order())),
            F.lit(0).cast("decimal(18,2)"),
        ).alias("saldo_siguiente")
    )


def earliest_upcoming_installment(schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """Per sale, the whole next upcoming installment row.

    A first-row-per-group pick written as one ``min`` over a struct whose
    leading fields are the order, so it is a partial aggregate rather than a
    window that would sort each sale's rows in one task.
    """
    picked = F.min(
        F.struct(
            F.col("fecha_pago"),
            *_nulls_last("numero_pago"),
            *_nulls_last("saldo_pago_total"),
            *_nulls_last("pago_total"),
            F.col("id_tipo_pago"),
        )
    ).alias("p")
    return (
        schedule.where(upcoming_flag(as_of))
        .groupBy(*SALE_KEY)
        .agg(picked)
        .select(
            *SALE_KEY,
            F.col("p.numero_pago").alias("numero_pago"),
            F.col("p.id_tipo_pago").alias("id_tipo_pago"),
            F.col("p.fecha_pago").alias("fecha_pago"),
            F.col("p.pago_total").alias("pago_total"),
            F.col("p.saldo_pago_total").alias("saldo_pago_total"),
        )
    )


def latest_approved_receipt(receipts: DataFrame) -> DataFrame:
    """Per sale, the approved receipt with the highest id (the last entered).

    Receipt ids rise with entry time, not with the payment date, so a
    late-entered receipt with an old date still wins. Only the date and amount
    of that receipt are carried, with scalar ``max_by`` aggregates.
    """
    return (
        approved(receipts)
        .groupBy(*SALE_KEY)
        .agg(
            F.max("id_ingreso").alias("id_ingreso"),
            F.max_by(valid_date("fecha_ingreso"), "id_ingreso").alias("fecha_ultimo_ingreso"),
            F.max_by("monto_ingresado", "id_ingreso").alias("monto_ultimo_ingreso"),
        )
    )


def max_approved_receipt_id(receipts: DataFrame) -> DataFrame:
    """Per sale, the highest approved receipt id."""
    return approved(receipts).groupBy(*SALE_KEY).agg(F.max("id_ingreso").alias("max_id_ingreso"))


def last_receipt_date(receipts: DataFrame) -> DataFrame:
    """Per sale, the latest valid payment date among all receipts, approved or not."""
    return receipts.groupBy(*SALE_KEY).agg(
        F.max(valid_date("fecha_ingreso")).alias("fecha_ultimo_pago")
    )


def latest_promise_date(followups: DataFrame) -> DataFrame:
    """Per sale, the latest valid promised payment date; zero and bad dates ignored."""
    return followups.groupBy(*SALE_KEY).agg(
        F.max(valid_date("fecha_promesa")).alias("fecha_promesa")
    )


def legal_approval_date(status_log: DataFrame) -> DataFrame:
    """Per sale, the first calendar date of a legal-approval status entry."""
    return (
        status_log.where(F.col("id_status_venta").isin(*LEGAL_APPROVAL_STATUSES))
        .where(F.col("fecha_movimiento").isNotNull())
        .groupBy(*SALE_KEY)
        .agg(F.min(date_of("fecha_movimiento")).alias("fecha_firma_contrato"))
    )


def coowner_names(coowners: DataFrame) -> DataFrame:
    """One full name per co-owner row (NULL for rows blank in every part)."""
    return coowners.select(
        *SALE_KEY,
        coowner_full_name("nombre", "apellido_p", "apellido_m").alias("nombre_completo"),
    )


def coowner_list(coowners: DataFrame, key: str = "id_venta") -> DataFrame:
    """Per sale, co-owner names joined by ', ' in binary order, repeats kept.

    NULL when the sale has no named co-owner. ``listagg`` is a partial
    aggregate, and the result holds every name: there is no length cap.
    """
    names = coowner_names(coowners).withColumnRenamed("id_venta", key)
    return names.groupBy("origen", key).agg(
        F.expr("listagg(nombre_completo, ', ') WITHIN GROUP (ORDER BY nombre_completo)").alias(
            "copropietarios"
        )
    )


def active_beneficiary_account(account_log: DataFrame) -> DataFrame:
    """Per sale, the beneficiary account of an active (status 1) log entry.

    When active entries hold different accounts the smallest is taken; NULL
    only when none has an account.
    """
    return (
        account_log.where(F.col("status") == 1)
        .groupBy(*SALE_KEY)
        .agg(F.min("cuentaBeneficiario").alias("cuentaBeneficiario"))
    )
