"""Receipt, follow-up and status-log jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.functions.dates import resolve_as_of
from cartera.operators import filters, summaries
from cartera.plans import collections, ledger
from cartera.plans.statement import collected_this_month as collected
from cartera.sources.schemas import SALE_KEY
from cartera.sources.tables import Tables


def approved_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with an approval date filled (a zero date counts), with the paid date parsed."""
    return filters.approved_receipts(Tables(spark, tables_dir).ingreso)


def latest_approved_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale, date and amount of the approved receipt entered last (highest id)."""
    return summaries.latest_approved_receipt(Tables(spark, tables_dir).ingreso)


def max_approved_receipt_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale, the highest id among its approved receipts."""
    return summaries.max_approved_receipt_id(Tables(spark, tables_dir).ingreso)


def last_receipt_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale, the latest valid payment date of any receipt, approved or not."""
    return summaries.last_receipt_date(Tables(spark, tables_dir).ingreso)


def collected_this_month(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Amount of the last entered approved receipt when dated in the as_of month, else 0."""
    t = Tables(spark, tables_dir)
    day = resolve_as_of(as_of)
    sales = filters.reportable(t.venta).select(*SALE_KEY)
    last = summaries.latest_approved_receipt(t.ingreso)
    return sales.join(last, list(SALE_KEY), "left").select(
        *SALE_KEY,
        F.when(
            F.col("id_ingreso").isNotNull(),
            collected(F.col("fecha_ultimo_ingreso"), F.col("monto_ultimo_ingreso"), day),
        ).alias("cobrado"),
    )


def latest_promise_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale, the latest valid promised payment date of its follow-ups."""
    return summaries.latest_promise_date(Tables(spark, tables_dir).seguimiento)


def legal_status_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-log entries that record a legal approval, with their date."""
    return filters.legal_status_moves(Tables(spark, tables_dir).bitacora_venta)


def legal_approval_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First legal-approval date of each reportable sale."""
    t = Tables(spark, tables_dir)
    sales = filters.reportable(t.venta).select(*SALE_KEY)
    return sales.join(summaries.legal_approval_date(t.bitacora_venta), list(SALE_KEY), "left")


def active_beneficiary_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale, the beneficiary account of an active entry of the payment-account log."""
    return summaries.active_beneficiary_account(Tables(spark, tables_dir).stp_bitacora)


def promise_compliance(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """For every promise to pay, whether money arrived by the promised day."""
    t = Tables(spark, tables_dir)
    return collections.promise_compliance(t.seguimiento, t.ingreso, resolve_as_of(as_of))


def receipt_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each approved receipt pays of each installment, oldest first; NULLs for money no installment takes."""
    t = Tables(spark, tables_dir)
    return ledger.receipt_allocation(t.ingreso, t.tabla_pagos)


def sale_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every charge and payment of the reportable sales by date, with the balance owed after each day."""
    t = Tables(spark, tables_dir)
    return ledger.sale_ledger(t.venta, t.tabla_pagos, t.ingreso)
