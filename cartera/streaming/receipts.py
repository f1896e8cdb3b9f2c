"""Streams keeping per-sale receipt and approval facts current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.operators.summaries import latest_approved_receipt, legal_approval_date
from cartera.sources.schemas import SALE_KEY

LATEST_RECEIPT_COLUMNS = ("origen", "id_venta", "id_ingreso", "fecha_ultimo_ingreso", "monto_ultimo_ingreso")
LEGAL_APPROVAL_COLUMNS = ("origen", "id_venta", "fecha_firma_contrato")


def reduce_receipts(batch: DataFrame) -> DataFrame:
    """Raw receipts to the last entered approved receipt of each sale."""
    return latest_approved_receipt(batch).select(*LATEST_RECEIPT_COLUMNS)


def combine_latest_receipts(rows: DataFrame) -> DataFrame:
    """Merge per-sale latest receipts: the highest receipt id wins, whatever its date."""
    return rows.groupBy(*SALE_KEY).agg(
        F.max("id_ingreso").alias("id_ingreso"),
        F.max_by("fecha_ultimo_ingreso", "id_ingreso").alias("fecha_ultimo_ingreso"),
        F.max_by("monto_ultimo_ingreso", "id_ingreso").alias("monto_ultimo_ingreso"),
    )


def reduce_status_log(batch: DataFrame) -> DataFrame:
    """Raw status-log entries to the first legal-approval date of each sale."""
    return legal_approval_date(batch).select(*LEGAL_APPROVAL_COLUMNS)


def combine_legal_approvals(rows: DataFrame) -> DataFrame:
    """Merge per-sale approval dates: the earliest date wins."""
    return rows.groupBy(*SALE_KEY).agg(F.min("fecha_firma_contrato").alias("fecha_firma_contrato"))
