"""Jobs that check the source tables before a statement is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartera.plans import audits
from cartera.sources.tables import Tables


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored collected totals against approved receipts and against the schedule, per reportable sale."""
    t = Tables(spark, tables_dir)
    return audits.payment_reconciliation(t.venta, t.ingreso, t.tabla_pagos)


def source_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, the rows whose links or dates the statement can't use."""
    return audits.source_integrity_audit(Tables(spark, tables_dir))
