"""Typed reads of the source tables, tenant stacking and ad hoc SQL."""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.functions.dates import date_of, resolve_as_of, valid_date
from cartera.operators.filters import is_monthly, reportable
from cartera.sources.schemas import TENANT_TABLES, SHARED_TABLES
from cartera.sources.tables import (
    FrameTenant,
    Tables,
    federated_query_scan as run_federated,
    sql_file_query as run_sql_file,
    tenant_labels,
    tenant_slices,
)

# Query run inside each tenant database by the federated scan: the sales the
# statement reports on, with their money terms.
TENANT_SALES_QUERY = (
    "SELECT id_venta, id_usuario, id_cliente, id_unidad, status_venta, "
    "precio_venta, total_pagado, cantidad_enganche, saldo_total "
    "FROM {venta} WHERE status_venta IN (7, 8)"
)


def venta_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales with the contract date parsed; bad dates become NULL."""
    v = Tables(spark, tables_dir).venta
    cols = v.columns
    at = cols.index("fecha_cierre_venta") + 1
    return v.select(*cols[:at], valid_date("fecha_cierre_venta").alias("fecha_contrato"), *cols[at:])


def ingreso_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed receipts with payment and approval dates parsed and the approval flag."""
    i = Tables(spark, tables_dir).ingreso
    return i.select(
        "*",
        valid_date("fecha_ingreso").alias("fecha_pagado"),
        valid_date("fecha_aprobacion").alias("fecha_aprobado"),
        F.col("fecha_aprobacion").isNotNull().alias("aprobado"),
    )


def schedule_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every schedule row, with its due date and monthly-installment flag."""
    t = Tables(spark, tables_dir).tabla_pagos
    return t.select("*", date_of("fecha_pago").alias("fecha_vence"), is_monthly().alias("mensual"))


def tenant_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reportable sales of every tenant in one table, tagged by tenant.

    The tables are stacked already, so they are read once; tenants with tables of their own
    are stacked with :func:`cartera.sources.tables.tenant_union`.
    """
    return reportable(Tables(spark, tables_dir).venta).select(
        "origen",
        "id_venta",
        "id_usuario",
        "id_cliente",
        "id_unidad",
        "status_venta",
        "precio_venta",
        "total_pagado",
        "cantidad_enganche",
        "saldo_total",
    )


def federated_query_scan(spark: SparkSession, tables_dir: str, query: str = TENANT_SALES_QUERY) -> DataFrame:
    """Run one query text in each tenant's database and stack the results.

    Here each tenant database is its slice of the shared tables; a deployment
    passes :class:`cartera.sources.tables.JdbcTenant` entries instead.
    """
    v = Tables(spark, tables_dir).venta
    tenants = {lab: FrameTenant({"venta": df}) for lab, df in tenant_slices(v, tenant_labels(v)).items()}
    return run_federated(spark, tenants, query)


def sql_file_query(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Run a Spark SQL file over the tables, binding ``:as_of``.

    Without ``path`` it runs the bundled arrears query, ``sale_arrears.spark.sql``.
    """
    tables = Tables(spark, tables_dir)
    names = TENANT_TABLES + SHARED_TABLES
    if path is None:
        path = str(resources.files("cartera.plans").joinpath("sale_arrears.spark.sql"))
    return run_sql_file(spark, path, {n: tables[n] for n in names}, resolve_as_of(as_of))
