"""Portfolio summaries built on the per-sale arrears.

Both group reportable sales by a handful of low-cardinality keys. Spark
aggregates map-side before the shuffle, so a key holding a large share of the
sales (the house advisor, a large development) never lands whole in one task.
The sale-level inputs are unique per sale, so no sale is counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.functions.dates import valid_date
from cartera.operators.filters import approved
from cartera.plans.arrears import sale_schedule_figures
from cartera.plans.collections import sale_developments
from cartera.plans.reports import aging_buckets
from cartera.sources.schemas import SALE_KEY


def _sale_figures(venta: DataFrame, tabla_pagos: DataFrame, as_of: dt.date) -> DataFrame:
    return aging_buckets(sale_schedule_figures(venta, tabla_pagos, as_of, ("id_usuario", "id_unidad", "saldo_total")))


def _totals():
    return [
        F.count(F.lit(1)).alias("ventas"),
        F.sum("saldo_total").cast("decimal(28,2)").alias("saldo_total"),
        F.sum("acumulado_vencido").cast("decimal(28,2)").alias("acumulado_vencido"),
        F.sum("total_requerido").cast("decimal(28,2)").alias("total_requerido"),
    ]


def receivables_aging(
    venta: DataFrame, tabla_pagos: DataFrame, unidades: DataFrame, desarrollo: DataFrame, as_of: dt.date
) -> DataFrame:
    """Reportable sales, balances and arrears per tenant, development and aging bucket.

    The development is the tenant's raw development name reached through the
    sale's unit (NULL when the unit or development is missing).
    """
    units = unidades.select("origen", "id_unidad", "id_desarrollo").join(
        desarrollo.select("origen", "id_desarrollo", "nombre_desarrollo"), ["origen", "id_desarrollo"], "left"
    )
    sales = _sale_figures(venta, tabla_pagos, as_of).join(units, ["origen", "id_unidad"], "left")
    return sales.groupBy("origen", "nombre_desarrollo", "tramo_atraso").agg(*_totals())


def advisor_portfolio(venta: DataFrame, tabla_pagos: DataFrame, as_of: dt.date) -> DataFrame:
    """Per advisor: reportable sales, how many are in arrears, balances and arrears."""
    sales = _sale_figures(venta, tabla_pagos, as_of)
    return sales.groupBy("origen", "id_usuario").agg(
        *_totals(), F.count(F.col("dias_atrasado")).alias("ventas_en_atraso")
    )


def monthly_collections(
    ingreso: DataFrame, venta: DataFrame, unidades: DataFrame, desarrollo: DataFrame
) -> DataFrame:
    """Approved receipts per tenant, development and payment month.

    ``mes`` is the first day of the receipt's payment month (NULL for receipts
    without a valid date); reversals (negative amounts) are netted in, receipts
    of sales missing from the sales table count under a NULL development. The
    receipts are first reduced per sale and month (map-side combined), so only
    those partial sums meet the sales, units and developments.
    """
    per_sale = (
        approved(ingreso)
        .select(*SALE_KEY, F.trunc(valid_date("fecha_ingreso"), "month").alias("mes"), "monto_ingresado")
        .groupBy(*SALE_KEY, "mes")
        .agg(F.count(F.lit(1)).alias("ingresos"), F.sum("monto_ingresado").alias("monto"))
    )
    return (
        per_sale.join(sale_developments(venta, unidades, desarrollo), list(SALE_KEY), "left")
        .groupBy("origen", "nombre_desarrollo", "mes")
        .agg(
            F.sum("ingresos").alias("ingresos"),
            F.sum("monto").cast("decimal(28,2)").alias("monto_ingresado"),
        )
    )
