"""Arrears as of a date: what each reportable sale owes and how late it is.

One aggregate over the installment table gives every schedule figure of a sale
(:func:`cartera.operators.summaries.schedule_summary`); the reportable sales
are left-joined to it on ``(origen, id_venta)``. A sale without schedule rows
keeps NULLs; one with rows but nothing overdue gets zero sums. Queries that
need only some figures select them, and Catalyst drops the unused aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.dates import date_of, days_past_due
from cartera.operators.filters import reportable, settled
from cartera.operators.summaries import SUM_TYPE, next_installment_order, schedule_summary, total_required
from cartera.sources.schemas import SALE_KEY

ARREARS_COLUMNS = (
    "origen",
    "id_venta",
    "primera_fecha_vencido",
    "dias_atrasado",
    "acumulado_vencido",
    "pago_vencido_total",
    "fecha_proximo_pago",
    "numero_pago",
    "total_requerido",
)


def sale_schedule_figures(sales: DataFrame, schedule: DataFrame, as_of: dt.date, also: Sequence[str] = ()) -> DataFrame:
    """Reportable sales left-joined to their schedule summary, with derived figures."""
    keys = reportable(sales).select(*SALE_KEY, *also)
    summary = schedule_summary(schedule, as_of)
    return keys.join(summary, list(SALE_KEY), "left").select(
        *also,
        "*",
        days_past_due("primera_fecha_vencido", as_of).cast("int").alias("dias_atrasado"),
        total_required(F.col("acumulado_vencido"), F.col("saldo_siguiente")).alias(
            "total_requerido"
        ),
    )


def sale_arrears(sales: DataFrame, schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """Arrears, days late, next installment and amount required now, per reportable sale."""
    return sale_schedule_figures(sales, schedule, as_of).select(*ARREARS_COLUMNS)


def sale_arrears_between(sales: DataFrame, schedule: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The rows of :func:`sale_arrears` for every day from ``first`` to ``last``, with ``as_of``.

    The schedule is read once. A sale's figures only change on the day after an installment falls
    due, so they are computed for each such stretch of days and then repeated for its days.
    Installments due before the range, and those due after it, are each summed up beforehand.
    """
    due = date_of("fecha_pago")
    unpaid = (F.col("saldo_pago_total") != 0) & F.col("fecha_pago").isNotNull()
    before = first - dt.timedelta(days=1)
    # The last day of the range on which an installment isn't late yet; paid ones never are.
    until = F.when(unpaid, F.least(F.greatest(due, F.lit(before)), F.lit(last))).otherwise(F.lit(last))
    steps = schedule.groupBy(*SALE_KEY, until.alias("hasta")).agg(
        F.min(F.when(unpaid, due)).alias("vence"),
        F.sum(F.when(unpaid, F.col("saldo_pago_total"))).alias("saldo"),
        F.sum(F.when(unpaid, F.col("pago_total"))).alias("pago"),
        F.min(F.when(unpaid, F.col("numero_pago"))).alias("numero"),
        F.min_by("saldo_pago_total", F.when(unpaid, next_installment_order())).alias("saldo_siguiente"),
        F.lit(True).alias("programada"),
    )
    keys = reportable(sales).select(*SALE_KEY)
    # An empty step at the end covers the days after a sale's last installment.
    steps = steps.join(keys, list(SALE_KEY), "left_semi").unionByName(keys.withColumn("hasta", F.lit(last)), allowMissingColumns=True)

    sale = Window.partitionBy(*SALE_KEY)
    in_order = sale.orderBy("hasta", F.desc_nulls_last("programada"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    later = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    overdue = lambda c: F.when(F.max("programada").over(sale), F.coalesce(F.sum(c).over(earlier), F.lit(0))).cast(SUM_TYPE)
    stretches = steps.select(
        *SALE_KEY,
        F.date_add(F.coalesce(F.lag("hasta").over(in_order), F.lit(before)), 1).alias("desde"),
        "hasta",
        F.min("vence").over(earlier).alias("primera_fecha_vencido"),
        overdue("saldo").alias("acumulado_vencido"),
        overdue("pago").alias("pago_vencido_total"),
        F.col("vence").alias("fecha_proximo_pago"),
        F.min("numero").over(later).alias("numero_pago"),
        "saldo_siguiente",
    ).where("desde <= hasta")
    days = stretches.withColumn("as_of", F.explode(F.sequence("desde", "hasta")))
    figures = days.withColumns(
        {
            "dias_atrasado": F.datediff("as_of", "primera_fecha_vencido"),
            "total_requerido": total_required(F.col("acumulado_vencido"), F.col("saldo_siguiente")),
        }
    )
    return figures.select("as_of", *ARREARS_COLUMNS)


def schedule_figure(
    sales: DataFrame, schedule: DataFrame, as_of: dt.date, *columns: str
) -> DataFrame:
    """Some schedule figures of each reportable sale, keyed by sale."""
    return sale_schedule_figures(sales, schedule, as_of).select(*SALE_KEY, *columns)


def paid_toward_overdue(sales: DataFrame, schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """Part-payments made on overdue installments: scheduled minus still unpaid."""
    return sale_schedule_figures(sales, schedule, as_of).select(
        *SALE_KEY,
        (F.col("pago_vencido_total") - F.col("acumulado_vencido"))
        .cast("decimal(28,2)")
        .alias("abonado_vencido"),
    )


def settled_but_overdue(sales: DataFrame, schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """Audit: finished-and-settled sales whose arrears are not zero."""
    return (
        sale_schedule_figures(settled(sales), schedule, as_of)
        .where(F.col("acumulado_vencido") != 0)
        .select(*SALE_KEY, "acumulado_vencido")
    )
