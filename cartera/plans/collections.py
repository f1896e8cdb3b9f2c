"""Cash over time: arrears at past month starts, what is still to come in, and promises to pay.

Rows are first summed per sale and day or month, which Spark begins before the shuffle. What a
window then sorts is at most one row for each day of a sale, however many installments it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.dates import date_of, valid_date
from cartera.operators.filters import approved, reportable, upcoming_flag
from cartera.sources.schemas import SALE_KEY

SUM_TYPE = "decimal(28,2)"


def sale_developments(venta: DataFrame, unidades: DataFrame, desarrollo: DataFrame) -> DataFrame:
    """The raw development name of each sale's unit, NULL where either is missing."""
    return (
        venta.select(*SALE_KEY, "id_unidad")
        .join(unidades.select("origen", "id_unidad", "id_desarrollo"), ["origen", "id_unidad"], "left")
        .join(desarrollo.select("origen", "id_desarrollo", "nombre_desarrollo"), ["origen", "id_desarrollo"], "left")
        .select(*SALE_KEY, "nombre_desarrollo")
    )


def arrears_history(venta: DataFrame, tabla_pagos: DataFrame, ingreso: DataFrame, as_of: dt.date) -> DataFrame:
    """Each tenant's arrears at every month start, rebuilt from schedules and approved receipts.

    A sale's arrears are what fell due before that day minus what was paid before it, never below
    0, so one sale's surplus doesn't offset another's arrears. Months run from the first after the
    earliest due date up to ``as_of``, without gaps.
    """
    last = as_of.replace(day=1)
    zero = F.lit(0).cast("decimal(18,2)")
    # A row counts from the first month start after its date.
    counts_from = lambda day: F.add_months(F.trunc(day, "month"), 1).alias("corte")
    due = tabla_pagos.where(F.col("fecha_pago") < F.lit(last).cast("timestamp_ntz")).select(
        *SALE_KEY, counts_from(date_of("fecha_pago")), F.col("pago_total").alias("exigible"), zero.alias("pagado"), F.lit(True).alias("vence")
    )
    paid = approved(ingreso).where(valid_date("fecha_ingreso") < F.lit(last)).select(
        *SALE_KEY, counts_from(valid_date("fecha_ingreso")), zero.alias("exigible"), F.col("monto_ingresado").alias("pagado"), F.lit(False).alias("vence")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    moves = due.union(paid).groupBy(*SALE_KEY, "corte").agg(total("exigible"), total("pagado"), F.max("vence").alias("vence"))
    moves = moves.join(reportable(venta).select(*SALE_KEY), list(SALE_KEY), "left_semi")

    by_sale = Window.partitionBy(*SALE_KEY).orderBy("corte")
    upto = lambda c, window: F.sum(c).over(window.rowsBetween(Window.unboundedPreceding, 0))
    owed = moves.withColumn("vencido", F.greatest(upto("exigible", by_sale) - upto("pagado", by_sale), F.lit(0)))
    before = F.coalesce(F.lag("vencido").over(by_sale), F.lit(0))
    changes = owed.select(
        "origen", "corte", "exigible", "pagado", "vence", (F.col("vencido") - before).alias("vencido"),
        ((F.col("vencido") > 0).cast("long") - (before > 0).cast("long")).alias("ventas_vencidas"),
    )
    figures = ("ventas_vencidas", "exigible", "pagado", "vencido")
    monthly = changes.groupBy("origen", "corte").agg(*[F.sum(c).alias(c) for c in figures], F.max("vence").alias("vence"))

    by_tenant = Window.partitionBy("origen").orderBy("corte")
    # The figures of a month hold until the next month in which something moves.
    until = F.coalesce(F.add_months(F.lead("corte").over(by_tenant), -1), F.lit(last))
    started = F.max("vence").over(by_tenant.rowsBetween(Window.unboundedPreceding, 0))
    held = monthly.select("origen", "corte", until.alias("hasta"), started.alias("empezado"), *[upto(c, by_tenant).alias(c) for c in figures])
    return held.where("empezado").select(
        "origen",
        F.explode(F.expr("sequence(corte, hasta, interval 1 month)")).alias("corte"),
        "ventas_vencidas",
        *[F.col(c).cast("decimal(38,2)").alias(c) for c in figures[1:]],
    )


def collections_forecast(venta: DataFrame, tabla_pagos: DataFrame, unidades: DataFrame, desarrollo: DataFrame, as_of: dt.date) -> DataFrame:
    """Unpaid balances of upcoming installments per tenant, development and due month.

    ``mes`` is the first day of the due month. Sales without a development form a group of their own.
    """
    per_sale = (
        tabla_pagos.where(upcoming_flag(as_of))
        .groupBy(*SALE_KEY, F.trunc(date_of("fecha_pago"), "month").alias("mes"))
        .agg(F.count("*").alias("pagos"), F.sum("saldo_pago_total").alias("saldo"))
    )
    return (
        per_sale.join(sale_developments(reportable(venta), unidades, desarrollo), list(SALE_KEY))
        .groupBy("origen", "nombre_desarrollo", "mes")
        .agg(F.count("*").alias("ventas"), F.sum("pagos").alias("pagos"), F.sum("saldo").cast(SUM_TYPE).alias("por_cobrar"))
    )


def promise_compliance(seguimiento: DataFrame, ingreso: DataFrame, as_of: dt.date) -> DataFrame:
    """For every promise to pay, the approved money dated from its entry to the promised day, both included.

    ``estado`` is ``cumplida`` when money came in, else ``pendiente`` until the promised day is
    past and ``incumplida`` from then on. Repeated entries are one promise.
    """
    promise = (*SALE_KEY, "registrada", "fecha_promesa")
    promises = (
        seguimiento.select(*SALE_KEY, date_of("fecha_registro").alias("registrada"), valid_date("fecha_promesa").alias("fecha_promesa"))
        .where("registrada IS NOT NULL AND fecha_promesa IS NOT NULL")
        .distinct()
    )
    # The money of a span of days is the running total at its end minus that before its start, so
    # promises and receipts are sorted together once instead of being compared in pairs.
    ends = F.array(
        F.struct(F.col("fecha_promesa").alias("dia"), F.lit(1).alias("signo")),
        F.struct(F.date_sub("registrada", 1).alias("dia"), F.lit(-1).alias("signo")),
    )
    money = approved(ingreso).select(*SALE_KEY, valid_date("fecha_ingreso").alias("dia"), "monto_ingresado").where("dia IS NOT NULL")
    money = money.groupBy(*SALE_KEY, "dia").agg(F.sum("monto_ingresado").alias("monto"))
    upto_day = Window.partitionBy(*SALE_KEY).orderBy("dia").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = promises.select(*promise, F.inline(ends)).unionByName(money, allowMissingColumns=True)
    totals = totals.withColumn("hasta", F.coalesce(F.sum("monto").over(upto_day), F.lit(0))).where("signo IS NOT NULL")
    between = F.sum(F.when(F.col("signo") > 0, F.col("hasta")).otherwise(-F.col("hasta")))
    received = F.when(F.col("fecha_promesa") >= F.col("registrada"), between).otherwise(0).cast(SUM_TYPE)
    state = F.when(F.col("recibido") > 0, "cumplida").when(F.col("fecha_promesa") >= F.lit(as_of), "pendiente").otherwise("incumplida")
    return totals.groupBy(*promise).agg(received.alias("recibido")).withColumn("estado", state)
