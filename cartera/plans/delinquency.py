"""How sales fall behind and catch up: runs of unpaid installments, and moves between aging buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.dates import date_of, valid_date
from cartera.operators.filters import approved, reportable
from cartera.operators.running import dealt, running_totals
from cartera.plans.reports import aging_buckets
from cartera.sources.schemas import SALE_KEY


def missed_payment_streaks(venta: DataFrame, tabla_pagos: DataFrame, as_of: dt.date) -> DataFrame:
    """Per reportable sale, the longest and the current run of unpaid installments due before ``as_of``.

    Of the rows with one installment number the one due last stands, so that repeats and
    reschedules count once. A run is what lies between two paid installments: unpaid ones that
    have as many paid ones before them.
    """
    latest = F.max(F.struct(F.col("fecha_pago").alias("vence"), F.col("saldo_pago_total").alias("saldo"))).alias("fila")
    complete = tabla_pagos.where("numero_pago IS NOT NULL AND fecha_pago IS NOT NULL AND saldo_pago_total IS NOT NULL")
    installments = (
        dealt(complete.select(*SALE_KEY, "numero_pago", "fecha_pago", "saldo_pago_total"), *SALE_KEY, "numero_pago")
        .groupBy(*SALE_KEY, "numero_pago")
        .agg(latest)
        .select(*SALE_KEY, "numero_pago", date_of("fila.vence").alias("fecha_vence"), (F.col("fila.saldo") == 0).cast("int").alias("pagada"))
        .where(F.col("fecha_vence") < F.lit(as_of))
    )
    # By quarter, as one sale may have a large share of all installments.
    installments = dealt(installments.withColumn("trimestre", F.trunc("fecha_vence", "quarter")), *SALE_KEY, "trimestre")
    installments = running_totals(installments, SALE_KEY, F.col("trimestre"), ["fecha_vence", "numero_pago"], {"pagadas": "pagada"})
    runs = installments.groupBy(*SALE_KEY, "pagadas").agg(
        F.count_if(F.col("pagada") == 0).alias("racha"), F.min(F.when(F.col("pagada") == 0, F.col("fecha_vence"))).alias("desde")
    )
    sales = runs.groupBy(*SALE_KEY).agg(F.max("racha").alias("maxima"), F.max_by(F.struct("racha", "desde"), "pagadas").alias("actual"))
    none = F.lit(0).cast("long")
    return reportable(venta).select(*SALE_KEY).join(sales, list(SALE_KEY), "left").select(
        *SALE_KEY,
        F.coalesce("maxima", none).alias("racha_maxima"),
        F.coalesce("actual.racha", none).alias("racha_actual"),
        F.col("actual.desde").alias("racha_desde"),
    )


def aging_at_month_starts(venta: DataFrame, tabla_pagos: DataFrame, ingreso: DataFrame, as_of: dt.date) -> DataFrame:
    """The aging bucket of each reportable sale at every month start after its first due date.

    Stored balances are current, so the past is rebuilt: at a month start a sale is late since the
    first due date up to which more had fallen due than was paid before that month.
    """
    last = as_of.replace(day=1)
    keys = reportable(venta).select(*SALE_KEY)
    next_month = lambda day: F.add_months(F.trunc(day, "month"), 1)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    due = tabla_pagos.where(F.col("fecha_pago") < F.lit(last).cast("timestamp_ntz")).groupBy(*SALE_KEY, date_of("fecha_pago").alias("vence")).agg(total("pago_total").alias("monto"))
    due = due.join(keys, list(SALE_KEY), "left_semi")
    received = valid_date("fecha_ingreso")
    paid = approved(ingreso).where(received < F.lit(last)).groupBy(*SALE_KEY, next_month(received).alias("mes")).agg(total("monto_ingresado").alias("pagado"))
    paid = paid.join(keys, list(SALE_KEY), "left_semi")

    sale = Window.partitionBy(*SALE_KEY)
    upto = lambda day: sale.orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    due = due.select(*SALE_KEY, "vence", F.sum("monto").over(upto("vence")).cast("decimal(38,2)").alias("nivel"))
    months = due.groupBy(*SALE_KEY).agg(F.min("vence").alias("vence"))
    months = months.select(*SALE_KEY, F.explode(F.sequence(next_month(F.col("vence")), F.lit(last), F.expr("interval 1 month"))).alias("mes"), F.lit(True).alias("cuenta"))
    months = months.unionByName(paid, allowMissingColumns=True)
    months = months.withColumn("nivel", F.coalesce(F.sum("pagado").over(upto("mes")), F.lit(0)).cast("decimal(38,2)")).where("cuenta")

    # Sorted by money, what lies above a month's payments are the due dates not covered by them.
    above = sale.orderBy(F.desc("nivel"), F.col("mes").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = due.unionByName(months.select(*SALE_KEY, "mes", "nivel"), allowMissingColumns=True)
    late = both.withColumn("dias", F.datediff("mes", F.min("vence").over(above))).where("mes IS NOT NULL")
    return aging_buckets(late, "dias").select(*SALE_KEY, "mes", "tramo_atraso")


def aging_roll_rates(venta: DataFrame, tabla_pagos: DataFrame, ingreso: DataFrame, as_of: dt.date) -> DataFrame:
    """How many sales of a tenant went from each aging bucket to each other within each month."""
    following = F.lead("tramo_atraso").over(Window.partitionBy(*SALE_KEY).orderBy("mes"))
    moves = aging_at_month_starts(venta, tabla_pagos, ingreso, as_of).withColumn("tramo_fin", following).where("tramo_fin IS NOT NULL")
    return moves.groupBy("origen", "mes", F.col("tramo_atraso").alias("tramo_inicio"), "tramo_fin").agg(F.count("*").alias("ventas"))
