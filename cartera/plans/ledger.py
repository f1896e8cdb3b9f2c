"""Where a sale's money went: receipts set against installments, and the account by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartera.functions.dates import date_of, valid_date
from cartera.operators.filters import approved, reportable
from cartera.operators.running import dealt, running_totals
from cartera.sources.schemas import SALE_KEY

SUM_TYPE = "decimal(28,2)"
# Receipts whose running totals one task computes: so many consecutive ids of a tenant.
RECEIPT_BLOCK = 10_000_000
# Average installments in a cell of a sale's line of money.
CELL_INSTALLMENTS = 8


def payable_installments(tabla_pagos: DataFrame) -> DataFrame:
    """What can take money: rows of one due date and number are one installment, those without an amount are none.

    A sale's installments of one year (``anio``) lie together in order, so that what is summed by year needs no other shuffle or sorting.
    """
    due = tabla_pagos.where("fecha_pago IS NOT NULL").select(
        *SALE_KEY, F.year("fecha_pago").alias("anio"), date_of("fecha_pago").alias("fecha_vence"), F.col("numero_pago").isNull().alias("sin_numero"), "numero_pago", "pago_total"
    )
    one = Window.partitionBy(*SALE_KEY, "anio", "fecha_vence", "sin_numero", "numero_pago").orderBy("numero_pago")
    total = F.sum("pago_total").over(one.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast(SUM_TYPE)
    summed = dealt(due, *SALE_KEY, "anio").select(*due.columns, total.alias("monto"), F.row_number().over(one).alias("fila"))
    return summed.where("fila = 1 AND monto > 0").drop("pago_total", "fila")


def receipt_allocation(ingreso: DataFrame, tabla_pagos: DataFrame) -> DataFrame:
    """What each approved receipt pays of each installment, oldest installment first.

    Receipts count in the order of their ids. Both sides are stretches of one line of money: an
    installment takes the money from the sum of those before it up to its own, and a receipt moves
    the sum received from one point to another, back again when it is a reversal. What they share
    is what the receipt pays. What no installment takes has a NULL date and number.

    Stretches meet in cells as wide as a few of the sale's average installments: most lie in one
    cell, receipts aren't compared with all installments of a very large sale, and such a sale
    spreads over many tasks.
    """
    installments = payable_installments(tabla_pagos)
    width = F.avg("monto").cast("double") * CELL_INSTALLMENTS
    schedules = installments.groupBy(*SALE_KEY).agg(F.sum("monto").cast(SUM_TYPE).alias("exigible"), width.alias("celda"))
    cell = lambda level: F.floor(F.col(level).cast("double") / F.col("celda"))
    cells = lambda first, last: F.sequence(cell(first), cell(last))

    order = ["fecha_vence", "sin_numero", "numero_pago"]
    due = running_totals(installments, SALE_KEY, F.col("anio"), order, {"hasta": "monto"}, schedules)
    due = due.withColumns({"desde": (F.col("hasta") - F.col("monto")).cast(SUM_TYPE), "hasta": F.col("hasta").cast(SUM_TYPE)})
    due = due.select(*SALE_KEY, "fecha_vence", "numero_pago", "desde", "hasta", cell("desde").alias("n_desde"), F.explode(cells("desde", "hasta")).alias("n"))
    due = due.withColumn("empieza", F.col("n") == F.col("n_desde")).drop("n_desde")

    receipts = approved(ingreso).where("monto_ingresado IS NOT NULL AND id_venta IS NOT NULL").select(*SALE_KEY, "id_ingreso", "monto_ingresado")
    receipts = running_totals(receipts, SALE_KEY, F.expr(f"id_ingreso div {RECEIPT_BLOCK}"), ["id_ingreso"], {"recibido": "monto_ingresado"}, schedules)
    # The sum received can fall below 0 or exceed the schedule; installments only take what lies between.
    taken = lambda level: F.greatest(F.lit(0), F.least(level, F.coalesce("exigible", F.lit(0)))).cast(SUM_TYPE)
    paid = receipts.withColumns({"antes": taken(F.col("recibido") - F.col("monto_ingresado")), "despues": taken(F.col("recibido"))})
    paid = paid.withColumns({"a": F.least("antes", "despues"), "b": F.greatest("antes", "despues"), "resto": (F.col("monto_ingresado") - F.col("despues") + F.col("antes")).cast(SUM_TYPE)})
    # One row for the part that no installment takes, without a cell, and one for each cell of the rest.
    nowhere = F.when(F.col("resto") != 0, F.array(F.lit(None).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    places = F.when(F.col("a") < F.col("b"), F.concat(nowhere, cells("a", "b"))).otherwise(nowhere)
    paid = paid.select(*SALE_KEY, "id_ingreso", "a", "b", "resto", (F.col("antes") < F.col("despues")).alias("abono"), cell("a").alias("n_a"), F.explode(places).alias("n"))
    paid = paid.withColumn("comienza", F.col("n") == F.col("n_a")).withColumn("resto", F.when(F.col("n").isNull(), F.col("resto"))).drop("n_a")

    start, end = F.greatest("a", "desde"), F.least("b", "hasta")
    # A pair that shares several cells counts in the first of them, where one of the two begins.
    shares = (F.col("comienza") | F.col("empieza")) & (start < end)
    amount = F.when(F.col("n").isNull(), F.col("resto")).when(shares, F.when(F.col("abono"), end - start).otherwise(start - end))
    applied = (*SALE_KEY, "id_ingreso", "fecha_vence", "numero_pago", "aplicado")
    allocated = paid.join(due, [*SALE_KEY, "n"], "left").withColumn("aplicado", amount.cast(SUM_TYPE)).select(*applied)
    unlinked = approved(ingreso).where("id_venta IS NULL").select(*SALE_KEY, "id_ingreso", F.col("monto_ingresado").cast(SUM_TYPE).alias("aplicado"))
    return allocated.unionByName(unlinked, allowMissingColumns=True).where("aplicado <> 0")


def _signed(amount: Column) -> Column:
    return F.when(F.col("movimiento") == "cargo", amount).otherwise(-amount)


def sale_ledger(venta: DataFrame, tabla_pagos: DataFrame, ingreso: DataFrame) -> DataFrame:
    """Every charge and payment of the reportable sales, with the balance owed after its day.

    Charges are schedule rows at their due date, payments are approved receipts at their payment
    date. Rows without a date are listed without a balance and don't enter any other.
    """
    charges = tabla_pagos.select(*SALE_KEY, date_of("fecha_pago").alias("fecha"), F.lit("cargo").alias("movimiento"), F.col("numero_pago").cast("long").alias("numero"), F.col("pago_total").alias("monto"))
    payments = approved(ingreso).select(*SALE_KEY, valid_date("fecha_ingreso"), F.lit("abono"), "id_ingreso", "monto_ingresado")
    moves = charges.union(payments)
    # Summed by day before anything is brought together by sale: one sale may have a large share of all rows, but not of all days.
    days = moves.groupBy(*SALE_KEY, "fecha").agg(F.coalesce(F.sum(_signed(F.col("monto"))), F.lit(0)).alias("neto"))
    upto = Window.partitionBy(*SALE_KEY).orderBy(F.asc_nulls_last("fecha")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.when(F.col("fecha").isNotNull(), F.sum("neto").over(upto).cast(SUM_TYPE)).alias("saldo")
    balances = dealt(days, *SALE_KEY).select(*SALE_KEY, F.col("fecha").alias("dia"), balance).join(reportable(venta).select(*SALE_KEY), list(SALE_KEY), "left_semi")
    balances = balances.withColumnsRenamed({c: f"de_{c}" for c in SALE_KEY})
    same_day = [F.col(c) == F.col(f"de_{c}") for c in SALE_KEY] + [F.col("fecha").eqNullSafe(F.col("dia"))]
    return moves.join(balances, same_day).select(*SALE_KEY, "fecha", "movimiento", "numero", "monto", "saldo")
