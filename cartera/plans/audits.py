"""Checks of the source tables: stored totals against their details, and links and dates that don't hold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.functions.dates import valid_date
from cartera.operators.filters import reportable
from cartera.sources.schemas import SALE_KEY

SUM_TYPE = "decimal(28,2)"

#: (table, its id) -> (table, column) of all that point to it within a tenant.
LINKS = {
    ("venta", "id_venta"): [(t, "id_venta") for t in ("tabla_pagos", "ingreso", "bitacora_venta", "seguimiento", "copropietario", "stp_bitacora")],
    ("cliente", "id_cliente"): [("venta", "id_cliente")],
    ("usuario", "id_usuario"): [("venta", "id_usuario")],
    ("unidades", "id_unidad"): [("venta", "id_unidad")],
    ("desarrollo", "id_desarrollo"): [("unidades", "id_desarrollo")],
}
#: Columns of date text by table.
DATES = {"venta": ["fecha_cierre_venta"], "ingreso": ["fecha_ingreso", "fecha_aprobacion"], "seguimiento": ["fecha_promesa"]}


def payment_reconciliation(venta: DataFrame, ingreso: DataFrame, tabla_pagos: DataFrame) -> DataFrame:
    """Each reportable sale's stored collected total against its receipts and its schedule.

    ``recibido`` sums approved receipts, ``por_aprobar`` the others, ``abonado`` what the schedule
    shows as paid. A difference is NULL where no total is stored.
    """
    of = lambda test: F.sum(F.when(test, F.col("monto_ingresado")))
    approval = F.col("fecha_aprobacion")
    receipts = ingreso.groupBy(*SALE_KEY).agg(of(approval.isNotNull()).alias("recibido"), of(approval.isNull()).alias("por_aprobar"))
    schedule = tabla_pagos.groupBy(*SALE_KEY).agg(F.sum(F.col("pago_total") - F.col("saldo_pago_total")).alias("abonado"))
    sales = reportable(venta).select(*SALE_KEY, "total_pagado")
    sales = sales.join(receipts, list(SALE_KEY), "left").join(schedule, list(SALE_KEY), "left")
    sums = ("recibido", "por_aprobar", "abonado")
    sales = sales.withColumns({c: F.coalesce(c, F.lit(0)).cast(SUM_TYPE) for c in sums})
    less = lambda c: (F.col("total_pagado") - F.col(c)).cast(SUM_TYPE)
    return sales.select(*SALE_KEY, "total_pagado", *sums, less("recibido").alias("dif_recibido"), less("abonado").alias("dif_abonado"))


def _broken_links(tables: Mapping[str, DataFrame], users: Sequence[tuple[str, str]], known: DataFrame, key: Sequence[str]) -> DataFrame:
    """Counts of the rows whose value, called ``valor``, has no match in ``known`` on the columns ``key``.

    Rows are counted by value before the join, so a sale with millions of installments is one row there.
    """
    rows = [tables[t].select("origen", F.lit(t).alias("tabla"), F.lit(c).alias("columna"), F.col(c).alias("valor")) for t, c in users]
    used = reduce(DataFrame.union, rows).groupBy("origen", "tabla", "columna", "valor").agg(F.count("*").alias("n"))
    joined = used.join(known.distinct().withColumn("existe", F.lit(True)), list(key), "left")
    count = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    empty = F.col("valor").isNull()
    return joined.groupBy("origen", "tabla", "columna").agg(
        F.sum("n").alias("filas"), count(empty).alias("nulos"), count(~empty & F.col("existe").isNull()).alias("fallas")
    )


def _bad_dates(table: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    checked = F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).isNull().alias("nulo"), valid_date(c).isNull().alias("invalido")) for c in columns])
    return (
        table.select("origen", F.lit(name).alias("tabla"), F.inline(checked))
        .groupBy("origen", "tabla", "columna")
        .agg(F.count("*").alias("filas"), F.count_if("nulo").alias("nulos"), F.count_if(F.col("invalido") & ~F.col("nulo")).alias("fallas"))
    )


def source_integrity_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per tenant and checked column: its rows, the NULLs, and the values that the statement can't use.

    An id fails when its tenant has no such row, a development name when the shared map doesn't
    list it exactly, and date text when it names no real day. Columns without failures are listed too.
    """
    parts = []
    for (target, key), users in LINKS.items():
        parts.append(_broken_links(tables, users, tables[target].select("origen", F.col(key).alias("valor")), ["origen", "valor"]))
    listed = tables["nombre_desarrollo"].select(F.col("id_nombre_desarrollo").alias("valor"))
    parts.append(_broken_links(tables, [("desarrollo", "nombre_desarrollo")], listed, ["valor"]))
    parts += [_bad_dates(tables[name], name, columns) for name, columns in DATES.items()]
    return reduce(DataFrame.unionByName, parts).select("origen", "tabla", "columna", "filas", "nulos", "fallas")
