"""Source helpers that need no database: JDBC column types and tenant stacking."""

from __future__ import annotations

from pyspark.sql.types import StructType

from cartera.sources.schemas import SCHEMAS
from cartera.sources.tables import jdbc_custom_schema, tenant_union


def test_jdbc_custom_schema_keeps_text_dates_and_exact_money(spark):
    ddl = jdbc_custom_schema("venta")
    assert "fecha_cierre_venta string" in ddl and "precio_venta decimal(18,2)" in ddl
    assert "origen" not in ddl
    parsed = StructType.fromDDL(ddl)
    expected = [f for f in SCHEMAS["venta"].fields if f.name != "origen"]
    assert [(f.name, f.dataType) for f in parsed.fields] == [(f.name, f.dataType) for f in expected]


def test_tenant_union_tags_and_keeps_equal_rows(spark):
    a = spark.createDataFrame([(1, 10)], "id_venta long, x int")
    b = spark.createDataFrame([(1, 10), (1, 10)], "id_venta long, x int")
    stacked = tenant_union({"cumbre": b, "bahia": a})
    assert stacked.columns == ["origen", "id_venta", "x"]
    assert sorted(tuple(r) for r in stacked.collect()) == [("bahia", 1, 10), ("cumbre", 1, 10), ("cumbre", 1, 10)]


def test_sql_file_query_runs_a_user_file(spark, small_dir, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from cartera.jobs.ingest import sql_file_query
    from cartera.sources.tables import Tables

    path = f"{scratch}/late_by_tenant.sql"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(
            "-- Sales with an installment due before the report date, per tenant.\n"
            "SELECT origen, count(DISTINCT id_venta) AS ventas\n"
            "FROM {tabla_pagos}\n"
            "WHERE saldo_pago_total <> 0 AND to_date(fecha_pago) < :as_of\n"
            "GROUP BY origen\n"
        )
    day = dt.date(2024, 3, 15)
    got = {r["origen"]: r["ventas"] for r in sql_file_query(spark, small_dir, path=path, as_of=day).collect()}
    schedule = Tables(spark, small_dir).tabla_pagos
    want = {
        r["origen"]: r["ventas"]
        for r in schedule.where((F.col("saldo_pago_total") != 0) & (F.to_date("fecha_pago") < F.lit(day)))
        .groupBy("origen")
        .agg(F.countDistinct("id_venta").alias("ventas"))
        .collect()
    }
    assert got == want and got
