"""Sale-level jobs: lookups, units, money terms, report filters and audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.functions.codes import status_name
from cartera.functions.dates import (
    resolve_as_of,
    same_month_number,
    same_quarter_number,
    same_year,
    valid_date,
)
from cartera.functions.text import client_name
from cartera.operators import filters
from cartera.plans.statement import (
    STAGED_DEVELOPMENTS,
    account_with_prefix,
    development_map,
    down_payment_paid as capped_down_payment,
    financed_months,
    unit_key as build_unit_key,
)
from cartera.sources.schemas import SALE_KEY
from cartera.sources.tables import Tables

# Placeholder development name of units not yet assigned to a development.
PLACEHOLDER_DEVELOPMENTS = ("PENDIENTE ASIGNAR",)


def reportable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales in statuses 7 and 8 with status name, contract date and money columns."""
    return filters.reportable_sales(Tables(spark, tables_dir).venta)


def sale_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advisor, client and status of each reportable sale; missing ones stay NULL."""
    t = Tables(spark, tables_dir)
    sales = filters.reportable(t.venta)
    advisors = t.usuario.select(
        "origen",
        "id_usuario",
        F.col("nombre").alias("asesor_nombre"),
        F.col("apellido_paterno").alias("asesor_apellido_paterno"),
    )
    clients = t.cliente.select(
        "origen",
        "id_cliente",
        F.col("nombre").alias("cliente_nombre"),
        "telefono_celular",
        "correo_electronico",
    )
    out = sales.join(advisors, ["origen", "id_usuario"], "left").join(clients, ["origen", "id_cliente"], "left")
    return out.select(
        *SALE_KEY,
        "asesor_nombre",
        "asesor_apellido_paterno",
        "cliente_nombre",
        "telefono_celular",
        "correo_electronico",
        status_name("status_venta").alias("estatus"),
    )


def _sale_units(t: Tables) -> DataFrame:
    sales = filters.reportable(t.venta).select(*SALE_KEY, "id_unidad", "id_cliente")
    units = t.unidades.select(
        "origen", "id_unidad", "privada", "numero_etapa", "numero_unidad", "modelo", "referencia_banco", "id_desarrollo"
    )
    developments = t.desarrollo.select("origen", "id_desarrollo", "nombre_desarrollo")
    return sales.join(units.join(developments, ["origen", "id_desarrollo"], "left"), ["origen", "id_unidad"], "left")


def sale_unit_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit and development of each reportable sale, kept when either is missing."""
    return _sale_units(Tables(spark, tables_dir)).select(
        *SALE_KEY,
        "id_unidad",
        "privada",
        "numero_etapa",
        "numero_unidad",
        "modelo",
        "referencia_banco",
        "id_desarrollo",
        "nombre_desarrollo",
    )


def unit_bank_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beneficiary account shown on the statement: prefix plus the unit's bank reference."""
    return _sale_units(Tables(spark, tables_dir)).select(
        *SALE_KEY, account_with_prefix(F.col("referencia_banco")).alias("cuenta_beneficiario")
    )


def unit_key(
    spark: SparkSession, tables_dir: str, staged: Sequence[str] = STAGED_DEVELOPMENTS
) -> DataFrame:
    """Display key of each reportable sale's unit."""
    t = Tables(spark, tables_dir)
    names = development_map(t.nombre_desarrollo, staged)
    out = _sale_units(t).join(names, F.col("nombre_desarrollo") == F.col("nombre_mapa"), "left")
    return out.select(
        *SALE_KEY,
        build_unit_key(F.col("nombre_desarrollo"), F.col("numero_unidad"), F.col("numero_etapa"), F.col("por_etapa")).alias(
            "id"
        ),
    )


def sale_money_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, collected, outstanding, down payment covered and months financed."""
    v = filters.reportable(Tables(spark, tables_dir).venta)
    return v.select(
        *SALE_KEY,
        "precio_venta",
        F.col("total_pagado").alias("total_cobrado"),
        F.col("saldo_total").alias("total_por_cobrar"),
        capped_down_payment(F.col("cantidad_enganche"), F.col("total_pagado")).alias("enganche_pagado"),
        financed_months(F.col("numero_pagos")).alias("meses_financia"),
    )


def down_payment_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reportable sale, the down payment capped at the total collected."""
    v = filters.reportable(Tables(spark, tables_dir).venta)
    return v.select(
        *SALE_KEY,
        capped_down_payment(F.col("cantidad_enganche"), F.col("total_pagado")).alias("enganche_pagado"),
    )


def _dated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = filters.reportable(Tables(spark, tables_dir).venta)
    return v.select(*SALE_KEY, valid_date("fecha_cierre_venta").alias("fecha_contrato"))


def sales_closed_same_month(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Reportable sales whose contract date has the as_of month number, any year."""
    return _dated_sales(spark, tables_dir).where(same_month_number("fecha_contrato", resolve_as_of(as_of)))


def sales_closed_same_year(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Reportable sales whose contract date falls in the as_of year."""
    return _dated_sales(spark, tables_dir).where(same_year("fecha_contrato", resolve_as_of(as_of)))


def sales_closed_same_quarter(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Reportable sales in the as_of quarter number, any year; undated ones count as fourth quarter."""
    return _dated_sales(spark, tables_dir).where(same_quarter_number("fecha_contrato", resolve_as_of(as_of)))


# Filters enabled by default in the filtered sale listings.
DEFAULT_FLAGS: Mapping[str, bool] = {"current_quarter": True}


def sales_dynamic_filter(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    flags: Mapping[str, bool] | None = DEFAULT_FLAGS,
) -> DataFrame:
    """Reportable sales passing every enabled named date filter on the contract date."""
    return filters.dynamic_filters(_dated_sales(spark, tables_dir), flags, "fecha_contrato", resolve_as_of(as_of))


def sales_excluding_values(
    spark: SparkSession,
    tables_dir: str,
    clients: Sequence[int] = (1,),
    developments: Sequence[str] = PLACEHOLDER_DEVELOPMENTS,
) -> DataFrame:
    """Reportable sales outside the client and development exclusion lists (SQL NOT IN)."""
    out = _sale_units(Tables(spark, tables_dir)).select(*SALE_KEY, "id_cliente", "nombre_desarrollo")
    out = filters.exclude_values(out, "id_cliente", clients)
    return filters.exclude_values(out, "nombre_desarrollo", developments)


def statement_lookup(
    spark: SparkSession,
    tables_dir: str,
    origen: str | None = None,
    id_venta: int | None = None,
    id_cliente: int | None = None,
) -> DataFrame:
    """Reportable sales equal to every given tenant, sale id and client id."""
    v = filters.reportable(Tables(spark, tables_dir).venta)
    v = filters.lookup_equalities(v, origen=origen, id_venta=id_venta, id_cliente=id_cliente)
    return v.select(*SALE_KEY, "id_cliente", "status_venta")


def client_name_search(spark: SparkSession, tables_dir: str, text: str = "Jose") -> DataFrame:
    """Reportable sales whose cleaned client name contains ``text`` (case-sensitive)."""
    t = Tables(spark, tables_dir)
    if not text:
        raise ValueError("search text must not be empty")
    clients = t.cliente.select(
        "origen", "id_cliente", client_name("nombre", "apellido_p", "apellido_m").alias("cliente")
    )
    clients = filters.contains_text(clients, "cliente", text)
    sales = filters.reportable(t.venta).select(*SALE_KEY, "id_cliente")
    return sales.join(clients, ["origen", "id_cliente"], "inner").select(*SALE_KEY, "cliente")


def statement_unit_search(
    spark: SparkSession, tables_dir: str, clave: str | None = None, marca: str | None = None, unidad: str | None = None
) -> DataFrame:
    """Reportable sales whose unit key contains ``clave``, of brand ``marca`` and unit number ``unidad``.

    Comparisons are literal: case, accents and blanks count. What isn't given doesn't filter.
    """
    t = Tables(spark, tables_dir)
    developments = t.desarrollo.select("origen", "id_desarrollo", "nombre_desarrollo")
    if marca is not None:
        of_brand = t.nombre_desarrollo.where(F.col("marca") == marca).select(F.col("id_nombre_desarrollo").alias("nombre_desarrollo"))
        developments = developments.join(of_brand, "nombre_desarrollo", "left_semi")
    names = development_map(t.nombre_desarrollo)
    developments = developments.join(names, F.col("nombre_desarrollo") == F.col("nombre_mapa"), "left")
    units = filters.lookup_equalities(t.unidades.select("origen", "id_unidad", "id_desarrollo", "numero_etapa", "numero_unidad"), numero_unidad=unidad)
    # A unit of another brand or number rules its sale out; without such filters every sale stays.
    units = units.join(developments, ["origen", "id_desarrollo"], "left" if marca is None else "inner")
    sales = filters.reportable(t.venta).select(*SALE_KEY, "id_unidad")
    key = build_unit_key(F.col("nombre_desarrollo"), F.col("numero_unidad"), F.col("numero_etapa"), F.col("por_etapa"))
    found = sales.join(units, ["origen", "id_unidad"], "left" if marca is None and unidad is None else "inner").select(
        *SALE_KEY, key.alias("id"), "Marca", F.col("numero_unidad").alias("Unidad")
    )
    return found if clave is None else filters.contains_text(found, "id", clave)
