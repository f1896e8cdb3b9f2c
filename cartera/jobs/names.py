"""Name cleaning, co-owner lists and shared-map lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.functions.text import advisor_name, client_name
from cartera.operators import filters, summaries
from cartera.plans import identities
from cartera.plans.statement import LEGACY_CLIENT_KEY_TENANTS, coowner_lookup_id
from cartera.sources.schemas import SALE_KEY
from cartera.sources.tables import Tables


def coowner_full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full name per co-owner row, blank parts dropped; repeats kept."""
    return summaries.coowner_names(Tables(spark, tables_dir).copropietario)


def coowner_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale present in the co-owner table, its names joined by ', ' in binary order."""
    return summaries.coowner_list(Tables(spark, tables_dir).copropietario)


def sale_coowners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reportable sale with its own co-owner list, matched by sale id."""
    t = Tables(spark, tables_dir)
    sales = filters.reportable(t.venta).select(*SALE_KEY)
    return sales.join(summaries.coowner_list(t.copropietario), list(SALE_KEY), "left")


def sale_coowners_by_client_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy co-owner join: by client id in three of the tenants."""
    t = Tables(spark, tables_dir)
    sales = filters.reportable(t.venta).select(
        *SALE_KEY, "id_cliente", coowner_lookup_id(LEGACY_CLIENT_KEY_TENANTS).alias("coowner_key")
    )
    lists = summaries.coowner_list(t.copropietario, key="coowner_key")
    return sales.join(lists, ["origen", "coowner_key"], "left").select(
        *SALE_KEY, "id_cliente", "copropietarios"
    )


def multi_coowner_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: reportable sales whose co-owner list holds a comma."""
    return filters.contains_text(sale_coowners(spark, tables_dir), "copropietarios", ",")


def advisor_name_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each advisor's name cleaned the way the roster keys it."""
    u = Tables(spark, tables_dir).usuario
    return u.select(
        "origen", "id_usuario", advisor_name("nombre", "apellido_paterno", "apellido_materno").alias("asesor")
    )


def advisor_roster_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned advisor names looked up in the shared roster (exact match)."""
    roster = Tables(spark, tables_dir).nombres_vendedores
    advisors = advisor_name_clean(spark, tables_dir)
    return advisors.join(roster, F.col("asesor") == F.col("vendedor"), "left").select("origen", "id_usuario", "asesor", "sucursal", "tipo", "equipo")


def client_name_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's cleaned name: title-cased parts, accents folded."""
    c = Tables(spark, tables_dir).cliente
    return c.select("origen", "id_cliente", client_name("nombre", "apellido_p", "apellido_m").alias("cliente"))


def development_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenant developments mapped through the shared map by exact raw name."""
    t = Tables(spark, tables_dir)
    matched = F.col("nombre_desarrollo") == F.col("id_nombre_desarrollo")
    return t.desarrollo.join(t.nombre_desarrollo, matched, "left").select("origen", "id_desarrollo", "nombre_desarrollo", "marca", "desarrollo", "privada")


def statement_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the development mapping equal in every column, collapsed."""
    return development_name_map(spark, tables_dir).distinct()


def client_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client entry with the person it stands for, across tenants."""
    return identities.client_groups(Tables(spark, tables_dir).cliente)


def name_map_suggestions(spark: SparkSession, tables_dir: str, max_distancia: int = 3) -> DataFrame:
    """The closest entries of the shared maps for advisors and developments they don't list."""
    t = Tables(spark, tables_dir)
    return identities.name_map_suggestions(advisor_name_clean(spark, tables_dir), t.nombres_vendedores, t.desarrollo, t.nombre_desarrollo, max_distancia)
