"""Declared schemas of the tenant tables and the shared dimensions.

Every table is read with its declared schema, never inferred, so a column that
drifts in a source fails loudly and the column types of all tenants agree.
Money is DECIMAL(18,2) so sums and comparisons with zero are exact; dates that
may hold the zero date stay text until parsed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "venta": _schema(
        ("id_venta", LongType()),
        ("origen", StringType()),
        ("id_usuario", LongType()),
        ("id_cliente", LongType()),
        ("id_unidad", LongType()),
        ("status_venta", IntegerType()),
        ("fecha_cierre_venta", StringType()),
        ("precio_venta", MONEY),
        ("total_pagado", MONEY),
        ("cantidad_enganche", MONEY),
        ("saldo_total", MONEY),
        ("numero_pagos", IntegerType()),
    ),
    "tabla_pagos": _schema(
        ("id_venta", LongType()),
        ("origen", StringType()),
        ("numero_pago", IntegerType()),
        ("id_tipo_pago", IntegerType()),
        ("fecha_pago", TimestampNTZType()),
        ("pago_total", MONEY),
        ("saldo_pago_total", MONEY),
    ),
    "ingreso": _schema(
        ("id_ingreso", LongType()),
        ("origen", StringType()),
        ("id_venta", LongType()),
        ("fecha_ingreso", StringType()),
        ("monto_ingresado", MONEY),
        ("fecha_aprobacion", StringType()),
    ),
    "bitacora_venta": _schema(
        ("id_venta", LongType()),
        ("origen", StringType()),
        ("id_status_venta", IntegerType()),
        ("fecha_movimiento", TimestampNTZType()),
    ),
    "seguimiento": _schema(
        ("id_venta", LongType()),
        ("origen", StringType()),
        ("fecha_promesa", StringType()),
        ("fecha_registro", TimestampNTZType()),
        ("comentario", StringType()),
    ),
    "copropietario": _schema(
        ("id_venta", LongType()),
        ("origen", StringType()),
        ("nombre", StringType()),
        ("apellido_p", StringType()),
        ("apellido_m", StringType()),
    ),
    "cliente": _schema(
        ("id_cliente", LongType()),
        ("origen", StringType()),
        ("nombre", StringType()),
        ("apellido_p", StringType()),
        ("apellido_m", StringType()),
        ("telefono_celular", StringType()),
        ("correo_electronico", StringType()),
    ),
    "usuario": _schema(
        ("id_usuario", LongType()),
        ("origen", StringType()),
        ("nombre", StringType()),
        ("apellido_paterno", StringType()),
        ("apellido_materno", StringType()),
    ),
    "unidades": _schema(
        ("id_unidad", LongType()),
        ("origen", StringType()),
        ("id_desarrollo", LongType()),
        ("privada", StringType()),
        ("numero_etapa", StringType()),
        ("numero_unidad", StringType()),
        ("modelo", StringType()),
        ("referencia_banco", StringType()),
    ),
    "desarrollo": _schema(
        ("id_desarrollo", LongType()),
        ("origen", StringType()),
        ("nombre_desarrollo", StringType()),
    ),
    "nombre_desarrollo": _schema(
        ("id_nombre_desarrollo", StringType()),
        ("marca", StringType()),
        ("desarrollo", StringType()),
        ("privada", StringType()),
    ),
    "nombres_vendedores": _schema(
        ("vendedor", StringType()),
        ("sucursal", StringType()),
        ("tipo", StringType()),
        ("equipo", StringType()),
    ),
    # Payment-platform account log: beneficiary accounts registered per sale;
    # status 1 marks the active entry.
    "stp_bitacora": _schema(
        ("id_venta", LongType()),
        ("origen", StringType()),
        ("cuentaBeneficiario", StringType()),
        ("status", IntegerType()),
    ),
}

# Tables owned by each tenant database (all carry ``origen``).
TENANT_TABLES = (
    "venta",
    "tabla_pagos",
    "ingreso",
    "bitacora_venta",
    "seguimiento",
    "copropietario",
    "cliente",
    "usuario",
    "unidades",
    "desarrollo",
)
# Shared dimensions, one copy for all tenants.
SHARED_TABLES = ("nombre_desarrollo", "nombres_vendedores")

# Per-sale key used by every aggregate and join of the statement.
SALE_KEY = ("origen", "id_venta")
