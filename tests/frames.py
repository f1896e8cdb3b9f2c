"""Small DataFrames with the declared table schemas, built inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cartera.sources.schemas import SCHEMAS


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def day(s: str | None) -> dt.date | None:
    return None if s is None else dt.date.fromisoformat(s)


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


def table(spark, name: str, rows: list[dict]):
    """Rows given as dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def sale(id_venta, origen="bahia", status=7, **kw) -> dict:
    return {"id_venta": id_venta, "origen": origen, "status_venta": status, **kw}
