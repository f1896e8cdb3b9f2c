"""Portfolio summary jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartera.functions.dates import resolve_as_of
from cartera.plans import collections, delinquency, portfolio
from cartera.sources.tables import Tables


def receivables_aging(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Sales, balances and arrears per tenant, development and aging bucket."""
    t = Tables(spark, tables_dir)
    return portfolio.receivables_aging(t.venta, t.tabla_pagos, t.unidades, t.desarrollo, resolve_as_of(as_of))


def advisor_portfolio(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Sales, sales in arrears, balances and arrears per advisor."""
    t = Tables(spark, tables_dir)
    return portfolio.advisor_portfolio(t.venta, t.tabla_pagos, resolve_as_of(as_of))


def monthly_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved receipts (count and net amount) per tenant, development and payment month."""
    t = Tables(spark, tables_dir)
    return portfolio.monthly_collections(t.ingreso, t.venta, t.unidades, t.desarrollo)


def arrears_history(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each tenant's arrears at every month start up to ``as_of``."""
    t = Tables(spark, tables_dir)
    return collections.arrears_history(t.venta, t.tabla_pagos, t.ingreso, resolve_as_of(as_of))


def collections_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Unpaid balances of upcoming installments per tenant, development and due month."""
    t = Tables(spark, tables_dir)
    return collections.collections_forecast(t.venta, t.tabla_pagos, t.unidades, t.desarrollo, resolve_as_of(as_of))


def aging_roll_rates(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per tenant and month, how many sales went from each aging bucket to each other."""
    t = Tables(spark, tables_dir)
    return delinquency.aging_roll_rates(t.venta, t.tabla_pagos, t.ingreso, resolve_as_of(as_of))
