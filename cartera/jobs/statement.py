"""The account statement jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartera.functions.dates import resolve_as_of
from cartera.plans import statement
from cartera.sources.tables import Tables


def account_statement(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The cleaned all-tenant account statement, one row per reportable sale."""
    return statement.account_statement(Tables(spark, tables_dir), resolve_as_of(as_of))


def account_statement_legacy(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """The statement in its legacy 35-column layout, for consumers that still expect it."""
    return statement.account_statement(Tables(spark, tables_dir), resolve_as_of(as_of), legacy=True)


def tenant_statement(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The raw 37-column sale record of every tenant."""
    return statement.tenant_statement(Tables(spark, tables_dir), resolve_as_of(as_of))


# Name under which the statement is published for ad hoc SQL.
STATEMENT_VIEW = "estado_de_cuenta"


def statement_view(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    name: str = STATEMENT_VIEW,
) -> DataFrame:
    """Publish the statement as a temporary view and return a query over it.

    The view is lazy: every query on it runs the statement's plan, with its
    own filters pushed into that plan.
    """
    account_statement(spark, tables_dir, as_of).createOrReplaceTempView(name)
    return spark.table(name)
