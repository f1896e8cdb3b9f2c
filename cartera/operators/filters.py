"""Row filters and row-level labels over the tenant tables.

Every filter here is a plain ``where`` on columns of the scanned table, so
Catalyst pushes the comparable part (``status_venta IN (7, 8)``,
``fecha_aprobacion IS NOT NULL``...) into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.functions.codes import (
    LEGAL_APPROVAL_STATUSES,
    MONTHLY_PAYMENT_TYPES,
    REPORTABLE_STATUSES,
    SETTLED_STATUS,
    status_name,
)
from cartera.functions.dates import (
    date_of,
    same_month_number,
    same_quarter_number,
    same_year,
    valid_date,
)


def reportable(sales: DataFrame, statuses: Iterable[int] = REPORTABLE_STATUSES) -> DataFrame:
    """Sales the statement reports on: finished, or finished and settled."""
    return sales.where(F.col("status_venta").isin(*statuses))


def with_contract_date(sales: DataFrame) -> DataFrame:
    """Add ``fecha_contrato``, the contract date parsed from its raw text."""
    return sales.withColumn("fecha_contrato", valid_date("fecha_cierre_venta"))


def reportable_sales(sales: DataFrame) -> DataFrame:
    """Reportable sales with status name, contract date and stored money columns."""
    return with_contract_date(reportable(sales)).select(
        "origen",
        "id_venta",
        "status_venta",
        status_name("status_venta").alias("estatus"),
        "fecha_contrato",
        "precio_venta",
        "total_pagado",
        "saldo_total",
    )


def approved(receipts: DataFrame) -> DataFrame:
    """Receipts whose approval date field is filled, even with the zero date."""
    return receipts.where(F.col("fecha_aprobacion").isNotNull())


def approved_receipts(receipts: DataFrame) -> DataFrame:
    """Approved receipts with the paid date parsed."""
    return approved(receipts).select(
        "origen",
        "id_ingreso",
        "id_venta",
        valid_date("fecha_ingreso").alias("fecha_pagado"),
        "monto_ingresado",
    )


def is_monthly(type_code: Column | str = "id_tipo_pago") -> Column:
    """True for monthly-installment payment types."""
    c = F.col(type_code) if isinstance(type_code, str) else type_code
    return c.isin(*MONTHLY_PAYMENT_TYPES)


def monthly_installments(schedule: DataFrame) -> DataFrame:
    """Schedule rows that are monthly installments; repeats stay repeated."""
    return schedule.where(is_monthly()).select(
        "origen",
        "id_venta",
        "numero_pago",
        date_of("fecha_pago").alias("fecha_vence"),
        "pago_total",
        "saldo_pago_total",
    )


def _start_of(as_of: dt.date) -> Column:
    """Midnight starting ``as_of``, as a timestamp without time zone.

    ``date(ts) < as_of`` is ``ts < start``: written on the raw column the test
    can skip Parquet row groups and costs no date conversion per row.
    """
    return F.lit(as_of).cast("timestamp_ntz")


def overdue_flag(as_of: dt.date) -> Column:
    """Unpaid (non-zero balance, credits included) and due before ``as_of``."""
    return (F.col("saldo_pago_total") != 0) & (F.col("fecha_pago") < _start_of(as_of))


def upcoming_flag(as_of: dt.date) -> Column:
    """Unpaid and due on or after ``as_of``: an installment due today is not late."""
    return (F.col("saldo_pago_total") != 0) & (F.col("fecha_pago") >= _start_of(as_of))


def installment_classify(schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """Label each schedule row 'overdue', 'upcoming' or NULL as of a date."""
    return schedule.select(
        "origen",
        "id_venta",
        "numero_pago",
        date_of("fecha_pago").alias("fecha_vence"),
        "saldo_pago_total",
        F.when(overdue_flag(as_of), F.lit("overdue"))
        .when(upcoming_flag(as_of), F.lit("upcoming"))
        .alias("clase"),
    )


def legal_status_moves(status_log: DataFrame) -> DataFrame:
    """Status-log entries that record a legal approval, with their calendar date."""
    return status_log.where(F.col("id_status_venta").isin(*LEGAL_APPROVAL_STATUSES)).select(
        "origen",
        "id_venta",
        "id_status_venta",
        date_of("fecha_movimiento").alias("fecha"),
    )


# Named report filters on a date column, as a report configuration enables them.
DATE_FILTERS = {
    "current_month": same_month_number,
    "current_year": same_year,
    "current_quarter": same_quarter_number,
}


def date_filter_predicate(
    flags: Mapping[str, bool] | None, date_col: Column | str, as_of: dt.date
) -> Column | None:
    """AND of the enabled known filters; None when no known filter is enabled."""
    enabled = sorted(name for name, on in (flags or {}).items() if on and name in DATE_FILTERS)
    if not enabled:
        return None
    return reduce(and_, [DATE_FILTERS[name](date_col, as_of) for name in enabled])


def dynamic_filters(
    df: DataFrame, flags: Mapping[str, bool] | None, date_col: Column | str, as_of: dt.date
) -> DataFrame:
    """Keep rows passing every enabled named date filter; others are ignored."""
    predicate = date_filter_predicate(flags, date_col, as_of)
    return df if predicate is None else df.where(predicate)


def exclude_values(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """SQL ``NOT IN``: drop listed values and also rows whose value is NULL."""
    return df.where(~F.col(column).isin(*list(values)))


def contains_text(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose text column contains ``text`` literally and case-sensitively."""
    return df.where(F.col(column).contains(F.lit(text)))


def lookup_equalities(df: DataFrame, **equals: object) -> DataFrame:
    """Rows equal to every given value; values given as None do not filter."""
    given = [F.col(k) == F.lit(v) for k, v in equals.items() if v is not None]
    return df.where(reduce(and_, given)) if given else df


def settled(sales: DataFrame) -> DataFrame:
    """Sales in the finished-and-settled status."""
    return sales.where(F.col("status_venta") == SETTLED_STATUS)
