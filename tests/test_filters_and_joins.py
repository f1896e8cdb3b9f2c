"""Report date filters, down payment cap, unit keys, co-owner lists and joins."""

from __future__ import annotations

import datetime as dt

from cartera.operators.filters import dynamic_filters
from cartera.operators.summaries import coowner_list
from tests.frames import table

AS_OF = dt.date(2024, 3, 15)


def _dates(spark):
    return spark.createDataFrame(
        [(1, dt.date(2023, 3, 20)), (2, dt.date(2024, 1, 5)), (3, None)], "k int, d date"
    )


def _kept(df):
    return sorted(r[0] for r in df.collect())


def test_month_year_quarter(spark):
    df = _dates(spark)
    assert _kept(dynamic_filters(df, {"current_month": True}, "d", AS_OF)) == [1]
    assert _kept(dynamic_filters(df, {"current_year": True}, "d", AS_OF)) == [2]
    assert _kept(dynamic_filters(df, {"current_quarter": True}, "d", AS_OF)) == [1, 2]
    # Undated rows count as fourth quarter.
    assert _kept(dynamic_filters(df, {"current_quarter": True}, "d", dt.date(2024, 11, 2))) == [3]


def test_disabled_and_unknown_flags_change_nothing(spark):
    df = _dates(spark)
    for flags in (None, {}, {"current_month": False}, {"no_such_filter": True}):
        assert _kept(dynamic_filters(df, flags, "d", AS_OF)) == [1, 2, 3]


def test_flags_are_anded(spark):
    df = _dates(spark)
    assert _kept(dynamic_filters(df, {"current_month": True, "current_year": True}, "d", AS_OF)) == []


def test_coowner_list_order_and_repeats(spark):
    rows = [{"id_venta": 1, "origen": "bahia", "nombre": n} for n in ("b", None, "a", "a")]
    rows += [{"id_venta": 2, "origen": "bahia", "nombre": " ", "apellido_p": ""}]
    got = {r[1]: r[2] for r in coowner_list(table(spark, "copropietario", rows)).collect()}
    assert got == {1: "a, a, b", 2: None}


def test_unknown_filter_names_are_ignored(spark):
    df = _dates(spark)
    assert _kept(dynamic_filters(df, {"mes_actual": True, "current_day": True}, "d", AS_OF)) == _kept(df)
