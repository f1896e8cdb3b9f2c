"""The statement's physical plan has the shape the design relies on."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from cartera.jobs import statement

AS_OF = dt.date(2026, 12, 20)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def plan_text(spark, small_dir):
    return _plan(statement.account_statement(spark, small_dir, as_of=AS_OF))


def test_no_python_in_plan(plan_text):
    assert "EvalPython" not in plan_text and "PythonUDF" not in plan_text


@pytest.mark.parametrize(
    "table", ["venta", "tabla_pagos", "ingreso", "seguimiento", "bitacora_venta", "copropietario", "cliente", "unidades"]
)
def test_each_table_scanned_once(plan_text, table):
    scans = re.findall(rf"Location: InMemoryFileIndex \[[^\]]*/{table}\.parquet\]", plan_text)
    assert len(scans) == 1


def test_reportable_filter_reaches_the_scan(plan_text):
    venta_scan = next(block for block in plan_text.split("\n\n") if "/venta.parquet]" in block)
    assert "PushedFilters: [In(status_venta, [7,8])]" in venta_scan


def test_comment_text_is_never_read(plan_text):
    scan = next(block for block in plan_text.split("\n\n") if "/seguimiento.parquet]" in block)
    read_schema = re.search(r"ReadSchema: (.*)", scan).group(1)
    assert "comentario" not in read_schema and "fecha_registro" not in read_schema


def test_only_approved_receipts_are_read(plan_text):
    scan = next(block for block in plan_text.split("\n\n") if "/ingreso.parquet]" in block)
    assert "IsNotNull(fecha_aprobacion)" in scan


@pytest.fixture
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)
