"""Arrears history, forecast, promises and audits against row-by-row tallies of the source tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from cartera.jobs import audits, portfolio, receipts, sales
from cartera.plans import collections
from cartera.sources.tables import Tables
from tests.frames import D, day, sale, table, ts

AS_OF = dt.date(2024, 3, 15)


def _date(text):
    try:
        return dt.date.fromisoformat(text) if text and len(text) == 10 and text[4] == "-" else None
    except ValueError:
        return None


def _rows(tables_dir, spark, name):
    return [r.asDict() for r in Tables(spark, tables_dir)[name].collect()]


def _key(r):
    return r["origen"], r["id_venta"]


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    names = ("venta", "tabla_pagos", "ingreso", "seguimiento", "unidades", "desarrollo", "nombre_desarrollo")
    return {name: _rows(odd_dir, spark, name) for name in names}


@pytest.fixture(scope="module")
def reported(rows):
    return {_key(r): r for r in rows["venta"] if r["status_venta"] in (7, 8)}


@pytest.fixture(scope="module")
def development(rows, reported):
    units = {(r["origen"], r["id_unidad"]): r for r in rows["unidades"]}
    names = {(r["origen"], r["id_desarrollo"]): r["nombre_desarrollo"] for r in rows["desarrollo"]}
    unit = {k: units.get((k[0], r["id_unidad"]), {}) for k, r in reported.items()}
    return {k: (names.get((k[0], u.get("id_desarrollo"))), u.get("numero_unidad")) for k, u in unit.items()}


def test_arrears_history(spark, odd_dir, rows, reported):
    due = [(_key(r), r["fecha_pago"].date(), r["pago_total"] or 0) for r in rows["tabla_pagos"] if r["fecha_pago"] and _key(r) in reported]
    paid = [(_key(r), _date(r["fecha_ingreso"]), r["monto_ingresado"] or 0) for r in rows["ingreso"] if r["fecha_aprobacion"] is not None and _key(r) in reported]
    expected = {}
    for origen in {k[0] for k, _, _ in due}:
        first = min(d for k, d, _ in due if k[0] == origen)
        month = first.year * 12 + first.month
        while (corte := dt.date(month // 12, month % 12 + 1, 1)) <= AS_OF:
            owed, got = defaultdict(Decimal), defaultdict(Decimal)
            for k, d, x in due:
                if k[0] == origen and d < corte:
                    owed[k] += x
            for k, d, x in paid:
                if k[0] == origen and d and d < corte:
                    got[k] += x
            late = [owed[k] - got[k] for k in {*owed, *got} if owed[k] > got[k]]
            expected[origen, corte] = (len(late), sum(owed.values()), sum(got.values()), sum(late))
            month += 1
    got = {tuple(r[:2]): tuple(r[2:]) for r in portfolio.arrears_history(spark, odd_dir, as_of=AS_OF).collect()}
    assert expected and got == expected


def test_arrears_history_fills_quiet_months_and_keeps_surplus_apart(spark):
    venta = table(spark, "venta", [sale(1), sale(2), sale(3, status=2)])
    due = lambda i, when, x: {"id_venta": i, "origen": "bahia", "fecha_pago": ts(when), "pago_total": D(x)}
    schedule = table(spark, "tabla_pagos", [due(1, "2024-01-31T10:00", 100), due(1, "2024-04-01", 50), due(2, "2024-02-01", 10), due(3, "2023-01-01", 9)])
    receipt = {"id_venta": 2, "origen": "bahia", "id_ingreso": 1, "fecha_ingreso": "2023-12-05", "monto_ingresado": D(70), "fecha_aprobacion": "0000-00-00"}
    got = collections.arrears_history(venta, schedule, table(spark, "ingreso", [receipt]), dt.date(2024, 5, 1)).orderBy("corte").collect()
    assert [tuple(r[1:]) for r in got] == [
        (day("2024-02-01"), 1, D(100), D(70), D(100)),
        (day("2024-03-01"), 1, D(110), D(70), D(100)),
        (day("2024-04-01"), 1, D(110), D(70), D(100)),
        (day("2024-05-01"), 1, D(160), D(70), D(150)),
    ]


def test_collections_forecast(spark, odd_dir, rows, development):
    expected = {}
    for r in rows["tabla_pagos"]:
        if r["saldo_pago_total"] and r["fecha_pago"] and r["fecha_pago"].date() >= AS_OF and _key(r) in development:
            group = (r["origen"], development[_key(r)][0], r["fecha_pago"].date().replace(day=1))
            who, n, total = expected.get(group, (set(), 0, 0))
            expected[group] = (who | {r["id_venta"]}, n + 1, total + r["saldo_pago_total"])
    got = {tuple(r[:3]): tuple(r[3:]) for r in portfolio.collections_forecast(spark, odd_dir, as_of=AS_OF).collect()}
    assert expected and got == {k: (len(who), n, total) for k, (who, n, total) in expected.items()}


def test_payment_reconciliation(spark, odd_dir, rows, reported):
    sums = {k: [Decimal(0)] * 3 for k in reported}
    for r in rows["ingreso"]:
        if _key(r) in sums:
            sums[_key(r)][r["fecha_aprobacion"] is None] += r["monto_ingresado"] or 0
    for r in rows["tabla_pagos"]:
        if _key(r) in sums and None not in (r["pago_total"], r["saldo_pago_total"]):
            sums[_key(r)][2] += r["pago_total"] - r["saldo_pago_total"]
    less = lambda a, b: None if a is None else a - b
    stored = {k: r["total_pagado"] for k, r in reported.items()}
    expected = [(*k, stored[k], *s, less(stored[k], s[0]), less(stored[k], s[2])) for k, s in sums.items()]
    got = audits.payment_reconciliation(spark, odd_dir).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


def test_promise_compliance(spark, odd_dir, rows):
    money = defaultdict(list)
    for r in rows["ingreso"]:
        if r["fecha_aprobacion"] is not None and _date(r["fecha_ingreso"]):
            money[_key(r)].append((_date(r["fecha_ingreso"]), r["monto_ingresado"] or 0))
    expected = set()
    for r in rows["seguimiento"]:
        promised = _date(r["fecha_promesa"])
        if r["fecha_registro"] and promised:
            entered = r["fecha_registro"].date()
            received = sum(x for d, x in money[_key(r)] if entered <= d <= promised)
            expected.add((*_key(r), entered, promised, received, "cumplida" if received > 0 else "pendiente" if promised >= AS_OF else "incumplida"))
    got = [tuple(r) for r in receipts.promise_compliance(spark, odd_dir, as_of=AS_OF).collect()]
    assert expected and Counter(got) == Counter(expected)


def test_promise_edges(spark):
    note = lambda i, entered, promised: {"id_venta": i, "origen": "bahia", "fecha_registro": ts(entered), "fecha_promesa": promised}
    notes = [note(1, "2024-03-01T09:00", "2024-03-05"), note(1, "2024-03-01T17:00", "2024-03-05"), note(1, "2024-03-05", "2024-03-01"), note(1, "2024-03-06", "2024-03-20"), note(2, "2024-03-01", "2024-03-02")]
    paid = lambda n, when, x: {"id_venta": 1, "origen": "bahia", "id_ingreso": n, "fecha_ingreso": when, "monto_ingresado": D(x), "fecha_aprobacion": when}
    money = table(spark, "ingreso", [paid(1, "2024-02-29", 1000), paid(2, "2024-03-01", 1), paid(3, "2024-03-05", 2), paid(4, "2024-03-02", None)])
    got = {(r.id_venta, r.registrada, r.fecha_promesa): (r.recibido, r.estado) for r in collections.promise_compliance(table(spark, "seguimiento", notes), money, AS_OF).collect()}
    assert got == {
        (1, day("2024-03-01"), day("2024-03-05")): (D(3), "cumplida"),
        (1, day("2024-03-05"), day("2024-03-01")): (D(0), "incumplida"),
        (1, day("2024-03-06"), day("2024-03-20")): (D(0), "pendiente"),
        (2, day("2024-03-01"), day("2024-03-02")): (D(0), "incumplida"),
    }


def test_source_integrity_audit(spark, odd_dir):
    table_names = ("venta", "tabla_pagos", "ingreso", "bitacora_venta", "seguimiento", "copropietario", "stp_bitacora", "cliente", "usuario", "unidades", "desarrollo", "nombre_desarrollo")
    data = {name: _rows(odd_dir, spark, name) for name in table_names}
    links = {(t, "id_venta"): "venta" for t in table_names[1:7]} | {("venta", "id_cliente"): "cliente", ("venta", "id_usuario"): "usuario", ("venta", "id_unidad"): "unidades", ("unidades", "id_desarrollo"): "desarrollo"}
    tests = {}
    for (name, column), target in links.items():
        ids = {(r["origen"], r[column]) for r in data[target]}
        tests[name, column] = lambda r, c=column, ids=ids: (r["origen"], r[c]) not in ids
    listed = {r["id_nombre_desarrollo"] for r in data["nombre_desarrollo"]}
    tests["desarrollo", "nombre_desarrollo"] = lambda r: r["nombre_desarrollo"] not in listed
    for name, column in (("venta", "fecha_cierre_venta"), ("ingreso", "fecha_ingreso"), ("ingreso", "fecha_aprobacion"), ("seguimiento", "fecha_promesa")):
        tests[name, column] = lambda r, c=column: _date(r[c]) is None
    expected = {}
    for (name, column), fails in tests.items():
        for r in data[name]:
            n, empty, bad = expected.get((r["origen"], name, column), (0, 0, 0))
            null = r[column] is None
            expected[r["origen"], name, column] = (n + 1, empty + null, bad + (not null and fails(r)))
    got = [tuple(r) for r in audits.source_integrity_audit(spark, odd_dir).collect()]
    assert Counter(got) == Counter((*k, *v) for k, v in expected.items())


def test_statement_unit_search(spark, odd_dir, rows, development):
    every = sales.statement_unit_search(spark, odd_dir).collect()
    key = {tuple(r[:2]): r["id"] for r in sales.unit_key(spark, odd_dir).collect()}
    assert Counter((r.origen, r.id_venta, r.id, r.Unidad) for r in every) == Counter((*k, key[k], unit) for k, (_, unit) in development.items())
    brands = defaultdict(set)
    for r in rows["nombre_desarrollo"]:
        brands[r["id_nombre_desarrollo"]].add(r["marca"])
    brand = next(b for name, _ in development.values() for b in brands.get(name, ()) if b)
    unit = next(u for name, u in development.values() if u and brand in brands.get(name, ()))
    found = lambda **given: {tuple(r[:2]) for r in sales.statement_unit_search(spark, odd_dir, **given).collect()}
    of_brand = {k for k, (name, _) in development.items() if brand in brands.get(name, ())}
    of_unit = {k for k, (_, u) in development.items() if u == unit}
    part = unit[-2:]
    with_part = {k for k in development if key[k] and part in key[k]}
    assert found(marca=brand) == of_brand and found(unidad=unit) == of_unit and found(clave=part) == with_part
    assert found(unidad=unit, clave=part, marca=brand) == of_brand & of_unit & with_part
    assert found(clave="%") == {k for k in development if key[k] and "%" in key[k]}
