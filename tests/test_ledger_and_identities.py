"""Receipt allocation, streaks, roll rates, client groups and name suggestions on small made-up cases."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartera.operators.components import linked_groups
from cartera.operators.running import running_totals
from cartera.plans import delinquency, identities, ledger
from tests.frames import D, day, sale, table, ts


def _due(n, when, amount, balance=0, sale_id=1):
    return {"id_venta": sale_id, "origen": "bahia", "numero_pago": n, "fecha_pago": ts(when), "pago_total": D(amount), "saldo_pago_total": D(balance)}


def _receipt(n, amount, when="2024-01-01", sale_id=1):
    return {"id_venta": sale_id, "origen": "bahia", "id_ingreso": n, "monto_ingresado": D(amount), "fecha_ingreso": when, "fecha_aprobacion": when}


def _allocated(spark, receipts, schedule):
    rows = ledger.receipt_allocation(table(spark, "ingreso", receipts), table(spark, "tabla_pagos", schedule)).collect()
    return {(r.id_ingreso, r.numero_pago, r.fecha_vence): r.aplicado for r in rows}


def test_receipts_fill_installments_and_reversals_take_the_latest_money_back(spark):
    schedule = [_due(1, "2024-01-31", 100), _due(2, "2024-02-29", 60), _due(2, "2024-02-29T12:00", 40), _due(None, "2024-02-29", 10), _due(3, "2024-03-31", -5)]
    receipts = [_receipt(1, 150), _receipt(2, -70), _receipt(3, 200), _receipt(4, None), _receipt(5, 7, sale_id=None), _receipt(6, 0)]
    first, second, third = day("2024-01-31"), day("2024-02-29"), None
    assert _allocated(spark, receipts, schedule) == {
        (1, 1, first): D(100), (1, 2, second): D(50),
        (2, 2, second): D(-50), (2, 1, first): D(-20),
        (3, 1, first): D(20), (3, 2, second): D(100), (3, None, second): D(10), (3, None, third): D(70),
        (5, None, None): D(7),
    }


def test_money_below_zero_and_sales_without_a_schedule(spark):
    schedule = [_due(1, "2024-01-31", 100)]
    receipts = [_receipt(1, -30), _receipt(2, 50), _receipt(3, -100), _receipt(4, 9, sale_id=2)]
    date = day("2024-01-31")
    assert _allocated(spark, receipts, schedule) == {
        (1, None, None): D(-30), (2, None, None): D(30), (2, 1, date): D(20),
        (3, 1, date): D(-20), (3, None, None): D(-80), (4, None, None): D(9),
    }


def _without_broadcasts(spark, build):
    """The optimized and the physical plan as for tables too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plans = build()._jdf.queryExecution()
        return plans.optimizedPlan().toString(), plans.executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_receipts_and_installments_are_not_shuffled_by_sale(spark):
    ingreso, tabla_pagos = table(spark, "ingreso", [_receipt(1, 5)]), table(spark, "tabla_pagos", [_due(1, "2024-01-31", 100)])
    plan = _without_broadcasts(spark, lambda: ledger.receipt_allocation(ingreso, tabla_pagos))[0]
    # What a sale has as a whole meets the sums of its parts, never its single rows.
    by_sale = [line for line in plan.splitlines() if "Join" in line and line.count(" = ") == 2]
    assert by_sale and all("_antes_" not in line and "LeftOuter" in line for line in by_sale)


def test_ledger_rows_are_summed_by_day_before_they_meet_their_sale(spark):
    venta, ingreso, tabla_pagos = table(spark, "venta", [sale(1)]), table(spark, "ingreso", [_receipt(1, 5)]), table(spark, "tabla_pagos", [_due(1, "2024-01-31", 100)])
    plan = _without_broadcasts(spark, lambda: ledger.sale_ledger(venta, tabla_pagos, ingreso))[0]
    assert plan.count("Join LeftSemi") == 1 and "Aggregate" in plan[plan.index("Join LeftSemi") : plan.rindex("Union")]


def test_running_totals_sort_the_rows_once(spark):
    df = spark.createDataFrame([("a", 1, 2)], "k string, n int, v int")
    plan = _without_broadcasts(spark, lambda: running_totals(df, ["k"], F.expr("n div 7"), ["n"], {"t": "v"}))[1]
    # The rows, and the parts' sums: once to add them up, once to meet the rows.
    assert plan.count("Sort [") == 3


def test_running_totals_with_figures_of_the_group(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 9, 3), ("b", 1, 4)], "k string, n int, v int")
    beside = spark.createDataFrame([("a", "x")], "k string, of string")
    got = running_totals(df, ["k"], F.expr("n div 7"), ["n"], {"t": "v"}, beside).select("k", "n", "t", "of").collect()
    assert {tuple(r) for r in got} == {("a", 1, 2, "x"), ("a", 9, 5, "x"), ("b", 1, 4, None)}


def test_running_totals_across_parts(spark):
    random.seed(3)
    rows = [(random.choice("ab"), n, random.choice([None, *range(9)])) for n in range(200)]
    df = spark.createDataFrame(rows, "k string, n int, v int")
    got = {(r.k, r.n): r.t for r in running_totals(df, ["k"], F.expr("n div 7"), ["n"], {"t": "v"}).collect()}
    sums, expected = defaultdict(int), {}
    for k, n, v in rows:
        sums[k] += v or 0
        expected[k, n] = sums[k]
    assert got == expected


def test_streaks_count_reschedules_once(spark):
    schedule = [
        _due(1, "2024-01-31", 9), _due(2, "2024-02-28", 9, 5), _due(3, "2024-03-31", 9, 5), _due(4, "2024-04-30", 9),
        _due(5, "2024-01-15", 9, 5), _due(5, "2024-05-31", 9, -1), _due(6, "2024-06-30", 9, 5),
    ]
    venta = table(spark, "venta", [sale(1), sale(2), sale(3, status=1)])
    at = lambda text: {r.id_venta: tuple(r)[2:] for r in delinquency.missed_payment_streaks(venta, table(spark, "tabla_pagos", schedule), day(text)).collect()}
    assert at("2024-06-30") == {1: (2, 1, day("2024-05-31")), 2: (0, 0, None)}
    assert at("2024-07-01")[1] == (2, 2, day("2024-05-31"))
    assert at("2024-05-31")[1] == (2, 0, None)


def test_a_sale_moves_between_buckets(spark):
    venta = table(spark, "venta", [sale(1), sale(2, status=1)])
    schedule = [_due(1, "2024-01-10", 100), _due(2, "2024-03-10", 100), _due(3, "2024-08-01", 100), _due(1, "2024-01-10", 5, sale_id=2)]
    receipts = [_receipt(1, 40, "2024-01-20"), _receipt(2, 60, "2024-04-02")]
    got = delinquency.aging_roll_rates(venta, table(spark, "tabla_pagos", schedule), table(spark, "ingreso", receipts), day("2024-07-31")).collect()
    assert {(str(r.mes)[:7], r.tramo_inicio, r.tramo_fin, r.ventas) for r in got} == {
        ("2024-02", "1-30", "31-60", 1),
        ("2024-03", "31-60", "61-90", 1),
        ("2024-04", "61-90", "31-60", 1),
        ("2024-05", "31-60", "61-90", 1),
        ("2024-06", "61-90", "90+", 1),
    }


@pytest.mark.parametrize("chained", [True, False])
def test_linked_groups(spark, chained):
    random.seed(5)
    names = random.sample(range(1000), 60)
    links = list(zip(names, names[1:])) if chained else [tuple(random.sample(names, 2)) for _ in range(35)]
    group = {n: n for link in links for n in link}
    for _ in names:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = linked_groups(spark.createDataFrame(links, "a int, b int"))
    assert {tuple(r) for r in got.collect()} == set(group.items())
    assert linked_groups(spark.createDataFrame([], "a int, b int")).collect() == []


def test_clients_with_one_name_and_a_shared_contact_are_one_person(spark):
    # Made-up clients.
    client = lambda origen, n, name, phone=None, email=None: {"origen": origen, "id_cliente": n, "nombre": name, "apellido_p": "Peña", "telefono_celular": phone, "correo_electronico": email}
    rows = [
        client("ribera", 9, " JOSÉ  luis", "55 1234-5678 90", "a@x.mx"), client("bahia", 10, "Jose Luis", "+52 5512345678 90", "b@x.mx"),
        client("bahia", 2, "jose\tluis", None, " B@X.mx "), client("bahia", 3, "Ana", "5512345678 90", "a@x.mx"),
        client("llano", 4, "Jose Luis", "123", ""), client("llano", 5, "Jose Luis", "123", ""),
    ]
    blank = {"origen": "cumbre", "telefono_celular": "5512345678", "nombre": " "}
    rows += [{**blank, "id_cliente": 1}, {**blank, "id_cliente": 2}]
    got = {(r.origen, r.id_cliente): tuple(r)[2:] for r in identities.client_groups(table(spark, "cliente", rows)).collect()}
    jose = ("bahia:2", 3, 2)
    alone = {("bahia", 3), ("llano", 4), ("llano", 5), ("cumbre", 1), ("cumbre", 2)}
    assert got == {("ribera", 9): jose, ("bahia", 10): jose, ("bahia", 2): jose} | {k: (f"{k[0]}:{k[1]}", 1, 1) for k in alone}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_closest_names_miss_none(spark, limit):
    random.seed(limit)
    word = lambda: "".join(random.choice("abc ") for _ in range(random.randrange(12))).strip().replace("  ", " ")
    names, listed = ({word().replace("  ", " ") for _ in range(60)} for _ in range(2))
    got = identities.closest_names(spark.createDataFrame([(n,) for n in names], "nombre string"), spark.createDataFrame([(n,) for n in listed], "sugerencia string"), limit)
    expected = set()
    for name in names:
        distance = {entry: _edits(name, entry) for entry in listed}
        least = min(distance.values())
        expected |= {(name, entry, d) for entry, d in distance.items() if d == least} if least <= limit else {(name, None, None)}
    assert {tuple(r) for r in got.collect()} == expected
