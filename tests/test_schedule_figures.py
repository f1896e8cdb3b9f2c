"""Schedule figures of hand-worked sales, as of 2024-03-15."""

from __future__ import annotations

import datetime as dt

import pytest

from cartera.plans.arrears import sale_schedule_figures
from tests.frames import D, day, sale, table, ts

AS_OF = dt.date(2024, 3, 15)
MONTHLY, DOWN = 2, 1

SCHEDULE = [
    # sale, numero, type, due, amount, balance
    (1, 1, MONTHLY, "2024-01-10", 1000, 0),
    (1, 2, MONTHLY, "2024-02-10", 1000, 400),
    (1, 3, MONTHLY, "2024-03-10", 1000, 1000),
    (1, 4, MONTHLY, "2024-04-10", 1000, 1000),
    (2, 1, MONTHLY, "2024-03-15", 500, 500),
    (3, 1, MONTHLY, "2024-01-31", 700, 0),
    (3, 2, MONTHLY, "2024-02-29", 700, 0),
    (4, 1, DOWN, "2024-03-01", 300, -50),
    (4, 2, DOWN, "2024-03-02", 300, None),
    (5, 7, MONTHLY, "2024-04-01", 200, 200),
    (5, 8, MONTHLY, "2024-04-01", 150, 150),
    (5, 3, MONTHLY, "2024-05-05", 900, 900),
]

# sale: first overdue, days late, arrears, scheduled overdue, next due, next number,
#       required now, payment day, monthly amount
EXPECTED = {
    1: ("2024-02-10", 34, 1400, 2000, "2024-04-10", 4, 2400, 10, 1000),
    2: (None, None, 0, 0, "2024-03-15", 1, 500, 15, 500),
    3: (None, None, 0, 0, None, None, 0, 31, 700),
    4: ("2024-03-01", 14, -50, 300, None, None, -50, None, None),
    5: (None, None, 0, 0, "2024-04-01", 3, 200, 5, 900),
    6: (None, None, None, None, None, None, None, None, None),
}


@pytest.fixture(scope="module")
def figures(spark):
    sales = table(spark, "venta", [sale(i) for i in range(1, 7)] + [sale(9, status=1)])
    schedule = table(
        spark,
        "tabla_pagos",
        [
            {
                "id_venta": s,
                "origen": "bahia",
                "numero_pago": n,
                "id_tipo_pago": t,
                "fecha_pago": ts(f"{due}T00:00:00"),
                "pago_total": D(amount),
                "saldo_pago_total": D(balance),
            }
            for s, n, t, due, amount, balance in SCHEDULE
        ],
    )
    rows = sale_schedule_figures(sales, schedule, AS_OF).collect()
    return {r["id_venta"]: r for r in rows}


def test_only_reportable_sales(figures):
    assert sorted(figures) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("sale_id", sorted(EXPECTED))
def test_figures(figures, sale_id):
    r = figures[sale_id]
    first, late, arrears, scheduled, next_due, number, required, pay_day, monthly = EXPECTED[sale_id]
    assert r["primera_fecha_vencido"] == day(first)
    assert r["dias_atrasado"] == late
    assert r["acumulado_vencido"] == D(arrears)
    assert r["pago_vencido_total"] == D(scheduled)
    assert r["fecha_proximo_pago"] == day(next_due)
    assert r["numero_pago"] == number
    assert r["total_requerido"] == D(required)
    assert r["dia_pago"] == pay_day
    assert r["mensualidad"] == D(monthly)


def test_time_of_day_orders_next_installment(spark):
    """Two installments due the same day: the earlier time wins, whatever its number."""
    sales = table(spark, "venta", [sale(1)])
    schedule = table(
        spark,
        "tabla_pagos",
        [
            {"id_venta": 1, "origen": "bahia", "numero_pago": 1, "id_tipo_pago": 2,
             "fecha_pago": ts("2024-04-01T10:00:00"), "pago_total": D(10), "saldo_pago_total": D(10)},
            {"id_venta": 1, "origen": "bahia", "numero_pago": 2, "id_tipo_pago": 2,
             "fecha_pago": ts("2024-04-01T09:00:00"), "pago_total": D(20), "saldo_pago_total": D(20)},
        ],
    )
    r = sale_schedule_figures(sales, schedule, AS_OF).collect()[0]
    assert r["total_requerido"] == D(20)
    assert r["numero_pago"] == 1


def test_ids_collide_across_tenants(spark):
    """The same sale id in two tenants never mixes schedules."""
    sales = table(spark, "venta", [sale(1, "bahia"), sale(1, "cumbre")])
    schedule = table(
        spark,
        "tabla_pagos",
        [
            {"id_venta": 1, "origen": "bahia", "numero_pago": 1, "id_tipo_pago": 2,
             "fecha_pago": ts("2024-01-01T00:00:00"), "pago_total": D(10), "saldo_pago_total": D(10)},
        ],
    )
    rows = {r["origen"]: r for r in sale_schedule_figures(sales, schedule, AS_OF).collect()}
    assert rows["bahia"]["acumulado_vencido"] == D(10)
    assert rows["cumbre"]["acumulado_vencido"] is None


def test_due_boundary_at_as_of_midnight(spark):
    """One microsecond before the as_of day is overdue; its first instant is upcoming."""
    from cartera.plans.arrears import sale_schedule_figures as figures

    sales = table(spark, "venta", [sale(1)])
    schedule = table(
        spark,
        "tabla_pagos",
        [
            {"id_venta": 1, "origen": "bahia", "numero_pago": 1, "id_tipo_pago": 2,
             "fecha_pago": dt.datetime(2024, 3, 14, 23, 59, 59, 999999), "pago_total": D(10), "saldo_pago_total": D(10)},
            {"id_venta": 1, "origen": "bahia", "numero_pago": 2, "id_tipo_pago": 2,
             "fecha_pago": dt.datetime(2024, 3, 15, 0, 0, 0), "pago_total": D(20), "saldo_pago_total": D(20)},
        ],
    )
    r = figures(sales, schedule, AS_OF).collect()[0]
    assert (r["primera_fecha_vencido"], r["dias_atrasado"], r["acumulado_vencido"]) == (day("2024-03-14"), 1, D(10))
    assert (r["fecha_proximo_pago"], r["numero_pago"], r["total_requerido"]) == (day("2024-03-15"), 2, D(30))
