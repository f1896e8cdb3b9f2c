"""Arrears figures equal a brute-force computation on random schedules, however partitioned."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartera.plans.arrears import sale_schedule_figures
from tests.frames import table

AS_OF = dt.date(2024, 3, 15)
BASE = dt.datetime(2024, 3, 10)

rows_strategy = st.lists(
    st.tuples(
        st.integers(1, 4),  # sale
        st.sampled_from(["bahia", "cumbre"]),
        st.one_of(st.none(), st.integers(1, 4)),  # numero_pago
        st.sampled_from([1, 2, 3, 9, None]),  # payment type
        st.one_of(st.none(), st.integers(-3, 3)),  # due day offset
        st.sampled_from([0, 9, 15]),  # due hour
        st.one_of(st.none(), st.integers(-2, 3)),  # amount units
        st.one_of(st.none(), st.integers(-2, 3)),  # balance units
    ),
    max_size=25,
)


def _money(x):
    return None if x is None else Decimal(x * 100).quantize(Decimal("0.01"))


def brute_force(rows):
    """Figures of each sale computed row by row in plain Python."""
    out = {}
    for key in {(o, s) for s, o, *_ in rows}:
        mine = [r for r in rows if (r[1], r[0]) == key]
        over, up = [], []
        for r in mine:
            due, bal = r[4], r[7]
            if due is None or bal is None or bal == 0:
                continue
            (over if (BASE + dt.timedelta(days=due)).date() < AS_OF else up).append(r)
        first = min(((BASE + dt.timedelta(days=r[4])).date() for r in over), default=None)
        arrears = sum((_money(r[7]) for r in over), Decimal("0.00"))
        sched = sum((_money(r[6]) or Decimal("0.00") for r in over), Decimal("0.00"))
        nxt = sorted(up, key=lambda r: (BASE + dt.timedelta(days=r[4], hours=r[5]), r[2] is None, r[2] or 0, r[7]))
        required = arrears + (_money(nxt[0][7]) if nxt else 0)
        numbers = [r[2] for r in up if r[2] is not None]
        out[key] = (
            first,
            (AS_OF - first).days if first else None,
            arrears,
            sched,
            min(((BASE + dt.timedelta(days=r[4])).date() for r in up), default=None),
            min(numbers, default=None),
            required,
        )
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(1, 5))
def test_matches_brute_force(spark, rows, partitions):
    sales = table(
        spark, "venta", [{"id_venta": s, "origen": o, "status_venta": 7} for s in range(1, 5) for o in ("bahia", "cumbre")]
    )
    schedule = table(
        spark,
        "tabla_pagos",
        [
            {
                "id_venta": s, "origen": o, "numero_pago": n, "id_tipo_pago": t,
                "fecha_pago": None if d is None else BASE + dt.timedelta(days=d, hours=h),
                "pago_total": _money(a), "saldo_pago_total": _money(b),
            }
            for s, o, n, t, d, h, a, b in rows
        ],
    ).repartition(partitions)
    got = {
        (r["origen"], r["id_venta"]): (
            r["primera_fecha_vencido"], r["dias_atrasado"], r["acumulado_vencido"], r["pago_vencido_total"],
            r["fecha_proximo_pago"], r["numero_pago"], r["total_requerido"],
        )
        for r in sale_schedule_figures(sales, schedule, AS_OF).collect()
    }
    expected = brute_force(rows)
    for key, value in got.items():
        assert value == expected.get(key, (None,) * 7), key
