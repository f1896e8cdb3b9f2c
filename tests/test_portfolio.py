"""Portfolio summaries equal a row-by-row tally of the per-sale arrears."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from cartera.jobs import portfolio, schedule
from cartera.sources.tables import Tables

AS_OF = dt.date(2026, 12, 20)


def _bucket(days):
    if days is None or days <= 0:
        return "al corriente"
    for limit, name in ((30, "1-30"), (60, "31-60"), (90, "61-90")):
        if days <= limit:
            return name
    return "90+"


def _plus(a: Decimal | None, b: Decimal | None) -> Decimal | None:
    """SQL SUM: NULLs add nothing; all NULL stays NULL."""
    return b if a is None else (a if b is None else a + b)


def _add(acc, key, sale, arrears):
    n, saldo, late, req = acc.get(key, (0, None, None, None))
    acc[key] = (n + 1, _plus(saldo, sale["saldo_total"]), _plus(late, arrears["acumulado_vencido"]),
                _plus(req, arrears["total_requerido"]))


def test_aging_and_advisors_match_tally(spark, odd_dir):
    t = Tables(spark, odd_dir)
    sales = {(r["origen"], r["id_venta"]): r for r in t.venta.where("status_venta IN (7, 8)").collect()}
    arrears = {(r["origen"], r["id_venta"]): r for r in schedule.sale_arrears(spark, odd_dir, as_of=AS_OF).collect()}
    units = {(r["origen"], r["id_unidad"]): r["id_desarrollo"] for r in t.unidades.collect()}
    devs = {(r["origen"], r["id_desarrollo"]): r["nombre_desarrollo"] for r in t.desarrollo.collect()}
    aging, advisors, late_count = {}, {}, defaultdict(int)
    for key, sale in sales.items():
        a = arrears[key]
        dev_id = units.get((sale["origen"], sale["id_unidad"]))
        dev = devs.get((sale["origen"], dev_id)) if dev_id is not None else None
        _add(aging, (sale["origen"], dev, _bucket(a["dias_atrasado"])), sale, a)
        _add(advisors, (sale["origen"], sale["id_usuario"]), sale, a)
        late_count[(sale["origen"], sale["id_usuario"])] += a["dias_atrasado"] is not None
    got_aging = {tuple(r[:3]): tuple(r[3:]) for r in portfolio.receivables_aging(spark, odd_dir, as_of=AS_OF).collect()}
    assert got_aging == aging
    got_adv = {tuple(r[:2]): tuple(r[2:]) for r in portfolio.advisor_portfolio(spark, odd_dir, as_of=AS_OF).collect()}
    assert got_adv == {k: v + (late_count[k],) for k, v in advisors.items()}
