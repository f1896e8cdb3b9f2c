"""The last entered approved receipt equals a plain-Python pick on random receipts."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartera.operators.summaries import last_receipt_date, latest_approved_receipt
from tests.frames import D, table

date_text = st.one_of(
    st.none(),
    st.sampled_from(["0000-00-00", "2024-02-30", "2024-03-00", "2024-3-5", "", "x", "2035-01-31"]),
    st.dates(dt.date(2016, 1, 1), dt.date(2036, 12, 31)).map(lambda d: d.isoformat()),
)
receipt = st.tuples(
    st.integers(1, 3),  # sale
    date_text,  # paid date text
    st.one_of(st.none(), st.integers(-500, 5000)),  # amount
    date_text,  # approval date text; NULL means not approved
)


def parse(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(receipt, max_size=20))
def test_latest_receipt_matches_python(spark, items):
    rows = [
        {"id_ingreso": i + 1, "origen": "bahia", "id_venta": s, "fecha_ingreso": paid,
         "monto_ingresado": None if amount is None else D(amount), "fecha_aprobacion": approval}
        for i, (s, paid, amount, approval) in enumerate(items)
    ]
    df = table(spark, "ingreso", rows)
    want, last_dates = {}, {}
    for r in rows:
        key = ("bahia", r["id_venta"])
        day = parse(r["fecha_ingreso"])
        known = [d for d in (last_dates.get(key), day) if d is not None]
        last_dates[key] = max(known) if known else None
        if r["fecha_aprobacion"] is not None and (key not in want or r["id_ingreso"] > want[key][0]):
            want[key] = (r["id_ingreso"], day, r["monto_ingresado"])
    got = {(r["origen"], r["id_venta"]): (r["id_ingreso"], r["fecha_ultimo_ingreso"], r["monto_ultimo_ingreso"])
           for r in latest_approved_receipt(df).collect()}
    assert got == want
    got_dates = {(r["origen"], r["id_venta"]): r["fecha_ultimo_pago"] for r in last_receipt_date(df).collect()}
    assert got_dates == last_dates
