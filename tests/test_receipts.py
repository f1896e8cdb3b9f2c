"""Last entered approved receipt and the amount collected this month."""

from __future__ import annotations

import datetime as dt

import pytest

from cartera.operators.summaries import latest_approved_receipt, last_receipt_date
from tests.frames import D, day, table

AS_OF = dt.date(2024, 3, 15)

# sale: receipts (id, paid date, amount, approved)
RECEIPTS = {
    1: [(1, "2024-03-01", 100, True), (2, "2024-03-09", 250, True)],
    2: [(3, "2024-03-10", 100, True), (4, "2024-01-05", 80, True)],
    3: [(5, "2023-03-10", 60, True), (6, "2024-03-11", 90, False)],
    4: [(7, "0000-00-00", 40, True)],
    5: [(8, "2024-03-12", 70, False)],
}
# sale: last date, last amount, collected this month (None = no approved receipt)
EXPECTED = {
    1: ("2024-03-09", 250, 250),
    2: ("2024-01-05", 80, 0),
    3: ("2023-03-10", 60, 0),
    4: (None, 40, 0),
}


@pytest.fixture(scope="module")
def receipts(spark):
    rows = []
    for s, items in RECEIPTS.items():
        for rid, paid, amount, ok in items:
            rows.append({
                "id_ingreso": rid, "origen": "bahia", "id_venta": s, "fecha_ingreso": paid,
                "monto_ingresado": D(amount),
                # A zero approval date still counts as approved.
                "fecha_aprobacion": ("0000-00-00" if rid == 7 else paid) if ok else None,
            })
    return table(spark, "ingreso", rows)


def test_last_receipt_date_counts_unapproved(receipts):
    rows = {r[1]: r[2] for r in last_receipt_date(receipts).collect()}
    assert rows[3] == day("2024-03-11")
    assert rows[4] is None
    assert rows[5] == day("2024-03-12")
