"""Co-owner lists equal a plain-Python version on random rows."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartera.operators.summaries import coowner_list
from tests.frames import table

part = st.one_of(st.none(), st.text(alphabet="ab ÁñZ\t,'", max_size=5))
rows_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["bahia", "llano"]), part, part, part), max_size=25
)


def py_name(parts):
    if "".join(p or "" for p in parts).strip(" ") == "":
        return None
    kept = [p.strip(" ") for p in parts if p is not None and p.strip(" ") != ""]
    return " ".join(kept)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_coowner_list_matches_python(spark, rows):
    df = table(
        spark,
        "copropietario",
        [{"id_venta": s, "origen": o, "nombre": a, "apellido_p": b, "apellido_m": c} for s, o, a, b, c in rows],
    )
    expected = defaultdict(list)
    keys = set()
    for s, o, a, b, c in rows:
        keys.add((o, s))
        name = py_name((a, b, c))
        if name is not None:
            expected[(o, s)].append(name)
    want = {k: (", ".join(sorted(expected[k], key=lambda n: n.encode("utf-8"))) if expected[k] else None) for k in keys}
    got = {(r["origen"], r["id_venta"]): r["copropietarios"] for r in coowner_list(df).collect()}
    assert got == want
