"""Rearranged texts against a version that cuts strings, and back again."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from cartera.llm.fill_in_middle import ExcessIndex, fill_in_middle, restored


def _expected(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(units), form, len(p), len(m), output


# Made-up texts with characters of one to four bytes, marks and half marks.
ODD = ["", "a", "ß", "€€", "😀a😀", "ab<P>c", "a<b<<M", "<P", "\x00\n\r x", "é" * 50 + "word" * 50, "日本 text 😀 mit ß, und so weiter 12,5 %", "Zz[`@{az"]


def test_equals_cutting_strings_and_can_be_undone(spark):
    rows = [(i, ODD[i % len(ODD)]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = fill_in_middle(docs)
    got = {r.doc_id: (tuple(r)[1:6], r.back) for r in found.select("*", restored(found.output, found.form).alias("back")).collect()}
    assert {form[1] for form, _ in got.values()} == {"plain", "psm", "spm"}
    assert got == {i: (_expected(i, text), text) for i, text in rows}


def test_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text"), (3, None), (3, "x y")], "doc_id long, text string")
    got = sorted(map(tuple, fill_in_middle(docs).collect()), key=repr)
    assert len(got) == 4 and (3, 0, "plain", None, None, "") in got
    assert [r for r in got if r[0] is None] == [(None, *_expected("", "some text"))] * 2


def test_a_very_long_text_in_the_middle_of_short_ones(spark):
    rows = [(1, "x"), (2, "wörter und mehr " * 200_000), (3, "y")]
    got = {r.doc_id: tuple(r)[1:] for r in fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert got == {i: _expected(i, text) for i, text in rows}


@pytest.mark.parametrize("text", ODD)
def test_places_of_characters_and_bytes(text):
    index = ExcessIndex(np.frombuffer(text.encode(), np.uint8))
    characters = np.arange(len(text) + 1)
    places = np.array([len(text[:n].encode()) for n in characters])
    assert (index.to_bytes(characters) == places).all() and (index.to_characters(places) == characters).all()
