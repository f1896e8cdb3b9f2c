"""Every job with a reference query returns the same rows as that query."""

from __future__ import annotations

import datetime as dt

import pytest

from cartera.jobs import reference_sql, reference_sql_names
from tests.helpers import assert_same_bag, duck_rows, pin_as_of, run_job, spark_rows

AS_OF_DATES = (dt.date(2026, 12, 20), dt.date(2024, 3, 15))


@pytest.mark.parametrize("as_of", AS_OF_DATES, ids=str)
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, name, dataset, as_of):
    tables_dir = f"{data_root}/{dataset}"
    expected = duck_rows(tables_dir, pin_as_of(reference_sql(name), as_of))
    actual = spark_rows(run_job(spark, name, tables_dir, as_of=as_of))
    assert_same_bag(actual, expected)
