"""Runnable jobs: each reads a tables folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus optional parameters with
defaults, reads only the tables it needs (with declared schemas), and returns
a lazy DataFrame. ``as_of`` defaults to today, as for a daily report run.

Some jobs have a reference query beside them, ``<job>.sql``: the same result
written independently in DuckDB SQL over views named like the tables, with
``current_date`` standing for ``as_of``. The test suite compares each job with
its reference query.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job, or None when the job has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference query."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
