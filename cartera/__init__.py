"""Installment-receivables account statements and collection reports on Apache Spark.

Jobs live in :mod:`cartera.jobs` (one function per query, taking a Spark
session and a tables folder); the building blocks are in
:mod:`cartera.functions`, :mod:`cartera.operators`, :mod:`cartera.plans`,
:mod:`cartera.sources` and :mod:`cartera.streaming`.
"""

__version__ = "0.1.0"
