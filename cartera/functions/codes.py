"""Code tables shared by every tenant database, and tests on their names.

The status and payment-type tables are identical in all tenants and tiny, so
they are kept here as constants. Name tests (such as "starts with 'Aprobado
jur', ignoring case and accents") are resolved once, on these constants, into
lists of codes; the plans then filter with ``code IN (...)``, which Spark pushes
down to the Parquet scan instead of joining a code table per row.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartera.functions.dates import as_column

# Sale status codes and their names, as stored in each tenant's status table.
SALE_STATUS_NAMES: Mapping[int, str] = {
    1: "Apartado",
    2: "Cancelada",
    3: "Aprobado jurídico",
    4: "APROBADO JURIDICO",
    5: "Aprobado ventas",
    6: "En firma",
    7: "Finalizado",
    8: "Finalizado y Liquidado",
}

# Payment type codes and their names, as stored in each tenant's payment-type table.
PAYMENT_TYPE_NAMES: Mapping[int, str] = {
    1: "Enganche",
    2: "Mensualidad",
    3: "MENSUALIDAD",
    4: "Contra entrega",
    5: "Anualidad",
}

# Statuses the account statement reports on: finished, and finished and settled.
REPORTABLE_STATUSES = (7, 8)
# Status of a sale that is finished and settled.
SETTLED_STATUS = 8
# Name of the monthly installment type and prefix of the legal-approval statuses.
MONTHLY_TYPE_NAME = "Mensualidad"
LEGAL_APPROVAL_PREFIX = "Aprobado jur"


def fold_case_and_accents(text: str) -> str:
    """Compare text the way the source databases' default collation does."""
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def codes_named(names: Mapping[int, str], name: str) -> tuple[int, ...]:
    """Codes whose name equals ``name``, ignoring case and accents."""
    wanted = fold_case_and_accents(name)
    return tuple(sorted(k for k, v in names.items() if fold_case_and_accents(v) == wanted))


def codes_starting(names: Mapping[int, str], prefix: str) -> tuple[int, ...]:
    """Codes whose name starts with ``prefix``, ignoring case and accents."""
    wanted = fold_case_and_accents(prefix)
    return tuple(sorted(k for k, v in names.items() if fold_case_and_accents(v).startswith(wanted)))


MONTHLY_PAYMENT_TYPES = codes_named(PAYMENT_TYPE_NAMES, MONTHLY_TYPE_NAME)
LEGAL_APPROVAL_STATUSES = codes_starting(SALE_STATUS_NAMES, LEGAL_APPROVAL_PREFIX)


def code_name(code: Column | str, names: Mapping[int, str]) -> Column:
    """Decode a code into its name with a literal map; unknown codes give NULL."""
    pairs = []
    for k, v in sorted(names.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), as_column(code))


def status_name(code: Column | str) -> Column:
    """Name of a sale status code, NULL for codes without a name."""
    return code_name(code, SALE_STATUS_NAMES)
