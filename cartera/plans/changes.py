"""What differs between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row for each key that is new, gone or changed, with the names of the changed columns.

    ``cambio`` is ``nueva``, ``baja`` or ``cambiada``; ``columnas`` lists the columns in binary
    order. NULL equals NULL and nothing else. A column that only one side has is NULL on the
    other. Keys must be unique on each side.
    """
    values = sorted({*before.columns, *after.columns} - {*key})
    side = lambda df, name: df.select(*key, F.struct(*[(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in values]).alias(name))
    both = side(before, "antes").join(side(after, "despues"), list(key), "full")
    differs = [F.when(~F.col(f"antes.{c}").eqNullSafe(F.col(f"despues.{c}")), F.lit(c)) for c in values]
    names = F.array_join(F.array(*differs), ", ")
    change = F.when(F.col("antes").isNull(), "nueva").when(F.col("despues").isNull(), "baja").when(names != "", "cambiada")
    found = both.select(*key, change.alias("cambio"), names.alias("columnas")).where("cambio IS NOT NULL")
    return found.withColumn("columnas", F.when(F.col("cambio") == "cambiada", F.col("columnas")))
