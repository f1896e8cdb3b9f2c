"""Running totals of groups of any size, in tasks of bounded memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Brings rows with equal keys together, in as many partitions as the session shuffles into.

    Adaptive execution would merge partitions by their compressed size. Ids and dates compress so
    well that a merged one takes many times its size in memory once it is sorted.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def running_totals(
    rows: DataFrame, group: Sequence[str], block: Column, order: Sequence[Column | str], totals: Mapping[str, str], beside: DataFrame | None = None
) -> DataFrame:
    """Adds, for each ``{total: value}``, the sum of ``value`` over a group's rows up to and including each row.

    One group may hold a large share of all rows, so no task sorts a whole group. ``block`` cuts
    groups into parts that follow each other in ``order``; the parts' sums say where each one
    starts, and only the rows of one part are sorted together. NULL values add nothing; the
    columns of ``group`` and ``block`` must not be NULL.

    ``beside`` holds at most one row per group, whose other columns are added too (NULL where a
    group has none). They come with the parts' starts, so the rows aren't shuffled by group for them.
    """
    part = [*group, "_parte"]
    rows = rows.withColumn("_parte", block)
    sums = rows.groupBy(*part).agg(*[F.sum(value).alias(total) for total, value in totals.items()])
    earlier = Window.partitionBy(*group).orderBy("_parte").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*part, *[F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(f"_antes_{total}") for total in totals])
    if beside is not None:
        starts = starts.join(beside, list(group), "left")
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Before the join: it takes the rows in the order they have then, so a task sorts them only once.
    rows = rows.withColumns({f"_dentro_{total}": F.coalesce(F.sum(value).over(within), F.lit(0)) for total, value in totals.items()})
    so_far = {total: F.col(f"_dentro_{total}") + F.col(f"_antes_{total}") for total in totals}
    return rows.join(starts, part).withColumns(so_far).drop("_parte", *[f"_{kind}_{total}" for total in totals for kind in ("antes", "dentro")])
