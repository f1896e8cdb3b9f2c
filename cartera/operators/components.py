"""Groups of things connected through links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.session import durable


def linked_groups(links: DataFrame) -> DataFrame:
    """``(nodo, grupo)`` for every linked value, ``grupo`` being the smallest value it is connected to.

    ``links`` has two columns of comparable values. In each round a value takes the smallest group
    among its neighbours and then that group's own group, so long chains close in few rounds.
    Groupings combine rows before the shuffle, so a value with very many links is no bottleneck.
    """
    a, b = links.columns
    links = durable(links.union(links.select(b, a)).toDF("nodo", "vecino").distinct())
    groups = links.groupBy("nodo").agg(F.least(F.col("nodo"), F.min("vecino")).alias("grupo"))
    while True:
        groups = durable(groups)
        near = links.join(groups.withColumnRenamed("nodo", "vecino"), "vecino").groupBy("nodo").agg(F.min("grupo").alias("cercano"))
        least = groups.join(near, "nodo").select("nodo", "grupo", F.least("grupo", "cercano").alias("menor"))
        of_group = groups.select(F.col("nodo").alias("menor"), F.col("grupo").alias("siguiente"))
        moved = durable(least.join(of_group, "menor").select("nodo", "siguiente", (F.col("siguiente") != F.col("grupo")).alias("cambia")))
        if moved.where("cambia").isEmpty():
            return groups
        groups = moved.select("nodo", F.col("siguiente").alias("grupo"))
