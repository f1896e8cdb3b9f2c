"""Connected components of a large graph, by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.llm.texts import settled


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), component being its smallest node.

    ``links`` has two columns of comparable values. Rounds of two steps (large star, small star)
    link nodes to the smallest node near them until each component is a star; they are
    logarithmic in number for most graphs. Nodes without a link to another don't appear.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = settled(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        least = both.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m"))
        large = both.where("v > u").join(least, F.col("u") == F.col("of")).select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = large.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m"))
        small = large.join(least, F.col("u") == F.col("of")).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        edges = settled(small)
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = after
