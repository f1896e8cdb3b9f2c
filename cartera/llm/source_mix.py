"""Mixing sources to target weights with equal-sized blocks of words.

Every source gets a target share of the corpus. Sainte-Laguë apportionment
turns the targets into whole numbers of equal blocks: block k of a source has the
quotient ``target / (2k - 1)``, and the highest quotients win. The blocks are then
filled from the source's documents in a seeded order, from the start again when a
source gives more than it has. Small sources need small blocks to come near their targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartera.llm.texts import settled, words

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
#: A source gives at most this many times its own size.
MOST_REPEATS = 3
#: Words in a block at most, and blocks that the smallest target holds at least, unless a block is one word.
BLOCK_WORDS, LEAST_BLOCKS = 64, 100
#: Documents of a source that are laid end to end in one group, about.
GROUP_ROWS = 5_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words each source should give: (source, source_size, target).

    ``sizes`` has one row per source (source, source_size). Targets share the sum of
    all sizes by weight; a target above ``most_repeats`` times its source's size
    stops there, and the excess is shared again by weight until none is above.
    Sources of size 0, and all sources of an empty corpus, have target 0.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    # One row per source: the ranks fix the weights.
    ranked = settled(
        sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most_repeats)).alias("most"))
    )
    level = 0.0
    while True:
        above = F.col("weight") * F.lit(level) >= F.col("most")
        free, fixed, total = ranked.agg(
            F.sum(F.when(~above, F.col("weight"))), F.sum(F.when(above, F.col("most"))), F.sum("source_size")
        ).first()
        raised = (float(total or 0) - (fixed or 0.0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return ranked.select("source", "source_size", F.least(F.col("weight") * F.lit(level), F.col("most")).alias("target"))


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Adds ``blocks``, the whole blocks each source gives.

    A block is won by every quotient ``2 * target / (2k - 1)`` of at least
    ``block_words``; these are the highest quotients of all sources, so the
    result is the Sainte-Laguë apportionment of that many blocks.
    """
    return targets.withColumn("blocks", F.floor(F.col("target") / block_words + 0.5).cast("long"))


def shard_quotas(quotas: DataFrame, n_shards: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of each source in each of ``n_shards`` equal shards: (source, shard, blocks).

    Apportionment by highest quotients only ever adds blocks as the corpus grows, so a
    shard holds what the apportionment up to its end has beyond that up to its start.
    """
    upto = lambda shard: F.floor(F.col("target") * shard / n_shards / block_words + 0.5).cast("long")
    return quotas.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))).select(
        "source", "shard", (upto(F.col("shard") + 1) - upto(F.col("shard"))).alias("blocks")
    )


def mix_sources(docs: DataFrame, seed: int = 7, weights=WEIGHTS, most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one
    row per input row: doc_id, source, size (words), source_size, target (words its
    source should give) and taken (words taken, at most ``most_repeats`` times size).
    A null or blank text has size 0 and gives nothing; a null source is a source of its
    own, last in order. Rows with equal ids count on their own. The seed fixes the
    choice, so a rerun takes the same words.

    A source gives whole blocks, cut only where it reaches its most repeats. Blocks have
    ``block_words`` words, or fewer where the smallest target needs it.
    """
    sized = settled(docs.select("doc_id", F.col("source").cast("string").alias("source"), F.size(words(F.col("text"))).cast("long").alias("size")))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    n_groups = max(1, sized.count() // GROUP_ROWS)
    laid = sized.withColumn("order", order).withColumn("group", F.pmod("order", F.lit(n_groups)))

    # A source's documents lie end to end, group after group: a hot source is spread over all groups.
    in_group = Window.partitionBy("source", "group").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    groups_before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = laid.groupBy("source", "group").agg(F.sum("size").alias("group_size"))
    starts = groups.select("source", "group", F.coalesce(F.sum("group_size").over(groups_before), F.lit(0)).alias("group_start"))

    targets = source_targets(groups.groupBy("source").agg(F.sum("group_size").alias("source_size")), weights, most_repeats)
    smallest = targets.where("target > 0").agg(F.min("target")).first()[0] or 0
    block_words = max(1, min(block_words, int(smallest / LEAST_BLOCKS)))
    given = F.least(F.col("blocks") * block_words, F.col("source_size") * most_repeats)
    quotas = block_quotas(targets, block_words)
    plan = starts.withColumnRenamed("source", "of").join(quotas.withColumn("given", given), F.col("of").eqNullSafe(F.col("source"))).drop("of")

    laid = laid.withColumn("start", F.coalesce(F.sum("size").over(in_group), F.lit(0)))
    plan = plan.select(F.col("source").alias("of"), F.col("group").alias("in"), "group_start", "source_size", "target", "given")
    joined = laid.join(plan, F.col("of").eqNullSafe(F.col("source")) & (F.col("in") == F.col("group")))
    return joined.select("doc_id", "source", "size", "source_size", "target", _taken().alias("taken"))


def _taken() -> Column:
    """Whole passes over the source, and what the last, unfinished pass reaches of the document."""
    begin = F.col("group_start") + F.col("start")
    passes = F.when(F.col("source_size") > 0, F.expr("given div source_size")).otherwise(0)
    rest = F.col("given") - passes * F.col("source_size")
    return (passes * F.col("size") + F.greatest(F.lit(0), F.least(rest - begin, F.col("size")))).cast("long")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document taken more than once is repeated; one taken in part, of which each
    source has one at most in every pass, is cut after its last word taken, with
    single spaces between the words (``n_chars``, where present, follows). Documents the
    mix does not take, blank ones included, are gone.
    """
    # Equal rows are one row with a count, so that ids need not be unique.
    taken = mix_sources(docs, **options).groupBy("doc_id", "source", "size").agg(F.sum("taken").alias("taken"), F.count("*").alias("rows")).where("taken > 0")
    taken = taken.select(F.struct("doc_id", "source", "size").alias("of"), F.ceil(F.col("taken") / F.col("rows")).cast("long").alias("share"))
    own = F.struct("doc_id", F.col("source").cast("string").alias("source"), F.size(words(F.col("text"))).cast("long").alias("size"))
    # The row travels as one value, so that no column of it can clash with those used here.
    kept = docs.select(F.struct("*").alias("row"), own.alias("own")).join(taken, F.col("own").eqNullSafe(F.col("of")))
    copies = kept.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("share") / F.col("own.size")).cast("int"))))
    left = F.col("share") - (F.col("copy") - 1) * F.col("own.size")
    part = left < F.col("own.size")
    text = F.when(part, F.array_join(F.slice(words(F.col("row.text")), F.lit(1), left.cast("int")), " ")).otherwise(F.col("row.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(part, F.length(text).cast("long")).otherwise(F.col("row.n_chars"))
    return copies.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
