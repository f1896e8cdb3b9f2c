"""The trie of conversations' openings: what they share, and what storing it once would save.

Each beginning of a conversation is known by a digest of its turns. Most belong to one
conversation only. A count-min sketch of the digests proves that for nearly all of these: where it
counts one, there is no other, and the node is complete as it stands. Only beginnings that may be
shared are shuffled and grouped exactly. Texts are never shuffled.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.llm.texts import settled, whole_text
from cartera.operators.running import running_totals

#: The sketch has two rows of up to 2^26 cells, 16 MB in all; with more beginnings than that it proves fewer of them unshared.
LARGEST_SKETCH = 26
#: Turns of a conversation that one task sorts, about, and ends of one node that are joined at once.
TURN_BLOCK, END_BLOCK = 4096, 100_000
NO_ENDS = hashlib.sha256(b"").hexdigest()


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation: conv_id, depth, digest, parent, size (bytes of its last text) and length.

    The digest adds up hashes of the turns with their places, 90 bits each, so that it can be
    summed in parts however long a conversation is.
    """
    half = lambda *values: F.xxhash64(*values).bitwiseAND(F.lit((1 << 45) - 1)).cast("decimal(38,0)")
    own = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), whole_text(F.col("role")).alias("role"), whole_text(F.col("text")).alias("text")
    )
    own = own.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"), F.octet_length("text").cast("long").alias("size"), F.lit(1).alias("one"))
    block = F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(1 << 62)))
    own = running_totals(own, ["conv_id"], block, [F.asc_nulls_first("turn"), "a", "b"], {"depth": "one"})
    own = own.withColumn("hash", (half("depth", "a") * F.lit(1 << 45) + half("b", "depth")).cast("decimal(28,0)"))
    own = running_totals(own, ["conv_id"], F.expr(f"depth div {TURN_BLOCK}"), ["depth"], {"digest": "hash"})
    own = own.select("conv_id", F.col("depth").cast("long").alias("depth"), F.col("digest").cast("decimal(38,0)").alias("digest"), (F.col("digest") - F.col("hash")).cast("decimal(38,0)").alias("parent"), "size")
    lengths = own.groupBy("conv_id").agg(F.max("depth").alias("length"))
    everyone = conversations.select("conv_id").where("conv_id IS NOT NULL").union(lengths.select("conv_id")).distinct().join(lengths, "conv_id", "left").select("conv_id", F.coalesce("length", F.lit(0)).cast("long").alias("length"))
    roots = everyone.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("decimal(38,0)").alias("digest"), F.lit(None).cast("decimal(38,0)").alias("parent"), F.lit(0).cast("long").alias("size"), "length")
    return roots.unionByName(own.join(lengths, "conv_id"))


def _sketched(nodes: DataFrame) -> DataFrame:
    """Adds ``shared`` and ``parent_shared``: whether another conversation may have the same beginning."""
    spark = nodes.sparkSession
    width = min(max(10, math.ceil(math.log2(4 * nodes.count() + 1))), LARGEST_SKETCH)
    mask = (1 << width) - 1
    cells = lambda hashed: [hashed.bitwiseAND(F.lit(mask)), F.shiftrightunsigned(hashed, 32).bitwiseAND(F.lit(mask)) + F.lit(mask + 1)]
    key = F.xxhash64("depth", "digest")
    counts = nodes.select(F.explode(F.array(*cells(key))).alias("cell")).groupBy("cell").count().where("count > 1")
    bits = counts.groupBy(F.expr("cell div 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(cell % 32 AS int)))").alias("bits")).toArrow()
    crowded = np.zeros((mask + 1) // 16, "<u4")
    crowded[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
    sent = spark.sparkContext.broadcast(crowded.tobytes())

    def screened(batches):
        crowded = np.frombuffer(sent.value, "<u4")
        full = lambda cell: (crowded[cell >> 5] >> (cell & 31).astype(np.uint32)) & 1 == 1

        def may_be_shared(hashed):
            return full(hashed & mask) & full(((hashed.view(np.uint64) >> np.uint64(32)).astype(np.int64) & mask) + mask + 1)

        for batch in batches:
            flags = [pa.array((batch.column(depth).to_numpy() == 0) | may_be_shared(batch.column(name).to_numpy())) for name, depth in (("key", "depth"), ("parent_key", "above"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], *flags], [*batch.schema.names[:6], "shared", "parent_shared"])

    keyed = nodes.select("*", key.alias("key"), F.xxhash64(F.col("depth") - 1, "parent").alias("parent_key"), (F.col("depth") - 1).alias("above"))
    return keyed.mapInArrow(screened, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + ", shared boolean, parent_shared boolean")


def _end_digests(ends: DataFrame) -> DataFrame:
    """The digest of each node's ids in order, joined by commas: depth, digest, ends_sha256.

    Ids are joined in blocks first; then a task reads a node's blocks one after the other, so it
    never holds all of them.
    """
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ends.groupBy("depth", "digest", F.floor(F.col("conv_id") / END_BLOCK).alias("block")).agg(joined.alias("ids"))
    pieces = pieces.repartition("depth", "digest").sortWithinPartitions("depth", "digest", "block")

    def hashed(batches):
        node, digest = None, None
        for batch in batches:
            found = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "digest", "ids"))):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        found.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_rows(found)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    return pieces.mapInArrow(hashed, "depth long, digest decimal(38,0), ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("depth", pa.int64()), ("digest", pa.decimal128(38, 0)), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id (a whole number), turn, role and text; other columns are ignored. Turns
    count in the order of ``turn``, null first; those of one number in the order of a hash of
    theirs. Null roles and texts are empty; rows without a conv_id belong to no conversation.
    ``conversations`` may name further ones, in its column conv_id, that have no turns.

    Returns conv_id (the smallest of the node's conversations), depth, parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children below, or itself), saved_tokens (bytes of text
    that its conversations repeat from here on) and ends_sha256 (of the ids that end here, in
    order, joined by commas).
    """
    screened = settled(_sketched(settled(beginnings(turns, conversations if conversations is not None else turns))))
    ends_here = F.col("depth") == F.col("length")
    local = screened.where("NOT shared")
    shared = screened.where("shared")

    groups = settled(shared.groupBy("depth", "digest").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.count_if(ends_here).alias("n_ends"), F.min("parent").alias("parent")
    ))
    # A text is repeated by all but a node's first conversation, and each leaf counts with its first one,
    # so both are sums over a node's conversations of what these have from here on.
    first = F.col("first") == F.col("conv_id")
    members = shared.join(groups.select("depth", "digest", "first", "n_convs", "n_ends"), ["depth", "digest"]).select(
        "conv_id", "depth", "digest",
        F.when(first, 0).otherwise(F.col("size")).alias("repeated"),
        (first & ends_here & (F.col("n_ends") == F.col("n_convs"))).cast("long").alias("leaf"),
    )
    single_ends = local.where(ends_here).select("conv_id", "depth", F.lit(None).alias("digest"), F.lit(0).alias("repeated"), F.lit(1).alias("leaf"))
    from_here = running_totals(members.union(single_ends), ["conv_id"], F.expr(f"-(depth div {TURN_BLOCK})"), [F.desc("depth")], {"saved": "repeated", "leaves": "leaf"})
    sums = from_here.where("digest IS NOT NULL").groupBy("depth", "digest").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    above = (F.col("depth") - 1).alias("depth")
    children = groups.where("depth > 0").select(above, "parent").union(local.where("parent_shared").select(above, "parent"))
    children = children.groupBy("depth", F.col("parent").alias("digest")).agg(F.count("*").alias("n_children"))
    parents = groups.select((F.col("depth") + 1).alias("depth"), F.col("digest").alias("parent"), F.col("first").alias("parent_first"))
    columns = lambda conv, parent, n, children, leaves, saved, ends: [
        F.col(conv).alias("conv_id"), "depth", parent.alias("parent_conv_id"),
        *[value.cast("long").alias(name) for value, name in ((n, "n_convs"), (children, "n_children"), (leaves, "n_leaves"), (saved, "saved_tokens"))],
        ends.alias("ends_sha256"),
    ]

    def parent_of(conv: str) -> Column:
        # A parent that wasn't grouped belongs to this conversation alone.
        return F.when(F.col("depth") > 0, F.coalesce("parent_first", conv))

    exact = groups.join(sums, ["depth", "digest"]).join(children, ["depth", "digest"], "left").join(_end_digests(shared.where(ends_here)), ["depth", "digest"], "left").join(parents, ["depth", "parent"], "left")
    exact = exact.select(*columns("first", parent_of("first"), F.col("n_convs"), F.coalesce("n_children", F.lit(0)), F.col("n_leaves"), F.col("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS))))

    ends = F.when(ends_here, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS)
    single = lambda rows, parent: rows.select(*columns("conv_id", parent, F.lit(1), (~ends_here).cast("int"), F.lit(1), F.lit(0), ends))
    below_shared = single(local.where("parent_shared").join(parents, ["depth", "parent"], "left"), parent_of("conv_id"))
    return exact.union(below_shared).union(single(local.where("NOT parent_shared"), F.col("conv_id")))
