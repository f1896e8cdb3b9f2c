"""Near-duplicate documents by SimHash, with no pair missed.

A document's 64-bit fingerprint has a bit set where most of its word shingles' hashes have
it. Fingerprints that differ in few bits are found by covering locality-sensitive hashing:
each table compares the bits under one mask, and the masks are built so that
whichever bits a pair differs in, one mask leaves them all out.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.llm.components import connected_components
from cartera.llm.texts import only_rows, settled

#: Words of a shingle and bits that near duplicates may differ in.
SHINGLE_WORDS, MOST_BITS = 3, 2
#: Fingerprints of one bucket that are compared pair by pair; larger buckets meet at midpoints.
PAIRED = 16

_LOWER = bytes(range(256)).lower()


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    Letters A-Z are lower-cased and ASCII white space parts the words. A text of fewer words than
    a shingle is one shingle. Shingles count as often as they occur.
    """
    word = (text or "").encode().translate(_LOWER).split()
    if not word:
        return 0
    shingles = zip(*[word[i:] for i in range(shingle_words)]) if len(word) >= shingle_words else [word]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # a long text is counted in pieces
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, print) for every row of ``docs``."""

    def hashed(batches):
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), prints], ["doc_id", "text_hash", "print"])

    own = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_hash"))
    return own.mapInArrow(hashed, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, text_hash long, print long")


def covering_masks(most_bits: int = MOST_BITS) -> list[int]:
    """Masks of which one, for any ``most_bits`` positions, has none of them.

    Position i gets a non-zero vector of ``most_bits + 1`` bits, mask v the positions whose vector has an
    odd number of bits in common with v. So many positions can't span all vectors, so some v is
    even with each.
    """
    n = (1 << (most_bits + 1)) - 1
    return [sum(1 << i for i in range(64) if (((i % n) + 1) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links between distinct fingerprints: (a, b), enough to connect all that differ in
    at most ``most_bits`` bits, and no other.

    In a bucket of few fingerprints every pair is compared. In a larger one each fingerprint goes to all
    points half the distance away, where close ones meet: there all are linked to one, so
    the work grows with the number of fingerprints and not with that of pairs.
    """
    masks = [_signed(m) for m in covering_masks(most_bits)]
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(masks)])
    buckets = prints.select("print", F.inline(tables))
    sizes = buckets.groupBy(F.col("t").alias("bt"), F.col("key").alias("bkey")).count().where("count > 1")
    shared = settled(buckets.join(sizes, (F.col("t") == F.col("bt")) & (F.col("key") == F.col("bkey"))).select("t", "key", "print", "count"))

    few = shared.where(F.col("count") <= PAIRED)
    other = few.select(F.col("t").alias("t2"), F.col("key").alias("key2"), F.col("print").alias("b"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("b"))) <= most_bits
    pairs = few.join(other, (F.col("t") == F.col("t2")) & (F.col("key") == F.col("key2")) & (F.col("print") < F.col("b")) & near).select(F.col("print").alias("a"), "b")

    flips = [(len(c), _signed(sum(1 << i for i in c))) for n in range((most_bits + 1) // 2 + 1) for c in combinations(range(64), n)]
    moves = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(m).alias("flip")) for n, m in flips])
    points = shared.where(F.col("count") > PAIRED).select("print").distinct().select("print", F.inline(moves))
    points = points.select(F.col("print").bitwiseXOR(F.col("flip")).alias("point"), "n", "print")
    middle = points.where(F.col("n") <= most_bits // 2).groupBy(F.col("point").alias("p")).agg(F.min("print").alias("a"))
    met = points.join(middle, F.col("point") == F.col("p")).where("a <> print").select("a", F.col("print").alias("b"))
    return pairs.union(met).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Groups the documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: doc_id,
    fingerprint (16 hexadecimal digits), component_id, the smallest id of its group, text_hash and kept. Null and
    blank texts have fingerprint 0 and are linked like any other. A null id is never the smallest, unless alone.
    ``kept`` is true for one text of each group, of the smallest id; rows equal in id and text share it.
    """
    printed = settled(fingerprints(docs, shingle_words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash"))
    firsts = settled(printed.groupBy("print").agg(first.alias("first")))
    groups = connected_components(near_links(firsts.select("print"), most_bits))
    joined = firsts.join(groups, F.col("print") == F.col("node"), "left").withColumn("group", F.coalesce("component", "print"))
    smallest = joined.groupBy(F.col("group").alias("of")).agg(F.min("first").alias("stays"))
    named = joined.join(smallest, F.col("group") == F.col("of")).select(F.col("print").alias("by"), "stays")
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    kept = F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("text_hash") == F.col("stays.text_hash"))
    return printed.join(named, F.col("print") == F.col("by")).select(
        "doc_id", digits.alias("fingerprint"), F.col("stays.doc_id").alias("component_id"), "text_hash", kept.alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest id, also where ids repeat."""
    kept = settled(near_duplicates(docs, shingle_words, most_bits).where("kept").select("doc_id", "text_hash"))
    alike = kept.groupBy("doc_id", "text_hash").count().where("count > 1")
    return only_rows(docs, kept, F.struct("doc_id", F.xxhash64("text")), once=not alike.isEmpty())
