"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its own words say so, so equal passages give equal chunks
wherever they stand. Each chunk gets an 8-byte identifier; documents are equal when
their ordered lists of identifiers are. Only these lists are shuffled, never a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.llm.texts import WHITE_SPACE, once, only_rows, settled, whole_text

#: Words in a chunk, on average.
CHUNK_WORDS = 64


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; empty for null."""
    return F.regexp_replace(whole_text(text), WHITE_SPACE, " ")


def chunks(text: Column, mean_words: int = CHUNK_WORDS) -> Column:
    """Cuts a normalised text into chunks; joined by a space they give the text again.

    A word starts a chunk when the hash of it and the word before it falls on one of
    ``mean_words`` values. A text without spaces is a single chunk.
    """

    def cut(word: Column) -> Column:
        starts = F.filter(
            F.transform(word, lambda w, i: F.when((i == 0) | (F.pmod(F.xxhash64(F.get(word, i - 1), w), F.lit(mean_words)) == 0), i).otherwise(-1)),
            lambda i: i >= 0,
        )
        piece = lambda start: lambda s, k: F.array_join(F.slice(word, s + 1, F.coalesce(F.get(start, k + 1), F.size(word)) - s), " ")
        return once(starts, lambda start: F.transform(start, piece(start)))

    return once(F.split(text, " "), cut)


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """One row per input row: row, doc_id, text_sha256 and its recipe, the chunks' identifiers.

    A digest beside each identifier tells whether two different chunks share it.
    """
    text = F.col("text")
    identified = lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.md5(c)).alias("digest"))
    made = docs.select("doc_id", normalised(text).alias("text")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2(text, 256).alias("text_sha256"),
        F.transform(chunks(text), identified).alias("chunks"),
    )
    return settled(made.select("row", "doc_id", "text_sha256", F.col("chunks.id").alias("recipe"), F.col("chunks.digest").alias("digests")))


def shared_identifiers(recipes: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one chunk: about n²/2⁶⁵ of n distinct chunks."""
    pairs = recipes.select(F.explode(F.arrays_zip("recipe", "digests")).alias("c")).select("c.recipe", "c.digests").distinct()
    return pairs.groupBy(F.col("recipe").alias("id")).count().where("count > 1").select("id")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups the documents whose texts are equal up to the kind and length of white space.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: doc_id, keep_id (the smallest id of its group, null only if it has no other),
    group_size, kept and text_sha256 (of the normalised text). One row of each group is
    kept, also where ids repeat. Null texts equal empty ones.
    """
    recipes = chunk_recipes(docs)
    # A recipe with an identifier that two chunks share doesn't prove equality: the text's digest must agree too.
    shared = shared_identifiers(recipes).agg(F.collect_list("id")).scalar()
    proof = F.when(F.arrays_overlap("recipe", shared), F.col("text_sha256")).otherwise("")
    proven = recipes.select("row", "doc_id", "text_sha256", "recipe", proof.alias("proof"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))
    groups = proven.groupBy(F.col("recipe").alias("of"), F.col("proof").alias("by")).agg(first.alias("first"), F.count("*").alias("group_size"))
    return proven.join(groups, (F.col("recipe") == F.col("of")) & (F.col("proof") == F.col("by"))).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, also where ids repeat."""
    found = exact_duplicates(docs)
    # Rows equal in id and text can't be told apart, so where the row that stays is one of them, all but one go.
    alike = found.where("group_size > 1 and doc_id <=> keep_id").groupBy("doc_id", "text_sha256").count().where("count > 1")
    kept = found.where("kept").select("doc_id", "text_sha256")
    return only_rows(docs, kept, F.struct("doc_id", F.sha2(normalised(F.col("text")), 256)), once=not alike.isEmpty())
