"""Removal of word passages that occur earlier in the corpus.

The corpus is a de Bruijn graph whose edges are windows of 20 words. Only an edge with two
places or more matters. To find these without moving every window, each window is
represented by its least 5-word hash, its anchor: equal windows have equal anchors, and an
anchor serves some eight windows. Windows whose anchor has a single place are passed over; the
others are joined by their content, and all places but the first are repeats. Runs of
repeats along a document are compacted to spans, which the source text then loses.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartera.llm.texts import settled, stored

#: Words of a window that must not occur again, and of an anchor within it.
WINDOW_WORDS, ANCHOR_WORDS = 20, 5

_ODD = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(word: np.ndarray, n: int, base: int = _ODD) -> np.ndarray:
    """A hash of each run of n words, from the words' own hashes."""
    total = np.zeros(max(len(word) - n + 1, 0), np.uint64)
    for k in range(n):
        total += word[k : k + len(total)] * np.uint64(pow(base, k, 1 << 64))
    return _mixed(total)


def anchors(word: np.ndarray, n: int = WINDOW_WORDS, k: int = ANCHOR_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each window its anchor's hash, and the place of that anchor (the leftmost of equals)."""
    least = window_hashes(word, k)
    place = np.arange(len(least))
    width, todo = 1, n - k + 1
    while width < todo:  # the least of twice as many each time; the last step overlaps
        step = min(width, todo - width)
        later = least[step:] < least[: len(least) - step]
        place = np.where(later, place[step:], place[: len(place) - step])
        least = np.where(later, least[step:], least[: len(least) - step])
        width += step
    return least, place


def _word_hashes(text: str | None) -> np.ndarray:
    word = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, word), np.uint64, len(word))


def _anchors_of(batches):
    for batch in batches:
        place, found = [], []
        for doc, text in zip(batch.column("place").to_pylist(), batch.column("text")):
            word = _word_hashes(text.as_py())
            if len(word) >= WINDOW_WORDS:
                least, at = anchors(word)
                own, places = np.unique(least[np.flatnonzero(np.diff(at, prepend=-1))].view(np.int64), return_counts=True)
                found.append(np.repeat(own, np.minimum(places, 2)))  # two places are enough to share it
                place.append(np.full(len(found[-1]), doc, np.int64))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(place))], ["anchor", "place"])


def _windows_of(batches):
    """Windows with a shared anchor: their hash, the document, and start and a second hash as one number.

    Of equal windows in one batch, only the first is left to be compared; the others come as runs of
    ``known`` repeats. So even a passage of very many documents has few rows.
    """
    for batch in batches:
        doc, start, hashes, check = [], [], [], []
        for place, text, shared in zip(batch.column("place").to_pylist(), batch.column("text"), batch.column("shared")):
            if not shared.is_valid:
                continue
            word = _word_hashes(text.as_py())
            at = np.flatnonzero(np.isin(anchors(word)[0].view(np.int64), shared.values.to_numpy()))
            doc.append(np.full(len(at), place, np.int64))
            start.append(at)
            hashes.append(window_hashes(word, WINDOW_WORDS)[at])
            check.append(window_hashes(word, WINDOW_WORDS, _ODD ^ 0xFF0)[at] >> np.uint64(33))
        if not doc:
            continue
        doc, start, hashes, check = map(np.concatenate, (doc, start, hashes, check))
        by = np.lexsort((start, doc, check, hashes))
        same = (np.diff(hashes[by], prepend=~hashes[by[:1]]) == 0) & (np.diff(check[by], prepend=check[by[:1]]) == 0)
        again = np.zeros(len(doc), bool)
        again[by[same]] = True
        one = ~again
        columns = [hashes[one], doc[one], start[one] << 32 | check[one].astype(np.int64), np.zeros(one.sum(), np.int64)]
        if again.any():
            d, s = doc[again], start[again]
            head = np.flatnonzero((np.diff(d, prepend=d[0]) != 0) | (np.diff(s, prepend=-2) != 1))
            run = np.diff(head, append=len(d))
            known = [_mixed((d[head] ^ s[head] << 40).view(np.uint64)), d[head], s[head] << 32, run]
            columns = [np.concatenate(pair) for pair in zip(columns, known)]
        columns[0] = columns[0].view(np.int64)
        for i in range(0, len(columns[0]), 1 << 17):
            yield pa.RecordBatch.from_arrays([pa.array(c[i : i + (1 << 17)]) for c in columns], ["window", "place", "at", "known"])


def _placed(docs: DataFrame) -> DataFrame:
    """(place, doc_id, text), where ``place`` orders the documents: the id itself where ids are whole numbers that
    don't repeat, else a number in order of the ids."""
    own = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    whole = own.schema["doc_id"].dataType.simpleString() in ("int", "bigint")
    if whole and own.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return own.select(F.col("doc_id").cast("long").alias("place"), "doc_id", "text")
    return settled(own.orderBy(F.col("doc_id").asc_nulls_last(), "text").select(F.monotonically_increasing_id().alias("place"), "doc_id", "text"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Repeated windows of each document: (place, spans), a span being ``start << 32 | windows in a row``."""
    found = texts.mapInArrow(_anchors_of, "anchor long, place long")
    # As a table of its own, so that Spark can split the tasks of an anchor that very many documents have.
    often = stored(found.groupBy(F.col("anchor").alias("a")).count().where("count > 1").select("a"), "shared-anchors")
    shared = found.join(often, F.col("anchor") == F.col("a")).groupBy(F.col("place").alias("p")).agg(F.collect_set("anchor").alias("shared"))
    # With the same columns as the last join of without_repeats, so that the texts are shuffled once.
    windows = texts.join(shared, F.col("place") == F.col("p"), "left").select("place", "doc_id", "text", "shared").mapInArrow(_windows_of, "window long, place long, at long, known long")
    same = Window.partitionBy("window", F.col("at").bitwiseAND((1 << 32) - 1)).orderBy("place", "at")
    repeats = windows.withColumn("nth", F.row_number().over(same)).where("nth > 1 or known > 0")
    span = F.shiftleft(F.shiftright("at", 32), 32).bitwiseOR(F.greatest(F.col("known"), F.lit(1)))
    return repeats.groupBy(F.col("place").alias("p")).agg(F.collect_list(span).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the words that a repeated window covers: doc_id, n_words, n_removed and
    text, the words kept, joined by single spaces.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input row. A window of 20 words is repeated
    if its words also start earlier: in a document of smaller id or earlier in the same one. All
    windows are judged on the input. Null texts have no words. Null ids come last; rows with equal ids
    are documents of their own, in order of their texts.
    """

    def cut(batches):
        for batch in batches:
            total, removed, texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                word = (text.as_py() or "").encode().split()
                change = np.zeros(len(word) + 1, np.int64)
                if spans.is_valid:
                    span = spans.values.to_numpy()
                    start, run = span >> 32, span & ((1 << 32) - 1)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + run + WINDOW_WORDS - 1, -1)
                covered = np.cumsum(change[:-1]) > 0
                total.append(len(word))
                removed.append(int(covered.sum()))
                texts.append(b" ".join([w for w, c in zip(word, covered.tolist()) if not c] if removed[-1] else word).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    texts = _placed(docs)
    joined = texts.join(repeated_spans(texts), F.col("place") == F.col("p"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {joined.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string")
