"""BPE encoding and decoding that reuses the chunks documents share.

A rolling hash of the text cuts it into chunks, so shared passages give equal chunks.
A worker encodes each chunk once and remembers its ids. Where two chunks meet, the
words on both sides are encoded together; if that differs from the chunks' own ids, they are
encoded again as one, until all joins agree with the whole text's encoding.

The ids of a chunk take more room than its text, so remembered chunks stay with the
worker; sharing them between executors would move more data than it saves work.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartera.llm.tokens import BEFORE_WORD, WordEncoder, parts, word_encoder

#: Words in a chunk, on average.
CHUNK_WORDS = 64
#: Chunks and joins that a worker remembers: some 70 MB.
REMEMBERED_CHUNKS, REMEMBERED_JOINS = 60_000, 100_000


def chunks(text: str, mean_words: int = CHUNK_WORDS) -> list[str]:
    """Cuts a text before spaces at which the hash of the last eight bytes falls on one of ``mean_words`` values."""
    data = text.encode()
    if len(data) < 9:
        return [text]
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    spaces = spaces[spaces >= 8]
    window = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[spaces - 8]
    hashed = (window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    cuts = [0, *spaces[hashed % np.uint64(mean_words) == 0].tolist(), len(data)]
    return [data[a:b].decode() for a, b in zip(cuts, cuts[1:])]


class ChunkEncoder:
    """Encodes texts chunk by chunk, each known chunk once."""

    def __init__(self, words: WordEncoder, mean_words: int = CHUNK_WORDS):
        self.words, self.mean_words = words, mean_words
        self.known: dict[bytes, bytes] = {}
        self.joins: dict[tuple[str, str], bool] = {}

    def agree(self, pieces: list[list[str]]) -> list[list[bool]]:
        """For each place where two chunks of a text meet, whether the words there have the same ids together as apart."""
        word_before = lambda chunk: " " + BEFORE_WORD.split(chunk[-200:])[-1]
        word_after = lambda chunk: " " + BEFORE_WORD.split(chunk[1:201], maxsplit=1)[0]
        ends = [[(word_before(left), word_after(right)) for left, right in zip(own, own[1:])] for own in pieces]
        if len(self.joins) >= REMEMBERED_JOINS:
            self.joins.clear()
        new = list(set().union(*ends).difference(self.joins))
        apart = self.words.encode_all([word for join in new for word in join])
        together = self.words.fresh([left + right for left, right in new])
        self.joins.update((join, left + right == whole) for join, left, right, whole in zip(new, apart[::2], apart[1::2], together))
        return [[self.joins[join] for join in own] for own in ends]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, little-endian unsigned 32-bit."""
        pieces = [chunks(text, self.mean_words) for text in texts]
        keys, new = [], {}
        for (first, *others), agreed in zip(pieces, self.agree(pieces)):
            joined = [first]
            for chunk, same in zip(others, agreed):
                if same:
                    joined.append(chunk)
                else:
                    joined[-1] += chunk
            keys.append([hashlib.blake2b(part.encode(), digest_size=16).digest() for part in joined])
            new.update((key, part) for key, part in zip(keys[-1], joined) if key not in self.known)
        fresh = dict(zip(new, self.words.encode_all(list(new.values()))))
        ids = [b"".join([fresh[key] if key in fresh else self.known[key] for key in own]) for own in keys]
        if len(self.known) >= REMEMBERED_CHUNKS:
            self.known.clear()
        # Very long chunks are rare, and would take too much room.
        self.known.update((key, own) for key, own in fresh.items() if len(own) <= 16 * self.mean_words * 4)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, little-endian unsigned 32-bit."""
        return self.encode_all([text])[0]


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    return ChunkEncoder(word_encoder(tokenizer_file))


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every text and the text they decode to: doc_id, ids and decoded.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input row. ``ids`` is
    binary, little-endian unsigned 32-bit. A null or empty text has no ids and decodes to an empty text. The
    tokenizer file must be readable under the same path on every executor.
    """

    def coded(batches):
        encoder = chunk_encoder(tokenizer_file)
        decode = encoder.words.tokenizer.decode
        for part in (part for batch in batches for part in parts(batch)):
            ids = encoder.encode_all([text or "" for text in part.column("text").to_pylist()])
            decoded = [decode(np.frombuffer(i, "<u4").tolist(), skip_special_tokens=False) for i in ids]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    own = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return own.mapInArrow(coded, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
