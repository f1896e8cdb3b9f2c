"""Token ids of whole texts from a tokenizer file, word by word."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The last space before a word. No token of a tokenizer that parts texts into words reaches over it.
BEFORE_WORD = re.compile(r" (?=\S)")
#: Words whose ids a worker remembers before it forgets those not met since as many words ago, and the longest of them: some 150 MB.
REMEMBERED_WORDS, LONGEST_WORD = 400_000, 64
#: Bytes of text that are encoded together, about.
PART_BYTES = 1 << 22


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``PART_BYTES`` of text; a longer text ends its part."""
    size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(size) - size) // PART_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


class WordEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens added, but each known word once.

    For tokenizers with a pre-tokenizer that parts words at spaces, as byte-level and word-end BPE have.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Byte-level tokenizers mark the tokens that begin with a space.
        marks_spaces = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0].startswith("Ġ")
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.spaced = np.array([t.startswith("Ġ") for t in tokens]) if marks_spaces else None
        # An added token parts a text before all other steps, so what stands between two is encoded as on its own.
        added = self.tokenizer.get_added_tokens_decoder().items()
        self.parting = next(((i, t.content) for i, t in added if not (t.lstrip or t.rstrip or t.single_word or t.normalized)), None)

    def fresh(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, little-endian unsigned 32-bit, from the tokenizer itself."""
        if len(texts) < 2 or not self.parting:
            return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        # One text costs far less than many short ones.
        mark_id, mark = self.parting
        ids = self._joined(mark.join(texts))
        ends = np.flatnonzero(ids == mark_id)
        if len(ends) == len(texts) - 1:
            return _cut(ids, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)])
        half = len(texts) // 2  # a text holds the mark itself
        return self.fresh(texts[:half]) + self.fresh(texts[half:])

    def fresh_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words, each with a space before it."""
        found = {}
        if self.spaced is not None and (plain := [word for word in words if " " not in word]):
            ids = self._joined(" " + " ".join(plain))
            starts = np.flatnonzero(self.spaced[ids]).tolist()
            if len(starts) == len(plain):
                found = dict(zip(plain, _cut(ids, starts, [*starts[1:], len(ids)])))
        others = [word for word in words if word not in found]
        return found | dict(zip(others, self.fresh([" " + word for word in others])))

    def _joined(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode_column(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(texts, " ")
        coded, firsts = words.flatten().dictionary_encode(), words.offsets.to_numpy()[:-1]
        spelled = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # A space before a space or at the end doesn't begin a word; texts with such need the exact, slower way.
        no_word = np.array([not word or word[0].isspace() for word in spelled], bool)
        odd = no_word[coded.indices.to_numpy()]
        odd[firsts] = False
        if odd.any():
            rows = np.unique(np.searchsorted(firsts, np.flatnonzero(odd), "right") - 1)
            order = np.arange(len(texts))
            order[rows] = len(texts) + np.arange(len(rows))
            parted = pa.array([BEFORE_WORD.split(text) for text in texts.take(pa.array(rows)).to_pylist()], words.type)
            words = pa.concat_arrays([words, parted]).take(pa.array(order))
            coded, firsts = words.flatten().dictionary_encode(), words.offsets.to_numpy()[:-1]
            spelled = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        index = coded.indices.to_numpy().copy()
        first_words, index_of_first = np.unique(index[firsts], return_inverse=True)
        index[firsts] = len(spelled) + index_of_first
        ids = self._of_words(spelled) + self.fresh([spelled[i] for i in first_words.tolist()])
        found = pa.array(ids, pa.large_binary()).take(pa.array(index))
        ends = np.frombuffer(found.buffers()[1], np.int64)[words.offsets.to_numpy()[1:]] // 4
        return np.frombuffer(found.buffers()[2] or b"", "<u4", ends[-1] if len(ends) else 0), ends

    def _of_words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, each with a space before it; none for what begins with white space."""
        ids = list(map(self.known.get, words))
        new = {}
        for place in (i for i, own in enumerate(ids) if own is None):
            word = words[place]
            ids[place] = b"" if not word or word[0].isspace() else self.older.get(word)
            if ids[place]:
                self.known[word] = ids[place]
            elif ids[place] is None:
                new[word] = place
        for word, own in self.fresh_words(list(new)).items():
            ids[new[word]] = own
            if len(word) <= LONGEST_WORD:
                self.known[word] = own
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        return ids

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, little-endian unsigned 32-bit."""
        ids, ends = self.encode_column(pa.array(texts, pa.string()))
        return _cut(ids, [0, *ends[:-1].tolist()], ends.tolist())

    def encode(self, text: str) -> bytes:
        """The ids of a text, little-endian unsigned 32-bit."""
        return self.encode_all([text])[0]


def _cut(ids: np.ndarray, starts: list[int], ends: list[int]) -> list[bytes]:
    data = ids.tobytes()
    return [data[4 * a : 4 * b] for a, b in zip(starts, ends)]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each file and Python worker, which keeps what it knows between tasks."""
    return WordEncoder(tokenizer_file)
