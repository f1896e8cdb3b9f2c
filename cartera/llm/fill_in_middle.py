"""Documents rearranged so that a model learns to fill in a missing middle part.

A text is cut into prefix, middle and suffix between its units (runs of ASCII letters, and every
other character on its own), and the middle is moved to the end behind marks. Texts are handled
as UTF-8 bytes. Only characters of several bytes make a byte's place differ from a character's, so
only they are recorded, with the bytes they have in excess; everything between them is arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.llm.texts import whole_text
from cartera.llm.tokens import parts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many are rearranged, and how many of these have the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20


class ExcessIndex:
    """Where characters and bytes of a UTF-8 text part ways.

    ``places`` are the first bytes of the characters that have several, ``excess`` what each and
    all before it have beyond one byte.
    """

    def __init__(self, data: np.ndarray):
        self.places = np.flatnonzero(data >= 0xC0)
        lead = data[self.places]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        #: The same characters' places counted in characters.
        self.characters = self.places - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """Characters before each byte; a byte must be a character's first one or the end."""
        return places - self.excess[np.searchsorted(self.places, places)]

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        """Bytes before each character."""
        return characters + self.excess[np.searchsorted(self.characters, characters)]


def unit_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """The first byte of each unit of texts that follow each other in ``data``."""
    letter = ((data | 0x20) - np.uint8(97)) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[text_starts[text_starts < len(data)]] = True
    return np.flatnonzero(starts)


def _rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    text = batch.column("text").cast(pa.large_binary())
    data = np.frombuffer(b"".join(text.to_pylist()), np.uint8)
    ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    starts = np.append(unit_starts(data, begins), len(data))
    first = np.searchsorted(starts[:-1], begins)
    units = np.searchsorted(starts[:-1], ends) - first

    h1, h2, h3, h4 = (batch.column(f"h{k}").to_numpy(zero_copy_only=False) for k in (1, 2, 3, 4))
    cuts = np.sort([h1 % (units + 1), h2 % (units + 1)], axis=0)
    # A cut after the last unit is the text's end, which is where the next text starts.
    low, high = (np.where(cut == units, ends, starts[first + cut]) for cut in cuts)
    index = ExcessIndex(data)
    prefix_chars, middle_chars = (index.to_characters(b) - index.to_characters(a) for a, b in ((begins, low), (low, high)))

    marked = pc.match_substring_regex(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
    plain = (ends == begins) | marked | (h3 % 100 >= REARRANGED)
    suffix_first = h4 % 100 < SUFFIX_FIRST
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    whole, out, form = data.tobytes(), [], []
    for a, b, c, d, as_is, spm in zip(*(x.tolist() for x in (begins, low, high, ends, plain, suffix_first))):
        if as_is:
            out.append(whole[a:d])
        elif spm:
            out.append(b"".join((s, whole[c:d], p, whole[a:b], m, whole[b:c])))
        else:
            out.append(b"".join((p, whole[a:b], s, whole[c:d], m, whole[b:c])))
        form.append("plain" if as_is else "spm" if spm else "psm")
    counts = [pa.array(chars, mask=plain) for chars in (prefix_chars, middle_chars)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(units), pa.array(form), *counts, pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Each text with a part of it moved behind the rest: doc_id, n, form, prefix_chars, middle_chars, output.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input row. ``n`` counts
    the text's units, ``prefix_chars`` and ``middle_chars`` the characters of the first two parts.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: texts left as
    they are, as are empty and null ones and those that hold a mark. The id and ``seed`` alone
    decide where a text is cut and how it is arranged, so repeated rows come out alike; a null id
    counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    own = docs.select("doc_id", whole_text(F.col("text")).alias("text"), digest.alias("digest")).select("doc_id", "text", *numbers)

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_rearranged, parts(batch))

    kind = own.schema["doc_id"].dataType.simpleString()
    return own.mapInArrow(rearranged, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    middle = F.substring_index(output, MIDDLE, -1)
    rest = F.substring_index(output, MIDDLE, 1)
    between = lambda first, second: (F.substring_index(F.substring_index(rest, second, 1), first, -1), F.substring_index(rest, second, -1))
    prefix, suffix = between(PREFIX, SUFFIX)
    late_suffix, late_prefix = between(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output)
