"""How likely each text is under a language model learned from the corpus.

The model reads subword ids, mapped to 256 symbols: frequent ids have one of their own, others
share one. It predicts each symbol from those before it; an id's probability is its symbol's times
its own among that symbol's ids. A word's probability mixes that of its ids with its frequency.

Counts of words, ids and what follows what cover all training texts; they come from one table of
distinct words, so each word is spelled once. The attention weights learn from all training texts
too, where the data are: each task improves a copy on its part of the texts, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.llm import attention
from cartera.llm.attention import END, PAD, SYMBOLS
from cartera.llm.texts import stored, whole_text
from cartera.llm.tokens import LONGEST_WORD, parts, word_encoder

#: One text in so many is held out from all learning.
HELD_OUT = 10
ROUNDS, RATE = 3, 0.01
#: Words of at least this share of all tokens are sent to every task: a million at most.
COMMON = 1e-6
#: What stands for a text's end among its words; no word can be this.
TEXT_END = b"\n"
#: How much of a word's probability is its frequency in training texts; the rest is its subwords' by the attention model.
WORDS_SHARE = 0.6
#: Words with their counts that a task gathers before it passes them on, and words that it remembers the spelling of.
COUNTED_WORDS, SPELLED_WORDS = 1_500_000, 400_000
#: Symbols that several ids share: 16 for ids that begin a word and 16 for the others, by frequency.
SHARED = 32


def _words(part: pa.RecordBatch) -> tuple[pa.StringArray, np.ndarray]:
    """The words of a batch's texts in a row, and where each text's words end."""
    # Both functions leave all but ASCII as it is; white space at either end of a text gives an empty piece.
    split = pc.ascii_split_whitespace(pc.ascii_lower(part.column("text")))
    pieces = split.flatten()
    full = pc.not_equal(pieces, "")
    ends = np.cumsum(np.append(0, full.to_numpy(zero_copy_only=False)))[split.offsets.to_numpy()[1:]]
    return pieces.filter(full), ends


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the texts: word, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        summed = lambda: pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()
        for part in (part for batch in batches for part in parts(batch)):
            found = _words(part)[0].value_counts()
            held.append(pa.table({"word": found.field("values"), "n": found.field("counts")}))
            size += len(found)
            if size > COUNTED_WORDS:
                yield from summed()
                held, size = [], 0
        if held:
            yield from summed()

    return docs.select(whole_text(F.col("text")).alias("text")).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _tallied(table: DataFrame, size: int, tally) -> np.ndarray:
    """Sums of ``tally(batch)``, an array of ``size`` numbers, over all of a table."""

    def summed(batches):
        total = np.zeros(size)
        for batch in batches:
            total += tally(batch)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["i", "x"])

    rows = table.mapInArrow(summed, "i long, x double").groupBy("i").agg(F.sum("x").alias("x")).toArrow()
    total = np.zeros(size)
    total[rows.column("i").to_numpy()] = rows.column("x").to_numpy()
    return total


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch's words in a row, and where each word ends."""
    ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4")
    return ids, np.cumsum(pc.binary_length(batch.column("ids")).to_numpy() // 4)


class Vocabulary:
    """The symbol of each id, and the common logarithm of its probability among the symbol's ids."""

    def __init__(self, counts: np.ndarray, begins_word: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        single, rest = order[: SYMBOLS - 2 - SHARED], order[SYMBOLS - 2 - SHARED :]
        self.symbol = np.zeros(len(counts), np.uint8)
        self.symbol[single] = 1 + np.arange(len(single))
        level = np.minimum(np.log2(1 + np.arange(len(rest)) / 64), SHARED // 2 - 1).astype(np.int64)
        self.symbol[rest] = 1 + len(single) + level + SHARED // 2 * begins_word[rest]
        smooth = counts + 0.1
        self.among = np.log10(smooth / np.bincount(self.symbol, smooth, SYMBOLS)[self.symbol])


def following_table(pairs: np.ndarray, n_texts: int) -> np.ndarray:
    """Logarithms of how often each symbol follows each other one in running text.

    ``pairs`` counts them within words, with END before and after each word. Past a word's end
    comes another word's first symbol, or the text's end.
    """
    first, last = pairs[END].copy(), pairs[:, END].copy()
    first[END] = n_texts
    inner = pairs.copy()
    inner[:, END] = inner[END] = 0
    follows = inner + np.outer(last, first / max(1, first.sum()))
    follows[END] = first
    usual = follows.sum(0) + 0.5
    usual[PAD] = 1e-9
    follows += 5 * usual / usual.sum()
    return np.log(follows / follows.sum(1, keepdims=True)).astype("f4")


class Speller:
    """Words as symbols; remembers those it met, for all tasks of a worker that a broadcast brings it to.

    ``common`` has the number of occurrences of frequent words, and of a text's end.
    """

    def __init__(self, tokenizer_file: str, vocabulary: Vocabulary, common: Mapping[bytes, float]):
        self.tokenizer_file, self.vocabulary, self.common = tokenizer_file, vocabulary, common
        self.known: dict[bytes, tuple[bytes, float, float]] = {}

    def spell(self, tokens: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """For each word or end: its symbols, the logarithm of its ids' probability among them, and its count, NaN if it isn't common."""
        if len(self.known) > SPELLED_WORDS:
            self.known = {}
        new = set(tokens).difference(self.known)
        new.discard(TEXT_END)
        new = list(new)
        decoded = [word.decode() for word in new]
        ids = word_encoder(self.tokenizer_file).fresh_words(decoded)
        if new:
            own = np.frombuffer(b"".join([ids[key] for key in decoded]), "<u4")
            ends = np.cumsum([len(ids[key]) // 4 for key in decoded])
            symbols, starts = self.vocabulary.symbol[own].tobytes(), [0, *ends[:-1].tolist()]
            spelled = [symbols[a:b] for a, b in zip(starts, ends.tolist())]
            among = np.add.reduceat(self.vocabulary.among[own], starts).tolist()
            self.known.update(zip(new, zip(spelled, among, [self.common.get(word, np.nan) for word in new])))
        self.known[TEXT_END] = bytes([END]), 0.0, self.common.get(TEXT_END, 0.0)
        symbols, among, n = zip(*map(self.known.__getitem__, tokens)) if tokens else ((), (), ())
        for word in new:
            if len(word) > LONGEST_WORD:
                del self.known[word]
        return symbols, np.array(among, "f8"), np.array(n, "f8")


def _tokens(part: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of a batch with a text's end, which of them stands at each place of the texts, each text with its end, and where each text's places end."""
    words, ends = _words(part)
    coded = words.dictionary_encode()
    places = np.insert(coded.indices.to_numpy(), ends, len(coded.dictionary))
    return [*coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(), TEXT_END], places, ends + 1 + np.arange(len(ends))


def _joined(symbols: pa.LargeBinaryArray, ends: np.ndarray) -> list[bytes]:
    """Each text's symbols without its end; ``symbols`` is no slice of another array."""
    at = np.append(0, np.cumsum(pc.binary_length(symbols).to_numpy()))
    data = symbols.buffers()[2].to_pybytes()
    return [data[a:b] for a, b in zip(at[np.append(0, ends[:-1])].tolist(), at[ends - 1].tolist())]


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over the texts' symbols, and which text each belongs to."""
    laid = [attention.laid_out(text) for text in texts]
    n = np.array([len(text) // attention.BLOCK for text in laid])
    return *attention.windows(b"".join(laid), np.cumsum(n) - n), np.repeat(np.arange(len(n)), n - 1)


def train(texts: DataFrame, table: np.ndarray, rounds: int = ROUNDS, rate: float = RATE) -> np.ndarray:
    """Attention weights learned from the column ``symbols``, each task on its own rows.

    Every text is read in one round, by the number in its column ``turn``. After each round all
    tasks go on from their average, weighted by what they read.
    """
    weights = attention.initial_weights()
    for turn in range(rounds):

        def learned(batches, start=weights):
            trainer, n = attention.Trainer(start, table, rate), 0
            for batch in batches:
                read, wanted, _ = _blocks(batch.column("symbols").to_pylist())
                trainer.learn(read, wanted)
                n += len(read)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(start))), pa.array(trainer.weights * np.float64(n), pa.float64()), pa.array(np.full(len(start), n))], ["i", "x", "n"])

        mean = texts.where(F.col("turn") % rounds == turn).select("symbols").mapInArrow(learned, "i long, x double, n long").groupBy("i").agg((F.sum("x") / F.sum("n")).alias("x")).toArrow()
        if mean.num_rows:
            weights = np.zeros(len(weights), "f4")
            weights[mean.column("i").to_numpy()] = mean.column("x").to_numpy()
    return weights


def lm_scores(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The log probability of every text under a model learned from nine texts in ten.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input row: doc_id,
    held_out (decided by the id; such texts teach nothing), n_tokens (words and one end), n_known
    (those that occur in training texts), train_tokens, base_score (by word frequencies alone) and
    score (the model's), both common logarithms. A-Z are lower-cased, and any white space counts
    as one space. A null text is empty, and a null id counts as an empty one. The tokenizer file
    must be a byte-level one, readable under the same path on every executor.
    """
    share = lambda salt: F.crc32(F.concat(F.lit(salt), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"))
    held_out: Column = share("") % HELD_OUT == 0
    texts = docs.select("doc_id", whole_text(F.col("text")).alias("text"), held_out.alias("held_out"))
    taught = texts.where("NOT held_out")
    n_texts = taught.count()
    counts = stored(word_counts(taught), "words")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_tokens, n_distinct = words + n_texts, distinct + (n_texts > 0)

    def spelled(batches):
        for batch in batches:
            ids = word_encoder(tokenizer_file).fresh_words(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("n"), pa.array([ids[word] for word in batch.column("word").to_pylist()], pa.binary())], ["n", "ids"])

    def of_ids(batch):
        ids, ends = _ids(batch)
        return np.bincount(ids, np.repeat(batch.column("n").to_numpy(), np.diff(ends, prepend=0)), size)

    def of_pairs(batch):
        ids, ends = _ids(batch)
        n = np.diff(ends, prepend=0)
        symbols = np.insert(vocabulary.symbol[ids], ends - n, END)
        pairs = symbols.astype(np.int64) * SYMBOLS + np.append(symbols[1:], END)
        return np.bincount(pairs, np.repeat(batch.column("n").to_numpy(), n + 1), SYMBOLS**2)

    begins_word = word_encoder(tokenizer_file).spaced
    size = len(begins_word)
    spellings = stored(counts.mapInArrow(spelled, "n long, ids binary"), "spellings")
    vocabulary = Vocabulary(_tallied(spellings, size, of_ids), begins_word)
    table = following_table(_tallied(spellings, SYMBOLS**2, of_pairs).reshape(SYMBOLS, SYMBOLS), n_texts)

    context = docs.sparkSession.sparkContext
    without_counts = context.broadcast(Speller(tokenizer_file, vocabulary, {}))

    def in_symbols(batches):
        for part in (part for batch in batches for part in parts(batch)):
            tokens, places, ends = _tokens(part)
            symbols = pa.array(without_counts.value.spell(tokens)[0], pa.large_binary()).take(pa.array(places))
            yield pa.RecordBatch.from_arrays([part.column("turn"), pa.array(_joined(symbols, ends), pa.binary())], ["turn", "symbols"])

    turns = taught.select("text", share("trains ").alias("turn"))
    weights = train(stored(turns.mapInArrow(in_symbols, "turn long, symbols binary"), "symbols"), table)

    common = counts.where((F.col("n") >= COMMON * n_tokens) & (F.octet_length("word") <= LONGEST_WORD)).toArrow()
    common = dict(zip(common.column("word").cast(pa.binary()).to_pylist(), map(float, common.column("n").to_pylist()))) | {TEXT_END: float(n_texts)}
    model = context.broadcast((Speller(tokenizer_file, vocabulary, common), table, weights))
    smoothed = n_tokens + 0.1 * (n_distinct + 1)

    def scored(batches):
        speller, table, weights = model.value
        for part in (part for batch in batches for part in parts(batch)):
            tokens, places, ends = _tokens(part)
            symbols, among, n = speller.spell(tokens)
            symbols, among, n = pa.array(symbols, pa.large_binary()).take(pa.array(places)), among[places], n[places]
            read, wanted, _ = _blocks(_joined(symbols, ends))
            logs = attention.log_probabilities(weights, table, read, wanted)[wanted != PAD]
            sizes = pc.binary_length(symbols).to_numpy()
            spelled = np.add.reduceat(logs, np.cumsum(sizes) - sizes, dtype="f8") / np.log(10) + among
            text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            rare = np.isnan(n)
            added = lambda values: pa.array(np.bincount(text[~rare], values, len(ends)))
            own = np.flatnonzero(rare)
            starts = np.searchsorted(text[own], np.arange(len(ends) + 1))
            rare_words = pa.StructArray.from_arrays([pa.array(tokens, pa.binary()).take(pa.array(places[own])).cast(pa.string()), pa.array(spelled[own])], ["word", "spelled"])
            columns = {
                "row": part.column("row"), "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                "n_tokens": pa.array(np.diff(ends, prepend=0)),
                "common": added(n[~rare] > 0).cast(pa.int64()),
                "base": added(np.log10((n[~rare] + 0.1) / smoothed)),
                "score": added(np.logaddexp(np.log(np.maximum(WORDS_SHARE * n[~rare] / max(1, n_tokens), 1e-300)), np.log(10) * spelled[~rare] + np.log(1 - WORDS_SHARE)) / np.log(10)),
                "rare": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), rare_words),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.withColumn("row", F.monotonically_increasing_id())
    schema = f"row long, doc_id {kind}, held_out boolean, n_tokens long, common long, base double, score double, rare array<struct<word: string, spelled: double>>"
    rows = stored(rows.mapInArrow(scored, schema), "scores")
    # Words too rare to be sent to every task meet their counts in a join.
    n = F.coalesce("n", F.lit(0))
    by_count, by_spelling = F.log10(n * WORDS_SHARE / max(1, n_tokens)), F.col("spelled") + float(np.log10(1 - WORDS_SHARE))
    larger = F.greatest(by_count, by_spelling)
    mixed = F.when(n > 0, larger + F.log10(F.pow(F.lit(10.0), by_count - larger) + F.pow(F.lit(10.0), by_spelling - larger))).otherwise(by_spelling)
    rare = rows.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("found"), F.sum(F.log10((n + 0.1) / smoothed)).alias("rare_base"), F.sum(mixed).alias("rare_score")
    )
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("common") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
