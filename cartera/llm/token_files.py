"""Token files: the ids of all documents, in order, compressed with a grammar.

A file's rows are blocks of about a million ids. In each block, Re-Pair replaces frequent pairs of
neighbours by new symbols, again and again, until no rule saves room. The rules and the number of
ids each stands for are stored with it, so any one document can be decoded without the others.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartera.llm.tokens import parts, word_encoder

#: Id that ends each document.
END_ID = 2
#: Ids of a block, about: a document is never divided.
BLOCK_IDS = 1 << 20
#: Places at which a rule saves more room than it takes itself.
LEAST_PLACES = 3
#: Spreads pairs over the numbers of 64 bits.
_ODD = np.uint64(0x9E3779B97F4A7C15)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (one row for each, of two symbols) and the documents' ends among the symbols.

    ``ends`` has the position after each document's last id. No rule reaches over an end. The first
    rule's symbol is one more than the largest id; a rule is made of ids and earlier rules.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[ends - 1] = True
    new = int(symbols.max()) + 1
    rules = []
    # How often the pair that begins at a place occurs. After a round only pairs with a new symbol are counted
    # again, so other counts may be too high; a rule is made by the places it really gets.
    often = np.zeros(len(symbols), np.uint32)
    counted = -1
    while True:
        if (most := int(often.max())) < LEAST_PLACES:
            # Places that lost to a pair that got no rule are found by counting all again.
            if counted == len(rules):
                break
            counted = len(rules)
            _count(symbols, often, np.flatnonzero(~last))
            continue
        at = np.flatnonzero(often >= max(LEAST_PLACES, most // 4))
        pair = _pairs(symbols, at)
        free = _without_overlaps(at, often[at], pair)
        at, pair = at[free], pair[free]
        order = np.argsort(pair, kind="stable")
        starts = np.flatnonzero(np.diff(pair[order], prepend=~pair[order[:1]]))
        places = np.diff(starts, append=len(order))
        pays = places >= LEAST_PLACES
        rule = np.empty(len(at), np.int64)
        rule[order] = np.repeat(np.where(pays, np.cumsum(pays) - 1, -1), places)
        often[at] = 0
        at, rule = at[rule >= 0], rule[rule >= 0]
        if not len(at):
            continue
        example = np.empty(pays.sum(), np.int64)
        example[rule] = at
        rules.append(np.stack([symbols[example], symbols[example + 1]], axis=1))
        symbols[at] = new + rule
        last[at] |= last[at + 1]
        new += len(example)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last, often = symbols[keep], last[keep], often[keep]
        at -= np.arange(len(at))
        around = np.concatenate([at, at[np.diff(at, prepend=0) > 1] - 1])
        often[around] = 0
        _count(symbols, often, around[~last[around]])
    return symbols, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), np.flatnonzero(last) + 1


def _pairs(symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The pairs that begin at these places, each kind as one number in no order that texts follow."""
    return (symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]) * _ODD


def _count(symbols: np.ndarray, often: np.ndarray, at: np.ndarray) -> None:
    """Notes for each place how often its pair occurs among these; a few that share a slot seem more frequent."""
    slot = (_pairs(symbols, at) >> np.uint64(63 - len(at).bit_length())).astype(np.int64)
    often[at] = np.bincount(slot)[slot] if len(at) else 0


def _without_overlaps(at: np.ndarray, often: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Which places to replace: of two that overlap the more frequent pair, in a row of one pair every second."""
    near = np.diff(at) == 1
    same = near & (pair[1:] == pair[:-1])
    behind = (often[1:] < often[:-1]) | (often[1:] == often[:-1]) & (pair[1:] < pair[:-1])
    free = np.ones(len(at), bool)
    free[1:] &= ~(near & ~same & behind)
    free[:-1] &= ~(near & ~same & ~behind)
    place = np.arange(len(at))
    row = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), place, 0))
    return free & ((place - row) % 2 == 0)


def expansion_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule stands for."""
    length = [1] * first
    for a, b in rules.tolist():
        length.append(length[a] + length[b])
    return np.array(length[first:], np.int64)


def _sizes(symbols: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    sizes = np.ones(len(symbols), np.int64)
    ruled = symbols >= first
    sizes[ruled] = lengths[symbols[ruled] - first]
    return sizes


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The ids that the symbols, all or some of a block, stand for."""
    sizes = _sizes(symbols, lengths, first)
    ids = np.empty(sizes.sum(), np.uint32)
    at = np.cumsum(sizes) - sizes
    while len(symbols):
        ruled = symbols >= first
        ids[at[~ruled]] = symbols[~ruled]
        left, right = rules[symbols[ruled] - first].T
        at = at[ruled]
        at = np.concatenate([at, at + _sizes(left, lengths, first)])
        symbols = np.concatenate([left, right])
    return ids


def packed(values: np.ndarray, bits: int) -> bytes:
    """The numbers in ``bits`` bits each."""
    piece = 1 << 16  # a multiple of 8, so that pieces end with a byte
    wide = (values[i : i + piece].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(values), piece))
    return b"".join(np.packbits(np.unpackbits(w, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes() for w in wide)


def unpacked(data: bytes, bits: int, n: int) -> np.ndarray:
    """The ``n`` numbers that ``packed`` made these bytes of."""
    out, piece = np.empty(n, np.uint32), 1 << 16
    for i in range(0, n, piece):
        own = min(piece, n - i)
        wide = np.zeros((own, 32), np.uint8)
        wide[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8, -(-own * bits // 8), i * bits // 8), count=own * bits, bitorder="little").reshape(own, bits)
        out[i : i + own] = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()
    return out


_FILE = "shard int, block int, doc_ids array<{id}>, n_ids array<long>, first_rule long, n_rules long, n_symbols long, length_bits int, rules binary, rule_lengths binary, symbols binary"


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encodes the texts and writes their ids to a new folder, in ascending order of ``doc_id``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null ids come first; rows with equal ids keep
    no set order. A null text is empty, so its document is the end id alone. An empty table
    gives a file without blocks. The tokenizer file must be readable under the same path on every executor.
    """

    def blocks(batches):
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        names, coded, size, n = [], [], 0, 0
        for part in (part for batch in batches for part in parts(batch)):
            id_type = part.schema.field("doc_id").type
            ids = encoder.encode_all([text or "" for text in part.column("text").to_pylist()])
            for name, own in zip(part.column("doc_id").to_pylist(), ids):
                names.append(name)
                coded.append(own + end)
                size += len(coded[-1]) // 4
                if size >= BLOCK_IDS:
                    yield _block(shard, n, names, coded, id_type)
                    names, coded, size, n = [], [], 0, n + 1
        if names:
            yield _block(shard, n, names, coded, id_type)

    own = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = own.schema["doc_id"].dataType.simpleString()
    ordered = own.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _FILE.format(id=kind)).write.parquet(path)


def _block(shard: int, n: int, names: list, coded: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(coded), "<u4")
    sizes = np.array([len(own) // 4 for own in coded])
    symbols, rules, _ = compress(ids, np.cumsum(sizes))
    first = int(ids.max()) + 1
    lengths = expansion_lengths(rules, first)
    bits, length_bits = (first + len(rules)).bit_length(), int(lengths.max(initial=1)).bit_length()
    long = lambda value: pa.array([value], pa.int64())
    columns = {
        "shard": pa.array([shard], pa.int32()), "block": pa.array([n], pa.int32()), "doc_ids": pa.array([names], pa.list_(id_type)), "n_ids": pa.array([sizes], pa.list_(pa.int64())),
        "first_rule": long(first), "n_rules": long(len(rules)), "n_symbols": long(len(symbols)), "length_bits": pa.array([length_bits], pa.int32()),
        "rules": pa.array([packed(rules.ravel(), bits)]), "rule_lengths": pa.array([packed(lengths, length_bits)]), "symbols": pa.array([packed(symbols, bits)]),
    }
    return pa.RecordBatch.from_pydict(columns)


def block_symbols(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, rules, the rules' lengths and the first rule's symbol of a row of a token file."""
    first, n = block["first_rule"], block["n_rules"]
    bits = (first + n).bit_length()
    return unpacked(block["symbols"], bits, block["n_symbols"]), unpacked(block["rules"], bits, 2 * n).reshape(-1, 2), unpacked(block["rule_lengths"], block["length_bits"], n), first


def ids_between(block: dict, start: int, stop: int) -> np.ndarray:
    """The ids of a block from place ``start`` to before ``stop``, decoding only the symbols that hold them."""
    symbols, rules, lengths, first = block_symbols(block)
    ends = np.cumsum(_sizes(symbols, lengths, first))
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = start - (ends[a - 1] if a else 0)
    return expand(symbols[a:b], rules, lengths, first)[skipped : skipped + stop - start]


def document_ids(block: dict, place: int) -> np.ndarray:
    """The ids of one document of a block, decoding no other."""
    start = sum(block["n_ids"][:place])
    return ids_between(block, start, start + block["n_ids"][place])


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """What a token file holds of each document: doc_id, start (ids before it), n_tokens and
    ids_crc32 (of its little-endian unsigned 32-bit ids), the end id included."""
    file = spark.read.parquet(path)
    kind = file.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = expand(*block_symbols(block)).astype("<u4")
                ends = np.cumsum(block["n_ids"])
                starts = ends - block["n_ids"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["shard"]] * n, pa.int32()), pa.array([block["block"]] * n, pa.int32()), pa.array(block["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                        pa.array(starts, pa.int64()), pa.array(block["n_ids"], pa.int64()), pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                    ],
                    ["shard", "block", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    read = file.mapInArrow(documents, f"shard int, block int, doc_id {kind}, offset long, n_tokens long, ids_crc32 long")
    # Ids before each block: first summed by shard, so that no task sees more than a row for each shard.
    sizes = file.select("shard", "block", F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size")).select(F.col("shard").alias("s"), before(Window.orderBy("shard")).alias("shard_start"))
    starts = sizes.select(F.col("shard").alias("s"), F.col("block").alias("b"), before(Window.partitionBy("shard").orderBy("block")).alias("block_start")).join(shards, "s")
    joined = read.join(starts, (F.col("shard") == F.col("s")) & (F.col("block") == F.col("b")))
    return joined.select("doc_id", (F.col("shard_start") + F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
