"""Results of the text operators against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartera.llm import chunk_codec, exact_dedup, quality_rules, simhash, substring_dedup, token_files, tokens
from cartera.llm.texts import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(corpus):
    return {r.doc_id: r.text or "" for r in corpus.select("doc_id", "text").collect()}


def test_measurements(corpus, texts):
    for r in quality_rules.measurements(corpus).collect():
        word = WORD.findall(texts[r.doc_id])
        windows = [tuple(word[i : i + 3]) for i in range(len(word) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in texts[r.doc_id].split("\n") if WORD.search(line)]
        expected = (len(word), sum(map(len, word)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_policies_and_ablations(spark):
    rows = [(1, "word " * 60), (2, "few words"), (3, "many different words here: " + " ".join(f"w{i}" for i in range(60))), (4, " ".join(f"w{i} ###" for i in range(60)))]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in ledger.where(quality_rules.passes(("few_words", "repeated_words"))).collect()) == [3, 4]
    costs = {r.rule: (r.failed, r.only) for r in quality_rules.ablations(ledger, ("few_words", "repeated_words", "many_symbols")).collect()}
    assert costs == {"few_words": (1, 1), "repeated_words": (1, 1), "many_symbols": (1, 1)}
    assert {r.failed for r in quality_rules.ablations(ledger.where("false"), ("few_words",)).collect()} == {0}


def test_exact_duplicates(corpus, texts):
    same = {}
    for i, text in sorted(texts.items()):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(i)
    expected = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest()) for text, ids in same.items() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_duplicates(corpus).collect()} == expected


def test_an_identifier_of_two_chunks_proves_nothing(corpus):
    recipes = corpus.sparkSession.createDataFrame([([1, 2], [b"a", b"b"]), ([2, 3], [b"c", b"d"])], "recipe array<long>, digests array<binary>")
    assert [r.id for r in exact_dedup.shared_identifiers(recipes).collect()] == [2]


def test_repeated_passages(corpus, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        word = WORD.findall(text)
        covered = [False] * len(word)
        for at in range(len(word) - 19):
            window = tuple(word[at : at + 20])
            if window in seen:
                covered[at : at + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(word), sum(covered), " ".join(w for w, c in zip(word, covered) if not c))
    assert sum(n for _, n, _ in expected.values()) > 500
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.without_repeats(corpus).collect()} == expected


def test_codec_agrees_with_the_tokenizer(corpus, texts, tokenizers_dir):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer = Tokenizer.from_file(f"{tokenizers_dir}/{name}")
        for r in chunk_codec.encode_texts(corpus, f"{tokenizers_dir}/{name}").collect():
            ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
            assert np.frombuffer(r.ids, "<u4").tolist() == ids
            assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_chunks_that_disagree_are_encoded_as_one(tokenizers_dir):
    encoder = chunk_codec.ChunkEncoder(chunk_codec.word_encoder(f"{tokenizers_dir}/byte_bpe_50k.json"), mean_words=1)
    for text in ("wide   gaps between words    and  more   ", "tabs \t and \n lines \r\n of   text here", "it 's a test 12 34 of short pieces"):
        whole = encoder.words.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(chunk_codec.chunks(text, 1)) > 3
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_token_file(spark, corpus, texts, tokenizers_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    path = new_folder(spark, "tokens")
    token_files.write_token_file(corpus, path, f"{tokenizers_dir}/byte_bpe_50k.json")
    start, expected, ids_of = 0, {}, {}
    for i, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected[i], ids_of[i] = (start, len(ids), zlib.crc32(ids.tobytes())), ids.tolist()
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_file(spark, path).collect()} == expected
    block = spark.read.parquet(path).first().asDict()
    assert len(block["rules"]) > 0
    for place in (0, len(block["doc_ids"]) - 1):
        assert token_files.document_ids(block, place).tolist() == ids_of[block["doc_ids"][place]]
    every = [i for name in block["doc_ids"] for i in ids_of[name]]
    for start, stop in ((0, 1), (5, 5), (17, 300), (len(every) - 3, len(every))):
        assert token_files.ids_between(block, start, stop).tolist() == every[start:stop]


def test_ids_of_other_types_are_kept(spark, tokenizers_dir):
    for kind in ("date", "decimal(20,2)", "smallint", "string"):
        path = new_folder(spark, "tokens")
        docs = spark.range(3).select(F.lit("2020-01-01" if kind == "date" else "7").cast(kind).alias("doc_id"), F.lit("some text").alias("text"))
        token_files.write_token_file(docs, path, f"{tokenizers_dir}/byte_bpe_50k.json")
        assert sorted(token_files.read_token_file(spark, path).select("doc_id", "n_tokens").collect()) == sorted(docs.select("doc_id", F.lit(3)).collect())


def test_grammar_round_trip():
    rng = np.random.default_rng(3)
    for ids in (np.full(5000, 7), rng.integers(0, 4, 20_000), np.tile(np.arange(50), 300), np.array([9])):
        ends = np.unique(np.append(rng.integers(1, len(ids) + 1, 20), len(ids)))
        symbols, rules, symbol_ends = token_files.compress(ids, ends)
        first = int(ids.max()) + 1
        lengths = token_files.expansion_lengths(rules, first)
        assert token_files.expand(symbols, rules, lengths, first).tolist() == ids.tolist()
        every = np.concatenate([np.ones(first, int), lengths])
        assert np.cumsum(every[symbols])[symbol_ends - 1].tolist() == ends.tolist()


def test_long_copies_take_few_symbols():
    passage = np.random.default_rng(5).integers(0, 50_000, 20_000)
    symbols, rules, _ = token_files.compress(np.tile(passage, 8), np.array([8 * len(passage)]))
    assert len(symbols) < 100 and len(rules) < 1.1 * len(passage)


def test_numbers_are_packed():
    rng = np.random.default_rng(2)
    for bits, n in ((1, 9), (5, 0), (17, 70_000), (17, 1 << 17), (32, 1001)):
        values = rng.integers(0, 1 << bits, n)
        data = token_files.packed(values, bits)
        assert len(data) == -(-n * bits // 8) and token_files.unpacked(data, bits, n).tolist() == values.tolist()


def _simhash(text: str) -> int:
    word = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text)]
    shingles = [" ".join(word[i : i + 3]) for i in range(max(1, len(word) - 2))] if word else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(corpus, texts):
    prints = {i: _simhash(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(corpus).collect()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_crowded_buckets_lose_no_link(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-(2**62), 2**62, 3).tolist()
    prints = sorted({c ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (60, 2))})
    links = {(r.a, r.b) for r in simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in links)

    def groups(pairs):
        of = {p: {p} for p in prints}
        for a, b in pairs:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for p in of[b]:
                    of[p] = of[a]
        return {frozenset(g) for g in of.values()}

    mask = (1 << 64) - 1
    assert groups(links) == groups((a, b) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= 2)


def test_words_encoded_together_have_their_own_ids(tokenizers_dir):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = chunk_codec.ChunkEncoder(chunk_codec.word_encoder(f"{tokenizers_dir}/{name}"), mean_words=2)
        for text in ("", " ", " a", "It's  a\nTest, isn't it? ", "one <|endoftext|> two<|endoftext|>three four", "Ünï　ça va \t ok", "x" * 300 + " y 12 345"):
            whole = encoder.words.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole, (name, text)


def test_texts_encoded_together_have_their_own_ids(tokenizers_dir):
    rng = random.Random(3)
    pieces = ["a", "Be", "'s", "12", "é", "中", ".", "<|endoftext|>", " ", " ", " ", "  ", "\n", "\t", "\r\n", " ", "　", " ", "\x1c", "\x85", "​", "é", "́", "word"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(6000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        words = tokens.WordEncoder(f"{tokenizers_dir}/{name}")
        for encoder in (words, chunk_codec.ChunkEncoder(words, mean_words=2)):
            for at in range(0, len(texts), 500):
                own = texts[at : at + 500]
                whole = words.tokenizer.encode_batch_fast(own, add_special_tokens=False)
                for text, ids, expected in zip(own, encoder.encode_all(own), whole):
                    assert np.frombuffer(ids, "<u4").tolist() == expected.ids, (name, text)


def test_forgotten_and_remembered_words_have_the_same_ids(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    encoder = tokens.WordEncoder(f"{tokenizers_dir}/byte_bpe_50k.json")
    for text in ("the one two three four", "the five two", "the one six seven eight", "two three the nine") * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) + len(encoder.older) < 13


def test_a_column_is_encoded_without_a_step_for_each_word(tokenizers_dir, monkeypatch):
    encoder = tokens.WordEncoder(f"{tokenizers_dir}/word_bpe_49k.json")
    asked = []
    of_words = encoder._of_words
    monkeypatch.setattr(encoder, "_of_words", lambda words: asked.extend(words) or of_words(words))
    texts = ["the same few words " * 500, None, "", "more of  the same"]
    ids, ends = encoder.encode_column(pa.array(texts))
    whole = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert ids.tolist() == sum(whole, []) and ends.tolist() == np.cumsum([len(own) for own in whole]).tolist()
    assert len(asked) == len(set(asked)) < 10
