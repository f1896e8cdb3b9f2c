"""Scores: exact counts, a model that is a probability, its gradient, and held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cartera.llm import attention, lm_scoring
from cartera.llm.attention import BLOCK, END, PAD, SYMBOLS


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(2)
    table = np.log(rng.dirichlet(np.ones(SYMBOLS), SYMBOLS)).astype("f4")
    return attention.initial_weights() + rng.normal(0, 0.3, len(attention.initial_weights())).astype("f4"), table


def _one_by_one(weights, table, text):
    """The same model written for one symbol at a time."""
    w, logs = attention._named(weights.astype("f8")), []
    line = [END, *text, END]
    for t in range(1, len(line)):
        block = (t - 1) // BLOCK
        first = max(0, (block - 1) * BLOCK)
        places = range(first, t)
        query = w["query"][line[t - 1]]
        seen = np.array([math.exp(query @ w["key"][line[j]] + w["place"][(t - 1) % BLOCK, j - (block - 1) * BLOCK]) for j in places])
        mixed = sum(a * w["value"][line[j]] for a, j in zip(seen / seen.sum(), places))
        following = np.exp(table[line[t - 1]] + mixed @ w["out"])
        logs.append(math.log(following[line[t]] / following.sum()))
    return sum(logs)


def test_windows_score_each_symbol_once_with_its_own_context(model):
    rng = random.Random(1)
    texts = [bytes(rng.randrange(1, 255) for _ in range(n)) for n in (0, 1, 14, 15, 16, 17, 31, 32, 100)]
    read, wanted, text = lm_scoring._blocks(texts)
    got = np.bincount(text, attention.log_probabilities(*model, read, wanted).sum(1), len(texts))
    assert np.allclose(got, [_one_by_one(*model, t) for t in texts], rtol=1e-4)


def test_gradient(model):
    weights, table = model
    read, wanted, _ = lm_scoring._blocks([bytes(range(1, 60)), b"\x05\x06"])
    mean = lambda w: attention.log_probabilities(w, table, read, wanted).sum(dtype="f8") / np.count_nonzero(wanted != PAD)
    found = attention.gradient(weights, table, read, wanted)
    rng = np.random.default_rng(4)
    for _ in range(5):
        way = (np.sign(found) * rng.random(len(found))).astype("f4")
        assert (mean(weights + 1e-3 * way) - mean(weights - 1e-3 * way)) / 2e-3 == pytest.approx(float(found @ way), rel=0.02)


def test_counts_and_base_scores(spark, corpus, tokenizers_dir, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON", 0.01)  # so that both ways to a word's count are taken
    words = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) for r in corpus.collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in words}
    count = Counter(w for i, own in words.items() if not held[i] for w in [*own, None])
    n, v = count.total(), len(count)
    log = lambda w: math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1)))
    got = {r.doc_id: r for r in lm_scoring.lm_scores(corpus, tokenizers_dir + "/byte_bpe_50k.json").collect()}
    for i, own in words.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own) + 1, sum(count[w] > 0 for w in [*own, None]), n)
        assert r.base_score == pytest.approx(sum(map(log, [*own, None]))) and r.score < 0
    same = [r.score for i, r in got.items() if not words[i]]
    assert len(set(same)) == 1


def test_learns_what_context_tells(spark, tokenizers_dir):
    # Made-up texts in two "languages" of few words: what came before tells which words can follow.
    rng = random.Random(3)
    languages = ["river stone cloud winter garden".split(), "lorem ipsum dolor amet magna".split()]
    rows = [(i, " ".join(rng.choices(languages[i % 2], k=60))) for i in range(1500)]
    found = lm_scoring.lm_scores(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), tokenizers_dir + "/byte_bpe_50k.json")
    held = found.where("held_out").selectExpr("sum(score) / sum(n_tokens) AS s", "sum(base_score) / sum(n_tokens) AS b").first()
    assert held.b == pytest.approx(-1.02, abs=0.02) and held.s > held.b + 0.08


def test_attention_learns_from_every_training_text(spark, corpus, tokenizers_dir, monkeypatch):
    read = []
    train = lm_scoring.train

    def watched(texts, table, rounds=lm_scoring.ROUNDS):
        read.extend(r.n for r in (texts.where(f"turn % {rounds} = {turn}").selectExpr("count(*) AS n").first() for turn in range(rounds)))
        return train(texts, table, rounds)

    monkeypatch.setattr(lm_scoring, "train", watched)
    lm_scoring.lm_scores(corpus, tokenizers_dir + "/byte_bpe_50k.json")
    held = sum(zlib.crc32(str(r.doc_id).encode()) % 10 == 0 for r in corpus.collect())
    assert sum(read) == corpus.count() - held and all(read)
