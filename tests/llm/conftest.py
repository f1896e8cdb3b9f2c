"""Documents built inside the tests; all texts here are made up."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    """Texts of few distinct words, with copies, near copies, shared passages and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("al", "bre", "cor", "Dun", "é", "fir,") for b in ("a", "en", "is.", "o", "ut", "ö")]
    passage = " ".join(rng.choices(vocabulary, k=45))
    texts: list[str | None] = [None, "", " \t\n", "one", "two words", " lead and trail \n", "a b c　d", "x " * 500, "<|endoftext|> it's 12,5 % \r\n\r\n ok"]
    while len(texts) < n:
        text = " ".join(rng.choices(vocabulary, k=rng.randint(1, 120)))
        kind = rng.random()
        if kind < 0.2:
            text = text[: len(text) // 2] + " " + passage + " " + text[len(text) // 2 :]
        elif kind < 0.4:
            text = (rng.choice(texts) or "").replace(" ", rng.choice([" ", "  ", "\n"]))
        elif kind < 0.5:
            text = (rng.choice(texts) or "") + " end"
        texts.append(text)
    return texts


@pytest.fixture(scope="session")
def corpus(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", "c", None)[i % 4], len(t or "")) for i, t in enumerate(made_up_texts(150))]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
