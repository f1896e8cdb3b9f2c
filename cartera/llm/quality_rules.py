"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once for each document and leaves one bit, beside the
measurements it was judged on. A policy is a set of rules, so changing policies, or
asking what a rule costs, takes bit operations on the ledger and no second look at
the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.llm.texts import once, whole_text, words

#: Words of a window that counts as repeated when the text has it twice.
WINDOW = 3
SYMBOLS = r"[#*$%&|<>]"

#: Rule name -> an SQL test that is true where the document fails. Bit i belongs to the i-th rule.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "2 * n_upper > word_chars",
}
#: Policies by version; later ones leave earlier ones as they are.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _repeated(word: Column, window: int = WINDOW) -> Column:
    """Words in windows that the text has twice or more.

    The windows are sorted, so equal ones meet; then their places are walked in order, and
    each window adds the words that the one before doesn't cover.
    """
    windows = F.transform(
        F.slice(word, 1, F.greatest(F.size(word) - (window - 1), F.lit(0))),
        lambda w, i: F.struct(F.concat_ws(" ", w, *[F.get(word, i + k) for k in range(1, window)]).alias("w"), i.alias("at")),
    )
    twice = lambda s: F.filter(s, lambda x, k: (x["w"] == F.get(s, k - 1)["w"]) | (x["w"] == F.get(s, k + 1)["w"]))
    places = F.sort_array(once(F.sort_array(windows), lambda s: F.transform(twice(s), lambda x: x["at"])))
    start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
    step = lambda a, at: F.struct((a["n"] + F.least(F.lit(window), at - a["last"])).alias("n"), at.alias("last"))
    return F.aggregate(places, start, step, lambda a: a["n"])


def measurements(docs: DataFrame, *also: str) -> DataFrame:
    """What the rules judge: doc_id, the columns named in ``also``, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word, equal to an earlier line), n_repeat_words (words in
    3-word windows found twice or more), n_lines (with a word) and n_upper (A-Z).

    All are 0 for a null or blank text.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", *also, whole_text(text).alias("text")).select("doc_id", *also, "text", words(text).alias("word"), lines.alias("line"))
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    counts = {
        "n_words": F.size("word"),
        "word_chars": F.length(F.concat_ws("", "word")),
        "n_symbols": without(SYMBOLS),
        "n_dup_lines": F.size("line") - F.size(F.array_distinct("line")),
        "n_repeat_words": _repeated(F.col("word")),
        "n_lines": F.size("line"),
        "n_upper": without("[A-Z]"),
    }
    return split.select("doc_id", *also, *[count.cast("long").alias(name) for name, count in counts.items()])


def rule_ledger(docs: DataFrame, rules=RULES) -> DataFrame:
    """The measurements with ``failed``, a long whose i-th bit is set where the i-th rule fails.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input row, repeated
    ids included. A test that gives null doesn't fail.
    """
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(0).cast("long") for i, test in enumerate(rules.values())]
    return measurements(docs).withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def policy_bits(policy, rules=RULES) -> int:
    """The bits of the rules that a policy names."""
    return sum(1 << i for i, name in enumerate(rules) if name in policy)


def passes(policy, rules=RULES) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(policy_bits(policy, rules)) == 0


def ablations(ledger: DataFrame, policy, rules=RULES) -> DataFrame:
    """What each rule of a policy costs: (rule, failed, only), documents that fail it and
    those that fail no other, which would stay if the rule were dropped.

    The ledger is first counted by failure bits, so at most one row for each
    combination of rules is looked at. An empty ledger gives zeros.
    """
    within = F.col("failed").bitwiseAND(policy_bits(policy, rules))
    counted = ledger.groupBy(within.alias("bits")).agg(F.count("*").alias("n"))
    picked = [(name, 1 << i) for i, name in enumerate(rules) if name in policy]
    sums = []
    for name, bit in picked:
        fails = F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, F.col("n")).otherwise(0))
        only = F.sum(F.when(F.col("bits") == bit, F.col("n")).otherwise(0))
        sums.append(F.struct(F.lit(name).alias("rule"), F.coalesce(fails, F.lit(0)).alias("failed"), F.coalesce(only, F.lit(0)).alias("only")))
    return counted.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
