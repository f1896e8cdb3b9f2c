"""A quality classifier that also weighs where a document comes from.

A logistic regression on measurements of the text gives each document's own evidence.
The classifier's means by host, and by path within the host, are estimates of what such
a place usually holds. Places with few documents say little, so each mean is shrunk
towards the level above it, as strongly as the places' spread within that level suggests
(hierarchical empirical Bayes), and then shifts the odds of the place's other documents.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.llm.quality_rules import measurements
from cartera.llm.texts import only_rows, settled

#: What the regression weighs, as SQL on the measurements.
FEATURES = {
    "length": "log1p(n_words)",
    "word_length": "log1p(word_chars / greatest(n_words, 1))",
    "symbols": "log1p(10 * n_symbols / greatest(n_words, 1))",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
}
#: Levels of a place, from broad to narrow; each includes those before it.
PLACES = ("source", "lang")
#: What the level above a place counts for at least, in documents: one alone never outweighs it.
LEAST_WEIGHT = 1.0


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def fit_evidence(measured: DataFrame, labels: DataFrame) -> Column:
    """The log odds that a measured document is good, fitted on all labelled documents.

    ``labels`` holds doc_id and quality, 1 for good; null labels are left out, and repeated
    ids count by their majority. Without both kinds of labels there is no evidence: 0.
    """
    voted = labels.groupBy(F.col("doc_id").alias("of")).agg(F.avg("quality").alias("vote")).where("vote <> 0.5")
    known = measured.join(voted, F.col("doc_id") == F.col("of")).select((F.col("vote") > 0.5).cast("double").alias("label"), *[F.expr(x).alias(name) for name, x in FEATURES.items()])
    known = settled(known)
    if known.select("label").distinct().count() < 2:
        return F.lit(0.0)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)
    return sum((float(c) * F.expr(x) for c, x in zip(model.coefficients, FEATURES.values())), F.lit(float(model.intercept)))


def place_sums(scored: DataFrame, places=PLACES) -> DataFrame:
    """The documents and the good ones of each narrowest place and of the levels above it.

    ``scored`` has ``good``, a probability, and the place columns. Returns one row for each narrowest
    place: its key ``place``, and n1, s1 for the broadest level to n2, s2 and so on for itself.
    """
    key = lambda level, at="": F.struct(*[F.col(at + p) for p in places[:level]])
    sums = settled(scored.groupBy(key(len(places)).alias("place")).agg(F.count("*").alias("n"), F.sum("good").alias("s")))
    last = len(places)
    joined = sums.withColumnsRenamed({"n": f"n{last}", "s": f"s{last}"})
    for level in range(1, last):
        upper = sums.groupBy(key(level, "place.").alias("upper")).agg(F.sum("n").alias(f"n{level}"), F.sum("s").alias(f"s{level}"))
        joined = joined.join(upper, key(level, "place.").eqNullSafe(F.col("upper"))).drop("upper")
    return joined


def prior_weights(sums: DataFrame, places=PLACES) -> list[float]:
    """For each level, how many documents the level above counts for.

    This follows from the spread of a level's places around the mean of the place above them, beyond
    the spread that chance alone gives: where they hardly differ, the weight is large and
    all lean on the level above. It is never below ``LEAST_WEIGHT``.
    """
    weights = []
    for level in range(1, len(places) + 1):
        own = [F.col(f"place.{p}").alias(f"p{i}") for i, p in enumerate(places[:level])]
        here = sums.groupBy(*own).agg(F.first(f"n{level}").cast("double").alias("n"), F.first(f"s{level}").alias("s"))
        above = here.groupBy(*[f"p{i}" for i in range(level - 1)]).agg(
            F.sum("n").alias("all"), F.sum("s").alias("good"), F.sum(F.col("s") ** 2 / F.col("n")).alias("between"), F.sum(F.col("n") ** 2).alias("squares"), (F.count("*") - 1).alias("free")
        )
        # The moment estimate of the correlation between two documents of one place.
        mean = F.col("good") / F.col("all")
        chance = mean * (1 - mean)
        found, possible = above.agg(
            F.sum(F.col("between") - F.col("good") * mean - chance * F.col("free")), F.sum(chance * (F.col("all") - F.col("squares") / F.col("all") - F.col("free")))
        ).first()
        alike = found / possible if possible and possible > 0 else 0.0
        alike = min(max(alike, 1e-6), 1.0)
        weights.append(max((1 - alike) / alike, LEAST_WEIGHT))
    return weights


def posterior(weights: list[float], overall: float, without: Column | None = None) -> Column:
    """The expected share of good documents in a place, from a row of ``place_sums``.

    From the broadest level to the narrowest, n documents of which s are good give
    ``(s + k * above) / (n + k)``, with ``above`` the share of the level above and k its weight.
    ``without`` is the probability of one document of the place that is to be left out.
    """
    share = F.lit(overall)
    for level, k in enumerate(weights, 1):
        n, s = F.col(f"n{level}"), F.col(f"s{level}")
        if without is not None:
            n, s = n - 1, F.greatest(s - without, F.lit(0.0))
        share = (s + k * share) / (n + k)
    return share


def classify_quality(docs: DataFrame, labels: DataFrame, places=PLACES, least: float = 0.5) -> DataFrame:
    """The probability that each document is good: the place columns, doc_id, text_hash, evidence, usual, quality and kept.

    Reads ``doc_id``, ``text`` and the place columns; other columns are ignored. One row per
    input row. ``evidence`` is the probability by the text alone, ``usual`` what the other documents of
    its place let expect; ``kept`` is true from ``least`` on. Null places are a place of their own. A null or
    blank text is judged as a text of no words. ``text_hash`` tells apart rows that share an id.
    """
    own = docs.select("doc_id", "text", *places, F.xxhash64("text").alias("text_hash"))
    measured = settled(measurements(own, *places, "text_hash"))
    odds = fit_evidence(measured, labels)
    scored = measured.select("doc_id", "text_hash", *places, odds.alias("odds")).withColumn("good", 1 / (1 + F.exp(-F.col("odds"))))
    sums = settled(place_sums(scored, places))
    total, good = sums.agg(F.sum(f"n{len(places)}"), F.sum(f"s{len(places)}")).first()
    overall = (good or 0.0) / (total or 1)
    placed = scored.withColumn("own", F.struct(*places)).join(sums, F.col("own").eqNullSafe(F.col("place")))
    placed = placed.withColumn("usual", posterior(prior_weights(sums, places), overall, F.col("good")))
    quality = 1 / (1 + F.exp(-(F.col("odds") + _logit(F.col("usual")) - _logit(F.lit(overall)))))
    return placed.select("doc_id", "text_hash", *places, F.col("good").alias("evidence"), "usual", quality.alias("quality"), (quality >= least).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, places=PLACES, least: float = 0.5) -> DataFrame:
    """``docs`` without those the classifier rejects.

    Rows are judged one by one, also where ids repeat; equal rows all stay or all go.
    """
    good = classify_quality(docs, labels, places, least).where("kept").select("doc_id", "text_hash", *places)
    return only_rows(docs, good, F.struct("doc_id", F.xxhash64("text"), *places))
