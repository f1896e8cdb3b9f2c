"""Every operator on odd rows, on empty tables and beside columns of clashing names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartera.llm import chunk_codec, exact_dedup, fill_in_middle, lm_scoring, quality_classifier, quality_rules, simhash, source_mix, substring_dedup, surrogates, token_files, url_filter
from cartera.llm.texts import new_folder

CLASHES = ("kept", "size", "place", "row", "print", "of", "by", "p", "group", "start", "text_sha256", "shared", "own", "word", "ids", "key", "_key", "_own", "_kept_id", "_taken", "_copy", "good", "upper", "text_hash", "n1")


def _labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, None), (None, 1), (99, 0)], "doc_id long, quality int")


def _tokens(docs):
    path = new_folder(docs.sparkSession, "tokens")
    token_files.write_token_file(docs, path, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    return token_files.read_token_file(docs.sparkSession, path)


OPERATORS = {
    "classifier": lambda d: quality_classifier.classify_quality(d, _labels(d.sparkSession)),
    "rules": quality_rules.rule_ledger,
    "token files": _tokens,
    "exact": exact_dedup.exact_duplicates,
    "codec": lambda d: chunk_codec.encode_texts(d, os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"),
    "surrogates": lambda d: surrogates.with_surrogates(d, "key"),
    "passages": substring_dedup.without_repeats,
    "urls": lambda d: url_filter.judge_urls(d.withColumnsRenamed({"doc_id": "page_id"}).withColumn("url", F.col("text")), d.select("text")).withColumnRenamed("page_id", "doc_id"),
    "near": simhash.near_duplicates,
    "mix": source_mix.mix_sources,
    "middle": fill_in_middle.fill_in_middle,
    "scores": lambda d: lm_scoring.lm_scores(d, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"),
}


@pytest.fixture(scope="module")
def odd(spark):
    long = "long words of a text. " * 20_000
    rows = [(1, "a b c"), (1, "a b c"), (1, "other text"), (2, None), (2, None), (None, "a  b c"), (None, None), (3, ""), (4, " \n"), (5, long), (6, long), (7, "http://x.net/a")]
    docs = spark.createDataFrame([(i, t, None if i == 4 else "en", None if i == 3 else "s", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({name: F.lit("clash") for name in CLASHES}).repartition(2).cache()


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back_once(odd, name):
    found = sorted(str(r.doc_id) for r in OPERATORS[name](odd).collect())
    assert found == sorted(["1"] * 3 + ["2"] * 2 + ["None"] * 2 + ["3", "4", "5", "6", "7"])


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_no_rows(odd, name):
    assert OPERATORS[name](odd.where("false")).collect() == []


@pytest.mark.parametrize("keep", [exact_dedup.without_exact_duplicates, simhash.without_near_duplicates, source_mix.mixed_documents, lambda d: quality_classifier.good_documents(d, _labels(d.sparkSession))])
def test_filters_keep_the_columns(odd, keep):
    for docs in (odd, odd.where("false")):
        assert keep(docs).columns == docs.columns
        keep(docs).collect()


def test_rows_are_filtered_one_by_one_where_ids_repeat(spark):
    held = lambda docs: sorted((r.doc_id, r.text) for r in docs.collect())
    docs = spark.createDataFrame([(0, "b b"), (1, "a a"), (1, "b b"), (2, "c"), (2, "c")], "doc_id long, text string")
    for keep in (exact_dedup.without_exact_duplicates, simhash.without_near_duplicates):
        assert held(keep(docs)) == [(0, "b b"), (1, "a a"), (2, "c")]

    fine, poor = " ".join(f"w{k * k % 97}" for k in range(80)), "### $$$ " * 40
    rows = [(i, fine if i % 2 else poor, "en", "s") for i in range(40)] + [(50, fine, "en", "s"), (50, poor, "en", "s")]
    judged = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = judged.where("doc_id < 40").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    assert [r.text for r in quality_classifier.good_documents(judged, labels).where("doc_id = 50").collect()] == [fine]
