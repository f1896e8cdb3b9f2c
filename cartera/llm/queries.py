"""The corpus operators applied to the whole tables of a folder.

Each function takes a session and the folder of ``documents.parquet`` (and
``labels.parquet``) and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm import chunk_codec, exact_dedup, fill_in_middle, lm_scoring, quality_classifier, quality_rules, simhash, source_mix, substring_dedup, surrogates, token_files
from cartera.llm.texts import new_folder


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth training on, by their text and the place they come from."""
    verdicts = quality_classifier.classify_quality(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return verdicts.select("doc_id", "quality", "kept", "evidence", "usual")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdicts of the base rules and the current policy."""
    ledger = quality_rules.rule_ledger(documents(spark, tables_dir))
    base, current = (quality_rules.passes(quality_rules.POLICIES[version]) for version in ("base", "v1"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger.select("doc_id", *counts, (~base).alias("base_failed"), (base & current).alias("kept"), "n_lines", "n_upper", "failed")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as a token file and reads back where each document's ids lie in it."""
    path = new_folder(spark, "token-file")
    token_files.write_token_file(documents(spark, tables_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_file(spark, path)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one, and which of them stays."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    coded = chunk_codec.encode_texts(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal data and secrets replaced, under the key in ``cartera.surrogates.key``."""
    return surrogates.with_surrogates(documents(spark, tables_dir), spark.conf.get("cartera.surrogates.key", "not a secret"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs earlier in the corpus, and the digest of what is left."""
    cut = substring_dedup.without_repeats(documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the documents and the groups of near duplicates they form."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document the mix of sources takes."""
    mix = source_mix.mix_sources(documents(spark, tables_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def rearranged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is arranged for filling in its middle, with digests of that and of the text made from it again."""
    found = fill_in_middle.fill_in_middle(documents(spark, tables_dir))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model learned from the others."""
    return lm_scoring.lm_scores(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
