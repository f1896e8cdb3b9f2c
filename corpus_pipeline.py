"""From raw documents to token ids: the stages a training corpus goes through.

Each stage is a function of the session, the documents that the stage before it left, and
the folder of the other tables. All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.chunk_codec import encode_texts
from cartera.llm.exact_dedup import without_exact_duplicates
from cartera.llm.queries import documents, tokenizer_file
from cartera.llm.quality_classifier import good_documents
from cartera.llm.simhash import without_near_duplicates
from cartera.llm.source_mix import mixed_documents
from cartera.llm.texts import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each group of nearly equal texts."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes from each source what its weight asks for; what is taken twice stands there twice."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document: doc_id, n_tokens and ids."""
    coded = encode_texts(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the documents of a folder, each result written as Parquet and read again."""
    docs = documents(spark, tables_dir)
    folder = new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
