"""From raw documents to token ids: quality rules, deduplication, source mixing and encoding.

Each stage takes the documents that the one before it kept and is written to the shared folder
before the next one reads them, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstore.llm import bpe, exact_dedup, mixing, ngram_join, quality_rules
from dimstore.llm.queries import word_vocabulary
from dimstore.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what fails the text rules or reads unlike the documents labelled good."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.keep_documents(docs, exact_dedup.group_equal_texts(docs))


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates, the one with the smallest doc_id."""
    return exact_dedup.keep_documents(docs, ngram_join.group_near_duplicates(docs), ngram_join.document_key(docs["doc_id"], docs["text"]))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares."""
    return mixing.keep_sample(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and a digest of the text decoded from them, with its id, language and source."""
    tokens = bpe.encode_and_decode(docs, word_vocabulary(), keep=["doc_id", "lang", "source"])
    return tokens.withColumn("decoded_sha256", F.sha2(F.encode("decoded_text", "UTF-8"), 256)).drop("decoded_text")


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mixing", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
