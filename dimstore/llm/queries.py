"""Jobs over a folder of Parquet tables: documents, labels, pages and conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstore.llm import (bpe, codebooks, exact_dedup, heap_clusters, mixing, ngram_join, packing, pitman_yor, quality_rules, secrets,
                          url_filter, weak_labels)
from dimstore.llm.vectors import digest
from dimstore.session import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rule results and the verdict for every document."""
    docs = _table(spark, data_dir, "documents")
    trusted = quality_rules.trusted_documents(_table(spark, data_dir, "labels"))
    verdict = quality_rules.quality_verdict(docs["text"], quality_rules.fit_log_ratios(docs, trusted))
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict for every page's URL."""
    pages = _table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.junk_addresses(pages))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens, and digests of the token ids and of the text decoded from them, for every document."""
    encoded = bpe.encode_and_decode(_table(spark, data_dir, "documents"), word_vocabulary(tokenizer_dir), keep=["doc_id"])
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"))


def word_vocabulary(tokenizer_dir: str | None = None, name: str = WORD_VOCABULARY) -> str:
    """JSON text of a tokenizer, by default the word tokenizer, in ``tokenizer_dir`` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def equal_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one stays of its group of equal texts."""
    return exact_dedup.group_equal_texts(_table(spark, data_dir, "documents"))


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its probability in the mixture and whether it is drawn."""
    described = mixing.describe(_table(spark, data_dir, "documents"))
    path = scratch_path(spark, "described")
    described.write.parquet(path)
    described = spark.read.parquet(path)
    return mixing.sample(described, mixing.sampling_rates(described))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and how many look live or copied.

    A document's source stands for its owner, its source and language for its repository.
    """
    found = secrets.scan(_table(spark, data_dir, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))
    count = lambda kind: F.size(F.filter("named", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    added = F.filter("live", lambda s: ~s["kind"].isin(*secrets.NAMED))
    return found.select("doc_id", *map(count, secrets.NAMED), F.sha2(secrets.span_list(F.col("named")), 256).alias("base_sha256"),
                        secrets.span_list(F.array_sort(F.concat("named", added))).alias("spans"),
                        F.size("live").alias("n_live"), F.size("copied").alias("n_copied"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's set of word n-grams, and the group of near duplicates it belongs to."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them; the rest are held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return pitman_yor.score_documents(docs, held_out)


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its quality by the heuristic labellers and by the scorer trained on them."""
    docs = _table(spark, data_dir, "documents")
    good = weak_labels.fit_labels(docs)
    judged = weak_labels.quality_score(docs["text"], good, weak_labels.fit_weights(docs, good))
    return docs.select("doc_id", judged.alias("judged")).select("doc_id", "judged.*")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every complete vector, the error summed by label, and a digest of the codebooks."""
    coded, books = codebooks.compress(_table(spark, data_dir, "embeddings"), keep=["label"])
    by_label = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["__label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and squared distance of every complete vector, the distances summed by cluster and over all, and a digest of the centroid."""
    placed, centroids = heap_clusters.cluster(_table(spark, data_dir, "embeddings"))
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    found = [(i, inertia[i], sum(inertia.values()), digest(centroid)) for i, centroid in enumerate(centroids) if i in inertia]
    clusters = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its token ids."""
    vocabulary = word_vocabulary(tokenizer_dir, BYTE_VOCABULARY)
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), vocabulary, keep=["doc_id"])
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
