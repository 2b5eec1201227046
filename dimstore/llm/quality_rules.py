"""Rule-based quality filter: plain text rules, then a hashed n-gram likelihood ratio.

Two multinomials over hashed single words and word pairs are counted: one over trusted
documents, one over the whole corpus.  A document's score is the logarithm of the ratio of its
likelihoods under the two, divided by its number of n-grams, so that length does not matter.
Every document scoring at least a fixed threshold stays; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstore.llm import words

BUCKETS = 1 << 16          # hashed n-grams; the model's size, whatever the corpus
TRUSTED_DOCUMENTS = 50_000  # at most so many trusted documents are counted as target
PRIOR_COUNT = 100          # added to both counts of a bucket, so that rare n-grams say little
MIN_SCORE = -0.1           # log ratio per n-gram

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_TEXT_STEP = np.uint64(0xD6E8FEB86659FD93)

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in FEATURES) + ",base_failed:boolean,score:double,kept:boolean>"


def gram_buckets(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, bucket of each word with its follower, and which words have a follower in their text."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    follows = np.ones(len(hashes), bool)
    follows[at[1:][at[1:] > at[:-1]] - 1] = False
    pairs = np.zeros(len(hashes), np.int64)
    pairs[:-1] = words.windows(hashes, 2) >> shift
    return (hashes >> shift).astype(np.int64), pairs, follows


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        trusted = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in words.slices(batch.column(0)):
            hashes, at = words.word_hashes(data, offsets, lower=True)
            single, pairs, follows = gram_buckets(hashes, at)
            target = np.repeat(trusted[first:end], np.diff(at))
            for grams, chosen in ((single, target), (pairs[follows], target[follows])):
                counts[0] += np.bincount(grams, minlength=BUCKETS)
                counts[1] += np.bincount(grams[chosen], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])],
                                     ["bucket", "corpus", "target"])


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id") -> np.ndarray:
    """Log ratio of target to corpus frequency for each n-gram bucket.

    ``trusted`` holds the keys of trusted documents; the ``TRUSTED_DOCUMENTS`` first by a hash
    of the key are used, so the broadcast has a fixed bound.  Corpus counts cover every row.
    Without trusted documents all ratios are 0.
    """
    chosen = (trusted.select(F.col(key).alias("trusted_key")).where("trusted_key is not null").distinct()
              .orderBy(F.xxhash64("trusted_key"), "trusted_key").limit(TRUSTED_DOCUMENTS))
    marked = (docs.select(F.col(text).alias("text"), F.col(key).alias("own_key"))
              .join(F.broadcast(chosen), F.col("own_key") == F.col("trusted_key"), "left")
              .select("text", F.col("trusted_key").isNotNull().alias("trusted")))
    rows = (marked.mapInArrow(_count, "bucket long, corpus long, target long")
            .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow())
    counts = np.zeros((2, BUCKETS))
    at = rows["bucket"].to_numpy()
    counts[0, at], counts[1, at] = rows["corpus"].to_numpy(), rows["target"].to_numpy()
    if not counts[1].sum():
        return np.zeros(BUCKETS)
    scale = counts[0].sum() / counts[1].sum()
    return np.log(counts[1] * scale + PRIOR_COUNT) - np.log(counts[0] + PRIOR_COUNT)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_features(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    n_texts = len(offsets) - 1
    word_chars = words.per_text(~words.SPACE[data] & ((data & 0xC0) != 0x80), offsets)

    lines, line_at, _ = words.line_hashes(data, offsets)
    of_text = np.repeat(np.arange(n_texts), np.diff(line_at))
    _, kept = np.unique(words.mix(lines + of_text.astype(np.uint64) * _TEXT_STEP), return_index=True)
    dup_lines = np.diff(line_at) - np.bincount(of_text[kept], minlength=n_texts)

    of_text = np.repeat(np.arange(n_texts), np.diff(at))
    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        whole = np.flatnonzero(of_text[2:] == of_text[:-2])
        keys = words.mix(words.windows(hashes, 3)[whole] + of_text[whole].astype(np.uint64) * _TEXT_STEP)
        again = whole[_repeats(keys)]
        for k in range(3):
            covered[again + k] = True
    return [np.diff(at), word_chars, words.per_text(_SYMBOL[data], offsets), dup_lines, words.per_text(covered, at)]


def quality_verdict(text: Column | str, log_ratios: np.ndarray, min_score: float = MIN_SCORE) -> Column:
    """A struct with each text's counts, whether it fails the plain rules, its score and whether it stays.

    Null and empty texts have no words and fail the plain rules.
    """
    weight = log_ratios.astype(np.float64)

    def judge(column: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in words.slices(column):
            hashes, at = words.word_hashes(data, offsets, lower=True)
            single, pairs, follows = gram_buckets(hashes, at)
            n_words = np.diff(at)
            score = words.per_text(weight[single] + np.where(follows, weight[pairs], 0), at) / np.maximum(2 * n_words - 1, 1)
            exact, exact_at = words.word_hashes(data, offsets)
            features = text_features(data, offsets, exact, exact_at)
            failed = (n_words < MIN_WORDS) | (100 * features[4] > MAX_REPEATED_PERCENT * n_words)
            parts.append([*features, failed, score, ~failed & (score >= min_score)])
        kinds = [pa.int64()] * len(FEATURES) + [pa.bool_(), pa.float64(), pa.bool_()]
        names = [*FEATURES, "base_failed", "score", "kept"]
        columns = [pa.array(np.concatenate([part[i] for part in parts]) if parts else [], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, names)

    return F.arrow_udf(judge, VERDICT_TYPE)(text)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Keys of the documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    verdict = quality_verdict(docs["text"], fit_log_ratios(docs, trusted_documents(labels)))
    return docs.where(verdict["kept"])
