"""Quality classifier without hand labels: heuristic labellers vote, their accuracies are estimated, and the result trains a linear scorer.

Each labeller calls a text good or bad or abstains.  Expectation-maximisation over the counts of
all vote patterns finds how reliable each one is and how probably each pattern means a good
text.  With these probabilities as soft labels, hashed words and word pairs get log-odds weights;
a text's score is their mean, so it also judges texts on which the labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstore.llm import words
from dimstore.llm.quality_rules import BUCKETS, gram_buckets, text_features

BAD, GOOD, ABSTAIN = 0, 1, 2
ROUNDS = 100
PRIOR_COUNT = 100   # of each bucket in either class, so that rare n-grams say little
# What is thought of every labeller beforehand: chances of a vote for bad, for good and of none, given
# a bad and a good text.  Each sees only some defects but seldom errs.  Counted as so many times the
# texts of that quality; without it, defects that come together would pass for the only bad ones.
PRIOR_VOTES = np.array([[0.25, 0.6, 0.15], [0.001, 0.8, 0.199]])
PRIOR_WEIGHT = np.array([1, 20])
MIN_SCORE = -0.25   # mean log odds of a text that stays

_CAPITAL, _LETTER, _SHOUT = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = True
_SHOUT[33] = True


def _vote(value: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN)) + np.zeros(len(value), np.int64)


def votes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per labeller: length, symbols, repeated lines, repeated passages, capitals, exclamation marks, word length."""
    hashes, at = words.word_hashes(data, offsets)
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat = text_features(data, offsets, hashes, at)
    capitals, letters, shouts = (words.per_text(mark[data], offsets) for mark in (_CAPITAL, _LETTER, _SHOUT))
    some, length = np.maximum(n_words, 1), word_chars / np.maximum(n_words, 1)
    return np.stack([
        _vote(n_words, n_words >= 50, n_words < 10),
        _vote(n_words, 100 * n_symbols <= n_words, 10 * n_symbols > some),
        _vote(n_words, n_dup_lines == 0, n_dup_lines >= 3),
        _vote(n_words, 20 * n_repeat <= n_words, 10 * n_repeat > 3 * some),
        _vote(n_words, 5 * capitals <= letters, 2 * capitals > letters),
        _vote(n_words, 50 * shouts <= n_words, 5 * shouts > some),
        _vote(n_words, (length >= 3) & (length <= 10), (length < 2) | (length > 15)),
    ])


N_LABELLERS = 7
PATTERNS = 3 ** N_LABELLERS
_DIGITS = np.arange(PATTERNS) // 3 ** np.arange(N_LABELLERS)[:, None] % 3  # the votes in each pattern


def _patterns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (votes(data, offsets) * 3 ** np.arange(N_LABELLERS)[:, None]).sum(axis=0)


def probability_good(counts: np.ndarray) -> np.ndarray:
    """For each vote pattern, the probability that it means a good text, given how often each pattern occurs.

    Each labeller looks for another defect, so the start is that one vote for bad outweighs the
    rest.  Labellers count as independent given the quality.
    """
    good = np.where((_DIGITS == BAD).any(axis=0), 0.1, 0.9)
    for _ in range(ROUNDS):
        log_odds = np.zeros(PATTERNS)
        for quality, sign, kind in ((good, 1, GOOD), (1 - good, -1, BAD)):
            weight = counts * quality
            log_odds += sign * np.log(weight.sum() + 1)
            for own in _DIGITS:
                chance = np.bincount(own, weight, 3) + PRIOR_WEIGHT[kind] * (weight.sum() + 1) * PRIOR_VOTES[kind]
                log_odds += sign * np.log(chance / chance.sum())[own]
        renewed = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        done = np.abs(renewed - good).max() < 1e-6
        good = renewed
        if done:
            break
    return good


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(PATTERNS, np.int64)
    for batch in batches:
        for _, _, data, offsets in words.slices(batch.column(0)):
            counts += np.bincount(_patterns(data, offsets), minlength=PATTERNS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["pattern", "n"])


def fit_labels(docs: DataFrame) -> np.ndarray:
    """Probability of a good text for each vote pattern, from all rows of ``docs``."""
    rows = docs.select("text").mapInArrow(_count_patterns, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(PATTERNS)
    counts[rows["pattern"].to_numpy()] = rows["n"].to_numpy()
    return probability_good(counts)


def fit_weights(docs: DataFrame, good: np.ndarray) -> np.ndarray:
    """Log odds of good against bad for each n-gram bucket; all rows count, each by its soft label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS))
        for batch in batches:
            for _, _, data, offsets in words.slices(batch.column(0)):
                hashes, at = words.word_hashes(data, offsets, lower=True)
                single, pairs, follows = gram_buckets(hashes, at)
                label = np.repeat(good[_patterns(data, offsets)], np.diff(at))
                for quality, weight in enumerate((1 - label, label)):
                    counts[quality] += np.bincount(single, weight, BUCKETS) + np.bincount(pairs[follows], weight[follows], BUCKETS)
        used = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "bad", "good"])

    rows = (docs.select("text").mapInArrow(count, "bucket long, bad double, good double")
            .groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow())
    counts = np.zeros((2, BUCKETS))
    counts[:, rows["bucket"].to_numpy()] = rows["bad"].to_numpy(), rows["good"].to_numpy()
    both = counts.sum(axis=0)
    share = counts.sum(axis=1) / max(both.sum(), 1)
    # a bucket's usual count is added in the proportion of the classes, which leaves it neutral
    bad, good_ = (np.log((own + PRIOR_COUNT * part + 1e-9) / (part + 1e-9)) for own, part in zip(counts, share))
    return good_ - bad


def quality_score(text: Column | str, good: np.ndarray, weights: np.ndarray, min_score: float = MIN_SCORE) -> Column:
    """A struct for each text: ``label`` (probability by the votes), ``score`` (by the linear scorer) and ``kept``.

    Null and empty texts have a score of 0 and are not kept.
    """

    def judge(column: pa.Array) -> pa.Array:
        label, score, kept = [np.zeros(0)], [np.zeros(0)], [np.zeros(0, bool)]
        for _, _, data, offsets in words.slices(column):
            hashes, at = words.word_hashes(data, offsets, lower=True)
            single, pairs, follows = gram_buckets(hashes, at)
            n_words = np.diff(at)
            label.append(good[_patterns(data, offsets)])
            score.append(words.per_text(weights[single] + np.where(follows, weights[pairs], 0), at) / np.maximum(2 * n_words - 1, 1))
            kept.append((score[-1] >= min_score) & (n_words > 0))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in (label, score, kept)], ["label", "score", "kept"])

    return F.arrow_udf(judge, "struct<label:double,score:double,kept:boolean>")(text)
