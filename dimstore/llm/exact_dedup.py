"""Exact deduplication by exchanging short, compressed fingerprints before any text moves.

Each part of the corpus sends its sorted distinct fingerprints, Golomb-coded, to the owners of
their ranges.  An owner answers each part with a bitmap of those that occur elsewhere too.
Only the texts behind set bits are shuffled, once for each part and distinct text, and
compared byte by byte, so a chance match of fingerprints never joins two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dimstore.llm import words
from dimstore.session import broadcast_if_small, scratch_path

WHITE_SPACE = bytes(np.flatnonzero(words.SPACE).tolist())
FINGERPRINTS_PER_OWNER = 4_000_000
# Fingerprint bits beyond those that number the rows: one row in 2**10 is suspected by chance.
SPARE_BITS = 10

MARKS = "part long, doc_id {id}, n_chars long, digest binary"


def _normal(texts: pa.Array) -> list[bytes]:
    return [t.translate(None, WHITE_SPACE) for t in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(batches):
        digests = [hashlib.sha256(t).digest() for t in _normal(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(batch), task + number)), batch.column(0),
             pc.utf8_length(batch.column(1)).fill_null(0).cast(pa.int64()), pa.array(digests, pa.binary())],
            ["part", "doc_id", "n_chars", "digest"])


class FingerprintExchange:
    """What parts and owners of fingerprint ranges tell each other about ``n_rows`` rows."""

    def __init__(self, n_rows: int):
        self.bits = min(63, max(1, n_rows).bit_length() + SPARE_BITS)
        self.owners = 1 << max(0, (n_rows // FINGERPRINTS_PER_OWNER).bit_length())
        self.range_bits = self.bits - self.owners.bit_length() + 1

    def fingerprints(self, digests: pa.ChunkedArray) -> np.ndarray:
        joined = np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), ">u8")
        return (joined >> np.uint64(64 - self.bits)).astype(np.int64)

    @staticmethod
    def pack(values: np.ndarray, width: int) -> tuple[int, bytes, bytes]:
        """Golomb code with a power of two as divisor: sorted values below ``2**width`` as unary quotients and plain remainders of their steps."""
        steps = np.diff(values, prepend=0)
        low = max(0, width - len(values).bit_length())
        high = np.zeros(int((steps >> low).sum()) + len(steps), bool)
        high[np.cumsum((steps >> low) + 1) - 1] = True
        rest = (steps[:, None] >> np.arange(low)) & 1
        return low, np.packbits(high).tobytes(), np.packbits(rest.astype(bool)).tobytes()

    @staticmethod
    def unpack(n: int, low: int, high: bytes, rest: bytes) -> np.ndarray:
        ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:n]
        steps = (np.diff(ends, prepend=-1) - 1).astype(np.int64) << low
        if low:
            bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=n * low).reshape(n, low)
            steps += (bits.astype(np.int64) << np.arange(low)).sum(axis=1)
        return np.cumsum(steps)

    def send(self, part: pa.Table) -> pa.Table:
        """A row for each owner of any of the part's fingerprints."""
        values, counts = np.unique(self.fingerprints(part["digest"]), return_counts=True)
        owner = values >> self.range_bits
        rows = []
        for first, end in zip(*(lambda s: (s, [*s[1:], len(values)]))(np.flatnonzero(np.diff(owner, prepend=-1)).tolist())):
            low, high, rest = self.pack(values[first:end] & ((1 << self.range_bits) - 1), self.range_bits)
            rows.append({"owner": int(owner[first]), "part": part["part"][0].as_py(), "n": end - first, "low": low, "high": high,
                         "rest": rest, "repeated": np.packbits(counts[first:end] > 1).tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("owner", pa.int64()), ("part", pa.int64()), ("n", pa.int64()), ("low", pa.int64()),
                                                     ("high", pa.binary()), ("rest", pa.binary()), ("repeated", pa.binary())]))

    def answer(self, received: pa.Table) -> pa.Table:
        """For each part, a bitmap over what it sent: set where the fingerprint occurs in more than one row."""
        rows = received.to_pylist()
        values = np.concatenate([self.unpack(r["n"], r["low"], r["high"], r["rest"]) for r in rows])
        again = np.concatenate([np.unpackbits(np.frombuffer(r["repeated"], np.uint8), count=r["n"]) for r in rows]).astype(bool)
        again |= np.isin(values, (ordered := np.sort(values))[1:][ordered[1:] == ordered[:-1]])
        ends = np.cumsum([r["n"] for r in rows])[:-1]
        return pa.table({"part": received["part"], "owner": received["owner"], "n": received["n"],
                         "bitmap": pa.array([np.packbits(b).tobytes() for b in np.split(again, ends)], pa.binary())})

    def suspects(self, part: pa.Table, answers: pa.Table) -> pa.Table:
        """The rows of a part behind set bits."""
        own = self.fingerprints(part["digest"])
        answers = sorted(answers.to_pylist(), key=lambda r: r["owner"])
        marked = np.concatenate([np.unpackbits(np.frombuffer(r["bitmap"], np.uint8), count=r["n"]) for r in answers]).astype(bool)
        return part.select(["doc_id"]).filter(pa.array(np.isin(own, np.unique(own)[marked])))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct normalised text of a batch, with its best original and number of rows."""
    for batch in batches:
        table = pa.table({"normal": pa.array(_normal(batch.column(1)), pa.large_binary()), "doc_id": batch.column(0),
                          "n_chars": pc.utf8_length(batch.column(1)).fill_null(0).cast(pa.int64())})
        ordered = table.sort_by([("n_chars", "descending"), ("doc_id", "ascending")])  # null ids come last
        best = ordered.group_by("normal", use_threads=False).aggregate([("doc_id", "first"), ("n_chars", "first"), ([], "count_all")])
        ids = best["doc_id_first"]
        yield from pa.table({"normal": best["normal"].cast(pa.binary()), "doc_id": ids, "n_chars": best["n_chars_first"],
                             "n": best["count_all"]}).combine_chunks().to_batches()


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, keep_id (the row that stays of its group of equal texts), group_size, kept, text_sha256.

    Texts are equal if they are after deletion of white space; null counts as empty.  The
    longest original stays, then the one with the smallest doc_id; null ids come last.  Rows
    that repeat a doc_id with equal texts are one document, so each of them counts as kept.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    own = docs.select("doc_id", "text")

    marks_path = scratch_path(spark, "fingerprints")
    own.mapInArrow(_mark, MARKS.format(id=kind)).write.parquet(marks_path)
    marks = spark.read.parquet(marks_path)

    exchange = FingerprintExchange(marks.count())
    parts = marks.select("part", "doc_id", "digest").groupBy("part")
    sent = marks.select("part", "digest").groupBy("part").applyInArrow(
        lambda part: exchange.send(part), "owner long, part long, n long, low long, high binary, rest binary, repeated binary")
    answers = sent.groupBy("owner").applyInArrow(lambda received: exchange.answer(received), "part long, owner long, n long, bitmap binary")
    suspects_path = scratch_path(spark, "suspects")
    (parts.cogroup(answers.groupBy("part")).applyInArrow(lambda part, answers: exchange.suspects(part, answers), f"doc_id {kind}")
     .distinct().write.parquet(suspects_path))
    suspects = broadcast_if_small(spark.read.parquet(suspects_path).withColumnRenamed("doc_id", "suspect"), materialized=True)

    order = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    groups = (own.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
              .mapInArrow(_combine, f"normal binary, doc_id {kind}, n_chars long, n long")
              .groupBy("normal").agg(F.min(order).alias("best"), F.sum("n").alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("normal", 256)).alias("digest"), F.col("best.doc_id").alias("keep_id"), "group_size"))
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return (marks.join(groups, "digest", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


@F.arrow_udf(StringType())
def text_sha256(texts: pa.Array) -> pa.Array:
    """The digest under which ``group_equal_texts`` lists a text."""
    return pa.array([hashlib.sha256(t).hexdigest() for t in _normal(texts)], pa.string())


def keep_documents(docs: DataFrame, decisions: DataFrame, key: Column | None = None) -> DataFrame:
    """The rows of ``docs`` without those that ``decisions`` drops, which has doc_id, text_sha256 and kept for each row.

    A doc_id that several rows share, null included, is decided text by text: each kept text
    stays once, in its longest original.  If ``key`` tells the texts apart instead, computed
    from ``docs``, then ``decisions`` has it as ``key``.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "decisions")
    decisions.select("doc_id", F.col("text_sha256" if key is None else "key").alias("digest"), "kept").write.parquet(path)
    decisions = spark.read.parquet(path)
    path = scratch_path(spark, "known")
    decisions.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1").write.parquet(path)
    known = spark.read.parquet(path)
    dropped, shared = (known.where(c).select(F.col("doc_id").alias("other_id")) for c in ("not kept", "kept and n > 1"))
    same = F.col("doc_id").eqNullSafe(F.col("other_id"))
    left = docs.join(broadcast_if_small(dropped, materialized=True), same, "left_anti")
    if not shared.head(1):
        return left
    shared = broadcast_if_small(shared, materialized=True)
    texts = (decisions.where("kept").join(shared, same, "left_semi").distinct()
             .select(F.col("doc_id").alias("other_id"), F.col("digest").alias("other_digest")))
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    rows = (left.join(shared, same, "left_semi").select("doc_id", (text_sha256("text") if key is None else key).alias("digest"), row)
            .join(texts, same & (F.col("digest") == F.col("other_digest")), "left_semi")
            .groupBy("doc_id", "digest").agg(F.max_by("row", F.struct(F.length("row.text"), "row.text")).alias("row")))
    return left.join(shared, same, "left_anti").union(rows.select("row.*"))
