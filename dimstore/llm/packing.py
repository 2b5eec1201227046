"""Documents packed into token sequences of one length, by the sum-of-squares rule.

Every open sequence has a gap, the tokens it can still take.  Each piece goes where the number of
open sequences of each gap, squared and summed, becomes smallest: gaps stay varied, so a later
piece finds one that it fills.  Longer pieces are placed first, and a new sequence is opened only
when no open one has room.

Pieces are packed in groups of a few thousand, each in one task.  A group needs about one sequence
more than its tokens would fill, so groups cost next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstore.llm import words
from dimstore.llm.byte_tokens import byte_encoding
from dimstore.session import saved_table

LENGTH = 2048
# Pieces of one group: few enough for a task's memory, many enough to fill all but one or two sequences.
GROUP = 8192

_ready: dict[int, tiktoken.Encoding] = {}


def token_pieces(df: DataFrame, tokenizer_json: str, length: int = LENGTH, end: int = 0, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all but the text) with ``piece``, ``start``, ``length`` and ``token_ids``.

    A document is the ids of its whole text and then the id ``end``.  Only one longer than
    ``length`` is cut: every piece but the first has exactly that many tokens.  ``start`` counts
    the document's ids before the piece, and ``token_ids`` holds four bytes for each id,
    little-endian.  Null texts count as empty and give one piece of one token.
    Columns of ``df`` with these four names are replaced.
    """
    made = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()), T.StructField("token_ids", T.BinaryType())]
    kept = [c for c in (keep if keep is not None else df.columns) if c != text and c not in {f.name for f in made}]
    source = df.select(*(F.col(c) for c in kept), F.col(text).alias("__text"))
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    last = int(end).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _ready:
            _ready[key] = byte_encoding(shared.value)
        for batch in batches:
            column = batch.column(len(kept)).fill_null("")
            for first, stop, _, _ in words.slices(column):
                row, piece, start, ids = [], [], [], []
                for i, document in enumerate(column[first:stop].to_pylist(), first):
                    tokens = _ready[key].encode_to_numpy(document, allowed_special="all").astype("<u4").tobytes() + last
                    cuts = [0, *range(len(tokens) % (4 * length) or 4 * length, len(tokens), 4 * length)]
                    row += [i] * len(cuts)
                    piece += range(len(cuts))
                    start += [c // 4 for c in cuts]
                    ids += [tokens[a:b] for a, b in zip(cuts, [*cuts[1:], len(tokens)])]
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row, pa.int64())) for c in batch.columns[:len(kept)]), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(t) // 4 for t in ids], pa.int64()), pa.array(ids, pa.binary())],
                    [*kept, *(f.name for f in made)])

    return source.mapInArrow(run, T.StructType([*(source.schema[c] for c in kept), *made]))


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (0, 1, ...) of each piece and its place there; lengths are 1 to ``size``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(size + 1, np.int64)  # open sequences for each gap; neither full nor empty ones count
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    started = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        # growth of the sum of squares by gap, halved: one sequence leaves this gap and, unless it is full, enters another
        growth = np.where(count[need:size] > 0, 0.5 - count[need:size], np.inf)
        growth[1:] += count[1:size - need] + 0.5
        gap = need + int(growth.argmin()) if need < size else size
        if gap < size and count[gap]:
            count[gap] -= 1
            sequence[i] = waiting[gap].pop()
        else:
            gap, sequence[i], started = size, started, started + 1
        offset[i] = size - gap
        if gap > need:
            count[gap - need] += 1
            waiting[gap - need].append(int(sequence[i]))
    return sequence, offset


def pack(pieces: DataFrame, size: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of at most ``size`` tokens as the rule finds.

    ``pieces`` needs a column ``length`` from 1 to ``size``; other columns are carried along.  The
    pieces of a sequence follow each other without a gap from offset 0.  Repeated rows are placed each.
    An empty table gives an empty one.  Columns ``sequence_id`` and ``offset`` of the input are replaced.
    """
    stored = saved_table(pieces.drop("sequence_id", "offset"), "pieces")
    groups = -(-stored.count() // group) or 1
    # positions in a stored table stay the same when a task is run again
    dealt = stored.select(F.pmod(F.monotonically_increasing_id(), F.lit(groups)).alias("__group"), "*")

    def run(table: pa.Table) -> pa.Table:
        sequence, offset = place(table.column("length").to_numpy(), size)
        sequence += table.column("__group")[0].as_py() << 32
        return table.drop_columns("__group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    made = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return dealt.groupBy("__group").applyInArrow(run, T.StructType([*stored.schema, *made]))


def sequences(packed: DataFrame) -> DataFrame:
    """``token_ids`` of each whole sequence, for tables that :func:`pack` made from pieces with token ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))  # at most one sequence long
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["token_ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("token_ids"))
