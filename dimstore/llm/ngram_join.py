"""Near-duplicate join on word n-grams: exact Jaccard similarity by walking prefix trees.

A document links to another if their sets of n-grams overlap by at least ``MIN_PERCENT`` of the
union.  The work narrows in exact steps:

1. N-grams go to the owners of their hash ranges, which count how many of each document's
   occur in another document.  With less than ``MIN_PERCENT`` of them shared, no link is possible.
2. The remaining sets are grouped by n-grams they share among their rarest; whatever the common
   order of n-grams, two sets that link must share one among the first of it.  The owners count
   how many sets hold each n-gram, so that passages found in many texts chain no groups together,
   however large the corpus.
3. Each group is stored as a trie of sets, common n-grams first.  All sets walk it together:
   one overlap count serves every set below a node, and branches whose remaining length cannot
   reach the needed overlap are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstore.llm import words
from dimstore.llm.components import connected_components
from dimstore.session import broadcast_if_small, saved_and_freed

WORDS = 5
MIN_PERCENT = 75

BYTES_PER_OWNER = 32_000_000   # of text whose n-grams one task counts
SENT_AT_ONCE = 1_000_000       # n-grams that a task sorts by owner before sending
SETS_TOGETHER = 1000           # small groups share tries of about so many sets
BLOCK = 4000                   # most sets of one group in a trie; a larger group is joined block by block

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
PARCELS = "owner long, sender long, keys binary, counts binary, grams binary"


def _parcels(keys: list[int], sets: list[np.ndarray], owner_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows for the owners of n-grams: the first key as the sender's name, keys of the sets, how many n-grams of each, and four bytes of each n-gram after the owner's bits."""
    grams = np.concatenate(sets) * _SPREAD
    number = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    owner = (grams >> np.uint64(64 - owner_bits)).astype(np.int32) if owner_bits else np.zeros(len(grams), np.int32)
    order = np.argsort(owner.astype(np.uint16) if owner_bits <= 16 else owner, kind="stable")
    number, keys = number[order], np.array(keys, np.int64)
    rest = ((grams[order] << np.uint64(owner_bits)) >> np.uint64(32)).astype(np.uint32)
    rows, ends = [], np.searchsorted(owner[order], np.arange((1 << owner_bits) + 1))
    for own, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        if b > a:
            heads = np.flatnonzero(np.diff(number[a:b], prepend=-1))
            rows.append((own, keys[number[a:b][heads]].tobytes(), np.diff(heads, append=b - a).astype(np.int32).tobytes(), rest[a:b].tobytes()))
    columns = list(zip(*rows))
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array([keys[0]] * len(rows), pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                     ["owner", "sender", "keys", "counts", "grams"])


def _send(pairs: Iterator[tuple[int, np.ndarray]], owner_bits: int) -> Iterator[pa.RecordBatch]:
    keys, sets, size = [], [], 0
    for key, own in pairs:
        if len(own):
            keys.append(key)
            sets.append(own)
            size += len(own)
        if size >= SENT_AT_ONCE:
            yield from _parcels(keys, sets, owner_bits)
            keys, sets, size = [], [], 0
    if sets:
        yield from _parcels(keys, sets, owner_bits)


def _received(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    read = lambda name, kind: np.frombuffer(b"".join(parcels[name].to_pylist()), kind)
    return read("keys", np.int64), read("counts", np.int32), read("grams", np.uint32)


def _count_shared(parcels: pa.Table) -> pa.Table:
    """An answer to each parcel: for each of its sets, how many of the n-grams came from other sets too."""
    _, counts, grams = _received(parcels)
    ordered = np.sort(grams)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    shared = twice[np.minimum(np.searchsorted(twice, grams), len(twice) - 1)] == grams if len(twice) else np.zeros(len(grams), bool)
    shared = np.add.reduceat(shared, np.cumsum(counts) - counts, dtype=np.int32)
    ends = np.cumsum([len(c) // 4 for c in parcels["counts"].to_pylist()])[:-1]
    return pa.table({"sender": parcels["sender"], "keys": parcels["keys"], "counts": parcels["counts"],
                     "shared": pa.array([part.tobytes() for part in np.split(shared, ends)], pa.binary())})


def _add_answers(answers: pa.Table) -> pa.Table:
    """Size of each set that a sender asked about, and how many of its n-grams are shared, over all owners."""
    read = lambda name, kind: np.frombuffer(b"".join(answers[name].to_pylist()), kind)
    keys, at = np.unique(read("keys", np.int64), return_inverse=True)
    total = lambda name: np.bincount(at, read(name, np.int32), len(keys)).astype(np.int64)
    return pa.table({"key": keys, "n": total("counts"), "shared": total("shared")})


def _chain_sharing(parcels: pa.Table) -> pa.Table:
    """Edges that connect all sets with an n-gram in common."""
    keys, counts, grams = _received(parcels)
    keys = np.repeat(keys, counts)
    order = np.lexsort((keys, grams))
    keys, grams = keys[order], grams[order]
    same = grams[1:] == grams[:-1]
    pairs = np.unique(np.stack([keys[:-1][same], keys[1:][same]], axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _count_holders(parcels: pa.Table) -> pa.Table:
    """Each parcel with the rank of its n-grams by the number of sets that hold them, on a scale of logarithms."""
    grams = _received(parcels)[2]
    _, at, counts = np.unique(grams, return_inverse=True, return_counts=True)
    ranks = np.minimum(10 * np.log2(counts), 255).astype(np.uint8)[at]
    ends = np.cumsum([len(g) // 4 for g in parcels["grams"].to_pylist()])[:-1]
    return parcels.append_column("ranks", pa.array([part.tobytes() for part in np.split(ranks, ends)], pa.binary()))


def _rarest_grams(parcels: pa.Table) -> pa.Table:
    """A sender's parcels again, with only as many of each set's rarest n-grams as a link cannot do without.

    N-grams are told apart by their owner and the four bytes sent, so a few may pass for one.
    They are still counted singly, and whoever holds either is grouped with both: no link is lost.
    """
    keys, counts, grams = _received(parcels)
    ranks = np.frombuffer(b"".join(parcels["ranks"].to_pylist()), np.uint8)
    owner = np.repeat(parcels["owner"].to_numpy(), [len(r) for r in parcels["ranks"].to_pylist()])
    keys, number = np.unique(keys, return_inverse=True)
    number = np.repeat(number, counts)
    order = np.lexsort((grams, owner, ranks, number))
    sizes = np.bincount(number, minlength=len(keys))
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = order[place < np.repeat(sizes + (-MIN_PERCENT * sizes // 100) + 1, sizes)]
    first = first[np.lexsort((number[first], owner[first]))]
    number, owner, grams = number[first], owner[first], grams[first]
    rows, ends = [], np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        heads = np.flatnonzero(np.diff(number[a:b], prepend=-1))
        rows.append((int(owner[a]), keys[number[a:b][heads]].tobytes(), np.diff(heads, append=b - a).astype(np.int32).tobytes(), grams[a:b].tobytes()))
    columns = list(zip(*rows))
    return pa.table({"owner": pa.array(columns[0], pa.int64()), **{name: pa.array(c, pa.binary()) for name, c in zip(("keys", "counts", "grams"), columns[1:])}})


def group_by_rare_grams(sets: DataFrame, owner_bits: int) -> DataFrame:
    """(node, component) for the ``sets`` (key, grams: packed 64-bit hashes) that share n-grams among their rarest; sets that link are in one component."""
    def send(batches):
        yield from _send(((key, np.frombuffer(packed, np.uint64)) for batch in batches
                          for key, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), owner_bits)

    sharing = (sets.select("key", "grams").mapInArrow(send, PARCELS)
               .groupBy("owner").applyInArrow(_count_holders, PARCELS + ", ranks binary")
               .groupBy("sender").applyInArrow(_rarest_grams, "owner long, keys binary, counts binary, grams binary")
               .groupBy("owner").applyInArrow(_chain_sharing, "a long, b long"))
    return connected_components(saved_and_freed(sharing, "sharing"))


class SetTrie:
    """Sets of numbers as a prefix tree, and the links between them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        values, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int32)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        kept = counts[ids] > 1  # an n-gram in a single set overlaps with nothing
        ids, owner = rank[ids[kept]], owner[kept]
        order = np.lexsort((ids, owner))
        ends = np.searchsorted(owner[order], np.arange(len(sets) + 1))
        paths = [ids[order[a:b]] for a, b in zip(ends[:-1], ends[1:])]
        self.order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.paths = [paths[i] for i in self.order]
        self.sizes = self.sizes[self.order]
        # for each number, the positions of the sets that hold it
        place = np.empty(len(sets), np.int64)
        place[self.order] = np.arange(len(sets))
        holders = np.argsort(ids, kind="stable")
        self.holders = place[owner[holders]]
        self.held = np.searchsorted(ids[holders], np.arange(len(values) + 1))
        self.common = np.zeros(len(sets) + 1, np.int64)  # length of the path that a set has in common with the one before
        for i in range(1, len(sets)):
            a, b = self.paths[i - 1], self.paths[i]
            n = min(len(a), len(b))
            other = np.flatnonzero(a[:n] != b[:n])
            self.common[i] = other[0] if len(other) else n

    def _overlaps(self, segment: np.ndarray) -> np.ndarray:
        """How many numbers of a path segment each set holds."""
        starts, lengths = self.held[segment], self.held[segment + 1] - self.held[segment]
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.holders[at], minlength=len(self.paths))

    def links(self, blocks: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Pairs of linked sets that connect everything linked; with ``blocks``, only pairs of different blocks are tried."""
        n = len(self.paths)
        group, found = np.arange(n), []
        blocks = blocks[self.order] if blocks is not None else None
        lengths = np.array(list(map(len, self.paths)))
        stack = [(0, n, 0, np.zeros(n, np.int64))]
        while stack:
            first, end, depth, overlap = stack.pop()
            # extend to where the sets below part, or the first of them ends
            to = int(min(self.common[first + 1:end].min(), lengths[first])) if end - first > 1 else int(lengths[first])
            if to > depth:
                overlap = overlap + self._overlaps(self.paths[first][depth:to])
            # enough can only come if the rest of the longest path below is all shared
            possible = 7 * (overlap[:end] + lengths[first:end].max() - to) >= 3 * (self.sizes[:end] + self.sizes[first:end].min())
            if not possible.any():
                continue
            while first < end and lengths[first] == to:
                linked = 100 * overlap[:first] >= MIN_PERCENT * (self.sizes[:first] + self.sizes[first] - overlap[:first])
                linked &= group[:first] != group[first]
                if blocks is not None:
                    linked &= blocks[:first] != blocks[first]
                for other in np.unique(group[:first][linked]):
                    found.append((self.order[first], self.order[int(np.flatnonzero(linked & (group[:first] == other))[0])]))
                    group[group == other] = group[first]
                first += 1
            if first < end:
                parts = [first, *(first + 1 + np.flatnonzero(self.common[first + 1:end] <= to)).tolist(), end]
                stack.extend((a, b, to, overlap) for a, b in zip(parts, parts[1:]))
        return found


def _link_group(rows: pa.Table) -> pa.Table:
    keys, blocks = rows["key"].to_numpy(), rows["block"].to_numpy()
    trie = SetTrie([np.frombuffer(s, np.uint64) for s in rows["grams"].to_pylist()])
    links = np.array(trie.links(blocks if rows["across"][0].as_py() else None), np.int64).reshape(-1, 2)
    return pa.table({"a": keys[links[:, 0]], "b": keys[links[:, 1]]})


def document_key(doc_id: Column, text: Column) -> Column:
    """Tells documents apart: rows with the same doc_id and text are one."""
    return F.xxhash64(doc_id, F.coalesce(text, F.lit("")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, n_shingles (size of its set) and component_id, the smallest doc_id that links reach."""
    return group_near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, key (its ``document_key``), n_shingles, component_id, and whether it is the one document ``kept`` of its component.

    Sets hold runs of ``WORDS`` lower-cased words; a shorter text gives its whole sequence as one
    run.  Null texts and texts without words have no runs and link with nothing.  Rows that
    repeat a doc_id with the same text are one document.  Null ids are passed over as component
    ids unless a component has no other.  The document with the smallest doc_id is kept; of
    several that share it, the one with the smallest key.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key"), text.alias("text"))

    base = saved_and_freed(keyed.select("doc_id", "key", F.octet_length("text").alias("size")), "documents")
    owner_bits = max(0, ((base.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_OWNER).bit_length())

    def send_all(batches):
        yield from _send((pair for batch in batches for pair in zip(batch.column(0).to_pylist(), words.shingle_sets(batch.column(1), WORDS))), owner_bits)

    copies = base.groupBy("key").agg(F.count("*").alias("copies"))
    sizes = saved_and_freed(keyed.select("key", "text").mapInArrow(send_all, PARCELS)
                   .groupBy("owner").applyInArrow(_count_shared, "sender long, keys binary, counts binary, shared binary")
                   .groupBy("sender").applyInArrow(_add_answers, "key long, n long, shared long")
                   .groupBy("key").agg(F.sum("n").alias("n"), F.sum("shared").alias("shared"))
                   .join(copies, "key").select("key", (F.col("n") / F.col("copies")).cast("long").alias("n_shingles"),
                                               (100 * F.col("shared") >= MIN_PERCENT * F.col("n")).alias("possible")), "sizes")

    def make_sets(batches):
        for batch in batches:
            first: dict[bytes, int] = {}
            keys, same, grams = batch.column(0).to_pylist(), [], []
            for key, own in zip(keys, words.shingle_sets(batch.column(1), WORDS)):
                packed = own.tobytes()
                grams.append(None if packed in first else packed)
                same.append(first.setdefault(packed, key))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(same, pa.int64()), pa.array(grams, pa.binary())], ["key", "same_as", "grams"])

    possible = broadcast_if_small(sizes.where("possible").select("key"), materialized=True)
    sets = saved_and_freed(keyed.select("key", "text").join(possible, "key", "left_semi").mapInArrow(make_sets, "key long, same_as long, grams binary"), "sets")
    distinct = sets.where("grams is not null").select("key", "grams")

    groups = group_by_rare_grams(distinct, owner_bits)

    # small groups share tries; a group above BLOCK sets is cut into blocks, and each pair of blocks meets once
    counted = groups.groupBy("component").agg(F.count("*").alias("members"))
    bins = max(1, groups.count() // SETS_TOGETHER)
    n_blocks = F.ceil(F.col("members") / BLOCK)
    placed = (groups.join(broadcast_if_small(counted), "component")
              .select(F.col("node").alias("key"), F.when(n_blocks == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")).alias("group"),
                      n_blocks.alias("blocks"), F.pmod(F.xxhash64("node"), n_blocks).alias("block")))
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    tries = (placed.join(distinct, "key").select("*", meets)
             .select("key", "grams", "block", "blocks", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     (F.col("block") != F.col("other")).alias("across")))
    links = saved_and_freed(tries.groupBy("group", "blocks", "low", "high").applyInArrow(lambda rows: _link_group(rows), "a long, b long"), "links")
    linked = connected_components(links.union(sets.where("key <> same_as").select("key", "same_as")))

    members = saved_and_freed(base.select("doc_id", "key").join(linked.withColumnRenamed("node", "key"), "key"), "members")
    named = members.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("kept_key"))
    labels = members.select("key", "component").distinct().join(named, "component").select("key", "component_id", "kept_key")
    return (base.select("doc_id", "key").join(sizes.select("key", "n_shingles"), "key", "left").join(labels, "key", "left")
            .select("doc_id", "key", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
                    (F.coalesce("kept_key", "key") == F.col("key")).alias("kept")))
