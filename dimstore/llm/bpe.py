"""Byte-pair encoding by speculation: guess each word's tokens, verify the guess, merge exactly only where it fails.

The guess is the longest vocabulary entry at each position.  It equals the exact result if no
merge would ever have crossed the border between two neighbouring tokens, which depends on that
pair of tokens alone; all pairs of a batch are checked together.  Words that fail are merged
step by step in rank order.

Works for vocabularies of the kind "lower-case words with an end-of-word suffix over byte
symbols", read from a tokenizer's JSON file.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dimstore.llm import words

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
SUFFIX = "</w>"
# Encoded words kept by each Python worker; the store is emptied when it is full.
KEPT_WORDS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = iter(range(256, 512))
    return [chr(b if b in plain else next(moved)) for b in range(256)]


class WordTokenizer:
    """Encodes and decodes with the vocabulary and merges of a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model.get("end_of_word_suffix") != SUFFIX:
            raise ValueError(f"the vocabulary must mark word ends with {SUFFIX}")
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.names = {i: s for s, i in (self.ids | self.special).items()}
        self.symbols = {b: s for b, s in enumerate(byte_symbols())}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {m: r for r, m in enumerate(merges)}
        self.longest: dict[str, int] = {}  # entry, by its first two symbols
        for name in self.ids:
            self.longest[name[:2]] = max(self.longest.get(name[:2], 1), len(name))
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self._prepare_borders(merges)

    def _prepare_borders(self, merges: list[tuple[str, str]]) -> None:
        """For each token, the symbols that lie at its left and right edge while it is being built, and until which merge."""
        n, never = max(self.ids.values()) + 1, len(merges)
        pairs = np.array([(self.ids[a], self.ids[b]) for a, b in merges], np.int64).reshape(-1, 2)
        made = np.array([self.ids[a + b] for a, b in merges], np.int64)
        self.pair_keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.pair_order = np.argsort(self.pair_keys)
        self.pair_keys = self.pair_keys[self.pair_order]
        part, rank = np.full((2, n), -1), np.full(n, never)
        part[:, made], rank[made] = pairs.T, np.arange(len(merges))
        self.edges = []
        for side in (1, 0):  # the right edge of a left token, the left edge of a right one
            symbol, until, levels = np.arange(n), np.full(n, never), []
            while (symbol >= 0).any():
                levels.append((symbol, until))
                until = np.where(symbol >= 0, rank[symbol], never)
                symbol = np.where(symbol >= 0, part[side][symbol], -1)
            self.edges.append(levels)
        whole = [self.merge(self._split(name)) for name in (self.names[i] for i in range(n) if i in self.names)]
        self.reachable = np.zeros(n, bool)
        self.reachable[[w[0] for w in whole if len(w) == 1]] = True

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether exact merging keeps the border between each ``left`` token and the ``right`` one after it."""
        fine = self.reachable[left] & self.reachable[right]
        for a, a_until in self.edges[0]:
            x, x_until = a[left], a_until[left]
            for b, b_until in self.edges[1]:
                y = b[right]
                both = np.flatnonzero(fine & (x >= 0) & (y >= 0))
                if not len(both):
                    continue
                key = x[both] << 32 | y[both]
                at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
                rank = self.pair_order[at]
                # at equal rank the merge further left comes first
                crossed = (self.pair_keys[at] == key) & (rank < x_until[both]) & (rank <= b_until[right[both]])
                fine[both[crossed]] = False
        return fine

    def _split(self, symbols: str) -> list[str]:
        """Single byte symbols, the last with the suffix if the string ends a word."""
        if symbols.endswith(SUFFIX) and len(symbols) > len(SUFFIX):
            body = symbols[:-len(SUFFIX)]
            return [*body[:-1], body[-1] + SUFFIX]
        return list(symbols)

    def merge(self, parts: list[str]) -> list[int]:
        """Exact encoding: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return [self.ids[p] for p in parts]

    def guess(self, symbols: str) -> list[int]:
        """Longest vocabulary entry at each position; ``symbols`` ends with the suffix."""
        ids, at, body, known = [], 0, len(symbols) - len(SUFFIX), self.ids.get
        while at < body:
            reach = self.longest.get(symbols[at:at + 2], 1)
            found = known(symbols[at:])
            if found is not None:
                ids.append(found)
                break
            end = min(body - 1, at + reach)
            while (found := known(symbols[at:end])) is None:
                end -= 1
            ids.append(found)
            at = end
        return ids

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not stored yet."""
        names = list(pieces)
        symbols = ["".join(map(self.symbols.__getitem__, piece.encode())) + SUFFIX for piece in names]
        guesses = list(map(self.guess, symbols))
        ends = np.cumsum([0, *map(len, guesses)])
        ids = np.fromiter((i for g in guesses for i in g), np.int64, ends[-1])
        fine = np.ones(len(ids), bool)
        inner = np.ones(len(ids), bool)
        inner[ends[1:] - 1] = False
        at = np.flatnonzero(inner)
        if len(at):
            pairs, back = np.unique(ids[at] << 32 | ids[at + 1], return_inverse=True)
            fine[at] = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[back]
        fine &= self.reachable[ids]
        packed, ends = ids.astype("<u4").tobytes(), (4 * ends).tolist()
        self.pieces.update(zip(names, [packed[a:b] for a, b in zip(ends, ends[1:])]))
        for i in np.flatnonzero(~np.logical_and.reduceat(fine, np.array(ends[:-1]) // 4)).tolist():
            self.pieces[names[i]] = struct.pack(f"<{len(exact := self.merge(self._split(symbols[i])))}I", *exact)

    def split(self, text: str) -> list[str]:
        """Pieces of a text without special tokens: normalised, lower-cased, cut at spaces and between kinds of characters."""
        return PIECE.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        # no piece holds a space or line feed, so each word between them is encoded once
        split = [text.replace("\n", " ").split(" ") for text in texts]
        needed = set().union(*split)
        new = needed.difference(self.words)
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            self.pieces.clear()
            new = needed
        for word in [word for word in new if self.special_pattern.search(word)]:
            parts = self.special_pattern.split(word)
            self._learn_words(parts[::2])
            self.words[word] = b"".join(self.special[part].to_bytes(4, "little") if i % 2 else self.words[part] for i, part in enumerate(parts))
            new.discard(word)
        self._learn_words(list(new))
        return [b"".join(map(self.words.__getitem__, part)) for part in split]

    def _learn_words(self, new: list[str]) -> None:
        """Encode words without special tokens."""
        cut = list(map(self.split, new))
        pieces = set().union(*cut).difference(self.pieces)
        if pieces:
            self.learn(pieces)
        known = self.pieces.__getitem__
        self.words.update(zip(new, [known(parts[0]) if len(parts) == 1 else b"".join(map(known, parts)) for parts in cut]))

    def decode(self, ids: bytes) -> str:
        """The tokens' strings with a space between each two."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ready: dict[int, WordTokenizer] = {}


def encode_and_decode(df: DataFrame, tokenizer_json: str, text: str = "text", keep: list[str] | None = None, decode: bool = True) -> DataFrame:
    """Columns ``keep`` (default: all) with ``token_ids``, ``n_tokens`` and ``decoded_text`` for each row's whole text.

    ``token_ids`` is binary, four bytes for each id, little-endian.  Null texts count as empty:
    no tokens and an empty decoded text.  Without ``decode``, ``decoded_text`` is null.  Columns of ``df`` with these three names are replaced.
    """
    made = [T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType()), T.StructField("decoded_text", T.StringType())]
    kept = [c for c in (keep if keep is not None else df.columns) if c not in {f.name for f in made}]
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    source = df.select(*(df[c] for c in kept), df[text].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _ready:
            _ready[key] = WordTokenizer(shared.value)
        tokenizer = _ready[key]
        for batch in batches:
            column = batch.column(len(kept)).fill_null("")
            for first, end, _, _ in words.slices(column):
                ids = tokenizer.encode(column[first:end].to_pylist())
                columns = [c[first:end] for c in batch.columns[:len(kept)]]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), 
                     pa.array(map(tokenizer.decode, ids), pa.string()) if decode else pa.nulls(len(ids), pa.string())],
                    [*kept, *(f.name for f in made)])

    return source.mapInArrow(run, T.StructType([*(source.schema[c] for c in kept), *made]))
