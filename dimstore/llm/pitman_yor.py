"""Hierarchical Pitman-Yor language model: fit to a corpus, and every document scored.

Each token is a customer who orders its word in the restaurant of its context, the word before
it.  Every context has a restaurant of its own.  Whoever opens a table there is a customer
of the common parent restaurant, whose own tables draw from all words alike.  Each sweep is a
Gibbs step: the tables of every word in every restaurant are drawn from their distribution given
everyone else's tables, as these stood after the sweep before.  Probabilities are averaged over the
seatings of all sweeps, each taken with its own totals, so that those of a context add up to 1.

Texts are read in runs of about ``RUN_TOKENS`` tokens.  A run keeps its tokens by number and asks
the owners of words only for its distinct pairs of word and context, each with its count.  Owners
seat all customers of their words, sharing only the totals of each restaurant from one sweep to
the next, and then answer each run with the probabilities of the pairs it asked for.  The totals
are added up by the keepers of ranges of contexts, who tell each owner those it needs.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstore.llm import words
from dimstore.session import saved_and_freed

DISCOUNT, STRENGTH = 0.8, 20.0          # of context restaurants
PARENT_DISCOUNT, PARENT_STRENGTH = 0.7, 20.0
SWEEPS = 2        # over all restaurants; their seatings are averaged in each score
MANY = 128        # customers of one word in one restaurant, beyond which they are seated one after the other

RUN_TOKENS = 1_000_000       # tokens of whole texts that are looked up together
TOKENS_PER_OWNER = 1_500_000  # tokens of all runs for each owner of words
OWNERS_PER_KEEPER = 8        # keepers of contexts are fewer, as owners send them sums
RUNS_TOGETHER = 64           # runs whose questions to one owner are merged in a task

START, END = (np.uint64(x) for x in (0x5851F42D4C957F2D, 0x14057B7EF767814F))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

QUESTIONS = "owner long, run long, pairs binary, trained binary"
MERGED = "owner long, runs binary, sizes binary, asked binary, pairs binary, trained binary"
REPORTS = "keeper long, owner long, contexts binary, customers binary, tables binary, whole binary"
SUMS = "keeper long, owner long, customers binary, tables binary, whole binary"
TOTALS = "sweep long, owner long, total_customers binary, total_tables binary, whole binary"
ANSWERS = "run long, owner long, score binary, counts binary"


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of texts: first, end, the hash of each token, and the number of tokens in each text."""
    for first, end, data, offsets in words.slices(column):
        hashes, at = words.word_hashes(data, offsets, lower=True)
        lengths = np.diff(at) + 1
        token = np.empty(lengths.sum(), np.uint64)
        ends = np.cumsum(lengths) - 1
        inner = np.ones(len(token), bool)
        inner[ends] = False
        token[inner], token[ends] = hashes, END
        yield first, end, token * _SPREAD, lengths


def _distinct(word: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and contexts of the distinct pairs, ordered by both, and where each given pair is among them."""
    order = np.lexsort((context, word))
    word, context = word[order], context[order]
    new = np.ones(len(order), bool)
    new[1:] = (word[1:] != word[:-1]) | (context[1:] != context[:-1])
    at = np.empty(len(order), np.int64)
    at[order] = np.cumsum(new) - 1
    return word[new], context[new], at


def _run(number: int, parts: list) -> pa.RecordBatch:
    """One row for a run of texts: its distinct words in order, and each token by its word's place among them."""
    docs, word, lengths = zip(*parts)
    docs, lengths = pa.Table.from_batches(docs).combine_chunks(), np.concatenate(lengths)
    known, tokens = np.unique(np.concatenate([np.array([START]) * _SPREAD, *word]), return_inverse=True)
    whole = lambda name: pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs[name].combine_chunks())
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), pa.array([len(tokens)], pa.int64()), whole("doc_id"), whole("held_out"), _cell(lengths, np.int32), _cell(tokens, np.int32), _cell(np.diff(known, prepend=np.uint64(0)), np.uint64)],
        ["run", "n_tokens", "doc_ids", "held_out", "lengths", "tokens", "words"])


def _pairs_of_run(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and contexts of a run's distinct pairs by number, in order, where each token's pair is among them, and the texts' lengths."""
    tokens, lengths = _unpack(row["tokens"], np.int32).astype(np.int64), _unpack(row["lengths"], np.int32)
    before = tokens[:-1].copy()
    before[np.cumsum(lengths) - lengths] = tokens[0]  # the start of a text, which leads the run
    n = tokens.max() + 1
    pairs, at = np.unique(tokens[1:] * n + before, return_inverse=True)
    return pairs // n, pairs % n, at, lengths


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, size, number = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        docs = batch.select(["doc_id", "held_out"])
        for first, end, word, lengths in _tokens(batch.column("text")):
            parts.append((docs.slice(first, end - first), word, lengths))
            size += len(word)
            if size >= RUN_TOKENS:
                yield _run(number, parts)
                parts, size, number = [], 0, number + 1
    if parts:
        yield _run(number, parts)


def _planes(values: np.ndarray, kind: type) -> bytes:
    return values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _read_planes(planes: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def _pack(values: np.ndarray, kind: type) -> bytes:
    """All numbers' first bytes, then their second bytes, and so on, compressed."""
    return zstandard.compress(_planes(values, kind), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return _read_planes(zstandard.decompress(packed), kind)


def _cell(values: np.ndarray, kind: type) -> pa.Array:
    return pa.array([_pack(values, kind)], pa.binary())


def _pack_pairs(word: np.ndarray, context: np.ndarray) -> bytes:
    """Ordered pairs with each word and context once: how many there are, steps between the words, pairs of each word, steps between the contexts, and each pair's context by number."""
    heads = np.flatnonzero(np.diff(word, prepend=~word[:1]))
    contexts, number = np.unique(context, return_inverse=True)
    steps = lambda ordered: _planes(np.diff(ordered, prepend=np.uint64(0)), np.uint64)
    return zstandard.compress(b"".join([np.array([len(heads), len(contexts)], np.int64).tobytes(), steps(word[heads]), _planes(np.diff(heads, append=len(word)), np.int32),
                                        steps(contexts), _planes(number, np.int32)]), 1)


def _unpack_pairs(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    packed = zstandard.decompress(packed)
    n_words, n_contexts = np.frombuffer(packed, np.int64, 2).tolist()
    a, b, c = 16 + 8 * n_words, 16 + 12 * n_words, 16 + 12 * n_words + 8 * n_contexts
    ordered = lambda steps: np.cumsum(_read_planes(steps, np.uint64), dtype=np.uint64)
    return np.repeat(ordered(packed[16:a]), _read_planes(packed[a:b], np.int32)), ordered(packed[b:c])[_read_planes(packed[c:], np.int32)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, since each holds a whole run or all of an owner's words."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _cuts(ordered: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Begin and end of each of ``2**bits`` equal ranges of hashes."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    bounds = [*np.searchsorted(ordered, firsts).tolist(), len(ordered)]
    return list(zip(bounds, bounds[1:]))


def _ask(owner_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut each run's pairs by the owners of their words."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            word, context, tokens, lengths = _pairs_of_run(row)
            known = np.cumsum(_unpack(row["words"], np.uint64), dtype=np.uint64)
            trained = np.bincount(tokens, np.repeat(~np.array(row["held_out"], bool), lengths), len(word))
            word, context = known[word], known[context]
            cuts = [(owner, a, b) for owner, (a, b) in enumerate(_cuts(word, owner_bits)) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([owner for owner, _, _ in cuts], pa.int64()), pa.array([row["run"]] * len(cuts), pa.int64()),
                 pa.array([_pack_pairs(word[a:b], context[a:b]) for _, a, b in cuts], pa.binary()), pa.array([_pack(trained[a:b], np.int32) for _, a, b in cuts], pa.binary())],
                ["owner", "run", "pairs", "trained"])

    return ask


def _add_up(rows: pa.Table, kind: type) -> tuple[bytes, np.ndarray, np.ndarray, list[int]]:
    """Distinct pairs of all rows, packed, where each given pair is among them, their summed counts, and how many pairs each row has."""
    words_given, contexts_given = zip(*map(_unpack_pairs, rows["pairs"].to_pylist()))
    word, context, at = _distinct(np.concatenate(words_given), np.concatenate(contexts_given))
    trained = np.concatenate([_unpack(t, kind) for t in rows["trained"].to_pylist()])
    return _pack_pairs(word, context), at, np.bincount(at, trained, len(word)), list(map(len, words_given))


def _merge(questions: pa.Table) -> pa.Table:
    """The questions of several runs to one owner, as one row; ``asked`` holds steps from one place to the next."""
    pairs, asked, trained, sizes = _add_up(questions, np.int32)
    return pa.table({"owner": questions["owner"][:1], "runs": _cell(questions["run"].to_numpy(), np.int64), "sizes": _cell(np.array(sizes), np.int32),
                     "asked": _cell(np.diff(asked, prepend=0), np.int32), "pairs": pa.array([pairs], pa.binary()), "trained": _cell(trained, np.int64)})


@functools.cache
def _arrangements(discount: float) -> np.ndarray:
    """Logarithm of the total weight of all ways to seat n customers at t tables (generalised Stirling numbers), by n and t."""
    weight = np.full((MANY + 1, MANY + 1), -np.inf)
    weight[1, 1] = 0
    for n in range(1, MANY):
        t = np.arange(1, n + 1)
        weight[n + 1, 1:n + 1] = weight[n, 1:n + 1] + np.log(n - discount * t)
        weight[n + 1, 1:] = np.logaddexp(weight[n + 1, 1:], weight[n, :-1])
    return weight


def _reseat(customers: np.ndarray, opening: Callable[[np.ndarray, np.ndarray], np.ndarray], discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables of each word, drawn given all other tables.

    ``opening(words, i)`` is the weight with which one of those words opens a table when it has
    ``i`` already.  Up to ``MANY`` customers, the number of tables is drawn from its exact
    distribution.  More are seated from the first on: one by one, then in runs of a sixteenth of
    those seated, within which the chance of a new table hardly changes.
    """
    tables = (customers > 0).astype(np.int64)
    few = np.flatnonzero((customers > 1) & (customers <= MANY))
    few = few[np.argsort(customers[few], kind="stable")]
    sizes, firsts = np.unique(customers[few], return_index=True)
    for n, group in zip(sizes.tolist(), np.split(few, firsts[1:])):
        for some in np.array_split(group, -(-len(group) * n // (1 << 21))):
            weight = np.cumsum(np.log(opening(some[:, None], np.arange(n))), axis=1) + _arrangements(discount)[n, 1:n + 1]
            chance = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[some] = 1 + (chance < draw.random((len(some), 1)) * chance[:, -1:]).sum(axis=1)
    left, seated = np.flatnonzero(customers > MANY), 1
    while len(left):
        run = np.minimum(max(1, seated // 16), customers[left] - seated)
        new = opening(left, tables[left])
        tables[left] += draw.binomial(run, new / (seated - discount * tables[left] + new))
        seated += max(1, seated // 16)
        left = left[customers[left] > seated]
    return tables


def _sum_up(reports: pa.Table) -> pa.Table:
    """A keeper's totals of its contexts, for each owner those that it reported, in the same order."""
    given = [_unpack(c, np.uint64) for c in reports["contexts"].to_pylist()]
    contexts, at = np.unique(np.concatenate(given), return_inverse=True)
    ends = np.cumsum(list(map(len, given)))[:-1]

    def totals(name: str) -> pa.Array:
        counts = np.concatenate([_unpack(c, np.int64) for c in reports[name].to_pylist()])
        return pa.array([_pack(part, np.int64) for part in np.split(np.bincount(at, counts, len(contexts))[at], ends)], pa.binary())

    whole = _pack(sum(_unpack(w, np.int64) for w in reports["whole"].to_pylist()), np.int64)
    return pa.table({"keeper": reports["keeper"], "owner": reports["owner"], "customers": totals("customers"), "tables": totals("tables"),
                     "whole": pa.array([whole] * len(reports), pa.binary())})


def _hand_back(sums: pa.Table, sweep: int) -> pa.Table:
    """All totals that one owner needs, in the order of its contexts."""
    sums = sums.sort_by("keeper")
    joined = lambda name: _cell(np.concatenate([_unpack(c, np.int64) for c in sums[name].to_pylist()]), np.int64)
    return pa.table({"sweep": [sweep], "owner": sums["owner"][:1], "total_customers": joined("customers"), "total_tables": joined("tables"), "whole": sums["whole"][:1]})


class Seating:
    """Tables of one owner's words in all restaurants; at first, everyone of a word shares one in each."""

    def __init__(self, questions: pa.Table):
        self.pairs, self.asked, self.customers, self.sizes = _add_up(questions, np.int64)
        self.customers = self.customers.astype(np.int64)
        word, context = _unpack_pairs(self.pairs)
        self.owner, self.word = questions["owner"][0].as_py(), np.cumsum(np.diff(word, prepend=word[:1]) != 0)
        self.contexts, self.context = np.unique(context, return_inverse=True)
        self.n_words = int(self.word[-1]) + 1
        self.draw = np.random.default_rng(self.owner)
        self.tables = (self.customers > 0).astype(np.int64)
        self.sent = self._sent()
        self.parent_tables = (self.sent > 0).astype(np.int64)

    def _sent(self) -> np.ndarray:
        """Of each word, its customers in the parent restaurant: one for each of its tables elsewhere."""
        return np.bincount(self.word, self.tables, self.n_words).astype(np.int64)

    def read_totals(self, totals: dict) -> None:
        """Take the totals of all owners for the present seating."""
        self.totals = dict(zip(("parent_customers", "parent_tables", "vocabulary", "tokens"), _unpack(totals["whole"], np.int64).tolist()))
        self.totals |= {"customers": _unpack(totals["total_customers"], np.int64), "tables": _unpack(totals["total_tables"], np.int64)}
        self.new = (PARENT_STRENGTH + PARENT_DISCOUNT * self.totals["parent_tables"]) / (self.totals["vocabulary"] + 1)

    def parent(self) -> np.ndarray:
        """Of each word, its probability in the parent restaurant."""
        return (self.sent - PARENT_DISCOUNT * self.parent_tables + self.new) / (PARENT_STRENGTH + self.totals["parent_customers"])

    def sweep(self) -> None:
        """Reseat every word in every restaurant, then those who opened a table in the parent restaurant."""
        t, own = self.totals, self.tables
        elsewhere = self.sent[self.word] - own        # the word's customers in the parent, but for this restaurant's
        shared = np.minimum(self.parent_tables[self.word], elsewhere)
        others = t["tables"][self.context] - own

        def opening(pair: np.ndarray, i: np.ndarray) -> np.ndarray:
            sent = elsewhere[pair] + i
            parent = sent - PARENT_DISCOUNT * np.maximum(shared[pair], sent > 0) + self.new
            return (STRENGTH + DISCOUNT * (others[pair] + i)) * parent / (PARENT_STRENGTH + t["parent_customers"] - own[pair] + i)

        def opening_parent(word: np.ndarray, i: np.ndarray) -> np.ndarray:
            return (PARENT_STRENGTH + PARENT_DISCOUNT * (t["parent_tables"] - parent_tables[word] + i)) / (t["vocabulary"] + 1)

        self.tables = _reseat(self.customers, opening, DISCOUNT, self.draw)
        self.sent, parent_tables = self._sent(), self.parent_tables
        self.parent_tables = _reseat(self.sent, opening_parent, PARENT_DISCOUNT, self.draw)

    def replay(self, totals: pa.Table) -> Iterator[int]:
        """Repeat the sweeps that led to these totals, pausing at each: the same totals and draws give the same tables."""
        for sweep, row in enumerate(totals.sort_by("sweep").to_pylist()):
            if sweep:
                self.sweep()
            self.read_totals(row)
            yield sweep

    def probability(self) -> np.ndarray:
        """Of each pair's word in its context; the totals must be those of this very seating."""
        t = self.totals
        opening = (STRENGTH + DISCOUNT * t["tables"])[self.context] * self.parent()[self.word]
        return (self.customers - DISCOUNT * self.tables + opening) / (STRENGTH + t["customers"])[self.context]

    def average(self, totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Of each pair: the log10 probability, averaged over the seatings of all sweeps, and how often its word is trained on."""
        # the first seating is only where the sweeps begin
        probability = sum(self.probability() for sweep in self.replay(totals) if sweep) / SWEEPS
        return np.log10(probability).astype(np.float32), np.bincount(self.word, self.customers, self.n_words)[self.word].astype(np.int64)

    def reports(self, keeper_bits: int) -> pa.RecordBatch:
        """This owner's part of every restaurant's totals, and of those of the parent, the vocabulary and all tokens, for each keeper."""
        trained = np.bincount(self.word, self.customers, self.n_words)
        whole = _pack(np.array([self.sent.sum(), self.parent_tables.sum(), (trained > 0).sum(), trained.sum()]), np.int64)
        cuts = _cuts(self.contexts, keeper_bits)
        each = lambda values, kind: pa.array([_pack(values[a:b], kind) for a, b in cuts], pa.binary())
        count = lambda values: each(np.bincount(self.context, values, len(self.contexts)), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(range(len(cuts)), pa.int64()), pa.array([self.owner] * len(cuts), pa.int64()), each(self.contexts, np.uint64),
                                           count(self.customers), count(self.tables), pa.array([whole] * len(cuts), pa.binary())],
                                          ["keeper", "owner", "contexts", "customers", "tables", "whole"])


class LanguageModel:
    """A fitted model together with the corpus it was fitted to, both in stored tables."""

    def __init__(self, docs: DataFrame, held_out: Column):
        """``docs`` has doc_id and text; the rows where ``held_out`` is not true are learnt from."""
        self.id_type = docs.schema["doc_id"].dataType.simpleString()

        self.runs = saved_and_freed(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text").mapInArrow(
            _read_runs, f"run long, n_tokens long, doc_ids array<{self.id_type}>, held_out array<boolean>, lengths binary, tokens binary, words binary"), "runs")
        n_runs, n_tokens = self.runs.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
        owner_bits = int(n_tokens // TOKENS_PER_OWNER).bit_length()
        part = F.pmod(F.xxhash64("run"), F.lit(-(-n_runs // RUNS_TOGETHER) or 1))
        self.questions = saved_and_freed(self.runs.select("run", "held_out", "lengths", "tokens", "words").mapInArrow(_ask(owner_bits), QUESTIONS)
                                .groupBy("owner", part.alias("part")).applyInArrow(lambda rows: _merge(rows), MERGED), "questions")
        self.keeper_bits = max(0, owner_bits + 1 - OWNERS_PER_KEEPER.bit_length())
        self.totals = docs.sparkSession.createDataFrame([], TOTALS)
        for sweep in range(SWEEPS + 1):
            self._sweep(sweep)
        whole = self.totals.where(F.col("sweep") == SWEEPS).select("whole").first()
        self.vocabulary, self.training_tokens = _unpack(whole[0], np.int64)[2:].tolist() if whole else (0, 0)

    def _by_owner(self, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``answer`` to all questions to each owner and the totals after each sweep so far."""
        return self.questions.groupBy("owner").cogroup(self.totals.groupBy("owner")).applyInArrow(answer, schema)

    def _sweep(self, number: int) -> None:
        """Reseat every restaurant given the present totals, if there are any yet, and renew the totals."""
        keeper_bits = self.keeper_bits

        def seat(questions: pa.Table, totals: pa.Table) -> pa.Table:
            seating = Seating(questions)
            for sweep in seating.replay(totals):
                if sweep == number - 1:
                    seating.sweep()
            return pa.Table.from_batches([seating.reports(keeper_bits)])

        totals = (self._by_owner(seat, REPORTS).groupBy("keeper").applyInArrow(lambda reports: _sum_up(reports), SUMS)
                  .groupBy("owner").applyInArrow(lambda sums: _hand_back(sums, number), TOTALS))
        self.totals = self.totals.union(saved_and_freed(totals, "totals"))

    def probabilities(self) -> DataFrame:
        """For each owner: its pairs, and the log10 probability of each."""

        def rate(questions: pa.Table, totals: pa.Table) -> pa.Table:
            seating = Seating(questions)
            return pa.table({"known": pa.array([seating.pairs], pa.binary()), "score": _cell(seating.average(totals)[0], np.float32)})

        return self._by_owner(rate, "known binary, score binary")

    def scores(self) -> DataFrame:
        """For each document: doc_id, held_out, n_tokens, n_known (tokens seen in training), the log10 probability of the text, and the same under add-one smoothed word counts."""
        smallest = np.log10(self.training_tokens + self.vocabulary + 1)

        def answer(questions: pa.Table, totals: pa.Table) -> pa.Table:
            seating = Seating(questions)
            rated, counts = seating.average(totals)
            answers = []
            for row, at in zip(questions.select(["runs", "sizes", "asked"]).to_pylist(), np.split(seating.asked, np.cumsum(seating.sizes)[:-1])):
                at, ends = at[np.cumsum(_unpack(row["asked"], np.int32))], np.cumsum(_unpack(row["sizes"], np.int32))[:-1]
                answers += zip(_unpack(row["runs"], np.int64).tolist(), (_pack(x, np.float32) for x in np.split(rated[at], ends)), (_pack(x, np.int64) for x in np.split(counts[at], ends)))
            run, score, count = zip(*answers)
            return pa.table({"run": pa.array(run, pa.int64()), "owner": pa.array([seating.owner] * len(run), pa.int64()), "score": pa.array(score, pa.binary()), "counts": pa.array(count, pa.binary())})

        def score(runs: pa.Table, answers: pa.Table) -> pa.Table:
            (row,), answers = runs.to_pylist(), answers.sort_by("owner")  # owners follow the order of pairs
            _, _, tokens, lengths = _pairs_of_run(row)
            rated, counts = (np.concatenate([_unpack(a, kind) for a in answers[c].to_pylist()]) for c, kind in (("score", np.float32), ("counts", np.int64)))
            add = lambda values: np.add.reduceat(values[tokens], np.cumsum(lengths) - lengths)
            return pa.table({"doc_id": runs["doc_ids"].combine_chunks().flatten(), "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": lengths.astype(np.int64),
                             "n_known": add((counts > 0).astype(np.int64)), "base_score": add(np.log10(counts + 1) - smallest), "score": add(rated.astype(np.float64))})

        answers = saved_and_freed(self._by_owner(answer, ANSWERS), "answers")
        return (self.runs.select("run", "doc_ids", "held_out", "lengths", "tokens").groupBy("run").cogroup(answers.groupBy("run"))
                .applyInArrow(score, f"doc_id {self.id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """For each row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Learns from the rows that are not held out.  Tokens are the lower-cased words and an end, so
    null and empty texts have one token.  Repeated rows are learnt from and scored each.
    """
    model = LanguageModel(docs, held_out)
    return model.scores().select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.training_tokens).cast("long").alias("train_tokens"), "base_score", "score")
