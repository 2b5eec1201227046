"""Preference examples from pairs of conversations: what both begin with becomes the prompt, what follows the two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
OPEN, CLOSE, END = "<|", "|>", "<|end|>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(CLOSE + "\n"))


def render(turns: Column) -> Column:
    """One text for an array of turns (role, text): a line with the role, the turn's text, an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(END + "\n"))), "")


def trained_spans(turns: Column) -> Column:
    """Where in ``render(turns)`` the loss counts: (start, end) in characters of each assistant text with its end mark."""
    begin = lambda done, t: done["at"] + F.length(_header(t))
    end = lambda done, t: begin(done, t) + F.length(t["text"]) + len(END)
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, t: F.struct((end(done, t) + 1).alias("at"), F.when(t["role"] == TRAINED_ROLE, F.concat(done["spans"], F.array(
            F.struct(begin(done, t).alias("start"), end(done, t).alias("end"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row for each pair: pair_id, n_shared turns, prompt, chosen, rejected, and the spans of both completions that are trained on.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and text.  Turns are
    taken in the order of their number, then role and text; exact repeats count once.  A null
    role counts as ``unknown``, a null text as empty.  Marks inside a text are broken up by a
    space, so it cannot pose as a turn.  If one side is missing or adds nothing, its completion
    is empty.  A row holds its two conversations whole, so memory is bounded by the longest.
    """
    clean = turns.select("pair_id", "side", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                         F.replace(F.coalesce("text", F.lit("")), F.lit(OPEN), F.lit("< |")).alias("text"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, F.struct("turn", "role", "text")))).alias(name)
    pairs = clean.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    words = lambda name: F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = pairs.select("pair_id", words("chosen").alias("chosen"), words("rejected").alias("rejected"))
    # position of the first turn that differs or is missing on one side
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    pairs = pairs.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = lambda name: F.slice(name, F.col("n_shared") + 1, F.greatest(F.size(name) - F.col("n_shared"), F.lit(0)))
    return pairs.select("pair_id", "n_shared", render(F.slice("chosen", F.lit(1), F.col("n_shared"))).alias("prompt"),
                        render(rest("chosen")).alias("chosen"), render(rest("rejected")).alias("rejected"),
                        trained_spans(rest("chosen")).alias("chosen_spans"), trained_spans(rest("rejected")).alias("rejected_spans"))
