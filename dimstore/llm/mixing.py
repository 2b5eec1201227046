"""Mix sources, languages and topics to target shares by iterative proportional fitting, then sample documents.

Tokens are counted in cells of equal source, language and topic.  Each sweep scales the cells
to the target share of every source, then of every language, then of every topic, until all
three fit.  A document's probability is its cell's fitted weight for each of its tokens,
scaled so that ``KEPT_SHARE`` of all tokens stay.  Cells that would have to repeat documents
stay whole instead, and it is reported how far below their target share that leaves them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstore.session import broadcast_if_small, reliable_checkpoint, scratch_path

WORD = r"[^\x20\x09-\x0D]+"

# Words whose presence tells a text's topic; the first that fits counts, else "general".
TOPIC_WORDS = {"licensing": ("License", "license"), "contact": ("@",)}

# Target share of a source, language or topic: its share of all tokens to this power, rescaled to
# a sum of 1.  1 keeps the natural share, 0 makes all equal.
SMOOTHING = {"source": 0.8, "lang": 0.95, "topic": 1.0}

KEPT_SHARE = 0.8  # of all tokens, whatever the number and sizes of the sources

SWEEPS_AT_ONCE = 3
MAX_SWEEPS = 30
TOLERANCE = 0.01  # largest relative difference from a target share
SEED = 17


def topic_of(text: Column, topic_words: dict[str, tuple[str, ...]] = TOPIC_WORDS) -> Column:
    topic = F.lit("general")
    for name, own in reversed(topic_words.items()):
        found = F.lit(False)
        for word in own:
            found = found | text.contains(word)
        topic = F.when(found, name).otherwise(topic)
    return topic


def describe(docs: DataFrame) -> DataFrame:
    """``docs`` reduced to doc_id, source, lang, topic and n_tokens; null counts as source or language ``unknown`` and as an empty text."""
    return docs.select("doc_id", *(F.coalesce(c, F.lit("unknown")).alias(c) for c in ("source", "lang")),
                       F.coalesce(topic_of(F.col("text")), F.lit("general")).alias("topic"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_tokens"))


def smoothed_targets(cells: DataFrame, smoothing: dict[str, float] = SMOOTHING) -> dict[str, DataFrame]:
    """Target share of every value of each dimension, from the tokens in ``cells``."""
    targets = {}
    for dimension, power in smoothing.items():
        sized = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
        total = sized.agg(F.sum("size")).first()[0] or 1.0
        targets[dimension] = sized.select(dimension, (F.col("size") / total).alias(f"{dimension}_share"))
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with a ``weight``: their part of the mixture that meets every target share.

    Cells without tokens get no weight.  Stops when each share is within ``TOLERANCE`` of its
    target, or after ``MAX_SWEEPS`` if the targets contradict each other.
    """
    fitted = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for dimension, target in targets.items():
        fitted = fitted.join(target, dimension)
    for _ in range(MAX_SWEEPS // SWEEPS_AT_ONCE):
        for _ in range(SWEEPS_AT_ONCE):
            for dimension in targets:
                now = F.sum("weight").over(Window.partitionBy(dimension))
                fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"{dimension}_share") / now)
        fitted = reliable_checkpoint(fitted)
        gaps = [fitted.groupBy(d).agg(F.abs(F.sum("weight") / F.first(f"{d}_share") - 1).alias("gap")) for d in targets]
        worst = gaps[0]
        for gap in gaps[1:]:
            worst = worst.select("gap").union(gap.select("gap"))
        if (worst.agg(F.max("gap")).first()[0] or 0) <= TOLERANCE:
            break
    return fitted


def fitting_scale(fitted: DataFrame, wanted: float) -> float:
    """The factor of all weights that keeps ``wanted`` tokens if no cell gives more than it has."""
    scale = 0.0
    while True:
        whole = F.col("weight") * scale >= F.col("tokens")
        held, free = fitted.agg(F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("weight")))).first()
        larger = (wanted - (held or 0)) / free if free else scale
        if larger <= scale * (1 + 1e-9):
            return scale
        scale = larger


def sampling_rates(described: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """Probability for the documents of each source, language and topic, and the part of its target share that the cell stays ``below_target``."""
    cells = reliable_checkpoint(described.groupBy("source", "lang", "topic").agg(F.sum("n_tokens").alias("tokens")))
    fitted = rake(cells, smoothed_targets(cells))
    tokens, weights = fitted.agg(F.sum("tokens"), F.sum("weight")).first()
    wanted = kept_share * (tokens or 0)
    probability = F.least(F.lit(1.0), F.col("weight") * fitting_scale(fitted, wanted) / F.col("tokens"))
    reached = probability * F.col("tokens") / (F.col("weight") * (wanted / (weights or 1.0)))
    return reliable_checkpoint(fitted.select("source", "lang", "topic", probability.alias("probability"),
                                             F.greatest(F.lit(0.0), 1 - reached).alias("below_target")))


def draw(doc_id: Column) -> Column:
    """A number from 0 to 1 that depends on the id alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id), 11) / F.lit(float(1 << 53))


def sample(described: DataFrame, rates: DataFrame) -> DataFrame:
    """``described`` with each document's ``probability``, whether it is ``chosen``, and how far its cell stays ``below_target``.

    The draw depends on the doc_id alone, so a rerun chooses the same documents.  Documents
    without words have no tokens to weigh and are not chosen.
    """
    probability = F.coalesce("probability", F.lit(0.0))
    return (described.join(broadcast_if_small(rates, materialized=True), ["source", "lang", "topic"], "left")
            .select(*described.columns, probability.alias("probability"), (draw(F.col("doc_id")) < probability).alias("chosen"),
                    F.coalesce("below_target", F.lit(0.0)).alias("below_target")))


def keep_sample(docs: DataFrame) -> DataFrame:
    """The drawn rows of ``docs``, unchanged."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "described")
    describe(docs).write.parquet(path)
    rates = sampling_rates(spark.read.parquet(path)).select(F.struct("source", "lang", "topic").alias("cell"), "probability")
    cell = F.struct(F.coalesce(docs["source"], F.lit("unknown")), F.coalesce(docs["lang"], F.lit("unknown")),
                    F.coalesce(topic_of(docs["text"]), F.lit("general")))
    drawn = docs.join(broadcast_if_small(rates, materialized=True), cell == F.col("cell")).where(draw(docs["doc_id"]) < F.col("probability"))
    return drawn.select(*(docs[c] for c in docs.columns))
