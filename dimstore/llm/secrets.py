"""Secret scan that weighs each find by who else has it.

Candidates are found by pattern, then counted over the whole corpus by distinct repositories and
owners.  A value that several owners hold is a copied example; one that a single owner holds
looks live.  Random-looking strings that no pattern names are reported only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstore.session import scratch_path

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 12

# Kind, pattern, group that holds the secret itself.  Order breaks ties between equal starts.
PATTERNS = (("assign", ASSIGNED, 1), ("access", r"AKIA[A-Z0-9]{14,}", 0), ("hex", r"[0-9a-f]{16,}", 0),
            ("random", r"[A-Za-z0-9+/_-]{20,}", 0))
NAMED = ("assign", "access", "hex")

# A value held by so many owners is an example that people copy.
COPIED_OWNERS = 3


def find_all(text: Column, pattern: str, group: int) -> Column:
    """All matches, leftmost first and without overlap: array of (start, end, value) in code points, end exclusive."""
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    start = lambda found, piece: found["at"] + F.length(piece["gap"])
    end = lambda found, piece: start(found, piece) + F.length(piece["whole"])
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    walk = F.aggregate(
        F.filter(pieces, lambda piece: piece["whole"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda found, piece: F.struct(end(found, piece).alias("at"), F.concat(found["found"], F.array(F.struct(
            start(found, piece).alias("start"), end(found, piece).alias("end"), piece["value"].alias("value")))).alias("found")),
        lambda found: found["found"])
    return F.when(text.rlike(pattern), walk).otherwise(none)


def _labelled(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                                                 F.lit(kind).alias("kind"), F.xxhash64(s["value"]).alias("value")))


def candidates(text: Column) -> Column:
    """Array of (start, rank, end, kind, value hash) of every candidate in a text, in order."""
    found = []
    for rank, (kind, pattern, group) in enumerate(PATTERNS):
        spans = find_all(text, pattern, group)
        if kind == "assign":  # a shorter value still uses up its text, so it is dropped only after the search
            long_enough = pattern[:-2] + f"{{{ASSIGNED_LENGTH},}})"
            spans = F.when(text.rlike(long_enough), F.filter(spans, lambda s: F.length(s["value"]) >= ASSIGNED_LENGTH)).otherwise(F.filter(spans, lambda s: F.lit(False)))
        if kind == "random":
            spans = F.filter(spans, lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]"))
        found.append(_labelled(spans, rank, kind))
    return F.array_sort(F.concat(*found))


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """For each row: doc_id; ``named``, ``live`` and ``copied``, arrays of spans with start, end and kind.

    ``named`` has all finds of the patterns in ``NAMED``.  ``live`` has the finds of any pattern
    whose value fewer than ``COPIED_OWNERS`` owners hold, ``copied`` the others.  Null texts count
    as empty; null owners and repositories count as one each.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "secret-candidates")
    (docs.select("doc_id", F.coalesce(owner.cast("string"), F.lit("")).alias("owner"), F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                 candidates(F.coalesce("text", F.lit(""))).alias("found"))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    each = rows.where("size(found) > 0").select("row", "owner", "repository", F.explode("found").alias("span"))
    holders = (each.select(F.col("span.value").alias("value"), "owner", "repository").distinct()
               .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
               .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (each.join(holders, F.col("span.value") == F.col("value"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.when(F.col("owners") < COPIED_OWNERS, F.col("span")))).alias("live"),
                                  F.array_sort(F.collect_list(F.when(F.col("owners") >= COPIED_OWNERS, F.col("span")))).alias("copied")))
    none = F.filter("found", lambda s: F.lit(False))
    return (rows.join(judged, "row", "left")
            .select("doc_id", F.filter("found", lambda s: s["kind"].isin(*NAMED)).alias("named"),
                    F.coalesce("live", none).alias("live"), F.coalesce("copied", none).alias("copied")))
