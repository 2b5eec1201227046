"""Incoming CSV files: parsing records from their lines and rejecting malformed files whole.

A file arrives as its physical lines, and a quoted field may hold a line break.  So whether a
line starts a record depends on all quotes before it in the file.  To split a file among tasks,
each line is first described by what it does to either state: where it leaves a reader who comes
to it outside a quoted field, and one who comes to it inside.  These descriptions are combined
within blocks of lines, then over the few blocks of a file, which tells every line's true state.
Records on one line, nearly all, are then parsed where they are; only the lines of longer ones are
brought together.

Rules: every line ends in a line feed, and a carriage return before it is dropped; line 1 is a
header and is skipped; empty lines between records are skipped; fields are comma separated; a
quote opens a quoted field only at a field's start, and inside it commas and line breaks are
literal and a doubled quote is one quote.  An unquoted empty field is NULL and a quoted empty
field is the empty string; values are not trimmed.  A record is malformed when it has other than
21 fields (``field_count``), has text between a closing quote and the next comma or record end
(``bad_quote``), or leaves a quote open at the end of the file (``open_quote``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstore.schema import LANDED_TEXT_COLUMNS, LANDING_SCHEMA
from dimstore.session import saved_table, scratch_path
from dimstore.sources.tables import read_table

N_FIELDS = len(LANDED_TEXT_COLUMNS)

# Lines that one task reads in order; a longer file is spread over several.
BLOCK_LINES = 100_000

# A quoted field up to its closing quote.  Possessive throughout, so that long texts take neither stack nor repeated attempts.
_QUOTED = '"(?:[^"]++|"")*+'
_PLAIN = '[^",][^,]*+|'
_ENDS_QUOTED = rf'^(?:(?:{_QUOTED}"[^,]*+|{_PLAIN}),)*+{_QUOTED}\z'
_WELL_QUOTED = rf'^(?:(?:{_QUOTED}"|{_PLAIN}),)*+(?:{_QUOTED}"?|{_PLAIN})\z'
_FIELD = rf',({_QUOTED}"|[^,]*+)'


def _state_before(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add whether each row starts inside a quoted field: ``if_out`` if the first row of its ``keys`` starts outside, ``if_in`` if inside.

    ``after_out`` and ``after_in`` tell the state a row leads to from either one.  A row leads to one
    state whatever came before, keeps the state, or turns it over; so the state before a row is the last
    one set, turned over as often as rows have done so since.
    """
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = (F.col("after_out") & ~F.col("after_in")).cast("long")
    df = df.withColumn("_turns", F.sum(turns).over(upto))
    state = F.struct(F.col("after_out").alias("inside"), "_turns")
    df = df.withColumn("_set", F.last(F.when(F.col("after_out") == F.col("after_in"), state), ignorenulls=True).over(before))
    odd = (F.col("_turns") - turns - F.coalesce("_set._turns", F.lit(0))) % 2 == 1
    return df.withColumns({"if_out": F.coalesce("_set.inside", F.lit(False)) != odd,
                           "if_in": F.coalesce("_set.inside", F.lit(True)) != odd}).drop("_turns", "_set")


def _either(inside: Column, if_in: str, if_out: str) -> Column:
    return F.when(inside, F.col(if_in)).otherwise(F.col(if_out))


def quote_states(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every line with ``inside`` and ``ends_inside`` (a quoted field, at its start and end) and ``record``, the line its record starts on."""
    text = F.regexp_replace("line", "\r\\z", "")
    quotes, header = F.col("text").contains('"'), F.col("line_no") == 1
    lines = (lines.select("file_name", "line_no", text.alias("text")).withColumns({
        "block": F.floor(F.col("line_no") / block_lines),
        "starts": F.when((F.col("text") != "") & ~header, F.col("line_no")),
        "after_out": ~header & quotes & F.col("text").rlike(_ENDS_QUOTED),
        "after_in": ~header & (~quotes | F.concat(F.lit('"'), "text").rlike(_ENDS_QUOTED)),
    }).repartition("file_name", "block"))
    lines = _state_before(lines, ["file_name", "block"], "line_no")
    after = lambda inside: F.max_by(_either(F.col(inside), "after_in", "after_out"), "line_no")
    blocks = lines.groupBy("file_name", "block").agg(
        after("if_out").alias("after_out"), after("if_in").alias("after_in"),
        F.max(F.when(~F.col("if_out"), F.col("starts"))).alias("last_out"), F.max(F.when(~F.col("if_in"), F.col("starts"))).alias("last_in"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = _state_before(blocks, ["file_name"], "block").select(
        "file_name", "block", F.col("if_out").alias("block_inside"),
        F.last(_either(F.col("if_out"), "last_in", "last_out"), ignorenulls=True).over(earlier).alias("open_record"))
    lines = lines.join(blocks, ["file_name", "block"]).withColumn("inside", _either(F.col("block_inside"), "if_in", "if_out"))
    upto = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = F.last(F.when(~F.col("inside"), F.col("starts")), ignorenulls=True).over(upto)
    return lines.select("file_name", "line_no", "text", "inside", _either(F.col("inside"), "after_in", "after_out").alias("ends_inside"),
                        F.coalesce(started, "open_record").alias("record"), (F.col("starts").isNotNull() | F.col("inside")).alias("used")
                        ).where("used").drop("used")


def parse_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every record of every file in ``lines`` (file_name, line_no from 1, line), with its problem if malformed.

    Columns: file_name, line_no of the record's first line, problem, fields (their number, when that is the
    problem) and the 21 values, NULL in a malformed record.  The text of a record with a quote problem is
    never brought together, so a quote left open early in a long file costs nothing.
    """
    lines = saved_table(quote_states(lines, block_lines), "csv-lines")
    seen = F.when(F.col("inside"), F.concat(F.lit('"'), "text")).otherwise(F.col("text"))
    bad = F.col("text").contains('"') & ~seen.rlike(_WELL_QUOTED)
    on_one_line = ~F.col("inside") & ~F.col("ends_inside")
    longer = lines.where(~on_one_line)
    spans = longer.groupBy("file_name", "record").agg(
        F.when(F.max(bad), "bad_quote").when(F.max_by("ends_inside", "line_no"), "open_quote").alias("problem"))
    joined = (longer.join(spans.where("problem IS NULL"), ["file_name", "record"], "left_semi").groupBy("file_name", "record")
              .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
              .select("file_name", F.col("record").alias("line_no"), F.lit(None).cast("string").alias("problem"),
                      F.array_join("parts.text", "\n").alias("text")))
    records = (lines.where(on_one_line).select("file_name", "line_no", F.when(bad, "bad_quote").alias("problem"), "text").unionByName(joined)
               .withColumn("values", F.when(F.col("problem").isNull(), F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(_FIELD), 1)))
               .unionByName(spans.where("problem IS NOT NULL").withColumnRenamed("record", "line_no"), allowMissingColumns=True))
    count = F.size("values")
    wrong = F.col("problem").isNull() & (count != N_FIELDS)
    value = lambda i: F.when(F.col("problem").isNull() & ~wrong, F.get("values", F.lit(i)))
    plain = lambda v: F.when(v.startswith('"'), F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).when(v != "", v)
    return records.select("file_name", "line_no", F.when(wrong, "field_count").otherwise(F.col("problem")).alias("problem"),
                          F.when(wrong, count).cast("long").alias("fields"),
                          *(plain(value(i)).alias(c) for i, c in enumerate(LANDED_TEXT_COLUMNS)))


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Records of files without a single malformed record.

    The list of bad files is broadcast, so that a long file's records stay spread over many tasks.
    """
    bad = parsed.where(F.col("problem").isNotNull()).select("file_name").distinct()
    return parsed.join(F.broadcast(bad), "file_name", "left_anti").select("file_name", "line_no", *LANDED_TEXT_COLUMNS)


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files rejected whole, with their first malformed line and its problem."""
    return parsed.where(F.col("problem").isNotNull()).groupBy("file_name").agg(
        F.min_by(F.struct("line_no", "problem"), "line_no").alias("_f"), F.count(F.lit(1)).alias("bad_records")
    ).select("file_name", F.col("_f.line_no").alias("first_bad_line"), F.col("_f.problem").alias("problem"),
             "bad_records")


def csv_ingest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Land the incoming files whose every record is well formed, and return their records.

    Two tables are written below ``path`` (by default a new folder in the shared one): ``records``,
    and ``rejected_files`` with each rejected file's first bad line.
    """
    path = path or scratch_path(spark, "incoming")
    parsed = saved_table(parse_lines(read_table(spark, data_dir, "extract_lines")), "csv-records")
    rejected_files(parsed).write.parquet(f"{path}/rejected_files")
    accepted_records(parsed).write.parquet(f"{path}/records")
    return spark.read.parquet(f"{path}/records")


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed record of the incoming files with what is wrong with it."""
    parsed = parse_lines(read_table(spark, data_dir, "extract_lines"))
    return parsed.where(F.col("problem").isNotNull()).select("file_name", "line_no", "problem", "fields")


def read_csv_files(spark: SparkSession, paths: list[str], multi_line: bool = True) -> DataFrame:
    """Read delivered CSV files with the fixed 21-column text schema, failing on a malformed record.

    Fields bind by position; ``""`` stays an empty string while an empty
    field is NULL.  ``multi_line`` allows quoted line breaks at the cost of
    reading each file in one task.
    """
    return (spark.read.schema(LANDING_SCHEMA)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", "\\N").option("emptyValue", "")
            .option("multiLine", multi_line).option("mode", "FAILFAST")
            .csv(paths)
            .withColumn("file_name", F.input_file_name()))
