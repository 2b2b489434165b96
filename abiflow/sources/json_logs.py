"""JSON-lines log exports: physical lines, parsed rows, rejects, audits.

Export shards are read with Spark's text source, so large shards are split
across tasks.  Line numbers are recovered without a global sort: rows of one
file split arrive in order within their task, so a split's first
monotonically increasing id anchors its lines, and a small per-split count
table (one row per split) gives each split's first line number.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abiflow.operators.labels import checked_broadcast
from abiflow.operators.logs import INTEGER
from abiflow.session import materialize

RAW_COLUMNS = [
    "log_index",
    "transaction_hash",
    "transaction_index",
    "address",
    "data",
    "topics",
    "block_timestamp",
    "block_number",
    "block_hash",
    "msg_sender",
]
_JSON_OPTS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def _glob_escape(text: str) -> str:
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", text)


def read_text(spark: SparkSession, path: str, suffix: str | None = None) -> DataFrame:
    """Physical lines of every file under `path` (or those ending in `suffix`,
    compared exactly): file name, split start and the line text."""
    reader = spark.read
    if suffix:
        reader = reader.option("pathGlobFilter", "*" + _glob_escape(suffix))
    df = reader.text(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("value").alias("line"),
    )
    if suffix:
        df = df.where(F.col("file").endswith(suffix))
    return df


def read_lines(spark: SparkSession, path: str, suffix: str | None = None) -> DataFrame:
    """(file, line_number, line): every physical line with its 1-based number."""
    marked = read_text(spark, path, suffix).withColumn("__id", F.monotonically_increasing_id())
    splits = marked.groupBy("file", "__block").agg(
        F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    w = Window.partitionBy("file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    numbered = marked.join(checked_broadcast(materialize(splits)), ["file", "__block"])
    return numbered.select(
        "file",
        (F.col("__before") + F.col("__id") - F.col("__first") + 1).alias("line_number"),
        "line",
    )


def _last_of_each_key(fields: str) -> Column:
    """A parsed object in which the last value of a repeated key counts."""
    keys = f"map_keys({fields})"
    later = f"filter(map_entries({fields}), (e, i) -> NOT array_contains(slice({keys}, i + 2, size({keys})), e.key))"
    return F.expr(f"CASE WHEN size(array_distinct({keys})) = size({keys}) THEN {fields} ELSE map_from_entries({later}) END")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `kind`: good, blank or malformed; `fields`, all keys of the object;
    and `j`, the log fields among them.

    A line is good when it is one JSON object, whatever its fields hold; blank
    when empty or all whitespace; anything else (truncated JSON, arrays,
    scalars, NaN, two objects) is malformed.  A string's value is its
    characters, any other value its JSON text; `topics` is null unless it is an
    array.  No key is known beforehand, so none is lost.
    """
    trimmed = F.btrim(F.col("line"), F.lit(" \t\n\x0b\x0c\r"))
    # read as the only element of an array, since the parser ignores what follows an object
    parsed = F.from_json(
        F.concat(F.lit('{"objects":['), trimmed, F.lit("]}")),
        "objects array<map<string,string>>, _corrupt_record string",
        _JSON_OPTS,
    )
    single = F.col("__parsed._corrupt_record").isNull() & (F.size("__parsed.objects") == 1)
    obj = trimmed.startswith("{") & trimmed.endswith("}")
    kind = (
        F.when(trimmed == "", F.lit("blank"))
        .when(single & obj, F.lit("good"))
        .otherwise(F.lit("malformed"))
    )
    known = lines.withColumn("__parsed", parsed).withColumns({"kind": kind, "__first": F.get("__parsed.objects", 0)})
    known = known.withColumn("fields", _last_of_each_key("__first"))
    topics = F.from_json(F.when(F.col("fields.topics").startswith("["), F.col("fields.topics")), "array<string>")
    values = [(topics if c == "topics" else F.col(f"fields.{c}")).alias(c) for c in RAW_COLUMNS]
    return known.withColumn("j", F.struct(*values)).drop("__parsed", "__first")


def raw_logs(parsed: DataFrame) -> DataFrame:
    """Raw log fields of the good lines, all as text except topics."""
    return parsed.where(F.col("kind") == "good").select("file", *[F.col(f"j.{c}").alias(c) for c in RAW_COLUMNS])


def read_logs(spark: SparkSession, path: str, suffix: str | None = None) -> DataFrame:
    """Scan a folder of JSON-lines shards: one row per JSON-object line,
    repeated lines kept, integers as their digits' text."""
    return raw_logs(parse_lines(read_text(spark, path, suffix)))


def json_rejects(spark: SparkSession, path: str, suffix: str | None = None, strict: bool = False) -> DataFrame:
    """(shard, line_number, reason, line) of lines that are not JSON objects.

    With strict=True the job fails at the first such line, naming its shard.
    """
    parsed = parse_lines(read_lines(spark, path, suffix)).where(F.col("kind") != "good")
    out = parsed.select(
        F.col("file").alias("shard"), "line_number", F.col("kind").alias("reason"), "line"
    )
    if strict:
        error = F.raise_error(
            F.concat(F.lit("unreadable line in shard "), F.col("shard"), F.lit(" at line "),
                     F.col("line_number").cast("string"))
        )
        # in a filter, the error is raised whatever columns are read
        out = out.where(F.when(F.col("reason") != "good", error.cast("boolean")).otherwise(F.lit(True)))
    return out


def line_counts(spark: SparkSession, path: str, suffix: str | None = None) -> DataFrame:
    """(shard, lines): physical lines per file, blank and bad ones included."""
    return read_text(spark, path, suffix).groupBy(F.col("file").alias("shard")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def ingest_audit(spark: SparkSession, path: str) -> DataFrame:
    """Per shard: lines, good, blank and malformed lines, good lines without a
    sender, and whether the name ends in '.json'.  lines = good + blank + malformed."""
    parsed = parse_lines(read_text(spark, path))
    return parsed.groupBy(F.col("file").alias("shard")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "good", 1)).alias("good"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("kind") == "malformed", 1)).alias("malformed"),
        F.count(F.when((F.col("kind") == "good") & F.col("j.msg_sender").isNull(), 1)).alias("no_sender"),
    ).withColumn("json_suffix", F.col("shard").endswith(".json"))


def further_fields() -> Column:
    """Every key of a parsed line beyond the log fields, with its value, sorted
    by name; keys without a value are left out."""
    known = ", ".join(f"'{c}'" for c in RAW_COLUMNS)
    rest = f"filter(map_entries(fields), e -> e.value IS NOT NULL AND e.key NOT IN ({known}))"
    return F.expr(f"array_sort(transform({rest}, e -> named_struct('name', e.key, 'value', e.value)))")


def typed_logs(parsed: DataFrame, further: bool = False) -> tuple[DataFrame, DataFrame]:
    """(typed logs, quarantine) from parsed lines with line numbers.

    Good: one JSON object whose integer fields are base-10 digits (quoted or
    bare) and whose transaction_hash and address are present.  Hex text is
    lower-cased and block_timestamp parsed as a UTC instant.  With `further`,
    the logs have all other keys of their line in `extra`.
    """
    ok_ints = F.lit(True)
    for c in ("log_index", "transaction_index", "block_number"):
        ok_ints = ok_ints & F.coalesce(F.col(f"j.{c}").rlike(INTEGER), F.lit(False)) & F.col(f"j.{c}").try_cast("long").isNotNull()
    good = (
        (F.col("kind") == "good")
        & ok_ints
        & F.col("j.transaction_hash").isNotNull()
        & F.col("j.address").isNotNull()
    )
    flagged = parsed.withColumn("__good", good)
    logs = flagged.where("__good").select(
        "file",
        F.col("j.log_index").try_cast("long").alias("log_index"),
        F.lower("j.transaction_hash").alias("transaction_hash"),
        F.col("j.transaction_index").try_cast("long").alias("transaction_index"),
        F.lower("j.address").alias("address"),
        F.lower("j.data").alias("data"),
        F.transform("j.topics", lambda t: F.lower(t)).alias("topics"),
        parse_block_time(F.col("j.block_timestamp")).alias("block_timestamp"),
        F.col("j.block_number").try_cast("long").alias("block_number"),
        F.lower("j.block_hash").alias("block_hash"),
        F.lower("j.msg_sender").alias("msg_sender"),
        *([further_fields().alias("extra")] if further else []),
    )
    quarantine = flagged.where(~F.col("__good")).select(
        F.col("file").alias("shard"),
        *([F.col("line_number")] if "line_number" in parsed.columns else []),
        F.col("line"),
    )
    return logs, quarantine


def parse_block_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss UTC' as that UTC instant, whatever the session
    time zone; other text gives null."""
    iso = F.regexp_replace(text, " UTC$", "Z")
    ok = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$")
    return F.when(ok, F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ssX")))
