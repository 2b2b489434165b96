"""Consolidated log CSVs: writing and reading them back losslessly.

Spark's CSV writer refuses arrays and trims spaces, and its reader needs the
matching options to keep quotes, commas, backslashes and outer spaces, so
both directions pin the same options.  `topics` is stored as list text such
as ['0xab', '0xcd'], the form log exports use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
# Reading: a quoted empty field is an empty string and an unquoted one is null,
# which is how the writer tells them apart (the marker itself never occurs).
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001"}
INTEGER_COLUMNS = ("log_index", "transaction_index", "block_number")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"


def render_topics(col: Column | str = "topics") -> Column:
    """Array of topics as list text: ['0xab', '0xcd'], or [] when empty."""
    c = F.col(col) if isinstance(col, str) else col
    quoted = F.transform(c, lambda t: F.concat(F.lit("'"), t, F.lit("'")))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    )


def parse_topics(col: Column | str = "topics") -> Column:
    """List text back to an array; single or double quotes, any spacing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, T.ArrayType(T.StringType()), {"allowSingleQuotes": "true"})


def utc_text(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss UTC', independent of the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), TIME_FORMAT)


def csv_ready(df: DataFrame) -> DataFrame:
    """Cells as CSV text: integers in base 10, topics as list text, times as
    UTC text, booleans true/false, binary as '0x' hex, arrays and structs as JSON."""
    out = {}
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType
        if f.name == "topics" and isinstance(t, T.ArrayType):
            out[f.name] = render_topics(c)
        elif isinstance(t, T.TimestampType):
            out[f.name] = utc_text(c)
        elif isinstance(t, T.BinaryType):
            out[f.name] = F.concat(F.lit("0x"), F.lower(F.hex(c)))
        elif isinstance(t, (T.ArrayType, T.StructType, T.MapType)):
            out[f.name] = F.to_json(c)
        elif isinstance(t, T.BooleanType):
            out[f.name] = F.when(c, "true").when(~c, "false")
        else:
            out[f.name] = c.cast("string")
    return df.select(*[out[f.name].alias(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_logs_csv(df: DataFrame, path: str) -> None:
    """Write raw or labelled logs as one CSV table with a header, replacing
    what was there."""
    write_csv(csv_ready(df), path)


def read_logs_csv(spark: SparkSession, path: str, typed: bool = True) -> DataFrame:
    """Read a logs CSV by header name; typed casts the integer columns, every
    other column stays text exactly as written."""
    df = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    if not typed:
        return df
    return df.withColumns({c: F.col(c).cast("long") for c in INTEGER_COLUMNS if c in df.columns})
