"""Remove lines that several documents share, by DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abiflow.session import materialize, table

MIN_CHARS, MIN_DOCUMENTS = 20, 3
#: Most lines that are followed one by one to find frequent ones, and the share of all lines that makes one frequent.
TRACKED, FREQUENT = 10_000, 1 / 2_000

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _without_case(text: Column) -> Column:
    """A-Z lower-cased; other letters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _shared_by_frequent_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines to drop among the most frequent keys, all other lines).

    A key that holds a large share of all lines would fill one task of a
    sort.  There are at most 1 / FREQUENT of them; their documents are counted
    by partial sums and the result is broadcast.
    """
    found = lines.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(k1, {int(1 / FREQUENT)}, {TRACKED})").alias("top"))
    frequent = materialize(
        found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.greatest(F.lit(100), F.col("n") * FREQUENT)).select(F.col("t.item").alias("k1"))
    )
    counted = (
        lines.join(F.broadcast(frequent), "k1").groupBy("k1", "k2", "id").agg(F.lit(1).alias("one"))
        .groupBy("k1", "k2").agg(F.count("*").alias("documents"), F.max("id").alias("last"))
        .where(F.col("documents") >= MIN_DOCUMENTS)
    )
    # k1 alone is frequent: a few more keys that collide with it change nothing.
    dropped = lines.join(F.broadcast(counted.drop("documents")), ["k1", "k2"]).where(~F.col("id").eqNullSafe(F.col("last")))
    return dropped.select("id", "version", "pos"), lines.join(F.broadcast(frequent), "k1", "left_anti")


def shared_line_bitmaps(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Which lines of each document stay when shared lines are kept once.

    A line's key is the line without ASCII white space at its ends and with
    A-Z lower-cased.  Keys of MIN_CHARS characters or more that are found in
    MIN_DOCUMENTS documents or more lose all their lines but those of the
    largest id that holds them; a null id counts as the smallest.

    One row per document that loses a line: `id`, `version` (a hash of its
    text, as ids may repeat), `n_dropped` and `keep`, a bitmap in words of 64
    lines.  Words that aren't listed keep all their lines.

    Keys are partitioned by range and sorted by document and position, so
    that one pass sees the documents of each key in turn.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    line = source.select("id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("pos", "line")).withColumn(
        "line", F.btrim("line", F.lit(_SPACE))
    )
    line = line.where(F.char_length("line") >= MIN_CHARS).withColumn("line", _without_case(F.col("line")))
    lines = materialize(line.select("id", "version", "pos", F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("k2")))
    frequent, others = _shared_by_frequent_lines(lines)

    key = Window.partitionBy("k1", "k2")
    ordered = others.repartitionByRange("k1", "k2")
    later = F.dense_rank().over(key.orderBy(F.col("id").desc_nulls_last()))
    earlier = F.dense_rank().over(key.orderBy(F.col("id").asc_nulls_first()))
    dropped = (
        ordered.withColumn("later", later).withColumn("earlier", earlier)
        .where((F.col("later") > 1) & (F.col("later") + F.col("earlier") - 1 >= MIN_DOCUMENTS))
        .select("id", "version", "pos")
    )
    words = dropped.union(frequent).groupBy("id", "version", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("pos") % 64)).alias("off")
    )
    return words.groupBy("id", "version").agg(
        F.sum(F.bit_count("off")).alias("n_dropped"),
        F.collect_list(F.struct("word", F.bitwise_not("off").alias("bits"))).alias("keep"),
    )


def without_shared_lines(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` with shared lines removed from the text, and `n_lines` and `n_dropped`.

    See shared_line_bitmaps for the rule.  Every row and column stays; a null
    or empty text is one empty line, and a null text stays null.
    """
    bitmaps = shared_line_bitmaps(documents, id_column, text).select(
        F.col("id").alias("__id"), F.col("version").alias("__version"), F.col("n_dropped").alias("__dropped"), F.map_from_entries("keep").alias("__keep")
    )
    body = documents[text].cast("string")
    joined = documents.drop("n_lines", "n_dropped").join(
        bitmaps, documents[id_column].eqNullSafe(F.col("__id")) & (F.xxhash64(body) == F.col("__version")), "left"
    )

    def stays(_: Column, at: Column) -> Column:
        bits = F.coalesce(F.try_element_at("__keep", F.floor(at / 64).cast("int")), F.lit(-1).cast("bigint"))
        return F.getbit(bits, at % 64) == 1

    kept = F.array_join(F.filter(_lines(body), stays), "\n")
    return (
        joined.withColumn("n_lines", F.size(_lines(body)).cast("bigint"))
        .withColumn("n_dropped", F.coalesce("__dropped", F.lit(0)).cast("bigint"))
        .withColumn(text, F.when(F.col("__keep").isNull(), body).otherwise(kept))
        .drop("__id", "__version", "__dropped", "__keep")
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of every document under `root`, and a digest of the lines that stay."""
    return without_shared_lines(table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
