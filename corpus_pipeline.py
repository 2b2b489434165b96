"""Turn raw documents into packed training sequences, one stage after another.

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables")

Each stage takes (spark, docs, folder of the tables) and returns the documents
that it keeps, with the columns of `documents`; the last returns sequences.
`docs` is read from Parquet files.  Null texts go in the first stage.  Equal
rows are near duplicates of each other, so one of them stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abiflow.llm.decontamination import contaminated_words
from abiflow.llm.language_id import UNDETERMINED, identified_languages
from abiflow.llm.line_dedup import without_shared_lines
from abiflow.llm.ngram_join import similar_documents
from abiflow.llm.sequence_packing import packed_sequences
from abiflow.operators.labels import checked_broadcast
from abiflow.session import fresh_dir, materialize, table


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs`, read from files, with the number `__row` of each row: its file's and its place there.

    Ids may be missing or repeated, but a row's number is its own, and the
    same however often and in however many tasks the files are read.
    """
    files = docs.select(F.col("_metadata.file_path").alias("__file")).distinct()
    files = materialize(files.withColumn("__first", F.shiftleft((F.row_number().over(Window.orderBy("__file"))).cast("bigint"), 40)))
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    return placed.join(checked_broadcast(files), "__file").withColumn("__row", F.col("__first") + F.col("__at")).drop("__file", "__first", "__at")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of `docs` whose number isn't in `rows`."""
    return docs.join(checked_broadcast(materialize(rows.select("__row"))), "__row", "left_anti").drop("__row")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a language, which is predicted where none is given.

    Those without a letter go.  Where no document has a language to learn
    from, the others stay as they are.
    """
    found = identified_languages(docs, docs, carry=tuple(docs.columns))
    predicted = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    return found.where(F.col("carried.text").rlike(r"\p{L}")).select("carried.*", predicted.alias("__lang")).select(
        *(F.coalesce("lang", "__lang").alias(c) if c == "lang" else c for c in docs.columns)
    )


def shared_lines_once(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lines that three or more documents share stay in one of them only."""
    return without_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates, whatever their ids."""
    rows = _numbered(docs)
    found = similar_documents(rows, id_column="__row")
    return _without(rows, found.where("__row <> class_id"))


def not_in_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows = _numbered(docs)
    found = contaminated_words(rows, table(spark, root, "benchmark"), id_column="__row")
    return _without(rows, found.where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document that is left, tokenized and placed in training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("language ID", known_language),
    ("line dedup", shared_lines_once),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", not_in_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`; each result is written and read again."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        found, path = stage(spark, docs, root), f"{fresh_dir(spark, 'corpus')}/part"
        found.write.parquet(path)
        docs = spark.read.schema(found.schema).parquet(path)
    return docs
