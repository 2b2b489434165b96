"""ABI registry documents: JSON objects mapping a key to its ABI array.

Each file under the path is one document; every member becomes a row.  A
path with no document is an empty registry, not an error; a document that
is not a JSON object is an error that names its file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "abi_key string, abi_json string, entries int"


def read_abi_registry(spark: SparkSession, path: str) -> DataFrame:
    """(abi_key, abi_json, entries) from registry documents under `path`."""
    try:
        docs = spark.read.text(path, wholetext=True)
        docs.schema  # resolves the path
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], SCHEMA)
        raise
    error = F.raise_error(F.concat(F.lit("not an ABI registry document: "), F.col("_metadata.file_path")))
    parsed = F.from_json("value", "map<string,string>")
    checked = F.when(parsed.isNull(), error.cast("map<string,string>")).otherwise(parsed)
    members = docs.select(F.explode(checked).alias("abi_key", "abi_json"))
    return members.select(
        "abi_key", "abi_json", F.json_array_length("abi_json").cast("int").alias("entries")
    )
