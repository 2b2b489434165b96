"""ABI registry to event catalog: entries, signatures, hashes, table shapes.

The registry is dimension-sized (one row per contract ABI), so the Python
helpers here run over event *definitions*, Arrow-batched, never over logs.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from abiflow.functions import abi_types
from abiflow.functions.keccak import keccak256_many
from abiflow.session import ship_package

ENTRY_SCHEMA = "struct<type:string,name:string,anonymous:boolean,inputs:string>"


def usable(col: str = "abi_json") -> Column:
    """An ABI text that is neither null nor an empty JSON array."""
    return F.col(col).isNotNull() & (F.coalesce(F.json_array_length(F.col(col)), F.lit(-1)) != 0)


def abi_entries(registry: DataFrame) -> DataFrame:
    """One row per ABI entry of every registry row holding a non-empty array:
    abi_key, position (0-based), and the entry's fields."""
    arr = F.from_json(F.col("abi_json"), "array<string>")
    return (
        registry.where(F.col("abi_json").isNotNull())
        .select("abi_key", F.posexplode(arr).alias("position", "entry"))
        .withColumn("e", F.from_json("entry", ENTRY_SCHEMA))
        .select(
            "abi_key",
            F.col("position").cast("int").alias("position"),
            F.col("e.type").alias("type"),
            F.col("e.name").alias("name"),
            F.coalesce(F.col("e.anonymous"), F.lit(False)).alias("anonymous"),
            F.coalesce(F.col("e.inputs"), F.lit("[]")).alias("inputs_json"),
        )
    )


def abi_events(registry: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Event entries of every registry ABI, optionally only the named ones.

    Names match exactly and whole ('Transfer' does not select 'TransferSingle').
    """
    ev = abi_entries(registry).where(F.col("type") == "event")
    if names is not None:
        ev = ev.where(F.col("name").isin(list(names)))
    return ev.withColumn("input_count", F.json_array_length("inputs_json").cast("int"))


_SHAPE = T.StructType(
    [
        T.StructField("signature", T.StringType()),
        T.StructField("topic0", T.StringType()),
        T.StructField("layout", T.StringType()),
    ]
)


def _shape_rows(names: pd.Series, inputs: pd.Series) -> pd.DataFrame:
    sigs, layouts = [], []
    for n, i in zip(names, inputs):
        try:
            parsed = abi_types.parse_inputs(i)
            sig = f"{n}(" + ",".join(p.type.canonical for p in parsed) + ")"
            sigs.append(sig)
            layouts.append(abi_types.layout_id(sig, parsed))
        except (ValueError, KeyError, TypeError, json.JSONDecodeError):
            sigs.append(None)
            layouts.append(None)
    todo = [s for s in sigs if s is not None]
    digests = iter(keccak256_many([s.encode("utf-8") for s in todo]))
    topics = ["0x" + next(digests).hex() if s is not None else None for s in sigs]
    return pd.DataFrame({"signature": sigs, "topic0": topics, "layout": layouts})


@F.pandas_udf(_SHAPE)
def _event_shape(names: pd.Series, inputs: pd.Series) -> pd.DataFrame:
    return _shape_rows(names, inputs)


def event_catalog(registry: DataFrame) -> DataFrame:
    """(abi_key, topic0, event, signature, anonymous, inputs_json, layout).

    topic0 is the Keccak-256 of the canonical signature.  When several entries
    of one ABI share a topic0, the last in array order wins.
    """
    ship_package(registry.sparkSession)
    events = abi_events(registry)
    # many ABIs repeat the same definitions (standard token events): hash each
    # distinct (name, inputs) once, then join the shapes back
    shapes = (
        events.select(F.col("name").alias("d_name"), F.col("inputs_json").alias("d_inputs"))
        .distinct()
        .withColumn("shape", _event_shape("d_name", "d_inputs"))
    )
    ev = events.join(
        shapes,
        events["name"].eqNullSafe(shapes["d_name"]) & (events["inputs_json"] == shapes["d_inputs"]),
    ).drop("d_name", "d_inputs")
    ev = ev.where(F.col("shape.signature").isNotNull())
    best = ev.groupBy("abi_key", F.col("shape.topic0").alias("topic0")).agg(
        F.max_by(
            F.struct(
                F.col("name").alias("event"),
                F.col("shape.signature").alias("signature"),
                "anonymous",
                "inputs_json",
                F.col("shape.layout").alias("layout"),
            ),
            F.col("position"),
        ).alias("b")
    )
    return best.select("abi_key", "topic0", "b.*")


def event_arg_sets(registry: DataFrame) -> DataFrame:
    """Per non-empty ABI: sorted distinct event names and top-level argument names."""
    rows = registry.where(F.col("abi_json").isNotNull() & (F.json_array_length("abi_json") > 0))
    ev = abi_events(rows).select(
        "abi_key",
        "name",
        F.from_json("inputs_json", "array<struct<name:string>>").alias("inputs"),
    )
    args = ev.select("abi_key", F.explode_outer("inputs").alias("i")).select(
        "abi_key", F.when(F.col("i").isNotNull(), F.coalesce(F.col("i.name"), F.lit(""))).alias("arg")
    )
    names = ev.groupBy("abi_key").agg(F.collect_set("name").alias("event_names"))
    argset = args.groupBy("abi_key").agg(F.collect_set("arg").alias("arg_names"))
    empty = F.array().cast("array<string>")
    return (
        rows.select("abi_key")
        .join(names, "abi_key", "left")
        .join(argset, "abi_key", "left")
        .select(
            "abi_key",
            F.array_sort(F.coalesce("event_names", empty)).alias("event_names"),
            F.array_sort(F.coalesce("arg_names", empty)).alias("arg_names"),
        )
    )


@F.pandas_udf(T.ArrayType(T.StringType()))
def _arg_names(inputs: pd.Series) -> pd.Series:
    return inputs.map(lambda i: [n for n, _ in abi_types.arg_columns(abi_types.parse_inputs(i))])


_TABLE = T.StructType(
    [
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("column_types", T.ArrayType(T.StringType())),
    ]
)


@F.pandas_udf(_TABLE)
def _table_shape(inputs: pd.Series) -> pd.DataFrame:
    names, types = [], []
    for i in inputs:
        cols = abi_types.table_columns(abi_types.parse_inputs(i))
        names.append([c for c, _ in cols])
        types.append([t for _, t in cols])
    return pd.DataFrame({"column_names": names, "column_types": types})


def flatten_event_args(catalog: DataFrame) -> DataFrame:
    """(abi_key, signature, arg_columns): flat argument column names per layout."""
    return catalog.where(~F.col("anonymous")).select(
        "abi_key", "signature", _arg_names("inputs_json").alias("arg_columns")
    )


def with_table_shape(df: DataFrame) -> DataFrame:
    """Add column_names and column_types of the event table for inputs_json."""
    return df.withColumn("__shape", _table_shape("inputs_json")).select(
        "*", "__shape.column_names", "__shape.column_types"
    ).drop("__shape")


def table_names(contract_catalog: DataFrame) -> DataFrame:
    """Add table_name '{contract_name}_{event}', suffixed by the signature's
    hash when one ABI holds several layouts of the same event name."""
    w = Window.partitionBy("address", "event")
    many = F.count(F.lit(1)).over(w) > 1
    suffix = F.substring(F.col("topic0"), 3, 64)
    base = F.concat_ws("_", F.col("contract_name"), F.col("event"))
    return contract_catalog.withColumn(
        "table_name", F.when(many, F.concat_ws("_", base, suffix)).otherwise(base)
    )
