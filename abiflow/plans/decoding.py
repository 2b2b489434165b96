"""Decoding labelled logs: reject reasons for all layouts, values per layout.

The driver collects only the distinct event definitions (layout, inputs) of
the catalog — registry-sized — and compiles one projection per layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abiflow.functions.checksum import checksum_address
from abiflow.functions.abi_types import arg_columns
from abiflow.operators import decode as dec
from abiflow.operators.labels import UNKNOWN

ENVELOPE_COLUMNS = [
    "event",
    "logIndex",
    "transactionIndex",
    "transactionHash",
    "address",
    "blockHash",
    "blockNumber",
]
CONTEXT_COLUMNS = ["block_timestamp", "msg_sender", "block_timestamp_unix"]


def layout_plans(catalog: DataFrame) -> dict[str, dec.LayoutPlan]:
    """Compile every distinct layout of a catalog (registry-sized collect)."""
    rows = catalog.select("layout", "inputs_json").dropDuplicates(["layout"]).collect()
    return {r["layout"]: dec.compile_layout(r["inputs_json"], r["layout"]) for r in rows}


def prepare(labelled: DataFrame) -> DataFrame:
    """Known logs with their payload bytes, ready for decoding."""
    return dec.with_data_columns(labelled.where(F.col("event") != UNKNOWN))


def with_reject_reason(prepared: DataFrame, plans: dict[str, dec.LayoutPlan]) -> DataFrame:
    """Add the first misfit reason of each prepared log under its own layout."""
    return dec.with_reasons(prepared, plans)


def raise_on_reject(df: DataFrame) -> DataFrame:
    """Fail the job at the first misfit (strict mode).

    The error sits in a filter, so it is raised whatever columns are read.
    """
    error = F.raise_error(
        F.concat_ws(
            "",
            F.lit("log does not fit its event ABI ("),
            F.col("reason"),
            F.lit("): "),
            F.col("transaction_hash"),
            F.lit(" #"),
            F.col("log_index").cast("string"),
        )
    )
    return df.where(F.when(F.col("reason").isNotNull(), error.cast("boolean")).otherwise(F.lit(True)))


def envelope(msg_sender: bool = True) -> list[Column]:
    cols = [
        F.col("event"),
        F.col("log_index").cast("long").alias("logIndex"),
        F.col("transaction_index").cast("long").alias("transactionIndex"),
        F.lower("transaction_hash").alias("transactionHash"),
        F.lower("address").alias("address"),
        F.lower("block_hash").alias("blockHash"),
        F.col("block_number").cast("long").alias("blockNumber"),
        F.col("block_timestamp").alias("block_timestamp"),
    ]
    cols.append(F.lower("msg_sender").alias("msg_sender") if msg_sender else F.lit(None).cast("string").alias("msg_sender"))
    cols.append(F.unix_seconds(F.col("block_timestamp")).alias("block_timestamp_unix"))
    return cols


def decode_layout(
    prepared: DataFrame, plan: dec.LayoutPlan, checksum: bool = True, extra: list[str] | None = None
) -> DataFrame:
    """Event table rows of one layout: flat arguments, envelope and context.

    Expects prepared rows of that layout without a reject reason.  Address
    arguments are written in EIP-55 case unless checksum=False (address
    arrays stay lower case); bytes stay binary (see hex_columns).  `extra`
    columns are carried after the context.
    """
    extra = extra or []
    src = prepared.select(
        dec.BIN, dec.DLEN, "topics", "layout", *envelope("msg_sender" in prepared.columns), *extra
    )
    out = dec.decode_columns(src, plan, ENVELOPE_COLUMNS + CONTEXT_COLUMNS + extra)
    if checksum:
        addr_cols = [n for n, leaf in arg_columns(plan.inputs) if leaf.type.kind == "address"]
        if addr_cols:
            out = out.withColumns({c: checksum_address(F.col(c)) for c in addr_cols})
    return out


def hex_columns(df: DataFrame) -> DataFrame:
    """Render binary columns (also inside arrays and structs) as lower-case '0x' hex."""
    from pyspark.sql import types as T

    def render(c: Column, t: T.DataType) -> Column | None:
        if isinstance(t, T.BinaryType):
            return F.concat(F.lit("0x"), F.lower(F.hex(c)))
        if isinstance(t, T.ArrayType):
            inner = render(F.lit(None), t.elementType)
            if inner is None:
                return None
            return F.transform(c, lambda x: render(x, t.elementType))
        if isinstance(t, T.StructType):
            parts = [render(c[f.name], f.dataType) for f in t.fields]
            if all(p is None for p in parts):
                return None
            return F.struct(*[(p if p is not None else c[f.name]).alias(f.name) for p, f in zip(parts, t.fields)])
        return None

    out = {}
    for f in df.schema.fields:
        r = render(F.col(f.name), f.dataType)
        if r is not None:
            out[f.name] = r
    return df.withColumns(out) if out else df
