"""Log table operators: normalisation, contract filter, sender join, audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = [
    "log_index",
    "transaction_hash",
    "transaction_index",
    "address",
    "data",
    "topics",
    "block_timestamp",
    "block_number",
    "block_hash",
]
HEX_COLUMNS = ["transaction_hash", "address", "data", "block_hash"]
# A base-10 integer, as log exports write it.
INTEGER = "^[+-]?[0-9]+$"


def lower_topics(col: Column | str = "topics") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda t: F.lower(t))


def normalize_hex(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Lower-case every hex column present (and each topic), so that joins and
    lookups never depend on letter case."""
    cols = {c: F.lower(c) for c in HEX_COLUMNS + (extra or []) if c in df.columns}
    if "topics" in df.columns:
        cols["topics"] = lower_topics("topics")
    return df.withColumns(cols)


def _integer_or_fail(name: str) -> Column:
    c = F.trim(F.col(name).cast("string"))
    value = F.when(c.rlike(INTEGER), c.try_cast("long"))
    return F.when(value.isNotNull(), value).when(
        F.col(name).isNull(), F.lit(None).cast("long")
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} is not a base-10 integer: "), F.col(name).cast("string")))
    )


def cast_log_columns(df: DataFrame) -> DataFrame:
    """Type raw scanned log fields: integers as bigint (bad text is an error,
    not a null), hex text in lower case, other columns unchanged."""
    ints = {c: _integer_or_fail(c) for c in ("log_index", "transaction_index", "block_number") if c in df.columns}
    out = df.withColumns(ints)
    return normalize_hex(out, ["msg_sender"])


def filter_contract(logs: DataFrame, addresses: list[str]) -> DataFrame:
    """Logs of the given contracts, comparing addresses without regard to case."""
    wanted = sorted({a.lower() for a in addresses})
    return logs.where(F.lower("address").isin(wanted))


def with_sender(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Attach the transaction's from_address as msg_sender (inner join on the
    lower-cased hash; logs with no transaction are dropped)."""
    tx = transactions.select(F.lower("hash").alias("__tx"), F.col("from_address").alias("msg_sender"))
    return logs.join(tx, F.lower(logs["transaction_hash"]) == tx["__tx"], "inner").drop("__tx")


def without_transaction(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Logs whose transaction hash matches no transaction (ignoring case)."""
    tx = transactions.select(F.lower("hash").alias("__tx"))
    return logs.join(tx, F.lower(logs["transaction_hash"]) == tx["__tx"], "left_anti")


def distinct_contracts(logs: DataFrame) -> DataFrame:
    """(address, logs) per lower-cased contract address."""
    return logs.groupBy(F.lower("address").alias("address")).agg(F.count(F.lit(1)).alias("logs"))


def duplicate_logs(logs: DataFrame) -> DataFrame:
    """Logs (lower-cased hash, log_index) with more than one row: copies and
    distinct variants among them, comparing all columns exactly."""
    per_variant = logs.groupBy(*[F.col(c) for c in logs.columns]).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_variant.groupBy(F.lower("transaction_hash").alias("transaction_hash"), "log_index")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
    )


def context_key() -> Column:
    """What orders the logs of a transaction: the least one gives its block time and sender.

    Logs at the same (block_number, log_index) are ordered by time, then by
    sender, nulls last, so the choice never depends on row order.
    """
    return F.struct(
        "block_number",
        "log_index",
        F.col("block_timestamp").isNull().alias("undated"),
        "block_timestamp",
        F.col("msg_sender").isNull().alias("unsent"),
        F.lower("msg_sender").alias("msg_sender"),
    )


def first_log_context(logs: DataFrame) -> DataFrame:
    """One row per lower-cased transaction: block time and sender from its log
    with the lowest (block_number, log_index), as `context_key` orders them."""
    return logs.groupBy(F.lower("transaction_hash").alias("transactionHash")).agg(
        F.min(context_key()).alias("k")
    ).select(
        "transactionHash",
        "k.block_timestamp",
        "k.msg_sender",
        F.unix_seconds(F.col("k.block_timestamp")).alias("block_timestamp_unix"),
    )


def merge_logs(sources: list[DataFrame], transactions: DataFrame) -> DataFrame:
    """Every log of the sources once, with its transaction's sender.

    Rows that agree in all nine log columns, ignoring the case of hex text and
    with nulls equal, are one log.  `msg_sender` is that of the transaction, or
    else one that the sources give, or null.  An earlier result can be a
    source again: merging it with what it was made of changes nothing.
    """
    every = None
    for source in sources:
        sender = F.lower("msg_sender") if "msg_sender" in source.columns else F.lit(None).cast("string")
        rows = normalize_hex(source.select(*LOG_COLUMNS, sender.alias("__given")))
        every = rows if every is None else every.unionByName(rows)
    logs = every.groupBy(*LOG_COLUMNS).agg(F.max("__given").alias("__given"))
    senders = transactions.groupBy(F.lower("hash").alias("__tx")).agg(F.min(F.lower("from_address")).alias("__sender"))
    joined = logs.join(senders, logs["transaction_hash"] == senders["__tx"], "left")
    return joined.select(*LOG_COLUMNS, F.coalesce("__sender", "__given").alias("msg_sender"))
