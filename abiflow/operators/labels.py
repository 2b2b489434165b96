"""Naming each log's event from its first topic.

Labelling is a left join of the logs with a catalog keyed by first topic
(and, per contract, by address).  The catalog is dimension-sized; it is
broadcast only after its row count has been checked against a bound, and
otherwise joined by shuffle, where adaptive execution splits the partitions
of a hot contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abiflow.operators import proxies
from abiflow.operators.catalog import event_catalog, table_names

# Catalog rows up to which a broadcast join is used.  Each projected row is a
# short event definition of a few hundred bytes, so the bound keeps the
# broadcast table well under 100 MB; larger catalogs are joined by shuffle.
BROADCAST_ROWS = 250_000
UNKNOWN = "Unknown"


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a small side whose row count is checked first."""
    return F.broadcast(df) if df.count() <= max_rows else df


def shared_catalog(registry: DataFrame, abi_key: str) -> DataFrame:
    """Labelling catalog of one registry key, anonymous events excluded."""
    return (
        event_catalog(registry)
        .where((F.col("abi_key") == abi_key) & ~F.col("anonymous"))
        .select("abi_key", "topic0", "event", "signature", "layout", "inputs_json")
    )


def with_event_tables(shared: DataFrame) -> DataFrame:
    """Add table_name to a shared catalog: the event, with the signature's hash
    where the ABI has several events of that name."""
    many = F.count(F.lit(1)).over(Window.partitionBy("event")) > 1
    return shared.withColumn("table_name", F.concat_ws("_", "event", F.when(many, F.substring("topic0", 3, 64))))


def contract_catalog(
    watched_contracts: DataFrame, registry: DataFrame, storage: DataFrame, beacons: DataFrame
) -> DataFrame:
    """(address, contract_name, abi_key, topic0, event, signature, layout,
    inputs_json, table_name) for every watched contract's effective ABI."""
    eff = proxies.effective_abis(watched_contracts, registry, storage, beacons).where(
        F.col("abi_key").isNotNull()
    )
    names = proxies.contracts(watched_contracts).select("address", "contract_name")
    cat = event_catalog(registry).where(~F.col("anonymous"))
    joined = eff.select("address", "abi_key").join(names, "address").join(cat, "abi_key")
    return table_names(joined).select(
        "address", "contract_name", "abi_key", "topic0", "event", "signature", "layout", "inputs_json", "table_name"
    )


def catalog_by_block(watched_contracts: DataFrame, registry: DataFrame, in_force: DataFrame) -> DataFrame:
    """As contract_catalog, for each implementation of a contract, with the blocks at which it is `in_force`
    (see proxies.implementations_by_block).

    A table holds one event layout of a contract, whichever implementation
    has it; where several layouts share the event's name, the layout's hash
    follows it.
    """
    abis = proxies.abis_of(in_force.select("address", "implementation").distinct(), watched_contracts, registry)
    names = proxies.contracts(watched_contracts).select("address", "contract_name")
    known = event_catalog(registry).where(~F.col("anonymous")).drop("anonymous")
    found = abis.select("address", "implementation", "abi_key").join(names, "address").join(known, "abi_key")
    many = F.size(F.collect_set("layout").over(Window.partitionBy("address", "event"))) > 1
    name = F.concat_ws("_", "contract_name", "event", F.when(many, F.sha2("layout", 256)))
    return found.withColumn("table_name", name).join(in_force, ["address", "implementation"])


def label_by_block(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The logs that the catalog in force at their block names (see catalog_by_block), with their label."""
    defined = catalog.select(
        F.col("address").alias("__addr"), F.col("topic0").alias("__topic"), "from_block", "to_block",
        "implementation", "contract_name", "event", "signature", "layout", "table_name",
    )
    keyed = logs.withColumn("topic0", F.lower(F.get("topics", F.lit(0))))
    same = (F.lower(keyed["address"]) == F.col("__addr")) & (F.col("topic0") == F.col("__topic"))
    then = (keyed["block_number"] >= F.col("from_block")) & (keyed["block_number"] < F.col("to_block"))
    return keyed.join(checked_broadcast(defined), same & then).drop("__addr", "__topic", "from_block", "to_block")


def _labelled(logs: DataFrame, catalog: DataFrame, keys: list[str]) -> DataFrame:
    lg = logs.withColumn("topic0", F.lower(F.get(F.col("topics"), 0)))
    if "address" in keys:
        lg = lg.withColumn("__addr", F.lower("address"))
    cat = catalog.select(
        *[F.col(k).alias("__addr") if k == "address" else F.col(k) for k in keys],
        "event",
        "signature",
        "layout",
        *[c for c in ("contract_name", "table_name") if c in catalog.columns],
    )
    join_keys = ["__addr" if k == "address" else k for k in keys]
    out = lg.join(checked_broadcast(cat), join_keys, "left")
    out = out.withColumn("event", F.coalesce(F.col("event"), F.lit(UNKNOWN)))
    return out.drop("__addr")


def label_shared(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label every log with one shared ABI's catalog (see shared_catalog)."""
    return _labelled(logs, catalog, ["topic0"])


def label_by_contract(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each log with its own contract's catalog (see contract_catalog).

    Logs of unwatched contracts, or of contracts without an ABI, are 'Unknown'.
    """
    return _labelled(logs, catalog, ["address", "topic0"])


def fill_from_shared(labelled: DataFrame, shared: DataFrame, contracts: DataFrame) -> DataFrame:
    """Give logs whose contract's own ABI lacks their event the definition of one shared ABI.

    `contracts` has address, contract_name and own_events (names in its own
    ABI).  Tables are named as in the contract's own catalog, with the address
    for a contract without a name, and with the signature's hash where the
    shared or the own ABI has another event of that name.
    """
    many = F.count(F.lit(1)).over(Window.partitionBy("event")) > 1
    extra = shared.select("topic0", F.struct("event", "signature", "layout", many.alias("many")).alias("__shared"))
    named = contracts.select(F.col("address").alias("__addr"), F.struct("contract_name", "own_events").alias("__contract"))
    out = labelled.withColumn("__addr", F.lower("address"))
    out = out.join(checked_broadcast(extra), "topic0", "left").join(checked_broadcast(named), "__addr", "left")
    name = F.coalesce("__contract.contract_name", "__addr")
    taken = F.col("__shared.many") | F.coalesce(F.array_contains("__contract.own_events", F.col("__shared.event")), F.lit(False))
    table = F.concat_ws("_", name, "__shared.event", F.when(taken, F.substring("topic0", 3, 64)))
    filled = {"event": F.col("__shared.event"), "signature": F.col("__shared.signature"), "layout": F.col("__shared.layout"), "contract_name": name, "table_name": table}
    missing = F.col("layout").isNull() & F.col("__shared").isNotNull()
    return out.withColumns({c: F.when(missing, v).otherwise(F.col(c)) for c, v in filled.items()}).drop("__addr", "__shared", "__contract")


def label_columns(labelled: DataFrame) -> DataFrame:
    """The labelling result in its reporting form."""
    return labelled.select(
        F.lower("transaction_hash").alias("transaction_hash"),
        F.lower("address").alias("address"),
        "log_index",
        "topic0",
        "event",
        "signature",
    )
