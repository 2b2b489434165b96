"""Proxy resolution from storage snapshots, as joins.

A proxy stores its implementation (or a beacon) in one of five well-known
storage slots.  Per contract, the first slot in priority order whose value's
low 20 bytes are non-zero wins; the beacon slot needs one more hop, to what
the beacon reports.  Resolution isn't recursive.  It reads one snapshot, or
the slots' history, which gives each contract's implementation from block to
block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abiflow.operators import registry as reg

# The five proxy storage slots, in priority order: EIP-1967 implementation,
# EIP-1967 beacon, ZeppelinOS implementation, EIP-1822 proxiable, and the
# slot credited to TrueBlocks.
PROXY_SLOTS = [
    (1, "0x360894a13ba1a3210667c828492db98dca3e2076cc3735a920a3ca505d382bbc"),
    (2, "0xa3f0ad74e5423aebfd80d3ef4346578335a9a72aeaee59ff6cb3582b35133d50"),
    (3, "0x7050c9e0f4ca769c69bd3a8ef740bc37934f8e2c036e5a723fd8ee048ed3f8c3"),
    (4, "0xc5f16f0fcc639fa48a6947836d9850f504798523bf8c9a3a87d5876cf622bcf7"),
    (5, "0x5f3b5dfeb7b28cdbd7faba78963ee202a494e2a2cc8c9978d5e30d2aebb8c197"),
]
BEACON_PRIORITY = 2
_ZERO40 = "0" * 40
FIRST_BLOCK, LAST_BLOCK = -(2**63), 2**63 - 1


def slot_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PROXY_SLOTS, "priority int, slot string")


def contracts(watched_contracts: DataFrame) -> DataFrame:
    """One row per watched contract, keyed by lower-case address."""
    w = reg.watched(watched_contracts)
    return w.groupBy("address").agg(
        F.min_by(F.struct("stored_address", "alias", "contract_name", "lookup_key", "by_alias"), F.col("stored_address")).alias("w")
    ).select("address", "w.*")


def _readable_slots(storage: DataFrame) -> DataFrame:
    """Readable values of the five slots, with their priority and hex text in lower case."""
    hexes = storage.withColumns({c: F.lower(c) for c in ("address", "slot", "value")}).where(F.col("value").rlike("^0x[0-9a-f]{64}$"))
    # five literal rows: a broadcast of fixed, proven size
    return hexes.join(F.broadcast(slot_table(storage.sparkSession)), "slot")


def _target(value: Column) -> Column:
    """The address in a slot's word; null if it is all zeros."""
    low = F.substring(value, 27, 40)
    return F.when(low != _ZERO40, F.concat(F.lit("0x"), low))


def resolve_proxies(watched_contracts: DataFrame, storage: DataFrame) -> DataFrame:
    """(address, priority, target): the first readable non-zero slot's address,
    or the contract itself (priority null) when none is set."""
    hits = (
        _readable_slots(storage)
        .withColumn("target", _target(F.col("value")))
        .where(F.col("target").isNotNull())
        .groupBy("address")
        .agg(F.min(F.struct("priority", "target")).alias("hit"))
    )
    c = contracts(watched_contracts).select("address")
    return c.join(hits, "address", "left").select(
        "address",
        F.col("hit.priority").alias("priority"),
        F.coalesce(F.col("hit.target"), F.col("address")).alias("target"),
    )


def resolve_beacons(resolved: DataFrame, beacons: DataFrame) -> DataFrame:
    """(address, priority, beacon, implementation): one more hop through the beacon.

    Further columns of `resolved` follow."""
    answers = beacons.groupBy(F.lower("beacon").alias("beacon")).agg(
        F.min(F.lower("implementation")).alias("answer")
    )
    b = resolved.withColumn(
        "beacon", F.when(F.col("priority") == BEACON_PRIORITY, F.col("target"))
    )
    j = b.join(answers, "beacon", "left")
    good = F.col("answer").isNotNull() & (F.col("answer") != F.lit("0x" + _ZERO40))
    return j.select(
        "address",
        "priority",
        "beacon",
        F.when(F.col("beacon").isNotNull() & good, F.col("answer")).otherwise(F.col("target")).alias("implementation"),
        *[c for c in resolved.columns if c not in ("address", "priority", "target")],
    )


def implementations(watched_contracts: DataFrame, storage: DataFrame, beacons: DataFrame) -> DataFrame:
    return resolve_beacons(resolve_proxies(watched_contracts, storage), beacons)


def implementations_by_block(watched_contracts: DataFrame, history: DataFrame, beacons: DataFrame) -> DataFrame:
    """(address, implementation, from_block, to_block): the implementation in force from block to block.

    `history` has address, slot, value and the block_number from which the
    slot holds it; of several values at one block the largest counts.  The
    ranges of a watched contract cover all blocks, `to_block` excluded; until
    a slot is set, the contract is its own implementation.
    """
    slots = [f"slot_{priority}" for priority, _ in PROXY_SLOTS]
    changes = _readable_slots(history).groupBy("address", "block_number").agg(
        *[F.max(F.when(F.col("priority") == priority, F.col("value"))).alias(slot) for slot, (priority, _) in zip(slots, PROXY_SLOTS)]
    )
    in_order = Window.partitionBy("address").orderBy("from_block")
    starts = contracts(watched_contracts).select("address", F.lit(FIRST_BLOCK).alias("from_block"))
    changes = changes.join(starts.select("address"), "address", "left_semi").withColumnRenamed("block_number", "from_block")
    state = starts.unionByName(changes, allowMissingColumns=True).withColumns({c: F.last(c, ignorenulls=True).over(in_order) for c in slots})
    hit = F.coalesce(
        *[F.when(_target(F.col(slot)).isNotNull(), F.struct(F.lit(priority).alias("priority"), _target(F.col(slot)).alias("target"))) for slot, (priority, _) in zip(slots, PROXY_SLOTS)]
    )
    resolved = state.withColumn("hit", hit).select("address", "hit.priority", F.coalesce("hit.target", "address").alias("target"), "from_block")
    found = resolve_beacons(resolved, beacons).withColumn("before", F.lag("implementation").over(in_order))
    changed = found.where(~F.col("implementation").eqNullSafe(F.col("before")))
    return changed.select("address", "implementation", "from_block", F.lead("from_block", 1, LAST_BLOCK).over(in_order).alias("to_block"))


def abis_of(implementations: DataFrame, watched_contracts: DataFrame, registry: DataFrame) -> DataFrame:
    """(address, implementation, source, abi_key, abi_json) for each watched contract's `implementations`.

    A proxy whose implementation has a usable ABI uses it ('implementation');
    otherwise the contract's own lookup ('alias' or 'address'); else nulls.
    """
    via = reg.usable_by_address(registry).select(F.col("key_lower").alias("__key"), F.col("abi_key").alias("i_key"), F.col("abi_json").alias("i_json"))
    own = reg.usable_lookup(watched_contracts, registry).select("address", F.col("abi_key").alias("o_key"), F.col("abi_json").alias("o_json"))
    c = contracts(watched_contracts).select("address", F.col("by_alias").alias("has_alias"))
    j = c.join(implementations.select("address", "implementation"), "address")
    foreign = F.when(F.col("implementation") != F.col("address"), F.col("implementation"))
    j = j.withColumn("__foreign", foreign).join(via, F.col("__foreign") == F.col("__key"), "left").join(own, "address", "left")
    source = (
        F.when(F.col("i_key").isNotNull(), F.lit("implementation"))
        .when(F.col("o_key").isNotNull() & F.col("has_alias"), F.lit("alias"))
        .when(F.col("o_key").isNotNull(), F.lit("address"))
    )
    return j.select(
        "address",
        "implementation",
        source.alias("source"),
        F.coalesce("i_key", "o_key").alias("abi_key"),
        F.when(F.col("i_key").isNotNull(), F.col("i_json")).otherwise(F.col("o_json")).alias("abi_json"),
    )


def effective_abis(
    watched_contracts: DataFrame, registry: DataFrame, storage: DataFrame, beacons: DataFrame
) -> DataFrame:
    """(address, source, abi_key, abi_json): the ABI each watched contract's logs use (see abis_of)."""
    return abis_of(implementations(watched_contracts, storage, beacons), watched_contracts, registry).drop("implementation")


def proxy_abi_gaps(watched_contracts: DataFrame, registry: DataFrame, storage: DataFrame, beacons: DataFrame) -> DataFrame:
    """Proxies whose implementation has no usable ABI: (address, implementation, priority)."""
    impl = implementations(watched_contracts, storage, beacons)
    by_addr = reg.usable_by_address(registry).select(F.col("key_lower").alias("implementation"))
    return impl.where(F.col("implementation") != F.col("address")).join(
        by_addr, "implementation", "left_anti"
    ).select("address", "implementation", "priority")
