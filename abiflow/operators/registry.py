"""ABI registry lookups and merges, as joins over the registry table.

Key matching: a key of the form '0x' plus 40 hex digits is an address and
matches without regard to case; any other key is an alias and matches
exactly.  Registry keys keep their stored letter case in every result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abiflow.functions.checksum import checksum_address
from abiflow.operators.catalog import usable

ADDRESS_RE = "^0x[0-9a-fA-F]{40}$"


def match_key(col: Column | str) -> Column:
    """Comparison form of a registry key: lower case for addresses, else as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ADDRESS_RE), F.lower(c)).otherwise(c)


def watched(contracts: DataFrame) -> DataFrame:
    """Watched contracts with their lower-case address and lookup key."""
    has_alias = F.col("alias").isNotNull() & (F.col("alias") != "")
    return contracts.select(
        F.col("address").alias("stored_address"),
        F.lower("address").alias("address"),
        "alias",
        "contract_name",
        F.when(has_alias, F.col("alias")).otherwise(F.lower("address")).alias("lookup_key"),
        has_alias.alias("by_alias"),
    )


def _registry_matches(registry: DataFrame) -> DataFrame:
    """Each registry row under both match modes: exact (aliases) and lower case (addresses)."""
    exact = registry.select(
        F.col("abi_key").alias("match"), F.lit(True).alias("by_alias"), "abi_key", "abi_json"
    )
    lower = registry.select(
        F.lower("abi_key").alias("match"), F.lit(False).alias("by_alias"), "abi_key", "abi_json"
    )
    return exact.unionByName(lower)


def lookup_abis(contracts: DataFrame, registry: DataFrame) -> DataFrame:
    """Each watched contract's registry ABI by alias, else by address.

    A non-empty alias replaces the address as key, with no fallback to the
    address.  Several matches: the smallest abi_key.  The ABI may be null or
    '[]'.  Columns: address (as stored), lookup_key, abi_key, abi_json.
    """
    w = watched(contracts)
    m = _registry_matches(registry)
    joined = w.join(
        m, (w["lookup_key"] == m["match"]) & (w["by_alias"] == m["by_alias"]), "left"
    )
    return joined.groupBy(w["stored_address"], w["lookup_key"]).agg(
        F.min_by(F.struct(m["abi_key"], m["abi_json"]), m["abi_key"]).alias("m")
    ).select(
        F.col("stored_address").alias("address"),
        "lookup_key",
        F.col("m.abi_key").alias("abi_key"),
        F.col("m.abi_json").alias("abi_json"),
    )


def usable_lookup(contracts: DataFrame, registry: DataFrame) -> DataFrame:
    """lookup_abis restricted to usable registry rows (address lower case)."""
    w = watched(contracts)
    m = _registry_matches(registry.where(usable()))
    joined = w.join(
        m, (w["lookup_key"] == m["match"]) & (w["by_alias"] == m["by_alias"]), "inner"
    )
    return joined.groupBy(w["address"], w["by_alias"]).agg(
        F.min_by(F.struct(m["abi_key"], m["abi_json"]), m["abi_key"]).alias("m")
    ).select("address", "by_alias", F.col("m.abi_key").alias("abi_key"), F.col("m.abi_json").alias("abi_json"))


def usable_by_address(registry: DataFrame) -> DataFrame:
    """Usable ABIs keyed by lower-case address: (key_lower, abi_key, abi_json),
    the smallest abi_key when several keys match."""
    return (
        registry.where(usable())
        .groupBy(F.lower("abi_key").alias("key_lower"))
        .agg(F.min_by(F.struct("abi_key", "abi_json"), F.col("abi_key")).alias("m"))
        .select("key_lower", "m.abi_key", "m.abi_json")
    )


def missing_abis(contracts: DataFrame, registry: DataFrame, implementations: DataFrame | None = None) -> DataFrame:
    """Registry keys that would have to be fetched, with why.

    Candidates are each watched contract's lookup key (source 'contract') and,
    when `implementations` (address, implementation) is given, each proxy
    implementation differing from its contract (source 'implementation').
    A key is listed when no matching row is usable; reason is 'empty' if a
    matching row holds an empty array, else 'null' if one exists, else 'absent'.
    """
    w = watched(contracts)
    cands = w.select(
        F.col("lookup_key").alias("abi_key"), "by_alias", F.lit("contract").alias("source"), F.lit(0).alias("rank")
    )
    if implementations is not None:
        impl = implementations.where(F.col("implementation") != F.col("address")).select(
            F.lower("implementation").alias("abi_key"),
            F.lit(False).alias("by_alias"),
            F.lit("implementation").alias("source"),
            F.lit(1).alias("rank"),
        )
        cands = cands.unionByName(impl)
    cands = cands.groupBy("abi_key").agg(
        F.min_by(F.struct("source", "by_alias"), F.col("rank")).alias("c")
    ).select("abi_key", "c.source", "c.by_alias")
    m = _registry_matches(registry)
    j = cands.join(
        m, (cands["abi_key"] == m["match"]) & (cands["by_alias"] == m["by_alias"]), "left"
    )
    flags = j.groupBy(cands["abi_key"], cands["source"]).agg(
        F.max(F.when(m["abi_key"].isNotNull() & usable("abi_json"), 1).otherwise(0)).alias("good"),
        F.max(F.when(F.json_array_length(m["abi_json"]) == 0, 1).otherwise(0)).alias("empty"),
        F.max(F.when(m["abi_key"].isNotNull(), 1).otherwise(0)).alias("exists"),
    )
    return flags.where(F.col("good") == 0).select(
        "abi_key",
        "source",
        F.when(F.col("empty") == 1, "empty")
        .when(F.col("exists") == 1, "null")
        .otherwise("absent")
        .alias("reason"),
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per update key, the fetched ABI with the latest fetched_at (ties: larger text)."""
    return (
        updates.where(F.col("abi_json").isNotNull())
        .groupBy(match_key("abi_key").alias("match"))
        .agg(
            F.max_by(F.struct("abi_key", "abi_json"), F.struct("fetched_at", "abi_json")).alias("u")
        )
        .select("match", F.col("u.abi_key").alias("update_key"), F.col("u.abi_json").alias("new_json"))
    )


def apply_updates(registry: DataFrame, winners: DataFrame, overwrite: bool = True) -> DataFrame:
    """Merge winning updates (match, update_key, new_json) into the registry.

    Matching rows get the new text (only when overwrite) and keep their key
    text; updates without a matching row are added under their own key.
    """
    reg = registry.withColumn("match", match_key("abi_key"))
    joined = reg.join(winners, "match", "left")
    if overwrite:
        merged = joined.select(
            "abi_key", F.when(F.col("update_key").isNotNull(), F.col("new_json")).otherwise(F.col("abi_json")).alias("abi_json")
        )
    else:
        merged = joined.select("abi_key", "abi_json")
    added = winners.join(reg.select("match").distinct(), "match", "left_anti").select(
        F.col("update_key").alias("abi_key"), F.col("new_json").alias("abi_json")
    )
    return merged.unionByName(added)


def upsert_abis(registry: DataFrame, updates: DataFrame, overwrite: bool = True) -> DataFrame:
    """Insert new keys; replace existing ones only when overwrite."""
    return apply_updates(registry, latest_updates(updates), overwrite)


def sync_registry(contracts: DataFrame, registry: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(missing keys, merged registry): fill the watched contracts' missing ABIs."""
    missing = missing_abis(contracts, registry).where(F.col("source") == "contract")
    winners = latest_updates(updates).join(
        missing.select(match_key("abi_key").alias("match")).distinct(), "match", "left_semi"
    )
    return missing, apply_updates(registry, winners, overwrite=True)


def inherit_rows(registry: DataFrame, resolved: DataFrame) -> DataFrame:
    """Registry rows a proxy takes from its implementation.

    resolved: (address, implementation), both lower case.  Proxies whose
    implementation has a usable ABI give one row per registry key matching
    the proxy's address (ignoring case), or one row under the address in
    EIP-55 case when none does.
    """
    impl_abi = usable_by_address(registry).select(
        F.col("key_lower").alias("implementation"), F.col("abi_json").alias("impl_json")
    )
    prox = resolved.where(F.col("implementation") != F.col("address")).join(impl_abi, "implementation")
    keys = registry.select(F.lower("abi_key").alias("address"), "abi_key")
    with_keys = prox.join(keys, "address", "left")
    return with_keys.select(
        "address",
        "implementation",
        F.coalesce(F.col("abi_key"), checksum_address(F.col("address"))).alias("abi_key"),
        F.col("impl_json").alias("abi_json"),
    )


def registry_after_inherit(registry: DataFrame, inherited: DataFrame) -> DataFrame:
    """The whole registry once proxies hold their implementations' ABIs."""
    rows = inherited.select("abi_key", "abi_json")
    kept = registry.join(rows.select("abi_key"), "abi_key", "left_anti")
    return kept.unionByName(rows)
