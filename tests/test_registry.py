"""Registry lookups, merges and proxy resolution on small hand-made tables."""

import json

from abiflow.operators import proxies, registry as reg

SLOT = dict(proxies.PROXY_SLOTS)
ABI = json.dumps([{"type": "event", "name": "Paused", "inputs": []}])


def _addr(n: int) -> str:
    """A made-up address for the test."""
    return "0x" + f"{n:040x}"


def _word(addr: str) -> str:
    return "0x" + "0" * 24 + addr[2:]


def test_lookup_by_alias_never_falls_back_to_address(spark):
    watched = spark.createDataFrame(
        [(_addr(1).upper().replace("0X", "0x"), None, "a"), (_addr(2), "my-alias", "b"), (_addr(3), "missing", "c")],
        "address string, alias string, contract_name string",
    )
    registry = spark.createDataFrame(
        [(_addr(1), ABI), ("my-alias", "[]"), (_addr(3), ABI)], "abi_key string, abi_json string"
    )
    got = {r.lookup_key: (r.abi_key, r.abi_json) for r in reg.lookup_abis(watched, registry).collect()}
    assert got[_addr(1)] == (_addr(1), ABI)
    assert got["my-alias"] == ("my-alias", "[]")
    assert got["missing"] == (None, None)
    missing = {r.abi_key: (r.source, r.reason) for r in reg.missing_abis(watched, registry).collect()}
    assert missing == {"my-alias": ("contract", "empty"), "missing": ("contract", "absent")}


def test_upsert_inserts_and_replaces_only_when_overwriting(spark):
    registry = spark.createDataFrame([(_addr(1).upper().replace("0X", "0x"), "old"), ("alias", "keep")], "abi_key string, abi_json string")
    updates = spark.createDataFrame(
        [(_addr(1), "new1", "2025-01-01 00:00:00"), (_addr(1), "new2", "2025-01-02 00:00:00"),
         ("fresh", "f", "2025-01-01 00:00:00"), ("alias", None, "2025-01-03 00:00:00")],
        "abi_key string, abi_json string, fetched_at string",
    ).selectExpr("abi_key", "abi_json", "CAST(fetched_at AS TIMESTAMP) AS fetched_at")
    on = {r.abi_key: r.abi_json for r in reg.upsert_abis(registry, updates, True).collect()}
    off = {r.abi_key: r.abi_json for r in reg.upsert_abis(registry, updates, False).collect()}
    key = _addr(1).upper().replace("0X", "0x")
    assert on == {key: "new2", "alias": "keep", "fresh": "f"}
    assert off == {key: "old", "alias": "keep", "fresh": "f"}
    twice = reg.upsert_abis(reg.upsert_abis(registry, updates, True), updates, True)
    assert {r.abi_key: r.abi_json for r in twice.collect()} == on


def test_proxy_slots_priorities_and_beacons(spark):
    c = [_addr(100 + k) for k in range(10)]
    impl = [_addr(200 + k) for k in range(10)]
    beacon = _addr(300)
    rows = []
    rows.append((c[1], SLOT[1], "0x" + "f" * 24 + "0" * 40))  # only high bytes set
    rows += [(c[2], SLOT[1], _word(impl[2])), (c[2], SLOT[3], _word(impl[0]))]
    rows.append((c[3], SLOT[3], _word(impl[3])))
    rows.append((c[6], SLOT[2], _word(beacon)))
    rows += [(c[7], SLOT[2], _word(_addr(301))), (c[7], SLOT[3], _word(impl[7]))]
    rows.append((c[8], SLOT[2], _word(_addr(302))))
    rows += [(c[9], SLOT[1], None), (c[9], SLOT[4], _word(impl[9]))]
    storage = spark.createDataFrame(rows, "address string, slot string, value string")
    watched = spark.createDataFrame([(a, None, f"c{k}") for k, a in enumerate(c)], "address string, alias string, contract_name string")
    beacons = spark.createDataFrame([(beacon, impl[6]), (_addr(302), "0x" + "0" * 40)], "beacon string, implementation string")
    got = {r.address: (r.priority, r.implementation) for r in proxies.implementations(watched, storage, beacons).collect()}
    assert got[c[0]] == (None, c[0])
    assert got[c[1]] == (None, c[1])
    assert got[c[2]] == (1, impl[2])
    assert got[c[3]] == (3, impl[3])
    assert got[c[6]] == (2, impl[6])
    assert got[c[7]] == (2, _addr(301))
    assert got[c[8]] == (2, _addr(302))
    assert got[c[9]] == (4, impl[9])


def test_effective_abi_prefers_a_usable_implementation(spark):
    proxy, impl, bare = _addr(1), _addr(2), _addr(3)
    watched = spark.createDataFrame([(proxy, None, "p"), (bare, None, "b")], "address string, alias string, contract_name string")
    storage = spark.createDataFrame(
        [(proxy, SLOT[1], _word(impl)), (bare, SLOT[1], _word(_addr(4)))], "address string, slot string, value string"
    )
    beacons = spark.createDataFrame([], "beacon string, implementation string")
    registry = spark.createDataFrame([(proxy, "[]"), (impl.upper().replace("0X", "0x"), ABI), (bare, ABI)], "abi_key string, abi_json string")
    eff = {r.address: (r.source, r.abi_key) for r in proxies.effective_abis(watched, registry, storage, beacons).collect()}
    assert eff[proxy] == ("implementation", impl.upper().replace("0X", "0x"))
    assert eff[bare] == ("address", bare)
    inherited = reg.inherit_rows(registry, proxies.implementations(watched, storage, beacons)).collect()
    assert [(r.address, r.abi_key, r.abi_json) for r in inherited] == [(proxy, proxy, ABI)]
