"""Proxies that change their implementation: each log is read as of its block."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from abiflow.operators import proxies
from abiflow.operators.catalog import event_catalog
from abiflow.plans.warehouse import Warehouse


def word(address: int) -> str:
    return "0x" + f"{address:064x}"


def name(address: int) -> str:
    return "0x" + f"{address:040x}"


def test_ranges_follow_every_slot(spark):
    """Made-up contracts: 1 is upgraded, cleared and falls back to a beacon; 2 has no slot."""
    slot = dict(proxies.PROXY_SLOTS)
    history = [
        (name(1).upper().replace("0X", "0x"), slot[1], 10, word(101)),
        (name(1), slot[1], 20, word(101)),  # says the same again
        (name(1), slot[1], 25, None),  # can't be read, so the value before it holds
        (name(1), slot[1].upper().replace("0X", "0x"), 30, word(102)),
        (name(1), slot[1], 30, word(103)),  # of two values the larger
        (name(1), slot[2], 5, word(201)),
        (name(1), slot[1], 40, word(0)),
        (name(9), slot[1], 1, word(101)),  # not watched
    ]
    watched = spark.createDataFrame([(name(1), None, "one"), (name(2), "", "two")], "address string, alias string, contract_name string")
    rows = spark.createDataFrame(history, "address string, slot string, block_number long, value string")
    beacons = spark.createDataFrame([(name(201), name(301))], "beacon string, implementation string")
    found = proxies.implementations_by_block(watched, rows, beacons).orderBy("address", "from_block").collect()
    first, last = proxies.FIRST_BLOCK, proxies.LAST_BLOCK
    assert list(map(tuple, found)) == [
        (name(1), name(1), first, 5),
        (name(1), name(301), 5, 10),
        (name(1), name(101), 10, 30),
        (name(1), name(103), 30, 40),
        (name(1), name(301), 40, last),
        (name(2), name(2), first, last),
    ]
    assert len(proxies.implementations_by_block(watched, rows.limit(0), beacons).collect()) == 2


@pytest.fixture(scope="module")
def plain(spark, sf001):
    """Labelled logs that have a transaction, counted in plain Python from the state of the slots at each block."""
    wh = Warehouse(spark, sf001)
    priority = {s: p for p, s in proxies.PROXY_SLOTS}
    slots = defaultdict(list)
    for r in wh.slot_history.collect():
        if r.value is not None and len(r.value) == 66:
            slots[r.address.lower(), priority[r.slot.lower()]].append((r.block_number, r.value.lower()))
    answers = {r.beacon.lower(): (r.implementation or word(0)).lower() for r in wh.beacons.collect()}

    def implementation(address, block):
        for p in range(1, 6):
            value = max((v for v in slots[address, p] if v[0] <= block), default=(0, word(0)))[1]
            if int(value[26:], 16):
                target = "0x" + value[26:]
                answer = answers.get(target, "0x0") if p == proxies.BEACON_PRIORITY else "0x0"
                return answer if int(answer, 16) else target
        return address

    events = defaultdict(dict)
    for r in event_catalog(wh.registry).where("NOT anonymous").collect():
        events[r.abi_key][r.topic0] = r.signature
    usable = defaultdict(list)
    for r in wh.registry.collect():
        if r.abi_json and r.abi_json.strip() != "[]":
            usable[r.abi_key.lower()].append(r.abi_key)
    own = {r.address: r.abi_key for r in proxies.abis_of(wh.watched.select(F.lower("address").alias("address"), F.lower("address").alias("implementation")), wh.watched, wh.registry).collect()}
    sent = {r.hash for r in wh.transactions.collect()}
    counts = Counter()
    for r in wh.chain_logs.collect():
        address = r.address.lower()
        if address in own and r.topics and r.transaction_hash.lower() in sent:
            now = implementation(address, r.block_number)
            key = min(usable[now]) if now != address and usable.get(now) else own[address]
            signature = events.get(key, {}).get(r.topics[0].lower())
            if signature:
                counts[address, now, signature] += 1
    return counts
