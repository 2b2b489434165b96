"""Addresses in any argument, and logs that late ABIs recover."""

import json
from collections import Counter

from abiflow.functions.abi_types import parse_inputs
from abiflow.operators import addresses, misfits
from abiflow.plans import jobs
from abiflow.session import table
from tests.abi_encoder import encode_tuple, topic


def test_addresses_are_found_in_any_argument(spark):
    def a(n):  # a made-up address
        return "0x" + f"{n:040x}"

    legs = [{"name": "to", "type": "address[]"}, {"name": "note", "type": "string"}, {"name": "via", "type": "address"}]
    inputs = parse_inputs(json.dumps([
        {"name": "from", "type": "address", "indexed": True},
        {"name": "hashed", "type": "address[]", "indexed": True},
        {"name": "legs", "type": "tuple[]", "components": legs},
        {"name": "deal", "type": "tuple", "components": [{"name": "maker", "type": "address"}, {"name": "n", "type": "uint256"}]},
        {"name": "pair", "type": "address[2]"},
        {"name": "word", "type": "bytes32"},
    ]))
    held = [i.type for i in inputs if not i.indexed]
    values = [[[[a(1), a(2)], "x" * 40, a(3)], [[], "", a(0)]], [a(4), 7], [a(5), a(5)], b"\1" * 32]
    data = "0x" + encode_tuple(held, values).hex()
    df = spark.createDataFrame([(data, [topic(0), topic(9), topic(8)], "L")], "data string, topics array<string>, layout string")
    row = addresses.with_addresses(misfits.with_data_columns(df), {"L": inputs, "other": parse_inputs("[]")}).collect()[0]
    assert Counter((r.argument, r.wallet) for r in row.addresses) == Counter(
        [("from", a(9)), *(("legs", a(n)) for n in (0, 1, 2, 3)), ("maker", a(4)), ("pair", a(5)), ("pair", a(5))]
    )


def test_each_transfer_gives_three_rows(spark, sf001):
    rows = jobs.wallet_event_index(spark, sf001).where("signature = 'Transfer(address,address,uint256)'").collect()
    ledger = jobs.token_transfer_ledger(spark, sf001).collect()
    got = Counter((r.wallet, r.contract, r.transaction_hash, r.log_index) for r in rows)
    fungible = Counter()
    for r in ledger:
        for wallet in (r["from"], r["to"], r.msg_sender):
            fungible[wallet.lower(), r.token, r.transaction_hash, r.log_index] += 1
    assert all(got[key] == n for key, n in fungible.items())
    assert len(rows) % 3 == 0 and Counter(r.argument == "msg_sender" for r in rows)[True] == len(rows) // 3
