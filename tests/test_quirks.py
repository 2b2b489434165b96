"""Regression tests for log shapes and key spellings that single-machine scripts mishandle."""

import json

from abiflow.operators import catalog, labels, logs

TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

# a made-up ABI for the test: two events whose names share a prefix
ABI = json.dumps(
    [
        {
            "type": "event",
            "name": "Transfer",
            "inputs": [
                {"name": "from", "type": "address", "indexed": True},
                {"name": "to", "type": "address", "indexed": True},
                {"name": "value", "type": "uint256", "indexed": False},
            ],
        },
        {"type": "event", "name": "TransferSingle", "inputs": []},
        {"type": "function", "name": "Transfer", "inputs": []},
    ]
)


def _registry(spark):
    return spark.createDataFrame([("shared", ABI)], "abi_key string, abi_json string")


def test_logs_without_topics_are_unknown_and_kept(spark):
    # made-up logs for the test: one with no topics, one with an upper-case Transfer topic
    rows = [("0xaa", 0, []), ("0xbb", 1, [TRANSFER_TOPIC.upper().replace("0X", "0x")])]
    lg = spark.createDataFrame(rows, "transaction_hash string, log_index long, topics array<string>")
    out = labels.label_shared(lg, labels.shared_catalog(_registry(spark), "shared"))
    got = {r.transaction_hash: r.event for r in out.collect()}
    assert got == {"0xaa": "Unknown", "0xbb": "Transfer"}


def test_upper_case_hashes_join_their_transaction(spark):
    # made-up hashes for the test, spelled in different letter cases
    lg = spark.createDataFrame([("0xABCD", 0), ("0xabcd", 1), ("0xeeee", 2)], "transaction_hash string, log_index long")
    tx = spark.createDataFrame([("0xAbCd", "0xsender")], "hash string, from_address string")
    joined = logs.with_sender(lg, tx)
    assert sorted(r.log_index for r in joined.collect()) == [0, 1]
    assert [r.log_index for r in logs.without_transaction(lg, tx).collect()] == [2]


def test_event_names_select_exactly(spark):
    names = [r.name for r in catalog.abi_events(_registry(spark), ["Transfer"]).collect()]
    assert names == ["Transfer"]
    every = sorted(r.name for r in catalog.abi_events(_registry(spark)).collect())
    assert every == ["Transfer", "TransferSingle"]


def test_overloaded_events_get_distinct_table_names(spark):
    # made-up ABI for the test: the same event name with two argument lists
    abi = json.dumps(
        [
            {"type": "event", "name": "Transfer", "inputs": [{"name": "a", "type": "address", "indexed": True}]},
            {"type": "event", "name": "Transfer", "inputs": [{"name": "v", "type": "uint256", "indexed": False}]},
            {"type": "event", "name": "Paused", "inputs": []},
        ]
    )
    registry = spark.createDataFrame([("0xc0", abi)], "abi_key string, abi_json string")
    cat = catalog.event_catalog(registry).selectExpr("abi_key AS address", "'token' AS contract_name", "event", "topic0")
    names = {r.topic0: r.table_name for r in catalog.table_names(cat).collect()}
    transfer = sorted(n for n in names.values() if n.startswith("token_Transfer"))
    assert len(transfer) == 2 and len(set(transfer)) == 2
    assert all(n != "token_Transfer" for n in transfer)
    assert "token_Paused" in names.values()
