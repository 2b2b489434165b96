"""Time and sender of a transaction, whatever order its logs arrive in."""

import json

import pytest
from pyspark.sql import functions as F

from abiflow.operators import logs as lg
from abiflow.plans import pipelines
from abiflow.session import table


def test_equal_places_are_decided_by_time_then_sender(spark):
    """Made-up logs; nulls come last."""
    rows = [
        ("0xA", 5, 1, None, "0xa"), ("0xa", 5, 1, 20, None), ("0xa", 5, 1, 20, "0xC"), ("0xa", 5, 1, 20, "0xb"), ("0xa", 5, 2, 10, "0xa"),
        ("0xb", 1, 1, None, None),
    ]
    logs = spark.createDataFrame(rows, "transaction_hash string, block_number long, log_index long, t long, msg_sender string")
    found = lg.first_log_context(logs.withColumn("block_timestamp", F.timestamp_seconds("t")))
    got = {r.transactionHash: (r.block_timestamp_unix, r.msg_sender) for r in found.collect()}
    assert got == {"0xa": (20, "0xb"), "0xb": (None, None)}


@pytest.fixture(scope="module")
def shards(spark, sf001, tmp_path_factory):
    """The export as two files, in an order in which later logs of a transaction come first."""
    folder = tmp_path_factory.mktemp("late") / "shards"
    folder.mkdir()
    lines = [r.line for r in table(spark, sf001, "log_shards").collect()]

    def place(line):
        try:
            return -int(json.loads(line)["log_index"])
        except (ValueError, KeyError, TypeError):
            return 0

    lines.sort(key=place)
    half = len(lines) // 2 + 1
    return folder, [lines[:half], lines[half:]]


def test_conflicts_name_the_sender_that_the_context_keeps(spark, sf001, shards):
    folder, parts = shards
    lines = [line for part in parts for line in part]
    good = [line for line in lines if line.startswith("{") and line.endswith("}") and "msg_sender" in line]
    # made-up senders, lower and higher than the true ones, for logs that are in the export already
    lines += [json.dumps(json.loads(line) | {"msg_sender": "0x" + digit * 40}) for line in good[:40] for digit in "0f"]
    (folder / "all.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    logs = pipelines.label_shard_logs(spark, str(folder / "all.json"), sf001).collect()
    senders, times, first = {}, {}, {}
    for r in logs:
        senders.setdefault(r.transaction_hash, set()).update({r.msg_sender} - {None})
        times.setdefault(r.transaction_hash, set()).update({r.block_timestamp} - {None})
        if r.event != "Unknown":
            key = (r.block_number, r.log_index, r.block_timestamp is None, r.block_timestamp, r.msg_sender is None, r.msg_sender or "")
            first[r.transaction_hash] = min(first.get(r.transaction_hash, key), key)
    want = {
        tx: (sorted(found), len(times[tx]), (first[tx][5] or None) if tx in first else None)
        for tx, found in senders.items()
        if len(found) > 1 or len(times[tx]) > 1
    }
    got = pipelines.tx_context_conflicts(spark, str(folder / "all.json"), sf001).collect()
    assert want and {r.transaction_hash: (r.senders, r.times, r.chosen_sender) for r in got} == want
