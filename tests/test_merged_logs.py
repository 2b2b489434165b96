"""Merging log exports, and fields that nobody declared."""

import json
from collections import Counter

import pytest

from abiflow.operators import logs as lg
from abiflow.plans import pipelines
from abiflow.session import fresh_dir
from abiflow.sources import csv_logs, json_logs

LOGS = "log_index bigint, transaction_hash string, transaction_index bigint, address string, data string, topics array<string>, block_timestamp timestamp, block_number bigint, block_hash string, msg_sender string"


def _log(index, tx="0xAA", sender=None, **other):
    # a made-up log
    row = {"log_index": index, "transaction_hash": tx, "transaction_index": 0, "address": "0xC0", "data": "0xFf", "topics": ["0xAB"], "block_timestamp": None, "block_number": 7, "block_hash": None, "msg_sender": sender}
    return tuple((row | other).values())


def test_every_log_is_there_once(spark):
    a = spark.createDataFrame([_log(1), _log(1, "0xaa"), _log(2), _log(2, data="0x"), _log(3, "0xbb", "0xS1"), _log(3, "0xBB"), _log(4, None)], LOGS)
    b = spark.createDataFrame([_log(1, sender="0xother"), _log(5, "0xdd", "0xS2"), _log(5, "0xDD", "0xs2", topics=None)], LOGS)
    transactions = spark.createDataFrame([("0xAa", "0xFrom"), ("0xaa", "0xFrom"), ("0xee", "0x1")], "hash string, from_address string")
    merged = lg.merge_logs([a, b], transactions)
    found = Counter((r.log_index, r.transaction_hash, r.data, r.topics is None, r.msg_sender) for r in merged.collect())
    assert found == Counter(
        [(1, "0xaa", "0xff", False, "0xfrom"), (2, "0xaa", "0xff", False, "0xfrom"), (2, "0xaa", "0x", False, "0xfrom"), (3, "0xbb", "0xff", False, "0xs1"),
         (4, None, "0xff", False, None), (5, "0xdd", "0xff", False, "0xs2"), (5, "0xdd", "0xff", True, "0xs2")]
    )
    again = lg.merge_logs([b, merged, a, a], transactions)
    assert sorted(again.collect(), key=repr) == sorted(merged.collect(), key=repr)


@pytest.fixture
def shards(spark):
    """Made-up export lines whose fields have odd types, repeated keys and keys of their own."""
    out = fresh_dir(spark, "test-fields").removeprefix("file:")
    base = {"log_index": "1", "transaction_hash": "0xAA", "transaction_index": 0, "address": "0xBB", "data": "0x", "topics": ["0xCC"], "block_timestamp": "2023-08-01 12:00:11 UTC", "block_number": 7, "block_hash": "0xdd"}
    line = json.dumps(base)
    lines = {
        "a.json": [line, line, '{"log_index":1,"topics":"0xab"}', '{"log_index":{"x":1},"topics":null}', "[1]", "", line[:40]],
        "b": [
            line[:-1] + ', "Removed": false, "removed": "no", " spaced ": 12, "none": null, "Address": "0xEE"}',
            line[:-1] + ', "deep": {"b": [1, "x"]}, "late": "first", "late": "last, \\"quoted\\" é", "log_index": -5}',
        ],
    }
    for name, rows in lines.items():
        with open(f"{out}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
    return out


def test_every_object_is_a_row_whatever_its_fields_hold(spark, shards):
    rows = json_logs.read_logs(spark, shards).collect()
    assert len(rows) == 6
    odd = [r for r in rows if r.transaction_hash is None]
    assert sorted((r.log_index, r.topics) for r in odd) == [("1", None), ('{"x":1}', None)]
    assert Counter(r.reason for r in json_logs.json_rejects(spark, shards).collect()) == {"malformed": 2, "blank": 1}


def test_all_fields_are_kept(spark, shards, tmp_path):
    out = str(tmp_path / "all")
    rows = pipelines.consolidate_all_fields(spark, shards, out).collect()
    extra = sorted([[tuple(e) for e in r.extra] for r in rows])
    assert extra[:2] == [[], []]
    assert extra[2] == [(" spaced ", "12"), ("Address", "0xEE"), ("Removed", "false"), ("removed", "no")]
    assert [(n, json.loads(v) if n == "deep" else v) for n, v in extra[3]] == [("deep", {"b": [1, "x"]}), ("late", 'last, "quoted" é')]
    assert sorted(r.log_index for r in rows) == [-5, 1, 1, 1]
    plain = pipelines.typed_shard_logs(spark, shards)
    assert sorted(map(repr, plain.collect())) == sorted(repr(r) for r in spark.read.parquet(f"{out}/logs").select(plain.columns).collect())
    names = {r.key: r["column"] for r in spark.read.parquet(f"{out}/columns").collect()}
    assert names == {" spaced ": " spaced ", "Address": "Address_2", "Removed": "Removed", "removed": "removed_2", "deep": "deep", "late": "late"}
    table = csv_logs.read_logs_csv(spark, f"{out}/csv")
    assert set(names.values()) <= set(table.columns)
    assert sorted((r.Removed or "", r.removed_2 or "", r.late or "") for r in table.collect()) == [("", "", "")] * 2 + [("", "", 'last, "quoted" é'), ("false", "no", "")]
    assert spark.read.parquet(f"{out}/quarantine").count() == 5
