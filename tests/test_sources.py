"""Sources and sinks: round trips, line numbers, rejects."""

import os

import pytest
from pyspark.sql import functions as F

from abiflow.session import fresh_dir
from abiflow.sources import csv_logs, json_logs, registry_docs


def test_csv_round_trip_keeps_awkward_text(spark):
    # made-up log rows with quotes, commas, newlines, backslashes and outer spaces
    rows = [
        (1, "0xaa", 0, " spaced , \"quoted\" \\ back\nline ", ["0x01", "0x02"], 5),
        (2, "0xbb", 1, "", [], 6),
    ]
    df = spark.createDataFrame(rows, "log_index long, transaction_hash string, transaction_index long, data string, topics array<string>, block_number long")
    out = fresh_dir(spark, "test-csv")
    csv_logs.write_logs_csv(df, out)
    back = csv_logs.read_logs_csv(spark, out).orderBy("log_index").collect()
    assert [r.data for r in back] == [rows[0][3], ""]
    assert [r.topics for r in back] == ["['0x01', '0x02']", "[]"]
    parsed = csv_logs.read_logs_csv(spark, out).select(csv_logs.parse_topics("topics").alias("t")).orderBy(F.size("t")).collect()
    assert [r.t for r in parsed] == [[], ["0x01", "0x02"]]


def test_parse_topics_accepts_quotes_and_spacing(spark):
    df = spark.createDataFrame([("['0xAb', '0xcd']",), ('["0xAb","0xcd"]',), ("[]",), (None,)], "t string")
    got = [r[0] for r in df.select(csv_logs.parse_topics("t")).collect()]
    assert got == [["0xAb", "0xcd"], ["0xAb", "0xcd"], [], None]


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_json_lines_rejects_and_line_numbers(spark):
    out = fresh_dir(spark, "test-json").removeprefix("file:")
    # a made-up export line, then blank, truncated and non-object lines
    good = '{"log_index":"1","transaction_hash":"0xAA","transaction_index":0,"address":"0xBB","data":"0x","topics":["0xCC"],"block_timestamp":"2023-08-01 12:00:11 UTC","block_number":7,"block_hash":"0xdd"}'
    _write(out, "shard_a.json", [good, "", '{"log_index":"1"', good, "[1,2]"])
    _write(out, "shard_b", [good])
    rows = json_logs.read_logs(spark, out).collect()
    assert len(rows) == 3 and {r.file for r in rows} == {"shard_a.json", "shard_b"}
    assert all(r.log_index == "1" and r.transaction_index == "0" and r.msg_sender is None for r in rows)
    assert len(json_logs.read_logs(spark, out, ".json").collect()) == 2
    rej = {(r.shard, r.line_number): r.reason for r in json_logs.json_rejects(spark, out).collect()}
    assert rej == {("shard_a.json", 2): "blank", ("shard_a.json", 3): "malformed", ("shard_a.json", 5): "malformed"}
    counts = {r.shard: r.lines for r in json_logs.line_counts(spark, out).collect()}
    assert counts == {"shard_a.json": 5, "shard_b": 1}
    typed, _ = json_logs.typed_logs(json_logs.parse_lines(json_logs.read_text(spark, out)))
    t = typed.collect()[0]
    assert t.block_timestamp.timestamp() == 1690891211 and t.address == "0xbb"
    with pytest.raises(Exception, match="shard_a.json"):
        json_logs.json_rejects(spark, out, strict=True).collect()


def test_registry_documents_and_missing_path(spark):
    out = fresh_dir(spark, "test-reg").removeprefix("file:")
    with open(os.path.join(out, "doc.json"), "w") as f:
        f.write('{"0xAbC": [{"type": "event", "name": "X", "inputs": []}], "alias": null, "empty": []}')
    got = {r.abi_key: (r.entries) for r in registry_docs.read_abi_registry(spark, out).collect()}
    assert got == {"0xAbC": 1, "alias": None, "empty": 0}
    assert registry_docs.read_abi_registry(spark, out + "/nothing-here").count() == 0


def test_a_good_line_holds_exactly_one_object(spark):
    # made-up lines for the test
    lines = {
        '\t{"log_index":1}\t': "good",
        '{"log_index":12345678901234567890,"address":"a]}"}': "good",
        "{}": "good",
        "\t \t": "blank",
        '{"log_index":1}{"log_index":2}': "malformed",
        '{"log_index":1},{"log_index":2}': "malformed",
        '{"log_index":NaN}': "malformed",
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.kind for r in json_logs.parse_lines(df).select("line", "kind").collect()} == lines


def test_strict_reading_fails_under_count(spark):
    out = fresh_dir(spark, "test-strict").removeprefix("file:")
    _write(out, "shard.json", ["{}", "{"])
    with pytest.raises(Exception, match="unreadable line in shard"):
        json_logs.json_rejects(spark, out, strict=True).count()


def test_a_malformed_registry_document_is_named(spark):
    out = fresh_dir(spark, "test-registry").removeprefix("file:")
    _write(out, "good.json", ['{"0x01": []}'])
    assert registry_docs.read_abi_registry(spark, out).count() == 1
    # cut off on purpose for the test
    _write(out, "broken.json", ['{"0x02": ['])
    with pytest.raises(Exception, match="broken.json"):
        registry_docs.read_abi_registry(spark, out).count()
