"""Decoding against payloads built by a small test-only encoder."""

import json

from pyspark.sql import functions as F

from abiflow.operators import decode as dec
from abiflow.plans import decoding
from tests.abi_encoder import data_hex, topic

# made-up contract addresses for the test (the EIP-55 specification's sample values)
ADDR = "0x5aaeb6053f3e94c9b9a09f33669435e7ef1beaed"
ADDR2 = "0xfb6916095ca1df60bb79ce92ce3ea74c37c5d359"


def _inputs(*specs):
    out = []
    for name, typ, indexed, *comp in specs:
        item = {"name": name, "type": typ, "indexed": indexed}
        if comp:
            item["components"] = comp[0]
        out.append(item)
    return json.dumps(out)


def _frame(spark, layout, rows):
    df = spark.createDataFrame(rows, "data string, topics array<string>").withColumn("layout", F.lit(layout))
    return dec.with_data_columns(df)


def _decode(spark, inputs, rows):
    plan = dec.compile_layout(inputs, "L")
    df = _frame(spark, "L", rows)
    reasons = [r.reason for r in dec.with_reasons(df, {"L": plan}).select("reason").collect()]
    vals = dec.decode_columns(df, plan, ["layout"]).drop("layout").collect()
    return plan, reasons, vals


def test_transfer_with_wide_amount(spark):
    inputs = _inputs(("from", "address", True), ("to", "address", True), ("value", "uint256", False))
    t0 = "0x" + "dd" * 32
    rows = [
        (data_hex(["uint256"], [2**256 - 1]), [t0, topic(int(ADDR, 16)), topic(int(ADDR2, 16))]),
        (data_hex(["uint256"], [2**128 + 5]), [t0, topic(int(ADDR, 16)), topic(int(ADDR2, 16))]),
    ]
    _, reasons, vals = _decode(spark, inputs, rows)
    assert reasons == [None, None]
    assert [v.value for v in vals] == [str(2**256 - 1), str(2**128 + 5)]
    assert vals[0]["from"] == ADDR and vals[0]["to"] == ADDR2


def test_signed_and_fixed_words(spark):
    inputs = _inputs(
        ("who", "address", True), ("delta", "int256", False), ("flag", "bool", False),
        ("tag", "bytes4", False), ("level", "uint8", False), ("small", "int64", False), ("mid", "int120", False),
    )
    vals_in = [-(2**255), True, b"USDC", 255, -5, -(2**100)]
    row = (data_hex(["int256", "bool", "bytes4", "uint8", "int64", "int120"], vals_in), ["0x" + "11" * 32, topic(1)])
    row2 = (data_hex(["int256", "bool", "bytes4", "uint8", "int64", "int120"], [-1, False, b"\x00\x01\x02\x03", 0, 7, 2**100]),
            ["0x" + "11" * 32, topic(1)])
    _, reasons, vals = _decode(spark, inputs, [row, row2])
    assert reasons == [None, None]
    a, b = vals
    assert a.delta == str(-(2**255)) and a.flag is True and bytes(a.tag) == b"USDC" and a.level == 255
    assert a.small == -5 and int(a.mid) == -(2**100)
    assert b.delta == "-1" and b.flag is False and bytes(b.tag).hex() == "00010203" and int(b.mid) == 2**100


def test_dynamic_strings_bytes_and_indexed_hash(spark):
    inputs = _inputs(("key", "string", True), ("memo", "string", False), ("blob", "bytes", False))
    memo = ' tab\there "quote", back\\slash ü\U0001f680 '
    rows = [
        (data_hex(["string", "bytes"], [memo, b"\x00\xff" * 20]), ["0x" + "22" * 32, "0x" + "ab" * 32]),
        (data_hex(["string", "bytes"], ["", b""]), ["0x" + "22" * 32, "0x" + "ab" * 32]),
        (data_hex(["string", "bytes"], ["x" * 33, b"y"]), ["0x" + "22" * 32, "0x" + "ab" * 32]),
    ]
    _, reasons, vals = _decode(spark, inputs, rows)
    assert reasons == [None, None, None]
    assert vals[0].memo == memo and bytes(vals[0].blob) == b"\x00\xff" * 20
    assert bytes(vals[0].key).hex() == "ab" * 32
    assert vals[1].memo == "" and bytes(vals[1].blob) == b""
    assert vals[2].memo == "x" * 33


def test_nested_tuples_and_arrays(spark):
    deal = [{"name": "maker", "type": "address"},
            {"name": "terms", "type": "tuple", "components": [{"name": "qty", "type": "uint64"}, {"name": "buy", "type": "bool"}]}]
    legs = [{"name": "n", "type": "uint32"}, {"name": "note", "type": "string"}]
    inputs = _inputs(("id", "bytes32", True), ("deal", "tuple", False, deal), ("legs", "tuple[]", False, legs),
                     ("ids", "uint256[]", False), ("bounds", "uint16[2]", False))
    from abiflow.functions.abi_types import parse_type
    from tests.abi_encoder import encode_tuple
    ts = [parse_type("tuple", deal), parse_type("tuple[]", legs), parse_type("uint256[]"), parse_type("uint16[2]")]
    payload = encode_tuple(ts, [(ADDR, (2**63, True)), [(7, "a"), (8, "bé")], [1, 2**255], [3, 4]])
    empty = encode_tuple(ts, [(ADDR2, (0, False)), [], [], [0, 0]])
    rows = [("0x" + payload.hex(), ["0x" + "33" * 32, "0x" + "44" * 32]),
            ("0x" + empty.hex(), ["0x" + "33" * 32, "0x" + "44" * 32])]
    _, reasons, vals = _decode(spark, inputs, rows)
    assert reasons == [None, None]
    a, b = vals
    assert a.maker == ADDR and int(a.qty) == 2**63 and a.buy is True
    assert [(x.n, x.note) for x in a.legs] == [(7, "a"), (8, "bé")]
    assert a.ids == ["1", str(2**255)] and a.bounds == [3, 4]
    assert b.legs == [] and b.ids == []


def test_misfit_reasons_in_priority_order(spark):
    inputs = _inputs(("from", "address", True), ("to", "address", True), ("value", "uint256", False))
    t = ["0x" + "dd" * 32, topic(1), topic(2)]
    good = data_hex(["uint256"], [5])
    # deliberately corrupted payloads, made up for the test
    rows = [
        ("0x123", t),  # odd-length hex
        (good, t[:2]),  # a topic missing
        ("0x" + "00" * 31, t),  # shorter than the head
        (good, [t[0], "0x" + "ff" * 32, t[2]]),  # address word with high bytes set
        ("0xZZ", t[:1]),  # bad hex wins over the topic count
        (good + "00" * 7, t),  # trailing data is fine
    ]
    _, reasons, _ = _decode(spark, inputs, rows)
    assert reasons == ["BAD_HEX", "TOPIC_COUNT", "SHORT_DATA", "BAD_PADDING", "BAD_HEX", None]


def test_offsets_lengths_booleans_and_utf8(spark):
    inputs = _inputs(("memo", "string", False), ("ok", "bool", False))
    t = ["0x" + "dd" * 32]
    # made-up payloads, each corrupted in one way for the test
    base = bytes.fromhex(data_hex(["string", "bool"], ["hi", True])[2:])
    past_end = (10**6).to_bytes(32, "big") + base[32:]
    huge_len = base[:64] + (2**255).to_bytes(32, "big") + base[96:]
    bool2 = base[:32] + (2).to_bytes(32, "big") + base[64:]
    bad_utf8 = bytes.fromhex(data_hex(["bytes", "bool"], [b"\xff\xfe", True])[2:])
    rows = [("0x" + x.hex(), t) for x in (past_end, huge_len, bool2, bad_utf8, base)]
    _, reasons, _ = _decode(spark, inputs, rows)
    assert reasons == ["BAD_OFFSET", "BAD_OFFSET", "BAD_PADDING", "BAD_UTF8", None]


def test_hex_columns_render_declared_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"USDC"), [bytearray(b"\x01")], "a\\b")], "b binary, arr array<binary>, s string")
    row = decoding.hex_columns(df).collect()[0]
    assert row.b == "0x55534443" and row.arr == ["0x01"] and row.s == "a\\b"
