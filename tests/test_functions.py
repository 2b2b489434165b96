import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from abiflow.functions import abi_types, wideint
from abiflow.functions.checksum import checksum_address, checksum_many
from abiflow.functions.keccak import keccak256_hex, keccak256_many

# Known Keccak-256 digests (original Keccak padding, as Ethereum uses).
KECCAK = {
    "": "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470",
    "hello": "0x1c8aff950685c2ed4bc3174f3472287b56d9517b9c948127319a09a7a36deac8",
    "Transfer(address,address,uint256)": "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    "Approval(address,address,uint256)": "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925",
    "Paused()": "0x9e87fac88ff661f02d44f95383c817fece4bce600a3dab7a54406878b965e752",
    "Paused(address)": "0x62e78cea01bee320cd4e420270b5ea74000d11b0c9f74754ebdbfc544b05a258",
    "Filled(bytes32,(address,(uint64,bool)),(uint32,string)[])": "0xbce51870af49a06324ea7ee772fb04eb1320a7f5e3332f5a030b271a196f0f0f",
}

# EIP-55 forms of four addresses.
CHECKSUMS = [
    "0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed",
    "0xfB6916095ca1df60bB79Ce92cE3Ea74c37c5d359",
    "0xdbF03B407c01E7cD3CBea99509d93f8DDDC8C6FB",
    "0xD1220A0cf47c7B9Be7A2E6BA89F429762e7b9aDb",
]


def test_keccak_vectors():
    for text, digest in KECCAK.items():
        assert keccak256_hex(text) == digest


def test_keccak_batches_of_mixed_block_counts():
    msgs = [b"a" * n for n in (0, 1, 135, 136, 137, 271, 272, 1000)]
    single = [keccak256_many([m])[0] for m in msgs]
    assert keccak256_many(msgs) == single
    assert len({d for d in single}) == len(msgs)


def test_checksum_vectors_and_invalid_text():
    lower = [c.lower() for c in CHECKSUMS]
    upper = ["0X" + c[2:].upper() for c in CHECKSUMS]
    assert checksum_many(lower) == CHECKSUMS
    assert checksum_many(upper) == CHECKSUMS
    assert checksum_many(["0x123", None, "0x" + "g" * 40, ""]) == [None, None, None, None]


def test_checksum_udf(spark):
    df = spark.createDataFrame([(c.lower(),) for c in CHECKSUMS] + [("nope",)], "a string")
    got = [r[0] for r in df.select(checksum_address(F.col("a"))).collect()]
    assert got == CHECKSUMS + [None]


def test_signatures_and_layouts():
    inputs = [
        {"name": "id", "type": "bytes32", "indexed": True},
        {"name": "deal", "type": "tuple", "components": [
            {"name": "maker", "type": "address"},
            {"name": "terms", "type": "tuple", "components": [{"name": "qty", "type": "uint64"}, {"name": "buy", "type": "bool"}]},
        ]},
        {"name": "legs", "type": "tuple[]", "components": [{"name": "n", "type": "uint32"}, {"name": "note", "type": "string"}]},
    ]
    assert abi_types.signature("Filled", inputs) == "Filled(bytes32,(address,(uint64,bool)),(uint32,string)[])"
    cols = abi_types.table_columns(abi_types.parse_inputs(inputs))
    assert cols[:5] == [
        ("id", "string"), ("maker", "string"), ("qty", "decimal(38,0)"), ("buy", "boolean"),
        ("legs", "array<struct<n:bigint,note:string>>"),
    ]
    assert [n for n, _ in cols[5:]] == [n for n, _ in abi_types.ENVELOPE + abi_types.CONTEXT]


def test_colliding_and_unnamed_arguments_keep_every_value():
    inputs = [
        {"name": "address", "type": "address", "indexed": True},
        {"name": "Event", "type": "uint32"},
        {"name": "", "type": "bytes32"},
        {"name": "a", "type": "tuple", "components": [{"name": "x", "type": "uint8"}]},
        {"name": "b", "type": "tuple", "components": [{"name": "x", "type": "uint8"}]},
    ]
    names = [n for n, _ in abi_types.arg_columns(abi_types.parse_inputs(inputs))]
    assert names == ["args_address", "args_Event", "arg2", "args_a_x", "args_b_x"]
    assert len({n.lower() for n in names}) == len(names)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=40))
def test_hex_words_to_exact_text(spark, values):
    df = spark.createDataFrame([("%064x" % v,) for v in values], "h string")
    out = wideint.with_integer_text_sql(df, {"u": ("h", False), "s": ("h", True)})
    out = out.withColumn("c", F.expr(wideint.integer_text_sql("h", True)))
    for row in out.collect():
        v = int(row.h, 16)
        signed = v - 2**256 if v >= 2**255 else v
        assert row.u == str(v) and row.s == str(signed) and row.c == str(signed)


def test_exact_sums_and_differences(spark):
    rng = random.Random(7)
    rows = [(k % 3, str(rng.getrandbits(256)), str(rng.getrandbits(rng.choice([8, 100, 256])))) for k in range(300)]
    rows += [(0, str(2**256 - 1), "0")] * 5
    df = spark.createDataFrame(rows, "g int, a string, b string")
    agg = df.groupBy("g").agg(*wideint.sum_digit_aggs(F.col("a"), "a"), *wideint.sum_digit_aggs(F.col("b"), "b"))
    agg = wideint.with_normalized_sums(wideint.with_normalized_sums(agg, "a"), "b")
    agg = wideint.with_difference(agg.withColumn("sa", wideint.digits_text("a")), "a", "b", "d")
    for r in agg.collect():
        sa = sum(int(a) for g, a, _ in rows if g == r.g)
        sb = sum(int(b) for g, _, b in rows if g == r.g)
        assert r.sa == str(sa)
        assert r.d == str(sa - sb)
        assert r.d != str(sb - sa) or sa == sb
