"""Misfit reasons against a plain walk through the payload, for random types and faults."""

import json
import random

from abiflow.functions.abi_types import parse_inputs
from abiflow.operators import misfits
from tests.abi_encoder import encode_tuple, topic

WORDS = ["address", "bool", "uint8", "uint64", "uint256", "int8", "int120", "int256", "bytes4", "bytes32", "function", "fixed128x18", "ufixed8x2"]


def _random_type(rand, depth=0):
    """A made-up ABI input (without its name)."""
    kind = rand.choice(["word", "word", "string", "bytes", "array", "tuple"] if depth < 3 else ["word", "string"])
    if kind == "word":
        return {"type": rand.choice(WORDS)}
    if kind == "tuple":
        return {"type": "tuple", "components": [_random_type(rand, depth + 1) | {"name": f"c{k}"} for k in range(rand.randrange(1, 4))]}
    if kind == "array":
        inner = _random_type(rand, depth + 1)
        return inner | {"type": inner["type"] + rand.choice(["[]", "[2]", "[3]"])}
    return {"type": kind}


def _random_value(t, rand):
    if t.kind == "array":
        return [_random_value(t.elem, rand) for _ in range(rand.randrange(4) if t.length is None else t.length)]
    if t.kind == "tuple":
        return [_random_value(c, rand) for _, c in t.components]
    if t.kind == "address":
        return hex(rand.getrandbits(160))
    if t.kind == "string":
        return "aé🚀" * rand.randrange(12)
    if t.kind == "bytes":
        return rand.randbytes(rand.randrange(70))
    if t.kind == "bytesN":
        return rand.randbytes(t.bits)
    if t.kind == "bool":
        return rand.random() < 0.5
    return rand.getrandbits(t.bits - 1) * (-1 if t.kind == "int" and rand.random() < 0.5 else 1)


def _encodable(t):
    """The encoder's view: fixed-point numbers are integers, functions are 24 bytes."""
    from dataclasses import replace

    kind = {"fixed": "int", "ufixed": "uint", "function": "bytesN"}.get(t.kind, t.kind)
    return replace(t, kind=kind, bits=24 if t.kind == "function" else t.bits, elem=t.elem and _encodable(t.elem), components=tuple((n, _encodable(c)) for n, c in t.components))


def _word_faults(t, w):
    n = int.from_bytes(w, "big")
    if len(w) < 32:
        return {5}
    if t.kind in ("bytesN", "function"):
        return {5} if any(w[24 if t.kind == "function" else t.bits :]) else set()
    if t.kind in ("int", "fixed"):
        signed = n - (1 << 256) if n >> 255 else n
        return set() if -(1 << t.bits - 1) <= signed < 1 << t.bits - 1 else {5}
    return {5} if n >= {"address": 1 << 160, "bool": 2}.get(t.kind, 1 << (t.bits or 1)) else set()


def _faults(t, data, pos, base):
    """All faults of the value whose head is at `pos`."""
    def small(at):
        n = int.from_bytes(data[at : at + 32], "big")
        return n if at + 32 <= len(data) and n < 1 << 56 else None

    if not t.dynamic:
        if t.kind == "tuple":
            found, at = set(), pos
            for _, c in t.components:
                found |= _faults(c, data, at, base)
                at += 32 * c.head_words
            return found
        if t.kind == "array":
            return set().union(*(_faults(t.elem, data, pos + 32 * t.elem.head_words * i, base) for i in range(t.length)))
        return _word_faults(t, data[pos : pos + 32])
    offset = small(pos)
    if offset is None:
        return {4}
    start = base + offset
    if t.kind == "tuple":
        found = set() if start + 32 * sum(c.head_words for _, c in t.components) <= len(data) else {4}
        at = start
        for _, c in t.components if not found else ():
            found |= _faults(c, data, at, start)
            at += 32 * c.head_words
        return found
    count = t.length if t.kind == "array" and t.length is not None else small(start)
    body = start if t.kind == "array" and t.length is not None else start + 32
    if count is None:
        return {4}
    if t.kind == "array":
        step = 32 * t.elem.head_words
        if body + count * step > len(data):
            return {4}
        return set().union(*(_faults(t.elem, data, body + step * i, body) for i in range(count)))
    if body + -(-count // 32) * 32 > len(data):
        return {4}
    if any(data[body + count : body + -(-count // 32) * 32]):
        return {5}
    if t.kind == "string":
        try:
            data[body : body + count].decode()
        except UnicodeDecodeError:
            return {6}
    return set()


def _expected(inputs, data, topics):
    indexed = [i for i in inputs if i.indexed]
    held = [i for i in inputs if not i.indexed]
    if len(topics) != 1 + len(indexed):
        return "TOPIC_COUNT"
    if len(data) < 32 * sum(i.type.head_words for i in held):
        return "SHORT_DATA"
    found, at = set(), 0
    for i in held:
        found |= _faults(i.type, data, at, 0)
        at += 32 * i.type.head_words
    for i, t in zip(indexed, topics[1:]):
        if not i.type.dynamic and i.type.kind not in ("array", "tuple"):
            found |= _word_faults(i.type, bytes.fromhex(t[2:]))
    return misfits.REASONS[min(found) - 1] if found else None


def test_reasons_equal_a_plain_walk(spark):
    rand = random.Random(5)
    layouts, rows = {}, []
    for n in range(60):
        items = [_random_type(rand) | {"name": f"a{k}", "indexed": rand.random() < 0.2} for k in range(rand.randrange(1, 5))]
        inputs = layouts[f"L{n}"] = parse_inputs(json.dumps(items))
        held = [_encodable(i.type) for i in inputs if not i.indexed]
        for _ in range(12):
            data = bytearray(encode_tuple(held, [_random_value(t, rand) for t in held]))
            # payloads deliberately corrupted for the test: bytes changed, words replaced, ends cut off
            fault = rand.choice(["none", "byte", "word", "cut"]) if data else "none"
            if fault == "byte":
                data[rand.randrange(len(data))] = rand.randrange(256)
            elif fault == "word":
                at = 32 * rand.randrange(len(data) // 32)
                data[at : at + 32] = rand.choice([0, 1, 31, 32, 64, 96, 10**6, 2**55, 2**200, 2**256 - 1]).to_bytes(32, "big")
            elif fault == "cut":
                del data[rand.randrange(len(data)) :]
            topics = [topic(0)] + [topic(rand.choice([0, 1, 7, 2**255 + 5])) for i in inputs if i.indexed]
            if rand.random() < 0.05:
                topics.append(topic(1))
            rows.append((len(rows), "0x" + data.hex(), topics, f"L{n}", _expected(inputs, bytes(data), topics)))
    rows.append((len(rows), "0x", [topic(0)], "another layout", None))
    df = spark.createDataFrame(rows, "n int, data string, topics array<string>, layout string, expected string").repartition(4)
    found = misfits.with_reasons(misfits.with_data_columns(df), layouts).select("n", "layout", "expected", "reason").collect()
    assert len(found) == len(rows)
    assert [r for r in found if r.expected != r.reason] == []
    assert len({r.reason for r in found}) == 6  # all but bad hex, and no reason


def test_the_plan_does_not_grow_with_the_layouts(spark):
    def plan(count):
        inputs = {f"L{n}": parse_inputs(json.dumps([{"name": f"x{n}", "type": "string[]"}])) for n in range(count)}
        df = spark.createDataFrame([("0x", ["0x"], "L1")], "data string, topics array<string>, layout string")
        out = misfits.with_reasons(misfits.with_data_columns(df), inputs)
        return out._jdf.queryExecution().optimizedPlan().toString()

    assert abs(len(plan(2000)) - len(plan(25))) < 200
