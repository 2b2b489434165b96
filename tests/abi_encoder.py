"""A small Solidity ABI encoder used only to build test payloads."""

from __future__ import annotations

from abiflow.functions.abi_types import AbiType, parse_type


def _word(n: int) -> bytes:
    return (n % (1 << 256)).to_bytes(32, "big")


def encode(t: AbiType, value) -> bytes:
    k = t.kind
    if k in ("uint", "int"):
        return _word(value)
    if k == "bool":
        return _word(1 if value else 0)
    if k == "address":
        return _word(int(value, 16))
    if k == "bytesN":
        return bytes(value).ljust(32, b"\0")
    if k in ("string", "bytes"):
        raw = value.encode("utf-8") if isinstance(value, str) else bytes(value)
        pad = (-len(raw)) % 32
        return _word(len(raw)) + raw + b"\0" * pad
    if k == "array":
        items = list(value)
        body = encode_tuple([t.elem] * len(items), items)
        return body if t.length is not None else _word(len(items)) + body
    if k == "tuple":
        return encode_tuple([c for _, c in t.components], list(value))
    raise ValueError(k)


def encode_tuple(types: list[AbiType], values: list) -> bytes:
    heads, tails = [], []
    head_size = sum(32 if t.dynamic else 32 * t.head_words for t in types)
    for t, v in zip(types, values):
        enc = encode(t, v)
        if t.dynamic:
            heads.append(_word(head_size + sum(len(x) for x in tails)))
            tails.append(enc)
        else:
            heads.append(enc)
    return b"".join(heads) + b"".join(tails)


def data_hex(type_texts: list[str], values: list, components: list | None = None) -> str:
    types = [parse_type(t, c) for t, c in zip(type_texts, components or [None] * len(type_texts))]
    return "0x" + encode_tuple(types, values).hex()


def topic(value: int) -> str:
    return "0x" + _word(value).hex()
