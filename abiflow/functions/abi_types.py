"""ABI type model: parsing, canonical signatures, output names and types.

This is small driver-side logic over event *definitions* (a registry holds
thousands of them, never the logs).  It decides the shape of each event
table; the per-log work is done by Spark expressions built from it
(``abiflow.operators.decode``).
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field

# Envelope and context columns that follow the arguments in every event table.
ENVELOPE = [
    ("event", "string"),
    ("logIndex", "bigint"),
    ("transactionIndex", "bigint"),
    ("transactionHash", "string"),
    ("address", "string"),
    ("blockHash", "string"),
    ("blockNumber", "bigint"),
]
CONTEXT = [
    ("block_timestamp", "timestamp"),
    ("msg_sender", "string"),
    ("block_timestamp_unix", "bigint"),
]
RESERVED = [n for n, _ in ENVELOPE + CONTEXT]

_ARRAY_SUFFIX = re.compile(r"\[(\d*)\]$")
_INT = re.compile(r"^(u?)int(\d*)$")
_BYTES = re.compile(r"^bytes(\d+)$")
_FIXED = re.compile(r"^(u?)fixed(?:(\d+)x(\d+))?$")


@dataclass(frozen=True)
class AbiType:
    """One ABI type.  kind: uint, int, address, bool, bytesN, function,
    fixed, ufixed, string, bytes, array, tuple."""

    kind: str
    bits: int = 0  # integer width, bytesN length, fixed-point width
    scale: int = 0  # fixed-point decimals
    length: int | None = None  # fixed array length; None for T[]
    elem: "AbiType | None" = None
    components: tuple[tuple[str, "AbiType"], ...] = field(default_factory=tuple)

    @property
    def dynamic(self) -> bool:
        if self.kind in ("string", "bytes"):
            return True
        if self.kind == "array":
            return self.length is None or self.elem.dynamic
        if self.kind == "tuple":
            return any(t.dynamic for _, t in self.components)
        return False

    @property
    def head_words(self) -> int:
        """Words this type takes in its enclosing head."""
        if self.dynamic:
            return 1
        if self.kind == "array":
            return self.length * self.elem.head_words
        if self.kind == "tuple":
            return sum(t.head_words for _, t in self.components)
        return 1

    @property
    def canonical(self) -> str:
        if self.kind == "array":
            n = "" if self.length is None else str(self.length)
            return f"{self.elem.canonical}[{n}]"
        if self.kind == "tuple":
            return "(" + ",".join(t.canonical for _, t in self.components) + ")"
        if self.kind in ("uint", "int"):
            return f"{self.kind}{self.bits}"
        if self.kind == "bytesN":
            return f"bytes{self.bits}"
        if self.kind in ("fixed", "ufixed"):
            return f"{self.kind}{self.bits}x{self.scale}"
        return self.kind


def parse_type(type_text: str, components: list | None = None) -> AbiType:
    """Parse an ABI 'type' string (with 'components' for tuples)."""
    t = type_text.strip()
    m = _ARRAY_SUFFIX.search(t)
    if m:
        inner = parse_type(t[: m.start()], components)
        return AbiType("array", length=int(m.group(1)) if m.group(1) else None, elem=inner)
    if t == "tuple":
        comps = tuple(
            (c.get("name") or "", parse_type(c["type"], c.get("components")))
            for c in (components or [])
        )
        return AbiType("tuple", components=comps)
    m = _INT.match(t)
    if m:
        bits = int(m.group(2) or 256)
        return AbiType("uint" if m.group(1) else "int", bits=bits)
    m = _BYTES.match(t)
    if m:
        return AbiType("bytesN", bits=int(m.group(1)))
    m = _FIXED.match(t)
    if m:
        bits = int(m.group(2) or 128)
        scale = int(m.group(3) or 18)
        return AbiType("ufixed" if m.group(1) else "fixed", bits=bits, scale=scale)
    if t in ("address", "bool", "string", "bytes", "function"):
        return AbiType(t)
    raise ValueError(f"unsupported ABI type {type_text!r}")


@dataclass(frozen=True)
class EventInput:
    name: str
    type: AbiType
    indexed: bool
    position: int


def parse_inputs(inputs_json: str | list | None) -> list[EventInput]:
    items = json.loads(inputs_json) if isinstance(inputs_json, str) else (inputs_json or [])
    return [
        EventInput(
            name=i.get("name") or "",
            type=parse_type(i["type"], i.get("components")),
            indexed=bool(i.get("indexed", False)),
            position=p,
        )
        for p, i in enumerate(items)
    ]


def signature(name: str, inputs_json: str | list | None) -> str:
    """Canonical signature, e.g. Transfer(address,address,uint256)."""
    return f"{name}(" + ",".join(i.type.canonical for i in parse_inputs(inputs_json)) + ")"


def _names(t: AbiType) -> list:
    if t.kind == "tuple":
        return [[n, _names(c)] for n, c in t.components]
    if t.kind == "array":
        return _names(t.elem)
    return []


def layout_id(sig: str, inputs: list[EventInput]) -> str:
    """Identifier of an event layout: signature, which inputs are indexed, and
    a digest of the argument names (which name the table's columns)."""
    mask = "".join("1" if i.indexed else "0" for i in inputs)
    names = json.dumps([[i.name, _names(i.type)] for i in inputs], separators=(",", ":"))
    return f"{sig}#{mask}#{hashlib.sha256(names.encode('utf-8')).hexdigest()}"


# ---------------------------------------------------------------- output shape


@dataclass(frozen=True)
class Leaf:
    """One output column of an event table: a leaf of the argument tree."""

    path: tuple[int, ...]  # component positions from the top-level input
    names: tuple[str, ...]  # names along the path
    type: AbiType
    indexed: bool


def _leaves(inp: EventInput) -> list[Leaf]:
    out: list[Leaf] = []

    def walk(t: AbiType, path: tuple[int, ...], names: tuple[str, ...]) -> None:
        if t.kind == "tuple" and not inp.indexed:
            for k, (cname, ctype) in enumerate(t.components):
                walk(ctype, path + (k,), names + (cname or f"arg{k}",))
        else:
            out.append(Leaf(path, names, t, inp.indexed))

    walk(inp.type, (inp.position,), (inp.name or f"arg{inp.position}",))
    return out


def ordered_inputs(inputs: list[EventInput]) -> list[EventInput]:
    """Indexed inputs first, then the others, each in ABI order."""
    return [i for i in inputs if i.indexed] + [i for i in inputs if not i.indexed]


def arg_columns(inputs: list[EventInput]) -> list[tuple[str, Leaf]]:
    """Flat, collision-free argument column names with their leaves.

    A tuple input (not an array of tuples) is replaced by its leaves; a leaf
    takes its own name, and an unnamed top-level input is arg{position}.  A
    name that equals, ignoring case, another leaf's name or an envelope or
    context column becomes 'args_' plus its path of names.
    """
    leaves = [leaf for i in ordered_inputs(inputs) for leaf in _leaves(i)]
    base = [leaf.names[-1] for leaf in leaves]
    lower = [b.lower() for b in base]
    reserved = {r.lower() for r in RESERVED}
    names = []
    for b, lo, leaf in zip(base, lower, leaves):
        if lo in reserved or lower.count(lo) > 1:
            names.append("args_" + "_".join(leaf.names))
        else:
            names.append(b)
    seen: set[str] = set(reserved)
    final = []
    for n in names:
        cand, k = n, 2
        while cand.lower() in seen:
            cand, k = f"{n}_{k}", k + 1
        seen.add(cand.lower())
        final.append(cand)
    return list(zip(final, leaves))


def spark_type(t: AbiType, indexed: bool = False) -> str:
    """Spark SQL type of a decoded value, as event tables store it."""
    if indexed and (t.dynamic or t.kind in ("array", "tuple")):
        return "string"
    if t.kind == "uint":
        return "bigint" if t.bits <= 56 else ("decimal(38,0)" if t.bits <= 120 else "string")
    if t.kind == "int":
        return "bigint" if t.bits <= 64 else ("decimal(38,0)" if t.bits <= 120 else "string")
    if t.kind == "bool":
        return "boolean"
    if t.kind == "array":
        return f"array<{spark_type(t.elem)}>"
    if t.kind == "tuple":
        fields = []
        for name, (ctype) in _flat_components(t):
            fields.append(f"{name}:{spark_type(ctype)}")
        return "struct<" + ",".join(fields) + ">"
    return "string"


def _flat_components(t: AbiType) -> list[tuple[str, AbiType]]:
    """Leaf fields of a tuple nested in an array, named by their own names."""
    out: list[tuple[str, AbiType]] = []

    def walk(u: AbiType, prefix: str) -> None:
        for k, (name, ct) in enumerate(u.components):
            nm = name or f"{prefix}arg{k}"
            if ct.kind == "tuple":
                walk(ct, nm + "_")
            else:
                out.append((nm, ct))

    walk(t, "")
    names = [n for n, _ in out]
    fixed = []
    for n, ct in out:
        fixed.append((n if names.count(n) == 1 else f"{n}_{len(fixed)}", ct))
    return fixed


def table_columns(inputs: list[EventInput]) -> list[tuple[str, str]]:
    """(name, Spark type) of every column of the event table, in order."""
    cols = [(name, spark_type(leaf.type, leaf.indexed)) for name, leaf in arg_columns(inputs)]
    return cols + ENVELOPE + CONTEXT
