"""Event payload decoding compiled to native Spark SQL expressions.

For each event layout (signature plus which inputs are indexed) the driver
walks the ABI type tree once and writes Spark SQL expressions that follow
the Solidity ABI encoding:

* indexed inputs come from topics[1..]; dynamic or composite indexed values
  are only their 32-byte hash;
* the other inputs form one tuple in ``data``: static values inline, dynamic
  ones behind byte offsets counted from the start of the enclosing tuple or
  array body;
* arrays become ``transform`` over ``array_repeat`` (never ``sequence``,
  which counts down for an empty range).

Each head word and each dynamic start is computed once: at the top level as
a column of a preceding projection (so the whole stage stays in generated
code), inside array bodies through a one-element ``transform`` binding.  Only
logs that fit their layout (see abiflow.operators.misfits) are decoded.  No
Python runs per log.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abiflow.functions import wideint
from abiflow.functions.abi_types import AbiType, EventInput, _flat_components, arg_columns, parse_inputs, spark_type
from abiflow.operators import misfits
from abiflow.operators.misfits import BIN, DLEN, small, small_ok, with_data_columns, word

_BOUND = re.compile(r"`(__v[0-9]+_[0-9]+)`")


def _str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _dec(value: int) -> str:
    return f"CAST('{value}' AS DECIMAL({len(str(value))},0))"


@dataclass
class Node:
    """A decoded node: its value, its leaves (tuples) or its word (wide integers)."""

    value: str | None = None
    children: list["Node"] | None = None  # tuples
    wide: tuple[str, bool] | None = None  # (hex word, signed) for text conversion


@dataclass
class _Compiler:
    """Writes the values of one layout; `pre` collects what is computed once."""

    prefix: str
    pre: list[tuple[str, str]] = field(default_factory=list)
    counter: itertools.count = field(default_factory=itertools.count)

    def let(self, sql: str, body: Callable[[str], str | None], depth: int) -> str | None:
        """Evaluate `sql` once and pass its name to `body`."""
        if depth == 0:
            return body(self.bind(sql, 0))
        var = f"lv{next(self.counter)}"
        return f"transform(array({sql}), {var} -> {body(var)})[0]"

    def bind(self, sql: str, depth: int) -> str:
        if depth > 0:
            return f"({sql})"
        name = f"{self.prefix}{next(self.counter)}"
        self.pre.append((name, sql))
        return f"`{name}`"

    # -- elementary -------------------------------------------------------------
    def leaf(self, t: AbiType, w: str, depth: int) -> Node:
        v = _value(t, w, depth > 0)
        return Node(wide=(w, t.kind == "int")) if v is None else Node(value=v)

    def leaf_at(self, t: AbiType, pos: str, depth: int) -> Node:
        if depth == 0:
            return self.leaf(t, self.bind(word(pos), 0), 0)
        return Node(value=self.let(word(pos), lambda w: self.leaf(t, w, depth).value, depth))

    # -- data section -------------------------------------------------------------
    def decode(self, t: AbiType, pos: str, base: str, depth: int) -> Node:
        if not t.dynamic:
            return self.inline(t, pos, depth)
        if t.kind == "tuple":
            # a dynamic tuple's leaves are separate columns: bind its start once
            start = self.bind(f"{base} + {small(self.bind(word(pos), depth))}", depth)
            return self.tail(t, start, depth)

        def with_word(w: str) -> str | None:
            return self.let(f"{base} + {small(w)}", lambda start: self.tail(t, start, depth).value, depth)

        return Node(value=self.let(word(pos), with_word, depth))

    def inline(self, t: AbiType, pos: str, depth: int) -> Node:
        if t.kind == "tuple":
            return self.tuple_at(t, pos, pos, depth)
        if t.kind == "array":
            elem: AbiType = t.elem
            hs = 32 * elem.head_words
            n = t.length or 0
            if n <= 32:
                elems = [self.inline(elem, f"({pos} + {i * hs})", max(depth, 1)) for i in range(n)]
                if not elems:
                    return Node(value=f"CAST(array() AS ARRAY<{_elem_sql(elem)}>)")
                return Node(value="array(" + ", ".join(_value_of(e, elem) for e in elems) + ")")
            return self.array_body(elem, pos, str(n), "true", depth)
        return self.leaf_at(t, pos, depth)

    def tuple_at(self, t: AbiType, start: str, base: str, depth: int) -> Node:
        children = []
        offset = 0
        for _, ct in t.components:
            children.append(self.decode(ct, f"({start} + {offset})", base, depth))
            offset += 32 * ct.head_words
        return Node(children=children)

    def tail(self, t: AbiType, start: str, depth: int) -> Node:
        if t.kind in ("string", "bytes"):
            def with_len(w: str) -> str | None:
                length = small(w)
                fits = f"({small_ok(w)} AND {start} + 32 + (({length} + 31) div 32) * 32 <= {DLEN})"
                raw = f"CASE WHEN {fits} THEN substring({BIN}, CAST({start} + 33 AS INT), CAST({length} AS INT)) END"
                return raw if t.kind == "bytes" else f"CAST({raw} AS STRING)"

            return Node(value=self.let(word(start), with_len, depth))
        if t.kind == "array":
            elem: AbiType = t.elem
            hs = 32 * elem.head_words if not elem.dynamic else 32
            if t.length is None:
                def with_count(w: str) -> str | None:
                    body = f"({start} + 32)"
                    n = small(w)
                    fits = f"({small_ok(w)} AND {DLEN} >= {body} AND {n} <= ({DLEN} - {body}) div {max(hs, 1)})"
                    return self.array_body(elem, body, n, fits, depth).value

                return Node(value=self.let(word(start), with_count, depth))
            fits = f"({DLEN} >= {start} AND {t.length} <= ({DLEN} - {start}) div {max(hs, 1)})"
            return self.array_body(elem, start, str(t.length), fits, depth)
        if t.kind == "tuple":
            return self.tuple_at(t, start, start, depth)
        raise ValueError(f"not a dynamic type: {t.canonical}")

    def array_body(self, elem: AbiType, body: str, n: str, fits: str, depth: int) -> Node:
        hs = 32 * elem.head_words if not elem.dynamic else 32
        x, i = f"lx{next(self.counter)}", f"li{next(self.counter)}"
        seq = f"array_repeat(0, CAST(CASE WHEN coalesce({fits}, false) THEN {n} ELSE 0 END AS INT))"
        node = self.decode(elem, f"({body} + CAST({i} AS BIGINT) * {hs})", body, depth + 1)
        return Node(value=f"transform({seq}, ({x}, {i}) -> {_value_of(node, elem)})")


def _value(t: AbiType, w: str, in_lambda: bool) -> str | None:
    k = t.kind
    if k == "address":
        return f"concat('0x', substring({w}, 25, 40))"
    if k == "bool":
        return f"(substring({w}, 64, 1) = '1')"
    if k in ("bytesN", "function"):
        n = 24 if k == "function" else t.bits
        return f"unhex(substring({w}, 1, {2 * n}))"
    if k in ("ufixed", "fixed"):
        return _fixed_text(wideint.integer_text_sql(w, k == "fixed"), t.scale)
    signed = k == "int"
    if t.bits <= 56 or (signed and t.bits <= 64):
        if signed:
            return f"CAST(conv(substring({w}, 49, 16), 16, -10) AS BIGINT)"
        d = t.bits // 4
        return f"CAST(conv(substring({w}, {65 - d}, {d}), 16, 10) AS BIGINT)"
    if t.bits <= 120:
        lo = f"CAST(conv(substring({w}, 49, 16), 16, 10) AS DECIMAL(20,0))"
        hi = f"CAST(conv(substring({w}, 35, 14), 16, 10) AS DECIMAL(17,0))"
        u = f"CAST({hi} * {_dec(1 << 64)} + {lo} AS DECIMAL(38,0))"
        if not signed:
            return u
        return (
            f"CASE WHEN substring({w}, 1, 1) IN ('8','9','a','b','c','d','e','f') "
            f"THEN CAST({u} - {_dec(1 << 120)} AS DECIMAL(38,0)) ELSE {u} END"
        )
    return wideint.integer_text_sql(w, signed) if in_lambda else None


def _fixed_text(int_text: str, scale: int) -> str:
    """Insert the decimal point of a fixed-point value; drop trailing zeros."""
    if scale == 0:
        return int_text
    v = f"transform(array({int_text}), s -> lpad(regexp_replace(s, '^-', ''), {scale + 1}, '0'))[0]"
    whole = f"substring({v}, 1, length({v}) - {scale})"
    frac = f"regexp_replace(substring({v}, length({v}) - {scale - 1}, {scale}), '0+$', '')"
    text = f"CASE WHEN {frac} = '' THEN {whole} ELSE concat({whole}, '.', {frac}) END"
    return f"CASE WHEN {int_text} LIKE '-%' THEN concat('-', {text}) ELSE {text} END"


def _value_of(d: Node, t: AbiType) -> str:
    """SQL value of a decoded node: a tuple becomes a struct of its leaves."""
    if d.children is None:
        if d.value is None and d.wide is not None:
            return wideint.integer_text_sql(d.wide[0], d.wide[1])
        return d.value
    names = [n for n, _ in _flat_components(t)]
    leaves = _flat_leaves(d, t)
    return "named_struct(" + ", ".join(f"{_str(n)}, {v}" for n, v in zip(names, leaves)) + ")"


def _flat_leaves(d: Node, t: AbiType) -> list[str]:
    out = []
    for child, (_, ct) in zip(d.children or [], t.components):
        if ct.kind == "tuple":
            out.extend(_flat_leaves(child, ct))
        else:
            out.append(_value_of(child, ct))
    return out


def _elem_sql(t: AbiType) -> str:
    return "BINARY" if t.kind in ("bytesN", "bytes", "function") else spark_type(t).upper()


# ------------------------------------------------------------------ layouts


@dataclass
class LayoutPlan:
    """One layout's inputs, and its decode expressions once they are needed."""

    layout: str
    inputs: list[EventInput]
    number: int

    @cached_property
    def _compiled(self) -> tuple[list[tuple[str, Node]], list[tuple[str, str]]]:
        comp = _Compiler(f"__v{self.number}_")
        values = _walk(self.inputs, comp)
        columns = []
        for name, leaf in arg_columns(self.inputs):
            d = values[leaf.path[0]]
            for k in leaf.path[1:]:
                d = d.children[k]
            columns.append((name, d))
        return columns, comp.pre

    @property
    def columns(self) -> list[tuple[str, Node]]:
        """Flat argument columns in table order."""
        return self._compiled[0]

    @property
    def value_pre(self) -> list[tuple[str, str]]:
        return self._compiled[1]


def _walk(inputs: list[EventInput], comp: _Compiler) -> dict[int, Node]:
    by_position: dict[int, Node] = {}
    j = 0
    for inp in inputs:
        if not inp.indexed:
            continue
        j += 1
        w = f"substring(lower(get(topics, {j})), 3, 64)"
        if inp.type.kind in ("string", "bytes", "array", "tuple"):
            by_position[inp.position] = Node(value=f"unhex({w})")
        else:
            by_position[inp.position] = comp.leaf(inp.type, comp.bind(w, 0), 0)
    offset = 0
    for inp in inputs:
        if inp.indexed:
            continue
        by_position[inp.position] = comp.decode(inp.type, str(offset), "0", 0)
        offset += 32 * inp.type.head_words
    return by_position


_plan_cache: dict[tuple[str, str], "LayoutPlan"] = {}
_plan_numbers = itertools.count()


def compile_layout(inputs_json: str | list, layout: str = "") -> LayoutPlan:
    key = (layout, inputs_json if isinstance(inputs_json, str) else repr(inputs_json))
    if key not in _plan_cache:
        _plan_cache[key] = LayoutPlan(layout, parse_inputs(inputs_json), next(_plan_numbers))
    return _plan_cache[key]


def with_pre_columns(df: DataFrame, pre: list[tuple[str, str]]) -> DataFrame:
    """Add bound words and starts; one projection per dependency level."""
    level: dict[str, int] = {}
    for name, sql in pre:
        deps = [level[n] for n in _BOUND.findall(sql) if n in level]
        level[name] = 1 + max(deps, default=0)
    for lvl in sorted(set(level.values())):
        df = df.withColumns({n: F.expr(sql) for n, sql in pre if level[n] == lvl})
    return df


def with_reasons(df: DataFrame, plans: dict[str, LayoutPlan], out: str = "reason") -> DataFrame:
    """Add the first misfit reason of every prepared log under its own layout."""
    return misfits.with_reasons(df, {layout: plan.inputs for layout, plan in plans.items()}, out)


def decode_columns(df: DataFrame, plan: LayoutPlan, keep: list[str]) -> DataFrame:
    """Project prepared logs of one layout onto its argument columns.

    `keep` are input columns carried through (envelope, context).  Wide
    integers arrive as exact base-10 text; bytes stay binary and addresses
    lower case.
    """
    src = with_pre_columns(df, plan.value_pre)
    exprs = {}
    conversions = {}
    for k, (_, d) in enumerate(plan.columns):
        if d.wide is not None:
            exprs[f"__arg{k}"] = F.expr(d.wide[0])
            conversions[f"__arg{k}"] = (f"`__arg{k}`", d.wide[1])
        elif d.children is not None:
            raise ValueError("tuple columns are flattened before projection")
        else:
            exprs[f"__arg{k}"] = F.expr(d.value)
    out = src.select(*[F.col(c) for c in keep], *[v.alias(n) for n, v in exprs.items()])
    out = wideint.with_integer_text_sql(out, conversions)
    return out.select(
        *[F.col(f"__arg{k}").alias(name) for k, (name, _) in enumerate(plan.columns)],
        *[F.col(c) for c in keep],
    )
