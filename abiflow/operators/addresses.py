"""Every address among a log's decoded arguments, wherever it stands.

As in abiflow.operators.misfits, a layout is data: the parts of its types that
lead to an address, each with the event-table column that holds it.  One
expression walks the payloads of all layouts along them, so addresses in
arrays of tuples are found without decoding anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abiflow.functions.abi_types import AbiType, EventInput, arg_columns
from abiflow.operators.labels import BROADCAST_ROWS
from abiflow.operators.misfits import depth, let, small, word

_NODE = "struct<kind:string, dynamic:boolean, count:int, size:int, column:string, parts:array<struct<node:int, at:int>>>"
_SCHEMA = f"layout string, __nodes array<{_NODE}>, __inputs array<struct<node:int, at:int>>, __topics array<struct<column:string, at:int>>"
_ITEM = "STRUCT<node: INT, pos: BIGINT, base: BIGINT, argument: STRING, wallet: STRING>"


def _add(t: AbiType, path: tuple[int, ...], column: str | None, names: dict, nodes: list[tuple]) -> int | None:
    """Append the nodes that lead to a type's addresses; None if it holds none."""
    column = column or names.get(path)
    if t.kind == "address":
        nodes.append(("address", False, 0, 0, column, []))
    elif t.kind == "array":
        elem = _add(t.elem, path, column, names, nodes)
        if elem is None:
            return None
        step = 32 if t.elem.dynamic else 32 * t.elem.head_words
        nodes.append(("array" if t.length is None else "fixed", t.dynamic, t.length or 0, step, column, [(elem, 0)]))
    elif t.kind == "tuple":
        parts, at = [], 0
        for k, (_, part) in enumerate(t.components):
            held = _add(part, path + (k,), column, names, nodes)
            if held is not None:
                parts.append((held, at))
            at += 32 * part.head_words
        if not parts:
            return None
        nodes.append(("tuple", t.dynamic, 0, 0, column, parts))
    else:
        return None
    return len(nodes) - 1


def _layout_row(layout: str, inputs: list[EventInput]) -> tuple:
    names = {leaf.path: name for name, leaf in arg_columns(inputs)}
    nodes: list[tuple] = []
    held, topics, at, topic = [], [], 0, 0
    for i in inputs:
        if i.indexed:
            topic += 1
            if i.type.kind == "address":
                topics.append((names[(i.position,)], topic))
            continue
        node = _add(i.type, (i.position,), None, names, nodes)
        if node is not None:
            held.append((node, at))
        at += 32 * i.type.head_words
    return layout, nodes, held, topics


def _item(node: str, pos: str, base: str, argument: str = "CAST(NULL AS STRING)", wallet: str = "CAST(NULL AS STRING)") -> str:
    return (
        f"named_struct('node', CAST({node} AS INT), 'pos', CAST({pos} AS BIGINT), 'base', CAST({base} AS BIGINT), "
        f"'argument', {argument}, 'wallet', {wallet})"
    )


def _step() -> str:
    """What an item `x` holds, or the address that it is."""
    def elements(count: str, start: str) -> str:
        item = _item("get(t.parts, 0).node", f"{start} + CAST(i AS BIGINT) * t.size", start)
        return f"transform(array_repeat(0, CAST({count} AS INT)), (z, i) -> {item})"

    address = f"array({_item('NULL', 'NULL', 'NULL', 't.column', f'''concat('0x', substring({word('s')}, 25, 40))''')})"
    parts = f"transform(t.parts, p -> {_item('p.node', 's + p.at', 's')})"
    kinds = (
        f"CASE t.kind WHEN 'address' THEN {address} WHEN 'tuple' THEN {parts} "
        f"WHEN 'fixed' THEN {elements('t.count', 's')} ELSE {elements(small(word('s')), '(s + 32)')} END"
    )
    start = f"CASE WHEN t.dynamic THEN x.base + {small(word('x.pos'))} ELSE x.pos END"
    return f"CASE WHEN x.wallet IS NOT NULL THEN array(x) ELSE {let('t', 'get(__nodes, x.node)', let('s', start, kinds))} END"


def with_addresses(logs: DataFrame, layouts: dict[str, list[EventInput]], out: str = "addresses") -> DataFrame:
    """Add an array of (argument, wallet): every address argument of each log.

    Expects logs with payload columns (misfits.with_data_columns) that fit
    their layout.  Only values of the type address count; of an indexed array
    or tuple there is only a hash, which gives none.
    """
    rows = [_layout_row(layout, inputs) for layout, inputs in sorted(layouts.items())]
    steps = max((depth(i.type) for inputs in layouts.values() for i in inputs if not i.indexed), default=0)
    known = logs.sparkSession.createDataFrame(rows, _SCHEMA)
    columns = logs.columns
    df = logs.join(F.broadcast(known) if len(rows) <= BROADCAST_ROWS else known, "layout")
    df = df.withColumn("__held", F.expr(f"CAST(transform(__inputs, p -> {_item('p.node', 'p.at', '0')}) AS ARRAY<{_ITEM}>)"))
    for _ in range(steps):
        df = df.withColumn("__held", F.expr(f"flatten(transform(__held, x -> {_step()}))"))
    indexed = "transform(__topics, p -> named_struct('argument', p.column, 'wallet', concat('0x', substring(lower(get(topics, p.at)), 27, 40))))"
    held = "transform(__held, x -> named_struct('argument', x.argument, 'wallet', x.wallet))"
    return df.select(*columns, F.expr(f"concat({indexed}, {held})").alias(out))
