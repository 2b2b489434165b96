"""Why a log doesn't fit its event's layout: one expression for all layouts.

A layout is data here.  Each one is a short list of type nodes, joined to its
logs, and the expression walks the payload along them: the first step takes
the event's inputs, and each further step what the tuples and arrays of the
one before hold.  So the plan grows with the depth of the deepest type, not
with the number of layouts, and no Python runs per log.

Columns `data`, `topics` and `layout`, and those of `with_data_columns`, are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abiflow.functions.abi_types import AbiType, EventInput
from abiflow.operators.labels import BROADCAST_ROWS

BIN = "__data_bin"
DLEN = "__data_len"
# Misfit reasons in priority order: the first that applies is reported.
REASONS = ["BAD_HEX", "TOPIC_COUNT", "SHORT_DATA", "BAD_OFFSET", "BAD_PADDING", "BAD_UTF8"]
_OFFSET, _PADDING, _UTF8 = 4, 5, 6
MAX_POS = 2**31 - 64  # byte positions beyond this cannot lie in a payload
DATA_HEX = "^0[xX]([0-9a-fA-F]{2})*$"
_TOPIC_HEX = "^0[xX][0-9a-fA-F]{64}$"

# kind: how the value is checked; dynamic: whether it stands behind an offset;
# low, size: digits that must be zero, or an array's length and its elements'
# bytes, or (size) a tuple's bytes; parts: what the value holds, and where.
_NODE = "struct<kind:string, dynamic:boolean, low:int, size:int, parts:array<struct<node:int, at:int>>>"
_SCHEMA = f"layout string, __nodes array<{_NODE}>, __inputs array<struct<node:int, at:int>>, __indexed array<struct<node:int, at:int>>, __topics int, __head int"


def with_data_columns(df: DataFrame) -> DataFrame:
    """Add the payload as bytes and its length; null bytes when data is not hex."""
    return df.withColumns({BIN: F.expr(f"CASE WHEN data RLIKE '{DATA_HEX}' THEN unhex(substring(data, 3)) END")}).withColumn(
        DLEN, F.expr(f"CAST(octet_length({BIN}) AS BIGINT)")
    )


def word(pos: str) -> str:
    """The 64 digits of the payload's word at a byte position, or null."""
    return f"lower(hex(substring({BIN}, CASE WHEN {pos} >= 0 AND {pos} < {MAX_POS} THEN CAST({pos} + 1 AS INT) END, 32)))"


def small_ok(w: str) -> str:
    """Whether a word can be a position or a length: its upper 50 digits are zero."""
    return f"(substring({w}, 1, 50) = '{'0' * 50}')"


def small(w: str) -> str:
    return f"CAST(conv(substring({w}, 51, 14), 16, 10) AS BIGINT)"


# ------------------------------------------------------------------ layouts as data


def _padding(t: AbiType) -> tuple[str, int, int] | None:
    """(kind, first digit, digits) of a word's padding; None if any word will do."""
    if t.kind == "address":
        return "zeros", 1, 24
    if t.kind == "bool":
        return "bool", 1, 63
    if t.kind in ("bytesN", "function"):
        held = 2 * (24 if t.kind == "function" else t.bits)
        return ("zeros", held + 1, 64 - held) if held < 64 else None
    pad = 64 - t.bits // 4
    return ("sign" if t.kind in ("int", "fixed") else "zeros", 1, pad) if pad else None


def _add(t: AbiType, nodes: list[tuple]) -> int | None:
    """Append a type's nodes and return its own; None if no payload can break it."""
    if t.kind in ("string", "bytes"):
        node = (t.kind, True, 0, 0, [])
    elif t.kind == "array":
        step = 32 if t.elem.dynamic else 32 * t.elem.head_words
        elem = _add(t.elem, nodes)
        if elem is None and not t.dynamic:
            return None
        node = ("array" if t.length is None else "fixed", t.dynamic, t.length or 0, step, [] if elem is None else [(elem, 0)])
    elif t.kind == "tuple":
        parts, at = [], 0
        for _, part in t.components:
            held = _add(part, nodes)
            if held is not None:
                parts.append((held, at))
            at += 32 * part.head_words
        if not parts and not t.dynamic:
            return None
        node = ("tuple", t.dynamic, 0, at, parts)
    else:
        padding = _padding(t)
        if padding is None:
            return None
        node = (padding[0], False, *padding[1:], [])
    nodes.append(node)
    return len(nodes) - 1


def depth(t: AbiType) -> int:
    """Steps that reach everything a type holds."""
    return 1 + max((depth(p) for p in [t.elem, *(c for _, c in t.components)] if p is not None), default=0)


def _layout_row(layout: str, inputs: list[EventInput]) -> tuple:
    nodes: list[tuple] = []
    held, indexed, at, topic = [], [], 0, 0
    for i in inputs:
        if i.indexed:
            topic += 1
            # of a value longer than a word, the topic is only the hash
            node = None if i.type.dynamic or i.type.kind in ("array", "tuple") else _add(i.type, nodes)
            if node is not None:
                indexed.append((node, topic))
        else:
            node = _add(i.type, nodes)
            if node is not None:
                held.append((node, at))
            at += 32 * i.type.head_words
    return layout, nodes, held, indexed, 1 + topic, at


# ------------------------------------------------------------------ the walk

_ITEM = "STRUCT<node: INT, pos: BIGINT, base: BIGINT, fault: INT>"
_NOTHING = f"CAST(array() AS ARRAY<{_ITEM}>)"


def _item(node: str, pos: str, base: str) -> str:
    return f"named_struct('node', {node}, 'pos', CAST({pos} AS BIGINT), 'base', CAST({base} AS BIGINT), 'fault', CAST(NULL AS INT))"


def _fault(rank: int | str) -> str:
    return f"array(named_struct('node', CAST(NULL AS INT), 'pos', CAST(NULL AS BIGINT), 'base', CAST(NULL AS BIGINT), 'fault', {rank}))"


def let(name: str, value: str, body: str) -> str:
    """`body` with `value`, computed once, under `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _padded(t: str, w: str) -> str:
    """Whether word `w` is padded as its type node `t` demands."""
    zeros = f"(TRIM(BOTH '0' FROM substring({w}, {t}.low, {t}.size)) = '')"
    return (
        f"coalesce(CASE {t}.kind WHEN 'zeros' THEN {zeros} WHEN 'bool' THEN {zeros} AND substring({w}, 64, 1) IN ('0', '1') "
        f"ELSE ({zeros} AND substring({w}, {t}.size + 1, 1) < '8') OR "
        f"(TRIM(BOTH 'f' FROM substring({w}, 1, {t}.size)) = '' AND substring({w}, {t}.size + 1, 1) >= '8') END, false)"
    )


def _elements(count: str, start: str) -> str:
    """Items of an array's elements; array_repeat, as a sequence would count down to an empty range."""
    item = _item("get(t.parts, 0).node", f"{start} + CAST(i AS BIGINT) * t.size", start)
    return f"CASE WHEN size(t.parts) = 0 THEN {_NOTHING} ELSE transform(array_repeat(0, CAST({count} AS INT)), (z, i) -> {item}) END"


def _parts(start: str, base: str) -> str:
    return f"transform(t.parts, p -> {_item('p.node', f'{start} + p.at', base)})"


def _text() -> str:
    """Check a string or bytes at `s`, whose first word `w` is its length."""
    padded = "((n + 31) div 32) * 32"
    raw = "substring(__data_bin, CAST(s + 33 AS INT), CAST(n AS INT))"
    rest = f"substring({BIN}, CAST(s + 33 + n AS INT), CAST({padded} - n AS INT))"
    faults = (
        f"CASE WHEN NOT coalesce({small_ok('w')} AND s + 32 + {padded} <= {DLEN}, false) THEN {_fault(_OFFSET)} "
        f"WHEN TRIM(BOTH '0' FROM hex({rest})) != '' THEN {_fault(_PADDING)} "
        f"WHEN t.kind = 'string' AND NOT is_valid_utf8(CAST({raw} AS STRING)) THEN {_fault(_UTF8)} ELSE {_NOTHING} END"
    )
    return let("n", small("w"), faults)


def _behind_offset() -> str:
    """What a dynamic value of type `t` holds that starts at `s`."""
    room = f"({DLEN} - s - 32) div greatest(t.size, 1)"
    array = f"CASE WHEN coalesce({small_ok('w')} AND {DLEN} >= s + 32 AND {small('w')} <= {room}, false) THEN {_elements(small('w'), '(s + 32)')} ELSE {_fault(_OFFSET)} END"
    fixed = f"CASE WHEN coalesce({DLEN} >= s AND t.low <= ({DLEN} - s) div greatest(t.size, 1), false) THEN {_elements('t.low', 's')} ELSE {_fault(_OFFSET)} END"
    whole = f"CASE WHEN coalesce(s + t.size <= {DLEN}, false) THEN {_parts('s', 's')} ELSE {_fault(_OFFSET)} END"
    kinds = f"CASE t.kind WHEN 'array' THEN {array} WHEN 'fixed' THEN {fixed} WHEN 'tuple' THEN {whole} ELSE {_text()} END"
    return let("w", word("s"), kinds)


def _step() -> str:
    """What an item `x` holds, or the fault that it is."""
    inline = (
        f"CASE t.kind WHEN 'tuple' THEN {_parts('x.pos', 'x.base')} WHEN 'fixed' THEN {_elements('t.low', 'x.pos')} "
        f"ELSE {let('w', word('x.pos'), f'CASE WHEN {_padded("t", "w")} THEN {_NOTHING} ELSE {_fault(_PADDING)} END')} END"
    )
    offset = let("o", word("x.pos"), f"CASE WHEN coalesce({small_ok('o')}, false) THEN {let('s', f'x.base + {small("o")}', _behind_offset())} ELSE {_fault(_OFFSET)} END")
    known = let("t", "get(__nodes, x.node)", f"CASE WHEN t.dynamic THEN {offset} ELSE {inline} END")
    return f"CASE WHEN x.fault IS NOT NULL THEN array(x) ELSE {known} END"


def with_reasons(df: DataFrame, layouts: dict[str, list[EventInput]], out: str = "reason") -> DataFrame:
    """Add the first misfit reason of every log under its own layout, or null.

    `layouts` gives each layout's inputs.  A log whose layout isn't among them
    has no reason.
    """
    rows = [_layout_row(layout, inputs) for layout, inputs in sorted(layouts.items())]
    steps = max((depth(i.type) for inputs in layouts.values() for i in inputs if not i.indexed), default=0)
    known = df.sparkSession.createDataFrame(rows, _SCHEMA)
    columns = df.columns
    df = df.join(F.broadcast(known) if len(rows) <= BROADCAST_ROWS else known, "layout", "left")
    early = (
        f"CASE WHEN __nodes IS NULL THEN NULL "
        f"WHEN NOT (coalesce(data RLIKE '{DATA_HEX}', false) AND coalesce(forall(topics, t -> t RLIKE '{_TOPIC_HEX}'), false)) THEN 1 "
        f"WHEN size(topics) != __topics THEN 2 WHEN coalesce({DLEN} < __head, true) THEN 3 END"
    )
    first = f"transform(__inputs, p -> {_item('p.node', 'p.at', '0')})"
    df = df.withColumn("__early", F.expr(early))
    df = df.withColumn("__held", F.expr(f"CASE WHEN __nodes IS NULL OR __early IS NOT NULL THEN {_NOTHING} ELSE {first} END"))
    for _ in range(steps):
        df = df.withColumn("__held", F.expr(f"flatten(transform(__held, x -> {_step()}))"))
    topic = let("t", "get(__nodes, p.node)", _padded("t", "substring(lower(get(topics, p.at)), 3, 64)"))
    rank = f"least(__early, array_min(transform(__held, x -> x.fault)), CASE WHEN NOT forall(__indexed, p -> {topic}) THEN {_PADDING} END)"
    names = "array(" + ", ".join(f"'{r}'" for r in REASONS) + ")"
    return df.select(*columns, F.expr(f"get({names}, {rank} - 1)").alias(out))
