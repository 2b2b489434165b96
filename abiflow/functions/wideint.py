"""Exact 256-bit integers with native Spark expressions.

Spark decimals stop at 38 digits and ``conv`` at 64 bits, while ABI integers
reach 2^256 - 1 (78 digits).  Values are carried as little-endian base-10^8
digits:

* a 64-digit hex word is cut into four 64-bit pieces (``conv``, skipped for
  all-zero pieces, the common case for amounts) and each piece into two
  32-bit limbs; each limb times the base-10^8 digits of its weight 2^(32 j)
  is summed per digit position in 64-bit arithmetic (no product or sum can
  overflow), and a carry chain normalises the digits;
* decimal text is cut into 8-character chunks;
* sums aggregate each digit position as a decimal and normalise afterwards,
  so group sums never overflow however many rows a group holds.

Column expressions have no let-binding, so a carry chain written as one
expression repeats every earlier step.  Scalar conversions are therefore
DataFrame transforms: one short projection per carry step, each reading the
previous step's column, all fused into one whole-stage-codegen stage.  Array
elements, which only a lambda can reach, use a compact ``aggregate`` form.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = 10**8
WIDTH = 8  # decimal digits per base-10^8 digit
DIGITS = 10  # 10 * 8 = 80 decimal digits hold any 256-bit value
SUM_DIGITS = 13  # room for sums of up to 10^24 values of 2^256
_LIMBS = 8  # 32-bit limbs of a 256-bit word
_ZERO16 = "0" * 16


def _base_digits(value: int, count: int) -> list[int]:
    out = []
    for _ in range(count):
        out.append(value % BASE)
        value //= BASE
    return out


_WEIGHTS = [_base_digits(1 << (32 * j), DIGITS) for j in range(_LIMBS)]


def _strip_zeros(padded: Column) -> Column:
    return F.regexp_replace(padded, "^0+(?!$)", "")


def text_digits(text: Column, count: int = DIGITS) -> list[Column]:
    """Base-10^8 digits of non-negative base-10 text (at most 8 * count digits)."""
    width = WIDTH * count
    padded = F.lpad(text, width, "0")
    return [
        F.substring(padded, width - WIDTH * (k + 1) + 1, WIDTH).cast("long") for k in range(count)
    ]


def sum_digit_aggs(text: Column, prefix: str, count: int = DIGITS) -> list[Column]:
    """Aggregates summing each base-10^8 digit of non-negative text exactly."""
    return [
        F.sum(d.cast("decimal(20,0)")).alias(f"{prefix}{k}")
        for k, d in enumerate(text_digits(text, count))
    ]


def with_normalized_sums(
    df: DataFrame, prefix: str, count: int = DIGITS, out_count: int = SUM_DIGITS
) -> DataFrame:
    """Turn aggregated digit sums {prefix}0.. into normalised long digits.

    Replaces the columns {prefix}0..{prefix}{out_count-1} in place; sums of
    non-negative values only.
    """
    big = F.lit(BASE).cast("decimal(9,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    tag = uuid.uuid4().hex[:6]
    for k in range(out_count):
        s = F.coalesce(F.col(f"{prefix}{k}"), zero) if k < count else zero
        if k > 0:
            prev = F.col(f"__n{tag}{k - 1}")
            s = s + ((prev - F.pmod(prev, big)) / big).cast("decimal(38,0)")
        df = df.withColumn(f"__n{tag}{k}", s.cast("decimal(38,0)"))
    df = df.withColumns(
        {f"{prefix}{k}": F.pmod(F.col(f"__n{tag}{k}"), big).cast("long") for k in range(out_count)}
    )
    return df.drop(*[f"__n{tag}{k}" for k in range(out_count)])


def digits_text(prefix: str, count: int = SUM_DIGITS) -> Column:
    """Base-10 text of normalised digit columns {prefix}0..{prefix}{count-1}."""
    parts = [
        F.lpad(F.col(f"{prefix}{k}").cast("string"), WIDTH, "0") for k in reversed(range(count))
    ]
    return _strip_zeros(F.concat(*parts))


def digits_key(prefix: str, count: int = SUM_DIGITS) -> Column:
    """Fixed-width zero-padded text whose order is the numeric order."""
    return F.concat(
        *[F.lpad(F.col(f"{prefix}{k}").cast("string"), WIDTH, "0") for k in reversed(range(count))]
    )


def with_difference(
    df: DataFrame, a: str, b: str, out: str, count: int = SUM_DIGITS
) -> DataFrame:
    """Add text column `out` = a - b for normalised digit columns a*, b*."""
    tag = uuid.uuid4().hex[:6]
    df = df.withColumn(f"__d{tag}neg", digits_key(a, count) < digits_key(b, count))
    neg = F.col(f"__d{tag}neg")
    df = df.withColumns(
        {
            f"__d{tag}x{k}": F.when(neg, F.col(f"{b}{k}")).otherwise(F.col(f"{a}{k}"))
            - F.when(neg, F.col(f"{a}{k}")).otherwise(F.col(f"{b}{k}"))
            for k in range(count)
        }
    )
    for k in range(count):
        s = F.col(f"__d{tag}x{k}")
        if k > 0:
            s = s - F.when(F.col(f"__d{tag}t{k - 1}") < 0, F.lit(1)).otherwise(F.lit(0))
        df = df.withColumn(f"__d{tag}t{k}", s)
    parts = [
        F.lpad(F.pmod(F.col(f"__d{tag}t{k}"), F.lit(BASE)).cast("string"), WIDTH, "0")
        for k in reversed(range(count))
    ]
    text = _strip_zeros(F.concat(*parts))
    df = df.withColumn(out, F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), text))
    return df.drop(*[c for c in df.columns if c.startswith(f"__d{tag}")])


# ---------------------------------------------------------------- SQL text forms
#
# Conversions written as Spark SQL text, so that a whole conversion is one
# expression handed to the JVM at once rather than hundreds of Column calls.


def _piece_sql(h: str, p: int) -> str:
    text = f"substring({h}, {64 - 16 * (p + 1) + 1}, 16)"
    return f"CASE WHEN {text} = '{_ZERO16}' THEN CAST(0 AS BIGINT) ELSE CAST(conv({text}, 16, -10) AS BIGINT) END"


def _split_sql(piece: str, half: int) -> str:
    return f"({piece} & 4294967295)" if half == 0 else f"shiftrightunsigned({piece}, 32)"


def _neg_sql(h: str) -> str:
    return f"(substring({h}, 1, 1) IN ('8','9','a','b','c','d','e','f'))"


def with_integer_text_sql(df: DataFrame, specs: dict[str, tuple[str, bool]]) -> DataFrame:
    """Add base-10 text columns for 64-digit lower-case hex words, one projection per step.

    specs maps an output column to (SQL of the hex word, signed).  Signed words
    are two's complement; a null word gives null.
    """
    if not specs:
        return df
    tag = uuid.uuid4().hex[:6]
    names = list(specs)
    step = {}
    for i, name in enumerate(names):
        h, signed = specs[name]
        if signed:
            step[f"__w{tag}n{i}"] = F.expr(_neg_sql(h))
            step[f"__w{tag}h{i}"] = F.expr(
                f"CASE WHEN {_neg_sql(h)} THEN translate({h}, '0123456789abcdef', 'fedcba9876543210') ELSE {h} END"
            )
        else:
            step[f"__w{tag}n{i}"] = F.lit(False)
            step[f"__w{tag}h{i}"] = F.expr(h)
    df = df.withColumns(step)
    df = df.withColumns(
        {f"__w{tag}p{i}_{p}": F.expr(_piece_sql(f"`__w{tag}h{i}`", p)) for i in range(len(names)) for p in range(4)}
    )
    df = df.withColumns(
        {
            f"__w{tag}l{i}_{j}": F.expr(_split_sql(f"`__w{tag}p{i}_{j // 2}`", j % 2))
            for i in range(len(names))
            for j in range(_LIMBS)
        }
    )
    raw = {}
    for i in range(len(names)):
        for k in range(DIGITS):
            terms = [f"`__w{tag}l{i}_{j}` * {_WEIGHTS[j][k]}" for j in range(_LIMBS) if _WEIGHTS[j][k]]
            if k == 0:
                terms.append(f"CASE WHEN `__w{tag}n{i}` THEN 1 ELSE 0 END")
            raw[f"__w{tag}s{i}_{k}"] = F.expr(" + ".join(terms) if terms else "CAST(0 AS BIGINT)")
    df = df.withColumns(raw)
    for k in range(DIGITS):
        cols = {}
        for i in range(len(names)):
            s = f"`__w{tag}s{i}_{k}`"
            if k > 0:
                s += f" + (`__w{tag}t{i}_{k - 1}` div {BASE})"
            cols[f"__w{tag}t{i}_{k}"] = F.expr(s)
        df = df.withColumns(cols)
    out = {}
    for i, name in enumerate(names):
        digits = ", ".join(
            f"lpad(CAST(pmod(`__w{tag}t{i}_{k}`, {BASE}) AS STRING), {WIDTH}, '0')" for k in reversed(range(DIGITS))
        )
        sign = f"CASE WHEN `__w{tag}n{i}` THEN '-' ELSE '' END"
        out[name] = F.expr(
            f"CASE WHEN `__w{tag}h{i}` IS NULL THEN NULL ELSE concat({sign}, regexp_replace(concat({digits}), '^0+(?!$)', '')) END"
        )
    df = df.withColumns(out)
    return df.drop(*[c for c in df.columns if c.startswith(f"__w{tag}")])


def integer_text_sql(hex64: str, signed: bool) -> str:
    """Compact (interpreted) SQL form of the hex-to-text conversion, for lambdas."""
    weights = "array(" + ", ".join(
        "array(" + ", ".join(f"CAST({w} AS BIGINT)" for w in row) + ")" for row in _WEIGHTS
    ) + ")"
    if signed:
        prep = f"named_struct('n', {_neg_sql('hw')}, 'h', CASE WHEN {_neg_sql('hw')} THEN translate(hw, '0123456789abcdef', 'fedcba9876543210') ELSE hw END)"
    else:
        prep = "named_struct('n', false, 'h', hw)"
    limbs = "array(" + ", ".join(_split_sql(_piece_sql("hp.h", j // 2), j % 2) for j in range(_LIMBS)) + ")"
    fold = (
        f"aggregate(sequence(0, {DIGITS - 1}), named_struct('c', CAST(0 AS BIGINT), 'ds', CAST(array() AS ARRAY<BIGINT>)), "
        f"(acc, k) -> transform(array(aggregate(sequence(0, {_LIMBS - 1}), CAST(0 AS BIGINT), "
        f"(a, j) -> a + hl[j] * {weights}[j][k]) + acc.c + CASE WHEN k = 0 AND hp.n THEN 1 ELSE 0 END), "
        f"t -> named_struct('c', t div {BASE}, 'ds', concat(acc.ds, array(pmod(t, {BASE})))))[0])"
    )
    text = (
        f"concat(CASE WHEN hp.n THEN '-' ELSE '' END, regexp_replace(array_join(transform(reverse({fold}.ds), "
        f"d -> lpad(CAST(d AS STRING), {WIDTH}, '0')), ''), '^0+(?!$)', ''))"
    )
    body = f"transform(array({limbs}), hl -> {text})[0]"
    return (
        f"CASE WHEN {hex64} IS NULL THEN NULL ELSE "
        f"transform(array({hex64}), hw -> transform(array({prep}), hp -> {body})[0])[0] END"
    )
