"""EIP-55 mixed-case address checksums as a vectorised pandas UDF.

EIP-55: hash the 40 lower-case hex digits (as ASCII text) with Keccak-256 and
upper-case the letter at position i when hex digit i of the hash is 8 or more.
Text that is not '0x' (either case of x) plus 40 hex digits maps to null.
Each Arrow batch hashes only its distinct addresses.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from abiflow.functions.keccak import keccak256_many
from abiflow.session import ship_package

_ADDRESS = re.compile(r"^0[xX][0-9a-fA-F]{40}$")


def checksum_many(values: list[str | None]) -> list[str | None]:
    """EIP-55 forms of a list of address texts (None for invalid text)."""
    digits = []
    positions = []
    for i, v in enumerate(values):
        if isinstance(v, str) and _ADDRESS.match(v):
            digits.append(v[2:].lower())
            positions.append(i)
    out: list[str | None] = [None] * len(values)
    if not digits:
        return out
    hashes = keccak256_many([d.encode("ascii") for d in digits])
    chars = np.frombuffer("".join(digits).encode("ascii"), dtype=np.uint8).reshape(-1, 40).copy()
    hb = np.frombuffer(b"".join(hashes), dtype=np.uint8).reshape(-1, 32)[:, :20]
    nibbles = np.empty((len(digits), 40), dtype=np.uint8)
    nibbles[:, 0::2] = hb >> 4
    nibbles[:, 1::2] = hb & 0x0F
    upper = (nibbles >= 8) & (chars >= ord("a"))
    chars[upper] -= 32
    text = chars.tobytes().decode("ascii")
    for k, i in enumerate(positions):
        out[i] = "0x" + text[40 * k : 40 * k + 40]
    return out


@F.pandas_udf(T.StringType())
def _checksum_udf(s: pd.Series) -> pd.Series:
    uniq = pd.unique(s)
    mapped = dict(zip(uniq, checksum_many(list(uniq))))
    return s.map(mapped)


def checksum_address(col: Column | str) -> Column:
    """EIP-55 checksum case of an address column; null for invalid text."""
    c = F.col(col) if isinstance(col, str) else col
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return _checksum_udf(c)
