"""Words, lines and n-grams of many texts at once, as numpy arrays over UTF-8 bytes.

Separators are ASCII characters, so a text can be cut on its UTF-8 bytes
without decoding it.  Words are told apart by 64-bit polynomial hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled whole, alone.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_random = np.random.default_rng(20230711)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)

SPACE = b" \t\n\x0b\x0c\r"


def separated_by(separators: bytes) -> np.ndarray:
    """Byte values for `words`: zero for separators, odd numbers otherwise."""
    table = _BYTE_VALUES.copy()
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


def alphanumeric() -> np.ndarray:
    """Byte values for words of ASCII letters (either case), digits and non-ASCII characters."""
    keep = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
    table = separated_by(bytes(c for c in range(256) if c not in keep))
    table[0x41:0x5B] = table[0x61:0x7B]
    return table


@dataclass
class Texts:
    """Concatenated UTF-8 texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count (or sum the weights of) things by the text that owns them."""
        return np.bincount(owner, weights, minlength=len(self)).astype(np.int64)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass
class Words:
    """Words in text order: the owning text, byte range and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def as_texts(column: pa.Array) -> Texts:
    """View a string column as bytes; null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(ends):
        ends = np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(whole[ends[0] : ends[-1]], ends - ends[0])


def slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches so that each piece holds about `limit` bytes of text."""
    for batch in batches:
        if not len(batch):
            continue
        ends = as_texts(batch.column(column)).offsets
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            piece = batch.slice(start, stop - start)
            yield piece, as_texts(piece.column(column))
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        size = max(1024, 2 * length)
        table = np.full(size, _BASE, np.uint64)
        table[0] = 1
        _powers = np.multiply.accumulate(table)
    return _powers


def words(texts: Texts, table: np.ndarray) -> Words:
    """Maximal runs of bytes that `table` doesn't set to zero; none crosses texts."""
    value = table[texts.data]
    inside = value != 0
    bounds = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(value))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[bounds] = inside[bounds]
    closes[bounds - 1] = inside[bounds - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    held = value[inside]
    first = np.zeros(len(start), np.int64)
    np.cumsum((end - start)[:-1], out=first[1:])
    within = np.arange(len(held)) - np.repeat(first, end - start)
    power = _power_table(int((end - start).max()) + 1)
    return Words(texts.owner(start), start, end, mix(np.add.reduceat(held * power[within], first)))


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of n words of one text, in text order."""
    count = len(found.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = np.zeros(count, np.uint64)
    for k in range(n):
        rolled = rolled * _BASE + found.hash[k : k + count]
    first = np.flatnonzero(found.text[:count] == found.text[n - 1 :])
    return first, mix(rolled[first])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def covered(first: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` positions lie in a run of `length` that starts at one of `first`."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.subtract.at(change, np.minimum(first + length, size), 1)
    return np.cumsum(change[:-1]) > 0
