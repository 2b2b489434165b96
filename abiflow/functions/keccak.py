"""Keccak-256 (the original Keccak padding used by Ethereum, not SHA3-256).

Neither Spark nor the Python standard library offers it, so this module
implements the Keccak-f[1600] permutation with NumPy, vectorised over a batch
of messages: every lane operation runs on one array holding that lane for all
messages of the batch.  It serves Arrow-batched pandas UDFs (event signature
hashes, EIP-55 checksums), so hashing cost is paid per batch, not per row in
the interpreter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

RATE_BYTES = 136  # 1088-bit rate of Keccak-256
_MASK64 = (1 << 64) - 1


def _round_constants() -> list[int]:
    """The 24 iota constants, generated by the LFSR of the Keccak reference."""

    def rc_bit(t: int) -> int:
        if t % 255 == 0:
            return 1
        r = 1
        for _ in range(t % 255):
            r <<= 1
            if r & 0x100:
                r ^= 0x171  # x^8 + x^6 + x^5 + x^4 + 1
        return r & 1

    out = []
    for i in range(24):
        c = 0
        for j in range(7):
            if rc_bit(j + 7 * i):
                c |= 1 << ((1 << j) - 1)
        out.append(c)
    return out


def _rotation_offsets() -> list[int]:
    """Rho offsets r[x + 5y], from the (x, y) -> (y, 2x + 3y) walk."""
    r = [0] * 25
    x, y = 1, 0
    for t in range(24):
        r[x + 5 * y] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    return r


_RC = [np.uint64(c) for c in _round_constants()]
_ROT = _rotation_offsets()
# pi step: lane (x, y) moves to (y, 2x + 3y)
_PI_DEST = [(y + 5 * ((2 * x + 3 * y) % 5)) for y in range(5) for x in range(5)]
_PI_SRC = [0] * 25
for _src in range(25):
    _x, _y = _src % 5, _src // 5
    _PI_SRC[_y + 5 * ((2 * _x + 3 * _y) % 5)] = _src


def _rotl(v: np.ndarray, n: int) -> np.ndarray:
    if n == 0:
        return v
    return (v << np.uint64(n)) | (v >> np.uint64(64 - n))


def _permute(lanes: list[np.ndarray]) -> list[np.ndarray]:
    a = lanes
    for rc in _RC:
        c = [a[x] ^ a[x + 5] ^ a[x + 10] ^ a[x + 15] ^ a[x + 20] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rotl(c[(x + 1) % 5], 1) for x in range(5)]
        a = [a[i] ^ d[i % 5] for i in range(25)]
        b = [None] * 25
        for dst in range(25):
            src = _PI_SRC[dst]
            b[dst] = _rotl(a[src], _ROT[src])
        a = [
            b[i] ^ (~b[(i % 5 + 1) % 5 + 5 * (i // 5)] & b[(i % 5 + 2) % 5 + 5 * (i // 5)])
            for i in range(25)
        ]
        a[0] = a[0] ^ rc
    return a


def keccak256_many(messages: Sequence[bytes]) -> list[bytes]:
    """Keccak-256 digests of a batch of byte strings, in input order."""
    n = len(messages)
    out: list[bytes | None] = [None] * n
    if n == 0:
        return []
    lengths = np.fromiter((len(m) for m in messages), dtype=np.int64, count=n)
    blocks = lengths // RATE_BYTES + 1
    for nb in np.unique(blocks):
        idx = np.nonzero(blocks == nb)[0]
        width = int(nb) * RATE_BYTES
        buf = np.zeros((len(idx), width), dtype=np.uint8)
        for row, i in enumerate(idx):
            m = messages[i]
            buf[row, : len(m)] = np.frombuffer(m, dtype=np.uint8)
        rows = np.arange(len(idx))
        buf[rows, lengths[idx]] ^= 0x01
        buf[:, width - 1] ^= 0x80
        words = buf.view("<u8").reshape(len(idx), int(nb) * (RATE_BYTES // 8))
        lanes = [np.zeros(len(idx), dtype=np.uint64) for _ in range(25)]
        for blk in range(int(nb)):
            base = blk * (RATE_BYTES // 8)
            for i in range(RATE_BYTES // 8):
                lanes[i] = lanes[i] ^ words[:, base + i].astype(np.uint64)
            lanes = _permute(lanes)
        digest = np.stack(lanes[:4], axis=1).astype("<u8").view(np.uint8).reshape(len(idx), 32)
        for row, i in enumerate(idx):
            out[i] = digest[row].tobytes()
    return out


def keccak256(message: bytes) -> bytes:
    """Keccak-256 digest of one byte string."""
    return keccak256_many([message])[0]


def keccak256_hex(text: str) -> str:
    """'0x' plus the lower-case hex Keccak-256 of a text's UTF-8 bytes."""
    return "0x" + keccak256(text.encode("utf-8")).hex()
