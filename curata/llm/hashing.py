"""Polynomial prefix hashes of byte strings (modulo 2**64), for hashes of any substring at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 1 << 16
_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables(x: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``x`` up to 2**16, and of x**(2**16): a product of two gives any power below 2**32."""
    if x not in _TABLES:
        steps = np.full((2, _STEP), [[x], [pow(x, _STEP, 1 << 64)]], np.uint64)
        steps[:, 0] = 1
        _TABLES[x] = tuple(np.cumprod(steps, axis=1, dtype=np.uint64))
    return _TABLES[x]


def first_powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base."""
    low, high = _tables(_BASE)
    return np.multiply.outer(high[:-(-n // _STEP)], low[:min(n, _STEP)]).ravel()[:n]


def inverse_powers(at: np.ndarray) -> np.ndarray:
    """The powers ``at`` of the base's inverse."""
    low, high = _tables(_INVERSE)
    return low[at & (_STEP - 1)] * high[at >> 16]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of a byte array; one more value than there are bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * first_powers(len(data)), dtype=np.uint64, out=out[1:])
    return out


def substring_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end); equal substrings have equal hashes wherever they lie."""
    return mix((prefix[end] - prefix[start]) * inverse_powers(start) + (end - start).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and the offset of each row (null: empty)."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]
