"""Vectorised 64-bit hashes of many spans of one text."""

from __future__ import annotations

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(BASE, -1, 2**64)
_BYTE = np.random.default_rng(7).integers(1, 2**64 - 1, 256, np.uint64)
_powers: dict[int, np.ndarray] = {}


def power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; kept, and doubled as texts get longer."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(1 << 16, 1 << n.bit_length()), base, U)
        held[0] = 1
        _powers[base] = held = np.multiply.accumulate(held)
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial sums of all prefixes of a byte array, from which any span's hash follows."""
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(_BYTE[data] * power(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal spans have equal hashes, wherever they stand."""
    return mix((sums[ends] - sums[starts]) * power(_UNBASE, len(sums))[starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """The rolling hash of every window of ``width`` bytes."""
    n = len(sums) - width
    return mix((sums[width:] - sums[:n]) * power(_UNBASE, n)) if n > 0 else np.empty(0, U)
