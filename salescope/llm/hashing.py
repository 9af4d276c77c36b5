"""Word and shingle hashes of whole texts as array operations.

A word's hash is a polynomial over its bytes modulo 2^64, taken from running
sums, so a block of texts is hashed without a loop over words. A final mixing
step spreads the values over all 64 bits.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: One odd pseudo-random value for each byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[str, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base (or of its inverse) modulo 2^64."""
    name = "inverse" if inverse else "base"
    have = _powers.get(name)
    if have is None or len(have) < n:
        step = np.full(max(n, 1 << 16), INVERSE if inverse else BASE)
        step[0] = 1
        have = np.cumprod(step, dtype=np.uint64)
        if n <= 1 << 23:
            _powers[name] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values: a bijection, so different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums whose differences hash any stretch of ``data``; entry 0 is zero."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=out[1:])
    return out


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end), equal for equal bytes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin (one entry more than texts).

    Words are runs of bytes other than ASCII white space.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    first_byte = np.cumsum([0] + [len(t) + 1 for t in texts])
    return stretch_hashes(running_sums(data), starts, ends), np.searchsorted(starts, first_byte)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; the whole sequence as one when it is shorter; none without words."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    out = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[i : len(words) - width + 1 + i])
    return out if width == size else mix(out + np.uint64(width))
