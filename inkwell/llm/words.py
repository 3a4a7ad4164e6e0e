"""Hashes of the words of a text and of runs of words, computed on whole arrays."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
# Words are runs of bytes other than these: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A random 64-bit number for each byte value, weighed by powers of an odd base.
CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
BASE = 0xD6E8FEB86659FD93
BLOCK = 1 << 18
_powers: dict[str, np.ndarray] = {}


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to ``size``."""
    if len(_powers.get("up", ())) < size:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(size, BLOCK + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a text in UTF-8, in order."""
    codes, found, start = np.frombuffer(data, np.uint8), [], 0
    while start < len(codes):
        end = start + BLOCK
        if end < len(codes):  # a block ends with a space; a longer word makes a longer block
            inside = np.flatnonzero(SPACE[codes[start:end]])
            while not len(inside) and end < len(codes):
                inside = np.flatnonzero(SPACE[codes[end:end + BLOCK]]) + end - start
                end += BLOCK
            end = start + int(inside[-1]) + 1 if len(inside) else len(codes)
        part = codes[start:end]
        start = end
        edges = np.flatnonzero(np.diff(SPACE[part], prepend=True, append=True))
        up, down = _power(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(CODES[part] * up[:len(part)], out=sums[1:])
        found.append((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]])
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def combined(parts: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for the hashes at each place of ``parts``; sequences that differ in one part never share it."""
    found = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        found = (found ^ part) * MIX
        found ^= found >> np.uint64(31)
    return found


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for every ``size`` consecutive hashes."""
    n = max(0, len(hashes) - size + 1)
    return combined([hashes[k:k + n] for k in range(size)]) if size else np.zeros(n, np.uint64)
