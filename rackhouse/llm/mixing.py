"""Vectorised 64-bit hashing for numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

MOST_HELD = 300_000   # word hashes remembered by a process
LONGEST_HELD = 64     # bytes of the longest word that is remembered


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-spread unsigned 64-bit hashes of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = values.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def unit(hashes: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 up to 1."""
    return (hashes >> np.uint64(11)).astype(np.float64) * 2.0**-53


class WordHashes(dict):
    """Stable signed 64-bit hashes of words (bytes); short ones are remembered while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(xxhash.xxh3_64_digest(word), signed=True)
        if len(word) <= LONGEST_HELD:
            if len(self) >= MOST_HELD:
                self.clear()
            self[word] = value
        return value
