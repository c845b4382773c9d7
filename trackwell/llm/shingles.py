"""Hashes of word windows, computed for whole texts with numpy."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

WORD_CACHE_SIZE = 400_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LETTERS = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64)


def stable_hash(word: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def word_codes(text: str | None) -> np.ndarray:
    """One hash for each lower-case word of a text, in order."""
    return codes_of(" ".join((text or "").lower().split()).encode("utf-8", "surrogatepass"))


def codes_of(words: bytes) -> np.ndarray:
    """One hash for each of the ``words``, with one space between them: its bytes' random numbers times powers of their place."""
    if not words:
        return np.zeros(0, np.uint64)
    letters = np.frombuffer(words + b" ", np.uint8)
    ends = np.flatnonzero(letters == ord(" ")) + 1
    starts = np.r_[0, ends[:-1]]
    lengths = ends - starts
    places = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), _STEP))
    return mixed(np.add.reduceat(_LETTERS[letters] * powers[places], starts))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(27))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` neighbouring codes, in order."""
    hashes = np.zeros(max(len(codes) - size + 1, 0), np.uint64)
    for at in range(size):
        hashes = hashes * _STEP + codes[at:at + len(hashes)]
    return mixed(hashes)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` lower-case words; of all words together if there are fewer."""
    codes = word_codes(text)
    return window_hashes(codes, min(size, len(codes)) or 1)
