"""Word and n-gram hashing over whole byte buffers, vectorised with NumPy.

A word's hash is a polynomial over its bytes. Prefix sums give the polynomial of
every word of a buffer in a few array passes, whatever the number of words. The
same trick over word hashes gives the hash of any run of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: ``bytes.translate`` table: A-Z become a-z, ASCII other than letters and digits a space.
PLAIN_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256))

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes that are hashed at once; a longer word is hashed whole.
_PART = 1 << 18
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values, so that their order looks random."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[starts[i]:ends[i]]`` for every i; equal runs have equal hashes."""
    size = len(values)
    if len(_powers[0]) < size:
        length = 1 << (size - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(length, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * _powers[0][:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][np.minimum(starts, size - 1)])


class Words:
    """The words of some lines. ``text`` holds at least one word a line, with one space
    between words and one line break between lines."""

    def __init__(self, text: bytes):
        self.text = text
        raw = np.frombuffer(text, np.uint8)
        breaks = np.flatnonzero((raw == 32) | (raw == 10))  # other control characters belong to words
        self.starts = np.concatenate(([0], breaks + 1))
        self.ends = np.concatenate((breaks, [len(raw)]))
        self.line = np.concatenate(([0], np.cumsum(raw[breaks] == 10)))
        self.first_word = np.searchsorted(self.line, np.arange(self.line[-1] + 1))
        self.hashes = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):  # in parts, since the sums need 8 bytes and more for each byte
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + _PART, "right")))
            self.hashes[at:to] = run_hashes(_SYMBOLS[raw[begin:self.ends[to - 1]]], self.starts[at:to] - begin, self.ends[at:to] - begin)
            at = to

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``length`` words inside one line."""
        last = len(self.starts) - length + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.line[:last] == self.line[length - 1:])
        return at, run_hashes(self.hashes, at, at + length)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, by doubling."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[:-step], out[step:])
        covered += step
    return out


def in_portions(rows: Iterable[tuple], size_of, limit: int = 2 << 20) -> Iterator[list[tuple]]:
    """Rows in lists of about ``limit`` bytes; a larger row is a list of its own."""
    held, total = [], 0
    for row in rows:
        size = size_of(row)
        if held and total + size > limit:
            yield held
            held, total = [], 0
        held.append(row)
        total += size
    if held:
        yield held
