"""Words, lines and their hashes over whole Arrow string columns, in numpy.

Texts are handled as UTF-8 bytes.  A word is a run of bytes other than space and
the control characters TAB to CR; every byte of a multi-byte character counts as
part of a word.  A range of bytes is hashed with a polynomial over random byte
values modulo 2**64, so equal ranges hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
SLICE_BYTES = 2 << 20

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, BLOCK)
_INVERSE_POWERS = _powers(_BASE_INVERSE, BLOCK)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def byte_set(chars: str) -> np.ndarray:
    """Lookup table that marks the bytes of ASCII characters."""
    table = np.zeros(256, bool)
    table[list(chars.encode("ascii"))] = True
    return table


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of at most ``limit`` bytes, or one longer row.

    Yields the first row's position, the run's bytes, and the rows' offsets into
    them.  Null texts are empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: np.ndarray, *ranges: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Hashes of byte ranges, given as ascending starts and ascending ends.

    Works through the bytes in blocks, so wide temporary arrays stay small for
    texts of any length.
    """
    points = [p for pair in ranges for p in pair]
    prefix = [np.zeros(len(p), np.uint64) for p in points]
    carry, scale = np.uint64(0), 1
    for low in range(0, len(data), BLOCK):
        part = data[low : low + BLOCK]
        sums = np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)], dtype=np.uint64) * np.uint64(scale)
        sums += carry
        for out, at in zip(prefix, points):
            a, b = np.searchsorted(at, (low + 1, low + len(part) + 1))
            out[a:b] = sums[at[a:b] - low - 1]
        carry, scale = sums[-1], scale * pow(_BASE, BLOCK, 2**64) % 2**64
    hashes = []
    for k, (starts, ends) in enumerate(ranges):
        block_inverse = _powers(pow(_BASE_INVERSE, BLOCK, 2**64), len(data) // BLOCK + 1)
        undo = _INVERSE_POWERS[starts % BLOCK] * block_inverse[starts // BLOCK]
        hashes.append(mix((prefix[2 * k + 1] - prefix[2 * k]) * undo + (ends - starts).astype(np.uint64)))
    return hashes


def word_ranges(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it (one more at the end)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (first | ~before))
    ends = np.flatnonzero(before & (first | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def line_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines between line feeds; texts of no bytes have no line."""
    feeds = np.flatnonzero(data == 0x0A)
    full = np.flatnonzero(np.diff(offsets) > 0)
    starts = np.sort(np.concatenate((offsets[full], feeds + 1)), kind="stable")
    ends = np.sort(np.concatenate((offsets[full + 1], feeds)), kind="stable")
    return starts, ends


def window_hashes(words: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Rolling hashes of every run of n consecutive words, for ascending sizes n."""
    rolled = words.copy()
    reached = 1
    for n in sizes:
        while reached < n:
            rolled = rolled[:-1] * _WORD_STEP + words[reached:] if len(rolled) else rolled
            reached += 1
        yield n, rolled
