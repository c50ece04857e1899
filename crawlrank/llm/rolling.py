"""Hashes of words and of all windows of a text, computed over whole arrays.

Texts come as one byte array with the offset of each text. Hashes are 64-bit
polynomials in an odd base over random byte values, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C13)
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: A random odd number for each byte, and 0 for white space.
BYTE_VALUES = np.random.RandomState(7).randint(1, 1 << 62, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
WORD_VALUES = np.where(SPACES, np.uint64(0), BYTE_VALUES)

#: Texts are hashed in blocks of about this many bytes.
BLOCK = 1 << 18


def text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts and the offsets of its rows; null is empty."""
    parts = [c.cast(pa.large_binary()) for c in column.chunks if len(c)]
    data, ends = [np.empty(0, np.uint8)], [np.zeros(1, np.int64)]
    for part in parts:
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        if part.buffers()[2] is not None:
            data.append(np.frombuffer(part.buffers()[2], np.uint8)[offsets[0] : offsets[-1]])
        ends.append(offsets[1:] - offsets[0] + ends[-1][-1])
    return np.concatenate(data), np.concatenate(ends)


def blocks(offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Runs of rows, each of about ``size`` bytes or a single longer text."""
    start = 0
    while start < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        yield start, (stop := max(stop, start + 1))
        start = stop


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on every other."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and row of each word of the texts."""
    space = SPACES[data]
    begins = ~space
    begins[1:] &= space[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = ~space[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts, starts
    lengths = np.diff(np.r_[starts, len(data)])
    places = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(lengths.max(), BASE)])
    hashes = np.add.reduceat(WORD_VALUES[data[starts[0] :]] * powers[places], starts - starts[0])
    return mixed(hashes), starts, np.searchsorted(offsets, starts, "right") - 1


def grams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` values, put together from runs of doubling length."""
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, run, size = np.zeros(n, np.uint64), 0, values, 1
    while True:
        if length & size:
            out = out * np.uint64(pow(int(BASE), size, 1 << 64)) + run[done : done + n]
            done += size
        if done == length:
            return mixed(out)
        run = run[: len(run) - size] * np.uint64(pow(int(BASE), size, 1 << 64)) + run[size:]
        size *= 2


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    extra = width - size
    return np.minimum(values[: len(values) - extra], values[extra:]) if extra else values


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``length`` from one of ``starts``."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:-1]) > 0


def cut_texts(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The texts with only the bytes to keep."""
    ends = np.r_[0, np.cumsum(keep)][offsets]
    texts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep])]
    )
    return texts.cast(pa.binary())
