"""Vectorised word finding and hashing on the UTF-8 bytes of Arrow string columns.

Operators that look at every word of a corpus cannot afford a Python object per word.  The helpers here
work on the contiguous text buffer of an Arrow column with numpy: a byte class table says which bytes
belong to words, and every word gets a 64-bit hash of its bytes.  Texts are handled in slices of some
megabytes, so memory does not depend on the size of a batch; a single longer text forms its own slice.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1 << 16

_FIRST, _SECOND, _THIRD = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)

#: Lower-cases A-Z and leaves every other byte, so multi-byte characters stay whole.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words between white space: all but the space and tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of lower-case letters, digits and every character outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _SECOND
    x = (x ^ (x >> np.uint64(27))) * _THIRD
    return x ^ (x >> np.uint64(31))


def release_memory() -> None:
    """Hand freed memory back to the system: Python workers live on between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES, slice_rows: int = SLICE_ROWS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of about ``slice_bytes``; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_bytes, side="right")) - 1)
        end = min(end, first + slice_rows, len(column))
        yield first, end, data[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end
    release_memory()


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return where words start and end, and per text the index of its first word (one more entry at the end)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside[1:].copy()
    cuts = offsets[(offsets > 0) & (offsets <= len(data))] - 1
    after[cuts] = False
    ends = np.flatnonzero(inside[:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray(len(data) + 1, dtype=np.uint64, buffer=padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) * _FIRST)
    rows, at, left = slice(None), starts, lengths
    while len(at):
        hashes[rows] = mix((hashes[rows] * _FIRST) ^ (eights[at] & _LOW_BYTES[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def hash_runs(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive words within a text; a text with fewer words is one run.

    ``first`` holds per text the index of its first word.  Returns the hashes and, per text, the index of
    its first run.  A text without words has no run.
    """
    counts = np.diff(first)
    runs = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    first_run = np.concatenate([[0], np.cumsum(runs)])
    total = int(first_run[-1])
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(total) - first_run[text] + first[:-1][text]
    lengths = np.minimum(counts, width)[text]
    hashes = lengths.astype(np.uint64)
    short = bool(len(lengths)) and int(lengths.min()) < width
    for k in range(width):
        step = mix((hashes * _FIRST) ^ words[np.minimum(at + k, len(words) - 1)]) if total else hashes
        hashes = np.where(lengths > k, step, hashes) if short else step
    return hashes, first_run
