"""Word, shingle and window hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``. Every hash has 64 bits, so two
different word sequences are taken for equal with a chance of about 5e-20 a pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once. It bounds a task's memory to about forty times this.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; different inputs stay different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes lie between words."""
    return _SPACE[data]


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self.pair = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, dtype=np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            self.tables = []
            for base in self.pair:
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                self.tables.append(np.multiply.accumulate(steps))
        return self.tables


_BYTES = _Powers(_BASE)
_WORDS = _Powers(_STEP)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, the same wherever the run stands."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def release_memory() -> None:
    """Give memory that is no longer used back to the system. A Python worker outlives its tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``limit`` bytes each, one row at least. Memory that earlier
    columns took is given back at the end."""
    offsets = _offsets(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last
    release_memory()


def _offsets(column: pa.Array) -> np.ndarray:
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if large else np.int32
    raw = np.frombuffer(column.buffers()[1], dtype=kind)
    return raw[column.offset : column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each row begins (with a last end). Null: empty."""
    if column.null_count:
        column = column.fill_null("")
    offsets = _offsets(column)
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of every row: byte ``starts`` and ``ends``, 64-bit ``ids``, and for each row its
    first byte in ``offsets`` and the number of its first word in ``bounds`` (both with a last
    end)."""

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        self.data, self.offsets = text_bytes(column)
        n = len(self.data)
        space = np.ones(n + 1, dtype=bool)
        space[:n] = is_space(self.data)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.ones(n + 1, dtype=bool)
        before[1:] = space[:n]
        self.starts = np.flatnonzero(~space & (before | edge))
        self.ends = np.flatnonzero(~before & (space | edge))
        table = _BYTE_HASH[_LOWER] if lower else _BYTE_HASH
        self.ids = mix(_run_hashes(table[self.data], self.starts, self.ends, _BYTES))
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a row, and each row's first run (with a
        last end)."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        firsts = np.concatenate(([0], np.cumsum(counts)))
        starts = np.arange(firsts[-1]) + np.repeat(self.bounds[:-1] - firsts[:-1], counts)
        return mix(_run_hashes(self.ids, starts, starts + size, _WORDS)), firsts
