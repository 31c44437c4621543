"""Whole columns of texts as flat numpy arrays, so that a task works on millions of bytes or words per call.

A text column of an Arrow table is one byte buffer plus offsets. The helpers here find words in it, hash them and
hash every run of a fixed number of symbols, without making a Python object for any text.
"""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

_BASE = 0x9E3779B97F4A7C15 | 1
_LONG_WORD = 48
#: Space and the control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def flat(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets of the texts in them; a null counts as an empty text."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = array.cast(pa.large_binary()).fill_null(b"")
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without white space) and, for each text, where its words begin."""
    n = len(data)
    space = SPACE[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    filled = np.flatnonzero(np.diff(offsets))
    before[offsets[filled]] = True
    after[offsets[filled + 1] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    lengths = ends - starts
    hashes = lengths.astype(np.uint64)
    base = np.uint64(_BASE)
    active = np.flatnonzero(lengths <= _LONG_WORD)
    for j in range(_LONG_WORD):
        active = active[lengths[active] > j]
        if not len(active):
            break
        hashes[active] = hashes[active] * base + data[starts[active] + j]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return mix(hashes)


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``width`` symbols.

    The polynomial hash of a run is put together from runs whose lengths are powers of two, so a width of 200 takes
    eight passes over the array.
    """
    count = len(symbols) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    block, size, done, out = symbols.astype(np.uint64), 1, 0, None
    while True:
        if width & size:
            part = block[done : done + count]
            out = part if out is None else out * np.uint64(pow(_BASE, size, 1 << 64)) + part
            done += size
        if size * 2 > width:
            return mix(out)
        block = block[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + block[size:]
        size *= 2


_kept: dict = {}


def kept(make: Callable, *settings):
    """What ``make(*settings)`` gives, kept in this Python worker for further tasks of the same kind.

    ``giving_back`` lets it go when a task of another kind begins, so models of finished stages take no memory.
    """
    if _kept.get("model", (None,))[0] != (make, settings):
        _kept["model"] = None, None  # before another one is made
        _kept["model"] = (make, settings), make(*settings)
    return _kept["model"][1]


def _begin(task: Callable) -> None:
    if _kept.get("task") != task.__qualname__:
        _kept.clear()
        _kept["task"] = task.__qualname__


def _give_back_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def giving_back(task: Callable) -> Callable:
    """Make a function for ``mapInArrow`` or ``applyInArrow`` hand its freed memory back to the system when it ends.

    Spark keeps Python workers for later tasks. Without this, an idle worker holds on to the arrays of its last task
    while the executor needs the memory for other stages.
    """
    if inspect.isgeneratorfunction(task):
        def run(batches):
            _begin(task)
            yield from task(batches)
            _give_back_memory()
    else:
        def run(*groups):
            _begin(task)
            result = task(*groups)
            _give_back_memory()
            return result
    functools.update_wrapper(run, task)
    run.__signature__ = inspect.signature(task)  # Spark tells by the number of parameters whether to pass the key
    return run


def in_parts(table: pa.Table | pa.RecordBatch, text_col: str, most_bytes: int = 4 << 20):
    """Cut a table into runs of rows with about ``most_bytes`` of text each, to bound a task's memory."""
    _, offsets = flat(table[text_col])
    row = 0
    while row < len(table):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield table.slice(row, end - row)
        row = end
