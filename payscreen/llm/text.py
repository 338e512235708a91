"""Vectorised views of text columns: words and word shingles as 64-bit hashes.

Arrow hands a batch of texts over as one byte buffer with offsets. The helpers here
work on that buffer in slices of a few megabytes, so memory stays bounded whatever the
batch size, and no Python object is made per word.

Words are maximal runs of bytes other than ASCII white space, with A-Z read as a-z.
Hashes are 64 bits wide; two different words or shingles of one pair of documents
collide with a probability of about one in 10^18 each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0
_STEP = 0x9E3779B97F4A7C15
_WORD_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def place_values(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and their inverses."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    return x * np.uint64(0xD6E8FEB86659FD93)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the first row's index, the byte offsets of the texts (one more than there
    are texts, from 0) and the bytes. A longer text makes a slice of its own; null
    counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(at, at[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, at[first : last + 1] - at[first], raw[at[first] : at[last]]
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], limit: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches (text in the second column) so that their texts stay near ``limit`` bytes."""
    for batch in batches:
        column = batch.column(1)
        for first, offsets, _ in text_slices(column, limit):
            yield batch.slice(first, len(offsets) - 1)


def word_starts(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word of a slice."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and per text the index of its first word
    (with the number of words appended)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, stops = word_starts(offsets, data)
    place, undo = place_values(len(data))
    total = np.cumsum(_BYTE[data] * place)
    value = total[stops].copy()
    inner = starts > 0
    value[inner] -= total[starts[inner] - 1]
    return mix(value * undo[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes, ascending, of all runs of ``width`` words; a shorter text is one
    shingle of all its words, a text without words has none."""
    n = len(words)
    if not n:
        return words
    run = min(n, width)
    value = np.full(n - run + 1, run, np.uint64)
    for k in range(run):
        value += words[k : n - run + 1 + k] * _WORD_PLACE[k]
    return np.unique(mix(value))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first column so that none of its values is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0)
        last = keys[len(batch) - 1]
        if held and keys[0] == last == held[-1].column(0)[0] and keys[0] == held[0].column(0)[len(held[0]) - 1]:
            held.append(batch)
            continue
        cut = int(np.searchsorted(keys.to_numpy(), last.as_py(), "left"))
        if cut or (held and held[-1].column(0)[0] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
