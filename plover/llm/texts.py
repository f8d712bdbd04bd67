"""Words and hashes of whole text columns, as array operations on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts are taken together up to so many bytes, so that memory doesn't follow the batch size.
GROUP_BYTES = 1 << 18
#: Space and the control characters from tab to carriage return separate words.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
_powers: dict[str, np.ndarray] = {}


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of a text column's rows: first row, row after the last, their bytes, where each row begins.

    Null counts as empty. A run holds about GROUP_BYTES, or one row that is longer.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, parts: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends in data, and the number of words before each row and in all.

    parts says of each byte whether it stands between words.
    """
    inside = ~parts[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    for marks, edges in ((begins, offsets[:-1][full]), (ends, offsets[1:][full] - 1)):
        marks[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(n: int, kind: str) -> np.ndarray:
    """The first n powers, modulo 2**64, of BASE or of its inverse."""
    if len(_powers.get(kind, ())) < n:
        base = BASE if kind == "base" else pow(BASE, -1, 2**64)
        steps = np.full(max(n, GROUP_BYTES + 1), base, np.uint64)
        steps[0] = 1
        steps = np.multiply.accumulate(steps)
        if n > GROUP_BYTES + 1:
            return steps
        _powers[kind] = steps
    return _powers[kind][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each start and end."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(len(values), "base"), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(len(values) + 1, "inverse")[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, parts: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of words before each row and in all."""
    starts, ends, first = word_bounds(data, offsets, parts)
    return span_hashes(BYTE_VALUES[data], starts, ends), first


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many neighbours."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return span_hashes(hashes, starts, starts + length)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each run of width neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, so many as its length."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())
