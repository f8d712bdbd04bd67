"""Large bitmaps that many tasks fill together, cell by cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Cells that travel and are merged together.
SEGMENT_BITS = 20
SEGMENTS = "segment int, cells binary"
#: Cells that a task holds before it puts them out.
HELD_CELLS = 1 << 21


def by_segment(cells: np.ndarray) -> pa.RecordBatch:
    """Sorted cell numbers as a row for each segment."""
    segment = (cells >> np.uint64(SEGMENT_BITS)).astype(np.int32)
    at = np.flatnonzero(np.diff(segment, prepend=-1))
    inside = np.split((cells & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.uint32), at[1:]) if len(at) else []
    return pa.record_batch([pa.array(segment[at]), pa.array([x.tobytes() for x in inside], pa.binary())], ["segment", "cells"])


def in_segments(runs: Iterator[np.ndarray], most: int) -> Iterator[pa.RecordBatch]:
    """Runs of cell numbers as rows for merged(), with many runs joined into one. A cell is named `most` times at most in each."""
    held: list[np.ndarray] = []

    def done() -> pa.RecordBatch:
        cells = np.sort(np.concatenate(held))
        held.clear()
        return by_segment(cells[(np.arange(len(cells)) < most) | (cells != np.roll(cells, most))])

    for run in runs:
        held.append(run)
        if sum(map(len, held)) > HELD_CELLS:
            yield done()
    if sum(map(len, held)):
        yield done()


def merged(parts: DataFrame, size: int, least: int) -> np.ndarray:
    """A bit for each of `size` cells, set where the parts name the cell `least` times or more."""
    segment_size = 1 << SEGMENT_BITS

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the counts of each segment; its rows follow each other.

        Rows are held until they have as many cells as the segment, so that the time goes by cells, however small the rows.
        """
        now, counts, held, n_held = None, np.zeros(segment_size, np.uint8), [], 0

        def added() -> np.ndarray:
            found = np.bincount(np.concatenate(held), minlength=segment_size)
            held.clear()
            return np.minimum(counts + found, least).astype(np.uint8)

        def done() -> pa.RecordBatch:
            counts = added()
            return pa.record_batch([pa.array([now], pa.int32()), pa.array([np.packbits(counts >= least).tobytes()], pa.binary())], ["segment", "bits"])

        for batch in batches:
            for segment, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                if segment != now:
                    if now is not None:
                        yield done()
                    now, counts, n_held = segment, np.zeros(segment_size, np.uint8), 0
                if n_held > segment_size:
                    counts, n_held = added(), 0
                held.append(np.frombuffer(own.as_buffer(), np.uint32))
                n_held += len(held[-1])
        if now is not None:
            yield done()

    whole = np.zeros(max(size, segment_size) // 8, np.uint8)
    rows = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, bits binary")
    for row in rows.collect():  # one bit a cell, as the caller bounds them
        at = row.segment * segment_size // 8
        whole[at : at + segment_size // 8] = np.frombuffer(row.bits, np.uint8)
    return whole


def is_set(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bitmap[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 == 1
