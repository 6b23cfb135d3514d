"""Arrow text columns as flat NumPy arrays, so that whole batches are worked on at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at a time; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows; null is an empty text.

    ``offsets`` has one entry more than the run has rows and starts at 0.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most, side="right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def slices(batches: Iterator[pa.RecordBatch], text_at: int, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``most`` bytes of text each."""
    for batch in batches:
        if not len(batch):
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // most)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(start, stop - start)
