"""Arrow batches of texts, cut into pieces whose memory is bounded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The rows in their order, in pieces whose ``column`` holds about ``most`` bytes, or one longer value."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            piece = np.cumsum(sizes, dtype=np.int64) // most
            starts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
            for start, end in zip(starts, starts[1:] + [batch.num_rows]):
                yield batch.slice(start, end - start)


def values(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a column in UTF-8, nulls as empty."""
    texts = batch.column(column)
    return pc.fill_null(texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()), b"").to_pylist()
