"""Reading sorted Arrow batches group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[np.ndarray]:
    """Rows of long columns as arrays that never end inside a group of the first ``keys`` columns."""
    kept = None
    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
        rows = rows if kept is None else np.concatenate([kept, rows])
        if len(rows):
            changes = np.flatnonzero((rows[1:, :keys] != rows[:-1, :keys]).any(axis=1))
            end = changes[-1] + 1 if len(changes) else 0
            rows, kept = rows[:end], rows[end:]
            if len(rows):
                yield rows
    if kept is not None and len(kept):
        yield kept
