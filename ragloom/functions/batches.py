"""Arrow batches in slices, for Python functions over long texts.

Spark sends a task up to 64 MB of text in one batch. Turned into Python objects
as a whole, with all results beside it, a batch takes several times that.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_ROWS = 256


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of all batches in order, at most ``SLICE_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)
