"""Texts of Arrow batches, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
WHITE = b" \t\n\x0b\x0c\r"


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, UTF-8 texts) for runs of rows of about ``limit`` bytes; a null text is empty."""
    texts = batch.column(column)
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.fill_null("").cast(pa.large_binary())
    sizes = texts.value_lengths() if hasattr(texts, "value_lengths") else pa.compute.binary_length(texts)
    total = np.cumsum(np.asarray(sizes, dtype=np.int64))
    row = 0
    while row < len(texts):
        done = total[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(total, done + limit, side="right")))
        yield row, texts.slice(row, stop - row).to_pylist()
        row = stop


def cut_at_space(text: bytes, limit: int = SLICE_BYTES) -> Iterator[bytes]:
    """``text`` in parts of about ``limit`` bytes, cut only before ASCII white space."""
    start = 0
    while len(text) - start > limit:
        stop = start + limit
        while stop < len(text) and text[stop] not in WHITE:
            stop += 1
        yield text[start:stop]
        start = stop
    yield text[start:] if start else text
