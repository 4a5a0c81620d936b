"""Helpers for functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold about ``most_bytes`` of text; one row at least, so long texts stay whole."""
    pa.default_memory_pool().release_unused()  # the batches before this one
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts, with NULL as an empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts in UTF-8, with NULL as an empty text."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def with_own_columns(documents: DataFrame, added: Iterable[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` returns, with the documents' columns alone: those named like ``added`` ones are kept from it."""
    clashing = {name: f"_own_{name}" for name in documents.columns if name in set(added)}
    done = operator(documents.withColumnsRenamed(clashing))
    return done.select(*(done[clashing.get(name, name)].alias(name) for name in documents.columns))
