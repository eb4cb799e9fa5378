"""Helpers for work on Arrow batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MAX_BATCH_BYTES = 4 << 20
MAX_BATCH_ROWS = 1_000


def bound_batches(spark: SparkSession) -> None:
    """Keep the Arrow batches of this session small enough for whole texts.

    Spark sends 10,000 rows at a time unless told otherwise, whatever their length; a
    worker would hold all of those texts, and what it makes of them, at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(MAX_BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(MAX_BATCH_BYTES))


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of a text column with about ``max_bytes`` each, one text at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(texts):
        done = size[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(size, done + max_bytes, side="right")))
        yield texts.slice(low, high - low)
        low = high


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts; NULL counts as empty."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    data = b"".join(x.as_buffer() for x in texts if x.is_valid)
    return np.frombuffer(data, dtype=np.uint8), np.concatenate(([0], np.cumsum(size, dtype=np.int64)[:-1]))
