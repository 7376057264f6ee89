"""Utilities for splitting Arrow data into bounded batches for the kernels that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ambit.limits import estimate_task_count

_SLICE_BYTES = 1 << 19


def iter_text_slices(
    batches: Iterable[pa.Array], n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches into slices of about ``n_bytes``. Texts are never split, so the last may exceed that size."""
    for texts in batches:
        _, offsets = to_utf8_buffers(texts)
        for start, end in pairwise(find_run_boundaries(offsets[:-1] // n_bytes)):
            yield texts[start:end]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def map_small_groups(
    df: DataFrame,
    keys: list[str],
    kernel: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Group by the integer columns ``keys`` and apply ``kernel`` to each group. The caller must bound group size.

    Unlike ``applyInArrow``, many groups share one Arrow batch, which matters when most have only two rows.
    """

    def apply_kernel(
        batch: pa.RecordBatch, boundaries: Iterable[int]
    ) -> Iterator[pa.RecordBatch]:
        if results := [kernel(batch[start:end]) for start, end in pairwise(boundaries)]:
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending_group, batch])
            starts = find_run_boundaries(*(batch[key].to_numpy() for key in keys))[:-1]
            yield from apply_kernel(batch, starts)
            pending_group = [batch[starts[-1] :]]
        for batch in pending_group:
            yield from apply_kernel(batch, [0, len(batch)])

    return (
        df.repartition(estimate_task_count(df), *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
