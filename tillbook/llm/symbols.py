"""Words of a text and 64-bit names of word sequences, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

#: Text that is turned into arrays at once; a longer document is handled alone.
CHUNK_BYTES = 2_000_000


def row_chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[list[dict]]:
    """Rows of Arrow batches, in lists that hold about ``CHUNK_BYTES`` of text (bytes) each."""
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        ends = np.cumsum([x or 0 for x in pc.binary_length(columns[text]).to_pylist()])
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, side="right")))
            part = {name: column.slice(first, last - first).to_pylist() for name, column in columns.items()}
            yield [dict(zip(part, values, strict=True)) for values in zip(*part.values(), strict=True)]
            first = last


def word_names(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A name for each pair of names: equal pairs get equal names in every task."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0x632BE59BD9B4E019) + (left >> np.uint64(29)))
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def sequence_names(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all runs of ``length`` neighbours, built from names of runs half as long."""
    if len(names) < length:
        return names[:0]
    whole, covered, power, size = None, 0, names, 1
    while True:
        if length & size:
            whole = power if whole is None else pair_names(whole[: len(names) - covered - size + 1], power[covered:])
            covered += size
        if covered == length:
            return whole
        power = pair_names(power[:-size], power[size:])
        size *= 2
