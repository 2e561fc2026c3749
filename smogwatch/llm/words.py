"""Words, word n-grams and their 64-bit hashes, shared by the text operators.

Texts are handled as UTF-8 bytes.  Hashes do not depend on the process, so rows
hashed on different executors can be joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that a task works on at once.
PIECE = 1 << 21
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with no more text than ``PIECE`` bytes, or one row."""
    for batch in batches:
        start = size = 0
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
        for row, length in enumerate(lengths):
            if size and size + length > PIECE:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < len(lengths):
            yield batch.slice(start)


def utf8(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The values of a string column as bytes; null is an empty text."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads close values apart."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * _FACTOR
    return values ^ (values >> np.uint64(32))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive words, in text order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * _FACTOR + hashes[i : i + count]
    return scramble(out)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Arrays of 64-bit values as one Arrow list column."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64), kind))
