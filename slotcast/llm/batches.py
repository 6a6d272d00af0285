"""Vectorised processing of text columns within a task, in batches of a few megabytes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

_NON_ASCII_SEPARATOR = r"[^\pL\pN\pM\x00-\x7F]"
_BLANK_ASCII_SEPARATORS = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def map_texts(
    transform: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = 4 << 20,
) -> Column:
    """Apply ``transform`` to :func:`sanitize_text` output in an Arrow UDF, in bounded slices."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                transform(texts[rows]) for rows in bounded_slices(texts, max_bytes)
            )

    return arrow_udf(apply, result_type)(sanitize_text())


def bounded_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of up to ``max_bytes`` of string or binary data. Larger values get their own."""
    _, offsets = as_bytes(values)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array without nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets; the inverse of :func:`as_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase alphanumeric words. Return a flat array and per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    data, offsets = as_bytes(normalized)
    cleaned = from_bytes(
        data.tobytes().translate(_BLANK_ASCII_SEPARATORS), offsets, pa.string()
    )
    cleaned = pc.ascii_trim_whitespace(cleaned)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(cleaned, ""), None, cleaned))
    return words.values, words.offsets.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
