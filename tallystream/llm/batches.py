"""Working through Arrow batches of texts in pieces of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa

#: Characters of text that one piece holds at most, unless a single text is longer.
CHUNK_CHARS = 1_500_000


def release_memory() -> None:
    """Give back what earlier tasks of this Python process no longer use.

    Arrow and the C library keep freed memory for later otherwise.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_chunks(batch: pa.Array, chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts of a batch in order, null as empty, in lists of about ``chars`` characters."""
    chunk: list[str] = []
    size = 0
    for value in batch:
        text = value.as_py() or ""
        if chunk and size + len(text) > chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def row_slices(batch: pa.Array, rows: int = 1000) -> Iterator[pa.Array]:
    """A batch in slices of at most ``rows`` rows."""
    for start in range(0, len(batch), rows):
        yield batch[start : start + rows]
