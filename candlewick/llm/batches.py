"""Helpers for work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, BREAK = 0x20, 0x0A


def frugal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches; after each, the memory that it left free goes back to the system.

    Spark keeps Python workers for later tasks. Without this, each of them holds on to
    the most memory that any task ever took.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim is not None:
            trim(0)


def slices(
    batches: Iterator[pa.RecordBatch], column: int, most: int, size: Callable[[pa.Array], pa.Array] = pc.binary_length
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice's values add up to about ``most``; one value is never cut."""
    for batch in frugal(batches):
        sizes = pc.fill_null(size(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        blocks = (np.cumsum(sizes) - sizes) // most
        starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(blocks) else []
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def byte_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and marks what separates words and pieces."""
    table = bytearray(range(256))
    for b in range(ord("A"), ord("Z") + 1):
        table[b] = b + 32
    for b in spaces:
        table[b] = SPACE
    for b in breaks:
        table[b] = BREAK
    return bytes(table)


@dataclass(frozen=True)
class Words:
    """All words of some texts in order.

    ``code`` is each word's place in ``distinct``, ``text`` the number of its text,
    and ``piece`` grows wherever a text or a piece of it ends.
    """

    code: np.ndarray
    distinct: pa.Array
    text: np.ndarray
    piece: np.ndarray


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Split whole texts into words as ``table`` from :func:`byte_table` says; null counts as empty."""
    joined = b"\n".join([*pc.fill_null(texts, "").cast(pa.binary()).to_pylist(), b""])
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    data = np.frombuffer(joined.translate(table), np.uint8)
    inside = (data != SPACE) & (data != BREAK)
    inside[np.cumsum(sizes) - 1] = False
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    runs = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = runs.dictionary_encode()
    text = np.searchsorted(np.cumsum(sizes), starts, side="right")
    piece = np.cumsum(data == BREAK)[starts] + text
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, text, piece)
