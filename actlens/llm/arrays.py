"""Whole texts as byte arrays: words, their hashes and per-document sums.

Tasks work on Arrow batches.  A batch's texts lie back to back in one byte
buffer, so words are found and hashed for thousands of documents at once.
A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T

# Each worker keeps tables of 16 times this size and needs several such arrays
# for a while, so larger chunks cost memory on every core and gain no speed.
CHUNK_BYTES = 1 << 18
# For models whose scores depend a little on where chunks end.
MODEL_CHUNK_BYTES = 1 << 20
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_set(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


IS_SPACE = byte_set(WHITE_SPACE)


def byte_codes(lower: bool, skip_space: bool = True) -> np.ndarray:
    """A random odd 64-bit code per byte; white space counts nothing if skipped."""
    codes = np.random.default_rng(20240229).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    if skip_space:
        codes[IS_SPACE] = 0
    return codes


@lru_cache(maxsize=2)
def _powers(bits: int, base: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse, modulo 2**64."""
    bits = max(int(n).bit_length(), CHUNK_BYTES.bit_length())
    return _powers(bits, int(_ODD)), _powers(bits, int(_ODD_INVERSE))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Chunk(NamedTuple):
    """Consecutive texts of a batch: rows ``first`` to ``last``, their bytes and bounds."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts in runs of about ``limit`` bytes; a longer text is a chunk of its own.

    A null text counts as empty.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, pa.scalar("", texts.type))
    texts = texts.cast(pa.large_string()).cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words of a chunk: start bytes, hashes, and where each text's words begin."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(chunk: Chunk, codes: np.ndarray) -> Words:
    """Split a chunk into words and hash each one's bytes."""
    data, bounds = chunk.data, chunk.bounds
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    space = IS_SPACE[data]
    begins = np.empty(len(data), bool)
    begins[0] = True
    begins[1:] = space[:-1]
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    begins &= ~space
    starts = np.flatnonzero(begins)
    up, down = powers(len(data))
    if len(starts):
        values = codes[data]
        values *= up[:len(data)]
        hashes = mix(np.add.reduceat(values, starts) * down[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(starts, hashes, np.searchsorted(starts, bounds))


def joined_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words joined by single spaces.

    Returns the new bytes, where each word starts and ends in them, and the
    number of the first word of every text (with one more entry at the end).
    """
    solid = ~IS_SPACE[chunk.data]
    edge = np.zeros(len(solid) + 1, bool)
    edge[chunk.bounds] = True
    starts = np.flatnonzero(solid & (edge[:-1] | np.append(True, ~solid[:-1])[:len(solid)]))
    ends = np.flatnonzero(solid & (edge[1:] | np.append(~solid[1:], True)[:len(solid)])) + 1
    firsts = np.searchsorted(starts, chunk.bounds)
    glued = np.ones(len(starts), np.int64)
    glued[firsts[:-1][np.diff(firsts) > 0]] = 0
    solid[starts[glued > 0] - 1] = True
    out = chunk.data[solid]
    lengths = ends - starts
    ends = np.cumsum(glued + lengths)
    out[ends[glued > 0] - lengths[glued > 0] - 1] = 32
    return out, ends - lengths, ends, firsts


def count_within(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many true entries lie between consecutive bounds."""
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return np.diff(total[bounds])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many slices, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of an array as one binary value each."""
    offsets = np.asarray(bounds, np.int64) * values.dtype.itemsize
    array = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                  [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return array.cast(pa.binary())


def extended(schema: T.StructType, added: str) -> T.StructType:
    """The schema with columns added at its end; columns of the same names give way."""
    new = T._parse_datatype_string(added)
    names = {f.name.lower() for f in new}
    return T.StructType([f for f in schema if f.name.lower() not in names] + list(new))


def with_arrays(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with columns added at its end; columns of the same names give way."""
    names = {n.lower() for n in added}
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n.lower() not in names}
    return pa.RecordBatch.from_arrays([*kept.values(), *added.values()], [*kept, *added])
