"""Dropping lines that repeat across documents, found with two Bloom filters.

The first filter holds the hash of every line key seen, the second those seen
twice or more.  Only lines that the second filter suspects are shuffled; the
shuffle confirms them by their full key and picks the first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actlens.llm import arrays
from actlens.llm.stored import stored

MIN_CHARS = 10
BITS_PER_LINE = 16
HASHES = 4
# The filters' size follows the number of lines up to this bound (32 MiB each).
# Beyond it more lines are suspected and shuffled; the result stays the same.
MAX_FILTER_BITS = 1 << 28
BLOCK_BITS = 1 << 19


def line_keys(text: bytes, min_chars: int) -> dict[int, bytes]:
    """Line numbers and keys: stripped of white space, A-Z in lower case, long enough."""
    found = {}
    for i, line in enumerate(text.split(b"\n")):
        key = line.strip().lower()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            found[i] = key
    return found


def _positions(keys: list[bytes], bits: int) -> np.ndarray:
    """The bit positions of each key in a filter: (keys, HASHES)."""
    bounds = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int64)
    data = np.frombuffer(b"".join(keys), np.uint8)
    up, down = arrays.powers(len(data))
    values = arrays.byte_codes(lower=False, skip_space=False)[data] * up[:len(data)]
    h = arrays.mix(np.add.reduceat(values, bounds[:-1]) * down[bounds[:-1]])
    step = arrays.mix(h) | np.uint64(1)
    return ((h[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) >> np.uint64(20)) % np.uint64(bits)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    for chunk in arrays.chunks(batch.column("text")):
        raw = chunk.data.tobytes()
        yield chunk.first, [raw[a:b] for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:])]


def _set(bitmap: np.ndarray, at: np.ndarray) -> None:
    at = at.ravel()
    np.bitwise_or.at(bitmap, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def _held(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def repeat_filter(docs: DataFrame, bits: int, min_chars: int = MIN_CHARS) -> np.ndarray:
    """The filter of line keys that at least two documents may hold.

    Each task fills its own pair of filters; blocks of them are merged in
    parallel: a bit set once in two tasks counts as set twice.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for _, texts in _texts(batch):
                keys = [k for t in texts for k in set(line_keys(t, min_chars).values())]
                if not keys:
                    continue
                at = _positions(keys, bits)
                alike = arrays.mix(at[:, 0] * np.uint64(HASHES) + at[:, 1])
                ranked = np.sort(alike)
                _set(twice, at[np.isin(alike, ranked[1:][ranked[1:] == ranked[:-1]]) | _held(once, at)])
                _set(once, at)
        step = BLOCK_BITS // 8
        for block in range(0, bits // 8, step):
            if once[block:block + step].any():
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block // step]),
                    "once": pa.array([once[block:block + step].tobytes()]),
                    "twice": pa.array([twice[block:block + step].tobytes()])})

    def merge(block: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = twice = None
        for table in tables:
            for a, b in zip(table.column("once"), table.column("twice")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint8) for x in (a, b))
                once, twice = (a, b) if once is None else (once | a, twice | b | (once & a))
        yield pa.RecordBatch.from_pydict({"block": pa.array([block[0].as_py()]), "twice": pa.array([twice.tobytes()])})

    filled = docs.select("text").mapInArrow(fill, "block long, once binary, twice binary")
    merged = filled.groupBy("block").applyInArrow(merge, "block long, twice binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        at = row["block"] * BLOCK_BITS // 8
        out[at:at + len(row["twice"])] = np.frombuffer(row["twice"], np.uint8)
    return out


def filter_bits(lines: int) -> int:
    """Bits for so many lines: a whole number of blocks, a power of two, bounded."""
    return min(MAX_FILTER_BITS, max(BLOCK_BITS, 1 << (lines * BITS_PER_LINE - 1).bit_length()))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The line keys to drop: (doc_id, keys), one row per document that loses any.

    A key found in at least two documents stays only in the smallest doc_id
    that holds it.
    """
    newlines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.select(F.sum(newlines + 1).alias("n")).first()["n"] or 0
    bits = filter_bits(lines)
    suspects = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, bits, min_chars))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = suspects.value
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, texts in _texts(batch):
                found = [(ids[first + i], k) for i, t in enumerate(texts)
                         for k in set(line_keys(t, min_chars).values())]
                if not found:
                    continue
                at = _positions([k for _, k in found], bits)
                found = [found[i] for i in np.flatnonzero(_held(twice, at))]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([x[0] for x in found], pa.int64()),
                                                  "key": pa.array([x[1] for x in found], pa.binary())})

    rows = stored(docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
                  .mapInArrow(suspected, "doc_id long, key binary"), "suspected-lines")
    # stored on its own, so that the join below can split a very common line
    first = stored(rows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .filter("first < last").select("key", "first"), "repeated-lines")
    return (rows.join(first, "key").filter(F.col("doc_id") > F.col("first"))
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gone, texts, before, after = batch.column("_keys").to_pylist(), [], [], []
        for first, part in _texts(batch):
            for i, text in enumerate(part, first):
                count = text.count(b"\n") + 1
                before.append(count)
                if gone[i]:
                    keys = set(gone[i])
                    kept = [x for x in text.split(b"\n") if x.strip().lower() not in keys]
                    text, count = b"\n".join(kept), len(kept)
                texts.append(text)
                after.append(count)
        out = arrays.with_arrays(batch, {
            "text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(before, pa.int64()),
            "n_dropped": pa.array(np.array(before, np.int64) - np.array(after, np.int64))})
        yield out.select([n for n in out.schema.names if n != "_keys"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep each repeated line only in the first document that holds it.

    Returns the rows with ``text`` (the lines that stay), ``n_lines`` (before
    dropping) and ``n_dropped`` as last columns; columns that already bear
    these names are replaced.  A null text is one empty line and becomes
    empty.  Rows without a doc_id neither lose lines nor count as holders;
    rows that share a doc_id are one document.
    """
    dropped = repeated_lines(docs, min_chars).withColumnRenamed("keys", "_keys")
    joined = docs.join(dropped, "doc_id", "left").select(*docs.columns, "_keys")
    return joined.mapInArrow(_drop, arrays.extended(docs.schema, "text string, n_lines long, n_dropped long"))
