"""Near-duplicate groups by SimHash fingerprints, found by ball hashing.

A fingerprint sums up a text's word shingles in 64 bits, so that similar texts
differ in few bits.  To find all pairs within an even number of bits, every
distinct fingerprint is sent to all values within half that distance.  Two
fingerprints are close enough exactly if they meet at one of these values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actlens.llm import arrays
from actlens.llm.components import connected_components
from actlens.llm.stored import stored

SHINGLE_WORDS = 3
HALF_DISTANCE = 1
SEED = 42
BITS = 64

# The constants of XXH64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _rotated(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _lane(x: np.ndarray) -> np.ndarray:
    return _rotated(x * P2, 31) * P1


def xxh64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = SEED) -> np.ndarray:
    """The XXH64 hash of many slices of a byte array, all at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    read8 = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    read4 = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    at, left, seed = starts.astype(np.int64), lengths.astype(np.int64), np.uint64(seed)
    with np.errstate(over="ignore"):
        h = np.full(len(at), seed + P5)
        long = np.flatnonzero(left >= 32)
        if len(long):
            lanes = [np.full(len(long), s) for s in (seed + P1 + P2, seed + P2, seed, seed - P1)]
            active = np.arange(len(long))
            while len(active):
                rows = long[active]
                for i, lane in enumerate(lanes):
                    lane[active] = _rotated(lane[active] + read8[at[rows] + 8 * i] * P2, 31) * P1
                at[rows] += 32
                left[rows] -= 32
                active = active[left[rows] >= 32]
            total = sum(_rotated(lane, by) for lane, by in zip(lanes, (1, 7, 12, 18)))
            for lane in lanes:
                total = (total ^ _lane(lane)) * P1 + P4
            h[long] = total
        h += lengths.astype(np.uint64)
        for size, step in ((8, lambda h, i: _rotated(h ^ _lane(read8[i]), 27) * P1 + P4),
                           (4, lambda h, i: _rotated(h ^ (read4[i].astype(np.uint64) * P1), 23) * P2 + P3),
                           (1, lambda h, i: _rotated(h ^ (padded[i].astype(np.uint64) * P5), 11) * P1)):
            while len(rows := np.flatnonzero(left >= size)):
                h[rows] = step(h[rows], at[rows])
                at[rows] += size
                left[rows] -= size
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        return h ^ (h >> np.uint64(32))


def fingerprints(chunk: arrays.Chunk, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Each text's SimHash: a bit is set if more than half of its shingles' hashes have it set.

    Repeated shingles count each time.  A text with fewer words is one
    shingle; a text without words has the fingerprint zero.
    """
    data, starts, ends, firsts = arrays.joined_words(chunk)
    data[(data >= 65) & (data <= 90)] += 32
    n_words = np.diff(firsts)
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    out = np.zeros(len(counts), np.uint64)
    first = arrays.ragged(firsts[:-1], counts)
    last = first + np.repeat(np.minimum(n_words, size), counts) - 1
    if len(first):
        hashes = xxh64(data, starts[first], ends[last] - starts[first])
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = np.flatnonzero(counts)
        at = (np.cumsum(counts) - counts)[full]
        sums = np.add.reduceat(bits, at, axis=0, dtype=np.int32)
        most = (2 * sums > counts[full, None]).astype(np.uint8)
        out[full] = np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()
    return out


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Replace each document's ``text`` by its ``fingerprint``, as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunks(batch.column("text")):
                ids = batch.column("doc_id").slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(fingerprints(chunk).view(np.int64))],
                                                 ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def close_pairs(prints: DataFrame, half: int = HALF_DISTANCE) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``2 * half`` bits of each other.

    All fingerprints that meet at a value are within that distance of each
    other, so linking each to the next smaller one joins them; no value
    gathers more than the fingerprints in its ball.
    """
    flips = [sum(1 << bit for bit in chosen) for k in range(half + 1) for chosen in combinations(range(BITS), k)]
    flips = F.array(*(F.lit(int(np.uint64(flip).astype(np.int64))) for flip in flips))
    met = prints.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    pairs = met.select(F.col("fingerprint").alias("a"), before.alias("b")).filter("b is not null").distinct()
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * half)


def near_duplicates(docs: DataFrame, half: int = HALF_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``2 * half`` differing bits.

    Returns one row per document: (doc_id, fingerprint, component_id), where
    the component is the smallest doc_id reachable by links.  Null and empty
    texts have the fingerprint zero and link like any other.  Rows without a
    doc_id never name a group; a group without any doc_id has none.
    """
    marked = stored(with_fingerprint(docs), "fingerprints")
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(close_pairs(firsts, half))
    members = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    # stored first, so that joins on a very common group or fingerprint can be split
    members = stored(members, "fingerprint-groups")
    smallest = stored(members.groupBy("component").agg(F.min("first").alias("component_id")), "fingerprint-groups")
    named = stored(members.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
