"""Packing tokenised documents into fixed-length training sequences.

Minimum bin slack: for each sequence, a subset-sum table over the lengths
still available finds the fullest feasible combination; its pieces leave the
stock and the next sequence starts.  The table is one integer whose bit ``n``
says whether ``n`` tokens can be reached, so a length is added by one shift.

Only the number of pieces of each length matters for this, so the whole
corpus is planned at once: a combination is repeated while its lengths last,
and each piece finds its place by its length and its rank among equal ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actlens.llm import arrays, bpe
from actlens.llm.stored import stored
from actlens.operators.relational import checked_broadcast

CAPACITY = 2048
END = 0
PIECES = "piece int, start long, length long, ids binary, task long, rank long"
PACKED = "piece int, start long, length long, ids binary, sequence_id long, offset long"
RANK_BITS = 44


class Plan(NamedTuple):
    """Where pieces go, by length and rank: an entry holds from its key up to the next one.

    Its pieces fill the sequences from ``sequence`` on, ``times`` in each, the first at ``offset``.
    """

    keys: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    offset: np.ndarray


def fullest(stock: np.ndarray, lengths: list[int], capacity: int) -> list[int]:
    """Lengths of the fullest combination that holds the longest available one.

    ``stock`` counts the pieces of each length; ``lengths`` lists the
    available lengths from the longest down.
    """
    first = lengths[0]
    room = capacity - first
    reach, limit = 1, (1 << (room + 1)) - 1
    trail = []
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(int(stock[length]) - (length == first), room // length)):
            grown = (reach | reach << length) & limit
            if grown == reach:
                break
            trail.append((length, reach))
            reach = grown
            if reach >> room:
                break
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, [first]
    for length, before in reversed(trail):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan(stock: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Combine all pieces into sequences; ``stock`` counts the pieces of each length."""
    stock, used = stock.copy(), np.zeros(len(stock), np.int64)
    available = np.flatnonzero(stock)[::-1].tolist()
    number, entries = 0, []
    while available:
        chosen = Counter(fullest(stock, available, capacity))
        repeats = min(int(stock[length]) // times for length, times in chosen.items())
        at = 0
        for length, times in chosen.items():
            entries.append((length << RANK_BITS | int(used[length]), number, times, at))
            at += length * times
            used[length] += times * repeats
            stock[length] -= times * repeats
            if not stock[length]:
                available.remove(length)
        number += repeats
    return Plan(*np.array(sorted(entries), np.int64).reshape(-1, 4).T)


def places(planned: Plan, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    keys = lengths << RANK_BITS | ranks
    entry = np.searchsorted(planned.keys, keys, "right") - 1
    turn, place = np.divmod(keys - planned.keys[entry], planned.times[entry])
    return planned.sequence[entry] + turn, planned.offset[entry] + place * lengths


def ranks_of(lengths: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Number the pieces of each length, on from ``used``, which is brought up to date."""
    order = np.argsort(lengths, kind="stable")
    count = np.bincount(lengths, minlength=len(used))
    ranks = np.empty(len(lengths), np.int64)
    ranks[order] = np.arange(len(lengths)) + np.repeat(used - (np.cumsum(count) - count), count)
    used += count
    return ranks


def cut(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of at most ``capacity``: document, number, start and length; a first piece may be shorter."""
    count = -(-lengths // capacity)
    owner = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    head = lengths - (count - 1) * capacity
    start = np.where(number == 0, 0, head[owner] + (number - 1) * capacity)
    return owner, number, start, np.where(number == 0, head[owner], capacity)


def pack_documents(docs: DataFrame, vocab: bpe.Vocabulary, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is its ids and one ``end`` id (a null text is only that).
    Longer ones are cut into full pieces behind a first one that may be
    shorter.  Returns one row per piece: doc_id, ``piece`` number, ``start``
    in the document, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` there.  Pieces of all documents are combined,
    however the table is laid out, so only the last few sequences of the whole
    corpus may stay partly filled.  The pieces are stored once and not shuffled
    (unless tasks times lengths exceed the limit for broadcasts).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            parts = []
            for first, last, ids, bounds in bpe.encode_texts(shared.value, batch.column("text")):
                sizes = np.diff(bounds)
                closed = np.full(len(ids) + len(sizes), end, np.uint32)
                closed[arrays.ragged(bounds[:-1] + np.arange(len(sizes)), sizes)] = ids
                owner, number, start, length = cut(sizes + 1, capacity)
                parts.append((owner + first, number, start, length, closed))
            if not parts:
                continue
            owner, number, start, length, ids = (np.concatenate(c) for c in zip(*parts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(owner)), "piece": pa.array(number, pa.int32()),
                "start": pa.array(start), "length": pa.array(length),
                "ids": arrays.packed(ids, np.append(0, np.cumsum(length))),
                "task": batch.column("task").take(pa.array(owner)), "rank": pa.array(ranks_of(length, used))})

    rows = docs.select("doc_id", "text", F.spark_partition_id().cast("long").alias("task"))
    schema = docs.select("doc_id").schema
    pieces = stored(rows.mapInArrow(run, arrays.extended(schema, PIECES)), "pieces")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    stock = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        stock[length] = n
    planned = docs.sparkSession.sparkContext.broadcast(plan(stock, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places(planned.value, batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield arrays.with_arrays(batch.drop_columns(["rank"]), {
                "sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    ranked = pieces.join(checked_broadcast(counts.drop("n")), ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, arrays.extended(schema, PACKED))
