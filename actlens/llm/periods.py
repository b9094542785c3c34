"""Runs of repeated word sequences, such as a phrase repeated over and over.

A run is a longest stretch of words that repeats with a period, at least
``MIN_REPEATS`` times over.  Texts are searched at every scale:

1. Words of a run recur within its period.  Only stretches in which every
   group of four words has occurred shortly before can hold a run.
2. These stretches are cut into overlapping tiles, for each octave of periods
   (1, 2 to 3, 4 to 7, ...) in a size to match.  Tiles are independent rows.
3. In a tile, boundaries are set so close that each run crosses one.  Z-functions
   to both sides of a boundary tell how far each period holds.
4. The pieces meet by text and period and are stitched into whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actlens.llm import arrays
from actlens.llm.stored import stored
from actlens.operators.relational import BROADCAST_ROW_LIMIT, partitions_for

MIN_REPEATS = 4
MIN_WORDS = 6
GRAM = 4
TILE_WORDS = 1 << 13
RUNS = "array<struct<start:long,period:long,length:long>>"
TILE = "text_key binary, octave long, tile long, first long, words binary"
PIECE = "text_key binary, period long, lo long, hi long"


def recurrence(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a text's word groups recur, and how many words before they last occurred."""
    lengths = np.maximum(np.diff(firsts) - GRAM + 1, 0)
    at = arrays.ragged(firsts[:-1], lengths)
    mixed = arrays.mix(np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths))
    for i in range(GRAM):
        mixed = arrays.mix(mixed + hashes[at + i])
    order = np.argsort(mixed, kind="stable")
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    away = np.zeros(len(at), np.int64)
    away[order[same + 1]] = at[order[same + 1]] - at[order[same]]
    found = np.flatnonzero(away)
    return at[found], away[found]


def least_matches(period: int) -> int:
    """How many words of a run equal the one a period later, at least."""
    return max((MIN_REPEATS - 1) * period, MIN_WORDS - period)


def suspected(at: np.ndarray, away: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per octave of periods, the stretches of recurring word groups that may hold a run: (octave, first, last).

    A stretch with one distance below the octave throughout has that smaller period.
    """
    heads = np.flatnonzero(np.append(True, np.diff(at) != 1)[:len(at)])
    longest = np.diff(np.append(heads, len(at))).max(initial=0)
    octave = 1
    while (least := max(least_matches(octave) - GRAM + 1, MIN_WORDS - GRAM)) <= longest:
        near = away < 2 * octave
        where, gaps = at[near], away[near]
        heads = np.flatnonzero(np.append(True, np.diff(where) != 1)[:len(where)])
        if len(heads):
            ends = np.append(heads[1:], len(where))
            low, high = np.minimum.reduceat(gaps, heads), np.maximum.reduceat(gaps, heads)
            chosen = (ends - heads >= least) & ((low < high) | (high >= octave))
            yield octave, where[heads[chosen]], where[ends[chosen] - 1]
        octave *= 2


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the suspected stretches of each text into tiles of numbered words."""
    codes = arrays.byte_codes(lower=False)
    for batch in batches:
        keys = batch.column("text_key")
        for chunk in arrays.chunks(batch.column("text")):
            found = arrays.words(chunk, codes)
            rows = []
            for octave, first, last in suspected(*recurrence(found.hashes, found.bounds)):
                text = np.searchsorted(found.bounds, first, "right") - 1
                lo = np.maximum(first - 2 * octave + 1, found.bounds[text]) - found.bounds[text]
                hi = np.minimum(last + GRAM, found.bounds[text + 1]) - found.bounds[text]
                apart = (MIN_REPEATS - 1) * octave
                step = max(TILE_WORDS // apart, 2) * apart
                for t, a, b in zip(text.tolist(), lo.tolist(), hi.tolist()):
                    base = int(found.bounds[t])
                    for tile in range(a // apart * apart, b, step):
                        start, end = max(a, tile - apart), min(b, tile + step + 2 * octave)
                        words = np.unique(found.hashes[base + start:base + end], return_inverse=True)[1]
                        rows.append((keys[chunk.first + t].as_py(), octave, tile, start, words.astype(np.uint32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.binary(), *[pa.int64()] * 3, pa.binary()])],
                    ["text_key", "octave", "tile", "first", "words"])


def z_function(s: list[int], upto: int) -> list[int]:
    """For the first positions of a sequence, how many items from there on equal its beginning."""
    n, left, right = len(s), 0, 0
    z = [n] + [0] * (min(upto, n) - 1)
    for i in range(1, len(z)):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def matches(pattern: list[int], text: list[int], upto: int) -> list[int]:
    """For the first positions of a text, how many items from there on equal the pattern's beginning."""
    z = z_function(pattern, len(pattern)) if pattern else []
    out, left, right = [], 0, 0
    for i in range(min(upto, len(text))):
        k = min(right - i, z[i - left]) if i < right else 0
        while k < len(pattern) and i + k < len(text) and pattern[k] == text[i + k]:
            k += 1
        out.append(k)
        if i + k > right:
            left, right = i, i + k
    return out


def tile_pieces(words: list[int], octave: int, boundaries: range) -> list[tuple[int, int, int]]:
    """The stretches [lo, hi) of a tile in which each word equals the one a period later: (period, lo, hi).

    Covers all periods of the octave.  Stretches that are too short for a run
    are left out, unless they may go on in another tile.
    """
    apart = (MIN_REPEATS - 1) * octave
    open_: dict[int, tuple[int, int]] = {}
    done = []
    for b in boundaries:
        ahead = z_function(words[b:b + apart + 2 * octave], 2 * octave)
        past = words[max(b - apart, 0):b][::-1]
        behind = matches(past, words[max(b - apart, 0):b + 2 * octave - 1][::-1], 2 * octave)
        top = min(b + 2 * octave - 1, len(words))
        for period in range(octave, min(2 * octave, len(words) - b + 1)):
            lo = b - behind[top - b - period] if past else b
            hi = b + min(ahead[period], apart) if period < len(ahead) else b
            if lo < hi:
                before = open_.get(period)
                if before and before[1] >= lo:
                    open_[period] = before[0], max(hi, before[1])
                else:
                    if before:
                        done.append((period, *before))
                    open_[period] = lo, hi
    done += [(period, *piece) for period, piece in open_.items()]
    first, last = boundaries[0], boundaries[-1] + apart
    return [(q, lo, hi) for q, lo, hi in done if hi - lo >= least_matches(q) or lo <= first or hi >= last]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve each tile on its own."""
    for batch in batches:
        rows = []
        for key, octave, tile, first, words in zip(*(c.to_pylist() for c in batch.columns)):
            words = np.frombuffer(words, np.uint32).tolist()
            apart = (MIN_REPEATS - 1) * octave
            step = max(TILE_WORDS // apart, 2) * apart
            begin = tile - first if tile >= first else tile + apart - first
            boundaries = range(begin, min(tile + step - first, len(words)), apart)
            if len(boundaries):
                rows += [(key, q, first + lo, first + hi) for q, lo, hi in tile_pieces(words, octave, boundaries)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.binary(), *[pa.int64()] * 3])],
                ["text_key", "period", "lo", "hi"])


def stitched(pieces: DataFrame) -> DataFrame:
    """Whole runs from pieces that touch or overlap: (text_key, start, period, length), with the smallest period."""
    by = Window.partitionBy("text_key", "period").orderBy("lo", "hi")
    reached = F.max("hi").over(by.rowsBetween(Window.unboundedPreceding, -1))
    new = pieces.withColumn("new", F.when(F.col("lo") <= reached, 0).otherwise(1))
    whole = (new.withColumn("run", F.sum("new").over(by.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("text_key", "period", "run").agg(F.min("lo").alias("start"), F.max("hi").alias("hi")))
    q = F.col("period")
    matched = F.col("hi") - F.col("start")
    return (whole.filter(matched >= F.greatest(q * (MIN_REPEATS - 1), MIN_WORDS - q))
            .select("text_key", "start", "period", (matched + q).alias("length"))
            .groupBy("text_key", "start", "length").agg(F.min("period").alias("period")))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's words, leaving out what repeats a run's first period."""
    for batch in batches:
        runs, texts = batch.column("runs"), []
        for chunk in arrays.chunks(batch.column("text")):
            data, starts, ends, firsts = arrays.joined_words(chunk)
            part = runs.slice(chunk.first, chunk.last - chunk.first)
            found = part.flatten()
            owner = np.repeat(firsts[:-1], part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start, period, length = (found.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, owner + start + period, 1)
            np.add.at(change, owner + start + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            sizes = np.diff(np.append(0, ends))  # with the space before the word
            total = np.append(0, np.cumsum(np.where(kept, sizes, 0)))
            texts.append(arrays.packed(data[np.repeat(kept, sizes)], total[firsts]))
        text = pa.concat_arrays([pa.array([], pa.binary()), *texts]).cast(pa.string())
        yield arrays.with_arrays(batch, {"runs": runs, "collapsed": text})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find each text's runs and leave out their repetitions.

    Returns the rows with two more columns at the end, which replace columns
    of the same names: ``runs``, a list of (start, period, length) in words by
    start and period, and ``collapsed``, the other words and each run's first
    period, joined by single spaces.  A null text has no words; texts without
    runs have an empty list.  Equal texts are searched alike, whatever their ids.
    """
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    keyed = docs.select(key.alias("text_key"), "text")
    tiles = keyed.mapInArrow(_tiles, TILE).repartition(4 * partitions_for(docs), "text_key", "octave", "tile")
    pieces = stored(tiles.mapInArrow(_pieces, PIECE).distinct(), "repeat-pieces")
    runs = (stitched(pieces).groupBy("text_key")
            .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("_runs")))
    runs = stored(runs.withColumnRenamed("text_key", "_key"), "repeats")
    if (runs.agg(F.sum(F.size("_runs"))).first()[0] or 0) <= BROADCAST_ROW_LIMIT:
        runs = F.broadcast(runs)
    joined = docs.withColumn("_key", key).join(runs, "_key", "left")
    others = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    filled = joined.select(*others, F.coalesce("_runs", F.array().cast(RUNS)).alias("runs"))
    return filled.mapInArrow(_collapse, arrays.extended(docs.schema, f"runs {RUNS}, collapsed string"))
