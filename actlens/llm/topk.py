"""Exact top-k inner-product search with a bit-sliced index.

Rows are indexed in blocks.  A block keeps, for every component, one bitmap
per bit of its quantised value.  A query adds the slices that its own bits
select, with carry-save adders over whole bitmaps, so 64 rows are scored per
machine word.  The sum's slices are walked from the most significant one down
to select the rows that can still be among the best, given the quantisation
error; their exact scores settle the boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actlens.llm import arrays
from actlens.llm.stored import stored
from actlens.operators.relational import top_n_per_group

SCALE = 256
BLOCK_ROWS = 1 << 15
QUERY_BLOCK = 256
KEPT_BITS = 6
LONG = np.iinfo(np.int64)


def quantised(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number components ``floor(SCALE * x)`` and which vectors take part.

    Vectors that are null or hold a null or non-finite component don't.
    Shorter vectors are filled with zeros.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), lengths.max(initial=0)))
    components = vectors.flatten().cast(pa.float64(), safe=False)
    out[np.arange(out.shape[1]) < lengths[:, None]] = components.to_numpy(zero_copy_only=False)  # nulls become NaN
    whole = vectors.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(axis=1)
    out[~whole] = 0
    return np.floor(out * SCALE), whole


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact row-wise inner products; beyond 64 bits they stop at the largest or smallest long."""
    size = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    if size < 2 ** 53:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    exact = [sum(int(x) * int(y) for x, y in zip(r, s)) for r, s in zip(a, b)]
    return np.array([min(max(v, LONG.min), LONG.max) for v in exact], np.int64)


def step(spread: float) -> float:
    """Distance between levels so that KEPT_BITS bits cover the spread; 1 is exact for whole numbers."""
    return max(1.0, float(spread) / (2 ** KEPT_BITS - 1))


def longest(rows: np.ndarray) -> float:
    """Length of the longest row vector."""
    return float(np.sqrt(np.einsum("ij,ij->i", rows, rows).max(initial=0)))


class BlockIndex:
    """Bit slices of one block of rows."""

    def __init__(self, values: np.ndarray):
        self.rows, self.width = values.shape
        low, high = values.min(initial=0), values.max(initial=0)
        place = (values - low) / step(high - low)
        levels = np.rint(place).astype(np.int64)
        self.bits = max(1, int(levels.max(initial=0)).bit_length())
        # how far a row lies from its levels, and from the mean row, at most
        self.blur = longest(place - levels)
        self.reach = longest(place - place.mean(0)) if self.rows else 0.0
        words = -(-self.rows // 64)
        padded = np.zeros((self.width, words * 64), np.int64)
        padded[:, :self.rows] = levels.T
        self.slices = np.stack([
            np.packbits((padded >> j & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64)
            for j in range(self.bits)], axis=1) if self.rows else np.zeros((self.width, self.bits, 0), np.uint64)

    def sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of ``sum(|w| * level)`` per query, the level complemented where w < 0: (queries, words) each."""
        heaviest = int(np.abs(weights).max(initial=0)).bit_length()
        waiting: list[list[np.ndarray]] = [[] for _ in range(heaviest + self.bits + 2 + int(self.width).bit_length())]

        def enter(place: int, bitmap: np.ndarray) -> None:
            """Keep at most two bitmaps of each weight; three make a sum and a carry."""
            while True:
                waiting[place].append(bitmap)
                if len(waiting[place]) < 3:
                    return
                x, y, z = waiting[place]
                half = x ^ y
                waiting[place] = [half ^ z]
                bitmap = (x & y) | (half & z)
                place += 1

        size = np.abs(weights).astype(np.int64)
        flipped = np.where(weights < 0, ~np.uint64(0), np.uint64(0))
        for d in range(self.width):
            for i in range(heaviest):
                on = (-(size[:, d] >> i & 1)).view(np.uint64)
                if on.any():
                    for j in range(self.bits):
                        enter(i + j, (self.slices[d, j] ^ flipped[:, d, None]) & on[:, None])
        out, carry = [], None
        for bitmaps in waiting:
            terms = bitmaps + ([carry] if carry is not None else [])
            carry = None
            if len(terms) == 3:
                x, y, z = terms
                out.append(x ^ y ^ z)
                carry = (x & y) | ((x ^ y) & z)
            elif len(terms) == 2:
                out.append(terms[0] ^ terms[1])
                carry = terms[0] & terms[1]
            else:
                out.append(terms[0] if terms else np.zeros((len(weights), self.slices.shape[2]), np.uint64))
        return out

    def candidates(self, sums: list[np.ndarray], query: int, slack: int, k: int) -> np.ndarray:
        """Rows whose sum is within ``slack`` of the k-th best, found from the top slice down."""
        alive = np.full(self.slices.shape[2], ~np.uint64(0))
        if self.rows % 64:
            alive[-1] = np.uint64((1 << self.rows % 64) - 1)
        everyone, threshold, above = alive, 0, 0
        for place in range(len(sums) - 1, -1, -1):
            ones = alive & sums[place][query]
            count = int(np.bitwise_count(ones).sum())
            if above + count >= k:
                alive, threshold = ones, threshold | 1 << place
            else:
                above += count
                alive = alive & ~sums[place][query]
        floor = max(0, threshold - slack)
        more, equal = np.zeros_like(everyone), everyone
        for place in range(len(sums) - 1, -1, -1):
            bitmap = sums[place][query]
            if floor >> place & 1:
                equal = equal & bitmap
            else:
                more = more | equal & bitmap
                equal = equal & ~bitmap
        return np.flatnonzero(np.unpackbits((more | equal).view(np.uint8), bitorder="little"))


def search_block(index: BlockIndex, ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of a block for each query: (query, row's id, score), ties to smaller ids.

    A row is no candidate for a query of the same id.
    """
    width = max(index.width, queries.shape[1])
    values, queries = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (values, queries))
    # no sum is off by more than the lengths of what rounding the rows and the weights leaves out
    exact = queries[:, :index.width] / step(np.abs(queries).max(initial=0))
    weights = np.rint(exact)
    error = np.linalg.norm(weights, axis=1) * index.blur + np.linalg.norm(exact - weights, axis=1) * index.reach
    if np.abs(values).max(initial=0) * np.abs(queries).max(initial=0) * width > LONG.max:
        error[:] = LONG.max  # scores that stop at the largest long are equal, so any row may be among the best
    sums = index.sums(weights)
    found = []
    for q in range(len(queries)):
        other = ids != query_ids[q]
        rows = index.candidates(sums, q, int(2 * error[q]) + 1, k + len(ids) - int(other.sum()))
        rows = rows[other[rows]]
        score = inner_products(values[rows], np.broadcast_to(queries[q], (len(rows), width)))
        best = np.lexsort((ids[rows], -score.astype(np.float64), -(score >> 1)))[:k] if len(rows) else rows
        found.append((np.full(len(best), query_ids[q]), ids[rows][best], score[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _blocks(rows: int, name: str):
    """Cut a task's vectors into blocks of whole-number components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values, whole = quantised(part.column("vector"))
                ids = part.column("id").to_numpy()[whole]
                if len(ids):
                    yield pa.RecordBatch.from_pydict({
                        f"{name}_ids": pa.array([ids.astype(np.int64).tobytes()]),
                        f"{name}_values": pa.array([values[whole].tobytes()]),
                        f"{name}_rows": pa.array([len(ids)])})
    return run


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["row_ids"] != held:  # one block's rows come one after another
                    held, ids = row["row_ids"], np.frombuffer(row["row_ids"], np.int64)
                    values = np.frombuffer(row["row_values"], np.float64).reshape(row["row_rows"], -1)
                    index = BlockIndex(values)
                queries = np.frombuffer(row["query_values"], np.float64).reshape(row["query_rows"], -1)
                query, other, score = search_block(index, ids, values, np.frombuffer(row["query_ids"], np.int64), queries, k)
                yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": other, "score": score})
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """Each query's k highest inner products with the other vectors: (query_id, rank, vec_id, score).

    Components count as ``floor(256 * x)``.  Ties go to the smaller id; fewer
    than k others give fewer rows.  Rows without an id, and vectors that are
    null or hold a null or non-finite component, take no part; shorter vectors
    are filled with zeros.  Both sides are cut into blocks, and every block of
    rows meets every block of queries.
    """
    pick = lambda df: df.filter(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows = stored(pick(vectors).mapInArrow(_blocks(BLOCK_ROWS, "row"), "row_ids binary, row_values binary, row_rows long")
                  .withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    asked = pick(queries).mapInArrow(_blocks(QUERY_BLOCK, "query"), "query_ids binary, query_values binary, query_rows long")
    every = rows.agg(F.collect_list("block").alias("blocks"))  # one id per BLOCK_ROWS rows
    pairs = (asked.join(F.broadcast(every)).withColumn("block", F.explode("blocks")).drop("blocks")
             .join(rows, "block").sortWithinPartitions("block").drop("block"))
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = top_n_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
