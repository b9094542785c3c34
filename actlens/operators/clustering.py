"""Clustering: nearest-centre assignment, cost, and k-means with many restarts."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sq_dist(x: Column, y: Column, c: Sequence[float]) -> Column:
    return F.pow(x - F.lit(float(c[0])), 2) + F.pow(y - F.lit(float(c[1])), 2)


def nearest_centre(x: Column, y: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Number of the nearest centre (squared Euclidean distance); ties go to the lower number."""
    structs = [F.struct(_sq_dist(x, y, c).alias("d"), F.lit(i).alias("i"))
               for i, c in enumerate(centres)]
    return F.array_min(F.array(*structs))["i"]


def nearest_sq_distance(x: Column, y: Column, centres: Sequence[Sequence[float]]) -> Column:
    return F.least(*[_sq_dist(x, y, c) for c in centres])


def assign_clusters(points: DataFrame, centres: Sequence[Sequence[float]], x: str = "x",
                    y: str = "y", name: str = "cluster") -> DataFrame:
    """Label each point with its nearest given centre."""
    return points.withColumn(name, nearest_centre(F.col(x), F.col(y), centres).cast("int"))


def clustering_cost(points: DataFrame, centres: Sequence[Sequence[float]], x: str = "x",
                    y: str = "y") -> DataFrame:
    """Rows and the sum of squared distances to the nearest centre (WSSSE)."""
    return points.agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(nearest_sq_distance(F.col(x), F.col(y), centres)).alias("cost"))


# -- k-means with parallel restarts --------------------------------------------
#
# All restarts advance together: every pass over the data is one Spark job in
# which each task scores its rows against the centres of every run (a few
# thousand numbers shipped with the task) and emits per-(run, cluster)
# partial sums.  Only those sums, one row per run and cluster, reach the
# driver; the rows never leave their partitions.

SEEDING_ROUNDS = 3
BLOCK_DISTANCES = 1 << 21


def _mix64(z: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-spread 64-bit hash of 64-bit inputs."""
    with np.errstate(over="ignore"):
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _uniform(ids: np.ndarray, runs: int, step: int, seed: int) -> np.ndarray:
    """(n, runs) uniforms in (0, 1) from (id, run, step, seed), independent of partitioning."""
    base = ids.astype(np.uint64)[:, None]
    run = np.arange(runs, dtype=np.uint64)[None, :]
    with np.errstate(over="ignore"):
        key = (base * np.uint64(0x9E3779B97F4A7C15)
               + _mix64(run + np.uint64(seed) * np.uint64(1000003)
                        + np.uint64(step) * np.uint64(7919)))
    h = _mix64(key) >> np.uint64(11)
    return (h.astype(np.float64) + 0.5) / float(1 << 53)


def _sq_dists(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """(n, R, k) squared distances from rows to each run's centres."""
    r, k, d = centres.shape
    flat = centres.reshape(r * k, d)
    d2 = (x * x).sum(1)[:, None] + (flat * flat).sum(1)[None, :] - 2.0 * x @ flat.T
    return np.maximum(d2, 0.0).reshape(len(x), r, k)


def _blocks(batches: Iterator, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and features in blocks small enough to hold ``width`` distances for each row."""
    rows = max(1, BLOCK_DISTANCES // width)
    for b in batches:
        for first in range(0, len(b), rows):
            part = b.iloc[first:first + rows]
            yield part["id"].to_numpy(), np.stack(part["f"].to_numpy()).astype(np.float64)


def _draw_pass(data: DataFrame, centres: np.ndarray | None, draws: int, runs: int, step: int, seed: int,
               dims: int) -> np.ndarray:
    """Draw up to ``draws`` rows per run, likelier the farther they lie from the run's centres: (runs, draws, dims).

    Each task gives its rows random keys ``-log(u) / D^2`` and keeps the
    lowest; the lowest of all tasks are the draw.  Where a run has fewer rows
    away from its centres, its first centre fills the gaps.
    """
    def task(batches):
        import pandas as pd
        keys, rows = np.full((draws, runs), np.inf), np.zeros((draws, runs, dims))
        for ids, x in _blocks(batches, runs * (1 if centres is None else centres.shape[1])):
            w = np.ones((len(x), runs)) if centres is None else _sq_dists(x, centres).min(axis=2)
            with np.errstate(divide="ignore"):
                key = np.where(w > 0, -np.log(_uniform(ids, runs, step, seed)) / w, np.inf)
            if len(x) > draws:
                low = np.argpartition(key, draws - 1, axis=0)[:draws]
            else:
                low = np.repeat(np.arange(len(x))[:, None], runs, axis=1)
            keys = np.concatenate([keys, np.take_along_axis(key, low, axis=0)])
            rows = np.concatenate([rows, x[low]])
            best = np.argsort(keys, axis=0)[:draws]
            keys, rows = np.take_along_axis(keys, best, axis=0), np.take_along_axis(rows, best[:, :, None], axis=0)
        place, run = np.nonzero(np.isfinite(keys))
        if len(run):
            yield pd.DataFrame({"run": run, "key": keys[place, run], "f": list(rows[place, run])})

    lowest = Window.partitionBy("run").orderBy("key")
    drawn = (data.mapInPandas(task, "run INT, key DOUBLE, f ARRAY<DOUBLE>")
             .withColumn("place", F.row_number().over(lowest)).filter(F.col("place") <= draws).collect())
    out = np.zeros((runs, draws, dims)) if centres is None else np.repeat(centres[:, :1], draws, axis=1)
    for row in drawn:
        out[row["run"], row["place"] - 1] = row["f"]
    return out


def _chosen(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` of each run's weighted candidates, far from each other (k-means++)."""
    rng, every, picked, near = np.random.default_rng(seed), np.arange(len(candidates)), [], np.ones(weights.shape)
    for i in range(k):
        with np.errstate(divide="ignore"):
            picked.append(candidates[every, (rng.exponential(size=weights.shape) / (weights * near)).argmin(axis=1)])
        away = ((candidates - picked[-1][:, None]) ** 2).sum(axis=2)
        near = np.minimum(near, away) if i else away
    return np.stack(picked, axis=1)


def _first_centres(data: DataFrame, k: int, runs: int, seed: int, dims: int) -> np.ndarray:
    """Starting centres of every run by oversampling (k-means||): few passes, however many centres.

    Every round draws k rows at once.  The candidates are then weighted by the
    rows nearest to them, and k of them chosen.
    """
    centres = _draw_pass(data, None, 1, runs, 0, seed, dims)
    for step in range(1, SEEDING_ROUNDS + 1):
        centres = np.concatenate([centres, _draw_pass(data, centres, k, runs, step, seed, dims)], axis=1)
    weights, _, _ = _lloyd_pass(data, centres, dims)
    return _chosen(centres, weights, k, seed)


def _lloyd_pass(data: DataFrame, centres: np.ndarray, dims: int):
    """Per-run, per-cluster counts, coordinate sums and costs for the current centres."""
    runs, k, _ = centres.shape

    def task(batches):
        import pandas as pd
        counts = np.zeros(runs * k)
        costs = np.zeros(runs * k)
        sums = np.zeros((dims, runs * k))
        offsets = (np.arange(runs) * k)[None, :]
        for _, x in _blocks(batches, runs * k):
            d2 = _sq_dists(x, centres)
            lab = d2.argmin(axis=2)
            best = np.take_along_axis(d2, lab[:, :, None], axis=2)[:, :, 0]
            flat = (lab + offsets).ravel()
            counts += np.bincount(flat, minlength=runs * k)
            costs += np.bincount(flat, weights=best.ravel(), minlength=runs * k)
            for j in range(dims):
                sums[j] += np.bincount(flat, weights=np.repeat(x[:, j], runs), minlength=runs * k)
        out = pd.DataFrame({"run": np.repeat(np.arange(runs), k), "cluster": np.tile(np.arange(k), runs),
                            "n": counts, "cost": costs})
        for j in range(dims):
            out[f"s{j}"] = sums[j]
        yield out

    schema = "run INT, cluster INT, n DOUBLE, cost DOUBLE, " + ", ".join(
        f"s{j} DOUBLE" for j in range(dims))
    agg = (data.mapInPandas(task, schema).groupBy("run", "cluster")
           .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"),
                *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dims)])
           .collect())
    n = np.zeros((runs, k))
    cost = np.zeros((runs, k))
    s = np.zeros((runs, k, dims))
    for row in agg:
        r, c = row["run"], row["cluster"]
        n[r, c], cost[r, c] = row["n"], row["cost"]
        s[r, c] = [row[f"s{j}"] for j in range(dims)]
    return n, cost, s


def _ship_with_tasks() -> None:
    """Send this module's helpers with the task code, so executors need no install."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def kmeans_restarts(points: DataFrame, id_col: str, features: str, k: int = 10,
                    max_iter: int = 100, runs: int = 100, seed: int = 1,
                    tol: float = 1e-4) -> tuple[np.ndarray, np.ndarray, float]:
    """Lloyd's k-means from ``runs`` starts at once; keep the cheapest run.

    Returns the best run's centres (k, d), cluster sizes and total cost.
    ``id_col`` gives each row a stable identity for the seeded draws.
    """
    _ship_with_tasks()
    data = points.select(F.col(id_col).alias("id"), F.col(features).alias("f"))
    cores = data.sparkSession.sparkContext.defaultParallelism
    if data.rdd.getNumPartitions() < cores:
        # a small table read from one file would otherwise score in one task
        data = data.repartition(cores)
    data = data.persist()
    first = data.select("f").first()
    if first is None:
        data.unpersist()
        raise ValueError("no rows to cluster")
    dims = len(first["f"])
    centres = _first_centres(data, k, runs, seed, dims)
    active = np.ones(runs, dtype=bool)
    for _ in range(int(max_iter)):
        live = np.flatnonzero(active)
        # converged runs keep their centres; only the others are scored again
        n, _, s = _lloyd_pass(data, centres[live], dims)
        current = centres[live]
        moved = np.where(n[:, :, None] > 0, s / np.maximum(n, 1)[:, :, None], current)
        shift = np.sqrt(((moved - current) ** 2).sum(axis=2)).max(axis=1)
        centres[live] = moved
        active[live[shift <= tol]] = False
        if not active.any():
            break
    n, cost, _ = _lloyd_pass(data, centres, dims)
    data.unpersist()
    total = cost.sum(axis=1)
    best = int(total.argmin())
    return centres[best], n[best], float(total[best])
