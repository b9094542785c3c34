"""General relational building blocks: top-k, per-group top-n, positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actlens.session import ensure_checkpoint_dir

# Lookups with at most this many rows are shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      known_bound: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else as is.

    ``known_bound`` is an upper bound on the row count that holds by
    construction (a top-k list has at most k rows); when it is within the
    limit no counting job is needed.  Above the limit the join falls back to
    a shuffle join, and adaptive execution may still broadcast it if its real
    size turns out small.
    """
    if known_bound is not None and known_bound <= max_rows:
        return F.broadcast(df)
    small = df.limit(int(max_rows) + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def on_date(df: DataFrame, date: str, col: str = "date") -> DataFrame:
    """Rows of one day; the filter reaches the Parquet scan."""
    return df.filter(F.col(col) == F.lit(date).cast("date"))


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Rows per key (map-side partial counts, then one shuffle on the key)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def partitions_for(df: DataFrame) -> int:
    """A partition count that grows with the input: its own splits, at least the cores.

    File scans split inputs into pieces of ``spark.sql.files.maxPartitionBytes``,
    so keeping at least that many partitions keeps each one bounded in size;
    the core count keeps small inputs spread over the whole cluster.  ``df``
    should be a scan: counting the partitions of a join or an aggregate runs it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(df.rdd.getNumPartitions(), cores, 1)


def spread_small(df: DataFrame) -> DataFrame:
    """Spread a batch input that has fewer partitions than cores over all cores.

    A small table in one file arrives as one or two partitions, which would
    leave CPU-heavy per-row work (regex parsing) to a task or two.  Inputs
    with at least as many partitions as cores, as any large table has, and
    streams are returned as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with an optional 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, never a full sort.  The rank
    is then numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(int(k))
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``n`` best rows per group, ranked 1..n.

    Filtering directly on ``row_number`` lets Spark insert a per-partition
    group limit before the shuffle, so each task keeps only ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= int(n))


def preview(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """First ``n`` rows in a stated order."""
    return df.orderBy(*order).limit(int(n))


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "pos",
                         num_partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without funnelling them through one task.

    Rows are range-partitioned on the order (the only shuffle), sorted and
    numbered inside each partition, checkpointed, and shifted by the row count of all earlier partitions (a
    table with one row per partition).  Rows equal in every order column land in the same
    partition, so ties stay contiguous.
    """
    n = num_partitions or partitions_for(df)
    # the id's upper bits are the partition, its lower 33 bits the row's number there
    local = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
             .withColumn("_id", F.monotonically_increasing_id())
             .select(*df.columns, F.shiftright("_id", 33).alias("_pid"),
                     F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local")))
    # written once to the reliable checkpoint folder: the offsets and the rows
    # below read the same numbering, even if an executor is lost meanwhile
    ensure_checkpoint_dir(df.sparkSession)
    local = local.checkpoint()
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    # one row per partition: a bounded broadcast
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def scalar(df: DataFrame, expr: Column):
    """Evaluate one aggregate over ``df`` and return it as a Python value."""
    return df.agg(expr.alias("v")).first()["v"]
