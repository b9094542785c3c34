"""Pairs of items that share a basket, without one task for a heavy basket.

A basket of n items makes about n * n / 2 pairs.  The items of a heavy basket
are therefore dealt into blocks, and every pair of blocks is joined on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actlens.operators.relational import BROADCAST_ROW_LIMIT

# Items of a basket that one join key holds at most, on average.
ITEMS_PER_BLOCK = 1_000
# Joins of two blocks that one task gets, on average.
JOINS_PER_TASK = 50


def heavy_baskets(rows: DataFrame, basket: Sequence[str], per_block: int = ITEMS_PER_BLOCK) -> tuple[DataFrame, int, int] | None:
    """Baskets with more than ``per_block`` rows and their number of ``_blocks``; how many blocks and pairs of blocks.

    None if there are none; marked for broadcast when they are few.
    """
    found = (rows.groupBy(*basket).agg(F.ceil(F.count(F.lit(1)) / int(per_block)).alias("_blocks"))
             .filter("_blocks > 1"))
    n, all_blocks, joins = found.agg(F.count(F.lit(1)), F.sum("_blocks"), F.sum(F.col("_blocks") * F.col("_blocks"))).first()
    if not n:
        return None
    return F.broadcast(found) if n <= BROADCAST_ROW_LIMIT else found, all_blocks, joins


def item_pairs(rows: DataFrame, basket: Sequence[str], item: str, values: Sequence[str],
               largest: int | None = None, counted: DataFrame | None = None,
               per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Every pair of different items of a basket once, the greater item first.

    ``rows`` has one row per (basket, item).  The result holds the basket,
    ``item1``, ``item2`` and the value columns of both sides, named with 1 and
    2 at the end.  ``largest`` is a known bound on a basket's items; within one
    block, no heavy baskets are looked for.  ``counted`` may name a table with
    at least as many rows of each basket whose rows are cheaper to count.
    Rows without a basket or item pair with nothing.
    """
    one, two = (rows.select(*basket, F.col(item).alias(f"item{side}"), *(F.col(v).alias(f"{v}{side}") for v in values))
                for side in (1, 2))
    keys = list(basket)
    heavy = None if largest is not None and largest <= per_block else heavy_baskets(
        rows if counted is None else counted, basket, per_block)
    if heavy is not None:
        heavy, _, joins = heavy
        blocks = F.coalesce("_blocks", F.lit(1).cast("bigint"))
        own = lambda side: F.pmod(F.xxhash64(f"item{side}"), blocks)
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
        # the first side's block and the second side's block name the join of two blocks
        one = one.join(heavy, keys, "left").select(*one.columns, own(1).alias("_first"), every.alias("_second"))
        two = two.join(heavy, keys, "left").select(*two.columns, every.alias("_first"), own(2).alias("_second"))
        keys += ["_first", "_second"]
        # the rows are few before they pair up, so adaptive execution must not merge their partitions
        tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), joins // JOINS_PER_TASK)
        one, two = one.repartition(tasks, *keys), two.repartition(tasks, *keys)
    return one.join(two, keys).filter(F.col("item1") > F.col("item2")).drop("_first", "_second")


def spread_join(left: DataFrame, right: DataFrame, key: str, by: str, per_block: int) -> DataFrame:
    """An inner join on ``key`` in which the left rows of a very frequent key are dealt into blocks.

    ``by`` tells the left rows of a key apart.  The key's right rows are
    repeated for each block, so no task pairs all rows of both sides.
    """
    heavy = heavy_baskets(left, [key], per_block)
    if heavy is None:
        return left.join(right, key)
    heavy, all_blocks, _ = heavy
    blocks = F.coalesce("_blocks", F.lit(1).cast("bigint"))
    left = left.join(heavy, key, "left").select(*left.columns, F.pmod(F.xxhash64(by), blocks).alias("_block"))
    right = right.join(heavy, key, "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("_block"))
    tasks = max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), all_blocks)
    return left.repartition(tasks, key, "_block").join(right.repartition(tasks, key, "_block"), [key, "_block"]).drop("_block")
