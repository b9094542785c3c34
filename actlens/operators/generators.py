"""Seeded stand-in tables derived from the ids of a real table.

Every value is a hash of (id, seed, position), so the same ids and seed give
the same rows whatever the partitioning or row order, and the work scales
with the id table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actlens.functions.scalar import uniform_hash

# The ten cluster centres of the clustered stand-in points.
TEN_CENTRES = [(1, 1), (10, 10), (10, 20), (20, 10), (20, 20),
               (30, 20), (30, 10), (30, 30), (20, 30), (10, 30)]


def _u(id_col: str, seed: int, salt: int):
    return uniform_hash(F.col(id_col), F.lit(int(seed)), F.lit(int(salt)))


def uniform_points(ids: DataFrame, id_col: str = "id", x_max: int = 4000, y_max: int = 8000,
                   seed: int = 7) -> DataFrame:
    """Whole-number points with 0 <= x < x_max and 0 <= y < y_max, one per distinct id."""
    base = ids.select(F.col(id_col).alias("id")).filter(F.col("id").isNotNull()).distinct()
    return base.select(
        "id",
        F.floor(_u("id", seed, 0) * F.lit(x_max)).cast("double").alias("x"),
        F.floor(_u("id", seed, 1) * F.lit(y_max)).cast("double").alias("y"))


def clustered_points(ids: DataFrame, id_col: str = "id",
                     centres: Sequence[tuple[float, float]] = TEN_CENTRES,
                     seed: int = 7) -> DataFrame:
    """Each id picks a centre (cx, cy) and lands in [cx, cx + 1) x [cy, cy + 1)."""
    cx = F.array(*[F.lit(float(c[0])) for c in centres])
    cy = F.array(*[F.lit(float(c[1])) for c in centres])
    base = ids.select(F.col(id_col).alias("id")).filter(F.col("id").isNotNull()).distinct()
    pick = F.floor(_u("id", seed, 0) * F.lit(len(centres))).cast("int")
    return (base.withColumn("_c", pick)
            .select("id",
                    (F.get(cx, F.col("_c")) + _u("id", seed, 1)).alias("x"),
                    (F.get(cy, F.col("_c")) + _u("id", seed, 2)).alias("y")))


def random_examples(ids: DataFrame, id_col: str = "id", dims: int = 5, seed: int = 1,
                    feature_max: float = 20.0) -> DataFrame:
    """Features uniform in [0, feature_max) and a label uniform in [0, 1), per distinct id."""
    base = ids.select(F.col(id_col).alias("id")).filter(F.col("id").isNotNull()).distinct()
    feats = F.array(*[_u("id", seed, j) * F.lit(float(feature_max)) for j in range(dims)])
    return base.select("id", feats.alias("features"), _u("id", seed, dims).alias("label"))
