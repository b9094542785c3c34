"""Intermediate tables in the session's shared folder, and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actlens.session import fresh_path

_SLOTS = 1 << 30


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the shared folder and read them back.

    Later steps read files, so they neither repeat the work nor lose it with an executor.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def class_sample(rows: DataFrame, label: str, key: str, per_class: int, max_classes: int) -> DataFrame:
    """About ``per_class`` rows of each of the most frequent labels, chosen by a hash of the key.

    The expected size is at most ``per_class * max_classes`` rows; the same
    rows are chosen however the table is laid out.  Rows without a label are left out.
    """
    sizes = (rows.filter(F.col(label).isNotNull()).groupBy(F.col(label).alias("_class"))
             .agg(F.count(F.lit(1)).alias("_size"))
             .orderBy(F.desc("_size"), "_class").limit(int(max_classes)))
    slot = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(_SLOTS))
    return (rows.join(F.broadcast(sizes), F.col(label) == F.col("_class"))
            .filter(slot < F.lit(float(per_class)) / F.col("_size") * _SLOTS)
            .drop("_class", "_size"))
