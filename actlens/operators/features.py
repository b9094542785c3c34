"""Feature preparation: item indexes, multi-hot vectors, labels, scaling, splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actlens.functions.scalar import binary_label, linear_score, sigmoid, uniform_hash
from actlens.operators.relational import on_date, partitions_for, with_global_position


def item_index(installs: DataFrame, date: str | None = None, date_col: str = "report_date",
               item: str = "package") -> DataFrame:
    """Dense zero-based index of the distinct non-NULL items, in binary order."""
    rows = installs.filter(F.col(item).isNotNull())
    if date is not None:
        rows = on_date(rows, date, date_col)
    distinct = rows.select(item).distinct()
    return (with_global_position(distinct, [F.col(item).asc()], "idx", partitions_for(rows))
            .select(item, F.col("idx").cast("int").alias("idx")))


def last_position_index(installs: DataFrame, order: Sequence[Column], date: str | None = None,
                        date_col: str = "report_date", item: str = "package") -> DataFrame:
    """Zero-based position of each item's last row in the stated row order.

    Positions count every row (repeats included), so the numbers have gaps.
    """
    rows = installs.filter(F.col(item).isNotNull())
    if date is not None:
        rows = on_date(rows, date, date_col)
    positioned = with_global_position(rows, list(order), "_pos")
    return positioned.groupBy(item).agg(F.max("_pos").cast("bigint").alias("idx"))


def multi_hot(installs: DataFrame, index: DataFrame, date: str | None = None,
              date_col: str = "report_date", user: str = "user_id",
              item: str = "package") -> DataFrame:
    """One sparse 0/1 vector per user: ``size`` and the sorted distinct ``indices``.

    Repeated rows and items missing from the index have no effect.  The
    index is joined as a table (the planner broadcasts it when it is small).
    """
    rows = installs.filter(F.col(user).isNotNull())
    if date is not None:
        rows = on_date(rows, date, date_col)
    size = int(index.count())
    pairs = rows.select(user, item).distinct()
    # a left join keeps users whose items are all unindexed; collect_list skips their NULLs
    return (pairs.join(index.select(item, "idx"), item, "left")
            .groupBy(user).agg(F.array_sort(F.collect_list("idx")).alias("indices"))
            .select(user, F.lit(size).cast("int").alias("size"), "indices"))


def labeled_examples(features: DataFrame, labels: DataFrame, date: str | None = None,
                     user: str = "user_id", score: str = "score",
                     date_col: str = "score_date") -> DataFrame:
    """Inner join of per-user features with binary labels of the same day.

    Unmatched users drop out, repeated labels multiply rows and NULL scores
    are dropped.
    """
    lab = labels.filter(F.col(score).isNotNull())
    if date is not None:
        lab = on_date(lab, date, date_col)
    lab = lab.select(user, binary_label(F.col(score)).alias("label"))
    return features.join(lab, user)


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation of each column (one row per column)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `m_{c}`, `s_{c}`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) AS (column, mean, std)")


def _z(col: Column, mean, sd) -> Column:
    if sd is None or sd == 0 or mean is None:
        return F.lit(0.0)
    return (col - F.lit(float(mean))) / F.lit(float(sd))


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z") -> DataFrame:
    """Z-scores with the sample standard deviation; a constant column gives 0.0."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return df.select("*", *[_z(F.col(c), stats[f"m{i}"], stats[f"s{i}"]).alias(f"{prefix}{c}")
                            for i, c in enumerate(cols)])


def vector_stats(df: DataFrame, features: str, dims: int) -> tuple[list, list]:
    """Per-position mean and sample standard deviation of an array column."""
    stats = df.agg(*[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(dims)],
                   *[F.stddev_samp(F.col(features)[i]).alias(f"s{i}") for i in range(dims)]).first()
    return [stats[f"m{i}"] for i in range(dims)], [stats[f"s{i}"] for i in range(dims)]


def standardize_vectors(df: DataFrame, features: str, dims: int, name: str = "scaled") -> DataFrame:
    """Standardize each position of a fixed-width array column."""
    means, sds = vector_stats(df, features, dims)
    scaled = [_z(F.col(features)[i], means[i], sds[i]) for i in range(dims)]
    return df.withColumn(name, F.array(*scaled))


def logistic_score(df: DataFrame, cols: Sequence[str], weights: Sequence[float],
                   name: str = "prediction") -> DataFrame:
    """Standardize columns, then ``sigmoid(w0 + sum z_i w_{i+1})``; no training."""
    z = standardize(df, cols, prefix="_z")
    arr = F.array(*[F.col(f"_z{c}") for c in cols])
    return z.withColumn(name, sigmoid(linear_score(arr, weights))).drop(*[f"_z{c}" for c in cols])


def logistic_score_vectors(df: DataFrame, features: str, weights: Sequence[float],
                           name: str = "prediction") -> DataFrame:
    """The same scoring for an array column of width ``len(weights) - 1``."""
    dims = len(weights) - 1
    scaled = standardize_vectors(df, features, dims, "_scaled")
    return scaled.withColumn(name, sigmoid(linear_score(F.col("_scaled"), weights))).drop("_scaled")


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.6, 0.4), seed: int = 11,
                     key: str | None = None, name: str = "split") -> DataFrame:
    """Label each row 'train' or 'test' from a hash of ``key`` and ``seed``.

    The side depends only on the key and the seed, never on partitioning or
    row order, so reruns agree and all rows of one key share a side.  Without
    a key the whole row is the key: equal rows share a side.
    """
    by = F.col(key).cast("string") if key else F.to_json(F.struct(*df.columns))
    share = float(weights[0]) / float(sum(weights))
    u = uniform_hash(by, F.lit(int(seed)))
    return df.withColumn(name, F.when(u < F.lit(share), F.lit("train")).otherwise(F.lit("test")))


def rmse(df: DataFrame, prediction: str = "prediction", label: str = "label") -> float:
    """``sqrt(mean((prediction - label)^2))``."""
    return df.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2)))).first()[0]


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label") -> float:
    """Share of rows whose prediction equals the label."""
    return df.agg(F.avg((F.col(prediction) == F.col(label)).cast("double"))).first()[0]
