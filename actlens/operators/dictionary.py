"""A numbered dictionary of items that only grows.

An item keeps its number for good, so a model saved on one day can score
later days, when new items have appeared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.operators.relational import checked_broadcast, with_global_position


def read_dictionary(spark: SparkSession, path: str, item: str = "package") -> DataFrame:
    """The dictionary stored at ``path``: (item, idx, added_on)."""
    return spark.read.schema(f"`{item}` string, idx int, added_on date").parquet(path)


def extend_dictionary(arrivals: DataFrame, path: str, item: str = "package", day: str = "day") -> DataFrame:
    """Number the items of one or more days' arrivals that the dictionary at ``path`` doesn't hold yet.

    New items get the next free numbers, by the day they first arrive and in
    binary order within a day; each day's are stored in a folder of their own.
    Bringing a day again changes nothing.  Without a dictionary, one is begun.
    """
    spark = arrivals.sparkSession
    spark.createDataFrame([], f"`{item}` string, idx int").write.mode("ignore").parquet(path)
    known = read_dictionary(spark, path, item)
    new = (arrivals.filter(F.col(item).isNotNull()).groupBy(item).agg(F.min(day).alias("added_on"))
           .join(known.select(item), item, "left_anti"))
    numbered = with_global_position(new, [F.col("added_on").asc(), F.col(item).asc()], "_pos")
    (numbered.select(item, (F.col("_pos") + known.count()).cast("int").alias("idx"), "added_on")
     .write.mode("append").partitionBy("added_on").parquet(path))
    return read_dictionary(spark, path, item)


def score_reports(reports: DataFrame, dictionary: DataFrame, model, keys: list[str], item: str = "package") -> DataFrame:
    """Binary predictions of a saved linear classifier for sets of items: (keys, prediction).

    The model's positions are the dictionary's numbers.  Items that are newer
    than the model have no weight, so they have no effect.
    """
    spark = reports.sparkSession
    weights = [(i, float(w)) for i, w in enumerate(model.coefficients.toArray()) if w]
    weights = dictionary.join(spark.createDataFrame(weights, "idx int, _weight double"), "idx").select(item, "_weight")
    total = F.coalesce(F.sum("_weight"), F.lit(0.0)) + F.lit(float(model.intercept))
    return (reports.select(*keys, item).distinct().join(checked_broadcast(weights), item, "left")
            .groupBy(*keys).agg((total > 0).cast("double").alias("prediction")))
