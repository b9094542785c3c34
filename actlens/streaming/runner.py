"""Starting, draining and reading back streaming queries.

Every query gets its own checkpoint folder, which records the source
offsets (files already read) and the aggregation state, so a query stopped
or lost midway resumes where it left off without counting input twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = "available_now"


def start(df: DataFrame, checkpoint: str, output_mode: str = "update",
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          path: str | None = None, fmt: str = "parquet",
          trigger: str = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Start a query into ``foreach_batch`` or a file sink at ``path``.

    ``trigger`` is ``"available_now"`` (read what is there, then stop) or a
    processing-time interval such as ``"3 seconds"``.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger == AVAILABLE_NOW:
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=trigger)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    return w.format(fmt).start(path)


def drain(query: StreamingQuery, stop: bool = True) -> None:
    """Process all input available now; stop a processing-time query afterwards."""
    if stop and query.isActive:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def changelog_writer(path: str, batch_col: str = "batch_id") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that stores each batch's rows under its batch id.

    A retried batch overwrites its own folder, so the log is exactly-once
    even though the sink is re-run after a failure.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{batch_col}={batch_id}")
    return write


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                  batch_col: str = "batch_id") -> DataFrame:
    """The newest version of each key in a changelog written by ``changelog_writer``."""
    log = spark.read.parquet(path)
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(batch_col)).alias("_v")
    return (log.groupBy(*keys).agg(newest)
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def last_batch(spark: SparkSession, path: str, batch_col: str = "batch_id") -> DataFrame:
    """Rows of the newest batch in a changelog folder."""
    log = spark.read.parquet(path)
    newest = log.agg(F.max(batch_col)).first()[0]
    return log.filter(F.col(batch_col) == F.lit(newest)).drop(batch_col)
