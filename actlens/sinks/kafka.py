"""Publishing rows to a Kafka topic with a string key and value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_write_options(servers: str, topic: str, acks: str = "1") -> dict[str, str]:
    """Writer options: one broker acknowledgement per message, as by default."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": str(acks)}


def kafka_rows(df: DataFrame, key_col: str | None = "key", value_col: str = "value") -> DataFrame:
    """The ``key``/``value`` string columns a Kafka writer publishes."""
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return df.select(key.alias("key"), F.col(value_col).cast("string").alias("value"))


def write_kafka(df: DataFrame, servers: str, topic: str, key_col: str | None = "key",
                value_col: str = "value", acks: str = "1") -> None:
    """Publish each row; needs the ``spark-sql-kafka`` package on the classpath."""
    out = kafka_rows(df, key_col, value_col)
    out.write.format("kafka").options(**kafka_write_options(servers, topic, acks)).save()
