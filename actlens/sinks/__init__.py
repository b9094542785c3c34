"""Sinks: delimited files, JDBC tables, Kafka topics and console reports."""

from actlens.sinks.files import write_batch_counts, write_delimited
from actlens.sinks.kafka import kafka_rows, kafka_write_options, write_kafka
from actlens.sinks.report import format_report

__all__ = [
    "write_batch_counts", "write_delimited",
    "kafka_rows", "kafka_write_options", "write_kafka", "format_report",
]
