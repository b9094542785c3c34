"""File jobs: delimited output written only when the target folder is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actlens.session import fresh_path
from actlens.sinks.files import write_delimited
from actlens.sources.tables import read_table


def write_points_if_absent(spark: SparkSession, points: DataFrame, path: str) -> DataFrame:
    """Write points as ``point_id,x,y`` lines, then try again in create-only mode.

    The second write finds the folder and leaves it untouched; the folder is
    read back with the declared schema.
    """
    write_delimited(points.select("point_id", "x", "y"), path, ",", mode="if_absent")
    write_delimited(points.select("point_id", "x", "y"), path, ",", mode="if_absent")
    return spark.read.schema("point_id BIGINT, x DOUBLE, y DOUBLE").csv(path)


def write_delimited_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """The points table written once to a new folder and read back."""
    return write_points_if_absent(spark, read_table(spark, base_dir, "points"),
                                  fresh_path(spark, "points-csv"))


WRITE_DELIMITED_IF_ABSENT_SQL = "SELECT point_id, x, y FROM points"
