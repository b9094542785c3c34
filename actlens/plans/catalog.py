"""Catalog access: registering tables as views and listing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from actlens.sources.tables import read_table

# The tables of the user-activity data set.
ACTIVITY_TABLES = ["install_log", "user_scores", "ratings", "log_messages", "ip_ranges",
                   "text_feed", "follows", "profiles", "points", "vectors", "svm_lines"]


def register_tables(spark: SparkSession, base_dir: str, names: Sequence[str]) -> SparkSession:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return spark


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The catalog's tables (``SHOW TABLES``) as a ``table_name`` column."""
    stmt = f"SHOW TABLES IN {database}" if database else "SHOW TABLES"
    return spark.sql(stmt).selectExpr("tableName AS table_name")


def run_sql(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name, then run ``statement``.

    Spark's own parser and optimiser handle the statement; there is no
    parsing here.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def group_count(spark: SparkSession, table: str, column: str) -> DataFrame:
    """``count(column)`` per value of ``column``: the NULL group counts 0."""
    return spark.sql(f"SELECT `{column}`, count(`{column}`) AS cnt FROM {table} GROUP BY `{column}`")


def list_catalog_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the activity tables in a fresh session and list its catalog."""
    fresh = spark.newSession()
    register_tables(fresh, base_dir, ACTIVITY_TABLES)
    return list_tables(fresh)
