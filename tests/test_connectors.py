"""Connectors that need an outside service: options and row mapping only."""
from actlens.sinks.kafka import kafka_rows, kafka_write_options


def test_kafka_writer_options():
    assert kafka_write_options("broker:9092", "logs") == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "logs", "kafka.acks": "1"}


def test_kafka_rows_are_string_key_and_value(spark):
    df = spark.createDataFrame([("10.0.0.1", "line a"), (None, "line b")], "ip STRING, line STRING")
    out = kafka_rows(df, "ip", "line")
    assert out.columns == ["key", "value"]
    assert [tuple(r) for r in out.collect()] == [("10.0.0.1", "line a"), (None, "line b")]
    assert [r["key"] for r in kafka_rows(df, None, "line").collect()] == [None, None]


def test_sql_helpers(spark):
    from actlens.plans.catalog import group_count, list_tables, run_sql
    from actlens.sources.tables import from_rows
    t = from_rows(spark, [("a", "x"), ("b", None), ("c", None)], "k STRING, channel STRING")
    out = run_sql(spark, "SELECT l.k FROM t_sql AS l WHERE l.channel = 'x'", t_sql=t)
    assert [r["k"] for r in out.collect()] == ["a"]
    counts = {r["channel"]: r["cnt"] for r in group_count(spark, "t_sql", "channel").collect()}
    assert counts == {"x": 1, None: 0}
    assert "t_sql" in [r["table_name"] for r in list_tables(spark).collect()]


def test_catalog_lists_exactly_the_inputs(spark):
    from actlens.plans import catalog, graph
    from tests.conftest import tables
    graph.follower_pagerank(spark, tables("sf0.001")).collect()
    names = sorted(r["table_name"] for r in catalog.list_catalog_tables(spark, tables("sf0.001")).collect())
    assert names == sorted(catalog.ACTIVITY_TABLES)


def test_delimited_writer_creates_only_when_missing(spark, scratch):
    from actlens.sinks.files import write_delimited
    first = spark.createDataFrame([(1, 1.0, None)], "point_id BIGINT, x DOUBLE, y DOUBLE")
    second = spark.createDataFrame([(2, 2.0, 2.0)], "point_id BIGINT, x DOUBLE, y DOUBLE")
    path = f"{scratch}/points"
    schema = "point_id BIGINT, x DOUBLE, y DOUBLE"
    write_delimited(first, path)
    write_delimited(second, path)
    assert [tuple(r) for r in spark.read.schema(schema).csv(path).collect()] == [(1, 1.0, None)]
    write_delimited(second, path, mode="overwrite")
    assert [tuple(r) for r in spark.read.schema(schema).csv(path).collect()] == [(2, 2.0, 2.0)]
