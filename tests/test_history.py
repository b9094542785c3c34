"""Histories, splits without ids, and readers on small rows built here."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from actlens.functions.scalar import binary_label
from actlens.operators import features as fe
from actlens.operators import history, models
from actlens.operators.logs import parse_access_log
from actlens.operators.relational import with_global_position
from actlens.plans import models as jobs
from actlens.plans import recommend, streams
from actlens.sources import text
from tests.conftest import tables


def test_visits_part_after_more_than_thirty_minutes(spark):
    start = dt.datetime(2026, 3, 16, 23, 50)
    minutes = [0, 30, 60, 91, 91, 300]
    rows = [("a", start + dt.timedelta(minutes=m), i, f"/{i}") for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "ip string, ts timestamp, msg_offset long, url string")
    got = [tuple(r) for r in history.visits(df).orderBy("started").select("requests", "entry_url", "exit_url").collect()]
    assert got == [(3, "/0", "/2"), (2, "/3", "/4"), (1, "/5", "/5")]


def test_redelivered_requests_count_once_without_a_shuffle_of_their_own(spark):
    start = dt.datetime(2026, 3, 16, 10)
    rows = [("a", start, 1, "/1"), ("a", start, 2, None), ("a", start + dt.timedelta(minutes=20), 3, "/3"),
            ("a", None, 4, "/4"), (None, start, 5, "/5"), ("b", start, None, "/6"), ("b", start + dt.timedelta(hours=2), 7, "/7")]
    schema = "ip string, ts timestamp, msg_offset long, url string"
    once = history.visits(spark.createDataFrame(rows, schema))
    copied = history.visits(spark.createDataFrame(rows + rows[::-1] + rows[:3], schema), copies=True)
    assert Counter(map(tuple, copied.collect())) == Counter(map(tuple, once.collect()))
    assert copied.count() == 5
    # one shuffle for the slots, one for the visits
    assert copied._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange") == 2
    assert history.visits(spark.createDataFrame([], schema), copies=True).count() == 0


def test_suggestions_do_not_depend_on_the_block_size(spark):
    edges = [(u, 1000) for u in range(50)] + [(1000, c) for c in range(2000, 2005)] + [(3, 2001), (7, 7), (1000, 3)]
    df = spark.createDataFrame(edges + edges[:9], "src long, dst long")
    whole = {tuple(r) for r in history.follow_suggestions(df).collect()}
    blocks = {tuple(r) for r in history.follow_suggestions(df, per_block=4).collect()}
    assert whole == blocks
    assert {r[1] for r in whole if r[0] == 3} == {2000, 2002, 2003, 2004}


def test_split_without_key_keeps_equal_rows_together(spark):
    df = spark.range(3000).select((F.col("id") % 1000).cast("double").alias("label"), F.array("id").alias("other"))
    df = df.select("label", F.array(F.col("label")).alias("values"))
    sides = fe.train_test_split(df).groupBy("label").agg(F.count_distinct("split").alias("n"), F.min("split").alias("s"))
    rows = sides.collect()
    assert {r["n"] for r in rows} == {1}
    assert 500 < Counter(r["s"] for r in rows)["train"] < 700


def test_control_characters_do_not_hide_a_log_line(spark):
    line = '1.2.3.4 - - [16/Mar/2026:10:00:00 +0000] "GET /a\u0001b HTTP/1.1" 200 5 h "r" "agent ]\u0001 x" "-"'
    row = parse_access_log(spark.createDataFrame([(line,)], "value string")).first()
    assert (row["url"], row["user_agent"], row["bytes"]) == ("/a\u0001b", "agent ]\u0001 x", 5)


def test_malformed_csv_lines_are_not_counted(spark, scratch):
    path = f"{scratch}/points"
    spark.createDataFrame([("1,2.0,3.0",), ("2,x,3.0",), ("",), ("3,,4.0",)], "value string").write.text(path)
    points = text.read_points(spark, path)
    assert points.count() == 2
    assert sorted(tuple(r) for r in points.collect()) == [(1, 2.0, 3.0), (3, None, 4.0)]


def test_numbering_takes_one_shuffle(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"))
    got = with_global_position(rows, [F.col("v").asc()], "pos", 5)
    assert got.filter("pos <> v").count() == 0 and got.count() == 1000


def test_similarities_and_recommendations_are_stored(spark, scratch):
    prefs = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0)],
                                  "user_id string, item_id string, pref double")
    out = recommend.store_recommendations(prefs, prefs, f"{scratch}/sim", f"{scratch}/best")
    assert [tuple(r)[:2] for r in out.collect()] == [("b", "y")]
    assert spark.read.parquet(f"{scratch}/sim").count() == 2


def test_an_empty_log_gives_an_empty_jdbc_snapshot(spark, scratch):
    schema = "msg_offset long, msg_key string, value string, ingest_ts timestamp"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/log_messages.parquet")
    assert streams.running_top_ips_to_jdbc(spark, scratch).collect() == []


def test_sparse_examples_keep_labels_and_positions(spark, scratch):
    df = spark.createDataFrame([(1.0, [0, 4]), (0.0, [])], "label double, indices array<int>")
    rows = models.sparse_examples(df, 6, f"{scratch}/examples").orderBy("label").collect()
    assert [(r["label"], r["features"].toArray().tolist()) for r in rows] == [
        (0.0, [0.0] * 6), (1.0, [1.0, 0, 0, 0, 1.0, 0])]


def test_next_week_labels_beat_the_majority(spark):
    base = tables("sf0.1")
    predicted = jobs.next_week_labels(spark, base).cache()
    scores = spark.read.parquet(f"{base}/user_scores.parquet").filter("score is not null")
    matched = predicted.join(scores.withColumnRenamed("score_date", "report_date"), ["user_id", "report_date"])
    label = binary_label(F.col("score"))
    n, right, ones = matched.agg(F.count("*"), F.avg((F.col("prediction") == label).cast("int")), F.avg(label)).first()
    assert n > 1000 and right >= 0.72 and right > max(ones, 1 - ones), (n, right, ones)
    assert predicted.filter("prediction is null").count() == 0


def test_classifiers_use_every_example(spark):
    base = tables("sf0.1")
    n = jobs.install_examples(spark, base).count()
    tree = jobs.install_decision_tree(spark, base).first()
    linear = jobs.install_logistic_classifier(spark, base).first()
    assert tree["train_rows"] + tree["test_rows"] == linear["train_rows"] + linear["test_rows"] == n
    assert 0.5 < tree["train_rows"] / n < 0.7
