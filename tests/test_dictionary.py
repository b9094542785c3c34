"""The growing dictionary, saved models on later days, and users over ranges of dates."""

import datetime as dt

from pyspark.sql import functions as F

from actlens.operators import dictionary as di
from actlens.operators import installs, models
from actlens.plans import models as jobs
from actlens.session import fresh_path
from tests.conftest import tables

DAY = [dt.date(2026, 3, d) for d in range(1, 9)]
ARRIVALS = [("b", 0), ("é", 0), ("Z", 0), ("b", 0), (None, 0), ("a", 1), ("b", 1), ("B ", 1), ("c", 3), ("a", 3), ("0", 3)]


def test_days_one_by_one_or_together_give_the_same_numbers(spark, scratch):
    rows = spark.createDataFrame([(p, DAY[d]) for p, d in ARRIVALS], "package string, day date")
    read = lambda df: {tuple(r) for r in df.collect()}
    together = read(di.extend_dictionary(rows, f"{scratch}/all"))
    assert together == {(p, i, DAY[d]) for i, (p, d) in enumerate(
        [("Z", 0), ("b", 0), ("é", 0), ("B ", 1), ("a", 1), ("0", 3), ("c", 3)])}
    for d in (0, 1, 1, 2, 3, 0):  # days may come again
        so_far = read(di.extend_dictionary(rows.filter(F.col("day") == DAY[d]), f"{scratch}/daily"))
        assert so_far >= {r for r in together if r[2] <= DAY[d]} and so_far <= together
    assert so_far == together


def test_a_saved_model_scores_later_reports(spark, scratch):
    rows = spark.createDataFrame([("good", DAY[0]), ("bad", DAY[0]), ("new", DAY[1])], "package string, day date")
    known = di.extend_dictionary(rows.filter(F.col("day") == DAY[0]), f"{scratch}/d")
    examples = spark.createDataFrame([(1.0, [1]), (0.0, [0]), (1.0, [1]), (0.0, [0, 1])], "label double, indices array<int>")
    path = f"{scratch}/model"
    models.save_model(models.fit_logistic(models.sparse_examples(examples, known.count(), f"{scratch}/x"), intercept=True,
                                          penalty=0.01), path)
    grown = di.extend_dictionary(rows, f"{scratch}/d")
    reports = spark.createDataFrame([("u", "good"), ("u", "new"), ("u", "good"), ("v", "bad"), ("v", "unheard of"), ("w", "good")],
                                    "user_id string, package string")
    found = di.score_reports(reports, grown, models.load_logistic(path), ["user_id"])
    assert {r["user_id"]: r["prediction"] for r in found.collect()} == {"u": 1.0, "v": 0.0, "w": 1.0}


def test_later_reports_are_all_labelled(spark):
    base = tables("sf0.01")
    log, scores = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("install_log", "user_scores"))
    labels = fresh_path(spark, "labels-test")
    jobs.store_dictionary(log, scores, fresh_path(spark, "d"), fresh_path(spark, "m"), labels)
    reports = log.filter("report_date > '2026-03-22' and user_id is not null").select("report_date", "user_id").distinct()
    found = spark.read.parquet(labels)
    assert found.filter("prediction in (0, 1)").count() == reports.count() == found.count()


def test_users_of_date_ranges(spark):
    seen = {0: "abc", 1: "bd", 3: "", 5: "ae"}
    rows = [(DAY[d], u) for d, users in seen.items() for u in [*users, *users, None]]
    sketches = installs.daily_user_sketches(spark.createDataFrame(rows, "report_date date, user_id string"))
    found = {(r["first_date"], r["last_date"]): (r["users"], r["returned"]) for r in installs.users_over_ranges(sketches).collect()}
    assert found == {(DAY[a], DAY[b]): (len(set("".join(u for d, u in seen.items() if a <= d <= b))), len(set(seen[a]) & set(seen[b])))
                     for a in seen for b in seen if a <= b}
