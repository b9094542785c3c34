"""LIBSVM-line readers and jobs against plain Python parsing of the same lines."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from actlens.plans import models
from actlens.sources import text
from tests.conftest import tables


def _lines(spark, folder):
    return [(r["file"], r["value"]) for r in
            spark.read.parquet(os.path.join(tables(folder), "svm_lines.parquet")).collect()]


def _tokens(value):
    # a JVM-style split on single white-space characters, trailing empties dropped
    import re
    parts = re.split(r"\s", value)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_labeled_dense_matches_python(spark):
    for folder in ("sf0.01", "odd"):
        expected = []
        for file, value in _lines(spark, folder):
            if not value:
                continue
            t = _tokens(value)
            expected.append((file, float(t[0]) if t and t[0] else None,
                             tuple(float(x.split(":")[-1]) for x in t[1:])))
        got = [(r["file"], r["label"], tuple(r["features"]))
               for r in models.read_labeled_dense(spark, tables(folder)).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_libsvm_matches_python(spark):
    expected, sizes = [], {}
    for file, value in _lines(spark, "sf0.01"):
        if not value:
            continue
        t = _tokens(value)
        pairs = sorted((int(x.split(":")[0]) - 1, float(x.split(":")[1])) for x in t[1:])
        group = file.split("/")[0]
        sizes[group] = max([sizes.get(group, 0)] + [i + 1 for i, _ in pairs])
        expected.append((file, float(t[0]), group, tuple(i for i, _ in pairs), tuple(v for _, v in pairs)))
    expected = [(f, lab, sizes[g], i, v) for f, lab, g, i, v in expected]
    got = [(r["file"], r["label"], r["size"], tuple(r["indices"]), tuple(r["values"]))
           for r in models.read_libsvm(spark, tables("sf0.01")).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_binary_classifier_uses_every_binary_example(spark):
    base = tables("sf0.1")
    out = models.libsvm_logistic_classifier(spark, base).first()
    binary = [t for f, v in _lines(spark, "sf0.1")
              if f.startswith("classify/") and v and (t := _tokens(v))[0] in ("0", "1")]
    assert out["train_rows"] + out["test_rows"] == len(binary)
    assert out["test_rows"] >= 1000 and out["accuracy"] >= 0.80


def test_tree_rules_describe_the_tree(spark):
    lines = [r["rule"] for r in models.decision_tree_rules(spark, tables("sf0.01")).orderBy("line_no").collect()]
    assert lines[0].startswith("DecisionTreeClassificationModel")
    body = "\n".join(lines[1:])
    assert "Predict: " in body
    assert ("If (feature" in body) == ("Else (feature" in body)


GOOD = ["1", "-1.5e3 1:2 7:.5", "  +3. 0001:4E-2   2147483647:1  ", "0 1:0"]
# made-up bad lines: numbers, separators and indices that don't fit
BAD = ["1.2.3", "e5", ".", "1 0:3", "1 2:3 2:4", "1 3:1 2:1", "1 2147483648:1", "1 2", "1 2:", "1 2:x", "1\t2:3", "NaN", "1,5",
       "x 1:2", "1 1:2:3", "1 -1:2", "1 99999999999999999999:1", "1 1:2\n"]


def test_example_lines_are_told_apart(spark):
    lines = spark.createDataFrame([(v,) for v in [*GOOD, *BAD, "", "   ", None]], "value string")
    found = [(r["value"], r["good"]) for r in text.check_examples(lines).collect()]
    assert sorted(found) == sorted([(v, True) for v in GOOD] + [(v, False) for v in BAD])


@pytest.mark.parametrize("read, good, bad, field", [
    (text.dense_vectors_from_lines, "1 2.5 NaN", "1 2,5", "features"),
    (text.labeled_dense_from_lines, "1 5:2 3:4", "1 5:2 3:four", "features"),
    (text.libsvm_from_lines, "1 3:2 5:4", "1 5:2 3:4", "indices")])
def test_bad_numbers_are_dropped_set_aside_or_fail(spark, read, good, bad, field):
    lines = spark.createDataFrame([(good,), (bad,)], "value string")
    assert [len(r[field]) for r in read(lines).collect()] == [len(good.split()) - (read != text.dense_vectors_from_lines)]
    aside = {r["bad_line"]: r[field] for r in read(lines, on_error="set_aside").collect()}
    assert set(aside) == {None, bad} and aside[bad] is None
    assert read(lines, on_error="null").count() == 2
    with pytest.raises(PySparkException, match="malformed"):
        read(lines, on_error="fail").collect()


def test_classifiers_report_without_examples(spark, monkeypatch):
    monkeypatch.setattr(models, "REPORT_DATE", "1999-01-01")
    base = tables("sf0.001")
    for job in (models.install_logistic_classifier, models.install_naive_bayes, models.install_decision_tree):
        assert tuple(job(spark, base).first()) == (0, 0, None)
    assert models.decision_tree_rules(spark, base).count() == 0
    assert [r[0] for r in models.next_week_labels(spark, base).select("prediction").distinct().collect()] == [0.0]


def test_examples_of_other_labels_are_counted(spark):
    out = models.libsvm_logistic_classifier(spark, tables("odd")).first()
    examples = models.read_libsvm(spark, tables("odd")).filter(F.col("file").startswith("classify/")).count()
    assert out["train_rows"] + out["test_rows"] + out["rejected_rows"] == examples
