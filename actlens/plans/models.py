"""Model jobs: classifiers on install features, regression on LIBSVM lines, k-means."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.functions.scalar import binary_label, three_class_label
from actlens.operators import clustering as cl
from actlens.operators import dictionary as di
from actlens.operators import features as fe
from actlens.operators import models as mdl
from actlens.session import fresh_path
from actlens.sources.tables import read_table
from actlens.sources.text import labeled_dense_from_lines, libsvm_from_lines

REPORT_DATE = "2026-03-22"
SPLIT_SEED = 11
# Packages are many and examples few, so the weights are held small.
LABEL_PENALTY = 0.05
# Given centres of the point-assignment jobs, numbered 0, 1, 2.
GIVEN_CENTRES = [(1000.0, 2000.0), (3000.0, 6000.0), (2000.0, 4000.0)]


# -- install features ------------------------------------------------------------

def install_examples(spark: SparkSession, base_dir: str, three_class: bool = False) -> DataFrame:
    """Per-user multi-hot features of the day's packages joined with that day's labels.

    The item index and the features stay distributed; rows hold the sorted
    ``indices`` of a user's packages and the features' ``size``.
    """
    installs = read_table(spark, base_dir, "install_log")
    scores = read_table(spark, base_dir, "user_scores")
    features = fe.multi_hot(installs, fe.item_index(installs, REPORT_DATE), REPORT_DATE)
    if three_class:
        lab = (scores.filter((F.col("score_date") == F.lit(REPORT_DATE).cast("date"))
                             & F.col("score").isNotNull())
               .select("user_id", three_class_label(F.col("score")).alias("label")))
        return features.join(lab, "user_id")
    return fe.labeled_examples(features, scores, REPORT_DATE)


def _split(ex: DataFrame, key: str = "user_id") -> tuple[DataFrame, DataFrame]:
    """Train rows (cached for the solver's passes) and test rows, split by ``key``, with sparse vectors."""
    marked = fe.train_test_split(ex, (0.6, 0.4), SPLIT_SEED, key=key)
    size = marked.agg(F.max("size")).first()[0] or 1
    train, test = (mdl.sparse_examples(marked.filter(F.col("split") == side), size, fresh_path(ex.sparkSession, side))
                   for side in ("train", "test"))
    return train.persist(), test


def _fit_and_report(spark: SparkSession, examples: DataFrame, fit, echo=None, key: str = "user_id") -> DataFrame:
    """Split by ``key``, fit on the train side, report both sizes and the test accuracy.

    The accuracy is NULL if either side has no rows.
    """
    train, test = _split(examples, key)
    n_train = train.count()
    if n_train:
        model = fit(train)
        if echo is not None:
            echo(model)
        right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
        n_test, accuracy = model.transform(test).agg(F.count(F.lit(1)), right).first()
    else:
        n_test, accuracy = test.count(), None
    train.unpersist()
    return spark.createDataFrame([(n_train, n_test, accuracy)], "train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE")


def install_logistic_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression of the binary label on the day's packages; test accuracy."""
    return _fit_and_report(spark, install_examples(spark, base_dir),
                           lambda train: mdl.fit_logistic(train, max_iter=100))


def install_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-class multinomial naive Bayes on the day's packages; test accuracy."""
    return _fit_and_report(spark, install_examples(spark, base_dir, three_class=True),
                           lambda train: mdl.fit_naive_bayes(train, smoothing=1.0))


def _fit_tree(train: DataFrame):
    return mdl.fit_decision_tree(train, max_depth=5, max_bins=32)


def install_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-class Gini decision tree on the day's packages; prints its rules."""
    return _fit_and_report(spark, install_examples(spark, base_dir, three_class=True), _fit_tree,
                           echo=lambda m: mdl.tree_rules(spark, m).show(1_000_000, truncate=False))


def decision_tree_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted three-class tree's split rules, one line per row; none without examples."""
    train, _ = _split(install_examples(spark, base_dir, three_class=True))
    if train.isEmpty():
        return spark.createDataFrame([], mdl.TREE_RULES)
    model = _fit_tree(train)
    train.unpersist()
    return mdl.tree_rules(spark, model)


def next_week_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted binary label of every user report after the report date, learnt from all scored ones up to it.

    Without any scored report, every prediction is 0.
    """
    reports = (read_table(spark, base_dir, "install_log").filter(F.col("user_id").isNotNull())
               .groupBy("report_date", "user_id").agg(F.collect_set("package").alias("items")))
    reports = mdl.hashed_items(reports, "items").drop("items")
    labels = (read_table(spark, base_dir, "user_scores").filter(F.col("score").isNotNull())
              .select("user_id", F.col("score_date").alias("report_date"), binary_label(F.col("score")).alias("label")))
    known = F.col("report_date") <= F.lit(REPORT_DATE).cast("date")
    train = reports.filter(known).join(labels, ["report_date", "user_id"]).persist()
    if train.isEmpty():
        return reports.filter(~known).select("report_date", "user_id", F.lit(0.0).alias("prediction"))
    model = mdl.fit_logistic(train, penalty=LABEL_PENALTY, intercept=True)
    train.unpersist()
    return model.transform(reports.filter(~known)).select("report_date", "user_id", "prediction")


def package_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The growing dictionary of packages, numbered by upload day: (package, idx, added_on)."""
    return store_dictionary(read_table(spark, base_dir, "install_log"), read_table(spark, base_dir, "user_scores"),
                            fresh_path(spark, "package-dictionary"), fresh_path(spark, "label-model"),
                            fresh_path(spark, "later-labels"))


def store_dictionary(installs: DataFrame, scores: DataFrame, path: str, model_path: str, labels_path: str) -> DataFrame:
    """Grow the dictionary with the uploads up to the report date, then with the later ones.

    In between, a label classifier is fitted on the report date and saved.  It
    then labels the later reports, which hold packages that it doesn't know.
    """
    spark = installs.sparkSession
    uploads = installs.select("package", F.to_date("uploaded_at").alias("day"))
    later = F.lit(REPORT_DATE).cast("date")
    dictionary = di.extend_dictionary(uploads.filter(F.col("day") <= later), path)
    train = fe.labeled_examples(fe.multi_hot(installs, dictionary, REPORT_DATE), scores, REPORT_DATE)
    train = mdl.sparse_examples(train, dictionary.count() or 1, fresh_path(spark, "label-examples")).persist()
    if not train.isEmpty():
        mdl.save_model(mdl.fit_logistic(train, penalty=LABEL_PENALTY, intercept=True), model_path)
    dictionary = di.extend_dictionary(uploads.filter(F.col("day") > later), path)
    if not train.isEmpty():
        reports = installs.filter((F.col("report_date") > later) & F.col("user_id").isNotNull())
        (di.score_reports(reports, dictionary, mdl.load_logistic(model_path), ["report_date", "user_id"])
         .write.parquet(labels_path))
    train.unpersist()
    return dictionary


PACKAGE_DICTIONARY_SQL = """
SELECT package, (row_number() OVER (ORDER BY added_on, package) - 1)::INTEGER AS idx, added_on
FROM (SELECT package, min(uploaded_at)::DATE AS added_on FROM install_log WHERE package IS NOT NULL GROUP BY package)
"""


# -- LIBSVM lines ------------------------------------------------------------------

def _svm_lines(spark, base_dir, prefix: str) -> DataFrame:
    return read_table(spark, base_dir, "svm_lines").filter(F.col("file").startswith(prefix))


def read_labeled_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label and values of every non-empty LIBSVM line, indices ignored; NULL for what is no number."""
    return labeled_dense_from_lines(read_table(spark, base_dir, "svm_lines"), on_error="null").select(
        "file", "label", "features")


def read_libsvm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse rows of every non-empty LIBSVM line; sizes per file family."""
    lines = read_table(spark, base_dir, "svm_lines").withColumn(
        "_group", F.regexp_extract("file", r"^([^/]*/)", 1))
    return libsvm_from_lines(lines, "_group", on_error="null").select("file", "label", "size", "indices", "values")


def split_examples_without_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classification lines' examples, which have no id, split so that equal ones share a side."""
    examples = read_libsvm(spark, base_dir).filter(F.col("file").startswith("classify/"))
    return fe.train_test_split(examples.select("label", "indices", "values"), (0.6, 0.4), SPLIT_SEED)


def libsvm_logistic_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression on the 'classify/' LIBSVM lines; test accuracy.

    Lines whose label is not 0 or 1 are not examples of a binary problem; they
    are left out before the split and counted as ``rejected_rows``.
    """
    lines = _svm_lines(spark, base_dir, "classify/").withColumn(
        "_row", F.xxhash64("file", "value"))
    rows = libsvm_from_lines(lines, "file", on_error="null")
    binary = F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))
    rejected = rows.filter(~binary).count()
    report = _fit_and_report(spark, rows.filter(binary), lambda train: mdl.fit_logistic(train, max_iter=100), key="_row")
    return report.select("train_rows", "test_rows", F.lit(rejected).cast("bigint").alias("rejected_rows"), "accuracy")


def _regression_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = labeled_dense_from_lines(_svm_lines(spark, base_dir, "regression/"))
    rows = rows.filter(F.size("features") == 10)
    return rows.withColumn("features", array_to_vector("features"))


def svm_linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares on the 10-value regression lines; training RMSE; model saved and reloaded."""
    ex = _regression_examples(spark, base_dir).persist()
    model = mdl.fit_linear_regression(ex, max_iter=100)
    path = fresh_path(spark, "linreg-model")
    mdl.save_model(model, path)
    loaded = mdl.load_linear_regression(path)
    scored = loaded.transform(ex)
    err = fe.rmse(scored)
    coef = [float(v) for v in loaded.coefficients.toArray()]
    rows = ex.count()
    ex.unpersist()
    return spark.createDataFrame([(rows, coef, float(err))],
                                 "rows BIGINT, coefficients ARRAY<DOUBLE>, rmse DOUBLE")


def linear_regression_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights ``w0`` to ``w9`` and the intercept of the least-squares fit, as rows."""
    ex = _regression_examples(spark, base_dir).persist()
    model = mdl.fit_linear_regression(ex, max_iter=100)
    ex.unpersist()
    return mdl.model_coefficients(spark, model)


def model_save_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of a regression model before saving and after reloading it."""
    ex = _regression_examples(spark, base_dir)
    model = mdl.fit_linear_regression(ex, max_iter=100)
    path = fresh_path(spark, "linreg-model")
    mdl.save_model(model, path)
    loaded = mdl.load_linear_regression(path).setPredictionCol("loaded_prediction")
    both = loaded.transform(model.transform(ex))
    return both.select("label", "prediction", "loaded_prediction")


# -- clustering ---------------------------------------------------------------------

def _complete_points(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "points").filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())


def assign_clusters_given_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest of three given centres for every point."""
    return cl.assign_clusters(_complete_points(spark, base_dir), GIVEN_CENTRES).select(
        "point_id", "x", "y", "cluster")


def _nearest_sql() -> str:
    d = [f"((x - {cx}) * (x - {cx}) + (y - {cy}) * (y - {cy}))" for cx, cy in GIVEN_CENTRES]
    return (f"CASE WHEN {d[0]} <= {d[1]} AND {d[0]} <= {d[2]} THEN 0 "
            f"WHEN {d[1]} <= {d[2]} THEN 1 ELSE 2 END"), f"least({', '.join(d)})"


ASSIGN_CLUSTERS_GIVEN_CENTRES_SQL = f"""
SELECT point_id, x, y, ({_nearest_sql()[0]})::INTEGER AS cluster
FROM points WHERE x IS NOT NULL AND y IS NOT NULL
"""

CLUSTERING_COST_GIVEN_CENTRES_SQL = f"""
SELECT count(*)::BIGINT AS rows, sum({_nearest_sql()[1]}) AS cost
FROM points WHERE x IS NOT NULL AND y IS NOT NULL
"""


def clustering_cost_given_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and within-set sum of squared distances to the nearest given centre."""
    return cl.clustering_cost(_complete_points(spark, base_dir), GIVEN_CENTRES).select(
        F.col("rows").cast("bigint").alias("rows"), F.col("cost").cast("double").alias("cost"))


def point_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three k-means clusters of the points, numbered by ascending centre (x, then y).

    The training rows are cached for the iterations, and the labelled
    points are written to a folder and read back.
    """
    pts = _complete_points(spark, base_dir).select("point_id", "x", "y")
    train = pts.withColumn("features", array_to_vector(F.array("x", "y"))).persist()
    model = mdl.fit_kmeans(train, k=3, max_iter=20, seed=1)
    labelled = model.transform(train).select("point_id", "x", "y",
                                             F.col("prediction").alias("_c"))
    centres = (labelled.groupBy("_c").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"))
               .orderBy("cx", "cy").collect())
    mapping = F.create_map(*[v for i, r in enumerate(centres) for v in (F.lit(r["_c"]), F.lit(i))])
    out = labelled.select("point_id", "x", "y", mapping[F.col("_c")].cast("int").alias("cluster"))
    path = fresh_path(spark, "kmeans-points")
    out.write.parquet(path)
    train.unpersist()
    return spark.read.parquet(path)


def vector_kmeans_best_of(spark: SparkSession, base_dir: str, runs: int = 100) -> DataFrame:
    """Ten-cluster k-means with 100 seeded k-means++ restarts; the cheapest run's centres."""
    v = read_table(spark, base_dir, "vectors")
    clean = v.filter((F.size("features") == 4)
                     & ~F.exists("features", lambda x: F.isnan(x) | x.isNull()))
    centres, sizes, cost = cl.kmeans_restarts(clean, "vec_id", "features", k=10, max_iter=100,
                                              runs=runs, seed=1)
    order = sorted(range(len(centres)), key=lambda i: tuple(centres[i]))
    rows = [(rank, [float(c) for c in centres[i]], int(round(sizes[i])), float(cost))
            for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "cluster INT, center ARRAY<DOUBLE>, size BIGINT, cost DOUBLE")
