"""Feature jobs: labels, item indexes, multi-hot vectors, scaling, splits, stand-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.functions.scalar import binary_label, three_class_label
from actlens.operators import features as fe
from actlens.operators import generators as gen
from actlens.sources.tables import read_table

REPORT_DATE = "2026-03-22"
SPLIT_SEED = 11
# Fixed logistic weights, bias first.
VECTOR_WEIGHTS = [0.1, 0.5, -0.25, 0.75, -1.0]
EXAMPLE_WEIGHTS = [0.2, 0.1, -0.3, 0.4, -0.1, 0.25]


def _scores(spark, base_dir):
    return read_table(spark, base_dir, "user_scores")


def _installs(spark, base_dir):
    return read_table(spark, base_dir, "install_log")


def binary_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """1.0 for a score above 0.5, else 0.0."""
    s = _scores(spark, base_dir)
    return s.select("user_id", "score_date", "score", binary_label(F.col("score")).alias("label"))


BINARY_LABELS_SQL = """
SELECT user_id, score_date, score,
       CASE WHEN score IS NULL THEN NULL WHEN isnan(score) THEN 0.0
            WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS label
FROM user_scores
"""


def three_class_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """0.0 below 0.5, 1.0 within [0.5, 1.0], 2.0 above (and for NaN)."""
    s = _scores(spark, base_dir)
    return s.select("user_id", "score_date", "score",
                    three_class_label(F.col("score")).alias("label"))


THREE_CLASS_LABELS_SQL = """
SELECT user_id, score_date, score,
       CASE WHEN score IS NULL THEN NULL WHEN isnan(score) THEN 2.0
            WHEN score < 0.5 THEN 0.0 WHEN score <= 1.0 THEN 1.0 ELSE 2.0 END AS label
FROM user_scores
"""


def item_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense zero-based index of the report date's distinct packages."""
    return fe.item_index(_installs(spark, base_dir), REPORT_DATE)


ITEM_INDEX_SQL = f"""
SELECT package, (row_number() OVER (ORDER BY package) - 1)::INTEGER AS idx
FROM (SELECT DISTINCT package FROM install_log
      WHERE report_date = DATE '{REPORT_DATE}' AND package IS NOT NULL)
"""


def last_position_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each package's last row in the day ordered by user, package, upload."""
    order = [F.col(c).asc_nulls_first()
             for c in ("user_id", "package", "uploaded_at", "version", "channel")]
    return fe.last_position_index(_installs(spark, base_dir), order, REPORT_DATE)


LAST_POSITION_INDEX_SQL = f"""
SELECT package, max(pos)::BIGINT AS idx FROM (
  SELECT package, row_number() OVER (ORDER BY user_id NULLS FIRST, package NULLS FIRST,
         uploaded_at NULLS FIRST, version NULLS FIRST, channel NULLS FIRST) - 1 AS pos
  FROM install_log WHERE report_date = DATE '{REPORT_DATE}' AND package IS NOT NULL)
GROUP BY package
"""


def multi_hot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sparse 0/1 vector (size, indices) per user from the day's packages."""
    installs = _installs(spark, base_dir)
    index = fe.item_index(installs, REPORT_DATE)
    return fe.multi_hot(installs, index, REPORT_DATE)


MULTI_HOT_FEATURES_SQL = f"""
WITH ix AS ({ITEM_INDEX_SQL}),
day AS (SELECT DISTINCT user_id, package FROM install_log
        WHERE report_date = DATE '{REPORT_DATE}' AND user_id IS NOT NULL)
SELECT user_id, (SELECT count(*) FROM ix)::INTEGER AS size,
       coalesce(list_sort(list(ix.idx) FILTER (WHERE ix.idx IS NOT NULL)), []::INTEGER[]) AS indices
FROM day LEFT JOIN ix USING (package) GROUP BY user_id
"""


def labeled_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user features joined with the same day's binary labels."""
    feats = multi_hot_features(spark, base_dir)
    ex = fe.labeled_examples(feats, _scores(spark, base_dir), REPORT_DATE)
    return ex.select("user_id", "label", "size", "indices")


LABELED_EXAMPLES_SQL = f"""
SELECT f.user_id, CASE WHEN isnan(s.score) THEN 0.0 WHEN s.score > 0.5 THEN 1.0 ELSE 0.0 END AS label,
       f.size, f.indices
FROM ({MULTI_HOT_FEATURES_SQL}) f
JOIN user_scores s ON s.user_id = f.user_id
WHERE s.score_date = DATE '{REPORT_DATE}' AND s.score IS NOT NULL
"""


def _points(spark, base_dir):
    return read_table(spark, base_dir, "points")


def standardize_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of the point coordinates (sample standard deviation)."""
    pts = _points(spark, base_dir).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return fe.standardize(pts, ["x", "y"]).select("point_id", "zx", "zy")


STANDARDIZE_POINTS_SQL = """
WITH p AS (SELECT * FROM points WHERE x IS NOT NULL AND y IS NOT NULL),
s AS (SELECT avg(x) AS mx, stddev_samp(x) AS sx, avg(y) AS my, stddev_samp(y) AS sy FROM p)
SELECT point_id,
       CASE WHEN sx IS NULL OR sx = 0 THEN 0.0 ELSE (x - mx) / sx END AS zx,
       CASE WHEN sy IS NULL OR sy = 0 THEN 0.0 ELSE (y - my) / sy END AS zy
FROM p, s
"""


def point_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample standard deviation of x and of y."""
    return fe.column_stats(_points(spark, base_dir), ["x", "y"])


POINT_COLUMN_STATS_SQL = """
SELECT 'x' AS column, avg(x) AS mean, stddev_samp(x) AS std FROM points
UNION ALL SELECT 'y' AS column, avg(y) AS mean, stddev_samp(y) AS std FROM points
"""


def _clean_vectors(spark, base_dir, width: int = 4) -> DataFrame:
    v = read_table(spark, base_dir, "vectors")
    return v.filter((F.size("features") == width)
                    & ~F.exists("features", lambda x: F.isnan(x) | x.isNull()))


def logistic_score_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed-weight logistic scores of standardized 4-value vectors.

    Vectors of another width, with a NaN or with a NULL entry cannot be
    standardized position by position and are left out.
    """
    scored = fe.logistic_score_vectors(_clean_vectors(spark, base_dir), "features", VECTOR_WEIGHTS)
    return scored.select("vec_id", "prediction")


def _vector_score_sql() -> str:
    w = VECTOR_WEIGHTS
    stats = ", ".join(f"avg(features[{i + 1}]) AS m{i}, stddev_samp(features[{i + 1}]) AS s{i}"
                      for i in range(4))
    z = " + ".join(
        f"({w[i + 1]}) * CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE (features[{i + 1}] - m{i}) / s{i} END"
        for i in range(4))
    return f"""
WITH v AS (SELECT * FROM vectors WHERE len(features) = 4
           AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR x IS NULL))),
s AS (SELECT {stats} FROM v)
SELECT vec_id, 1.0 / (1.0 + exp(-(({w[0]}) + {z}))) AS prediction FROM v, s
"""


LOGISTIC_SCORE_VECTORS_SQL = _vector_score_sql()


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled examples with a seeded 60/40 split by user."""
    ex = labeled_examples(spark, base_dir)
    return fe.train_test_split(ex, (0.6, 0.4), SPLIT_SEED, key="user_id").select(
        "user_id", "label", "split")


def uniform_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded whole-number stand-in points, one per distinct point id."""
    return gen.uniform_points(_points(spark, base_dir), "point_id", 4000, 8000, seed=7)


def clustered_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded stand-in points just above ten centres, one per vector id."""
    return gen.clustered_points(read_table(spark, base_dir, "vectors"), "vec_id", seed=7)


def random_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded stand-in examples (5 features in [0, 20), label in [0, 1)) per vector id."""
    return gen.random_examples(read_table(spark, base_dir, "vectors"), "vec_id", dims=5, seed=1)


def fixed_weight_scoring_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed-weight logistic scores of the stand-in examples and their RMSE."""
    ex = random_examples(spark, base_dir)
    scored = fe.logistic_score_vectors(ex, "features", EXAMPLE_WEIGHTS)
    err = fe.rmse(scored)
    return scored.select("id", "features", "label", "prediction",
                         F.lit(err).cast("double").alias("rmse"))
