"""Model fitting, scoring and reporting on top of ``pyspark.ml``.

The estimators minimise least squares and logistic loss without intercept
or regularisation with Spark's own solvers (L-BFGS or normal equations)
rather than stochastic gradient descent with a fixed step, so the fitted
models reach the optimum of those objectives.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


TREE_RULES = "line_no INT, rule STRING"


def dense_vector(df: DataFrame, array_col: str, name: str = "features") -> DataFrame:
    """An ``ARRAY<DOUBLE>`` column as an ML vector column."""
    return df.withColumn(name, array_to_vector(F.col(array_col)))


def sparse_examples(df: DataFrame, size: int, path: str) -> DataFrame:
    """``label`` and sparse ``features`` from zero-based ``indices`` and, where given, ``values``.

    The rows are written to ``path`` as LIBSVM lines and read by Spark's own
    source, which makes sparse vectors without a dense row or a Python step.
    """
    values = F.col("values") if "values" in df.columns else F.transform("indices", lambda i: F.lit(1.0))
    entries = F.zip_with("indices", values, lambda i, v: F.concat_ws(":", (i + 1).cast("string"), v.cast("string")))
    df.select(F.concat_ws(" ", F.col("label").cast("string"), entries).alias("value")).write.text(path)
    return df.sparkSession.read.format("libsvm").option("numFeatures", str(size)).load(path)


def hashed_items(df: DataFrame, items_col: str, name: str = "features", size: int = 1 << 18) -> DataFrame:
    """Sparse 0/1 vectors from an array of item names; positions are hashes, so no dictionary is kept."""
    return HashingTF(inputCol=items_col, outputCol=name, binary=True, numFeatures=size).transform(df)


def fit_logistic(train: DataFrame, max_iter: int = 100, features: str = "features",
                 label: str = "label", penalty: float = 0.0, intercept: bool = False):
    """Binary logistic regression, by default without intercept or regularisation."""
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                            regParam=penalty, fitIntercept=intercept, family="binomial")
    return lr.fit(train)


def fit_naive_bayes(train: DataFrame, smoothing: float = 1.0, features: str = "features",
                    label: str = "label"):
    """Multinomial naive Bayes with additive smoothing."""
    nb = NaiveBayes(featuresCol=features, labelCol=label, smoothing=smoothing,
                    modelType="multinomial")
    return nb.fit(train)


def fit_decision_tree(train: DataFrame, max_depth: int = 5, max_bins: int = 32,
                      features: str = "features", label: str = "label",
                      seed: int = 11) -> DecisionTreeClassificationModel:
    """Classification tree with Gini impurity; every feature is continuous."""
    dt = DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                maxBins=max_bins, impurity="gini", seed=seed)
    return dt.fit(train)


def fit_linear_regression(train: DataFrame, max_iter: int = 100, features: str = "features",
                          label: str = "label") -> LinearRegressionModel:
    """Least squares without intercept or regularisation."""
    lr = LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=False)
    return lr.fit(train)


def fit_kmeans(points: DataFrame, k: int = 3, max_iter: int = 20, seed: int = 1,
               features: str = "features") -> KMeansModel:
    """Euclidean k-means on unscaled features."""
    return KMeans(featuresCol=features, k=k, maxIter=max_iter, seed=seed).fit(points)


def model_coefficients(spark: SparkSession, model) -> DataFrame:
    """Weights and intercept of a linear model as ``term, value`` rows."""
    coef = model.coefficients.toArray().tolist()
    rows = [(f"w{i}", float(v)) for i, v in enumerate(coef)]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term STRING, value DOUBLE")


def cluster_centres(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """A fitted k-means model's centres as ``cluster, center`` rows."""
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster INT, center ARRAY<DOUBLE>")


def tree_rules(spark: SparkSession, model) -> DataFrame:
    """The fitted tree's rules, one text line per row with its line number."""
    lines = model.toDebugString.splitlines()
    return spark.createDataFrame(list(enumerate(lines)), TREE_RULES)


def save_model(model, path: str, overwrite: bool = False) -> None:
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_logistic(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)


def load_linear_regression(path: str) -> LinearRegressionModel:
    return LinearRegressionModel.load(path)
