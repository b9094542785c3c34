"""Readers for the line formats the jobs consume.

Each format has two entry points: ``read_*`` takes a path (file, folder or
glob) and ``*_from_lines`` takes a DataFrame with a ``value`` column, so the
same parsing serves files, tables of raw lines and streams.  Malformed lines
are dropped by default (``on_error="drop"``) or fail the job (``"fail"``).
Readers of numbers can also set them aside (``"set_aside"``): the unchanged
line then stands in the column ``bad_line``, next to empty fields.  Or they
keep such lines with NULL for what is no number (``"null"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.functions.text import jvm_split

_WS = r"\s"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
LARGEST_INDEX = 2**31 - 1


def _keep(df: DataFrame, ok: Column, on_error: str, what: str) -> DataFrame:
    if on_error == "drop":
        return df.filter(ok)
    if on_error == "fail":
        return df.withColumn(
            "_ok", F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(f"malformed {what} line"))),
        ).filter("_ok").drop("_ok")
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def _settle(parsed: DataFrame, ok: Column, fields: list[str], on_error: str, what: str) -> DataFrame:
    """Treat lines that are not ``ok`` as ``on_error`` says; ``value`` holds the line and goes."""
    ok = F.coalesce(ok, F.lit(False))
    if on_error == "null":
        return parsed.drop("value")
    if on_error == "set_aside":
        return parsed.select(
            *(F.when(ok, F.col(c)).alias(c) if c in fields else F.col(c) for c in parsed.columns if c != "value"),
            F.when(~ok, F.col("value")).alias("bad_line"))
    return _keep(parsed, ok, on_error, what).drop("value")


def is_number(token: Column) -> Column:
    """Whether a token is a plain decimal number, with an exponent or not."""
    return token.rlike(f"^{NUMBER}\\z")


def is_example(tokens: Column) -> Column:
    """Whether a line's tokens are a label and ``index:value`` entries with rising one-based indices.

    One pass over the tokens carries the last index; -1 marks a bad line.
    """
    def step(last: Column, token: Column) -> Column:
        index = F.substring_index(token, ":", 1).try_cast("bigint")
        good = (last >= 0) & token.rlike(f"^[0-9]+:{NUMBER}\\z") & (index > last) & (index <= LARGEST_INDEX)
        return F.when(good, index).otherwise(F.lit(-1).cast("bigint"))

    entries = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return is_number(F.get(tokens, 0)) & (F.aggregate(entries, F.lit(0).cast("bigint"), step) >= 0)


def check_examples(lines: DataFrame) -> DataFrame:
    """Each line with whether it is a well-formed example: (value, good).

    Spaces around a line and repeated spaces don't matter; lines without
    anything else are dropped.
    """
    text = F.trim("value")
    return lines.filter(text != "").select("value", F.coalesce(is_example(F.split(text, " +")), F.lit(False)).alias("good"))


def _try_date(token: Column) -> Column:
    return F.when(token.rlike(_ISO_DATE), F.try_to_timestamp(token, F.lit("yyyy-MM-dd")).cast("date"))


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


# -- install reports: "date user item [more ...]" ---------------------------

def installs_from_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Tokens 0, 1 and 2 of each line split on single white-space characters.

    Further tokens are ignored.  Lines with fewer than three tokens or an
    unparsable date are malformed.
    """
    t = lines.select(jvm_split(F.col("value"), _WS).alias("t"))
    parsed = t.select(
        _try_date(F.get("t", 0)).alias("date"),
        F.get("t", 1).alias("user_id"),
        F.get("t", 2).alias("item_id"),
        F.size("t").alias("_n"),
    )
    ok = (F.col("_n") >= 3) & F.col("date").isNotNull()
    return _keep(parsed, ok, on_error, "install").drop("_n")


def read_installs(spark: SparkSession, path, on_error: str = "drop") -> DataFrame:
    return installs_from_lines(read_lines(spark, path), on_error)


# -- user scores: "user date score" -----------------------------------------

def labels_from_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``user_id, date, score`` from white-space separated lines; 'NaN' is NaN."""
    t = lines.select(jvm_split(F.col("value"), _WS).alias("t"))
    parsed = t.select(
        F.get("t", 0).alias("user_id"),
        _try_date(F.get("t", 1)).alias("date"),
        F.get("t", 2).try_cast("double").alias("score"),
    )
    ok = F.col("date").isNotNull() & F.col("score").isNotNull()
    return _keep(parsed, ok, on_error, "label")


def read_labels(spark: SparkSession, path, on_error: str = "drop") -> DataFrame:
    return labels_from_lines(read_lines(spark, path), on_error)


# -- comma-separated tables with a declared schema ---------------------------

def _read_csv(spark: SparkSession, path, schema: str, on_error: str) -> DataFrame:
    # parsed line by line, as the csv source checks only the columns a query selects
    row = F.from_csv("value", f"{schema}, _bad STRING", {"columnNameOfCorruptRecord": "_bad"})
    lines = read_lines(spark, path).filter(F.trim("value") != "")
    return _keep(lines.select(row.alias("_r")).select("_r.*"), F.col("_bad").isNull(), on_error, "csv").drop("_bad")


def read_ratings(spark: SparkSession, path, on_error: str = "drop") -> DataFrame:
    """Headerless ``user,item,pref`` lines; an empty pref reads as NULL."""
    return _read_csv(spark, path, "user_id STRING, item_id STRING, pref DOUBLE", on_error)


def read_points(spark: SparkSession, path, on_error: str = "drop") -> DataFrame:
    """Headerless ``id,x,y`` lines; empty fields read as NULL."""
    return _read_csv(spark, path, "id BIGINT, x DOUBLE, y DOUBLE", on_error)


# -- dense vectors: "v1 v2 ..." ----------------------------------------------

def dense_vectors_from_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """One ``ARRAY<DOUBLE>`` per line of single-space separated numbers, 'NaN' and infinities included."""
    t = jvm_split(F.col("value"), " ")
    parsed = lines.select("value", F.transform(t, lambda x: x.try_cast("double")).alias("features"))
    return _settle(parsed, F.forall(t, lambda x: is_number(x) | x.isin("NaN", "Infinity", "-Infinity")), ["features"], on_error, "vector")


def read_dense_vectors(spark: SparkSession, path, on_error: str = "drop") -> DataFrame:
    return dense_vectors_from_lines(read_lines(spark, path), on_error)


# -- "label index:value ..." ---------------------------------------------------

def labeled_dense_from_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Label and the values after ':' in line order; the indices are ignored.

    Empty lines are dropped.  Other columns of ``lines`` are kept.
    """
    t = F.col("_t")
    entries = F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0)))
    number = lambda x: F.substring_index(x, ":", -1)
    parsed = (lines.filter(F.length("value") > 0).withColumn("_t", jvm_split(F.col("value"), _WS))
              .withColumn("label", F.get(t, 0).try_cast("double"))
              .withColumn("features", F.transform(entries, lambda x: number(x).try_cast("double"))))
    ok = is_number(F.get(t, 0)) & F.forall(entries, lambda x: x.contains(":") & is_number(number(x)))
    return _settle(parsed, ok, ["label", "features"], on_error, "labelled").drop("_t")


def read_labeled_dense(spark: SparkSession, path, on_error: str = "drop") -> DataFrame:
    return labeled_dense_from_lines(read_lines(spark, path), on_error)


def libsvm_from_lines(lines: DataFrame, group_col: str | None = None, on_error: str = "drop") -> DataFrame:
    """Sparse LIBSVM rows: one-based indices become zero-based positions.

    ``size`` is the largest index seen in the good lines of the line's group
    (``group_col``, or the whole input); indices come out ascending with their
    values aligned.  Lines whose indices don't rise are malformed.
    """
    t = F.col("_t")
    entries = F.transform(
        F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))),
        lambda x: F.struct(
            (F.substring_index(x, ":", 1).try_cast("int") - 1).alias("i"),
            F.substring_index(x, ":", -1).try_cast("double").alias("v")))
    parsed = (lines.filter(F.length("value") > 0)
              .withColumn("_t", jvm_split(F.col("value"), _WS))
              .withColumn("label", F.get(t, 0).try_cast("double"))
              .withColumn("_e", F.array_sort(entries))
              .withColumn("indices", F.col("_e.i"))
              .withColumn("values", F.col("_e.v"))
              .withColumn("_max", F.coalesce(F.array_max("indices") + 1, F.lit(0))))
    parsed = _settle(parsed, is_example(t), ["label", "indices", "values", "_max"], on_error, "LIBSVM").drop("_t", "_e")
    if not group_col:
        size = parsed.agg(F.max("_max")).first()[0] or 0
        return parsed.withColumn("size", F.lit(int(size))).drop("_max")
    # one row per group, from a partial aggregate: a hot group costs nothing extra
    sizes = parsed.groupBy(group_col).agg(F.max("_max").cast("int").alias("size"))
    return parsed.join(sizes, group_col, "inner").drop("_max")


def read_libsvm(spark: SparkSession, path, num_features: int | None = None) -> DataFrame:
    """LIBSVM files through Spark's own reader (``label``, ``features`` vector)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


# -- graph inputs --------------------------------------------------------------

def vertices_from_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``id,attr,...`` lines: the id, then the attributes (trailing empties dropped)."""
    t = jvm_split(F.col("value"), ",")
    parsed = lines.select(
        F.get(t, 0).try_cast("bigint").alias("id"),
        F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))).alias("attrs"),
    )
    return _keep(parsed, F.col("id").isNotNull(), on_error, "vertex")


def read_vertices(spark: SparkSession, path, on_error: str = "drop") -> DataFrame:
    return vertices_from_lines(read_lines(spark, path), on_error)


def edge_list_from_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """White-space separated ``src dst`` pairs; blank and '#' lines are skipped."""
    body = lines.filter((F.trim(F.col("value"), F.lit(" \t\r\n")) != "")
                        & ~F.col("value").startswith("#"))
    t = F.split(F.regexp_replace("value", r"^\s+", ""), r"\s+", -1)
    parsed = body.select(F.get(t, 0).try_cast("bigint").alias("src"),
                         F.get(t, 1).try_cast("bigint").alias("dst"))
    return _keep(parsed, F.col("src").isNotNull() & F.col("dst").isNotNull(), on_error, "edge")


def read_edge_list(spark: SparkSession, path, on_error: str = "drop") -> DataFrame:
    return edge_list_from_lines(read_lines(spark, path), on_error)
