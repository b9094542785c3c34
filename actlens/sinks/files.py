"""Delimited text output."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MODES = {"if_absent": "ignore", "overwrite": "overwrite", "error": "errorifexists",
          "append": "append"}


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "if_absent") -> None:
    """Write headerless delimited lines; NULL becomes an empty field.

    ``mode="if_absent"`` creates the folder only when it does not exist yet
    and otherwise leaves it untouched; ``"overwrite"`` replaces it.
    """
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {sorted(_MODES)}")
    (df.write.mode(_MODES[mode]).option("sep", sep).option("header", "false")
     .option("nullValue", "").option("emptyValue", "").csv(path))


def write_batch_counts(df: DataFrame, path: str, batch_col: str,
                       word_col: str = "word", count_col: str = "cnt") -> None:
    """One ``word,count`` output folder per batch, named by the batch time.

    ``path`` must be new, so that no earlier run's lines are mixed in.  A
    batch with no rows produces no folder.  Each batch is written by one
    task; the writer count is fixed (at least the cluster's cores) so that
    adaptive execution cannot fold a small shuffle into a single task that
    would then create every batch folder in turn.

    A long stream has millions of batches of a few words each.  On a local or
    mounted file system Spark's writer starts other programs for every file,
    to set its permissions, so there the tasks write the files themselves.
    """
    writers = max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    counts = df.select(batch_col, word_col, count_col).repartition(writers, batch_col)
    folder = mounted_folder(df.sparkSession, path)
    if folder is None:
        (counts.write.mode("errorifexists").partitionBy(batch_col)
         .option("header", "false").csv(path))
        return
    os.makedirs(folder)  # fails if it exists
    (counts.sortWithinPartitions(batch_col)
     .select(F.col(batch_col).cast("string"), F.to_csv(F.struct(word_col, count_col)).cast("binary"))
     .foreachPartition(_folder_writer(f"{folder}/{batch_col}=")))
    open(f"{folder}/_SUCCESS", "wb").close()


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if it lies in another kind of store."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(target).toUri().getPath() if store.getScheme() == "file" else None


def _folder_writer(prefix: str) -> Callable[[Iterable[tuple[str | None, bytes]]], None]:
    """A task that writes ``(batch, line)`` rows, sorted by batch, to one file in each batch's folder."""
    def write(rows: Iterable[tuple[str | None, bytes]]) -> None:
        attempt = TaskContext.get().taskAttemptId()
        for batch, lines in groupby(rows, key=itemgetter(0)):
            # the names that Spark gives to the folders of a partitioned table
            name = "__HIVE_DEFAULT_PARTITION__" if not batch else re.sub(
                r"""[\x00-\x1f\x7f"#%'*/:=?\\{[\]^]""", lambda c: f"%{ord(c[0]):02X}", batch)
            os.makedirs(prefix + name, exist_ok=True)
            # renamed when complete, so a repeated task replaces whole files only
            unfinished = f"{prefix}{name}/_{attempt}"
            with open(unfinished, "wb") as out:
                out.writelines(line + b"\n" for _, line in lines)
            os.replace(unfinished, f"{prefix}{name}/counts.csv")
    return write
