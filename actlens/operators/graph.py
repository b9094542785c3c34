"""Graph analytics on two DataFrames: ``vertices(id, attrs)`` and ``edges(src, dst)``.

There is no graph runtime: building the graph is a union and a join,
subgraphs are semi joins, and PageRank is a loop of join and aggregate whose
lineage is cut by a reliable checkpoint every few steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actlens.session import ensure_checkpoint_dir, fresh_path

# Steps of PageRank between two checkpoints.
STEPS_PER_ROUND = 8
# Targets of a vertex that one row holds, on average.
TARGETS_PER_BLOCK = 10_000


def property_graph_vertices(edges: DataFrame, vertices: DataFrame | None = None,
                            id_col: str = "id", attrs: str = "attrs",
                            default: Column | None = None) -> DataFrame:
    """Distinct edge endpoints with their attributes, or ``default`` (an empty list).

    Vertex rows whose id occurs in no edge are not part of the graph.
    """
    ids = (edges.select(F.col("src").alias("id"))
           .unionByName(edges.select(F.col("dst").alias("id")))
           .distinct())
    fallback = default if default is not None else F.array().cast("array<string>")
    if vertices is None:
        return ids.withColumn("attrs", fallback)
    v = vertices.select(F.col(id_col).alias("id"), F.col(attrs).alias("_a"))
    return (ids.join(v, "id", "left")
            .select("id", F.coalesce(F.col("_a"), fallback).alias("attrs")))


def attach_vertex_attrs(vertices: DataFrame, table: DataFrame, key: str, value: str,
                        default: Column, name: str | None = None) -> DataFrame:
    """Left-join a per-vertex value onto the vertices; missing ones get ``default``.

    Rows of ``table`` whose key is not a vertex are dropped.
    """
    t = table.select(F.col(key).alias("id"), F.col(value).alias("_v"))
    return (vertices.join(t, "id", "left")
            .withColumn(name or value, F.coalesce(F.col("_v"), default)).drop("_v"))


def count_vertices(vertices: DataFrame, predicate: Column) -> int:
    return vertices.filter(predicate).count()


def count_edges(edges: DataFrame, predicate: Column) -> int:
    return edges.filter(predicate).count()


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Passing vertices and the edges whose two ends both pass.

    The edge filter is two semi joins; adaptive execution splits a skewed
    destination (a celebrity account) across tasks.
    """
    kept = vertices.filter(vertex_predicate)
    ids = kept.select("id")
    e = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
         .select("src", "dst"))
    return kept, e


def pagerank(vertices: DataFrame, edges: DataFrame, tol: float = 0.001, reset: float = 0.15,
             max_iter: int = 200, steps_per_round: int = STEPS_PER_ROUND) -> DataFrame:
    """Solve ``r(v) = reset + (1 - reset) * sum over u->v of r(u) / outdeg(u)`` by passing on changes.

    Every vertex keeps its rank and how much of it its followers' targets have
    not heard of yet.  Only vertices with more than ``tol / 2`` of such news
    pass it on, so later steps touch few edges.  When none is left, no rank
    would change by more than ``tol``, and each lies within ``tol / (2 * reset)``
    (relative) of the solution.  Ranks are not normalised and vertices without out-edges
    pass nothing on.  Parallel edges count separately.

    A vertex's targets are written once, as a table bucketed on the vertex and
    in blocks of bounded size, so a step shuffles only ranks and news.  Every
    few steps the ranks go to the reliable checkpoint folder, which cuts the
    lineage and survives the loss of an executor.  It is an error if more than
    ``max_iter`` steps are needed.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    targets = f"actlens_pagerank_targets_{uuid.uuid4().hex}"
    (_target_blocks(vertices, edges, 1.0 - reset)
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").sortBy("src")
     .option("path", fresh_path(spark, "pagerank-targets")).saveAsTable(targets))
    start = F.lit(float(reset))
    ranks = vertices.select("id").distinct().select("id", start.alias("rank"), start.alias("news"))
    try:
        for _ in range(0, int(max_iter), steps_per_round):
            ranks = _passed_on(ranks, targets, tol / 2, steps_per_round).checkpoint()
            if ranks.filter(F.col("news") > tol / 2).isEmpty():
                return ranks.select("id", "rank")
    finally:
        # the table's name only; its files stay in this run's scratch folder
        spark.sql(f"DROP TABLE IF EXISTS {targets}")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")


def _target_blocks(vertices: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Each vertex's targets with the share of its news that they get, in blocks; block 0 is always there."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_n"))
    degrees = pairs.groupBy("src").agg(F.sum("_n").alias("_degree"), F.ceil(F.count(F.lit(1)) / TARGETS_PER_BLOCK).alias("_blocks"))
    target = F.struct(F.col("dst").alias("id"), (F.col("_n") * damping / F.col("_degree")).alias("share"))
    blocks = (pairs.join(degrees, "src").groupBy("src", F.pmod(F.xxhash64("dst"), F.col("_blocks")).alias("block"))
              .agg(F.collect_list(target).alias("targets")))
    first = vertices.select(F.col("id").alias("src"), F.lit(0).cast("bigint").alias("block")).distinct()
    return first.join(blocks, ["src", "block"], "full").select("src", "block", F.coalesce("targets", F.array()).alias("targets"))


def _passed_on(ranks: DataFrame, targets: str, least: float, steps: int) -> DataFrame:
    """Some steps in which vertices with more than ``least`` news pass it on to their targets.

    ``targets`` names the table of targets.  All steps are one statement, as
    building them one by one would take longer than running them.
    """
    query = "{ranks}"
    for _ in range(steps):
        query = f"""(
            SELECT id, sum(rank) AS rank, sum(news) AS news FROM (
              SELECT inline(concat(
                IF(block = 0, array(struct(id, rank, IF(news > {least!r}D, 0D, news) AS news)), array()),
                IF(news > {least!r}D, transform(targets, t -> struct(t.id, t.share * news AS rank, t.share * news AS news)), array())))
              FROM {query} JOIN {targets} ON id = src)
            GROUP BY id)"""
    return ranks.sparkSession.sql(f"SELECT * FROM {query}", ranks=ranks)
