"""Follower-graph jobs: vertices, counts, the profile subgraph and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.operators import graph as g
from actlens.sources.tables import read_table

TOLERANCE = 0.001
RESET = 0.15
TOP_USERS = 5


def _edges(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "follows").select("src", "dst")


def _vertices(spark, base_dir) -> DataFrame:
    profiles = read_table(spark, base_dir, "profiles")
    return g.property_graph_vertices(_edges(spark, base_dir), profiles, "user_num", "attrs")


def follower_graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every edge endpoint with its profile attributes, or an empty list."""
    return _vertices(spark, base_dir)


FOLLOWER_GRAPH_VERTICES_SQL = """
WITH ids AS (SELECT src AS id FROM follows UNION SELECT dst AS id FROM follows)
SELECT ids.id, coalesce(p.attrs, []::VARCHAR[]) AS attrs
FROM ids LEFT JOIN profiles p ON p.user_num = ids.id
"""


def count_named_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices whose attribute list has exactly two entries."""
    n = g.count_vertices(_vertices(spark, base_dir), F.size("attrs") == 2)
    return spark.range(1).select(F.lit(int(n)).cast("bigint").alias("cnt"))


COUNT_NAMED_VERTICES_SQL = f"""
SELECT count(*)::BIGINT AS cnt FROM ({FOLLOWER_GRAPH_VERTICES_SQL}) WHERE len(attrs) = 2
"""


def count_descending_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follower edges whose source id is greater than the destination id."""
    n = g.count_edges(_edges(spark, base_dir), F.col("src") > F.col("dst"))
    return spark.range(1).select(F.lit(int(n)).cast("bigint").alias("cnt"))


COUNT_DESCENDING_EDGES_SQL = "SELECT count(*)::BIGINT AS cnt FROM follows WHERE src > dst"


def _profile_subgraph(spark, base_dir) -> tuple[DataFrame, DataFrame]:
    return g.subgraph(_vertices(spark, base_dir), _edges(spark, base_dir), F.size("attrs") == 2)


def profile_subgraph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges between users that have exactly a username and a display name."""
    return _profile_subgraph(spark, base_dir)[1]


PROFILE_SUBGRAPH_EDGES_SQL = f"""
WITH kept AS (SELECT id FROM ({FOLLOWER_GRAPH_VERTICES_SQL}) WHERE len(attrs) = 2)
SELECT src, dst FROM follows
WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)
"""


def _ranks(spark, base_dir) -> tuple[DataFrame, DataFrame]:
    kept, edges = _profile_subgraph(spark, base_dir)
    return kept, g.pagerank(kept, edges, tol=TOLERANCE, reset=RESET)


def follower_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of the profile subgraph, iterated until no rank moves more than 0.001."""
    return _ranks(spark, base_dir)[1].select("id", "rank")


def follower_pagerank_top_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest-ranked users of the subgraph with their attributes."""
    kept, ranks = _ranks(spark, base_dir)
    top = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(TOP_USERS)
    rows = top.collect()  # at most five rows
    positioned = spark.createDataFrame(
        [(r["id"], float(r["rank"]), i + 1) for i, r in enumerate(rows)],
        "id BIGINT, rank DOUBLE, position INT")
    out = kept.join(F.broadcast(positioned), "id")
    out = out.select("id", "rank", "attrs", "position").orderBy("position")
    out.show(truncate=False)
    return out
