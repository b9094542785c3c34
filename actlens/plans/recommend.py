"""Recommendation jobs over the install log and explicit ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.operators import installs as inst
from actlens.operators import recommend as rec
from actlens.operators.relational import preview
from actlens.session import ensure_checkpoint_dir, fresh_path
from actlens.sources.tables import read_table

REPORT_DATE = "2026-03-22"
TOP_K = 100
PER_USER = 30


def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")


def _prefs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ratings(spark, base_dir).filter(F.col("pref").isNotNull()).select(
        "user_id", "item_id", "pref")


def popularity_prefs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day's rows of its top packages, valued by the package's install count."""
    installs = read_table(spark, base_dir, "install_log").filter(
        F.col("user_id").isNotNull() & F.col("package").isNotNull())
    top = inst.top_items(installs, REPORT_DATE, TOP_K)
    return rec.popularity_prefs(installs, top, REPORT_DATE, k=TOP_K)


def install_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's best 30 unowned top packages by co-occurrence similarity.

    The day's preferences feed the similarity, the scores and the owned-item
    exclusion; they are checkpointed once so the day's rows and its top list
    are not derived again for each use.
    """
    ensure_checkpoint_dir(spark)
    prefs = popularity_prefs(spark, base_dir).checkpoint()
    sim = rec.cooccurrence_similarity(prefs, largest=TOP_K).checkpoint()
    out = rec.recommend_top_n(sim, prefs, PER_USER)
    return out.select("user_id", "item_id", "score", F.col("rank").cast("int").alias("rank"))


def ratings_cooccurrence_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.cooccurrence_similarity(_prefs(spark, base_dir))


def ratings_cosine_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.cosine_similarity(_prefs(spark, base_dir))


def ratings_euclidean_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.euclidean_similarity(_prefs(spark, base_dir))


def item_similarity_by_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Similarities for the names 'cosine', 'euclidean' and 'pearson' (an unknown name)."""
    found = rec.similarities(_prefs(spark, base_dir))
    named = [F.struct(F.lit(name).alias("method"), F.col(rec.method_named(name)).alias("similarity"))
             for name in ("cosine", "euclidean", "pearson")]
    return found.select("item1", "item2", F.explode(F.array(*named)).alias("_s")).select(
        "_s.method", "item1", "item2", "_s.similarity")


def ratings_pair_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.pair_stats(_prefs(spark, base_dir))


def ratings_candidate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    prefs = _prefs(spark, base_dir)
    ensure_checkpoint_dir(spark)
    return rec.candidate_scores(rec.cooccurrence_similarity(prefs).checkpoint(), prefs)


def ratings_recommend_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """All unrated candidates, sorted by user and ascending score."""
    prefs = _prefs(spark, base_dir)
    owned = _ratings(spark, base_dir)
    ensure_checkpoint_dir(spark)
    return rec.recommend_all(rec.cooccurrence_similarity(prefs).checkpoint(), prefs, owned)


def ratings_item_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 30 unrated items per user by co-occurrence similarity, stored with the similarity matrix."""
    return store_recommendations(_prefs(spark, base_dir), _ratings(spark, base_dir),
                                 fresh_path(spark, "item-similarity"), fresh_path(spark, "item-recommendations"))


def store_recommendations(prefs: DataFrame, owned: DataFrame, similarity_dir: str, out_dir: str) -> DataFrame:
    """Write the similarity matrix and each user's best unowned items to new folders; returns the latter."""
    spark = prefs.sparkSession
    rec.cooccurrence_similarity(prefs).write.parquet(similarity_dir)
    best = rec.recommend_best(spark.read.parquet(similarity_dir), prefs, PER_USER, owned)
    best.select("user_id", "item_id", "score", F.col("rank").cast("int").alias("rank")).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def preview_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 ratings by user, item and time."""
    order = [F.col("user_id").asc_nulls_first(), F.col("item_id").asc_nulls_first(),
             F.col("rated_at").asc_nulls_first()]
    return preview(_ratings(spark, base_dir), order, 20)


# -- SQL statements of the same results ----------------------------------------

_PREFS = "SELECT user_id, item_id, pref FROM ratings WHERE pref IS NOT NULL"

_UI = """SELECT user_id, item_id, count(*)::DOUBLE AS c, sum(pref) AS s1, sum(pref * pref) AS s2
FROM ({prefs}) GROUP BY user_id, item_id"""

_COOC = """
WITH ui AS ({ui}),
norm AS (SELECT item_id, sum(c * c) AS nrm FROM ui GROUP BY item_id),
co AS (SELECT a.item_id AS item1, b.item_id AS item2, sum(a.c * b.c) AS co
       FROM ui a JOIN ui b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item1, item2, co / sqrt(n1.nrm * n2.nrm) AS similarity
FROM co JOIN norm n1 ON n1.item_id = item1 JOIN norm n2 ON n2.item_id = item2
"""

RATINGS_COOCCURRENCE_SIMILARITY_SQL = _COOC.format(ui=_UI.format(prefs=_PREFS))

RATINGS_COSINE_SIMILARITY_SQL = f"""
WITH ui AS ({_UI.format(prefs=_PREFS)}),
norm AS (SELECT item_id, sum(s1 * s1) AS nrm FROM ui GROUP BY item_id),
dot AS (SELECT a.item_id AS item1, b.item_id AS item2, sum(a.s1 * b.s1) AS dot
        FROM ui a JOIN ui b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item1, item2,
       CASE WHEN n1.nrm * n2.nrm > 0 THEN dot / sqrt(n1.nrm * n2.nrm) END AS similarity
FROM dot JOIN norm n1 ON n1.item_id = item1 JOIN norm n2 ON n2.item_id = item2
"""

RATINGS_PAIR_STATS_SQL = f"""
WITH p AS ({_PREFS})
SELECT a.item_id AS item1, b.item_id AS item2, count(*)::BIGINT AS n,
       sum(a.pref * b.pref) AS dot, sum((a.pref - b.pref) * (a.pref - b.pref)) AS sq_diff
FROM p a JOIN p b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY ALL
"""

RATINGS_EUCLIDEAN_SIMILARITY_SQL = f"""
SELECT item1, item2, n / (1 + sqrt(sq_diff)) AS similarity FROM ({RATINGS_PAIR_STATS_SQL})
"""

ITEM_SIMILARITY_BY_METHOD_SQL = f"""
SELECT 'cosine' AS method, * FROM ({RATINGS_COSINE_SIMILARITY_SQL})
UNION ALL SELECT 'euclidean' AS method, * FROM ({RATINGS_EUCLIDEAN_SIMILARITY_SQL})
UNION ALL SELECT 'pearson' AS method, * FROM ({RATINGS_COOCCURRENCE_SIMILARITY_SQL})
"""


def _scores_sql(prefs: str, sim: str) -> str:
    return f"""
SELECT p.user_id, s.item2 AS item_id, sum(p.psum * s.similarity) AS score
FROM (SELECT user_id, item_id, sum(pref) AS psum FROM ({prefs}) GROUP BY ALL) p
JOIN ({sim}) s ON s.item1 = p.item_id
GROUP BY ALL
"""


RATINGS_CANDIDATE_SCORES_SQL = _scores_sql(_PREFS, RATINGS_COOCCURRENCE_SIMILARITY_SQL)

_UNRATED = f"""
SELECT * FROM ({RATINGS_CANDIDATE_SCORES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = c.user_id AND r.item_id = c.item_id)
"""

RATINGS_RECOMMEND_ALL_SQL = f"SELECT user_id, item_id, score FROM ({_UNRATED})"


def _top_n_sql(candidates: str, n: int) -> str:
    return f"""
SELECT user_id, item_id, score, rank FROM (
  SELECT *, (row_number() OVER (PARTITION BY user_id
                                ORDER BY sign(score) DESC, CASE WHEN score <> 0 THEN sign(score) * round(ln(abs(score)), 9) END DESC, item_id))::INTEGER AS rank
  FROM ({candidates}))
WHERE rank <= {n}
"""


RATINGS_ITEM_RECOMMENDATIONS_SQL = _top_n_sql(_UNRATED, PER_USER)

POPULARITY_PREFS_SQL = f"""
WITH day AS (SELECT * FROM install_log WHERE report_date = DATE '{REPORT_DATE}'
             AND user_id IS NOT NULL AND package IS NOT NULL),
top AS (SELECT package, cnt FROM (
          SELECT package, count(*) AS cnt,
                 row_number() OVER (ORDER BY count(*) DESC, package) AS r
          FROM day GROUP BY package) WHERE r <= {TOP_K})
SELECT day.user_id, day.package AS item_id, top.cnt::DOUBLE AS pref
FROM day JOIN top USING (package)
"""

_INSTALL_SIM = _COOC.format(ui=_UI.format(prefs=POPULARITY_PREFS_SQL))
_INSTALL_UNOWNED = f"""
SELECT * FROM ({_scores_sql(POPULARITY_PREFS_SQL, _INSTALL_SIM)}) c
WHERE NOT EXISTS (SELECT 1 FROM ({POPULARITY_PREFS_SQL}) o
                  WHERE o.user_id = c.user_id AND o.item_id = c.item_id)
"""
INSTALL_RECOMMENDATIONS_SQL = _top_n_sql(_INSTALL_UNOWNED, PER_USER)

PREVIEW_RATINGS_SQL = """
SELECT user_id, item_id, pref, rated_at FROM ratings
ORDER BY user_id NULLS FIRST, item_id NULLS FIRST, rated_at NULLS FIRST LIMIT 20
"""
