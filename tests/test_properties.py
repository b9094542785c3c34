"""Properties that hold whatever the data: symmetry, disjoint splits, repeatability."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from actlens.operators import clustering as cl
from actlens.operators import features as fe
from actlens.operators import generators as gen
from actlens.operators import graph as g
from actlens.plans import features, graph, models, recommend
from tests.conftest import tables


@pytest.fixture(scope="module")
def base():
    return tables("sf0.01")


def test_similarity_is_symmetric(spark, base):
    sim = recommend.ratings_cosine_similarity(spark, base)
    pairs = {(r["item1"], r["item2"]): r["similarity"] for r in sim.collect()}
    assert pairs and all(abs(v - pairs[(b, a)]) < 1e-12 for (a, b), v in pairs.items())
    assert all(a != b for a, b in pairs)


def test_no_owned_item_is_recommended(spark, base):
    recs = recommend.ratings_item_recommendations(spark, base)
    owned = spark.read.parquet(f"{base}/ratings.parquet").select("user_id", "item_id")
    assert recs.join(owned, ["user_id", "item_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert per_user.filter((F.col("m") != F.col("n")) | (F.col("n") > 30)).count() == 0


def test_split_is_disjoint_complete_and_repeatable(spark, base):
    ex = features.labeled_examples(spark, base)
    a = fe.train_test_split(ex, key="user_id")
    b = fe.train_test_split(ex.repartition(7), key="user_id")
    assert a.count() == ex.count()
    assert a.groupBy("user_id").agg(F.count_distinct("split").alias("s")).filter("s > 1").count() == 0
    diff = a.select("user_id", "split").distinct().exceptAll(b.select("user_id", "split").distinct())
    assert diff.count() == 0


def test_split_share_is_close_to_weight(spark):
    users = spark.range(20000).select(F.format_string("u%09d", "id").alias("user_id"))
    share = fe.train_test_split(users, key="user_id").agg(
        F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert abs(share - 0.6) < 0.03


def test_generators_ignore_partitioning(spark, base):
    ids = spark.read.parquet(f"{base}/vectors.parquet")
    for make in (lambda d: gen.random_examples(d, "vec_id", 5, 1),
                 lambda d: gen.clustered_points(d, "vec_id"),
                 lambda d: gen.uniform_points(d, "vec_id")):
        one, other = make(ids), make(ids.repartition(5))
        assert one.exceptAll(other).count() == 0 and one.count() == ids.count()
    pts = gen.clustered_points(ids, "vec_id").collect()
    centres = {(int(r["x"]), int(r["y"])) for r in pts}
    assert centres == set(gen.TEN_CENTRES)
    up = gen.uniform_points(ids, "vec_id").collect()
    assert all(0 <= r["x"] < 4000 and 0 <= r["y"] < 8000 and r["x"] == int(r["x"]) for r in up)
    other_seed = gen.uniform_points(ids, "vec_id", seed=8)
    assert gen.uniform_points(ids, "vec_id").exceptAll(other_seed).count() > 0


def test_fixed_weight_scoring_is_consistent(spark, base):
    out = features.fixed_weight_scoring_rmse(spark, base).collect()
    labels = np.array([r["label"] for r in out])
    preds = np.array([r["prediction"] for r in out])
    assert abs(np.sqrt(np.mean((labels - preds) ** 2)) - out[0]["rmse"]) < 1e-9


def test_restarts_are_no_worse_than_one_run(spark, base):
    v = spark.read.parquet(f"{base}/vectors.parquet")
    clean = v.filter((F.size("features") == 4) & ~F.exists("features", lambda x: F.isnan(x)))
    _, sizes, best = cl.kmeans_restarts(clean, "vec_id", "features", k=10, runs=8, seed=3)
    _, _, single = cl.kmeans_restarts(clean, "vec_id", "features", k=10, runs=1, seed=3)
    assert best <= single + 1e-6
    assert int(round(sizes.sum())) == clean.count()


def test_few_seeding_passes_give_good_starts(spark, base, monkeypatch):
    v = spark.read.parquet(f"{base}/vectors.parquet")
    clean = v.filter((F.size("features") == 4) & ~F.exists("features", lambda x: F.isnan(x)))
    passes = []
    for name in ("_draw_pass", "_lloyd_pass"):
        monkeypatch.setattr(cl, name, lambda *a, f=getattr(cl, name): passes.append(f.__name__) or f(*a))
    _, sizes, cost = cl.kmeans_restarts(clean, "vec_id", "features", k=10, runs=20, seed=1, max_iter=0)
    assert len(passes) - 1 <= 5  # the last pass only measures the cost
    # without a single step of improvement, the best start is near the optimum
    _, _, final = cl.kmeans_restarts(clean, "vec_id", "features", k=10, runs=20, seed=1)
    assert final <= cost <= 2 * final and final <= 3.3 * sizes.sum()


def test_more_clusters_than_distinct_rows(spark):
    rows = spark.createDataFrame([(i, [float(i % 3), 0.0]) for i in range(30)], "id LONG, f ARRAY<DOUBLE>")
    centres, sizes, cost = cl.kmeans_restarts(rows, "id", "f", k=5, runs=4)
    assert cost < 1e-9 and sizes.sum() == 30 and centres.shape == (5, 2)


def test_point_kmeans_assigns_nearest(spark, base):
    out = models.point_kmeans(spark, base)
    cent = out.groupBy("cluster").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy")).orderBy("cluster").collect()
    assert [r["cluster"] for r in cent] == [0, 1, 2]
    assert [(r["cx"], r["cy"]) for r in cent] == sorted((r["cx"], r["cy"]) for r in cent)
    c = np.array([[r["cx"], r["cy"]] for r in cent])
    rows = out.collect()
    xy = np.array([[r["x"], r["y"]] for r in rows])
    own = np.array([r["cluster"] for r in rows])
    d = ((xy[:, None, :] - c[None]) ** 2).sum(-1)
    assert (d[np.arange(len(own)), own] <= d.min(1) + 1e-6).mean() >= 0.99


def test_pagerank_satisfies_its_equation(spark, base):
    kept, edges = graph._profile_subgraph(spark, base)
    ranks = {r["id"]: r["rank"] for r in g.pagerank(kept, edges, tol=1e-6).collect()}
    e = edges.collect()
    out = {}
    for r in e:
        out[r["src"]] = out.get(r["src"], 0) + 1
    inflow = {v: 0.0 for v in ranks}
    for r in e:
        inflow[r["dst"]] += ranks[r["src"]] / out[r["src"]]
    assert all(abs(ranks[v] - (0.15 + 0.85 * inflow[v])) < 1e-4 for v in ranks)


def test_reloaded_model_predicts_the_same(spark, base):
    rows = models.model_save_load(spark, base).collect()
    assert rows and all(abs(r["prediction"] - r["loaded_prediction"]) <= 1e-12 * max(1.0, abs(r["prediction"]))
                        for r in rows)


def test_regression_reaches_least_squares(spark, base):
    out = models.svm_linear_regression(spark, base).first()
    ex = models._regression_examples(spark, base).collect()
    x = np.array([r["features"].toArray() for r in ex])
    y = np.array([r["label"] for r in ex])
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    best = np.sqrt(np.mean((x @ w - y) ** 2))
    assert out["rmse"] <= best * 1.02 + 1e-9 and out["rows"] == len(ex)


def test_classifiers_beat_the_majority_on_planted_signal(spark):
    from actlens.operators import models as mdl
    from pyspark.ml.linalg import Vectors
    rng = np.random.default_rng(0)
    rows = []
    for i in range(600):
        x = rng.random(5)
        rows.append((f"u{i}", Vectors.dense(x.tolist()), float(x[0] + 0.3 * x[1] > 0.7)))
    df = spark.createDataFrame(rows, ["user_id", "features", "label"])
    marked = fe.train_test_split(df, key="user_id")
    train, test = marked.filter("split = 'train'"), marked.filter("split = 'test'")
    majority = max(test.filter("label = 1").count(), test.filter("label = 0").count()) / test.count()
    for fit in (mdl.fit_logistic, mdl.fit_decision_tree, mdl.fit_naive_bayes):
        acc = fe.accuracy(fit(train).transform(test))
        assert acc > majority


def test_top_users_come_from_the_ranks(spark, base):
    top = graph.follower_pagerank_top_users(spark, tables("sf0.001")).orderBy("position").collect()
    assert [r["position"] for r in top] == list(range(1, len(top) + 1))
    assert all(len(r["attrs"]) == 2 for r in top)
    assert [r["rank"] for r in top] == sorted((r["rank"] for r in top), reverse=True)


def test_best_of_restarts_meets_the_cost_bound(spark, base):
    out = models.vector_kmeans_best_of(spark, base).orderBy("cluster").collect()
    v = spark.read.parquet(f"{base}/vectors.parquet")
    n = v.filter((F.size("features") == 4) & ~F.exists("features", lambda x: F.isnan(x))).count()
    assert [r["cluster"] for r in out] == list(range(10))
    assert [tuple(r["center"]) for r in out] == sorted(tuple(r["center"]) for r in out)
    assert sum(r["size"] for r in out) == n
    assert out[0]["cost"] <= 3.3 * n


def test_pagerank_is_near_the_exact_fixed_point(spark, base):
    kept, edges = graph._profile_subgraph(spark, base)
    ranks = {r["id"]: r["rank"] for r in graph.follower_pagerank(spark, base).collect()}
    ids = sorted(r["id"] for r in kept.collect())
    pos = {v: i for i, v in enumerate(ids)}
    e = [(r["src"], r["dst"]) for r in edges.collect()]
    out = np.zeros(len(ids))
    for s, _ in e:
        out[pos[s]] += 1
    m = np.zeros((len(ids), len(ids)))
    for s, d in e:
        m[pos[d], pos[s]] += 1.0 / out[pos[s]]
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * m, np.full(len(ids), 0.15))
    assert set(ranks) == set(ids)
    assert all(abs(ranks[v] - exact[pos[v]]) <= 0.05 * exact[pos[v]] for v in ids)


def test_regression_error_bound(spark, base):
    assert models.svm_linear_regression(spark, base).first()["rmse"] <= 0.6
