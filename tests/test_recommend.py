"""Recommendations that skip items which can't be among a user's best."""

import random

import pytest

from actlens.operators import pairs
from actlens.operators import recommend as rec


@pytest.fixture(scope="module")
def prefs(spark):
    """Made-up users who mostly like the items of one genre, and some popular items."""
    rng = random.Random(8)
    rows = []
    for u in range(150):
        genre = rng.randrange(4)
        items = {f"g{genre}-{rng.randrange(40):02}" for _ in range(12)} | {f"g{rng.randrange(4)}-{rng.randrange(40):02}" for _ in range(3)}
        rows += [(f"u{u}", i, rng.randint(1, 10) / 2) for i in sorted(items)]
    rows += [("u0", rows[0][1], 1.0), ("lonely", "alone", 3.0)]
    return spark.createDataFrame(rows, "user_id string, item_id string, pref double")


@pytest.fixture(scope="module")
def sim(spark, prefs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("similar") / "items")
    rec.cooccurrence_similarity(prefs).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("head", [1, 20, 60, 1000])
def test_the_best_items_stay_the_same(prefs, sim, head):
    best = {(r["user_id"], r["rank"]): (r["item_id"], pytest.approx(r["score"]))
            for r in rec.recommend_top_n(sim, prefs, 5).collect()}
    found = {(r["user_id"], r["rank"]): (r["item_id"], r["score"])
             for r in rec.recommend_best(sim, prefs, 5, head=head).collect()}
    assert found == best


def test_fewer_scores_are_built(prefs, sim):
    owned = prefs.select("user_id", "item_id")
    every = rec.exclude_owned(rec.candidate_scores(sim, prefs), owned).count()
    assert rec.likely_scores(sim, prefs, 5, owned, 60).count() < every / 2


def test_negative_preferences_are_scored_in_full(spark, prefs, sim):
    mixed = prefs.union(spark.createDataFrame([("u1", "g0-01", -9.0)], prefs.schema))
    rows = lambda df: {(r["user_id"], r["rank"], r["item_id"]) for r in df.collect()}
    assert rows(rec.recommend_best(sim, mixed, 5, head=2)) == rows(rec.recommend_top_n(sim, mixed, 5))


def test_popular_items_are_joined_in_blocks(prefs, sim):
    whole = {(r["user_id"], r["item_id"]): pytest.approx(r["score"]) for r in rec.candidate_scores(sim, prefs).collect()}
    found = {(r["user_id"], r["item_id"]): r["score"] for r in rec.candidate_scores(sim, prefs, per_block=6).collect()}
    assert pairs.heavy_baskets(prefs, ["item_id"], 6) is not None and found == whole


def test_many_similarities_give_the_same_scores(prefs, sim):
    rows = lambda df: {(r["user_id"], r["item_id"]): pytest.approx(r["score"]) for r in df.collect()}
    by_item = {(r["user_id"], r["item_id"]): r["score"] for r in rec.candidate_scores(sim, prefs, per_block=6, sent_whole=0).collect()}
    assert by_item == rows(rec.candidate_scores(sim, prefs))
    owned = prefs.filter("user_id <> 'u3'").select("user_id", "item_id")
    by_item = {(r["user_id"], r["item_id"]): r["score"] for r in rec.unowned_scores(sim, prefs, owned, sent_whole=0).collect()}
    assert by_item == rows(rec.unowned_scores(sim, prefs, owned))


def test_products_with_similarities_are_not_shuffled(prefs, sim):
    for scores in (rec.candidate_scores(sim, prefs), rec.recommend_all(sim, prefs), rec.recommend_top_n(sim, prefs, 5)):
        plan = scores._jdf.queryExecution().executedPlan().toString()
        after_join = plan[:plan.index("BroadcastHashJoin")]
        assert "Generate" in after_join and "Exchange" not in after_join
