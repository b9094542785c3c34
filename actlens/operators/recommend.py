"""Item-based recommendation: pair statistics, similarities, candidate scores.

``prefs`` has one row per preference ``(user_id, item_id, pref)``; repeated
(user, item) rows are kept and count with their multiplicity.  Everything is
computed from one pre-aggregated table with a row per (user, item):

* ``c``  = number of rows,
* ``s1`` = sum of the preferences,
* ``s2`` = sum of squared preferences.

Every statistic over pairs of rows of a user (one for item i, one for j)
then follows from products of these sums, so the self-join on user sees one
row per distinct (user, item) and each pair once; the other order is added at
the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actlens.operators.pairs import item_pairs, spread_join
from actlens.operators.relational import BROADCAST_ROW_LIMIT, checked_broadcast, top_n_per_group
from actlens.session import ensure_checkpoint_dir

METHODS = ("cooccurrence", "cosine", "euclidean")
# Similar items that are tried first for each item.
SIMILAR_ITEMS = 1_000
# Users of an item that one join key holds at most, on average.
USERS_PER_BLOCK = 100_000
# Preferences that one task scores, on average, when every task knows all similarities.
PREFS_PER_TASK = 20_000
# Scores that differ by less (relative) may tie.
NEAR = 1e-8


def user_item_sums(prefs: DataFrame, user: str = "user_id", item: str = "item_id",
                   pref: str = "pref") -> DataFrame:
    """One row per (user, item) with ``c``, ``s1`` and ``s2``."""
    p = F.col(pref).cast("double")
    return (prefs.groupBy(user, item)
            .agg(F.count(F.lit(1)).alias("c"), F.sum(p).alias("s1"), F.sum(p * p).alias("s2")))


def pair_sums(sums: DataFrame, user: str = "user_id", item: str = "item_id", counted: DataFrame | None = None,
              largest: int | None = None) -> DataFrame:
    """Per pair of items that share users, greater item first, the sums over those users.

    For one user with sums (c, s1, s2) on each side: ``n = c_i c_j`` row pairs,
    ``dot = s1_i s1_j`` and ``sq_diff = c_j s2_i + c_i s2_j - 2 s1_i s1_j``.
    Columns that are not used cost nothing.  ``counted`` are the preferences
    that ``sums`` sums up, ``largest`` a known bound on a user's items.
    """
    c1, c2, a1, a2 = (F.col(x) for x in ("c1", "c2", "s11", "s12"))
    return item_pairs(sums, [user], item, ["c", "s1", "s2"], largest, counted).groupBy("item1", "item2").agg(
        F.sum(c1 * c2).cast("bigint").alias("n"), F.sum(a1 * a2).alias("dot"),
        F.greatest(F.sum(c2 * F.col("s21") + c1 * F.col("s22") - F.lit(2.0) * a1 * a2), F.lit(0.0)).alias("sq_diff"))


def _mirror(tri: DataFrame, value_cols: list[str]) -> DataFrame:
    """Both orders of every pair, from one pass over the pairs."""
    order = F.explode(F.array(F.struct("item1", "item2"), F.struct(F.col("item2").alias("item1"), F.col("item1").alias("item2"))))
    return tri.select(order.alias("_pair"), *value_cols).select("_pair.item1", "_pair.item2", *value_cols)


def pair_stats(prefs: DataFrame, user: str = "user_id", item: str = "item_id",
               pref: str = "pref") -> DataFrame:
    """Per ordered item pair: row-pair count ``n``, ``dot`` and ``sq_diff``."""
    return _mirror(pair_sums(user_item_sums(prefs, user, item, pref), user, item, prefs), ["n", "dot", "sq_diff"])


def similarities(prefs: DataFrame, methods: Sequence[str] = METHODS, user: str = "user_id",
                 item: str = "item_id", pref: str = "pref", largest: int | None = None) -> DataFrame:
    """Item similarities by several methods from one pass over the item pairs.

    Returns ``item1``, ``item2`` and a column for each method, for both orders:

    * cooccurrence: ``n(i,j) / sqrt(norm(i) norm(j))`` with row counts, ``norm(i) = sum_u c(u,i)^2``;
    * cosine: ``dot(i,j) / sqrt(norm(i) norm(j))``, ``norm(i) = sum_u s1(u,i)^2`` over all users of
      the item; NULL if a norm is zero;
    * euclidean: ``n / (1 + sqrt(sq_diff))`` over the shared users' row pairs; can exceed 1.
    """
    sums = user_item_sums(prefs, user, item, pref)
    norms = {"cooccurrence": F.col("c").cast("double") * F.col("c"), "cosine": F.col("s1") * F.col("s1")}
    norms = {m: e for m, e in norms.items() if m in methods}
    found = pair_sums(sums, user, item, prefs, largest)
    if norms:
        totals = sums.groupBy(item).agg(*(F.sum(e).alias(m) for m, e in norms.items()))
        for side in (1, 2):
            found = found.join(totals.select(F.col(item).alias(f"item{side}"), *(F.col(m).alias(f"{m}{side}") for m in norms)),
                               f"item{side}")
    ratio = lambda m, top: F.when(F.col(f"{m}1") * F.col(f"{m}2") > 0, F.col(top) / F.sqrt(F.col(f"{m}1") * F.col(f"{m}2")))
    values = {"cooccurrence": lambda: ratio("cooccurrence", "n"), "cosine": lambda: ratio("cosine", "dot"),
              "euclidean": lambda: F.col("n") / (F.lit(1.0) + F.sqrt("sq_diff"))}
    return _mirror(found.select("item1", "item2", *(values[m]().alias(m) for m in methods)), list(methods))


def _one_similarity(method: str):
    def run(prefs: DataFrame, **cols) -> DataFrame:
        return similarities(prefs, [method], **cols).withColumnRenamed(method, "similarity")
    run.__doc__ = f"The {method} similarity of item pairs that share users; see ``similarities``."
    return run


cooccurrence_similarity, cosine_similarity, euclidean_similarity = map(_one_similarity, METHODS)


def method_named(name: str) -> str:
    """The similarity method of that name; any unknown name means co-occurrence."""
    return name if name in METHODS else METHODS[0]


def item_similarity(prefs: DataFrame, method: str = "cooccurrence", **cols) -> DataFrame:
    """Similarity by name: 'cosine', 'euclidean', anything else is co-occurrence."""
    return similarities(prefs, [method_named(method)], **cols).toDF("item1", "item2", "similarity")


def _user_sums(prefs: DataFrame, user: str, item: str, pref: str) -> DataFrame:
    # the same per-(user, item) aggregate as the similarities, so its exchange is reused
    return user_item_sums(prefs, user, item, pref).select(user, item, F.col("s1").alias("_p"))


def candidate_scores(sim: DataFrame, prefs: DataFrame, user: str = "user_id",
                     item: str = "item_id", pref: str = "pref", per_block: int = USERS_PER_BLOCK,
                     sent_whole: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``score(u, j) = sum over u's rows (i, p) of p * sim(i, j)``, not normalised.

    The user's rows are summed per item first, so the join on item sees one
    row per distinct (user, item).  Up to ``sent_whole`` similarities go to
    every task, and a user's scores are summed where the user's rows are.
    With more, rows meet by item, and the users of a very popular item are
    dealt into blocks that each meet its similar items on their own.  ``sim``
    is counted first, so it should be a stored table.
    """
    if _fits(sim, sent_whole):
        return _scores_by_user(sim, prefs, None, user, item, pref)
    joined = spread_join(_user_sums(prefs, user, item, pref), sim.withColumnRenamed("item1", item), item, user, per_block)
    return (joined.groupBy(user, F.col("item2").alias(item))
            .agg(F.sum(F.col("_p") * F.col("similarity")).alias("score")))


def _fits(sim: DataFrame, limit: int) -> bool:
    return sim.limit(int(limit) + 1).count() <= limit


def _scores_by_user(sim: DataFrame, prefs: DataFrame, owned: DataFrame | None, user: str, item: str, pref: str) -> DataFrame:
    """Candidate scores, without ``owned`` items if given, from one range of users per task.

    Only the preferences are shuffled, not the many more products with similarities.
    """
    rows = _user_sums(prefs, user, item, pref).withColumn("_own", F.lit(False))
    if owned is not None:
        rows = rows.union(owned.select(user, item).dropna().distinct().select(user, item, F.lit(None).cast("double"), F.lit(True)))
    tasks = max(int(sim.sparkSession.conf.get("spark.sql.shuffle.partitions")), prefs.count() // PREFS_PER_TASK)
    similar = sim.groupBy(F.col("item1").alias(item)).agg(F.collect_list(F.struct("item2", "similarity")).alias("_similar"))
    # an owned item only marks itself
    itself = F.array(F.struct(F.col(item).alias("item2"), F.lit(None).cast("double").alias("similarity")))
    met = (rows.repartitionByRange(tasks, user).join(F.broadcast(similar), item, "left")
           .select(user, "_p", "_own", F.explode(F.when(F.col("_own"), itself).otherwise(F.col("_similar"))).alias("_s")))
    return (met.groupBy(user, F.col("_s.item2").alias(item))
            .agg(F.sum(F.col("_p") * F.col("_s.similarity")).alias("score"), F.max("_own").alias("_own"))
            .filter(~F.col("_own")).drop("_own"))


def unowned_scores(sim: DataFrame, prefs: DataFrame, owned: DataFrame | None = None, user: str = "user_id",
                   item: str = "item_id", pref: str = "pref", sent_whole: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``candidate_scores`` of the items that a user doesn't have yet; ``owned`` are the preferences' if not given."""
    owned = _owned(prefs, owned, user, item, pref)
    if _fits(sim, sent_whole):
        return _scores_by_user(sim, prefs, owned, user, item, pref)
    return exclude_owned(candidate_scores(sim, prefs, user, item, pref, sent_whole=0), owned, user, item)


def exclude_owned(scores: DataFrame, owned: DataFrame, user: str = "user_id",
                  item: str = "item_id") -> DataFrame:
    """Drop candidates the user already has, whatever the preference value."""
    return scores.join(owned.select(user, item).distinct(), [user, item], "left_anti")


def _owned(prefs: DataFrame, owned: DataFrame | None, user: str, item: str, pref: str) -> DataFrame:
    if owned is not None:
        return owned
    return user_item_sums(prefs, user, item, pref).select(user, item)


def _rank_order(item: str):
    # Near-equal floating sums depend on summation order.  Rounding the
    # logarithm merges scores that differ by about one part in 10^9, whatever
    # their size, so such ties are broken by item id.
    sign = F.signum("score")
    return [sign.desc(), (sign * F.round(F.ln(F.abs("score")), 9)).desc(), F.col(item).asc()]


def recommend_top_n(sim: DataFrame, prefs: DataFrame, n: int = 30, owned: DataFrame | None = None,
                    user: str = "user_id", item: str = "item_id", pref: str = "pref") -> DataFrame:
    """Each user's ``n`` best unowned items, rank 1 best; users without candidates are absent."""
    fresh = unowned_scores(sim, prefs, owned, user, item, pref)
    return top_n_per_group(fresh, [user], _rank_order(item), n)


def likely_scores(sim: DataFrame, prefs: DataFrame, n: int, owned: DataFrame, head: int, user: str = "user_id",
                  item: str = "item_id", pref: str = "pref") -> DataFrame:
    """The scores of every unowned item that may be among a user's ``n`` best, and few others.

    1. Each item's similarities are ordered by value.  The ``head`` highest
       give a lower bound of a user's scores, and the next one bounds what the
       rest can add.
    2. An item whose upper bound stays below the user's n-th lower bound is
       out; if no item outside the heads can reach it, only the remaining ones
       are scored in full.
    3. Users for whom the heads don't settle that are scored in full.

    Preferences and similarities must not be negative.  ``sim`` is read several
    times, so it should be a stored table.
    """
    mine = _user_sums(prefs, user, item, pref)
    ranked = top_n_per_group(sim, ["item1"], [F.col("similarity").desc(), F.col("item2").asc()], head + 1)
    tails = ranked.filter(F.col("rank") > head).select(F.col("item1").alias(item), F.col("similarity").alias("_tail"))
    heads = ranked.filter(F.col("rank") <= head).select(F.col("item1").alias(item), "item2", "similarity")
    mine_with_tail = mine.join(tails, item, "left").withColumn("_tail", F.coalesce("_tail", F.lit(0.0)))
    rest = mine_with_tail.groupBy(user).agg(F.sum(F.col("_p") * F.col("_tail")).alias("_rest"))
    bounds = (mine_with_tail.join(heads, item).groupBy(user, F.col("item2").alias(item))
              .agg(F.sum(F.col("_p") * F.col("similarity")).alias("_low"), F.sum(F.col("_p") * F.col("_tail")).alias("_seen")))
    bounds = exclude_owned(bounds, owned, user, item).join(rest, user)
    # sums in another order differ a little, and so near ties are kept
    best_first = Window.partitionBy(user).orderBy(F.col("_low").desc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    enough = F.coalesce(F.nth_value("_low", n).over(best_first), F.lit(0.0)) * (1 - NEAR)
    bounds = bounds.withColumn("_enough", enough).filter((F.col("_enough") > F.col("_rest")) | (F.col("_rest") == 0))
    ensure_checkpoint_dir(sim.sparkSession)
    bounds = (bounds.filter(F.col("_low") + F.col("_rest") - F.col("_seen") >= F.col("_enough"))
              .select(user, item, "_low", "_rest").checkpoint())
    known = bounds.filter("_rest = 0").select(user, item, F.col("_low").alias("score"))  # the heads were all
    open_ = bounds.filter("_rest > 0").select(user, F.col(item).alias("item2"))
    exact = (open_.join(mine, user).join(sim.withColumnRenamed("item1", item), [item, "item2"])
             .groupBy(user, F.col("item2").alias(item)).agg(F.sum(F.col("_p") * F.col("similarity")).alias("score")))
    others = prefs.join(bounds.select(user).distinct(), user, "left_anti")
    full = unowned_scores(sim, others, owned, user, item, pref)
    return known.unionByName(exact).unionByName(full)


def recommend_best(sim: DataFrame, prefs: DataFrame, n: int = 30, owned: DataFrame | None = None, head: int = SIMILAR_ITEMS,
                   user: str = "user_id", item: str = "item_id", pref: str = "pref") -> DataFrame:
    """The rows of ``recommend_top_n`` without scoring every item, where items have many similar ones.

    ``sim`` is a stored table with similarities that aren't negative.  With
    negative preferences, or if no item has more than ``head`` similar ones,
    all scores are built.
    """
    long = sim.groupBy("item1").count().filter(F.col("count") > head)
    if long.isEmpty() or not prefs.filter(F.col(pref) < 0).isEmpty():
        return recommend_top_n(sim, prefs, n, owned, user, item, pref)
    scores = likely_scores(sim, prefs, n, _owned(prefs, owned, user, item, pref), head, user, item, pref)
    return top_n_per_group(scores, [user], _rank_order(item), n)


def recommend_all(sim: DataFrame, prefs: DataFrame, owned: DataFrame | None = None,
                  user: str = "user_id", item: str = "item_id", pref: str = "pref") -> DataFrame:
    """All unowned candidates, globally sorted by user, ascending score, then item."""
    fresh = unowned_scores(sim, prefs, owned, user, item, pref)
    return fresh.orderBy(F.col(user).asc(), F.col("score").asc(), F.col(item).asc())


def popularity_prefs(installs: DataFrame, top: DataFrame, date: str,
                     date_col: str = "report_date", user: str = "user_id",
                     item: str = "package", k: int | None = None) -> DataFrame:
    """The day's rows of top items; ``pref`` is the item's row count that day.

    ``top`` holds the chosen items (``package``, ``cnt``); with at most k rows
    it is broadcast, after a size check.
    """
    day = installs.filter((F.col(date_col) == F.lit(date).cast("date"))
                          & F.col(user).isNotNull() & F.col(item).isNotNull())
    return (day.join(checked_broadcast(top.select(item, "cnt"), known_bound=k), item)
            .select(F.col(user).alias("user_id"), F.col(item).alias("item_id"),
                    F.col("cnt").cast("double").alias("pref")))
