"""Install-log analytics: profiles, baskets, new installs, association rules.

An install log has one row per (report date, user, package).  A *basket* is
the set of rows of one user on one report date.  Repeated rows are kept and
count with their multiplicity everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actlens.operators.pairs import item_pairs
from actlens.operators.relational import checked_broadcast, count_by, on_date, scalar, top_k

# A sketch keeps up to 2 to this power users; its standard error is then 0.8 %.
SKETCH_BITS = 14


def _complete(df: DataFrame, user: str, item: str) -> DataFrame:
    return df.filter(F.col(user).isNotNull() & F.col(item).isNotNull())


def log_profile(installs: DataFrame, date_col: str = "report_date",
                user: str = "user_id") -> DataFrame:
    """Each report date with the table's total row count and distinct users."""
    totals = installs.agg(F.count(F.lit(1)).alias("total_rows"),
                          F.count_distinct(user).alias("distinct_users")).first()
    return (installs.select(date_col).distinct()
            .withColumn("total_rows", F.lit(totals["total_rows"]).cast("bigint"))
            .withColumn("distinct_users", F.lit(totals["distinct_users"]).cast("bigint")))


def basket_count(installs: DataFrame, date_col: str = "report_date", user: str = "user_id") -> int:
    """Distinct (date, user) pairs among rows with a user."""
    return scalar(installs.filter(F.col(user).isNotNull()),
                  F.count_distinct(date_col, user))


def distinct_dates(installs: DataFrame, date_col: str = "report_date") -> DataFrame:
    return installs.select(date_col).distinct()


def item_counts(installs: DataFrame, item: str = "package", name: str = "cnt") -> DataFrame:
    """Rows per non-NULL item, repeats included."""
    return count_by(installs.filter(F.col(item).isNotNull()), item, name=name)


def top_items(installs: DataFrame, date: str, k: int = 100, date_col: str = "report_date",
              item: str = "package") -> DataFrame:
    """The ``k`` items with most rows on ``date``; ties by ascending item; rank 1 first."""
    counts = item_counts(on_date(installs, date, date_col), item)
    return top_k(counts, [F.col("cnt").desc(), F.col(item).asc()], k)


def new_installs(installs: DataFrame, before: str, after: str, date_col: str = "report_date",
                 user: str = "user_id", item: str = "package") -> DataFrame:
    """Rows of ``after`` whose (user, item) does not occur on ``before``; repeats kept."""
    rows = _complete(installs, user, item)
    later = on_date(rows, after, date_col).select(user, item)
    earlier = on_date(rows, before, date_col).select(user, item).distinct()
    return later.join(earlier, [user, item], "left_anti")


def new_install_lists(installs: DataFrame, before: str, after: str, date_col: str = "report_date",
                      user: str = "user_id", item: str = "package") -> DataFrame:
    """Per user, the new items joined by ',' in binary order, repeats as often as their rows.

    Pairs are counted first, so a user's group carries one entry per distinct
    item rather than one per row.
    """
    pairs = count_by(new_installs(installs, before, after, date_col, user, item), user, item,
                     name="_m")
    grouped = pairs.groupBy(user).agg(
        F.array_sort(F.collect_list(F.struct(F.col(item).alias("i"), F.col("_m").alias("m"))))
        .alias("_items"))
    expanded = F.flatten(F.transform("_items", lambda s: F.array_repeat(s["i"], s["m"].cast("int"))))
    return grouped.select(user, F.array_join(expanded, ",").alias("items"))


def items_per_user(installs: DataFrame, date: str | None = None, date_col: str = "report_date",
                   user: str = "user_id", item: str = "package") -> DataFrame:
    """Each user's sorted set of distinct items (optionally on one date)."""
    rows = _complete(installs, user, item)
    if date is not None:
        rows = on_date(rows, date, date_col)
    return (rows.select(user, item).distinct()
            .groupBy(user).agg(F.array_sort(F.collect_list(item)).alias("items")))


def basket_multiplicities(installs: DataFrame, date_col: str = "report_date",
                          user: str = "user_id", item: str = "package") -> DataFrame:
    """Rows per (basket, item): repeated rows collapse into a multiplicity ``m``."""
    return count_by(_complete(installs, user, item), date_col, user, item, name="m")


def pair_counts(installs: DataFrame, double_count: bool = True, date_col: str = "report_date",
                user: str = "user_id", item: str = "package") -> DataFrame:
    """Co-install count per canonical pair (greater item first).

    Within a basket every ordered pair of rows with different items counts
    once, so a basket adds ``2 * m_a * m_b`` to the pair; ``double_count=False``
    gives the textbook ``m_a * m_b``.  Rows are pre-aggregated per
    (basket, item), each pair is joined once, and heavy baskets are joined in blocks.
    """
    m = basket_multiplicities(installs, date_col, user, item)
    return pairs_from_multiplicities(m, double_count, date_col, user, item, counted=_complete(installs, user, item))


def pairs_from_multiplicities(m: DataFrame, double_count: bool = True,
                              date_col: str = "report_date", user: str = "user_id",
                              item: str = "package", largest: int | None = None,
                              counted: DataFrame | None = None) -> DataFrame:
    """Canonical pair counts from a (basket, item, m) table; see ``pair_counts``.

    ``largest`` is a known bound on a basket's items, ``counted`` the rows that ``m`` sums up.
    """
    factor = 2 if double_count else 1
    pairs = item_pairs(m, [date_col, user], item, ["m"], largest, counted)
    return pairs.groupBy("item1", "item2").agg(F.sum(F.col("m1") * F.col("m2") * factor).cast("bigint").alias("cnt"))


def restrict_to_items(installs: DataFrame, items: DataFrame, item: str = "package",
                      known_bound: int | None = None) -> DataFrame:
    """Rows whose item is in ``items``; a small item table is broadcast after a size check."""
    lookup = checked_broadcast(items.select(item).distinct(), known_bound=known_bound)
    return installs.join(lookup, item, "left_semi")


def association_rules(installs: DataFrame, date: str, k: int = 100, min_support: float = 0.1,
                      min_conf: float = 0.3, double_count: bool = True,
                      date_col: str = "report_date", user: str = "user_id",
                      item: str = "package") -> DataFrame:
    """Pairwise rules among the ``k`` top items of ``date``.

    ``date`` only chooses the items; baskets, pair counts and item counts span
    all dates, and baskets without a top item stay in the denominator.
    ``support = pc / baskets``, ``conf1 = pc / n(item1)``, ``conf2 = pc / n(item2)``,
    all in double precision; with ``double_count`` they can exceed 1.
    """
    rows = _complete(installs, user, item)
    baskets = scalar(rows, F.count_distinct(date_col, user))
    top = top_items(rows, date, k, date_col, item)  # at most k rows
    restricted = restrict_to_items(rows, top, item, known_bound=k)
    # one aggregate of the restricted rows feeds both the pairs and the item totals
    m = basket_multiplicities(restricted, date_col, user, item)
    pc = pairs_from_multiplicities(m, double_count, date_col, user, item, largest=k)
    n = m.groupBy(item).agg(F.sum("m").alias("n"))  # at most k rows
    n1 = checked_broadcast(n.select(F.col(item).alias("item1"), F.col("n").alias("n1")),
                           known_bound=k)
    n2 = checked_broadcast(n.select(F.col(item).alias("item2"), F.col("n").alias("n2")),
                           known_bound=k)
    pc_d = F.col("cnt").cast("double")
    rules = (pc.join(n1, "item1").join(n2, "item2")
             .select("item1", "item2",
                     (pc_d / F.lit(float(baskets or 0))).alias("support"),
                     (pc_d / F.col("n1")).alias("conf1"),
                     (pc_d / F.col("n2")).alias("conf2")))
    return rules.filter((F.col("support") >= min_support) & (F.col("conf1") >= min_conf)
                        & (F.col("conf2") >= min_conf))


def daily_user_sketches(installs: DataFrame, date_col: str = "report_date", user: str = "user_id") -> DataFrame:
    """One small summary of each date's users: (date, sketch), a theta sketch of 128 KB at most."""
    return installs.groupBy(date_col).agg(F.theta_sketch_agg(user, SKETCH_BITS).alias("sketch"))


def users_over_ranges(sketches: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Estimated users of every range of dates, from daily summaries alone.

    ``users`` were there on any date of the range, ``returned`` on both its
    first and its last date.  Summaries are merged date by date, so each range
    takes one step from the one that ends a date earlier.
    """
    first = sketches.select(F.col(date_col).alias("first_date"), F.col("sketch").alias("_first"))
    last = sketches.select(F.col(date_col).alias("last_date"), F.col("sketch").alias("_last"))
    # one row per pair of dates is the result's own size
    pairs = first.join(F.broadcast(last), F.col("first_date") <= F.col("last_date"))
    so_far = Window.partitionBy("first_date").orderBy("last_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.theta_union_agg("_last", SKETCH_BITS).over(so_far)
    return pairs.select("first_date", "last_date", F.theta_sketch_estimate(merged).alias("users"),
                        F.theta_sketch_estimate(F.theta_intersection("_first", "_last")).alias("returned"))
