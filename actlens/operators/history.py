"""What users did over time and whom they may know: visits, install periods, suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actlens.operators.relational import checked_broadcast, top_n_per_group

# In-edges of an account that one join task handles at a time.
FOLLOWERS_PER_BLOCK = 10_000


def visits(requests: DataFrame, client: str = "ip", time: str = "ts", order: str = "msg_offset",
           page: str = "url", gap_minutes: int = 30, copies: bool = False) -> DataFrame:
    """Requests of each client grouped into visits, parted by more than ``gap_minutes`` of silence.

    All requests inside one slot of that length belong together, so they are
    first summed up per (client, slot).  A busy client thus spreads over many
    tasks, and ordering its slots touches few rows.  Of requests at the same
    time, the one with the lower ``order`` comes first.

    With ``copies``, rows with the same ``order`` are copies of one request and
    count once.  Having the same client and time, they meet in the shuffle
    that brings each slot together.
    """
    seconds = gap_minutes * 60
    at = F.struct(time, order)
    slotted = requests.withColumn("_slot", F.floor(F.unix_micros(time) / (seconds * 1_000_000)))
    if copies:
        slotted = slotted.repartition(client, "_slot").dropDuplicates([client, "_slot", order])
    slots = (slotted.groupBy(client, "_slot")
             .agg(F.min(time).alias("_from"), F.max(time).alias("_to"), F.count(F.lit(1)).alias("_n"),
                  F.min_by(page, at).alias("_entry"), F.max_by(page, at).alias("_exit")))
    by_time = Window.partitionBy(client).orderBy("_slot")
    silent = F.col("_from") > F.lag("_to").over(by_time) + F.make_dt_interval(secs=F.lit(seconds))
    return (slots.withColumn("_new", F.coalesce(silent, F.lit(True)).cast("int"))
            .withColumn("_visit", F.sum("_new").over(by_time))
            .groupBy(client, "_visit")
            .agg(F.min("_from").alias("started"), F.max("_to").alias("ended"), F.sum("_n").alias("requests"),
                 F.min_by("_entry", "_slot").alias("entry_url"), F.max_by("_exit", "_slot").alias("exit_url"))
            .drop("_visit"))


def install_periods(installs: DataFrame, date: str = "report_date", user: str = "user_id",
                    item: str = "package") -> DataFrame:
    """From when to when each user's successive reports list each item.

    A report is one row per (user, date) with its set of items, which may be
    empty.  ``removed_date`` is the first report without the item again.
    """
    by_date = Window.partitionBy(user).orderBy(date)
    reports = (installs.filter(F.col(user).isNotNull() & F.col(date).isNotNull())
               .groupBy(user, date).agg(F.collect_set(item).alias("_items"))
               .withColumn("_nr", F.row_number().over(by_date))
               .withColumn("_next", F.lead(date).over(by_date)))
    listed = reports.select(user, F.explode("_items").alias(item), date, "_nr", "_next")
    # numbers of successive reports rise in step with the item's own, so their difference marks a run
    run = F.col("_nr") - F.row_number().over(Window.partitionBy(user, item).orderBy("_nr"))
    return (listed.withColumn("_run", run).groupBy(user, item, "_run")
            .agg(F.min(date).alias("first_date"), F.max(date).alias("last_date"),
                 F.count(F.lit(1)).alias("reports"), F.max_by("_next", "_nr").alias("removed_date"))
            .drop("_run"))


def follow_suggestions(follows: DataFrame, n: int = 30, per_block: int = FOLLOWERS_PER_BLOCK) -> DataFrame:
    """Each user's ``n`` accounts that most of the people they follow already follow.

    The followers of a very popular account are dealt into blocks, and the
    accounts that it follows are repeated once per block, so that no task
    pairs all of them.
    """
    edges = follows.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    popular = (edges.groupBy(F.col("dst").alias("via")).agg(F.ceil(F.count(F.lit(1)) / per_block).alias("_blocks"))
               .filter("_blocks > 1"))
    popular = checked_broadcast(popular)
    blocks = F.coalesce("_blocks", F.lit(1))
    near = (edges.select(F.col("src").alias("user_num"), F.col("dst").alias("via")).join(popular, "via", "left")
            .select("user_num", "via", F.pmod(F.xxhash64("user_num"), blocks).alias("_block")))
    far = (edges.select(F.col("src").alias("via"), F.col("dst").alias("suggested")).join(popular, "via", "left")
           .select("via", "suggested", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("_block")))
    common = (near.join(far, ["via", "_block"]).filter(F.col("user_num") != F.col("suggested"))
              .groupBy("user_num", "suggested").agg(F.count(F.lit(1)).alias("common")))
    known = edges.select(F.col("src").alias("user_num"), F.col("dst").alias("suggested"))
    return top_n_per_group(common.join(known, ["user_num", "suggested"], "left_anti"), ["user_num"],
                           [F.col("common").desc(), F.col("suggested").asc()], n)


def backtest(recommended: DataFrame, installs: DataFrame, date: str, date_col: str = "report_date",
             user: str = "user_id", item: str = "package") -> DataFrame:
    """Per user with recommendations, how many there were and how many of the later installs they hit.

    A later install is a (user, item) pair first reported after ``date``.
    """
    later = (installs.filter(F.col(user).isNotNull() & F.col(item).isNotNull())
             .groupBy(F.col(user).alias("user_id"), F.col(item).alias("item_id"))
             .agg(F.min(date_col).alias("_first")).filter(F.col("_first") > F.lit(date).cast("date"))
             .select("user_id", "item_id", F.lit(0).alias("_rec"), F.lit(1).alias("_later")))
    pairs = (recommended.select("user_id", "item_id", F.lit(1).alias("_rec"), F.lit(0).alias("_later"))
             .unionByName(later).groupBy("user_id", "item_id")
             .agg(F.max("_rec").alias("_rec"), F.max("_later").alias("_later")))
    return (pairs.groupBy("user_id")
            .agg(F.sum("_rec").alias("recommended"), F.sum("_later").alias("later_installs"),
                 F.sum(F.col("_rec") * F.col("_later")).alias("hits"))
            .filter("recommended > 0"))
