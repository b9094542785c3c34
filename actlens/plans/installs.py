"""Install-log reports: profiles, baskets, new installs and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.operators import installs as ops
from actlens.session import fresh_path
from actlens.sources.tables import read_table

REPORT_DATE = "2026-03-22"
PREVIOUS_DATE = "2026-03-21"
TOP_K = 100


def _installs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "install_log")


def install_log_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report date with the log's total rows and distinct users."""
    return ops.log_profile(_installs(spark, base_dir))


INSTALL_LOG_PROFILE_SQL = """
SELECT d.report_date,
       (SELECT count(*) FROM install_log)::BIGINT AS total_rows,
       (SELECT count(DISTINCT user_id) FROM install_log)::BIGINT AS distinct_users
FROM (SELECT DISTINCT report_date FROM install_log) d
"""


def install_basket_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct (report date, user) baskets."""
    n = ops.basket_count(_installs(spark, base_dir))
    return spark.range(1).select(F.lit(int(n)).cast("bigint").alias("baskets"))


INSTALL_BASKET_COUNT_SQL = """
SELECT count(*)::BIGINT AS baskets
FROM (SELECT DISTINCT report_date, user_id FROM install_log WHERE user_id IS NOT NULL)
"""


def package_install_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per package over all dates."""
    return ops.item_counts(_installs(spark, base_dir))


PACKAGE_INSTALL_COUNTS_SQL = """
SELECT package, count(*)::BIGINT AS cnt FROM install_log
WHERE package IS NOT NULL GROUP BY package
"""


def top_packages_on_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most installed packages of the report date, ranked."""
    return ops.top_items(_installs(spark, base_dir), REPORT_DATE, TOP_K).select(
        "package", "cnt", F.col("rank").cast("int").alias("rank"))


TOP_PACKAGES_ON_DATE_SQL = f"""
SELECT package, cnt, rank FROM (
  SELECT package, cnt::BIGINT AS cnt,
         (row_number() OVER (ORDER BY cnt DESC, package ASC))::INTEGER AS rank
  FROM (SELECT package, count(*) AS cnt FROM install_log
        WHERE report_date = DATE '{REPORT_DATE}' AND package IS NOT NULL GROUP BY package))
WHERE rank <= {TOP_K}
"""


def new_install_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, package) rows of the report date that were absent the day before."""
    return ops.new_installs(_installs(spark, base_dir), PREVIOUS_DATE, REPORT_DATE)


NEW_INSTALL_PAIRS_SQL = f"""
SELECT a.user_id, a.package FROM install_log a
WHERE a.report_date = DATE '{REPORT_DATE}' AND a.user_id IS NOT NULL AND a.package IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM install_log b
                  WHERE b.report_date = DATE '{PREVIOUS_DATE}'
                    AND b.user_id = a.user_id AND b.package = a.package)
"""


def new_installs_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the comma-joined sorted list of newly installed packages."""
    lists = ops.new_install_lists(_installs(spark, base_dir), PREVIOUS_DATE, REPORT_DATE)
    return lists


NEW_INSTALLS_BY_USER_SQL = f"""
SELECT user_id, string_agg(package, ',' ORDER BY package) AS items
FROM ({NEW_INSTALL_PAIRS_SQL}) GROUP BY user_id
"""


def basket_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Co-install counts of every package pair sharing a basket, in both orders."""
    return ops.pair_counts(_installs(spark, base_dir), double_count=True)


_BASKET_ITEMS = """
SELECT report_date, user_id, package, count(*) AS m FROM install_log
WHERE user_id IS NOT NULL AND package IS NOT NULL GROUP BY ALL
"""

BASKET_PAIR_COUNTS_SQL = f"""
WITH m AS ({_BASKET_ITEMS})
SELECT a.package AS item1, b.package AS item2, sum(2 * a.m * b.m)::BIGINT AS cnt
FROM m a JOIN m b ON a.report_date = b.report_date AND a.user_id = b.user_id
WHERE a.package > b.package
GROUP BY ALL
"""


def package_association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules among the day's top packages with the doubled pair counts."""
    return ops.association_rules(_installs(spark, base_dir), REPORT_DATE, TOP_K,
                                 min_support=0.1, min_conf=0.3, double_count=True)


def package_association_rules_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules among the day's top packages with textbook single pair counts."""
    return ops.association_rules(_installs(spark, base_dir), REPORT_DATE, TOP_K,
                                 min_support=0.05, min_conf=0.3, double_count=False)


def _rules_sql(factor: int, min_support: float, min_conf: float) -> str:
    return f"""
WITH rows_ AS (SELECT * FROM install_log WHERE user_id IS NOT NULL AND package IS NOT NULL),
top AS (SELECT package FROM (
          SELECT package, row_number() OVER (ORDER BY count(*) DESC, package) AS r
          FROM rows_ WHERE report_date = DATE '{REPORT_DATE}' GROUP BY package)
        WHERE r <= {TOP_K}),
b AS (SELECT count(*)::DOUBLE AS baskets FROM (SELECT DISTINCT report_date, user_id FROM rows_)),
r AS (SELECT * FROM rows_ WHERE package IN (SELECT package FROM top)),
m AS (SELECT report_date, user_id, package, count(*) AS m FROM r GROUP BY ALL),
pc AS (SELECT x.package AS item1, y.package AS item2, sum({factor} * x.m * y.m)::DOUBLE AS pc
       FROM m x JOIN m y ON x.report_date = y.report_date AND x.user_id = y.user_id
       WHERE x.package > y.package GROUP BY ALL),
n AS (SELECT package, count(*)::DOUBLE AS n FROM r GROUP BY package)
SELECT item1, item2, pc / b.baskets AS support, pc / n1.n AS conf1, pc / n2.n AS conf2
FROM pc JOIN n n1 ON n1.package = item1 JOIN n n2 ON n2.package = item2, b
WHERE pc / b.baskets >= {min_support} AND pc / n1.n >= {min_conf} AND pc / n2.n >= {min_conf}
"""


PACKAGE_ASSOCIATION_RULES_SQL = _rules_sql(2, 0.1, 0.3)
PACKAGE_ASSOCIATION_RULES_SINGLE_SQL = _rules_sql(1, 0.05, 0.3)


def packages_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's sorted set of packages on the report date."""
    return ops.items_per_user(_installs(spark, base_dir), REPORT_DATE)


PACKAGES_PER_USER_SQL = f"""
SELECT user_id, list_sort(list(DISTINCT package)) AS items FROM install_log
WHERE report_date = DATE '{REPORT_DATE}' AND user_id IS NOT NULL AND package IS NOT NULL
GROUP BY user_id
"""


def approx_daily_installers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct reporting users per report date (HyperLogLog++, 1% error)."""
    return (_installs(spark, base_dir)
            .groupBy("report_date")
            .agg(F.approx_count_distinct("user_id", rsd=0.01).cast("bigint").alias("users")))


def users_over_date_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct and returning users of every range of report dates, from stored daily summaries."""
    path = fresh_path(spark, "daily-users")
    ops.daily_user_sketches(_installs(spark, base_dir)).write.parquet(path)
    return ops.users_over_ranges(spark.read.parquet(path))


def sql_group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """``count(channel)`` per channel value through Spark SQL; the NULL group counts 0."""
    from actlens.plans.catalog import register_tables
    session = register_tables(spark.newSession(), base_dir, ["install_log"])
    return session.sql(SQL_GROUP_COUNT_STATEMENT)


SQL_GROUP_COUNT_STATEMENT = (
    "SELECT channel, count(channel) AS cnt FROM install_log GROUP BY channel")
SQL_GROUP_COUNT_SQL = SQL_GROUP_COUNT_STATEMENT


def sql_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """A SELECT with a table alias and a WHERE clause through Spark SQL."""
    from actlens.plans.catalog import register_tables
    session = register_tables(spark.newSession(), base_dir, ["install_log"])
    return session.sql(SQL_SELECT_STATEMENT)


SQL_SELECT_STATEMENT = (
    "SELECT l.user_id, l.package FROM install_log AS l "
    f"WHERE l.report_date = DATE '{REPORT_DATE}' AND l.channel = 'beta'")
SQL_SELECT_SQL = SQL_SELECT_STATEMENT
