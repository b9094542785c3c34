"""Jobs on user histories: visits, install periods, follow suggestions, a recommendation backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.operators import history as ops
from actlens.plans import logs, recommend
from actlens.session import ensure_checkpoint_dir
from actlens.sources.tables import read_table


def visitor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's visits to the shop; redelivered log messages count once."""
    requests = logs.parse_access_log(spark, base_dir).select("msg_offset", "ip", "ts", "url")
    return ops.visits(requests, copies=True)


VISITOR_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT msg_offset, ip, ts, url FROM ({logs.PARSE_ACCESS_LOG_SQL})),
g AS (SELECT *, coalesce(ts > lag(ts) OVER o + INTERVAL 30 MINUTE, true)::INTEGER AS fresh
      FROM r WINDOW o AS (PARTITION BY ip ORDER BY ts, msg_offset)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY ip ORDER BY ts, msg_offset) AS visit FROM g)
SELECT ip, min(ts) AS started, max(ts) AS ended, count(*)::BIGINT AS requests,
       first(url ORDER BY ts, msg_offset) AS entry_url, last(url ORDER BY ts, msg_offset) AS exit_url
FROM v GROUP BY ip, visit
"""


def install_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each user had each package, from the daily install reports."""
    return ops.install_periods(read_table(spark, base_dir, "install_log"))


INSTALL_PERIODS_SQL = """
WITH r AS (SELECT user_id, report_date, row_number() OVER w AS nr, lead(report_date) OVER w AS next_date
           FROM (SELECT DISTINCT user_id, report_date FROM install_log WHERE user_id IS NOT NULL)
           WINDOW w AS (PARTITION BY user_id ORDER BY report_date)),
p AS (SELECT DISTINCT user_id, report_date, package FROM install_log WHERE package IS NOT NULL),
s AS (SELECT *, nr - row_number() OVER (PARTITION BY user_id, package ORDER BY nr) AS run
      FROM p JOIN r USING (user_id, report_date))
SELECT user_id, package, min(report_date) AS first_date, max(report_date) AS last_date,
       count(*)::BIGINT AS reports, last(next_date ORDER BY nr) AS removed_date
FROM s GROUP BY user_id, package, run
"""


def follow_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 30 accounts per user that the people they follow already follow."""
    return (ops.follow_suggestions(read_table(spark, base_dir, "follows"))
            .select("user_num", "suggested", "common", "rank"))


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
c AS (SELECT a.src AS user_num, b.dst AS suggested, count(*)::BIGINT AS common
      FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL)
SELECT user_num, suggested, common,
       (row_number() OVER (PARTITION BY user_num ORDER BY common DESC, suggested))::INTEGER AS rank
FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = c.user_num AND e.dst = c.suggested)
QUALIFY rank <= 30
"""


def recommendation_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report day's recommendations against later installs; prints overall precision and recall."""
    ensure_checkpoint_dir(spark)
    users = ops.backtest(recommend.install_recommendations(spark, base_dir),
                         read_table(spark, base_dir, "install_log"), recommend.REPORT_DATE).checkpoint()
    users.agg((F.sum("hits") / F.sum("recommended")).alias("precision"),
              F.try_divide(F.sum("hits"), F.sum("later_installs")).alias("recall")).show()
    return users


RECOMMENDATION_BACKTEST_SQL = f"""
WITH r AS (SELECT user_id, item_id AS package FROM ({recommend.INSTALL_RECOMMENDATIONS_SQL})),
l AS (SELECT user_id, package FROM install_log WHERE user_id IS NOT NULL AND package IS NOT NULL
      GROUP BY ALL HAVING min(report_date) > DATE '{recommend.REPORT_DATE}')
SELECT u.user_id, u.n AS recommended,
       (SELECT count(*) FROM l WHERE l.user_id = u.user_id)::BIGINT AS later_installs,
       (SELECT count(*) FROM l JOIN r USING (user_id, package) WHERE l.user_id = u.user_id)::BIGINT AS hits
FROM (SELECT user_id, count(*)::BIGINT AS n FROM r GROUP BY user_id) u
"""
