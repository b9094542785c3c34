"""Streaming jobs over the log and text tables replayed as streams.

Each job reads its table as a stream (every Parquet file once), keeps its
state in a fresh checkpoint folder under the session's checkpoint root and
returns the final result as a batch DataFrame read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlens.operators import logs as log_ops
from actlens.plans.logs import (
    IP_COUNTS_SQL,
    IP_REGION_LOOKUP_SQL,
    LOG_FIELDS_SQL,
    PARSE_ACCESS_LOG_SQL,
    derby_props,
    derby_url,
)
from actlens.session import fresh_path
from actlens.sinks.files import write_batch_counts
from actlens.sinks.jdbc import create_counts_table, read_jdbc
from actlens.sinks.report import format_report
from actlens.sources.streams import file_lines, table_stream
from actlens.sources.tables import read_table
from actlens.streaming import running as rs
from actlens.streaming import runner

BATCH_INTERVAL = "3 seconds"
SLIDING_LENGTH = "5 minutes"
# Files of a replayed table per micro-batch: bounds each batch's size while
# keeping the number of batches (each a few jobs) small on tables of many files.
FILES_PER_BATCH = 1000


def _log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_stream(spark, base_dir, "log_messages", max_files_per_trigger=FILES_PER_BATCH)


def _fields_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_ops.log_fields(_log_stream(spark, base_dir), keep=("ingest_ts",))


def running_ip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per client IP since the stream began."""
    out, ck = fresh_path(spark, "ip-counts"), fresh_path(spark, "ip-counts-ck")
    rs.run_to_changelog(rs.running_counts(_fields_stream(spark, base_dir), "ip"), out, ck)
    return runner.latest_by_key(spark, out, ["ip"], ["cnt"])


def _running_top(spark: SparkSession, base_dir: str, key: str, k: int, name: str,
                 extra=None) -> DataFrame:
    out, ck = fresh_path(spark, name), fresh_path(spark, name + "-ck")
    counts = rs.running_counts(_fields_stream(spark, base_dir), key)
    rs.run_top(counts, key, k, out, ck, extra=extra)
    snap = runner.last_batch(spark, out)
    return snap.select(key, "cnt", F.col("rank").cast("int").alias("rank"))


def running_top_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two busiest IPs so far, printed after every batch."""
    return _running_top(spark, base_dir, "ip", 2, "top-ips")


def running_top_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 most requested URLs so far, printed after every batch."""
    return _running_top(spark, base_dir, "url", 50, "top-urls")


def _newest_snapshot(spark: SparkSession, url: str, table: str) -> DataFrame:
    """The rows the last batch appended to a ``(c1, c2, batch_id)`` JDBC table."""
    rows = read_jdbc(spark, url, table, derby_props())
    newest = rows.agg(F.max("batch_id")).first()[0]
    return (rows.filter(F.col("batch_id") == F.lit(newest))
            .select(F.col("c1").cast("string").alias("c1"), F.col("c2").cast("bigint").alias("c2")))


def running_top_ips_to_jdbc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest IPs so far, appended to a JDBC table after every batch."""
    url = derby_url(spark, "topips-db")
    create_counts_table(spark, url, "TOP_IPS", derby_props())
    append = rs.jdbc_snapshot_appender(url, "TOP_IPS", rs.c1_c2("ip"), derby_props())
    _running_top(spark, base_dir, "ip", 10, "top-ips-jdbc", extra=append)
    return _newest_snapshot(spark, url, "TOP_IPS")


def distinct_browsers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every browser token seen so far, each emitted once."""
    out, ck = fresh_path(spark, "browsers"), fresh_path(spark, "browsers-ck")
    rs.run_append(rs.distinct_values(_fields_stream(spark, base_dir), "browser"), out, ck)
    return spark.read.parquet(out)


def region_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running hits per region: each batch's snapshot is printed and appended to JDBC."""
    ranges = read_table(spark, base_dir, "ip_ranges")
    regions = log_ops.ip_region(_fields_stream(spark, base_dir), ranges)
    counts = rs.running_counts(regions, "region")
    url = derby_url(spark, "regions-db")
    create_counts_table(spark, url, "REGION_HITS", derby_props())
    append = rs.jdbc_snapshot_appender(url, "REGION_HITS", rs.c1_c2("region"), derby_props())
    out, ck = fresh_path(spark, "regions"), fresh_path(spark, "regions-ck")
    rs.run_snapshots(counts, out, ck, lambda df: df, extra=append)
    return _newest_snapshot(spark, url, "REGION_HITS")


def sliding_url_counts(spark: SparkSession, base_dir: str, url_type: str = "CLOB") -> DataFrame:
    """Hits per URL over five-minute windows of arrival time, sliding every three seconds.

    Every batch stores its counts per (three-second slot, URL).  The sums over
    all batches become windows, so no row is ever late, and go to a JDBC table
    whose URL column has the type ``url_type``.
    """
    out, ck = fresh_path(spark, "url-slots"), fresh_path(spark, "url-slots-ck")
    windows = rs.slot_windows(rs.run_slot_counts(_fields_stream(spark, base_dir), "ingest_ts", "url", BATCH_INTERVAL,
                                                 out, ck), "url", SLIDING_LENGTH, BATCH_INTERVAL)
    url, readers = derby_url(spark, "windows-db"), 8
    (windows.withColumn("part", F.pmod(F.xxhash64("window_start", "url"), F.lit(readers)))
     .write.jdbc(url, "URL_WINDOWS", mode="overwrite",
                 properties={**derby_props(), "createTableColumnTypes": f"url {url_type}"}))
    table = read_jdbc(spark, url, "URL_WINDOWS", {**derby_props(), "partitionColumn": "part", "lowerBound": "0",
                                                  "upperBound": str(readers), "numPartitions": str(readers)})
    return table.select("window_start", "window_end", F.col("url").cast("string").alias("url"),
                        F.col("cnt").cast("bigint").alias("cnt"))


def sliding_url_counts_log_time(spark: SparkSession, base_dir: str,
                                max_delay: str = "10 minutes", slide: str = "1 minute") -> DataFrame:
    """Five-minute URL counts by log time, without lines that arrive more than ``max_delay`` after it.

    Each line's own delay decides, so the result does not depend on how the
    log is cut into files or batches.
    """
    parsed = log_ops.parse_access_log(_log_stream(spark, base_dir), keep=("ingest_ts",))
    in_time = parsed.filter(F.col("ingest_ts") <= F.col("ts") + F.expr(f"INTERVAL {max_delay}"))
    out, ck = fresh_path(spark, "logtime-slots"), fresh_path(spark, "logtime-slots-ck")
    return rs.slot_windows(rs.run_slot_counts(in_time, "ts", "url", slide, out, ck), "url", SLIDING_LENGTH, slide)


def running_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word since the text stream began."""
    lines = table_stream(spark, base_dir, "text_feed", max_files_per_trigger=FILES_PER_BATCH)
    out, ck = fresh_path(spark, "words"), fresh_path(spark, "words-ck")
    rs.run_to_changelog(rs.running_counts(rs.words(lines), "word"), out, ck)
    return runner.latest_by_key(spark, out, ["word"], ["cnt"])


def batch_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per three-second batch of arrival time, the words seen more than once.

    Counts never carry over between batches.  Each batch with such words
    gets one ``word,count`` output folder named by its start time.
    """
    lines = table_stream(spark, base_dir, "text_feed", max_files_per_trigger=FILES_PER_BATCH)
    return word_counts_per_batch(spark, lines, fresh_path(spark, "batch-words"),
                                 fresh_path(spark, "batch-words-log"),
                                 fresh_path(spark, "batch-words-ck"))


def word_counts_per_batch(spark: SparkSession, lines: DataFrame, out_dir: str, log_dir: str,
                          checkpoint: str, time_col: str = "received_at",
                          min_count: int = 2) -> DataFrame:
    """Count words per batch of ``time_col`` and write each batch's repeated words.

    ``out_dir``, a new folder for each run, gets one folder per batch, named
    by its start time, holding ``word,count`` lines; a batch without repeated
    words gets no folder.  The counts are kept in ``log_dir``: a run resumed
    on the same ``log_dir`` and ``checkpoint`` writes earlier batches complete.
    """
    counts = rs.run_slot_counts(rs.words(lines, keep=(time_col,)), time_col, "word", BATCH_INTERVAL,
                                log_dir, checkpoint)
    path = fresh_path(spark, "repeated-words")
    counts.filter(F.col("cnt") >= min_count).withColumnRenamed("slot", "batch_start").write.parquet(path)
    final = spark.read.parquet(path)
    write_batch_counts(final.withColumn("batch_start", F.date_format(
        "batch_start", "yyyy-MM-dd'T'HH-mm-ss")), out_dir, "batch_start")
    return final.select("batch_start", "word", "cnt")


def daily_traffic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, visitors, bytes and errors per UTC day and host; redelivered messages count once."""
    return traffic_report(_log_stream(spark, base_dir), fresh_path(spark, "requests"),
                          fresh_path(spark, "unreadable"), fresh_path(spark, "traffic-ck"))


def traffic_report(log: DataFrame, requests_dir: str, unreadable_dir: str, checkpoint: str) -> DataFrame:
    """Store each message of a log stream once, parsed by UTC day or set aside, and sum up the days.

    The checkpoint remembers every message's offset, so a copy is recognised
    however late it comes and a run on the same folders resumes the last one.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        # parsed once for both tables; a line without a day has no log format or an impossible date
        parsed = (log_ops.parse_access_log(batch, keep=("msg_offset", "value"), others=True)
                  .withColumn("day", log_ops.utc_date("ts"))
                  .withColumn("value", F.when(F.col("day").isNull(), F.col("value"))).persist())
        (parsed.filter("day is not null").drop("value")
         .write.mode("overwrite").partitionBy("day").parquet(f"{requests_dir}/batch_id={batch_id}"))
        (parsed.filter("day is null").select("msg_offset", "value")
         .write.mode("overwrite").parquet(f"{unreadable_dir}/batch_id={batch_id}"))
        parsed.unpersist()

    messages = log_ops.drop_empty_lines(log).select("msg_offset", "value").dropDuplicates(["msg_offset"])
    runner.drain(runner.start(messages, checkpoint, "append", store))
    columns = "ip string, status int, bytes bigint, host string, batch_id bigint, day date"
    return (log.sparkSession.read.schema(columns).parquet(requests_dir).groupBy("day", "host")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("visitors"),
                 F.sum(F.coalesce("bytes", F.lit(0))).cast("bigint").alias("bytes"),
                 F.count_if(F.col("status") >= 400).alias("errors")))


def log_message_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message values of the log stream without keys or empty lines."""
    lines = log_ops.drop_empty_lines(_log_stream(spark, base_dir)).select("value")
    out, ck = fresh_path(spark, "log-lines"), fresh_path(spark, "log-lines-ck")
    rs.run_append(lines, out, ck)
    return spark.read.parquet(out)


def format_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-IP counts rendered as 'ip cnt:n' report lines."""
    return format_report(running_ip_counts(spark, base_dir), "%s cnt:%d", "ip", "cnt")


# -- jobs over folders that other processes fill -------------------------------

def ingest_rolled_files(spark: SparkSession, watch_dir: str, out_dir: str, checkpoint: str,
                        trigger: str = runner.AVAILABLE_NOW) -> DataFrame:
    """Ingest lines of log files that appear in ``watch_dir``; each file is read once."""
    rs.run_append(file_lines(spark, watch_dir), out_dir, checkpoint, trigger)
    return spark.read.parquet(out_dir)


def running_ip_counts_from(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           trigger: str = BATCH_INTERVAL,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the per-IP running count over the Parquet files of ``source_dir``.

    Stopping and calling again with the same ``checkpoint`` resumes from the
    files and state already processed, so no input is lost or counted twice.
    """
    schema = "msg_offset BIGINT, msg_key STRING, value STRING, ingest_ts TIMESTAMP"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    counts = rs.running_counts(log_ops.log_fields(stream), "ip")
    rs.run_to_changelog(counts, out_dir, checkpoint, trigger)
    return runner.latest_by_key(spark, out_dir, ["ip"], ["cnt"])


def counts_in_checkpoint(spark: SparkSession, checkpoint: str, key: str = "ip") -> DataFrame:
    """What a stopped running count had counted, read from its checkpoint alone: (key, cnt).

    The checkpoint is only read, so the stream can go on from it.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col(f"key.{key}").alias(key), F.col("value.count").alias("cnt"))


# -- SQL statements of the final results -----------------------------------------

_FIELDS_TIMED = LOG_FIELDS_SQL.replace("SELECT msg_offset, string_split",
                                       "SELECT msg_offset, ingest_ts, string_split").replace(
    "SELECT msg_offset, t[1] AS ip", "SELECT msg_offset, ingest_ts, t[1] AS ip")

RUNNING_IP_COUNTS_SQL = IP_COUNTS_SQL
DAILY_TRAFFIC_REPORT_SQL = f"""
SELECT ts::DATE AS day, host, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS visitors,
       sum(coalesce(bytes, 0))::BIGINT AS bytes, count(*) FILTER (status >= 400)::BIGINT AS errors
FROM (SELECT DISTINCT * FROM ({PARSE_ACCESS_LOG_SQL})) GROUP BY ALL
"""


def _top_sql(key: str, k: int) -> str:
    return f"""
SELECT {key}, cnt, rank FROM (
  SELECT {key}, count(*)::BIGINT AS cnt,
         (row_number() OVER (ORDER BY count(*) DESC, {key}))::INTEGER AS rank
  FROM ({LOG_FIELDS_SQL}) GROUP BY {key})
WHERE rank <= {k}
"""


RUNNING_TOP_IPS_SQL = _top_sql("ip", 2)
RUNNING_TOP_URLS_SQL = _top_sql("url", 50)
RUNNING_TOP_IPS_TO_JDBC_SQL = f"SELECT ip AS c1, cnt AS c2 FROM ({_top_sql('ip', 10)})"
DISTINCT_BROWSERS_SQL = f"SELECT DISTINCT browser FROM ({LOG_FIELDS_SQL})"
REGION_HIT_COUNTS_SQL = f"""
SELECT region AS c1, count(*)::BIGINT AS c2 FROM ({IP_REGION_LOOKUP_SQL}) GROUP BY region
"""
SLIDING_URL_COUNTS_SQL = f"""
WITH f AS (SELECT url, epoch_us(ingest_ts) AS t FROM ({_FIELDS_TIMED})),
w AS (SELECT url, t - (t % 3000000) - i * 3000000 AS ws FROM f, range(100) r(i))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       url, count(*)::BIGINT AS cnt
FROM w GROUP BY ws, url
"""

_WORDS = """
SELECT received_at, unnest(string_split(trim(value, {chars}), ' ')) AS word FROM text_feed
""".format(chars="chr(1)" + "".join(f" || chr({i})" for i in range(2, 33)))

RUNNING_WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM ({_WORDS}) GROUP BY word"
BATCH_WORD_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3000000) AS batch_start,
       word, count(*)::BIGINT AS cnt
FROM ({_WORDS}) GROUP BY ALL HAVING count(*) > 1
"""
LOG_MESSAGE_LINES_SQL = "SELECT value FROM log_messages WHERE value IS NOT NULL AND length(value) > 0"
FORMAT_REPORT_LINES_SQL = f"SELECT ip || ' cnt:' || cnt::VARCHAR AS line FROM ({IP_COUNTS_SQL})"
