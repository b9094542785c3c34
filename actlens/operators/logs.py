"""Access-log lines: positional fields, a quote-aware parser and IP regions.

Lines follow the combined log format with a host after the byte count and a
final quoted field::

    IP - - [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD URL PROTOCOL" STATUS BYTES HOST "REFERRER" "AGENT" "-"
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actlens.functions.scalar import ipv4_to_long
from actlens.functions.text import jvm_split

# Token positions used by the positional reader (split on single spaces).
IP_TOKEN, URL_TOKEN, BROWSER_TOKEN = 0, 6, 12

# Possessive quantifiers: every field is followed by a character it cannot
# contain (a space or a quote), so giving characters back can never help a
# match; forbidding it keeps very long, truncated lines from backtracking.
ACCESS_LOG_PATTERN = (
    r'^(\S++) ++(\S++) ++(\S++) ++\[([^\]]++)\] ++"(\S++) ++(\S++) ++([^"]*+)" ++(\d{3}) ++(\S++)'
    r' ++(\S++) ++"([^"]*+)" ++"([^"]*+)" ++"([^"]*+)" *+$'
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_FIELDS = ["ip", "ident", "auth", "time", "method", "url", "protocol", "status", "bytes",
           "host", "referrer", "user_agent", "tail"]
# Holds a quote, a space and a bracket; every field excludes one of them, so none contains it.
_SEP = '" ]'


def drop_empty_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Drop NULL and zero-length lines; no trimming."""
    return lines.filter(F.col(col).isNotNull() & (F.length(col) > 0))


def log_fields(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``ip``, ``url`` and ``browser`` as tokens 0, 6 and 12 of a single-space split.

    Consecutive spaces give empty tokens and trailing empty tokens are
    dropped; lines with fewer than 13 tokens are dropped.  The browser keeps
    its opening quote, and on lines with two spaces after the host it is the
    quoted referrer: the positional reading is kept as is.
    """
    t = jvm_split(F.col(col), " ")
    return (drop_empty_lines(lines, col)
            .withColumn("_t", t)
            .filter(F.size("_t") > BROWSER_TOKEN)
            .select(*keep,
                    F.col("_t")[IP_TOKEN].alias("ip"),
                    F.col("_t")[URL_TOKEN].alias("url"),
                    F.col("_t")[BROWSER_TOKEN].alias("browser")))


def is_access_log(col: str) -> Column:
    """Whether a line has the access-log format."""
    return F.coalesce(F.col(col).rlike(ACCESS_LOG_PATTERN), F.lit(False))


def utc_date(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def parse_access_log(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = (),
                     others: bool = False) -> DataFrame:
    """Typed fields of each line that matches the format; others are dropped.

    With ``others``, lines of any other format stay too, without fields.
    One regex pass rewrites a matching line into its fields joined by a
    separator, then a split yields all thirteen fields at once.
    ``ts`` is the log time in UTC, ``bytes`` is NULL for '-', ``browser`` is
    the agent up to its first space.
    """
    joined = F.regexp_replace(F.col(col), ACCESS_LOG_PATTERN,
                              _SEP.join(f"${i}" for i in range(1, len(_FIELDS) + 1)))
    parts = F.split(joined, re.escape(_SEP), -1)
    f = {name: F.col("_p")[i] for i, name in enumerate(_FIELDS)}
    agent = f["user_agent"]
    rows = (lines.withColumn("_p", F.when(is_access_log(col), parts)) if others
            else lines.filter(is_access_log(col)).withColumn("_p", parts))
    return (rows
            .select(*keep,
                    f["ip"].alias("ip"),
                    F.try_to_timestamp(f["time"], F.lit(LOG_TIME_FORMAT)).alias("ts"),
                    f["method"].alias("method"),
                    f["url"].alias("url"),
                    f["protocol"].alias("protocol"),
                    f["status"].try_cast("int").alias("status"),
                    F.when(f["bytes"] == "-", F.lit(None)).otherwise(
                        f["bytes"].try_cast("bigint")).alias("bytes"),
                    f["host"].alias("host"),
                    f["referrer"].alias("referrer"),
                    agent.alias("user_agent"),
                    F.substring_index(agent, " ", 1).alias("browser")))


# IPv4 space cut into 65,536 buckets of 65,536 addresses.  Non-overlapping
# ranges cover at most 65,536 + (number of ranges) (range, bucket) rows, so
# the expanded lookup has a fixed upper bound whatever the log volume.
_BUCKET_SHIFT = 16
_BUCKET_ROW_LIMIT = 1_000_000


def range_buckets(ranges: DataFrame, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """One row per (range, 64K bucket it touches), for an equi-join on bucket."""
    first = F.shiftright(F.col(start), _BUCKET_SHIFT)
    last = F.shiftright(F.col(end), _BUCKET_SHIFT)
    return ranges.withColumn("_rb", F.explode(F.sequence(first, last)))


def ip_region(df: DataFrame, ranges: DataFrame | None = None, ip_col: str = "ip",
              default: str = "unknown", region: str = "region") -> DataFrame:
    """Add the region whose [range_start, range_end] holds the IP, else ``default``.

    Without ``ranges`` every row gets ``default``.  The lookup is a left join
    on the IP's 64K bucket plus the range test, so each row meets only the
    few ranges of its bucket.  The expanded range table is broadcast when its
    row count is under a checked bound; otherwise both sides are shuffled on
    the bucket.
    """
    if ranges is None:
        return df.withColumn(region, F.lit(default))
    buckets = range_buckets(ranges.select("range_start", "range_end",
                                          F.col("region").alias("_region")))
    n_rows = buckets.count()
    lookup = F.broadcast(buckets) if n_rows <= _BUCKET_ROW_LIMIT else buckets
    value = ipv4_to_long(F.col(ip_col))
    keyed = df.withColumn("_ipv", value).withColumn(
        "_bucket", F.shiftright(F.col("_ipv"), _BUCKET_SHIFT))
    cond = ((keyed["_bucket"] == lookup["_rb"])
            & (keyed["_ipv"] >= lookup["range_start"]) & (keyed["_ipv"] <= lookup["range_end"]))
    out = keyed.join(lookup, cond, "left")
    return (out.withColumn(region, F.coalesce(F.col("_region"), F.lit(default)))
            .drop("_ipv", "_bucket", "_rb", "range_start", "range_end", "_region"))
