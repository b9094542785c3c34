"""URL filters from curated rules and from rules mined by association.

A curated rule names a host (with its subdomains) and the start of a path.
URLs that no curated rule fits are judged by mined rules: FP-growth finds the
combinations of URL tokens that go with a blocked URL in the curated part.
Everything runs as DataFrame operations and Spark's own FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actlens.operators.relational import checked_broadcast

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    return F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))


def host_of(url: Column) -> Column:
    """The host in lower case (A-Z), up to the path, query or fragment."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), *LOWER)


def path_of(url: Column) -> Column:
    """The path, up to the query or fragment."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def curated_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does.

    Each rule is (verdict, host + path).  Of equally long ones, the rule with
    the longer host wins.
    """
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), len(r[1].split("/")[0]))):
        name, _, start = rule.partition("/")
        inside = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        fits = F.when(inside, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def tokens(url: Column) -> Column:
    """A URL's distinct tokens.

    Host: top-level domain, the two and the three last labels, every word.
    Path: each segment with its digits as one sign, and the depth.  Query: each key.
    """
    host, segments = host_of(url), F.filter(F.split(path_of(url), "/"), lambda s: s != "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    named = lambda kind: lambda v: F.concat(F.lit(f"{kind}="), v)
    one = {"tld": F.substring_index(host, ".", -1), "domain": F.substring_index(host, ".", -2),
           "site": F.substring_index(host, ".", -3), "depth": F.size(segments).cast("string")}
    each = {"word": F.split(host, "[^a-z0-9]+"), "path": F.transform(segments, lambda s: F.regexp_replace(s, r"[0-9]+", "0")),
            "query": F.transform(F.split(query, "&"), lambda q: F.substring_index(q, "=", 1))}
    return F.array_distinct(F.concat(
        F.array(*(named(kind)(v) for kind, v in one.items())),
        *(F.transform(F.filter(values, lambda v: v != ""), named(kind)) for kind, values in each.items())))


def telling_tokens(judged: DataFrame, min_support: float) -> list[str]:
    """The frequent tokens, one of those that always occur together.

    Their number is at most the mean number of tokens a URL, over ``min_support``.
    """
    least = min_support * judged.count()
    row = [F.pmod(F.xxhash64("tokens", F.lit(i)), F.lit(1 << 31)).alias(f"h{i}") for i in range(2)]
    each = judged.select(F.explode("tokens").alias("token"), *row).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("h0").alias("h0"), F.sum("h1").alias("h1"))
    chosen = each.filter(F.col("n") >= least).groupBy("n", "h0", "h1").agg(F.min("token").alias("token"))
    return sorted(r["token"] for r in chosen.select("token").collect())


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that go with blocked URLs: (combination, confidence).

    ``judged`` has (tokens, verdict).  Combinations are held down by their
    support and by leaving out tokens that only ever repeat another one, not
    by parts of the URL.  A combination is pruned if it is a rule without one
    of its tokens too.
    """
    telling = F.array(*map(F.lit, telling_tokens(judged, min_support))).cast("array<string>")
    marked = judged.select(F.array_append(F.array_intersect("tokens", telling), F.concat(F.lit("verdict="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(marked)
    found = (model.associationRules.filter(F.col("consequent") == F.array(F.lit(f"verdict={BLOCK}")))
             .select(F.array_sort("antecedent").alias("combination"), "confidence"))
    parts = found.withColumn("part", F.explode(F.transform(
        "combination", lambda t: F.filter("combination", lambda o: o != t))))
    wider = parts.join(found.select(F.col("combination").alias("part")), "part").select("combination").distinct()
    return found.join(wider, "combination", "left_anti")


def matches(urls: DataFrame, rules: DataFrame, keys: list[str]) -> DataFrame:
    """The most confident mined rule that fits each URL: (keys, mined), for URLs with any.

    An inverted index leads from a rule's first token to the rule, so a URL
    is only compared with rules that start with one of its ``tokens``.
    """
    index = checked_broadcast(rules.withColumn("token", F.element_at("combination", 1)))
    return (urls.withColumn("token", F.explode("tokens")).join(index, "token")
            .filter(F.size(F.array_except("combination", "tokens")) == 0)
            .groupBy(*keys).agg(F.max(F.struct("confidence", F.array_join("combination", " ").alias("rule"))).alias("best"))
            .select(*keys, F.col("best.rule").alias("mined")))


def judge(pages: DataFrame, rules: list[tuple[str, str]], key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL: (key, host, path, rule, verdict, mined).

    The longest curated rule decides (``rule``); else a URL is blocked if a
    mined combination fits it (``mined``), and allowed otherwise.  A null URL
    or one without ``://`` has an empty host and path.  Rows that share a key
    and a URL are judged alike.
    """
    parts = pages.select(F.col(key), F.col(url).alias("_url")).select(
        key, host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"), tokens(F.col("_url")).alias("tokens"))
    parts = parts.withColumn("_rule", curated_rule(F.col("host"), F.col("path"), rules))
    mined = mine_rules(parts.filter("_rule is not null").select("tokens", F.col("_rule.verdict").alias("verdict")))
    hits = matches(parts.filter("_rule is null"), mined, [key, "host", "path"]).select(
        F.col(key).alias("_key"), F.col("host").alias("_host"), F.col("path").alias("_path"), "mined")
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path"))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK))
    return parts.join(hits, same, "left").select(
        key, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "mined")
