"""Quality rules with risk-controlled cutoffs.

Every document gets a few shares (symbols, capitals, exclamation marks,
repeated words, repeated lines).  A rule rejects documents whose share exceeds
a cutoff.  Cutoffs are chosen per stratum on labelled documents: going from
the loosest cutoff to stricter ones, a cutoff is certified while an exact
binomial test shows that it rejects less than the allowed share of good
documents.  The significance level is divided by the number of strata and
rules, so that all chosen cutoffs hold together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actlens.llm import arrays
from actlens.operators.relational import checked_broadcast, scalar

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_capitals long, n_marks long")
# Each rule's share, in thousandths of a document's word characters, words or lines.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STEP = 10


def repeated_words(words: arrays.Words) -> np.ndarray:
    """Per text, the words inside three-word windows that occur twice or more in it."""
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    if len(h) < 3:
        return np.zeros(len(counts), np.int64)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    window = arrays.mix(h[:-2] * np.uint64(3) + arrays.mix(h[1:-1] * np.uint64(5) + arrays.mix(h[2:] + text[2:])))
    inside = np.flatnonzero(text[:-2] == text[2:])
    order = inside[np.argsort(window[inside])]
    same = window[order[1:]] == window[order[:-1]]
    repeated = np.zeros(len(h), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = repeated.copy()
    covered[1:] |= repeated[:-1]
    covered[2:] |= repeated[:-2]
    return arrays.count_within(covered, bounds)


def _lines(text: bytes) -> tuple[int, int]:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = arrays.byte_codes(lower=False)
    symbols, marks = arrays.byte_set(SYMBOLS), arrays.byte_set(b"!?")
    for batch in batches:
        parts = []
        for chunk in arrays.chunks(batch.column("text")):
            data, bounds = chunk.data, chunk.bounds
            found = arrays.words(chunk, codes)
            raw = data.tobytes()
            lines = np.array([_lines(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.int64).reshape(-1, 2)
            count = lambda mask: arrays.count_within(mask, bounds)
            parts.append(np.stack([
                np.diff(found.bounds),
                count(((data & 0xC0) != 0x80) & ~arrays.IS_SPACE[data]),
                count(symbols[data]),
                lines[:, 1],
                repeated_words(found),
                lines[:, 0],
                count((data >= 65) & (data <= 90)),
                count(marks[data]),
            ]))
        table = np.concatenate(parts, axis=1) if parts else np.zeros((8, 0), np.int64)
        names = [x.split()[0] for x in MEASURES.split(", ")]
        yield arrays.with_arrays(batch, {n: pa.array(c) for n, c in zip(names, table)})


def measure(docs: DataFrame) -> DataFrame:
    """Add each whole text's counts to its row; a null text has no words.

    Columns that already bear a count's name are replaced.
    """
    return docs.mapInArrow(_measure, arrays.extended(docs.schema, MEASURES))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))


def _share(rule: str) -> Column:
    part, whole = RULES[rule]
    share = F.floor(F.col(part) * 1000 / F.greatest(F.col(whole), F.lit(1)) / STEP) * STEP
    return F.least(share, F.lit(10_000)).cast("long")


def binomial_tail(k: int, n: int, rate: float) -> float:
    """The exact chance of at most ``k`` hits in ``n`` trials."""
    if k >= n:
        return 1.0
    if k > n * rate:  # the other tail is the short one
        return 1.0 - binomial_tail(n - k - 1, n, 1 - rate)
    log = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
           + k * math.log(rate) + (n - k) * math.log1p(-rate))
    term = total = 1.0
    for i in range(k, 0, -1):
        term *= i / (n - i + 1) * (1 - rate) / rate
        total += term
        if term < total * 1e-17:
            break
    return min(1.0, math.exp(log) * total)


def certified_cutoff(share: np.ndarray, good: np.ndarray, bad: np.ndarray, risk: float, level: float,
                     price: float = 10.0) -> int | None:
    """The most useful cutoff that provably rejects less than ``risk`` of the good documents.

    ``good`` and ``bad`` count the labelled documents of each share.  Of the
    certified cutoffs, the one that rejects most bad documents wins, where a
    rejected good one costs ``price`` bad ones; None if no cutoff gains.
    """
    order = np.argsort(share)[::-1]
    n, best, lost, caught, gain = int(good.sum()), None, 0, 0, 0.0
    for i in order:
        lost, caught = lost + int(good[i]), caught + int(bad[i])
        if n == 0 or binomial_tail(lost, n, risk) > level:
            break
        if caught - price * lost > gain:
            best, gain = int(share[i]) - 1, caught - price * lost
    return best


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05,
                error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum and rule from the labelled documents (quality 1 is good).

    With confidence ``1 - error``, all rules of a stratum together reject at
    most the share ``risk`` of its good documents.  Returns (stratum, one
    column per rule); a rule without a certified cutoff has null.  Documents
    that fail the base rules take no part: no cutoff decides about them.
    """
    labelled = (labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1))
                .join(measured.filter(~base_failed()), "doc_id"))
    counts = (labelled.select(
        F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), "quality",
        F.explode(F.map_from_arrays(F.array(*[F.lit(r) for r in RULES]),
                                    F.array(*[_share(r) for r in RULES]))).alias("rule", "share"))
        .groupBy("stratum", "rule", "share")
        .agg(F.sum("quality").cast("long").alias("good"), F.sum(1 - F.col("quality")).cast("long").alias("bad")))
    strata = scalar(measured, F.count_distinct(F.coalesce(F.col(stratum), F.lit("")))) or 1
    rate, level = risk / len(RULES), error / (strata * len(RULES))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        cutoff = certified_cutoff(rows["share"].to_numpy(), rows["good"].to_numpy(), rows["bad"].to_numpy(), rate, level)
        return pd.DataFrame({"stratum": rows["stratum"][:1], "rule": rows["rule"][:1],
                             "cutoff": pd.array([cutoff], "Int64")})

    chosen = counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff long")
    return chosen.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept``: false if a base rule or a certified cutoff rejects the document."""
    limits = checked_broadcast(cutoffs.select(F.col("stratum").alias("_stratum"),
                                              *[F.col(r).alias(f"_{r}") for r in RULES]))
    passed = ~base_failed()
    for rule in RULES:
        passed &= F.coalesce(_share(rule) <= F.col(f"_{rule}"), F.lit(True))
    return (measured.join(limits, F.coalesce(F.col(stratum), F.lit("")) == F.col("_stratum"), "left")
            .withColumns({"base_failed": base_failed(), "kept": passed})
            .drop("_stratum", *[f"_{r}" for r in RULES]))
