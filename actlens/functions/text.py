"""String splitting and trimming with the semantics of JVM ``String.split``/``trim``.

Spark's ``split`` keeps trailing empty tokens and its ``trim`` strips only
spaces.  The line-oriented readers and the word count need the JVM rules:
trailing empty tokens are dropped and ``trim`` removes every character with a
code point up to 32 (spaces, tabs, control characters).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CTRL_AND_SPACE = "".join(map(chr, range(33)))


def jvm_trim(col: Column) -> Column:
    """Remove leading and trailing characters with code point <= 32."""
    return F.btrim(col, F.lit(_CTRL_AND_SPACE))


def jvm_split(col: Column, sep_regex: str) -> Column:
    """Split on a one-character regex or runs of it, dropping trailing empty tokens.

    A string made only of separators gives an empty array, and the empty
    string gives one empty token, as ``String.split`` does.
    """
    # tried only where a run of separators starts, so long runs cost linear time
    sep = sep_regex.removesuffix("+")
    stripped = F.regexp_replace(col, rf"(?<!{sep}){sep}++\z", "")
    return (F.when(col.isNull(), F.lit(None))
            .when((stripped == "") & (col != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep_regex, -1)))


def tokenize(col: Column) -> Column:
    """Words of a line: trim, then split on each single space.

    Consecutive spaces give empty words; a line that is empty after trimming
    gives one empty word; tabs inside the line stay inside words.
    """
    return F.split(jvm_trim(col), " ", -1)
