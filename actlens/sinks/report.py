"""Console report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def format_report(df: DataFrame, template: str, *cols: str, name: str = "line") -> DataFrame:
    """Render each row with a ``printf``-style template, e.g. ``'%s cnt:%d'``."""
    return df.select(F.format_string(template, *[F.col(c) for c in cols]).alias(name))
