"""Item pairs of baskets, heavy ones in blocks."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from actlens.operators import installs, pairs


@pytest.mark.parametrize("per_block", [1, 7, 40, 1000])
def test_any_block_size_gives_the_same_pairs(spark, per_block):
    baskets = {"a": range(60), "b": range(50, 58), "c": [3], None: range(4)}
    rows = [(b, f"i{i:03}", i) for b, items in baskets.items() for i in items]
    found = pairs.item_pairs(spark.createDataFrame(rows, "b string, item string, v long"), ["b"], "item", ["v"],
                             per_block=per_block)
    assert found.columns == ["b", "item1", "v1", "item2", "v2"]
    expected = {(b, f"i{y:03}", y, f"i{x:03}", x) for b, items in baskets.items() if b for x, y in combinations(items, 2)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_a_heavy_basket_spreads_over_many_tasks(spark, monkeypatch):
    items = spark.range(6000).select(F.lit("2026-03-22").cast("date").alias("report_date"), F.lit("u").alias("user_id"),
                                     F.format_string("p%05d", "id").alias("package"))
    m = installs.basket_multiplicities(items)
    joined = pairs.item_pairs(m, ["report_date", "user_id"], "package", ["m"], per_block=500)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 6000 * 5999 // 2
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(sizes) < sum(sizes) / 4
