"""Dense numbering agrees with a sort done in plain Python, for any partitioning."""

import random

import pytest

from settlekit.operators.numbering import dense_ids


@pytest.mark.parametrize("partitions", [1, 3, 16, 5000])
def test_dense_ids_follow_the_order(spark, partitions):
    rng = random.Random(7)
    keys = rng.sample(range(100000), 2000)
    df = spark.createDataFrame([(f"k{k:06d}", k) for k in keys], "key string, v long")
    out = dense_ids(df.repartition(5), ["key"], start=11, partitions=partitions).collect()
    expected = {key: i + 11 for i, key in enumerate(sorted(f"k{k:06d}" for k in keys))}
    assert {r.key: r.id for r in out} == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "key string")
    assert dense_ids(df, ["key"]).count() == 0
