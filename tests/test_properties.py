"""Properties: landing does not depend on batch splits; the ledger not on partitioning."""

import tempfile
from collections import Counter

from settlekit.operators import ledger as G
from settlekit.plans import jobs
from tests.helpers import data_dir


def test_ledger_ignores_shuffle_partitions(spark):
    facts = jobs.facts(spark, data_dir("sf0.01"), "partitions")
    couriers = spark.createDataFrame([], "courier_id string, couriers_name string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(Counter(map(tuple, G.courier_ledger(facts.repartition(int(n) + 2), couriers)
                                       .collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
