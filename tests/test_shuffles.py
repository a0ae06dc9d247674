"""How often the large tables are shuffled when nothing is small enough to broadcast, and how they are stored."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from settlekit.operators import landing as L
from settlekit.plans import current as C, payments as H
from settlekit.sources.raw import read_raw
from tests.helpers import data_dir


@pytest.fixture
def tables(spark):
    """Staged and polled deliveries, as if they were too large for any broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield [read_raw(spark, data_dir("sf0.001"), name) for name in ("delivery_staging", "delivery_feed")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_landing_shuffles_texts_once(tables):
    staging, feed = tables
    # The texts, and for the comparison the short hashes of both sides and the digests that occur in both.
    assert shuffles(L.new_payloads(feed, L.text_digests(staging))) == 4
    assert shuffles(L.first_fetches(feed).join(L.text_digests(staging), "digest", "left_anti")) == 2


def test_orders_and_facts_are_shuffled_once(tables):
    assert shuffles(C.latest_versions(C.arrivals(*tables))) == 1
    assert shuffles(H.known_facts(H.known_texts(*tables))) == 1


def test_overpayments_leave_out_unknown_couriers(spark):
    columns = "id long, order_id string, order_ts timestamp_ntz, courier_id string, rate int, sum_delivery decimal(14,2), tip_sum decimal(14,2)"
    at, amount, tip = dt.datetime(2025, 5, 1), Decimal(1000), Decimal(0)
    current = spark.createDataFrame([(0, f"order of {c}", at, c, 5, amount, tip) for c in "ab"], columns)
    got = H.overpayments(current.union(current), current, spark.createDataFrame([("a",)], "courier_id string"))
    assert [(r.courier_id, r.built_orders, r.correct_orders, r.overpaid) for r in got.collect()] == [("a", 2, 1, 200)]
