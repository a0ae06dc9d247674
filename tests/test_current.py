"""One current row for each order, against records taken one after the other."""

import json

import pytest
from pyspark.sql import functions as F

from settlekit.plans import current as C, jobs
from settlekit.sources.raw import read_raw
from tests import brute
from tests.helpers import data_dir


def by_hand(spark, folder):
    staged = read_raw(spark, folder, "delivery_staging").orderBy("id").collect()
    polled = read_raw(spark, folder, "delivery_feed").orderBy("polled_at", "fetch_id").collect()
    orders, versions = {}, {}
    for polled_at, text in [(None, r.workflow_value) for r in staged] + [(r.polled_at, r.payload) for r in polled]:
        reason, row = brute.type_payload(text)
        if reason is None and row[0] is not None:
            record = json.loads(text)
            order_id, ts, courier, rate, amount, tip = row
            versions.setdefault(order_id, set()).add(row)
            delivery_ts = brute.as_text(record.get("delivery_ts"))
            orders[order_id] = (order_id, ts, brute.as_text(record.get("delivery_id")), delivery_ts and brute._ts(delivery_ts),
                                courier, rate, brute.money(amount), brute.money(tip), polled_at)
    return {row + (len(versions[o]),) for o, row in orders.items()}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_latest_record_of_each_order(spark, sample):
    folder = data_dir(sample)
    got = jobs.current_deliveries(spark, folder)
    assert got.columns == C.CURRENT.fieldNames()
    rows = got.collect()
    assert {tuple(r) for r in rows} == by_hand(spark, folder) and len(rows) == len({r.order_id for r in rows})
    assert max(r.versions for r in rows) > 1


def test_polls_merged_one_by_one_and_twice(spark):
    folder = data_dir("sf0.001")
    staging, feed = read_raw(spark, folder, "delivery_staging"), read_raw(spark, folder, "delivery_feed")
    times = sorted(r[0] for r in feed.select("polled_at").distinct().collect())
    wh = jobs.new_warehouse(spark, "current")
    C.merge(wh, C.arrivals(staging, feed.limit(0)))
    cuts = [times[0], times[len(times) // 2], times[-1]]
    for lo, hi in [*zip([None, *cuts], cuts), (cuts[1], cuts[2])]:
        part = feed.where(F.col("polled_at") <= hi)
        C.merge(wh, C.arrivals(staging.limit(0), part.where(F.col("polled_at") > lo) if lo else part))
    assert {tuple(r) for r in C.read_current(wh).collect()} == by_hand(spark, folder)
    C.merge(wh, C.arrivals(staging.limit(0), feed.limit(0)))
    assert C.read_current(wh).count() == len(by_hand(spark, folder))
