"""Loads that stop half way lose nothing, and settlements and the streaming state follow the facts."""

import datetime as dt
import json
import tempfile

import pytest

from settlekit.operators import detail
from settlekit.plans import settlement, warehouse as W
from settlekit.schemas import DELIVERY_FEED, STG_DELIVERIES

JAN = dt.datetime(2025, 1, 1)


# Invented polls of one or two couriers, made up for these tests.
def deliveries(spark, *orders):
    rows = [(i, "gw", JAN, JAN, JAN, JAN, 0, json.dumps(
        {"order_id": f"o{i}", "order_ts": "2025-01-05 10:00:00", "courier_id": courier, "rate": 5, "sum": 1000, "tip_sum": 0}))
        for i, courier in orders]
    return spark.createDataFrame(rows, DELIVERY_FEED)


def orders(wh):
    return sorted(r.order_id for r in W.read(wh, "dds.deliveries").collect())


def test_last_value_of_a_repeated_key_counts(spark):
    texts = ['{"rate": 9.5, "order_id": "x", "rate": 4}', '{"order_id": "x", "\\u0072ate": 4, "rate": 9.5}',
             '{"order_id": "x", "a": {"b": 1, "b": 2}}', '{"sum": 1, "sum": null} x', None]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], STG_DELIVERIES)
    found = detail.duplicate_key_payloads(rows).orderBy("staging_id").collect()
    assert [(r.staging_id, r.repeated_keys, r.reason, r.order_id, r.rate) for r in found] == [
        (0, "rate", None, "x", 4), (1, "rate", "bad_rate", None, None)]


def test_default_settlement_day_follows_the_latest_load(spark):
    rows = [(1, "", dt.datetime(2025, 12, 1), None), (2, "", None, None)]
    day = settlement.default_settlement_day(spark.createDataFrame(rows, STG_DELIVERIES)).first()
    assert tuple(day) == (dt.date(2026, 1, 10), 2025, 12)
    assert settlement.default_settlement_day(spark.createDataFrame(rows[1:], STG_DELIVERIES)).count() == 0
