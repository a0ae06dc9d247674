"""Typing staged delivery payloads: values, reasons, and agreement with the plain model."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from settlekit.operators import detail as Det
from settlekit.schemas import STG_DELIVERIES
from settlekit.sources.raw import read_raw
from tests import brute
from tests.helpers import data_dir


def payload(**kw):
    base = {"order_id": "o1", "order_ts": "2025-01-02 03:04:05.123456", "courier_id": "c1",
            "rate": 5, "sum": 100, "tip_sum": 0}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


# Invented payloads, including broken ones, made up for this test.
CASES = [
    (payload(), None),
    (payload(rate="4"), None),
    (payload(rate=4.5), "bad_rate"),
    (payload(rate="5.0"), None),
    (payload().replace('"rate": 5', '"rate": 5e0'), None),
    (payload().replace('"rate": 5', '"rate": 4, "rate": 5'), None),
    (payload() + " xyz", "not_json"),
    (payload() + payload(), "not_json"),
    (payload() + ', "more": 1', "not_json"),
    (payload(rate=None), None),
    (payload(order_ts="2025-02-30 10:00:00"), "bad_order_ts"),
    (payload(order_ts=""), "bad_order_ts"),
    (payload(order_ts=None), None),
    (payload(sum="12.5"), None),
    (payload(sum=1250000000000), "bad_sum"),
    (payload(sum="abc"), "bad_sum"),
    (payload(tip_sum="x"), "bad_tip_sum"),
    (payload(tip_sum=...), None),
    (payload(rate=4.5, sum="abc"), "bad_rate"),
    ('{"order_id": "o1", "sum": 1', "not_json"),
    ('["o1"]', "not_object"),
    ('"o1"', "not_object"),
    (None, "not_json"),
]


def staging(spark, texts):
    rows = [(i + 1, t, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, STG_DELIVERIES)


def test_reasons(spark):
    df = Det.type_payloads(staging(spark, [t for t, _ in CASES])).orderBy("staging_id").collect()
    assert [r.reason for r in df] == [reason for _, reason in CASES]


def test_values(spark):
    texts = [payload(), payload(sum=3478.562, rate="3", tip_sum="1.005"), payload(sum=None)]
    rows = Det.typed_deliveries(staging(spark, texts)).orderBy("staging_id").collect()
    assert rows[0].order_ts == dt.datetime(2025, 1, 2, 3, 4, 5)
    assert rows[0].rate == 5 and rows[0].sum_raw == D(100)
    assert rows[1].sum_raw == D("3478.562") and rows[1].rate == 3 and rows[1].tip_raw == D("1.005")
    assert rows[2].sum_raw is None


def test_every_row_typed_or_quarantined(spark):
    df = staging(spark, [t for t, _ in CASES])
    typed = {r.staging_id for r in Det.typed_deliveries(df).collect()}
    bad = {r.staging_id for r in Det.payload_quarantine(df).collect()}
    assert typed.isdisjoint(bad) and typed | bad == set(range(1, len(CASES) + 1))


def test_candidates_round_after_dedup(spark):
    texts = [payload(sum="100.001"), payload(sum="100.002"), payload(sum=100.001),
             payload(order_ts="2025-01-02 03:04:05")]
    cands = Det.fact_candidates(Det.typed_deliveries(staging(spark, texts))).collect()
    amounts = sorted(c.sum_delivery for c in cands)
    assert amounts == [D("100.00"), D("100.00"), D("100.00")]
    assert sorted(c.fact_id for c in cands) == [1, 2, 4]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_matches_model(spark, sample):
    rows = read_raw(spark, data_dir(sample), "delivery_staging")
    got = {r.staging_id: r.reason for r in Det.type_payloads(rows).collect()}
    want = {r.id: brute.type_payload(r.workflow_value)[0] for r in rows.collect()}
    assert got == want
