"""The ledger jobs against the plain-Python model on the sample tables."""

import pytest

from tests.helpers import data_dir
from settlekit.plans import jobs
from settlekit.sources.raw import read_raw
from tests import brute

MEASURES = ["courier_name", "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
            "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]


def model(spark, folder, scope):
    staging = [(r.id, r.workflow_value) for r in read_raw(spark, folder, "delivery_staging").collect()]
    couriers = [r.payload for r in read_raw(spark, folder, "courier_feed").collect()]
    facts = brute.facts(staging, couriers)
    return facts, brute.ledger(facts, brute.courier_names(couriers), scope)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("scope", ["all_time", "month"])
def test_ledger_matches_model(spark, sample, scope):
    folder = data_dir(sample)
    facts, expected = model(spark, folder, scope)
    job = jobs.courier_ledger if scope == "all_time" else jobs.courier_ledger_monthly
    rows = job(spark, folder).collect()
    got = {(r.courier_id, r.settlement_year, r.settlement_month): {m: r[m] for m in MEASURES}
           for r in rows}
    assert len(got) == len(rows)
    assert set(got) == set(expected)
    bad = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not bad, bad[:3]
    assert len({r.id for r in rows}) == len(rows)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_facts_match_model(spark, sample):
    folder = data_dir(sample)
    facts, _ = model(spark, folder, "all_time")
    got = jobs.fact_deliveries(spark, folder).collect()
    key = lambda d: (d["id"], d["order_id"], d["order_ts"], d["courier_id"], d["rate"],
                     d["sum_delivery"], d["tip_sum"])
    assert sorted(map(key, (r.asDict() for r in got)), key=str) == sorted(map(key, facts), key=str)
    assert all(r.delivery_id is None and r.delivery_ts is None for r in got)
