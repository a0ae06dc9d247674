"""Payments and corrections against the plain-Python ledger of every settlement day."""

import datetime as dt
from decimal import Decimal
from functools import lru_cache

import pytest

from settlekit.plans import jobs, payments as H
from settlekit.sources.raw import read_raw
from tests import brute
from tests.helpers import data_dir


def ledgers_by_day(spark, folder):
    """(rewards and order sums by courier-month for each settlement day, the same for all rows)."""
    staged = [(r.from_date, r.workflow_value) for r in read_raw(spark, folder, "delivery_staging").collect()]
    polled = [(r.polled_at, r.payload) for r in read_raw(spark, folder, "delivery_feed").collect()]
    couriers = [r.payload for r in read_raw(spark, folder, "courier_feed").collect()]
    ids, typed = brute.courier_ids(couriers), lru_cache(None)(brute.type_payload)

    def ledger(texts):
        with pytest.MonkeyPatch.context() as patched:
            patched.setattr(brute, "type_payload", typed)
            patched.setattr(brute, "courier_ids", lambda _: ids)
            return brute.ledger(brute.facts([(0, t) for t in set(texts)], []), {}, "month")

    days, day = {}, dt.datetime(2025, 1, 10)
    while True:
        known = [t for f, t in staged if f is None or f < day.replace(day=1)] + [t for p, t in polled if p < day]
        days[day.date()] = ledger(known)
        if len(known) == len(staged) + len(polled):
            return days, ledger([t for _, t in staged + polled])
        day = (day + dt.timedelta(days=31)).replace(day=10)


def due(year, month):
    return dt.date(year + month // 12, month % 12 + 1, 10)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_every_settlement_day(spark, sample):
    folder = data_dir(sample)
    days, now = ledgers_by_day(spark, folder)

    def sums(ledger, key):
        row = ledger.get(key)
        return (row["courier_order_sum"], row["courier_reward_sum"]) if row else (None, None)

    history = {(r[0], r[1], r[2]): tuple(r)[3:] for r in jobs.courier_payout_history(spark, folder).select(
        "courier_id", "settlement_year", "settlement_month", "settlement_date", "first_order_sum", "first_reward_sum",
        "current_order_sum", "current_reward_sum").collect()}
    first = {k: sums(days.get(due(*k[1:]), now), k) for k in now if k[1]}
    assert history == {k: (due(*k[1:]), *first[k], *sums(now, k)) for k in first}

    wanted, paid = {}, {}
    for day, ledger in days.items():
        for key, row in ledger.items():
            if key[0] is not None and key[1] and due(*key[1:]) <= day:
                amount = (row["courier_reward_sum"] or Decimal(0)) - paid.get(key, 0)
                if amount:
                    wanted[day, *key] = ("first" if due(*key[1:]) == day else "correction", amount)
                    paid[key] = row["courier_reward_sum"] or Decimal(0)
    got = jobs.settlement_payments(spark, folder).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == wanted and len(got) == len(wanted)
    assert {"first", "correction"} == {r.kind for r in got}


def test_days_paid_one_by_one_and_twice(spark):
    folder = data_dir("sf0.001")
    settled = jobs.settled_ledger(spark, folder).cache()
    last = H.last_settlement_day(jobs.known_texts(spark, folder))
    together, single = jobs.new_warehouse(spark, "together"), jobs.new_warehouse(spark, "single")
    H.pay(together, settled, last)
    for day in (dt.date(2025, 6, 10), dt.date(2025, 6, 10), dt.date(2026, 2, 10), last, last):
        H.pay(single, settled, day)
    assert sorted(map(tuple, H.read_payments(single).collect())) == sorted(map(tuple, H.read_payments(together).collect()))
