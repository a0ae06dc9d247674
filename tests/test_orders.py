"""Reports on orders and corrections, against plain Python over tables that other tests verify."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from settlekit.plans import jobs
from settlekit.sources.raw import read_raw
from tests import brute
from tests.helpers import data_dir
from tests.test_payments import due

SAMPLES = pytest.mark.parametrize("sample", ["sf0.001", "odd"])


def month(ts):
    return (ts.year, ts.month) if ts else (None, None)


@SAMPLES
def test_restaurant_monthly_orders(spark, sample):
    folder = data_dir(sample)
    current = {r.order_id: r.sum_delivery for r in jobs.current_deliveries(spark, folder).collect()}
    names = {}
    for r in read_raw(spark, folder, "restaurant_feed").orderBy("polled_at", "fetch_id").collect():
        kind, record = brute.load(r.payload)
        if kind == "ok" and record.get("_id") is not None:
            names[record["_id"]] = record.get("name")
    groups = defaultdict(list)
    for r in {r.doc_id: r for r in read_raw(spark, folder, "order_documents").collect()}.values():
        groups[r.restaurant_id, *month(r.date)].append(r)
    want = set()
    for key, docs in groups.items():
        status, found = Counter(d.final_status for d in docs), [current[d.doc_id] for d in docs if d.doc_id in current]
        want.add((*key, names.get(key[0]), status["CLOSED"], status["CANCELLED"], len(found), brute._sum(found)))
    assert {tuple(r) for r in jobs.restaurant_monthly_orders(spark, folder).collect()} == want


@SAMPLES
def test_courier_busy_time(spark, sample):
    folder = data_dir(sample)
    trips = defaultdict(list)
    for r in jobs.current_deliveries(spark, folder).collect():
        if r.courier_id and r.order_ts and r.delivery_ts and r.delivery_ts > r.order_ts:
            trips[r.courier_id, *month(r.order_ts)].append((r.order_ts, r.delivery_ts))
    rewards = {tuple(r)[:3]: r.current_reward_sum for r in jobs.courier_payout_history(spark, folder).select(
        "courier_id", "settlement_year", "settlement_month", "current_reward_sum").collect()}
    rows = jobs.courier_busy_time(spark, folder).collect()
    assert len(rows) == len(trips)
    for r in rows:
        key, busy, end, events = tuple(r)[:3], timedelta(0), None, []
        for a, b in sorted(trips[key]):
            busy += max(b - max(a, end or a), timedelta(0))
            end = max(b, end or b)
            events += [(a, 1), (b, -1)]
        under_way, most = 0, 0
        for _, change in sorted(events):  # ends come before starts
            under_way += change
            most = max(most, under_way)
        total = sum(((b - a) for a, b in trips[key]), timedelta(0))
        assert (r.trips, r.trip_seconds, r.busy_seconds, r.most_at_once, r.reward) == (
            len(trips[key]), total.total_seconds(), busy.total_seconds(), most, rewards.get(key))
        assert r.reward_per_hour == (None if r.reward is None else pytest.approx(float(r.reward) * 3600 / r.busy_seconds))


@SAMPLES
def test_order_trace(spark, sample):
    folder = data_dir(sample)
    landed = {r.workflow_value for r in jobs.land_delivery_feed(spark, folder).collect()}
    couriers = [r.payload for r in read_raw(spark, folder, "courier_feed").collect()]
    documents = {r.doc_id: r.final_status for r in read_raw(spark, folder, "order_documents").collect()}
    texts, reasons, facts, candidates = Counter(), defaultdict(set), Counter(), defaultdict(set)
    for t in landed:
        kind, record = brute.load(t)
        reason, row = brute.type_payload(t)
        order_id = brute.as_text(record.get("order_id")) if kind == "ok" else None
        texts[order_id] += 1
        if reason:
            reasons[order_id].add(reason)
        else:
            candidates[order_id].add(row)
    kept = brute.facts([(0, t) for t in landed], couriers)
    facts.update(f["order_id"] for f in kept)
    rows = {r.order_id: r for r in jobs.order_trace(spark, folder).collect()}
    assert set(rows) == (set(texts) | set(documents)) - {None}
    for order_id, r in rows.items():
        outcome = "in_ledger" if facts[order_id] else "set_aside" if texts[order_id] else "not_delivered"
        assert (r.document_status, r.texts, r.facts, r.outcome) == (documents.get(order_id), texts[order_id], facts[order_id], outcome)
        assert (r.payout is None) == (r.facts == 0) and (r.reasons or outcome != "set_aside")
        assert reasons[order_id] <= set((r.reasons or "").split(",")) or not reasons[order_id]
        assert bool(r.reasons) == (bool(reasons[order_id]) or facts[order_id] < len(candidates[order_id]))
    paid = sum(r.payout for r in rows.values() if r.payout)
    ledger = jobs.warehouse_refresh(spark, folder).selectExpr("sum(courier_order_sum)").first()[0]
    unnamed = sum(200 for f in kept if f["order_id"] is None and f["courier_id"] is None)
    assert abs(paid + unnamed - ledger) < 10 or any(f["order_id"] is None for f in kept)


@SAMPLES
def test_corrections_and_overpayments(spark, sample):
    folder = data_dir(sample)
    payments = {tuple(r)[:4]: r.amount for r in jobs.settlement_payments(spark, folder).where("kind = 'correction'").collect()}
    causes = jobs.correction_causes(spark, folder).collect()
    assert {tuple(r)[:4]: r.amount for r in causes} == payments
    known = [(r.known_on, brute.type_payload(r.text)[1]) for r in jobs.known_texts(spark, folder).collect()]
    first = {}
    for day, row in known:
        if row:
            first[row] = min(day, first.get(row, day))
    ids = brute.courier_ids([r.payload for r in read_raw(spark, folder, "courier_feed").collect()])
    built = defaultdict(list)
    for row, day in first.items():
        order_id, ts, courier, rate, amount, tip = row
        amount, tip = brute.money(amount), brute.money(tip)
        if not (amount is not None and amount <= 0 or tip is not None and tip < 0 or rate is not None and not 0 <= rate <= 5
                or courier is not None and courier not in ids):
            built[courier, *month(ts)].append((day, dict(order_id=order_id, order_ts=ts, courier_id=courier, rate=rate, sum_delivery=amount, tip_sum=tip)))
    for r in causes:
        assert r.payment_date > due(r.settlement_year, r.settlement_month)
        facts = built[r.courier_id, r.settlement_year, r.settlement_month]
        before, after = ([f for day, f in facts if day < r.payment_date], [f for day, f in facts if day <= r.payment_date])
        rate = lambda fs: brute.tier(sum(f["rate"] or 0 for f in fs), sum(f["rate"] is not None for f in fs))
        pay = lambda tier: sum((max((f["sum_delivery"] or 0) * tier[1], tier[2]) for f in before), Decimal(0))
        assert (r.late_deliveries, r.rate_before, r.rate_after) == (len(after) - len(before), rate(before)[1] if before else None, rate(after)[1])
        assert r.repriced == brute.money(pay(rate(after)) - pay(rate(before)))

    now = brute.ledger([f for facts in built.values() for _, f in facts], {}, "month")
    latest = [dict(r.asDict(), id=0) for r in jobs.current_deliveries(spark, folder).collect()]
    once = [f for f in latest if not (f["sum_delivery"] is not None and f["sum_delivery"] <= 0 or f["tip_sum"] is not None and f["tip_sum"] < 0
                                      or f["rate"] is not None and not 0 <= f["rate"] <= 5 or f["courier_id"] is not None and f["courier_id"] not in ids)]
    correct = brute.ledger(once + [f for facts in built.values() for _, f in facts if f["order_id"] is None], {}, "month")
    want = set()
    for key in now.keys() | correct.keys():
        a, b = ((side.get(key) or {}) for side in (now, correct))
        rewards = [x.get("courier_reward_sum") or Decimal(0) for x in (a, b)]
        if rewards[0] != rewards[1]:
            want.add((*key, a.get("orders_count", 0), b.get("orders_count", 0), *rewards, rewards[0] - rewards[1]))
    assert {tuple(r) for r in jobs.resent_order_overpayments(spark, folder).collect()} == want and want


def test_layers(spark):
    rows = jobs.create_layers(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 33 and len({(r.layer, r.table_name) for r in rows}) == 7
    assert {r.data_type for r in rows} == {"bigint", "int", "string", "timestamp_ntz", "decimal(14,2)", "decimal(14,3)"}
    assert all(r.row_count >= r.filled for r in rows) and all(r.filled == r.row_count > 0 for r in rows if r.column_name == "id")
