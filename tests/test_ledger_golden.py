"""The ledger on a small hand-built fact table that reaches every tier boundary and NULL case."""

import datetime as dt
from decimal import Decimal as D

import pytest

from settlekit.operators import ledger as G
from settlekit.schemas import DDS_COURIERS, DDS_DELIVERIES


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S") if s else None


# (copies, order_id, order_ts, courier_id, rate, sum_delivery, tip_sum)
GOLDEN_FACTS = [
    (1, "o01", "2022-10-03 10:00:00", "c1", 3, "1000.00", "0.00"),
    (1, "o02", "2022-10-04 10:00:00", "c1", 4, "3000.00", "100.00"),
    (1, "o03", "2022-10-05 10:00:00", "c2", 4, "1000.00", "10.10"),
    (1, "o04", "2022-10-06 10:00:00", "c2", 4, "3000.00", "0.00"),
    (1, "o05", "2022-10-07 10:00:00", "c3", 4, "1000.00", "0.00"),
    (1, "o06", "2022-10-08 10:00:00", "c3", 5, "3000.02", "0.00"),
    (9, "o07", "2022-10-09 10:00:00", "c4", 5, "1000.00", "0.00"),
    (1, "o08", "2022-10-10 10:00:00", "c4", 4, "3000.00", "0.00"),
    (1, "o09", "2022-09-30 23:59:59", "c5", 5, "3000.00", "0.00"),
    (1, "o10", "2022-10-01 00:00:00", "c5", 2, "3000.00", "0.00"),
    (1, "o11", "2022-10-11 10:00:00", "c6", None, "5000.00", None),
    (1, None, "2022-10-12 10:00:00", "c7", 3, None, "0.00"),
    (1, "o12", "2022-10-13 10:00:00", "c8", 3, "2000.10", "0.10"),
    (2, "o13", "2022-10-14 10:00:00", "c8", 3, "2000.10", "0.00"),
    (1, "o14", None, "c9", 0, "500.00", "0.00"),
    (1, "o15", "2022-10-15 10:00:00", None, 1, "5000.00", "0.00"),
]

# courier_id, year, month, orders, total, rate_avg, fee, order_sum, tips, reward
EXPECTED = [
    ("c1", 2022, 10, 2, "4000.00", "3.500", "1000.00", "250.00", "100.00", "345.00"),
    ("c2", 2022, 10, 2, "4000.00", "4.000", "1000.00", "360.00", "10.10", "369.60"),
    ("c3", 2022, 10, 2, "4000.02", "4.500", "1000.01", "415.00", "0.00", "415.00"),
    ("c4", 2022, 10, 10, "12000.00", "4.900", "3000.00", "2100.00", "0.00", "2100.00"),
    ("c5", 2022, 9, 1, "3000.00", "5.000", "750.00", "150.00", "0.00", "150.00"),
    ("c5", 2022, 10, 1, "3000.00", "2.000", "750.00", "150.00", "0.00", "150.00"),
    ("c6", 2022, 10, 1, "5000.00", None, "1250.00", "500.00", None, None),
    ("c7", 2022, 10, 0, None, "3.000", None, "100.00", "0.00", "100.00"),
    ("c8", 2022, 10, 3, "6000.30", "3.000", "1500.08", "300.02", "0.10", "300.11"),
    ("c9", None, None, 1, "500.00", "0.000", "125.00", "100.00", "0.00", "100.00"),
    (None, 2022, 10, 1, "5000.00", "1.000", "1250.00", "200.00", "0.00", "200.00"),
]


def dec(v):
    return None if v is None else D(v)


def golden_facts(spark):
    rows, fid = [], 0
    for copies, oid, t, cid, rate, amount, tip in GOLDEN_FACTS:
        for i in range(copies):
            fid += 1
            order = f"{oid}-{i}" if oid and copies > 1 else oid
            rows.append((fid, order, ts(t), None, None, cid, rate, dec(amount), dec(tip)))
    return spark.createDataFrame(rows, DDS_DELIVERIES)


def couriers(spark):
    return spark.createDataFrame([(f"c{i}", f"Courier {i}") for i in range(1, 11)], DDS_COURIERS)


def as_map(rows):
    return {(r.courier_id, r.settlement_year, r.settlement_month):
            (r.orders_count, r.orders_total_sum, r.rate_avg, r.order_processing_fee,
             r.courier_order_sum, r.courier_tips_sum, r.courier_reward_sum) for r in rows}


def expected_map(overrides=None):
    out = {}
    for cid, y, m, n, total, avg, fee, pay, tips, reward in EXPECTED:
        out[(cid, y, m)] = (n, dec(total), dec(avg), dec(fee), dec(pay), dec(tips), dec(reward))
    out.update(overrides or {})
    return out


def test_all_time_ledger(spark):
    rows = G.courier_ledger(golden_facts(spark), couriers(spark)).collect()
    assert as_map(rows) == expected_map()
    names = {r.courier_id: r.courier_name for r in rows}
    assert names["c1"] == "Courier 1" and names[None] is None and "c10" not in names


def test_monthly_ledger_changes_only_the_rated_month(spark):
    rows = G.courier_ledger(golden_facts(spark), couriers(spark), scope="month").collect()
    c5_sep = expected_map()[("c5", 2022, 9)]
    changed = c5_sep[:4] + (D("300.00"), c5_sep[5], D("300.00"))
    assert as_map(rows) == expected_map({("c5", 2022, 9): changed})


def test_settlement_rows_for_october(spark):
    from settlekit.plans.settlement import settlement_rows
    rows = settlement_rows(golden_facts(spark), couriers(spark), [dt.date(2022, 11, 5)]).collect()
    assert len(rows) == 9
    assert {r.settlement_date for r in rows} == {dt.date(2022, 11, 10)}
    assert {(r.settlement_year, r.settlement_month) for r in rows} == {(2022, 10)}


@pytest.mark.parametrize("fours,fives,rate", [(30001, 270008, D("0.08")), (2000, 1, D("0.07")),
                                               (1, 9, D("0.10")), (0, 0, D("0.10"))])
def test_tier_uses_the_exact_mean(spark, fours, fives, rate):
    rows = ([(i, "o", dt.datetime(2022, 1, 1), None, None, "c", 4, D("1.00"), D("0")) for i in range(fours)]
            + [(fours + i, "o", dt.datetime(2022, 1, 1), None, None, "c", 5, D("1.00"), D("0"))
               for i in range(fives)])
    if not rows:
        rows = [(1, "o", dt.datetime(2022, 1, 1), None, None, "c", None, D("1.00"), D("0"))]
    facts = spark.createDataFrame(rows, DDS_DELIVERIES)
    tier = G.courier_tiers(facts).collect()[0]
    assert tier.rate_coef == rate


def test_rate_avg_rounds_once(spark):
    rows = ([(i, "o", dt.datetime(2022, 1, 1), None, None, "c", 4, D("1.00"), D("0")) for i in range(2000)]
            + [(9999, "o", dt.datetime(2022, 1, 1), None, None, "c", 5, D("1.00"), D("0"))])
    ledger = G.courier_ledger(spark.createDataFrame(rows, DDS_DELIVERIES), couriers(spark)).collect()
    assert ledger[0].rate_avg == D("4.000")


def test_payouts_never_below_minimum(spark):
    payouts = G.delivery_payouts(golden_facts(spark)).collect()
    assert all(p.payout >= p.minimum_payout for p in payouts)
    assert {p.payout for p in payouts if p.courier_id is None} == {D("200")}
