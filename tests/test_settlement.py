"""Settlements write one partition per month: other months stay, reruns give the same rows."""

import datetime as dt
from collections import Counter

from settlekit.plans import jobs
from settlekit.plans import settlement as ST
from settlekit.schemas import SETTLEMENT
from tests.helpers import data_dir


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_months_settle_independently(spark):
    wh = jobs.detail_warehouse(spark, data_dir("sf0.001"), "settle")
    settle_april, settle_may = dt.date(2025, 5, 10), dt.date(2025, 6, 10)
    april = rows(ST.settle(wh, [settle_april]))
    may = rows(ST.settle(wh, [settle_may]))
    table = rows(wh.read(ST.TABLE, SETTLEMENT))
    assert april and may and table == april + may
    assert rows(ST.settle(wh, [settle_april])) == april
    assert rows(wh.read(ST.TABLE, SETTLEMENT)) == table
    assert rows(ST.settle(wh, [settle_april, settle_may])) == table
    assert {r[-1] for r in april} == {settle_april}
    assert {(r[3], r[4]) for r in april} == {(2025, 4)}
