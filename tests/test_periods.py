"""Load windows, settlement days and table layout helpers."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from settlekit.functions import periods as T
from settlekit.plans import settlement as ST


def test_previous_month_window(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 15),), (dt.date(2023, 1, 1),)], "d date")
    out = df.select(*[c.alias(n) for c, n in zip(T.previous_month_window(F.col("d")), ("a", "b"))],
                    *[c.alias(n) for c, n in zip(T.previous_month_window(F.col("d"), "calendar"),
                                                 ("c", "e"))]).collect()
    assert (out[0].a, out[0].b, out[0].e) == (dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 29),
                                               dt.datetime(2024, 3, 1))
    assert (out[1].a, out[1].b) == (dt.datetime(2022, 12, 1), dt.datetime(2022, 12, 31))
    assert T.python_window(dt.date(2024, 3, 15)) == (dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 29))


def test_open_and_calendar_bounds(spark):
    times = [dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 15, 12), dt.datetime(2024, 2, 29, 12)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    lo, hi = T.python_window(dt.date(2024, 3, 10))
    clo, chi = T.python_window(dt.date(2024, 3, 10), "calendar")
    open_rows = df.where(T.in_window(F.col("ts"), F.lit(lo), F.lit(hi))).count()
    calendar_rows = df.where(T.in_window(F.col("ts"), F.lit(clo), F.lit(chi), "calendar")).count()
    assert (open_rows, calendar_rows) == (1, 3)


def test_settlement_days():
    days = ST.settlement_days(dt.date(2025, 1, 11), dt.date(2025, 4, 10))
    assert days == [dt.date(2025, 2, 10), dt.date(2025, 3, 10), dt.date(2025, 4, 10)]
    assert T.settlement_day(dt.date(2022, 12, 1)) == dt.date(2023, 1, 10)
