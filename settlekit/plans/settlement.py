"""Monthly settlement: the previous month's ledger, payable on the 10th.

Each settled month is tiered on that month's own ratings, so it depends only
on its own facts and is written as its own partition of cdm.courier_settlements.
Months can therefore be settled in any order, or many at once, and a rerun
rewrites the same partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.periods import python_window, settlement_day
from settlekit.operators import ledger as G
from settlekit.plans.warehouse import read, validate_ledger
from settlekit.schemas import SETTLEMENT
from settlekit.sources.tables import Warehouse

TABLE = "cdm.courier_settlements"


def period_of(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Calendar bounds [first day, next month's first day) of the month before ``as_of``'s."""
    return python_window(as_of, "calendar")


def settlement_days(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every 10th day of a month d with first <= d <= last."""
    days = []
    d = first.replace(day=10)
    if d < first:
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=10)
    while d <= last:
        days.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=10)
    return days


def _month_bounds(facts: DataFrame):
    row = facts.agg(F.min("order_ts").alias("lo"), F.max("order_ts").alias("hi")).first()
    return row["lo"], row["hi"]


def latest_settlement_day(facts: DataFrame) -> dt.date:
    """Settlement day of the latest month that has facts."""
    _, hi = _month_bounds(facts)
    return settlement_day((hi or dt.datetime(1970, 1, 1)).date().replace(day=1))


def default_settlement_day(staging: DataFrame) -> DataFrame:
    """The settlement day of the latest month that was loaded: as_of, settlement_year and settlement_month.

    That is the month of the greatest start of a load window, whatever later orders the loads
    brought along. Without any load window there is no row.
    """
    month = F.trunc(F.max("from_date").cast("date"), "month")
    return (staging.agg(month.alias("month")).where("month IS NOT NULL")
            .select(F.date_add(F.add_months("month", 1), 9).alias("as_of"), F.year("month").alias("settlement_year"),
                    F.month("month").alias("settlement_month")))


def earliest_settlement_day(facts: DataFrame) -> dt.date:
    """Settlement day of the earliest month that has facts."""
    lo, _ = _month_bounds(facts)
    return settlement_day((lo or dt.datetime(1970, 1, 1)).date().replace(day=1))


def settlement_rows(facts: DataFrame, couriers: DataFrame, as_of_days: list[dt.date]) -> DataFrame:
    """Monthly-tiered ledger rows of the settled months, with their settlement date.

    The facts are filtered to the settled months before aggregating; the
    filter is a range on order_ts, so it reaches the Parquet scan.
    """
    cond = F.lit(False)
    for d in as_of_days:
        lo, hi = period_of(d)
        cond = cond | ((F.col("order_ts") >= F.lit(lo)) & (F.col("order_ts") < F.lit(hi)))
    in_period = facts.where(cond)
    return G.with_settlement_date(G.courier_ledger(in_period, couriers, scope="month"))


def settle(wh: Warehouse, as_of_days: list[dt.date]) -> DataFrame:
    """Write the settled months as partitions of cdm.courier_settlements and return them."""
    if not as_of_days:
        return wh.spark.createDataFrame([], SETTLEMENT)
    rows = settlement_rows(read(wh, "dds.deliveries"), read(wh, "dds.couriers"), as_of_days)
    period = F.format_string("%04d-%02d", F.col("settlement_year"), F.col("settlement_month"))
    months = [(lo.year, lo.month) for lo, _ in (period_of(d) for d in as_of_days)]
    pending = wh.stage(TABLE, rows.select(*SETTLEMENT.fieldNames()), "partitions", period,
                       covers=tuple(f"{y:04d}-{m:02d}" for y, m in months))
    validate_ledger(wh.read_pending(pending, SETTLEMENT))
    wh.publish(pending)
    settled = wh.read(TABLE, SETTLEMENT)
    keep = F.lit(False)
    for y, m in months:
        keep = keep | ((F.col("settlement_year") == y) & (F.col("settlement_month") == m))
    return settled.where(keep)
