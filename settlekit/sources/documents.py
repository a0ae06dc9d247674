"""The order document store export, read with a declared schema.

Only the order time matters to the loads: the number of orders in a load
window sets the page budget of the delivery fetch. Rows with equal
``doc_id`` are copies of one document and count once.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from settlekit.functions.periods import in_window, previous_month_window, python_window
from settlekit.schemas import ORDER_DOCUMENTS

PAGE_SIZE = 50


BROKEN_LINE = "broken_line"


def read_export(spark: SparkSession, path: str, skip_broken: bool = False) -> DataFrame:
    """The documents of an export: files with one JSON object in each line, read with the declared columns.

    A missing export raises, as does reading a broken line (not JSON, or a value of another
    type). With ``skip_broken`` such lines are kept apart instead, in the column ``broken_line``,
    with no other values.
    """
    rows = (spark.read.schema(StructType([*ORDER_DOCUMENTS.fields, StructField(BROKEN_LINE, StringType())]))
            .option("columnNameOfCorruptRecord", BROKEN_LINE).json(path))
    if skip_broken:
        broken = F.col(BROKEN_LINE).isNotNull()
        return rows.select(*(F.when(~broken, F.col(c)).alias(c) for c in ORDER_DOCUMENTS.fieldNames()), BROKEN_LINE)
    stop = F.raise_error(F.concat(F.lit("the order export has a broken line: "), F.substring(BROKEN_LINE, 1, 200)))
    return (rows.where(F.when(F.col(BROKEN_LINE).isNotNull(), stop.cast("boolean")).otherwise(True))
            .select(*ORDER_DOCUMENTS.fieldNames()))


def orders_in_window(documents: DataFrame, as_of: dt.date, bounds: str = "open") -> DataFrame:
    """Distinct orders whose date lies in the load window before ``as_of``'s month.

    The bounds are literals, so the range filter reaches the Parquet scan.
    """
    lo, hi = python_window(as_of, bounds)
    rows = documents.where(in_window(F.col("date"), F.lit(lo), F.lit(hi), bounds))
    return (rows.select("doc_id", "date", "update_ts", "final_status", "restaurant_id")
            .dropDuplicates(["doc_id"]))


def order_window_count(documents: DataFrame, as_of: dt.date, bounds: str = "open") -> DataFrame:
    """One row: the window, its distinct order count and the page budget ceil(n / 50) + 1."""
    lo, hi = python_window(as_of, bounds)
    n = F.count_distinct(F.col("doc_id"))
    rows = documents.where(in_window(F.col("date"), F.lit(lo), F.lit(hi), bounds))
    return rows.agg(n.alias("orders")).select(
        F.lit(lo).cast("timestamp_ntz").alias("window_from"),
        F.lit(hi).cast("timestamp_ntz").alias("window_to"),
        F.col("orders"),
        (F.ceil(F.col("orders") / F.lit(PAGE_SIZE)) + 1).cast("long").alias("page_budget"))


def page_budget(orders: int) -> int:
    return math.ceil(orders / PAGE_SIZE) + 1


def window_order_counts(documents: DataFrame, requests: DataFrame, bounds: str = "open") -> DataFrame:
    """Per request row with an ``as_of`` date: its load window, order count and page budget.

    Each doc_id counts once. Polls of one month share a window, so there are as many windows as
    months polled; they are broadcast, and the documents are counted where they are read.
    """
    windows = (requests.select(F.trunc("as_of", "MM").alias("month")).distinct()
               .select("month", *(c.alias(n) for c, n in zip(previous_month_window(F.col("month"), bounds), ("wf", "wt")))))
    docs = documents.select("doc_id", "date")
    counts = (docs.join(F.broadcast(windows), in_window(F.col("date"), F.col("wf"), F.col("wt"), bounds))
              .groupBy("month").agg(F.count_distinct("doc_id").alias("orders")))
    return (requests.withColumn("month", F.trunc("as_of", "MM")).join(F.broadcast(counts), "month", "left")
            .withColumn("orders", F.coalesce("orders", F.lit(0).cast("long"))).drop("month")
            .withColumn("page_budget", (F.ceil(F.col("orders") / F.lit(PAGE_SIZE)) + 1).cast("long")))


# The window of the latest order month (open bounds), as the jobs use it when no day is
# given, and the counts over it, stated as SQL over the raw export for cross-checking.
LATEST_WINDOW_SQL = """
WITH m AS (SELECT date_trunc('month', max(date)) AS first_day FROM order_documents)
SELECT CAST(first_day AS TIMESTAMP) AS wf, CAST(last_day(first_day) AS TIMESTAMP) AS wt FROM m
"""

ORDER_WINDOW_COUNT_SQL = f"""
WITH w AS ({LATEST_WINDOW_SQL})
SELECT w.wf AS window_from, w.wt AS window_to, count(DISTINCT d.doc_id) AS orders,
       CAST(ceil(count(DISTINCT d.doc_id) / 50.0) + 1 AS BIGINT) AS page_budget
FROM w LEFT JOIN order_documents d ON d.date > w.wf AND d.date < w.wt
GROUP BY w.wf, w.wt
"""

ORDERS_IN_WINDOW_SQL = f"""
WITH w AS ({LATEST_WINDOW_SQL})
SELECT DISTINCT d.doc_id, d.date, d.update_ts, d.final_status, d.restaurant_id
FROM order_documents d, w WHERE d.date > w.wf AND d.date < w.wt
"""
