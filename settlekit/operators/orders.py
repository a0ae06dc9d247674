"""Reports that follow orders from the document store through their deliveries to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions import payloads as P
from settlekit.operators import detail as D
from settlekit.operators.ledger import PERIOD, with_period

#: Trips are counted hour by hour, so that a busy courier's month is spread over many groups.
CELL_SECONDS = 3600


def restaurant_names(restaurant_feed: DataFrame) -> DataFrame:
    """The name of each restaurant id in its latest record."""
    records = D.parse_records(restaurant_feed, "payload", keep=("polled_at", "fetch_id"), fail_on_non_object=False)
    return (records.where(F.col("record_id").isNotNull()).groupBy(F.col("record_id").alias("restaurant_id"))
            .agg(F.max_by("name", F.struct("polled_at", "fetch_id")).alias("restaurant_name")))


def restaurant_monthly_orders(documents: DataFrame, current: DataFrame, names: DataFrame) -> DataFrame:
    """Per restaurant and month its closed, cancelled and delivered orders and their value.

    An order counts once, in the month of its document, with the ``current`` version of its delivery.
    NULL restaurants and dates form groups of their own.
    """
    delivered = current.select(F.col("order_id").alias("doc_id"), F.lit(True).alias("delivered"), "sum_delivery")
    orders = documents.dropDuplicates(["doc_id"]).join(delivered, "doc_id", "left")
    count = lambda condition: F.count(F.when(condition, 1))
    months = orders.groupBy("restaurant_id", F.year("date").alias("order_year"), F.month("date").alias("order_month")).agg(
        count(F.col("final_status") == "CLOSED").alias("closed_orders"), count(F.col("final_status") == "CANCELLED").alias("cancelled_orders"),
        count(F.col("delivered")).alias("delivered_orders"), F.sum("sum_delivery").cast("decimal(24,2)").alias("delivered_sum"))
    return months.join(names, "restaurant_id", "left").select(
        "restaurant_id", "order_year", "order_month", "restaurant_name", "closed_orders", "cancelled_orders", "delivered_orders", "delivered_sum")


def order_trace(documents: DataFrame, typed: DataFrame, payouts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """For every order how far it got: its document, landed texts, paid facts, and reasons for what was set aside.

    ``typed`` are all landed rows, with their text if it can't be typed, ``payouts`` (order_id, payout)
    the facts, and ``quarantine`` the rows set aside. Each becomes rows of one table that is grouped once.
    """
    in_text = P.field_text(P.parse(F.col("workflow_value")), "order_id")
    order_id = F.coalesce("order_id", in_text).alias("order_id")
    parts = (documents.select(F.col("doc_id").alias("order_id"), F.col("final_status").alias("document_status"))
             .unionByName(typed.select(order_id, F.lit(1).alias("text")), allowMissingColumns=True)
             .unionByName(payouts.select("order_id", "payout"), allowMissingColumns=True)
             .unionByName(quarantine.select(order_id, "reason"), allowMissingColumns=True))
    orders = parts.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("document_status").alias("document_status"), F.count("text").alias("texts"), F.count("payout").alias("facts"),
        F.sum("payout").cast("decimal(28,4)").alias("payout"), F.array_join(F.array_sort(F.collect_set("reason")), ",").alias("reasons"))
    outcome = F.when(F.col("facts") > 0, "in_ledger").when(F.col("texts") > 0, "set_aside").otherwise("not_delivered")
    return orders.withColumn("reasons", F.when(F.col("reasons") != "", F.col("reasons"))).withColumn("outcome", outcome)


def courier_busy_time(current: DataFrame, rewards: DataFrame) -> DataFrame:
    """Per courier and month of order: trips, the time with at least one under way, the most at once, and the reward per hour.

    ``rewards`` has the present reward_sum of each courier-month. A trip runs from order_ts up to, not including, delivery_ts.
    """
    trips = (with_period(current.where(F.col("courier_id").isNotNull() & (F.col("delivery_ts") > F.col("order_ts"))))
             .select(*PERIOD, *(F.unix_seconds(F.col(c).cast("timestamp")).alias(n) for c, n in (("order_ts", "start"), ("delivery_ts", "end")))))
    totals = trips.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("end") - F.col("start")).alias("trip_seconds"))
    # Each trip is cut at full hours; within an hour a sweep over starts and ends counts those under way.
    cell = F.explode(F.expr(f"sequence(start DIV {CELL_SECONDS}, (end - 1) DIV {CELL_SECONDS})"))
    pieces = trips.withColumn("cell", cell).select(
        *PERIOD, "cell", F.inline(F.array(F.struct(F.greatest("start", F.col("cell") * CELL_SECONDS).alias("at"), F.lit(1).alias("change")),
                                          F.struct(F.least("end", (F.col("cell") + 1) * CELL_SECONDS).alias("at"), F.lit(-1).alias("change")))))
    changes = pieces.groupBy(*PERIOD, "cell", "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(*PERIOD, "cell").orderBy("at")
    sweep = changes.select(*PERIOD, F.sum("change").over(order).alias("under_way"), (F.lead("at").over(order) - F.col("at")).alias("seconds"))
    busy = sweep.groupBy(*PERIOD).agg(F.sum(F.when(F.col("under_way") > 0, F.col("seconds"))).alias("busy_seconds"),
                                      F.max("under_way").alias("most_at_once"))
    per_hour = F.col("reward").cast("double") * 3600 / F.col("busy_seconds")
    return (totals.join(busy, PERIOD).join(rewards.select(*PERIOD, F.col("reward_sum").alias("reward")), PERIOD, "left")
            .select(*PERIOD, "trips", "trip_seconds", "busy_seconds", "most_at_once", "reward", per_hour.alias("reward_per_hour")))
