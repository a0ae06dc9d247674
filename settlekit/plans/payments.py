"""What couriers are paid on each settlement day, with corrections for deliveries that became known late.

Every month is settled on the 10th of the next one, from what is known by then. Deliveries that a
later poll brings change months already paid, and a new rating can even lower a tier. Facts are therefore
counted from the first settlement day on which they are known. Summing the additive courier-month
states over those days gives the ledger of every day in one pass, without computing it again for each.

Payments are kept in a log that only grows: a run adds the days after the last one it holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType

from settlekit.functions import payloads as P
from settlekit.functions.tiers import DEFAULT_TIERS, TIP_SHARE, Tier, pick, rate_of
from settlekit.operators import detail as D
from settlekit.operators import ledger as G
from settlekit.schemas import MONEY, _schema
from settlekit.sources.tables import Warehouse

#: Stands for every settlement day, for rows that have always been known.
ALWAYS = dt.date(1900, 1, 1)

PAYMENTS_TABLE = "cdm.settlement_payments"
PAYMENTS = _schema(("payment_date", DateType()), ("courier_id", StringType()), ("settlement_year", IntegerType()),
                   ("settlement_month", IntegerType()), ("kind", StringType()), ("amount", MONEY))


def next_tenth(day: Column) -> Column:
    """The 10th of the month after ``day``'s."""
    return F.date_add(F.add_months(F.trunc(day, "MM"), 1), 9)


def known_texts(staging: DataFrame, feed: DataFrame) -> DataFrame:
    """Each row's ``text`` and ``known_on``, the first settlement day on which it is known.

    A staged row is known from the month after its load window begins, or always if it has no
    window; a polled one from the first settlement day after its poll began.
    """
    polled = F.col("polled_at")
    this_tenth = F.date_add(F.trunc(F.to_date(polled), "MM"), 9)
    after = F.when(polled < this_tenth.cast("timestamp_ntz"), this_tenth).otherwise(next_tenth(F.to_date(polled)))
    staged = F.coalesce(next_tenth(F.to_date("from_date")), F.lit(ALWAYS))
    return (staging.select(F.col("workflow_value").alias("text"), staged.alias("known_on"))
            .unionByName(feed.select(F.col("payload").alias("text"), after.alias("known_on"))))


def last_settlement_day(texts: DataFrame) -> dt.date:
    """The first settlement day on which all rows are known."""
    return texts.agg(F.max("known_on")).first()[0] or ALWAYS


def known_facts(texts: DataFrame) -> DataFrame:
    """Delivery facts, as the detail layer builds them, with the settlement day from which each is known.

    Those of unknown couriers are still among them: ``of_known_couriers`` finds them more cheaply in the sums made
    of the facts. Repeated texts are typed again each time, which moves less data than finding them first.
    """
    typed = (D.type_payloads(texts.where(F.col("text").isNotNull()).withColumn("id", F.lit(0).cast("long")), text_col="text", keep=("known_on",))
             .where(F.col("reason").isNull()))
    facts = typed.groupBy(*D.TYPED_KEY).agg(F.min("known_on").alias("known_on"), F.min("staging_id").alias("id"))
    rounded = facts.select("id", "known_on", "order_id", "order_ts", "courier_id", "rate",
                           P.round_money(F.col("sum_raw")).alias("sum_delivery"), P.round_money(F.col("tip_raw")).alias("tip_sum"))
    return rounded.where(D.passes_ranges())


def of_known_couriers(state: DataFrame, couriers: DataFrame) -> DataFrame:
    """Courier-month sums without those of couriers that have no record; ``couriers`` holds the ids of the records."""
    return D.with_known_courier(state, couriers).where("known").drop("known")


def settled_ledger(facts: DataFrame, couriers: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Order and reward sums of every courier-month on the settlement days that changed them.

    Columns: courier_id, settlement_year, settlement_month, settlement_date (when the month was due),
    as_of (the settlement day), order_sum, reward_sum, and what changed them: late_deliveries became known
    since the day before, rate_before turned into rate_after, and earlier deliveries were repriced by so much.
    What was known before a month was due counts on the day it was due. Facts without an order time are left out,
    as are those of couriers without a record among the ids ``couriers``.
    """
    due = G.settlement_date(F.col("settlement_year"), F.col("settlement_month"))
    dated = G.with_period(facts.where(F.col("order_ts").isNotNull())).withColumn("as_of", F.greatest("known_on", due))
    changes = of_known_couriers(G.courier_month_state(dated, tiers, by=("as_of",)), couriers)
    so_far = Window.partitionBy(*G.PERIOD).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    pays = G.pay_columns(tiers)
    sums = (F.sum(c).over(so_far).alias(c) for c in ("facts", "tips_total", "rating_sum", "rating_count", *pays))
    state = G.with_month_tier(changes.select(*G.PERIOD, "as_of", F.col("facts").alias("late_deliveries"), *sums), tiers)
    before = Window.partitionBy(*G.PERIOD).orderBy("as_of")
    state = state.select("*", F.lag("tier").over(before).alias("tier_before"), *(F.lag(c).over(before).alias(f"{c}_before") for c in pays))
    earlier = [F.col(f"{c}_before") for c in pays]
    repriced = pick(F.col("tier"), earlier, tiers) - pick(F.col("tier_before"), earlier, tiers)
    order_sum = G.order_sum(tiers)
    return state.select(*G.PERIOD, due.alias("settlement_date"), "as_of", order_sum.cast(MONEY).alias("order_sum"),
                        (order_sum + F.col("tips_total") * F.lit(TIP_SHARE)).cast(MONEY).alias("reward_sum"), "late_deliveries",
                        rate_of(F.col("tier_before"), tiers).alias("rate_before"), rate_of(F.col("tier"), tiers).alias("rate_after"),
                        F.coalesce(repriced, F.lit(0)).cast(MONEY).alias("repriced"))


def payout_history(settled: DataFrame) -> DataFrame:
    """Per courier-month its sums when it was due (NULL if nothing was known by then) and its present ones."""
    on_time = F.col("as_of") == F.col("settlement_date")
    sums = [F.max(F.when(on_time, F.col(f"{s}_sum"))).alias(f"first_{s}_sum") for s in ("order", "reward")]
    sums += [F.max_by(f"{s}_sum", "as_of").alias(f"current_{s}_sum") for s in ("order", "reward")]
    return settled.groupBy(*G.PERIOD, "settlement_date").agg(*sums)


def payments_due(settled: DataFrame) -> DataFrame:
    """Every payment that the settled ledger calls for: a month's first one, then each change of its reward.

    Courier-months without a courier are not paid, and a missing reward counts as 0. The causes of the
    change come along.
    """
    reward = F.coalesce("reward_sum", F.lit(0))
    before = F.lag(reward, 1, 0).over(Window.partitionBy(*G.PERIOD).orderBy("as_of"))
    kind = F.when(F.col("as_of") == F.col("settlement_date"), "first").otherwise("correction")
    return (settled.where(F.col("courier_id").isNotNull())
            .select(F.col("as_of").alias("payment_date"), *G.PERIOD, kind.alias("kind"), (reward - before).cast(MONEY).alias("amount"),
                    "late_deliveries", "rate_before", "rate_after", "repriced")
            .where("amount <> 0"))


def correction_causes(settled: DataFrame) -> DataFrame:
    """Every correction with its causes: deliveries that became known late, and a tier that repriced the earlier ones."""
    return payments_due(settled).where("kind = 'correction'").drop("kind")


def overpayments(built: DataFrame, current: DataFrame, couriers: DataFrame) -> DataFrame:
    """Courier-months that cost another reward because orders sent again were paid in every version.

    ``built`` are the facts as they are paid, ``current`` the latest version of each order, and
    ``couriers`` the ids of the courier records. Facts without an order id count in both.
    """
    columns = ["id", "order_id", "order_ts", "courier_id", "rate", "sum_delivery", "tip_sum"]
    once = current.where(D.passes_ranges()).withColumn("id", F.lit(0).cast("long"))
    correct = once.select(*columns).unionByName(built.where(F.col("order_id").isNull()).select(*columns))
    ledgers = built.select(*columns, F.lit("built").alias("ledger")).unionByName(correct.withColumn("ledger", F.lit("correct")))
    state = G.with_month_tier(of_known_couriers(G.courier_month_state(ledgers, by=("ledger",)), couriers))
    reward = (G.order_sum(DEFAULT_TIERS) + F.col("tips_total") * F.lit(TIP_SHARE)).cast(MONEY)

    def of(ledger: str, value: Column) -> Column:
        return F.coalesce(F.max(F.when(F.col("ledger") == ledger, value)), F.lit(0))

    sides = ("built", "correct")
    both = state.groupBy(*G.PERIOD).agg(*(of(s, F.col("orders_count")).cast("int").alias(f"{s}_orders") for s in sides),
                                        *(of(s, reward).cast(MONEY).alias(f"{s}_reward") for s in sides))
    return (both.select(*G.PERIOD, "built_orders", "correct_orders", "built_reward", "correct_reward",
                        (F.col("built_reward") - F.col("correct_reward")).cast(MONEY).alias("overpaid")).where("overpaid <> 0"))


def read_payments(wh: Warehouse) -> DataFrame:
    """The payment log."""
    return wh.read(PAYMENTS_TABLE, PAYMENTS)


def pay(wh: Warehouse, settled: DataFrame, through: dt.date) -> None:
    """Add the payments of all settlement days up to ``through`` that follow the last one in the log.

    Earlier payments are never touched, so repeating a day pays nothing twice. Of two runs at the same
    time the second is refused.
    """
    load = wh.begin()
    last = read_payments(load).agg(F.max("payment_date")).first()[0] or ALWAYS
    due = payments_due(settled).where((F.col("payment_date") > F.lit(last)) & (F.col("payment_date") <= F.lit(through)))
    load.append(PAYMENTS_TABLE, due.select(*PAYMENTS.fieldNames()))
    load.commit()
