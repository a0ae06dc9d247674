"""Courier tiers, per-delivery payouts and the monthly payout ledger.

The ledger is computed from an additive per courier-month state. Besides the
counts and sums, the state holds, for every tier, the sum of the payouts the
month's deliveries would receive under that tier. The tier itself depends on
the courier's all-time rating, which is only known after every month has
been seen; with one payout sum per tier it is picked afterwards, so the
facts are aggregated in a single shuffle (with map-side partial aggregation,
which also absorbs a courier holding a large share of all deliveries), and
are never joined back to the tiers. The state is additive, so new facts are
folded in by summing, which the streaming refresh uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.tiers import (
    DEFAULT_TIERS,
    PROCESSING_FEE_RATE,
    TIP_SHARE,
    UNMATCHED_MINIMUM,
    Tier,
    exact_mean_3,
    minimum_of,
    payout,
    pick,
    rate_of,
    tier_index,
)
from settlekit.schemas import LEDGER, MONEY

PERIOD = ["courier_id", "settlement_year", "settlement_month"]


def with_period(facts: DataFrame) -> DataFrame:
    """Adds settlement_year and settlement_month, the calendar month of order_ts."""
    return (facts.withColumn("settlement_year", F.year("order_ts"))
            .withColumn("settlement_month", F.month("order_ts")))


def pay_columns(tiers: tuple[Tier, ...]) -> list[str]:
    return [f"pay_{i}" for i in range(len(tiers))]


def courier_month_state(facts: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS, by: tuple[str, ...] = ()) -> DataFrame:
    """Additive aggregate of the facts per (courier_id, settlement_year, settlement_month) and the columns ``by``."""
    amount = F.col("sum_delivery")
    pays = [F.sum(payout(amount, F.lit(t.rate), F.lit(t.minimum))).alias(f"pay_{i}")
            for i, t in enumerate(tiers)]
    return (with_period(facts).groupBy(*PERIOD, *by).agg(
        F.min("id").alias("first_fact_id"),
        F.max("id").alias("last_fact_id"),
        F.count(F.lit(1)).alias("facts"),
        F.count("order_id").alias("orders_count"),
        F.sum("sum_delivery").alias("orders_total"),
        F.sum("tip_sum").alias("tips_total"),
        F.sum(F.col("rate").cast("long")).alias("rating_sum"),
        F.count("rate").alias("rating_count"),
        *pays,
    ))


def merge_states(*states: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Sum courier-month states; sums stay NULL only where every part is NULL."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy(*PERIOD).agg(
        F.min("first_fact_id").alias("first_fact_id"),
        F.max("last_fact_id").alias("last_fact_id"),
        F.sum("facts").alias("facts"),
        F.sum("orders_count").alias("orders_count"),
        F.sum("orders_total").alias("orders_total"),
        F.sum("tips_total").alias("tips_total"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_count").alias("rating_count"),
        *[F.sum(c).alias(c) for c in pay_columns(tiers)],
    )


def _with_tiers(state: DataFrame, scope: str, tiers: tuple[Tier, ...]) -> DataFrame:
    """Adds ``tier``: from the courier's all-time ratings, or the month's own."""
    if scope == "all_time":
        courier = Window.partitionBy("courier_id")
        rs = F.sum("rating_sum").over(courier)
        rc = F.sum("rating_count").over(courier)
    elif scope == "month":
        rs, rc = F.col("rating_sum"), F.col("rating_count")
    else:
        raise ValueError(f"rating scope must be 'all_time' or 'month', not {scope!r}")
    return state.withColumn("tier", tier_index(F.coalesce(rs, F.lit(0)), rc, tiers))


def with_month_tier(state: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Adds ``tier``, from the ratings of each row's own month."""
    return _with_tiers(state, "month", tiers)


def order_sum(tiers: tuple[Tier, ...]) -> Column:
    """Exact payout sum of a state row under its tier; a NULL courier gets the fallback minimum."""
    chosen = pick(F.col("tier"), [F.col(c) for c in pay_columns(tiers)], tiers)
    return (F.when(F.col("courier_id").isNull(),
                   F.col("facts") * F.lit(UNMATCHED_MINIMUM)).otherwise(chosen))


def ledger_from_state(state: DataFrame, couriers: DataFrame, scope: str = "all_time",
                      tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Ledger rows, one per courier-month of the state, in the cdm layout.

    ``couriers`` is the courier dimension (courier_id, couriers_name). Each
    measure is computed exactly and rounded once, half away from zero.
    """
    tiered = _with_tiers(state, scope, tiers)
    measures = tiered.select(
        F.col("first_fact_id").alias("id"), *PERIOD,
        F.col("orders_count").cast("int").alias("orders_count"),
        F.col("orders_total").cast(MONEY).alias("orders_total_sum"),
        exact_mean_3(F.col("rating_sum"), F.col("rating_count")).alias("rate_avg"),
        (F.col("orders_total") * F.lit(PROCESSING_FEE_RATE)).cast(MONEY).alias("order_processing_fee"),
        order_sum(tiers).alias("_order_sum"),
        F.col("tips_total").cast(MONEY).alias("courier_tips_sum"),
        F.col("tips_total").alias("_tips"),
    )
    out = measures.select(
        "*",
        F.col("_order_sum").cast(MONEY).alias("courier_order_sum"),
        (F.col("_order_sum") + F.col("_tips") * F.lit(TIP_SHARE)).cast(MONEY).alias("courier_reward_sum"),
    )
    names = couriers.select("courier_id", F.col("couriers_name").alias("courier_name"))
    return out.join(names, "courier_id", "left").select(*LEDGER.fieldNames())


def courier_ledger(facts: DataFrame, couriers: DataFrame, scope: str = "all_time",
                   tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Monthly payout ledger per courier from the delivery facts."""
    return ledger_from_state(courier_month_state(facts, tiers), couriers, scope, tiers)


def courier_tiers(facts: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Per non-NULL courier: rating count and sum over all facts, and the rate and minimum."""
    agg = (facts.where(F.col("courier_id").isNotNull()).groupBy("courier_id")
           .agg(F.count("rate").alias("rating_count"),
                F.sum(F.col("rate").cast("long")).alias("rating_sum")))
    idx = tier_index(F.coalesce(F.col("rating_sum"), F.lit(0)), F.col("rating_count"), tiers)
    return agg.select("courier_id", "rating_count", "rating_sum",
                      rate_of(idx, tiers).alias("rate_coef"),
                      minimum_of(idx, tiers).alias("minimum_payout"))


def monthly_courier_tiers(facts: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Per non-NULL courier and settlement month: the month's ratings, rate and minimum."""
    agg = (with_period(facts.where(F.col("courier_id").isNotNull())).groupBy(*PERIOD)
           .agg(F.count("rate").alias("rating_count"),
                F.sum(F.col("rate").cast("long")).alias("rating_sum")))
    idx = tier_index(F.coalesce(F.col("rating_sum"), F.lit(0)), F.col("rating_count"), tiers)
    return agg.select(*PERIOD, "rating_count", "rating_sum",
                      rate_of(idx, tiers).alias("rate_coef"),
                      minimum_of(idx, tiers).alias("minimum_payout"))


def delivery_payouts(facts: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Per fact: the courier's rate and the payout, the larger of amount x rate and the minimum.

    The per-courier tiers are joined back on courier_id; adaptive execution
    broadcasts them when small and otherwise splits a heavy courier's partition.
    """
    t = courier_tiers(facts, tiers).select("courier_id", "rate_coef", "minimum_payout")
    joined = with_period(facts).join(t, "courier_id", "left")
    minimum = F.coalesce(F.col("minimum_payout"), F.lit(UNMATCHED_MINIMUM).cast(MONEY))
    return joined.select(
        F.col("id").alias("fact_id"), "order_id", "courier_id", "settlement_year", "settlement_month",
        "sum_delivery", "rate_coef",
        payout(F.col("sum_delivery"), F.col("rate_coef"), minimum).alias("payout"),
        minimum.alias("minimum_payout"),
    )


def tier_scope_differences(facts: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Courier-months whose all-time tier differs from the month's own, with both payout sums."""
    state = courier_month_state(facts.where(F.col("courier_id").isNotNull()), tiers)
    courier = Window.partitionBy("courier_id")
    all_idx = tier_index(F.coalesce(F.sum("rating_sum").over(courier), F.lit(0)),
                         F.sum("rating_count").over(courier), tiers)
    month_idx = tier_index(F.coalesce(F.col("rating_sum"), F.lit(0)), F.col("rating_count"), tiers)
    pays = [F.col(c) for c in pay_columns(tiers)]
    both = state.select(*PERIOD, all_idx.alias("a"), month_idx.alias("m"), *pay_columns(tiers))
    return (both.where(F.col("a") != F.col("m")).select(
        *PERIOD,
        rate_of(F.col("a"), tiers).alias("all_time_rate"),
        rate_of(F.col("m"), tiers).alias("month_rate"),
        pick(F.col("a"), pays, tiers).cast(MONEY).alias("all_time_order_sum"),
        pick(F.col("m"), pays, tiers).cast(MONEY).alias("month_order_sum"),
    ))


def minimum_payout_share(payouts: DataFrame) -> DataFrame:
    """Per settlement month and rate: deliveries, those paid the minimum, and their share."""
    rows = payouts.where(F.col("courier_id").isNotNull())
    at_min = F.col("payout") == F.col("minimum_payout")
    return (rows.groupBy("settlement_year", "settlement_month", "rate_coef")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count(F.when(at_min, F.lit(1))).alias("at_minimum"))
            .withColumn("share", F.col("at_minimum") / F.col("deliveries")))


def monthly_settlement_totals(ledger: DataFrame) -> DataFrame:
    """Company-wide sums of the stored ledger columns per settlement month."""
    sums = ["orders_total_sum", "order_processing_fee", "courier_order_sum",
            "courier_tips_sum", "courier_reward_sum"]
    return (ledger.groupBy("settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("couriers"),
        F.sum(F.col("orders_count").cast("long")).alias("orders_count"),
        *[F.sum(c).cast("decimal(24,2)").alias(c) for c in sums],
    ))


def settlement_date(year: Column, month: Column) -> Column:
    """The 10th day of the month after the settlement month."""
    return F.date_add(F.add_months(F.make_date(year, month, F.lit(1)), 1), 9)


def with_settlement_date(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("settlement_date",
                             settlement_date(F.col("settlement_year"), F.col("settlement_month")))



def ledger_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Courier-months whose ledger differs between two ledgers, NULL equal to NULL."""
    measures = ["orders_count", "orders_total_sum", "rate_avg", "courier_order_sum",
                "courier_tips_sum", "courier_reward_sum"]
    b = before.select(*PERIOD, *measures).withColumn("_b", F.lit(True))
    a = after.select(*PERIOD, *[F.col(m).alias(f"a_{m}") for m in measures]).withColumn("_a", F.lit(True))
    joined = b.join(a, [b[k].eqNullSafe(a[k]) for k in PERIOD], "full")
    same = F.lit(True)
    for m in measures:
        same = same & b[m].eqNullSafe(a[f"a_{m}"])
    change = (F.when(b["_b"].isNull(), "new").when(a["_a"].isNull(), "gone")
              .when(~same, "changed"))
    return (joined.select(*[F.coalesce(b[k], a[k]).alias(k) for k in PERIOD],
                          change.alias("change"),
                          b["orders_count"].alias("before_orders"),
                          a["a_orders_count"].alias("after_orders"),
                          b["courier_reward_sum"].alias("before_reward"),
                          a["a_courier_reward_sum"].alias("after_reward"))
            .where(F.col("change").isNotNull()))


def _tier_case(s: str, n: str, what: str) -> str:
    rates = ("0.05", "0.07", "0.08", "0.10")
    minimums = ("100", "150", "175", "200")
    values = rates if what == "rate" else minimums
    return (f"CASE WHEN coalesce({n}, 0) = 0 THEN {values[3]} "
            f"WHEN {s} < 4 * {n} THEN {values[0]} WHEN 2 * {s} < 9 * {n} THEN {values[1]} "
            f"WHEN 10 * {s} < 49 * {n} THEN {values[2]} ELSE {values[3]} END")


def ledger_sql(scope: str, prelude: str = "", staging: str = "delivery_staging") -> str:
    """The ledger as SQL; ``prelude`` may define CTEs, such as ``staging``, that come first."""
    from settlekit.operators.detail import DIM_COURIERS_SQL, facts_cte_sql
    basis = ("PARTITION BY courier_id" if scope == "all_time"
             else "PARTITION BY courier_id, settlement_year, settlement_month")
    return f"""
WITH {prelude}{facts_cte_sql(staging)},
names AS ({DIM_COURIERS_SQL}),
periods AS (
    SELECT *, CAST(year(order_ts) AS INTEGER) AS settlement_year,
           CAST(month(order_ts) AS INTEGER) AS settlement_month FROM facts),
rated AS (
    SELECT *, sum(rate) OVER ({basis}) AS rs, count(rate) OVER ({basis}) AS rc FROM periods),
paid AS (
    SELECT *, CASE WHEN courier_id IS NULL THEN CAST(200 AS DECIMAL(18,4))
              ELSE greatest(sum_delivery * ({_tier_case('rs', 'rc', 'rate')}),
                            {_tier_case('rs', 'rc', 'minimum')}) END AS payout
    FROM rated),
g AS (
    SELECT courier_id, settlement_year, settlement_month, min(id) AS id,
           count(order_id) AS orders, sum(sum_delivery) AS total, sum(tip_sum) AS tips,
           sum(rate) AS s, count(rate) AS n, sum(payout) AS pay
    FROM paid GROUP BY courier_id, settlement_year, settlement_month)
SELECT g.id, g.courier_id, names.couriers_name AS courier_name, settlement_year, settlement_month,
       CAST(orders AS INTEGER) AS orders_count, CAST(total AS DECIMAL(14,2)) AS orders_total_sum,
       CASE WHEN n > 0 THEN CAST(CAST((2000 * s + n) // (2 * n) AS DECIMAL(18,0)) * 0.001 AS DECIMAL(14,3)) END
           AS rate_avg,
       CAST(round(total * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(round(pay, 2) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(round(pay + tips * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM g LEFT JOIN names ON g.courier_id = names.courier_id
"""


# The ledgers stated as SQL over the raw tables, for cross-checking.
COURIER_LEDGER_SQL = ledger_sql("all_time")
COURIER_LEDGER_MONTHLY_SQL = ledger_sql("month")


def _tier_sql(scope_partition: str, select: str, where: str = "") -> str:
    from settlekit.operators.detail import FACTS_CTE_SQL
    return f"""
WITH {FACTS_CTE_SQL},
periods AS (
    SELECT *, CAST(year(order_ts) AS INTEGER) AS settlement_year,
           CAST(month(order_ts) AS INTEGER) AS settlement_month FROM facts),
rated AS (
    SELECT *, sum(rate) OVER (PARTITION BY {scope_partition}) AS rs,
           count(rate) OVER (PARTITION BY {scope_partition}) AS rc FROM periods),
tiered AS (
    SELECT *, CAST({_tier_case('rs', 'rc', 'rate')} AS DECIMAL(3,2)) AS rate_coef,
           CAST({_tier_case('rs', 'rc', 'minimum')} AS DECIMAL(14,2)) AS minimum_payout
    FROM rated),
payouts AS (
    SELECT id AS fact_id, courier_id, settlement_year, settlement_month, sum_delivery,
           CASE WHEN courier_id IS NOT NULL THEN rate_coef END AS rate_coef,
           CASE WHEN courier_id IS NULL THEN CAST(200 AS DECIMAL(18,4))
                ELSE CAST(greatest(sum_delivery * rate_coef, minimum_payout) AS DECIMAL(18,4)) END
               AS payout,
           CASE WHEN courier_id IS NULL THEN 200 ELSE minimum_payout END AS minimum_payout
    FROM tiered)
{select} {where}
"""


# Tiers, payouts and their summaries stated as SQL over the raw tables, for cross-checking.
COURIER_TIERS_SQL = _tier_sql("courier_id", """
SELECT courier_id, count(rate) AS rating_count, CAST(sum(rate) AS BIGINT) AS rating_sum,
       any_value(rate_coef) AS rate_coef, any_value(minimum_payout) AS minimum_payout
FROM tiered WHERE courier_id IS NOT NULL GROUP BY courier_id""")

MONTHLY_COURIER_TIERS_SQL = _tier_sql("courier_id, settlement_year, settlement_month", """
SELECT courier_id, settlement_year, settlement_month, count(rate) AS rating_count,
       CAST(sum(rate) AS BIGINT) AS rating_sum, any_value(rate_coef) AS rate_coef,
       any_value(minimum_payout) AS minimum_payout
FROM tiered WHERE courier_id IS NOT NULL
GROUP BY courier_id, settlement_year, settlement_month""")

DELIVERY_PAYOUTS_SQL = _tier_sql("courier_id", """
SELECT fact_id, courier_id, settlement_year, settlement_month, sum_delivery, rate_coef, payout
FROM payouts""")

MINIMUM_PAYOUT_SHARE_SQL = _tier_sql("courier_id", """
SELECT settlement_year, settlement_month, rate_coef, count(*) AS deliveries,
       count(*) FILTER (WHERE payout = minimum_payout) AS at_minimum,
       count(*) FILTER (WHERE payout = minimum_payout) / count(*) AS share
FROM payouts WHERE courier_id IS NOT NULL
GROUP BY settlement_year, settlement_month, rate_coef""")

MONTHLY_SETTLEMENT_TOTALS_SQL = f"""
WITH ledger AS ({COURIER_LEDGER_SQL})
SELECT settlement_year, settlement_month, count(*) AS couriers,
       CAST(sum(orders_count) AS BIGINT) AS orders_count,
       CAST(sum(orders_total_sum) AS DECIMAL(24,2)) AS orders_total_sum,
       CAST(sum(order_processing_fee) AS DECIMAL(24,2)) AS order_processing_fee,
       CAST(sum(courier_order_sum) AS DECIMAL(24,2)) AS courier_order_sum,
       CAST(sum(courier_tips_sum) AS DECIMAL(24,2)) AS courier_tips_sum,
       CAST(sum(courier_reward_sum) AS DECIMAL(24,2)) AS courier_reward_sum
FROM ledger GROUP BY settlement_year, settlement_month
"""

TIER_SCOPE_DIFFERENCES_SQL = f"""
WITH a AS ({COURIER_LEDGER_SQL}), m AS ({COURIER_LEDGER_MONTHLY_SQL}),
t AS ({COURIER_TIERS_SQL}), mt AS ({MONTHLY_COURIER_TIERS_SQL})
SELECT a.courier_id, a.settlement_year, a.settlement_month, t.rate_coef AS all_time_rate,
       coalesce(mt.rate_coef, CAST(0.10 AS DECIMAL(3,2))) AS month_rate,
       a.courier_order_sum AS all_time_order_sum, m.courier_order_sum AS month_order_sum
FROM a
JOIN t ON a.courier_id = t.courier_id
JOIN m ON a.courier_id = m.courier_id
      AND a.settlement_year IS NOT DISTINCT FROM m.settlement_year
      AND a.settlement_month IS NOT DISTINCT FROM m.settlement_month
LEFT JOIN mt ON a.courier_id = mt.courier_id
      AND a.settlement_year IS NOT DISTINCT FROM mt.settlement_year
      AND a.settlement_month IS NOT DISTINCT FROM mt.settlement_month
WHERE t.rate_coef <> coalesce(mt.rate_coef, CAST(0.10 AS DECIMAL(3,2)))
"""


def top_couriers_by_month(facts: DataFrame, ledger: DataFrame, k: int = 5,
                          buckets: int = 64) -> DataFrame:
    """Per settlement month, the ``k`` couriers with the most deliveries and their share.

    A report of how concentrated the month's work is, for example on a fleet account. The
    facts are aggregated per courier-month first. The ranking is exact but never puts a whole
    month in one task: couriers are spread over ``buckets`` by a hash of their id, the top
    ``k`` of each (month, bucket) are kept, and only those ``k * buckets`` rows per month are
    ranked again. Ties are broken by courier id; NULL couriers and the NULL period are left out.
    """
    month = ["settlement_year", "settlement_month"]
    order = [F.desc("deliveries"), F.col("courier_id")]
    per = (with_period(facts.where(F.col("courier_id").isNotNull() & F.col("order_ts").isNotNull()))
           .groupBy("courier_id", *month).agg(F.count(F.lit(1)).alias("deliveries")))
    bucketed = per.withColumn("_b", F.pmod(F.xxhash64("courier_id"), F.lit(buckets)))
    local = (bucketed.withColumn("_r", F.row_number().over(
                Window.partitionBy(*month, "_b").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_b"))
    ranked = (local.withColumn("rank", F.row_number().over(Window.partitionBy(*month).orderBy(*order)))
              .where(F.col("rank") <= k))
    totals = per.groupBy(*month).agg(F.sum("deliveries").alias("month_deliveries"))
    paid = ledger.select("courier_id", *month, "courier_name", "courier_order_sum")
    return (ranked.join(totals, month).join(paid, ["courier_id", *month], "left")
            .select(*month, F.col("rank").cast("int").alias("rank"), "courier_id", "courier_name",
                    "deliveries", (F.col("deliveries") / F.col("month_deliveries")).alias("share"),
                    "courier_order_sum"))


def top_couriers_by_month_sql(facts_cte: str, ledger_sql: str, k: int = 5) -> str:
    """The report stated as SQL, given a facts CTE list and a ledger query."""
    return f"""
WITH {facts_cte},
per AS (
    SELECT courier_id, CAST(year(order_ts) AS INTEGER) AS settlement_year,
           CAST(month(order_ts) AS INTEGER) AS settlement_month, count(*) AS deliveries
    FROM facts WHERE courier_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY 1, 2, 3),
r AS (
    SELECT *, sum(deliveries) OVER (PARTITION BY settlement_year, settlement_month) AS md,
           row_number() OVER (PARTITION BY settlement_year, settlement_month
                              ORDER BY deliveries DESC, courier_id) AS rank
    FROM per),
l AS ({ledger_sql})
SELECT r.settlement_year, r.settlement_month, CAST(rank AS INTEGER) AS rank, r.courier_id,
       l.courier_name, deliveries, deliveries / md AS share, l.courier_order_sum
FROM r LEFT JOIN l ON r.courier_id = l.courier_id AND r.settlement_year = l.settlement_year
    AND r.settlement_month = l.settlement_month
WHERE rank <= {k}
"""
