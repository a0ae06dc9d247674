"""SQL statements of what some jobs return, over the raw tables as views named after them.

They restate the jobs' rules in plain SQL so that another engine (DuckDB) can cross-check the
results. Jobs whose ids are open, or whose typing rules do not fit plain SQL, have none.
"""
from settlekit.functions.serialize import COURIER_RECORD_TEXT_SQL
from settlekit.functions.payloads import PAYLOAD_QUARANTINE_SQL, TYPED_DELIVERIES_SQL
from settlekit.operators.detail import (
    CHECK_FOREIGN_KEY_SQL,
    CHECK_RANGES_SQL,
    COURIER_KEY_VIOLATIONS_SQL,
    DIM_COURIERS_SQL,
    FACT_DELIVERIES_SQL,
    facts_cte_sql,
)
from settlekit.operators.ledger import (
    COURIER_LEDGER_MONTHLY_SQL,
    COURIER_LEDGER_SQL,
    COURIER_TIERS_SQL,
    DELIVERY_PAYOUTS_SQL,
    MINIMUM_PAYOUT_SHARE_SQL,
    MONTHLY_COURIER_TIERS_SQL,
    MONTHLY_SETTLEMENT_TOTALS_SQL,
    TIER_SCOPE_DIFFERENCES_SQL,
    ledger_sql,
    top_couriers_by_month_sql,
)
from settlekit.operators.landing import NEW_PAYLOADS_SQL, STAGING_KEY_VIOLATIONS_SQL
from settlekit.plans.courier_versions import COURIER_VERSIONS_SQL
from settlekit.sources.documents import ORDER_WINDOW_COUNT_SQL, ORDERS_IN_WINDOW_SQL



# -- warehouse loads --------------------------------------------------------------
def first_fetch_sql(feed: str, extra: str = "") -> str:
    return f"""
SELECT payload, polled_at AS first_polled_at, fetch_id AS first_fetch_id{extra}
FROM (SELECT *, row_number() OVER (PARTITION BY payload ORDER BY polled_at, fetch_id) AS rn
      FROM {feed} WHERE payload IS NOT NULL) WHERE rn = 1
"""


def landed_dimension_sql(feed: str) -> str:
    """A dimension feed landed into an empty staging table, with the ids the landing gives."""
    return f"""
SELECT 1 + first_fetch_id - (SELECT min(fetch_id) FROM {feed}) AS id, payload AS workflow_value
FROM ({first_fetch_sql(feed)})
"""


LANDED_DELIVERIES_SQL = f"""
SELECT id, workflow_value, from_date, to_date FROM delivery_staging
UNION ALL
SELECT coalesce((SELECT max(id) FROM delivery_staging), 0) + 1 + first_fetch_id
           - (SELECT min(fetch_id) FROM delivery_feed) AS id,
       payload AS workflow_value, from_date, to_date
FROM ({NEW_PAYLOADS_SQL})
"""

LANDED_PRELUDE = f"landed AS ({LANDED_DELIVERIES_SQL}),"

DIM_RESTAURANTS_SQL = f"""
WITH s AS ({landed_dimension_sql('restaurant_feed')})
SELECT min(id) AS id, json_extract_string(workflow_value, '$.name') AS rest_name
FROM s GROUP BY json_extract_string(workflow_value, '$.name')
"""

INCREMENTAL_FACT_APPEND_SQL = f"WITH {LANDED_PRELUDE}{facts_cte_sql('landed')} SELECT * FROM facts"

WAREHOUSE_REFRESH_SQL = ledger_sql("all_time", LANDED_PRELUDE, "landed")

LEDGER_CHANGES_AFTER_REFRESH_SQL = f"""
WITH b AS ({COURIER_LEDGER_SQL}), a AS ({WAREHOUSE_REFRESH_SQL}),
j AS (
    SELECT b.*, a.courier_id AS a_cid, a.settlement_year AS a_y, a.settlement_month AS a_m,
           a.orders_count AS a_orders, a.orders_total_sum AS a_total, a.rate_avg AS a_avg,
           a.courier_order_sum AS a_pay, a.courier_tips_sum AS a_tips,
           a.courier_reward_sum AS a_reward, b.id IS NOT NULL AS in_b, a.id IS NOT NULL AS in_a
    FROM b FULL JOIN a ON b.courier_id IS NOT DISTINCT FROM a.courier_id
        AND b.settlement_year IS NOT DISTINCT FROM a.settlement_year
        AND b.settlement_month IS NOT DISTINCT FROM a.settlement_month)
SELECT coalesce(courier_id, a_cid) AS courier_id, coalesce(settlement_year, a_y) AS settlement_year,
       coalesce(settlement_month, a_m) AS settlement_month,
       CASE WHEN NOT in_b THEN 'new' WHEN NOT in_a THEN 'gone' ELSE 'changed' END AS change,
       orders_count AS before_orders, a_orders AS after_orders,
       courier_reward_sum AS before_reward, a_reward AS after_reward
FROM j
WHERE NOT in_b OR NOT in_a
   OR orders_count IS DISTINCT FROM a_orders OR orders_total_sum IS DISTINCT FROM a_total
   OR rate_avg IS DISTINCT FROM a_avg OR courier_order_sum IS DISTINCT FROM a_pay
   OR courier_tips_sum IS DISTINCT FROM a_tips OR courier_reward_sum IS DISTINCT FROM a_reward
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH {LANDED_PRELUDE}{facts_cte_sql('landed')},
bad AS (
    SELECT from_date, to_date, reason FROM typed_all WHERE reason IS NOT NULL
    UNION ALL
    SELECT w[1], w[2], 'sum_delivery_check' FROM candidates WHERE sum_delivery <= 0
    UNION ALL
    SELECT w[1], w[2], 'tip_sum_check' FROM candidates WHERE tip_sum < 0
    UNION ALL
    SELECT w[1], w[2], 'rate_check' FROM candidates WHERE rate < 0 OR rate > 5
    UNION ALL
    SELECT w[1], w[2], 'courier_fk' FROM candidates
    WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM parents))
SELECT from_date, to_date, reason, count(*) AS rows FROM bad GROUP BY from_date, to_date, reason
"""

CASCADE_DELETE_SQL = f"""
WITH {facts_cte_sql()}
SELECT * FROM facts
WHERE courier_id IS NULL OR courier_id NOT IN (
    SELECT courier_id FROM ({COURIER_KEY_VIOLATIONS_SQL}) WHERE courier_id IS NOT NULL)
"""

SORTED_PAGE_SQL = f"""
SELECT row_number() OVER (ORDER BY courier_id) AS position, courier_id, couriers_name
FROM ({DIM_COURIERS_SQL}) ORDER BY courier_id LIMIT 50
"""


def _settled(where: str) -> str:
    return f"""
WITH m AS ({COURIER_LEDGER_MONTHLY_SQL})
SELECT *, CAST(make_date(settlement_year, settlement_month, 1) + INTERVAL 1 MONTH
               + INTERVAL 9 DAY AS DATE) AS settlement_date
FROM m WHERE {where}
"""


SETTLEMENT_RUN_SQL = _settled(
    "(settlement_year, settlement_month) = (SELECT (year(max(from_date)), month(max(from_date))) FROM delivery_staging)")

SETTLEMENT_BACKFILL_SQL = _settled("settlement_year IS NOT NULL")


ORACLE_SQL: dict[str, str] = {
    "new_payloads": NEW_PAYLOADS_SQL,
    "check_staging_keys": STAGING_KEY_VIOLATIONS_SQL,
    "order_window_count": ORDER_WINDOW_COUNT_SQL,
    "orders_in_window": ORDERS_IN_WINDOW_SQL,
    "check_unique": COURIER_KEY_VIOLATIONS_SQL,
    "dim_couriers": DIM_COURIERS_SQL,
    "courier_versions": COURIER_VERSIONS_SQL,
    "typed_deliveries": TYPED_DELIVERIES_SQL,
    "payload_quarantine": PAYLOAD_QUARANTINE_SQL,
    "fact_deliveries": FACT_DELIVERIES_SQL,
    "check_ranges": CHECK_RANGES_SQL,
    "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
    "courier_ledger": COURIER_LEDGER_SQL,
    "courier_ledger_monthly": COURIER_LEDGER_MONTHLY_SQL,
    "courier_tiers": COURIER_TIERS_SQL,
    "monthly_courier_tiers": MONTHLY_COURIER_TIERS_SQL,
    "delivery_payouts": DELIVERY_PAYOUTS_SQL,
    "minimum_payout_share": MINIMUM_PAYOUT_SHARE_SQL,
    "monthly_settlement_totals": MONTHLY_SETTLEMENT_TOTALS_SQL,
    "tier_scope_differences": TIER_SCOPE_DIFFERENCES_SQL,
    "land_courier_feed": landed_dimension_sql("courier_feed"),
    "land_restaurant_feed": landed_dimension_sql("restaurant_feed"),
    "land_delivery_feed": LANDED_DELIVERIES_SQL,
    "dim_restaurants": DIM_RESTAURANTS_SQL,
    "incremental_fact_append": INCREMENTAL_FACT_APPEND_SQL,
    "warehouse_refresh": WAREHOUSE_REFRESH_SQL,
    "ledger_changes_after_refresh": LEDGER_CHANGES_AFTER_REFRESH_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "cascade_delete": CASCADE_DELETE_SQL,
    "sorted_page": SORTED_PAGE_SQL,
    "settlement_run": SETTLEMENT_RUN_SQL,
    "settlement_backfill": SETTLEMENT_BACKFILL_SQL,
    "json_serialize": COURIER_RECORD_TEXT_SQL,
    "top_couriers_by_month": top_couriers_by_month_sql(facts_cte_sql(), COURIER_LEDGER_SQL),
}
