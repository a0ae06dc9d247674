"""Detail layer: typed delivery facts and the courier and restaurant dimensions.

All steps are declarative DataFrame transforms. Surrogate ids are taken from
the unique ids one level down (the smallest staging id behind a fact, the
smallest staged row behind a dimension row), so they are deterministic, need
no global numbering pass and survive task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions import payloads as P
from settlekit.operators.numbering import dense_ids
from settlekit.schemas import DDS_DELIVERIES, DDS_QUARANTINE, TS
from settlekit.sources.tables import conform

TYPED_KEY = ["order_id", "order_ts", "courier_id", "rate", "sum_raw", "tip_raw"]
CANDIDATE_COLUMNS = ["order_id", "order_ts", "courier_id", "rate", "sum_delivery", "tip_sum"]
FOREIGN_KEY_RULE = "courier_fk"


def range_rules() -> list[tuple[str, Column]]:
    """Value rules of the delivery facts as (name, violated); NULL passes every rule."""
    return [
        ("sum_delivery_check", F.col("sum_delivery") <= 0),
        ("tip_sum_check", F.col("tip_sum") < 0),
        ("rate_check", (F.col("rate") < 0) | (F.col("rate") > 5)),
    ]


# -- typing -----------------------------------------------------------------
def type_payloads(staging: DataFrame, id_col: str = "id", text_col: str = "workflow_value",
                  keep: tuple[str, ...] = (), fields: tuple[str, ...] = ()) -> DataFrame:
    """Every staged row with its typed columns and ``reason`` (NULL when typable).

    Output: staging_id, workflow_value, the typed columns, reason, plus ``keep`` and, as
    text, further top-level ``fields`` of the payload.
    Each step is a separate projection, so every payload is parsed once and
    every field read once. The last step passes the row through a generator,
    which keeps later filters on ``reason`` from being pushed down and
    re-evaluating the parse inside the filter.
    """
    base = ["staging_id", "workflow_value", *keep]
    parsed = staging.select(F.col(id_col).alias("staging_id"), F.col(text_col).alias("workflow_value"),
                            *keep, P.parse(F.col(text_col)).alias("_v"))
    texts = parsed.select(*base, F.col("_v").isNotNull().alias("parsed"),
                          P.is_object(F.col("workflow_value"), F.col("_v")).alias("object"),
                          *P.delivery_field_texts(F.col("_v")),
                          *(P.field_text(F.col("_v"), f).alias(f) for f in fields))
    base += fields
    text_cols = [f"{k}_text" for k in P.DELIVERY_FIELDS]
    values = texts.select(*base, "parsed", "object", *text_cols, *P.delivery_values())
    typed_cols = ["order_id", "order_ts", "courier_id", "rate", "sum_raw", "tip_raw"]
    reasoned = values.select(*base, *typed_cols, P.delivery_reason().alias("reason"))
    return reasoned.select(F.inline(F.array(F.struct(*base, *typed_cols, "reason"))))


def typed_deliveries(staging: DataFrame) -> DataFrame:
    """Staged payloads that type cleanly, one row each, before dedup or rounding."""
    return (type_payloads(staging).where(F.col("reason").isNull())
            .select("staging_id", *TYPED_KEY))


def payload_quarantine(staging: DataFrame) -> DataFrame:
    """Staged payloads that cannot be typed, each with the first reason that applies."""
    return (type_payloads(staging).where(F.col("reason").isNotNull())
            .select("staging_id", "workflow_value", "reason"))


def duplicate_key_payloads(staging: DataFrame) -> DataFrame:
    """Staged objects that repeat a top-level key, with the values that count: the last of each key.

    ``repeated_keys`` names the keys in order, comma-joined. A payload that can't be typed by
    its last values has the reason and no values.
    """
    keys = F.json_object_keys("workflow_value")
    repeated = F.array_sort(F.array_distinct(F.filter(
        keys, lambda k: F.size(F.filter(keys, lambda other: other == k)) > 1)))
    typed = type_payloads(staging).where("workflow_value IS NOT NULL AND coalesce(reason, '') NOT IN ('not_json', 'not_object')")
    return (typed.withColumn("repeated", repeated).where(F.size("repeated") > 0)
            .select("staging_id", F.array_join("repeated", ",").alias("repeated_keys"), "reason",
                    *(F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in TYPED_KEY)))


# -- fact candidates and checks --------------------------------------------
def fact_candidates(typed: DataFrame) -> DataFrame:
    """Typed rows with repeats removed (NULLs equal), then money rounded to cents.

    Rows that only become equal after rounding stay separate. ``fact_id`` is the
    smallest staging id behind the candidate. The group-by runs as a partial
    aggregation before the shuffle, so repeated texts are combined map-side.
    """
    return (typed.groupBy(*TYPED_KEY)
            .agg(F.min("staging_id").alias("fact_id"))
            .select("fact_id", "order_id", "order_ts", "courier_id", "rate",
                    P.round_money(F.col("sum_raw")).alias("sum_delivery"),
                    P.round_money(F.col("tip_raw")).alias("tip_sum")))


def courier_ids(courier_feed: DataFrame) -> DataFrame:
    """Distinct non-NULL ``_id`` values of the courier payloads (the parent keys)."""
    texts = courier_feed.select(F.col("payload").alias("t")).distinct()
    parsed = texts.select("t", P.parse(F.col("t")).alias("_v"))
    return (parsed.select(P.field_text(F.col("_v"), "_id").alias("courier_id"))
            .where(F.col("courier_id").isNotNull()).distinct())


def check_ranges(candidates: DataFrame) -> DataFrame:
    """One row per candidate and failed value rule, labelled ``rule``."""
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in range_rules()]),
        lambda r: r.isNotNull(),
    )
    return (candidates.select(F.explode(failed).alias("rule"), *candidates.columns))


def with_known_courier(candidates: DataFrame, parents: DataFrame) -> DataFrame:
    """Adds ``known``: whether a non-NULL courier_id names a courier record.

    A left join against the distinct parent keys. Adaptive execution broadcasts
    the parent side when its runtime size is under the broadcast threshold and
    otherwise sort-merges, splitting the partition of a heavy courier.
    """
    keys = parents.select("courier_id").withColumn("known", F.lit(True))
    return (candidates.join(keys, "courier_id", "left")
            .withColumn("known", F.col("courier_id").isNull() | F.col("known").isNotNull()))


def with_unknown_courier(candidates: DataFrame, unknown: DataFrame) -> DataFrame:
    """Adds ``known`` as ``with_known_courier`` does, from the distinct courier ids that have no record."""
    keys = unknown.select("courier_id", F.lit(True).alias("unknown"))
    return candidates.join(keys, "courier_id", "left").withColumn("known", F.col("unknown").isNull())


def check_foreign_key(candidates: DataFrame, parents: DataFrame) -> DataFrame:
    """Candidates whose non-NULL courier_id equals no courier record id."""
    return (candidates.where(F.col("courier_id").isNotNull())
            .join(parents.select("courier_id"), "courier_id", "left_anti"))


def passes_ranges() -> Column:
    ok = F.lit(True)
    for _, cond in range_rules():
        ok = ok & ~F.coalesce(cond, F.lit(False))
    return ok


def facts_from_candidates(checked: DataFrame) -> DataFrame:
    """Fact rows in the dds.deliveries layout, from candidates with ``known``."""
    return (checked.where(passes_ranges() & F.col("known"))
            .select(F.col("fact_id").alias("id"), "order_id", "order_ts",
                    F.lit(None).cast("string").alias("delivery_id"),
                    F.lit(None).cast(TS).alias("delivery_ts"),
                    "courier_id", "rate", "sum_delivery", "tip_sum"))


def rule_violations(checked: DataFrame) -> DataFrame:
    """Candidate rows failing a value rule or the courier key, in the quarantine layout."""
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in range_rules()],
                F.when(~F.col("known"), F.lit(FOREIGN_KEY_RULE))),
        lambda r: r.isNotNull(),
    )
    rows = checked.select(F.explode(failed).alias("reason"), "fact_id", *CANDIDATE_COLUMNS,
                          *([c for c in ("from_date", "to_date") if c in checked.columns]))
    return _quarantine_layout(rows.withColumnRenamed("fact_id", "staging_id"))


def untypable(typed_all: DataFrame) -> DataFrame:
    """Untypable payloads in the quarantine layout."""
    return _quarantine_layout(typed_all.where(F.col("reason").isNotNull()))


def _quarantine_layout(df: DataFrame) -> DataFrame:
    return conform(df, DDS_QUARANTINE)


def cascade_delete(facts: DataFrame, deleted: DataFrame) -> DataFrame:
    """Facts without the deleted couriers' rows; facts with a NULL courier always stay."""
    gone = deleted.select("courier_id").where(F.col("courier_id").isNotNull()).distinct()
    return facts.join(gone, "courier_id", "left_anti").select(*DDS_DELIVERIES.fieldNames())


# -- dimensions -------------------------------------------------------------
def parse_records(df: DataFrame, text_col: str, keep: tuple[str, ...] = (),
                  fail_on_non_object: bool = True) -> DataFrame:
    """Dimension payloads as (record_id, name) plus ``keep`` columns.

    With ``fail_on_non_object`` a payload that is not a JSON object stops the
    job with an error, since the load cannot read it; otherwise it is skipped.
    """
    parsed = df.select(F.col(text_col).alias("_t"), *keep, P.parse(F.col(text_col)).alias("_v"))
    rows = parsed.select("_t", *keep, *P.id_and_name(F.col("_t"), F.col("_v")))
    if fail_on_non_object:
        guard = F.when(~F.col("is_object"),
                       F.raise_error(F.concat(F.lit("dimension payload is not a JSON object: "),
                                              F.substring("_t", 1, 200))))
        rows = rows.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
    else:
        rows = rows.where(F.col("is_object"))
    return rows.select(*keep, "record_id", "name")


def courier_records(staged_couriers: DataFrame) -> DataFrame:
    """The courier id and name in every staged courier text, with the text's ``staging_id``."""
    return (parse_records(staged_couriers.withColumnRenamed("id", "staging_id"), "workflow_value", keep=("staging_id",))
            .select("staging_id", F.col("record_id").alias("courier_id"), F.col("name").alias("couriers_name")))


def restaurant_records(staged_restaurants: DataFrame) -> DataFrame:
    """The restaurant name in every staged restaurant text, with the text's ``staging_id``."""
    return (parse_records(staged_restaurants.withColumnRenamed("id", "staging_id"), "workflow_value", keep=("staging_id",))
            .select("staging_id", F.col("name").alias("rest_name")))


def courier_pairs(staged_couriers: DataFrame) -> DataFrame:
    """Distinct (courier_id, couriers_name) pairs of the staged courier records."""
    return (parse_records(staged_couriers, "workflow_value")
            .select(F.col("record_id").alias("courier_id"), F.col("name").alias("couriers_name"))
            .distinct())


def courier_key_violations(pairs: DataFrame) -> DataFrame:
    """Courier ids (NULL as one row) that are NULL or carry two or more pairs."""
    return (pairs.groupBy("courier_id").agg(F.count(F.lit(1)).alias("names"))
            .where(F.col("courier_id").isNull() | (F.col("names") > 1)))


def dim_couriers(pairs: DataFrame) -> DataFrame:
    """One row per non-NULL courier id having exactly one (id, name) pair."""
    return (pairs.where(F.col("courier_id").isNotNull())
            .groupBy("courier_id")
            .agg(F.count(F.lit(1)).alias("n"), F.first("couriers_name").alias("couriers_name"))
            .where(F.col("n") == 1)
            .select("courier_id", "couriers_name"))


def dim_restaurants(records: DataFrame) -> DataFrame:
    """Distinct restaurant names (NULL as one row), each with the smallest staged id behind it."""
    return records.groupBy("rest_name").agg(F.min("staging_id").alias("id")).select("id", "rest_name")


def sorted_page(couriers: DataFrame, offset: int = 0, limit: int = 50) -> DataFrame:
    """Rows offset+1 to offset+limit of the courier dimension in ascending id order.

    Every courier gets its exact 1-based position from a distributed dense
    numbering, so a deep page costs the same as the first one and no task holds
    more than its range of ids.
    """
    if offset < 0 or limit <= 0:
        raise ValueError("offset must be >= 0 and limit > 0")
    numbered = dense_ids(couriers, ["courier_id"], name="position")
    return (numbered.where((F.col("position") > offset) & (F.col("position") <= offset + limit))
            .select("position", "courier_id", "couriers_name"))


# Courier pairs, key violations and the dimension stated as SQL over the raw polls.
COURIER_PAIRS_SQL = """
SELECT DISTINCT json_extract_string(payload, '$._id') AS courier_id,
                json_extract_string(payload, '$.name') AS couriers_name
FROM (SELECT DISTINCT payload FROM courier_feed)
"""

COURIER_KEY_VIOLATIONS_SQL = f"""
SELECT courier_id, count(*) AS names FROM ({COURIER_PAIRS_SQL})
GROUP BY courier_id HAVING courier_id IS NULL OR count(*) > 1
"""

DIM_COURIERS_SQL = f"""
SELECT courier_id, min(couriers_name) AS couriers_name FROM ({COURIER_PAIRS_SQL})
WHERE courier_id IS NOT NULL GROUP BY courier_id HAVING count(*) = 1
"""


def facts_cte_sql(staging: str = "delivery_staging") -> str:
    """CTEs candidates, parents and facts over a staging table or CTE named ``staging``."""
    from settlekit.functions.payloads import typed_payloads_sql
    typed = typed_payloads_sql(staging, "id", "workflow_value", ("from_date", "to_date"))
    return f"""
typed_all AS ({typed}),
candidates AS (
    SELECT min(staging_id) AS fact_id, min((from_date, to_date)) AS w, order_id, order_ts,
           courier_id, rate,
           CAST(round(sum_raw, 2) AS DECIMAL(14,2)) AS sum_delivery,
           CAST(round(tip_raw, 2) AS DECIMAL(14,2)) AS tip_sum
    FROM typed_all WHERE reason IS NULL
    GROUP BY order_id, order_ts, courier_id, rate, sum_raw, tip_raw),
parents AS (
    SELECT DISTINCT courier_id FROM (
        SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                    THEN json_extract_string(payload, '$._id') END AS courier_id
        FROM courier_feed)
    WHERE courier_id IS NOT NULL),
facts AS (
    SELECT fact_id AS id, order_id, order_ts, CAST(NULL AS VARCHAR) AS delivery_id,
           CAST(NULL AS TIMESTAMP) AS delivery_ts, courier_id, rate, sum_delivery, tip_sum
    FROM candidates c
    WHERE coalesce(sum_delivery > 0, true) AND coalesce(tip_sum >= 0, true)
      AND coalesce(rate BETWEEN 0 AND 5, true)
      AND (courier_id IS NULL OR courier_id IN (SELECT courier_id FROM parents)))"""


# The detail load and its checks stated as SQL over the raw tables, for cross-checking.
FACTS_CTE_SQL = facts_cte_sql()

FACT_DELIVERIES_SQL = f"WITH {FACTS_CTE_SQL} SELECT * FROM facts"

CHECK_RANGES_SQL = f"""
WITH {FACTS_CTE_SQL}
SELECT 'sum_delivery_check' AS rule, order_id, order_ts, courier_id, rate, sum_delivery, tip_sum
FROM candidates WHERE sum_delivery <= 0
UNION ALL
SELECT 'tip_sum_check', order_id, order_ts, courier_id, rate, sum_delivery, tip_sum
FROM candidates WHERE tip_sum < 0
UNION ALL
SELECT 'rate_check', order_id, order_ts, courier_id, rate, sum_delivery, tip_sum
FROM candidates WHERE rate < 0 OR rate > 5
"""

CHECK_FOREIGN_KEY_SQL = f"""
WITH {FACTS_CTE_SQL}
SELECT order_id, order_ts, courier_id, rate, sum_delivery, tip_sum FROM candidates
WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM parents)
"""
