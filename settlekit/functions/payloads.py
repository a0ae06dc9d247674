"""Column expressions that read staged JSON payload texts.

Each text is parsed once into a VARIANT, which keeps JSON numbers as exact
decimals, so amounts such as ``3478.562`` are never passed through a double.
Fields are then read by name; a missing key and a JSON null both give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.schemas import RAW_DECIMAL

# An order time is read from its first 19 characters in this form; a trailing
# fraction of a second is ignored.
ORDER_TS_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Amounts are stored as numeric(14,2): at most 12 digits before the point.
MONEY_LIMIT = 10 ** 12

# Reasons a staged delivery payload cannot be typed, in the order they are tested.
QUARANTINE_REASONS = ("not_json", "not_object", "bad_order_ts", "bad_rate", "bad_sum", "bad_tip_sum")


def parse(text: Column) -> Column:
    """The text as a VARIANT, or NULL when it is not exactly one valid JSON value.

    The parser stops after the first value, so the text is read as the only element of an array.
    Only a text with a ``]`` of its own could close that array early; it is tried inside an object too.
    """
    elements = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    closed_late = ~F.contains(text, F.lit("]")) | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(F.try_variant_get(elements, "$[1]", "variant").isNull() & closed_late,
                  F.try_variant_get(elements, "$[0]", "variant"))


def is_object(text: Column, parsed: Column) -> Column:
    """Valid JSON whose top-level value is an object."""
    return parsed.isNotNull() & text.rlike(r"^[ \t\n\r]*\{")


def field_text(parsed: Column, key: str) -> Column:
    """A top-level field as text: strings unquoted, other values as JSON text."""
    return F.try_variant_get(parsed, f"$.{key}", "string")


def order_time(text: Column) -> Column:
    """Whole-second TIMESTAMP_NTZ from the first 19 characters, or NULL if not a real time."""
    head = F.substring(text, 1, 19)
    return F.when(head.rlike(ORDER_TS_FORM), head.try_cast("timestamp_ntz"))


def integer_value(text: Column) -> Column:
    """A whole number written as a JSON number or numeric string: 5, 5.0, "5.0" and 5e0 alike; 4.5 gives NULL."""
    value = exact_decimal(text)
    return F.when(value == F.floor(value), value.try_cast("int"))


def exact_decimal(text: Column) -> Column:
    """The exact decimal value of a number or numeric string, unrounded."""
    return F.when(text.rlike(NUMERIC_TEXT), F.trim(text).try_cast(RAW_DECIMAL))


def fits_money(value: Column) -> Column:
    """True when the value, rounded half away from zero to cents, fits numeric(14,2)."""
    return F.abs(F.round(value, 2)) < F.lit(MONEY_LIMIT)


def round_money(value: Column) -> Column:
    """Round half away from zero to cents, as storing into numeric(14,2) does."""
    return F.round(value, 2).cast("decimal(14,2)")


DELIVERY_FIELDS = ("order_id", "order_ts", "courier_id", "rate", "sum", "tip_sum")


def delivery_field_texts(v: Column) -> list[Column]:
    """Step 1: each top-level delivery field as text, read once from the parsed payload."""
    return [field_text(v, k).alias(f"{k}_text") for k in DELIVERY_FIELDS]


def delivery_values() -> list[Column]:
    """Step 2: typed values from the field texts of step 1."""
    return [
        F.col("order_id_text").alias("order_id"),
        order_time(F.col("order_ts_text")).alias("order_ts"),
        F.col("courier_id_text").alias("courier_id"),
        integer_value(F.col("rate_text")).alias("rate"),
        exact_decimal(F.col("sum_text")).alias("sum_raw"),
        exact_decimal(F.col("tip_sum_text")).alias("tip_raw"),
    ]


def delivery_reason() -> Column:
    """Step 3: the first reason the payload cannot be typed, or NULL.

    Uses ``parsed`` and ``object`` flags, the field texts and the typed values.
    """
    def bad(text: str, value: str) -> Column:
        return F.col(text).isNotNull() & F.col(value).isNull()

    def bad_money(text: str, value: str) -> Column:
        return F.col(text).isNotNull() & (F.col(value).isNull() | ~fits_money(F.col(value)))

    return (F.when(~F.col("parsed"), F.lit("not_json"))
            .when(~F.col("object"), F.lit("not_object"))
            .when(bad("order_ts_text", "order_ts"), F.lit("bad_order_ts"))
            .when(bad("rate_text", "rate"), F.lit("bad_rate"))
            .when(bad_money("sum_text", "sum_raw"), F.lit("bad_sum"))
            .when(bad_money("tip_sum_text", "tip_raw"), F.lit("bad_tip_sum")))


def id_and_name(text: Column, v: Column) -> list[Column]:
    """``_id`` and ``name`` of a dimension record, plus whether it is a JSON object."""
    return [
        is_object(text, v).alias("is_object"),
        field_text(v, "_id").alias("record_id"),
        field_text(v, "name").alias("name"),
    ]


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: string, number, null, object, array or boolean."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "VOID", "null")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def typed_payloads_sql(table: str, id_col: str, text_col: str, keep: tuple[str, ...] = ()) -> str:
    """The typing rules above stated as SQL: one row per input row with typed columns and reason.

    Output: staging_id, workflow_value, ``keep``, order_id, order_ts, courier_id, rate,
    sum_raw, tip_raw and reason. A top-level key given twice counts as not valid JSON.
    """
    extra = "".join(f", {c}" for c in keep)
    return f"""
WITH p AS (
    SELECT {id_col} AS staging_id, {text_col} AS workflow_value{extra},
           coalesce(json_valid({text_col}), false) AS parsed
    FROM {table}),
t AS (
    SELECT *, CASE WHEN parsed THEN json_type(workflow_value) END AS jtype,
           CASE WHEN parsed AND json_type(workflow_value) = 'OBJECT'
                THEN len(json_keys(workflow_value)) = len(list_distinct(json_keys(workflow_value)))
           END AS distinct_keys
    FROM p),
o AS (
    SELECT *, coalesce(jtype = 'OBJECT' AND distinct_keys, false) AS object,
           parsed AND NOT coalesce(jtype = 'OBJECT' AND distinct_keys, false) AS not_object
    FROM t),
f AS (
    SELECT *,
        CASE WHEN object THEN json_extract_string(workflow_value, '$.order_id') END AS order_id_text,
        CASE WHEN object THEN json_extract_string(workflow_value, '$.order_ts') END AS order_ts_text,
        CASE WHEN object THEN json_extract_string(workflow_value, '$.courier_id') END AS courier_id_text,
        CASE WHEN object THEN json_extract_string(workflow_value, '$.rate') END AS rate_text,
        CASE WHEN object THEN json_extract_string(workflow_value, '$.sum') END AS sum_text,
        CASE WHEN object THEN json_extract_string(workflow_value, '$.tip_sum') END AS tip_text
    FROM o),
v AS (
    SELECT *,
        CASE WHEN regexp_full_match(left(order_ts_text, 19), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
             THEN try_strptime(left(order_ts_text, 19), '%Y-%m-%d %H:%M:%S') END AS order_ts,
        CASE WHEN TRY_CAST(trim(rate_text) AS DECIMAL(38,18)) = floor(TRY_CAST(trim(rate_text) AS DECIMAL(38,18)))
             THEN TRY_CAST(TRY_CAST(trim(rate_text) AS DECIMAL(38,18)) AS INTEGER) END AS rate,
        CASE WHEN regexp_full_match(sum_text, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*')
             THEN TRY_CAST(trim(sum_text) AS DECIMAL(38,18)) END AS sum_raw,
        CASE WHEN regexp_full_match(tip_text, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*')
             THEN TRY_CAST(trim(tip_text) AS DECIMAL(38,18)) END AS tip_raw
    FROM f)
SELECT staging_id, workflow_value{extra},
       CASE WHEN object THEN order_id_text END AS order_id, order_ts,
       CASE WHEN object THEN courier_id_text END AS courier_id, rate, sum_raw, tip_raw,
       CASE WHEN NOT parsed THEN 'not_json'
            WHEN not_object THEN 'not_object'
            WHEN order_ts_text IS NOT NULL AND order_ts IS NULL THEN 'bad_order_ts'
            WHEN rate_text IS NOT NULL AND rate IS NULL THEN 'bad_rate'
            WHEN sum_text IS NOT NULL AND (sum_raw IS NULL OR abs(round(sum_raw, 2)) >= 1000000000000)
                 THEN 'bad_sum'
            WHEN tip_text IS NOT NULL AND (tip_raw IS NULL OR abs(round(tip_raw, 2)) >= 1000000000000)
                 THEN 'bad_tip_sum'
       END AS reason
FROM v
"""


TYPED_DELIVERIES_SQL = f"""
SELECT staging_id, order_id, order_ts, courier_id, rate, sum_raw, tip_raw
FROM ({typed_payloads_sql('delivery_staging', 'id', 'workflow_value')}) WHERE reason IS NULL
"""

PAYLOAD_QUARANTINE_SQL = f"""
SELECT staging_id, workflow_value, reason
FROM ({typed_payloads_sql('delivery_staging', 'id', 'workflow_value')}) WHERE reason IS NOT NULL
"""
