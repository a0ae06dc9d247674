"""Declared schemas of the raw inputs and of every warehouse table."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TS = TimestampNTZType()
MONEY = DecimalType(14, 2)
RATING_AVG = DecimalType(14, 3)
RAW_DECIMAL = DecimalType(38, 18)
COEF = DecimalType(3, 2)
PAYOUT = DecimalType(18, 4)
TOTAL = DecimalType(24, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs: what the paged API returned and what earlier loads landed.
DELIVERY_FEED = _schema(
    ("fetch_id", LongType()), ("source", StringType()), ("polled_at", TS),
    ("received_at", TS), ("window_from", TS), ("window_to", TS),
    ("page_offset", IntegerType()), ("payload", StringType()),
)
DIMENSION_FEED = _schema(
    ("fetch_id", LongType()), ("source", StringType()), ("polled_at", TS),
    ("received_at", TS), ("page_offset", IntegerType()), ("payload", StringType()),
)
# Records of one loader run as the API returned them.
FETCHED = _schema(
    ("entity", StringType()), ("source", StringType()), ("polled_at", TS), ("window_from", TS), ("window_to", TS),
    ("page_offset", IntegerType()), ("position", IntegerType()), ("fetch_id", LongType()), ("payload", StringType()),
)
ORDER_DOCUMENTS = _schema(
    ("doc_id", StringType()), ("date", TS), ("update_ts", TS),
    ("final_status", StringType()), ("restaurant_id", StringType()),
)

# stg layer: one row per distinct payload text.
STG_DIMENSION = _schema(("id", LongType()), ("workflow_value", StringType()))
STG_DELIVERIES = _schema(
    ("id", LongType()), ("workflow_value", StringType()), ("from_date", TS), ("to_date", TS),
)

# dds layer.
DDS_RESTAURANTS = _schema(("id", LongType()), ("rest_name", StringType()))
DDS_COURIERS = _schema(("courier_id", StringType()), ("couriers_name", StringType()))
DDS_DELIVERIES = _schema(
    ("id", LongType()), ("order_id", StringType()), ("order_ts", TS),
    ("delivery_id", StringType()), ("delivery_ts", TS), ("courier_id", StringType()),
    ("rate", IntegerType()), ("sum_delivery", MONEY), ("tip_sum", MONEY),
)
# Typed values behind the facts, kept so that later appends can skip records
# whose typed values were already loaded.
DDS_DELIVERY_KEYS = _schema(
    ("order_id", StringType()), ("order_ts", TS), ("courier_id", StringType()),
    ("rate", IntegerType()), ("sum_raw", RAW_DECIMAL), ("tip_raw", RAW_DECIMAL),
)
# Rows set aside by the detail load: untypable payloads and rule violations.
DDS_QUARANTINE = _schema(
    ("reason", StringType()), ("staging_id", LongType()), ("workflow_value", StringType()),
    ("from_date", TS), ("to_date", TS),
    ("order_id", StringType()), ("order_ts", TS), ("courier_id", StringType()),
    ("rate", IntegerType()), ("sum_delivery", MONEY), ("tip_sum", MONEY),
)
DDS_COURIER_KEY_VIOLATIONS = _schema(("courier_id", StringType()), ("names", LongType()))

# cdm layer.
LEDGER = _schema(
    ("id", LongType()), ("courier_id", StringType()), ("courier_name", StringType()),
    ("settlement_year", IntegerType()), ("settlement_month", IntegerType()),
    ("orders_count", IntegerType()), ("orders_total_sum", MONEY), ("rate_avg", RATING_AVG),
    ("order_processing_fee", MONEY), ("courier_order_sum", MONEY),
    ("courier_tips_sum", MONEY), ("courier_reward_sum", MONEY),
)
SETTLEMENT = StructType(LEDGER.fields + [StructField("settlement_date", DateType(), True)])
RAW_TABLES = {
    "delivery_feed": DELIVERY_FEED,
    "delivery_staging": STG_DELIVERIES,
    "delivery_staging_raw": STG_DELIVERIES,
    "courier_feed": DIMENSION_FEED,
    "restaurant_feed": DIMENSION_FEED,
    "order_documents": ORDER_DOCUMENTS,
}
