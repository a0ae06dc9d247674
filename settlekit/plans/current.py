"""The latest version of every order, kept in a table that new records are merged into.

An order is sent again when its tip or rating changes, and each version becomes a fact of its own. This
table has one row for each order instead, with the values that arrived last. Its rows are laid out in
folders by a hash of the order id; a merge rewrites the folders whose orders it touches and leaves the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType

from settlekit.functions import payloads as P
from settlekit.operators import detail as D
from settlekit.operators.landing import digest
from settlekit.schemas import MONEY, TS, _schema
from settlekit.sources.tables import Warehouse

TABLE = "dds.current_deliveries"
#: Folders that the table is laid out in.
BUCKETS = 64
#: What makes a version of an order.
VERSION = ("order_ts", "courier_id", "rate", "sum_raw", "tip_raw")

CURRENT = _schema(("order_id", StringType()), ("order_ts", TS), ("delivery_id", StringType()), ("delivery_ts", TS),
                  ("courier_id", StringType()), ("rate", IntegerType()), ("sum_delivery", MONEY), ("tip_sum", MONEY),
                  ("last_polled_at", TS), ("versions", LongType()))
VALUES = CURRENT.fieldNames()[1:-2]
# Beside the columns above: when the latest record arrived, and digests of all versions so far.
STORED = _schema(*((f.name, f.dataType) for f in CURRENT.fields[:-1]), ("arrival_id", LongType()),
                 ("version_digests", ArrayType(BinaryType())), ("bucket", IntegerType()))


def arrivals(staging: DataFrame, feed: DataFrame) -> DataFrame:
    """Each text with its ``arrival``: staged rows by id come first, then polled ones by time and fetch id."""
    rows = (staging.select(F.col("workflow_value").alias("text"), F.lit(None).cast(TS).alias("polled_at"), F.col("id").alias("arrival_id"))
            .unionByName(feed.select(F.col("payload").alias("text"), "polled_at", F.col("fetch_id").alias("arrival_id"))))
    return rows.where(F.col("text").isNotNull()).select("text", F.struct("polled_at", "arrival_id").alias("arrival"))


def latest_versions(texts: DataFrame) -> DataFrame:
    """The ``arrivals`` of one batch as rows of the stored table, one for each order id.

    Repeated texts are typed again each time: that moves less data than finding them first. An order
    sent very often is combined before the shuffle.
    """
    typed = (D.type_payloads(texts.withColumn("id", F.lit(None).cast("long")), text_col="text", keep=("arrival",),
                             fields=("delivery_id", "delivery_ts"))
             .where(F.col("reason").isNull() & F.col("order_id").isNotNull())
             .withColumn("delivery_ts", P.order_time(F.col("delivery_ts")))
             .withColumn("sum_delivery", P.round_money(F.col("sum_raw"))).withColumn("tip_sum", P.round_money(F.col("tip_raw"))))
    orders = typed.groupBy("order_id").agg(F.max_by(F.struct("arrival", *VALUES), "arrival").alias("row"),
                                           F.collect_set(digest(*VERSION)).alias("version_digests"))
    return orders.select("order_id", *(F.col(f"row.{c}").alias(c) for c in VALUES), F.col("row.arrival.polled_at").alias("last_polled_at"),
                         F.col("row.arrival.arrival_id").alias("arrival_id"), "version_digests",
                         F.pmod(F.hash("order_id"), F.lit(BUCKETS)).alias("bucket"))


def merged(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Both tables as one, dealt by bucket: of each order the row that arrived last, with the versions of both."""
    columns = STORED.fieldNames()
    arrival = F.struct("last_polled_at", "arrival_id")
    both = (stored.select(*columns).unionByName(new.select(*columns)).repartition("bucket").groupBy("order_id", "bucket")
            .agg(F.max_by(F.struct(*VALUES, "last_polled_at", "arrival_id"), arrival).alias("row"),
                 F.array_distinct(F.flatten(F.collect_list("version_digests"))).alias("version_digests")))
    return both.select("order_id", *(F.col(f"row.{c}").alias(c) for c in (*VALUES, "last_polled_at", "arrival_id")), "version_digests", "bucket")


def merge(wh: Warehouse, texts: DataFrame) -> None:
    """Merge a batch of ``arrivals`` into the table. Merging it again changes nothing."""
    load = wh.begin()
    if not load.exists(TABLE):  # nothing to merge with
        load.replace_partitions(TABLE, latest_versions(texts).repartition("bucket"), F.col("bucket"))
        return load.commit()
    load.replace(f"{TABLE}_batch", latest_versions(texts))  # read twice below
    new = load.read(f"{TABLE}_batch", STORED)
    touched = sorted(r["bucket"] for r in new.select("bucket").distinct().collect())  # BUCKETS at most
    if touched:
        stored = load.read(TABLE, STORED).where(F.col("bucket").isin(touched))
        load.replace_partitions(TABLE, merged(stored, new), F.col("bucket"))
        load.commit()


def read_current(wh: Warehouse) -> DataFrame:
    """The latest version of every order, and how many versions it has had."""
    return wh.read(TABLE, STORED).withColumn("versions", F.size("version_digests").cast("long")).select(*CURRENT.fieldNames())
