"""The courier dimension with its history: which name each courier had, and from when to when.

The dimension itself has no room for a courier whose name has changed. Here a rename closes the version with
the old name and opens one with the new name. A poll lists all couriers of its source, so a courier
that it leaves out is closed too, and opened again when a later poll lists it.

Each merge writes one folder with the versions that it closed or left open. It joins the folders of earlier
merges, of which only closed versions count from then on, so closed versions are never read or written again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from settlekit.operators import detail as D
from settlekit.plans.warehouse import assert_empty
from settlekit.schemas import TS, _schema
from settlekit.sources.tables import Warehouse

TABLE = "dds.courier_versions"
LATEST = f"{TABLE}_latest"
POLLS = f"{TABLE}_polls"

VERSIONS = _schema(("source", StringType()), ("courier_id", StringType()), ("couriers_name", StringType()),
                   ("valid_from", TS), ("valid_to", TS))
POLL = _schema(("source", StringType()), ("polled_at", TS))


def listings(feed: DataFrame) -> DataFrame:
    """The couriers of each poll with their names; of an id listed repeatedly, the last fetched row counts."""
    rows = D.parse_records(feed, "payload", keep=("source", "polled_at", "fetch_id"), fail_on_non_object=False)
    return (rows.where(F.col("record_id").isNotNull()).groupBy("source", "polled_at", F.col("record_id").alias("courier_id"))
            .agg(F.max_by("name", "fetch_id").alias("couriers_name")))


def runs(listed: DataFrame, polls: DataFrame) -> DataFrame:
    """One version for each run of consecutive ``polls`` that list a courier under the same name.

    A listing with a ``valid_from`` stands for a version that began then.
    """
    by_time = Window.partitionBy("source").orderBy("polled_at")
    calendar = polls.select("source", "polled_at", F.lag("polled_at").over(by_time).alias("previous_poll"),
                            F.lead("polled_at").over(by_time).alias("next_poll"))
    of_courier = Window.partitionBy("source", "courier_id").orderBy("polled_at")
    same = (F.lag("polled_at").over(of_courier).eqNullSafe(F.col("previous_poll"))
            & F.lag("couriers_name").over(of_courier).eqNullSafe(F.col("couriers_name")))
    numbered = (listed.join(calendar, ["source", "polled_at"]).withColumn("begins", (~same).cast("int"))
                .withColumn("run", F.sum("begins").over(of_courier)))
    return (numbered.groupBy("source", "courier_id", "run")
            .agg(F.first("couriers_name").alias("couriers_name"), F.min(F.coalesce("valid_from", "polled_at")).alias("valid_from"),
                 F.max_by("next_poll", "polled_at").alias("valid_to"))
            .select(*VERSIONS.fieldNames()))


def merge(wh: Warehouse, feed: DataFrame) -> None:
    """Bring the versions up to the polls of ``feed``, of which those merged before are left out.

    Rows without a source or a poll time belong to no poll. The polls of a source have to come in the order of their
    times: one that is older than the last merged poll is refused.
    """
    load = wh.begin()
    merged = load.read(POLLS, POLL)
    staged = load.stage(POLLS, feed.select("source", "polled_at").dropna().distinct().join(merged, ["source", "polled_at"], "left_anti"), "append")
    new = load.read_pending(staged, POLL)
    if new.isEmpty():
        return
    last = merged.groupBy("source").agg(F.max("polled_at").alias("polled_at"))
    assert_empty(new.join(last.withColumnRenamed("polled_at", "last"), "source").where("polled_at < last"), "polls older than the last merged one")
    # A version that is open was listed by the last merged poll of its source.
    still_open = load.read(LATEST, VERSIONS).where("valid_to IS NULL").drop("valid_to").join(last, "source")
    listed = listings(feed.join(new, ["source", "polled_at"], "left_semi")).withColumn("valid_from", F.lit(None).cast(TS))
    versions = load.stage(TABLE, runs(listed.unionByName(still_open), new.unionByName(last)), "append")
    load.publish(staged, versions, replace(versions, table=LATEST, mode="replace"))
    load.commit()


def read_versions(wh: Warehouse) -> DataFrame:
    """All versions; ``valid_to`` is NULL for those that the last poll of their source lists."""
    return wh.read(TABLE, VERSIONS).where("valid_to IS NOT NULL").unionByName(wh.read(LATEST, VERSIONS).where("valid_to IS NULL"))


# The versions stated as SQL over the raw polls, for cross-checking: of one name, the number of the poll
# less the number of the listing stays the same throughout a run.
COURIER_VERSIONS_SQL = """
WITH polls AS (
    SELECT source, polled_at, row_number() OVER (PARTITION BY source ORDER BY polled_at) AS n
    FROM (SELECT DISTINCT source, polled_at FROM courier_feed)),
records AS (
    SELECT source, polled_at, fetch_id, json_extract_string(payload, '$._id') AS courier_id,
           json_extract_string(payload, '$.name') AS couriers_name
    FROM courier_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
listed AS (
    SELECT * FROM records WHERE courier_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, polled_at, courier_id ORDER BY fetch_id DESC) = 1),
numbered AS (
    SELECT *, n - row_number() OVER (PARTITION BY source, courier_id, couriers_name ORDER BY n) AS run
    FROM listed JOIN polls USING (source, polled_at)),
versions AS (
    SELECT source, courier_id, couriers_name, min(polled_at) AS valid_from, max(n) + 1 AS n
    FROM numbered GROUP BY source, courier_id, couriers_name, run)
SELECT source, courier_id, couriers_name, valid_from, polled_at AS valid_to
FROM versions LEFT JOIN polls USING (source, n)
"""
