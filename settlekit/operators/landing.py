"""Landing raw payload texts into the stg layer, each distinct text once.

Staging compares texts byte for byte, by their SHA-256 digests, and never parses them, so a
rerun, or a feed split into several batches, lands the same set of texts. New rows get
ids above every staged id: the largest staged id plus the position of the
text's first fetch within the batch's fetch ids. Fetch ids are unique, so the
new ids are unique and deterministic without a global numbering pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_fetches(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct payload text with its earliest fetch and how often it was fetched.

    The earliest fetch is the one with the smallest (polled_at, fetch_id);
    ``extra`` columns are taken from that fetch. A min over a struct is a
    partial aggregate, so even a text repeated in a large share of the feed is
    combined before the shuffle. Rows are grouped by the text's ``digest``, so a
    join on it afterwards doesn't move the texts a second time.
    """
    first = F.min(F.struct("polled_at", "fetch_id", *extra, "payload"))
    return (feed.where(F.col("payload").isNotNull())
            .groupBy(digest("payload").alias("digest"))
            .agg(first.alias("f"), F.count(F.lit(1)).alias("fetches"))
            .select("digest", F.col("f.payload").alias("payload"),
                    F.col("f.polled_at").alias("first_polled_at"),
                    F.col("f.fetch_id").alias("first_fetch_id"),
                    *[F.col(f"f.{c}").alias(c) for c in extra],
                    "fetches"))


def digest(*values: str) -> Column:
    """32 bytes that stand for a text, or for several columns with NULLs equal."""
    text = F.col(values[0]) if len(values) == 1 else F.to_json(F.struct(*values))
    return F.unhex(F.sha2(text, 256))


def text_digests(staged: DataFrame) -> DataFrame:
    """The digest of every staged text, which is all that landing reads of earlier rows."""
    return staged.where(F.col("workflow_value").isNotNull()).select(digest("workflow_value").alias("digest"))


def without_known(incoming: DataFrame, known: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Rows of ``incoming`` whose ``digest`` is not among the ``known`` ones.

    The known digests grow with every load, so they are first cut down to those that occur among
    the incoming rows; adaptive execution broadcasts the smaller side of that where it can.
    A short hash is enough for that, as the whole digests are compared afterwards.
    ``candidates`` may give the digests behind ``incoming`` more cheaply.
    """
    source = (incoming if candidates is None else candidates).select(F.xxhash64("digest").alias("short"))
    occurring = known.withColumn("short", F.xxhash64("digest")).join(source, "short", "left_semi")
    return incoming.join(occurring.select("digest"), "digest", "left_anti")


def not_staged(feed: DataFrame, staged_digests: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``first_fetches`` of the texts that are not staged."""
    texts = feed.where(F.col("payload").isNotNull()).select(digest("payload").alias("digest"))
    return without_known(first_fetches(feed, extra), staged_digests, texts)


def new_payloads(feed: DataFrame, staged_digests: DataFrame) -> DataFrame:
    """Distinct feed texts equal to no staged text, with the poll that first brought them.

    Columns: payload, first_polled_at, first_fetch_id, from_date, to_date, fetches.
    """
    return not_staged(feed, staged_digests, ("window_from", "window_to")).select(
        "payload", "first_polled_at", "first_fetch_id", F.col("window_from").alias("from_date"),
        F.col("window_to").alias("to_date"), "fetches")


def assign_ids(new: DataFrame, staged: DataFrame, feed: DataFrame,
               ordinal: str = "first_fetch_id") -> DataFrame:
    """Adds ``id``: above every staged id, unique because fetch ids are unique.

    id = largest staged id + 1 + (first fetch id - smallest fetch id of the
    feed). Both bounds are single scalars from cheap column scans, so the
    new rows themselves are computed only once, by the write.
    """
    top = staged.agg(F.max("id")).first()[0] or 0
    low = feed.agg(F.min("fetch_id")).first()[0] or 0
    return new.withColumn("id", F.lit(top + 1 - low).cast("long") + F.col(ordinal))


def staged_delivery_rows(new: DataFrame, staged: DataFrame, feed: DataFrame) -> DataFrame:
    """New stg.deliveries rows: id, workflow_value, from_date, to_date."""
    return (assign_ids(new, staged, feed)
            .select("id", F.col("payload").alias("workflow_value"), "from_date", "to_date"))


def staged_dimension_rows(new: DataFrame, staged: DataFrame, feed: DataFrame) -> DataFrame:
    """New stg.couriers or stg.restaurants rows: id, workflow_value."""
    return assign_ids(new, staged, feed).select("id", F.col("payload").alias("workflow_value"))


def staging_key_violations(staged: DataFrame) -> DataFrame:
    """Key violations of stg.deliveries: duplicate or NULL ids, payload texts staged twice."""
    dup_ids = (staged.where(F.col("id").isNotNull()).groupBy("id")
               .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
               .select(F.lit("id_unique").alias("rule"), F.col("id").cast("string").alias("value"), "rows"))
    null_ids = (staged.where(F.col("id").isNull())
                .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0)
                .select(F.lit("id_not_null").alias("rule"), F.lit(None).cast("string").alias("value"), "rows"))
    dup_texts = (staged.where(F.col("workflow_value").isNotNull()).groupBy("workflow_value")
                 .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                 .select(F.lit("payload_unique").alias("rule"),
                         F.col("workflow_value").alias("value"), "rows"))
    return dup_ids.unionByName(null_ids).unionByName(dup_texts)


# The same results stated as SQL over the raw tables, for cross-checking.
NEW_PAYLOADS_SQL = """
WITH ranked AS (
    SELECT payload, polled_at, fetch_id, window_from, window_to,
           row_number() OVER (PARTITION BY payload ORDER BY polled_at, fetch_id) AS rn,
           count(*) OVER (PARTITION BY payload) AS fetches
    FROM delivery_feed WHERE payload IS NOT NULL)
SELECT payload, polled_at AS first_polled_at, fetch_id AS first_fetch_id,
       window_from AS from_date, window_to AS to_date, fetches
FROM ranked r
WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM delivery_staging s WHERE s.workflow_value = r.payload)
"""

STAGING_KEY_VIOLATIONS_SQL = """
SELECT 'id_unique' AS rule, CAST(id AS VARCHAR) AS value, count(*) AS rows
FROM delivery_staging WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'id_not_null', NULL, count(*) FROM delivery_staging WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'payload_unique', workflow_value, count(*)
FROM delivery_staging WHERE workflow_value IS NOT NULL GROUP BY workflow_value HAVING count(*) > 1
"""
