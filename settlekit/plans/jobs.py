"""Runnable jobs over a folder of raw inputs.

Each job takes a Spark session and the folder holding the raw tables
(``delivery_feed``, ``delivery_staging``, ``courier_feed``,
``restaurant_feed`` and ``order_documents`` as Parquet) and returns a
DataFrame. Jobs that write tables do so into a new warehouse folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions import serialize as S
from settlekit.operators import audits as A
from settlekit.operators import detail as D
from settlekit.operators import landing as L
from settlekit.operators import ledger as G
from settlekit.operators import orders as O
from settlekit.plans import courier_versions as V
from settlekit.plans import current as C
from settlekit.plans import payments as H
from settlekit.plans import settlement as ST
from settlekit.plans import warehouse as W
from settlekit.session import configure, run_folder
from settlekit.sources import documents
from settlekit.sources.raw import raw_location, read_raw
from settlekit.sources.tables import Warehouse


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse under the session's checkpoint folder."""
    configure(spark)
    return Warehouse(spark, run_folder(spark, label))


def detail_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A warehouse whose staging holds the earlier loads and the courier polls, with dds built."""
    wh = new_warehouse(spark, label)
    W.seed_deliveries(wh, raw_location(folder, "delivery_staging"))
    W.land_dimension(wh, "stg.couriers", read_raw(spark, folder, "courier_feed"))
    W.rebuild_detail(wh)
    return wh


def refreshed_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A warehouse after one full scheduled run over all feeds."""
    wh = new_warehouse(spark, label)
    W.seed_deliveries(wh, raw_location(folder, "delivery_staging"))
    W.refresh(wh, read_raw(spark, folder, "courier_feed"), read_raw(spark, folder, "restaurant_feed"),
              read_raw(spark, folder, "delivery_feed"))
    return wh


def facts(spark: SparkSession, folder: str, label: str = "facts") -> DataFrame:
    """The delivery facts built from the earlier staging and the courier polls."""
    return W.read(detail_warehouse(spark, folder, label), "dds.deliveries")


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated and rounded staged deliveries before any check."""
    configure(spark)
    typed = D.typed_deliveries(read_raw(spark, folder, "delivery_staging"))
    return D.fact_candidates(typed)


def landed_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Staging as the delivery feed would leave it, typed; untypable rows skipped.

    The landed rows are the earlier staging plus each new feed text with the
    window of its first poll. Reports that only read them need no written
    landing, so they are built as a DataFrame.
    """
    configure(spark)
    staged = read_raw(spark, folder, "delivery_staging")
    new = L.new_payloads(read_raw(spark, folder, "delivery_feed"), L.text_digests(staged))
    landed = (staged.select("id", "workflow_value", "from_date", "to_date")
              .unionByName(new.select(F.lit(None).cast("long").alias("id"),
                                      F.col("payload").alias("workflow_value"),
                                      "from_date", "to_date")))
    typed = D.type_payloads(landed, keep=("from_date", "to_date"))
    return typed.where(F.col("reason").isNull())


# -- detail layer -------------------------------------------------------------
def typed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Staged delivery payloads typed into the detail columns, before dedup or rounding."""
    configure(spark)
    return D.typed_deliveries(read_raw(spark, folder, "delivery_staging"))


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Staged delivery payloads that cannot be typed, with the first reason."""
    configure(spark)
    return D.payload_quarantine(read_raw(spark, folder, "delivery_staging"))


def fact_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Build dds.deliveries: typed, deduplicated, rounded and checked facts."""
    return facts(spark, folder, "fact_deliveries")


def dim_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Build dds.couriers from the courier polls, leaving out ids that break the key."""
    wh = new_warehouse(spark, "dim_couriers")
    W.land_dimension(wh, "stg.couriers", read_raw(spark, folder, "courier_feed"))
    wh.publish(*W.stage_dimensions(wh))
    return W.read(wh, "dds.couriers")


def dim_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Build dds.restaurants: distinct restaurant names with surrogate ids."""
    wh = new_warehouse(spark, "dim_restaurants")
    W.land_dimension(wh, "stg.restaurants", read_raw(spark, folder, "restaurant_feed"))
    wh.publish(*W.stage_dimensions(wh))
    return W.read(wh, "dds.restaurants")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Courier ids that are NULL or carry more than one name."""
    configure(spark)
    feed = read_raw(spark, folder, "courier_feed").select(F.col("payload").alias("workflow_value"))
    return D.courier_key_violations(D.courier_pairs(feed))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fact candidates whose courier is unknown to the courier polls."""
    parents = D.courier_ids(read_raw(spark, folder, "courier_feed"))
    return D.check_foreign_key(candidates(spark, folder), parents).select(*D.CANDIDATE_COLUMNS)


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Fact candidates breaking the amount, tip or rating rules, one row per rule."""
    return D.check_ranges(candidates(spark, folder)).select("rule", *D.CANDIDATE_COLUMNS)


def check_staging_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key violations of the staged deliveries: ids and payload texts."""
    configure(spark)
    return L.staging_key_violations(read_raw(spark, folder, "delivery_staging"))


def cascade_delete(spark: SparkSession, folder: str, deleted: list[str] | None = None) -> DataFrame:
    """Delete couriers with their facts; by default the couriers whose records break the key."""
    wh = detail_warehouse(spark, folder, "cascade_delete")
    if deleted is None:
        gone = W.read(wh, "dds.courier_key_violations").where(F.col("courier_id").isNotNull())
    else:
        gone = spark.createDataFrame([(c,) for c in deleted], "courier_id string")
    W.delete_couriers(wh, gone)
    return W.read(wh, "dds.deliveries")


# -- landing ------------------------------------------------------------------
def land_courier_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the courier polls into an empty stg.couriers."""
    wh = new_warehouse(spark, "land_couriers")
    W.land_dimension(wh, "stg.couriers", read_raw(spark, folder, "courier_feed"))
    return W.read(wh, "stg.couriers")


def land_restaurant_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the restaurant polls into an empty stg.restaurants."""
    wh = new_warehouse(spark, "land_restaurants")
    W.land_dimension(wh, "stg.restaurants", read_raw(spark, folder, "restaurant_feed"))
    return W.read(wh, "stg.restaurants")


def land_delivery_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the delivery polls onto the earlier staging."""
    wh = new_warehouse(spark, "land_deliveries")
    W.seed_deliveries(wh, raw_location(folder, "delivery_staging"))
    W.land_deliveries(wh, read_raw(spark, folder, "delivery_feed"))
    return W.read(wh, "stg.deliveries")


def new_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery texts of the polls that staging does not hold yet."""
    configure(spark)
    return L.new_payloads(read_raw(spark, folder, "delivery_feed"),
                          L.text_digests(read_raw(spark, folder, "delivery_staging")))


def json_serialize(spark: SparkSession, folder: str) -> DataFrame:
    """Courier records written anew in the staging text form, one per courier poll row."""
    configure(spark)
    feed = read_raw(spark, folder, "courier_feed")
    return feed.select("fetch_id", S.serialize(spark, F.col("payload")).alias("text"))


def restage_raw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the texts that an older loader staged in the present form, and add those that are missing."""
    wh = new_warehouse(spark, "restage_raw")
    W.seed_deliveries(wh, raw_location(folder, "delivery_staging"))
    W.restage_deliveries(wh, read_raw(spark, folder, "delivery_staging_raw"))
    return W.read(wh, "stg.deliveries")


def incremental_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the facts of newly landed payloads without rebuilding earlier facts."""
    wh = detail_warehouse(spark, folder, "incremental_append")
    W.append_new_facts(wh, read_raw(spark, folder, "delivery_feed"))
    return W.read(wh, "dds.deliveries")


# -- ledger -------------------------------------------------------------------
def courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the monthly ledger, tiered on each courier's all-time rating."""
    return W.rebuild_ledger(detail_warehouse(spark, folder, "courier_ledger"), "all_time")


def courier_ledger_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the monthly ledger, tiered on each courier's rating within the month."""
    return W.rebuild_ledger(detail_warehouse(spark, folder, "courier_ledger_monthly"), "month")


def courier_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier: all-time rating, commission rate and per-delivery minimum."""
    return G.courier_tiers(facts(spark, folder, "courier_tiers"))


def monthly_courier_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier and month: the month's rating, rate and minimum."""
    return G.monthly_courier_tiers(facts(spark, folder, "monthly_courier_tiers"))


def delivery_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact: the courier's rate and the payout."""
    return G.delivery_payouts(facts(spark, folder, "delivery_payouts")).drop("minimum_payout", "order_id")


def tier_scope_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Courier-months whose all-time and monthly tiers differ, with both payouts."""
    return G.tier_scope_differences(facts(spark, folder, "tier_scope_differences"))


def minimum_payout_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and rate: deliveries paid the minimum rather than the percentage."""
    return G.minimum_payout_share(G.delivery_payouts(facts(spark, folder, "minimum_payout_share")))


def courier_payout_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier and month, payout and reward as first settled and as they are now."""
    configure(spark)
    return H.payout_history(settled_ledger(spark, folder))


def settlement_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The payments of every settlement day: the month just ended, and corrections to earlier ones."""
    wh = new_warehouse(spark, "settlement_payments")
    rows = known_texts(spark, folder)
    H.pay(wh, settled_ledger(spark, folder), H.last_settlement_day(rows))
    return H.read_payments(wh)


def correction_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each correction was paid: late deliveries, a changed tier, or both."""
    configure(spark)
    return H.correction_causes(settled_ledger(spark, folder))


def resent_order_overpayments(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier and month, what paying every version of a resent order costs too much."""
    couriers = D.courier_ids(read_raw(spark, folder, "courier_feed"))
    current = current_deliveries(spark, folder)
    return H.overpayments(H.known_facts(known_texts(spark, folder)), current, couriers)


def known_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All delivery texts of staging and polls, with the settlement day from which each row is known."""
    return H.known_texts(read_raw(spark, folder, "delivery_staging"), read_raw(spark, folder, "delivery_feed"))


def settled_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly ledger on every settlement day that changed it."""
    return H.settled_ledger(H.known_facts(known_texts(spark, folder)), D.courier_ids(read_raw(spark, folder, "courier_feed")))


def current_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every order, merged from the earlier staging and all polls."""
    wh = new_warehouse(spark, "current_deliveries")
    C.merge(wh, C.arrivals(read_raw(spark, folder, "delivery_staging"), read_raw(spark, folder, "delivery_feed")))
    return C.read_current(wh)


def monthly_settlement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Company-wide ledger totals per settlement month."""
    return G.monthly_settlement_totals(courier_ledger(spark, folder))


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run: land all feeds, rebuild the detail layer and the ledger."""
    return W.read(refreshed_warehouse(spark, folder, "warehouse_refresh"), "cdm.dm_courier_ledger")


def create_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a warehouse from nothing, load its seven tables, and list their columns."""
    wh = new_warehouse(spark, "create_layers")
    W.seed_deliveries(wh, raw_location(folder, "delivery_staging"))
    W.create_layers(wh)
    W.refresh(wh, read_raw(spark, folder, "courier_feed"), read_raw(spark, folder, "restaurant_feed"),
              read_raw(spark, folder, "delivery_feed"))
    return W.describe_layers(wh)


def duplicate_key_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads staged by the older loader that repeat a top-level key, typed by the last values."""
    configure(spark)
    return D.duplicate_key_payloads(read_raw(spark, folder, "delivery_staging_raw"))


def ledger_changes_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Courier-months whose ledger changes when the new polls are landed."""
    before = courier_ledger(spark, folder)
    after = warehouse_refresh(spark, folder)
    return G.ledger_changes(before, after)


def settlement_run(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Settle the month before ``as_of``; by default the latest month that was loaded."""
    wh = detail_warehouse(spark, folder, "settlement_run")
    if as_of is None:
        day = settlement_run_default_day(spark, folder).first()
        return ST.settle(wh, [day["as_of"]] if day else [])
    return ST.settle(wh, [as_of])


def settlement_run_default_day(spark: SparkSession, folder: str) -> DataFrame:
    """The day that a scheduled settlement run uses when none is given."""
    return ST.default_settlement_day(read_raw(spark, folder, "delivery_staging"))


def settlement_backfill(spark: SparkSession, folder: str, first: dt.date | None = None,
                        last: dt.date | None = None) -> DataFrame:
    """Settle every month whose settlement day lies in [first, last]; by default all months."""
    wh = detail_warehouse(spark, folder, "settlement_backfill")
    fact_rows = W.read(wh, "dds.deliveries")
    first = first or ST.earliest_settlement_day(fact_rows)
    last = last or ST.latest_settlement_day(fact_rows)
    return ST.settle(wh, ST.settlement_days(first, last))


# -- orders and windows -------------------------------------------------------
def _default_as_of(documents: DataFrame) -> dt.date:
    """The first day of the month after the latest order, so its window is that month."""
    latest = documents.agg(F.max("date")).first()[0] or dt.datetime(1970, 1, 1)
    return (latest.date().replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def orders_in_window(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                     bounds: str = "open") -> DataFrame:
    """Orders of the previous month's load window; by default the latest order month."""
    configure(spark)
    docs = read_raw(spark, folder, "order_documents")
    return documents.orders_in_window(docs, as_of or _default_as_of(docs), bounds)


def order_window_count(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                       bounds: str = "open") -> DataFrame:
    """Order count and page budget of a load window; by default the latest order month."""
    configure(spark)
    docs = read_raw(spark, folder, "order_documents")
    return documents.order_window_count(docs, as_of or _default_as_of(docs), bounds)


def window_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Polled records whose load window or order time does not fit their poll."""
    configure(spark)
    return A.window_audit(read_raw(spark, folder, "delivery_feed"))


def window_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per load window: orders in the document store against delivered orders."""
    return A.window_reconciliation(read_raw(spark, folder, "order_documents"),
                                   landed_typed(spark, folder))


def unmatched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Closed orders without a delivery, and deliveries without a document."""
    return A.unmatched_orders(read_raw(spark, folder, "order_documents"),
                              landed_typed(spark, folder))


def late_after_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """New deliveries first polled on or after their month's settlement date."""
    configure(spark)
    new = L.new_payloads(read_raw(spark, folder, "delivery_feed"),
                         L.text_digests(read_raw(spark, folder, "delivery_staging")))
    typed = D.type_payloads(new, id_col="first_fetch_id", text_col="payload",
                            keep=("payload", "first_polled_at"))
    return A.late_after_settlement(typed.where(F.col("reason").isNull()))


def restaurant_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per restaurant and month, its orders by outcome and the delivered value."""
    return O.restaurant_monthly_orders(read_raw(spark, folder, "order_documents"), current_deliveries(spark, folder),
                                       O.restaurant_names(read_raw(spark, folder, "restaurant_feed")))


def order_trace(spark: SparkSession, folder: str) -> DataFrame:
    """For every order, how far it got from the order store to the ledger, and why it was set aside."""
    wh = new_warehouse(spark, "order_trace")
    W.seed_deliveries(wh, raw_location(folder, "delivery_staging"))
    W.land_dimension(wh, "stg.couriers", read_raw(spark, folder, "courier_feed"))
    W.land_deliveries(wh, read_raw(spark, folder, "delivery_feed"))
    W.rebuild_detail(wh)
    return O.order_trace(read_raw(spark, folder, "order_documents"), W.read(wh, "dds.delivery_typed"),
                         G.delivery_payouts(W.read(wh, "dds.deliveries")), W.read(wh, "dds.delivery_quarantine"))


def courier_busy_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier and month, the time with orders under way and the reward per hour of it."""
    current = current_deliveries(spark, folder)
    rewards = H.payout_history(settled_ledger(spark, folder)).withColumnRenamed("current_reward_sum", "reward_sum")
    return O.courier_busy_time(current, rewards)


# -- profiles -----------------------------------------------------------------
def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys of the staged payloads by JSON type, with their share."""
    configure(spark)
    return A.payload_key_profile(read_raw(spark, folder, "delivery_staging"))


def payload_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Staged texts that type to the same delivery record."""
    return A.payload_variants(typed_deliveries(spark, folder))


def repeated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders behind more than one fact, which would be paid more than once."""
    return A.repeated_orders(facts(spark, folder, "repeated_orders"))


def poll_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: pages, records, distinct and new texts, and how paging ended."""
    configure(spark)
    feed = read_raw(spark, folder, "delivery_feed")
    return A.poll_summary(feed, L.new_payloads(feed, L.text_digests(read_raw(spark, folder, "delivery_staging"))))


def courier_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name of each courier id across the polls, with first and last poll."""
    configure(spark)
    return A.courier_name_history(read_raw(spark, folder, "courier_feed"))


def courier_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The courier dimension with its history: all earlier polls merged first, then the latest."""
    wh = new_warehouse(spark, "courier_versions")
    feed = read_raw(spark, folder, "courier_feed")
    V.merge(wh, feed.where(F.col("polled_at") < F.lit(feed.agg(F.max("polled_at")).first()[0])))
    V.merge(wh, feed)
    return V.read_versions(wh)


def restaurant_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant names shared by several restaurant ids."""
    configure(spark)
    return A.restaurant_name_collisions(read_raw(spark, folder, "restaurant_feed"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per load window and reason, the payloads and fact rows set aside."""
    wh = refreshed_warehouse(spark, folder, "quarantine_summary")
    return A.quarantine_summary(W.read(wh, "dds.delivery_quarantine"))


def sorted_page(spark: SparkSession, folder: str, offset: int = 0, limit: int = 50) -> DataFrame:
    """One page of the courier dimension in ascending id order."""
    return D.sorted_page(dim_couriers(spark, folder), offset, limit)


def ledger_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per settlement month, whether the rebuilt ledger accounts for every fact."""
    wh = detail_warehouse(spark, folder, "ledger_fact_reconciliation")
    ledger = W.rebuild_ledger(wh)
    return A.ledger_fact_reconciliation(W.read(wh, "dds.deliveries"), ledger)


def top_couriers_by_month(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per settlement month, the couriers with the most deliveries, their share and payout."""
    wh = detail_warehouse(spark, folder, "top_couriers_by_month")
    ledger = W.rebuild_ledger(wh)
    return G.top_couriers_by_month(W.read(wh, "dds.deliveries"), ledger, k)
