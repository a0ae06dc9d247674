"""Loads that move data between the warehouse layers.

Each load builds its tables as DataFrames, writes them to unpublished
folders, validates what was written and only then publishes, so readers
never see a table that breaks its keys or rules. The written tables also cut
the lineage between steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions import serialize as S
from settlekit.functions.tiers import DEFAULT_TIERS, Tier
from settlekit.operators import detail as D
from settlekit.operators import landing as L
from settlekit.operators import ledger as G
from settlekit.schemas import (
    DDS_COURIER_KEY_VIOLATIONS,
    DDS_COURIERS,
    DDS_DELIVERIES,
    DDS_QUARANTINE,
    DDS_RESTAURANTS,
    LEDGER,
    MONEY,
    RAW_DECIMAL,
    STG_DELIVERIES,
    STG_DIMENSION,
    TS,
    _schema,
)
from settlekit.sources.tables import PendingWrite, Warehouse

from pyspark.sql.types import BinaryType, BooleanType, DecimalType, IntegerType, LongType, StringType, StructType

# Work tables of the detail load.
DDS_TYPED = _schema(
    ("staging_id", LongType()), ("workflow_value", StringType()),
    ("from_date", TS), ("to_date", TS),
    ("order_id", StringType()), ("order_ts", TS), ("courier_id", StringType()),
    ("rate", IntegerType()), ("sum_raw", RAW_DECIMAL), ("tip_raw", RAW_DECIMAL),
    ("reason", StringType()),
)
DDS_CANDIDATES = _schema(
    ("fact_id", LongType()), ("from_date", TS), ("to_date", TS),
    ("order_id", StringType()), ("order_ts", TS), ("courier_id", StringType()),
    ("rate", IntegerType()), ("sum_raw", RAW_DECIMAL), ("tip_raw", RAW_DECIMAL),
    ("sum_delivery", MONEY), ("tip_sum", MONEY), ("known", BooleanType()), ("digest", BinaryType()),
)
# Parsed texts of the staged couriers and restaurants, one row for each text.
DDS_COURIER_RECORDS = _schema(("staging_id", LongType()), ("courier_id", StringType()), ("couriers_name", StringType()))
DDS_RESTAURANT_RECORDS = _schema(("staging_id", LongType()), ("rest_name", StringType()))
DDS_DELETED_COURIERS = _schema(("courier_id", StringType()))
# Digests of the texts in a staging table, beside the table itself.
DIGESTS = _schema(("digest", BinaryType()))

TABLE_SCHEMAS = {
    "stg.couriers": STG_DIMENSION,
    "stg.restaurants": STG_DIMENSION,
    "stg.deliveries": STG_DELIVERIES,
    "dds.couriers": DDS_COURIERS,
    "dds.restaurants": DDS_RESTAURANTS,
    "dds.deliveries": DDS_DELIVERIES,
    "dds.delivery_quarantine": DDS_QUARANTINE,
    "dds.courier_key_violations": DDS_COURIER_KEY_VIOLATIONS,
    "dds.courier_records": DDS_COURIER_RECORDS,
    "dds.restaurant_records": DDS_RESTAURANT_RECORDS,
    "dds.deleted_couriers": DDS_DELETED_COURIERS,
    "dds.delivery_typed": DDS_TYPED,
    "dds.delivery_candidates": DDS_CANDIDATES,
    "cdm.dm_courier_ledger": LEDGER,
}


STATE_TABLE = "cdm.courier_month_state"


def month_state_schema() -> StructType:
    """Columns of the courier-month state: keys, fact-id range, counts, sums, one payout sum per tier."""
    fields = [("courier_id", StringType()), ("settlement_year", IntegerType()),
              ("settlement_month", IntegerType()), ("first_fact_id", LongType()),
              ("last_fact_id", LongType()), ("facts", LongType()), ("orders_count", LongType()),
              ("orders_total", DecimalType(38, 2)), ("tips_total", DecimalType(38, 2)),
              ("rating_sum", LongType()), ("rating_count", LongType())]
    fields += [(c, DecimalType(38, 4)) for c in G.pay_columns(G.DEFAULT_TIERS)]
    return _schema(*fields)


LAYER_TABLES = ("stg.restaurants", "stg.couriers", "stg.deliveries", "dds.restaurants",
                "dds.couriers", "dds.deliveries", "cdm.dm_courier_ledger")


def create_layers(wh: Warehouse) -> None:
    """Create the seven layer tables, empty, where they do not exist yet; safe to rerun."""
    for table in LAYER_TABLES:
        if not wh.exists(table):
            wh.replace(table, wh.spark.createDataFrame([], TABLE_SCHEMAS[table]))


def describe_layers(wh: Warehouse) -> DataFrame:
    """Every column of the seven layer tables: its place and type, the table's rows, and how many have a value."""
    parts = []
    for table in LAYER_TABLES:
        layer, name = table.split(".")
        fields = TABLE_SCHEMAS[table].fields
        counts = read(wh, table).agg(F.count(F.lit(1)).alias("row_count"), *(F.count(f.name).alias(f"filled_{i}") for i, f in enumerate(fields)))
        columns = F.array(*(F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"), "row_count",
                                     F.col(f"filled_{i}").alias("filled")) for i, f in enumerate(fields)))
        parts.append(counts.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline(columns)))
    return reduce(DataFrame.unionByName, parts)


def run_concurrently(*steps):
    """Run independent steps as concurrent Spark jobs from driver threads; results in order.

    Steps must touch different tables. The first failure is raised after all steps end.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class ValidationError(RuntimeError):
    """A table about to be published breaks one of its keys or rules."""


def read(wh: Warehouse, table: str) -> DataFrame:
    return wh.read(table, TABLE_SCHEMAS[table])


def assert_empty(violations: DataFrame, what: str) -> None:
    """Fail with a sample of the offending rows when ``violations`` has any."""
    sample = violations.limit(5).collect()
    if sample:
        raise ValidationError(f"{what}: {[r.asDict() for r in sample]}")


def key_violations(df: DataFrame, key: list[str], nullable: bool = False) -> DataFrame:
    """Key values held by more than one row (NULLs equal), plus NULL keys unless allowed."""
    dups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    if nullable:
        return dups
    nulls = df.where(F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1
                     else F.col(key[0]).isNull()).select(*key).withColumn("rows", F.lit(1).cast("long"))
    return dups.unionByName(nulls)


# -- landing ----------------------------------------------------------------
def seed_deliveries(wh: Warehouse, staged_location: str) -> None:
    """Start stg.deliveries from the Parquet rows landed by earlier loads, when the table is empty.

    The earlier rows are attached in place, not copied; their texts are read once, for their digests.
    """
    if not wh.exists("stg.deliveries"):
        publish_staged(wh, PendingWrite("stg.deliveries", staged_location, "attach"))


def staged_digests(wh: Warehouse, table: str) -> DataFrame:
    """Digests of the texts that a staging table holds."""
    return wh.read(f"{table}_digests", DIGESTS)


def publish_staged(wh: Warehouse, new: PendingWrite) -> None:
    """Publish new staging rows with their digests, after checking the ids that landing gave them.

    Those lie above all earlier ones; ids of attached rows are taken as they are.
    """
    rows = wh.read_pending(new, TABLE_SCHEMAS[new.table])
    checked = [] if new.mode == "attach" else [lambda: assert_empty(key_violations(rows, ["id"]), f"{new.table} breaks its key")]
    digests, *_ = run_concurrently(lambda: wh.stage(f"{new.table}_digests", L.text_digests(rows), "append"), *checked)
    wh.publish(new, digests)


def land_dimension(wh: Warehouse, table: str, feed: DataFrame) -> None:
    """Append the feed's payload texts that ``table`` (stg.couriers or stg.restaurants) lacks."""
    new = L.not_staged(feed, staged_digests(wh, table))
    publish_staged(wh, wh.stage(table, L.staged_dimension_rows(new, read(wh, table), feed), "append"))


def land_deliveries(wh: Warehouse, feed: DataFrame) -> None:
    """Append new delivery texts to stg.deliveries with the window of their first poll."""
    new = L.new_payloads(feed, staged_digests(wh, "stg.deliveries"))
    publish_staged(wh, wh.stage("stg.deliveries", L.staged_delivery_rows(new, read(wh, "stg.deliveries"), feed), "append"))


def restage_deliveries(wh: Warehouse, raw: DataFrame) -> None:
    """Add the texts of an older staging table that stg.deliveries lacks once they are written in its form.

    The earliest row that gives a text also gives its load window.
    """
    texts = S.serialize(wh.spark, F.col("workflow_value"))
    land_deliveries(wh, raw.select(F.col("id").alias("fetch_id"), F.lit(None).cast(TS).alias("polled_at"), texts.alias("payload"),
                                   F.col("from_date").alias("window_from"), F.col("to_date").alias("window_to")))


# -- detail layer -------------------------------------------------------------
def watermark(wh: Warehouse, table: str) -> int:
    """The largest staging id that a table of typed rows already covers."""
    return read(wh, table).agg(F.max("staging_id")).first()[0] or 0


def stage_records(wh: Warehouse, mode: str) -> list[PendingWrite]:
    """Parse staged couriers and restaurants: all of them to ``replace`` the records, or the new ones to ``append``."""
    def parsed(staging: str, table: str, parse) -> PendingWrite:
        rows = read(wh, staging)
        if mode == "append":
            rows = rows.where(F.col("id") > watermark(wh, table))
        return wh.stage(table, parse(rows), mode)

    return run_concurrently(lambda: parsed("stg.couriers", "dds.courier_records", D.courier_records),
                            lambda: parsed("stg.restaurants", "dds.restaurant_records", D.restaurant_records))


def without_deleted(wh: Warehouse, couriers: DataFrame) -> DataFrame:
    """Rows with a ``courier_id`` that nobody has deleted; a NULL one stays."""
    return couriers.join(read(wh, "dds.deleted_couriers"), "courier_id", "left_anti")


def stage_dimensions(wh: Warehouse) -> list[PendingWrite]:
    """Stage dds.couriers, dds.restaurants and the courier key report, with the staged records behind them."""
    load = wh.begin()
    records = stage_records(load, "replace")
    load.publish(*records)
    return [*records, *stage_dimensions_of_records(load)]


def stage_dimensions_of_records(wh: Warehouse) -> list[PendingWrite]:
    """Stage the dimensions from records that are parsed already."""
    pairs = without_deleted(wh, read(wh, "dds.courier_records")).select("courier_id", "couriers_name").distinct()
    violations, couriers, restaurants = run_concurrently(
        lambda: wh.stage("dds.courier_key_violations", D.courier_key_violations(pairs), "replace"),
        lambda: wh.stage("dds.couriers", D.dim_couriers(pairs), "replace"),
        lambda: wh.stage("dds.restaurants", D.dim_restaurants(read(wh, "dds.restaurant_records")), "replace"))
    assert_empty(labelled(key_violations(wh.read_pending(couriers, DDS_COURIERS), ["courier_id"]),
                          "dds.couriers key")
                 .unionByName(labelled(key_violations(wh.read_pending(restaurants, DDS_RESTAURANTS),
                                                      ["id"]), "dds.restaurants key")),
                 "a dimension breaks its primary key")
    return [violations, couriers, restaurants]


def stage_facts(wh: Warehouse):
    """Type, deduplicate, round and check the staged deliveries; stage facts and quarantine."""
    typed_all = D.type_payloads(read(wh, "stg.deliveries"), keep=("from_date", "to_date"))
    typed_all = typed_all.withColumn(
        "workflow_value", F.when(F.col("reason").isNotNull(), F.col("workflow_value")))
    typed_p = wh.stage("dds.delivery_typed", typed_all.select(*DDS_TYPED.fieldNames()), "replace")
    typed = wh.read_pending(typed_p, DDS_TYPED)

    parents = without_deleted(wh, D.courier_ids(read(wh, "stg.couriers").select(F.col("workflow_value").alias("payload"))))
    candidates = candidate_rows(wh, typed.where(F.col("reason").isNull()), parents)
    cand = wh.stage("dds.delivery_candidates", candidates, "replace")
    checked = wh.read_pending(cand, DDS_CANDIDATES)

    facts, quarantine = run_concurrently(
        lambda: wh.stage("dds.deliveries", D.facts_from_candidates(checked), "replace"),
        lambda: wh.stage("dds.delivery_quarantine",
                         D.untypable(typed).unionByName(D.rule_violations(checked)), "replace"))
    validate_facts(wh.read_pending(facts, DDS_DELIVERIES))
    return [typed_p, cand, facts, quarantine]


def candidate_rows(wh: Warehouse, typed: DataFrame, parents: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Deduplicated typed rows with rounded money, least load window and the courier check.

    ``typed`` is a written table. Rows whose digest is among the ``loaded`` ones are left out; they are then grouped
    by the digest, so that they are shuffled once for both.
    """
    least = [F.min("staging_id").alias("fact_id"), F.min(F.struct("from_date", "to_date")).alias("w")]
    if loaded is None:
        grouped = typed.groupBy(*D.TYPED_KEY).agg(*least).withColumn("digest", L.digest(*D.TYPED_KEY))
    else:
        rows = typed.withColumn("digest", L.digest(*D.TYPED_KEY))
        grouped = L.without_known(rows.groupBy("digest").agg(*least, *(F.first(c).alias(c) for c in D.TYPED_KEY)), loaded, rows)
    rounded = grouped.select("digest", "fact_id", "w.from_date", "w.to_date", *D.TYPED_KEY,
                             F.round("sum_raw", 2).cast(MONEY).alias("sum_delivery"),
                             F.round("tip_raw", 2).cast(MONEY).alias("tip_sum"))
    return D.with_unknown_courier(rounded, unknown_couriers(wh, typed, parents)).select(*DDS_CANDIDATES.fieldNames())


def unknown_couriers(wh: Warehouse, typed: DataFrame, parents: DataFrame) -> DataFrame:
    """Couriers of typed rows that have no record.

    They are few as a rule. They are written first, so that the planner knows their size and can broadcast them
    instead of shuffling the deliveries.
    """
    ids = typed.select("courier_id").where(F.col("courier_id").isNotNull()).distinct()
    written = wh.stage("dds.unknown_couriers", ids.join(parents, "courier_id", "left_anti"), "replace")
    return wh.read_pending(written, DDS_DELETED_COURIERS)


def labelled(violations: DataFrame, what: str) -> DataFrame:
    """Violations reduced to (check, detail) rows so that several checks run as one job."""
    return violations.select(F.lit(what).alias("check"),
                             F.to_json(F.struct(*violations.columns)).alias("detail"))


def validate_facts(facts: DataFrame) -> None:
    assert_empty(labelled(key_violations(facts, ["id"]), "primary key")
                 .unionByName(labelled(facts.where(~D.passes_ranges()), "value rule")),
                 "dds.deliveries breaks a rule")


def rebuild_detail(wh: Warehouse) -> None:
    """Rebuild the dds layer from the stg layer, publishing only after every table validates."""
    dims, facts = run_concurrently(lambda: stage_dimensions(wh), lambda: stage_facts(wh))
    load = wh.begin()
    load.publish(*dims, *facts)
    rebuild_month_state(load)
    load.commit()


def rebuild_month_state(wh: Warehouse) -> None:
    """Compute the courier-month state of the streaming ledger anew from the facts, if there is one."""
    if wh.exists(STATE_TABLE):
        state = G.courier_month_state(read(wh, "dds.deliveries"))
        wh.replace(STATE_TABLE, state.select(*month_state_schema().fieldNames()))


# -- ledger -------------------------------------------------------------------
def validate_ledger(ledger: DataFrame) -> None:
    period = ["courier_id", "settlement_year", "settlement_month"]
    assert_empty(labelled(key_violations(ledger, period, nullable=True), "repeated courier-month")
                 .unionByName(labelled(key_violations(ledger, ["id"]), "primary key")),
                 "the ledger breaks a key")


def rebuild_ledger(wh: Warehouse, scope: str = "all_time",
                   tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Replace cdm.dm_courier_ledger with the ledger of the current facts and return it."""
    facts = read(wh, "dds.deliveries")
    couriers = read(wh, "dds.couriers")
    _, pending = run_concurrently(
        lambda: validate_facts(facts),
        lambda: wh.stage("cdm.dm_courier_ledger", G.courier_ledger(facts, couriers, scope, tiers),
                         "replace"))
    validate_ledger(wh.read_pending(pending, LEDGER))
    wh.publish(pending)
    return read(wh, "cdm.dm_courier_ledger")


def refresh(wh: Warehouse, courier_feed: DataFrame, restaurant_feed: DataFrame,
            delivery_feed: DataFrame, scope: str = "all_time") -> DataFrame:
    """One scheduled run: land the three feeds, bring the detail layer up to them, then rebuild the ledger.

    The first run builds the detail layer; later ones read only what they have landed. All tables
    are validated before any changes, and they change together.
    """
    load = wh.begin()
    run_concurrently(lambda: land_dimension(load, "stg.couriers", courier_feed),
                     lambda: land_dimension(load, "stg.restaurants", restaurant_feed),
                     lambda: land_deliveries(load, delivery_feed))
    update_detail(load)
    rebuild_ledger(load, scope)
    load.commit()
    return read(wh, "cdm.dm_courier_ledger")


# -- changes to the detail layer ------------------------------------------------
def delete_couriers(wh: Warehouse, deleted: DataFrame) -> None:
    """Remove couriers from dds.couriers and, with them, all their facts.

    Staging keeps their texts, but later loads leave them out: their deliveries then have an unknown courier.
    """
    gone = deleted.select("courier_id").where(F.col("courier_id").isNotNull()).distinct()
    couriers = wh.stage("dds.couriers", read(wh, "dds.couriers").join(gone, "courier_id", "left_anti"),
                        "replace")
    facts = wh.stage("dds.deliveries", D.cascade_delete(read(wh, "dds.deliveries"), gone), "replace")
    validate_facts(wh.read_pending(facts, DDS_DELIVERIES))
    load = wh.begin()
    load.publish(couriers, facts, wh.stage("dds.deleted_couriers", gone, "append"))
    rebuild_month_state(load)
    load.commit()


def append_new_facts(wh: Warehouse, feed: DataFrame | None = None) -> None:
    """Land the feed, if there is one, and bring the detail layer up to staging."""
    if feed is not None:
        land_deliveries(wh, feed)
    update_detail(wh)


def update_detail(wh: Warehouse) -> None:
    """Bring the dds layer up to the stg layer; afterwards it holds what a rebuild would give.

    Only staged rows that no earlier load has typed are read. Facts are appended, and those that
    waited in quarantine for a courier's record follow once it has arrived. All tables change in one
    step, with the typed rows that tell how far staging has been read, so a
    rerun after a failure neither loses nor repeats anything.
    """
    if not wh.exists("dds.courier_records"):
        return rebuild_detail(wh)
    load = wh.begin()
    earlier = read(load, "dds.courier_records").select("courier_id")
    records = stage_records(load, "append")
    fresh = load.read_pending(records[0], DDS_COURIER_RECORDS)
    arrived = without_deleted(load, fresh.select("courier_id").distinct()).join(earlier, "courier_id", "left_anti")
    if not fresh.isEmpty() or not load.read_pending(records[1], DDS_RESTAURANT_RECORDS).isEmpty():
        load.publish(*records)
        load.publish(*stage_dimensions_of_records(load))
    load.publish(*stage_new_facts(load))
    release_facts(load, arrived.where("courier_id IS NOT NULL"))
    load.commit()


def stage_new_facts(wh: Warehouse) -> list[PendingWrite]:
    """Stage the facts and quarantined rows of staged deliveries that are not typed yet.

    A new typed row is dropped when the digest of its typed values already occurs among the
    candidates behind the table.
    """
    new_rows = read(wh, "stg.deliveries").where(F.col("id") > watermark(wh, "dds.delivery_typed"))
    typed_new = D.type_payloads(new_rows, keep=("from_date", "to_date")).withColumn(
        "workflow_value", F.when(F.col("reason").isNotNull(), F.col("workflow_value")))
    typed_p = wh.stage("dds.delivery_typed", typed_new.select(*DDS_TYPED.fieldNames()), "append")
    typed = wh.read_pending(typed_p, DDS_TYPED)

    fresh = typed.where(F.col("reason").isNull())
    loaded = read(wh, "dds.delivery_candidates").select("digest")
    parents = without_deleted(wh, read(wh, "dds.courier_records").select("courier_id").distinct())
    cand = wh.stage("dds.delivery_candidates", candidate_rows(wh, fresh, parents, loaded), "append")
    checked = wh.read_pending(cand, DDS_CANDIDATES)
    facts, quarantine = run_concurrently(
        lambda: wh.stage("dds.deliveries", D.facts_from_candidates(checked), "append"),
        lambda: wh.stage("dds.delivery_quarantine",
                         D.untypable(typed).unionByName(D.rule_violations(checked)), "append"))
    validate_facts(wh.read_pending(facts, DDS_DELIVERIES))
    return [typed_p, cand, facts, quarantine]


def release_facts(wh: Warehouse, arrived: DataFrame) -> None:
    """Load the facts that earlier loads kept back because nothing was known of the couriers who have now ``arrived``.

    They keep the ids that their staged rows gave them. The streaming ledger counts facts above the
    last id it has seen, so released ones below it are added here.
    """
    waiting = (read(wh, "dds.delivery_candidates").where("NOT known")
               .join(arrived, "courier_id", "left_semi").withColumn("known", F.lit(True)))
    if arrived.isEmpty() or waiting.isEmpty():
        return
    released = wh.stage("dds.deliveries", D.facts_from_candidates(waiting), "append")
    facts = wh.read_pending(released, DDS_DELIVERIES)
    validate_facts(facts)
    solved = arrived.withColumn("reason", F.lit(D.FOREIGN_KEY_RULE))
    quarantine = read(wh, "dds.delivery_quarantine").join(solved, ["courier_id", "reason"], "left_anti")
    wh.publish(released, wh.stage("dds.delivery_quarantine", quarantine.select(*DDS_QUARANTINE.fieldNames()), "replace"))
    if wh.exists(STATE_TABLE):
        state = wh.read(STATE_TABLE, month_state_schema())
        counted = facts.where(F.col("id") <= (state.agg(F.max("last_fact_id")).first()[0] or 0))
        wh.replace(STATE_TABLE, G.merge_states(state, G.courier_month_state(counted)).select(*month_state_schema().fieldNames()))
