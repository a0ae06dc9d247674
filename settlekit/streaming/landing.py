"""Structured Streaming jobs that land polls and keep the ledger current.

Polls arrive as files; each micro-batch is handed to the same idempotent
batch steps the scheduled load uses (``foreachBatch``). Payload dedup has no
time limit and a late delivery may reprice every month of its courier, so no
watermark is used: the state lives in the warehouse tables, and the anti join
against staged texts makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from settlekit.operators import ledger as G
from settlekit.plans import warehouse as W
from settlekit.schemas import DELIVERY_FEED, DIMENSION_FEED
from settlekit.sources.tables import Warehouse

POLLED_TABLE = "stg.polled"


def poll_stream(spark: SparkSession, folder: str, kind: str = "deliveries",
                files_per_batch: int | None = 1) -> DataFrame:
    """Poll files arriving in ``folder`` as a stream, oldest first; with None, a batch takes all that are waiting."""
    schema = DELIVERY_FEED if kind == "deliveries" else DIMENSION_FEED
    files = spark.readStream.schema(schema)
    if files_per_batch is not None:
        files = files.option("maxFilesPerTrigger", files_per_batch)
    return files.parquet(folder)


def _run(wh: Warehouse, stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    def step(batch: DataFrame, epoch_id: int) -> None:
        handler(batch, epoch_id)
        wh.merge_folders()

    return (stream.writeStream.queryName(name)
            .foreachBatch(step)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def land_delivery_stream(wh: Warehouse, stream: DataFrame, checkpoint: str) -> StreamingQuery:
    """Append each batch's new delivery texts to stg.deliveries."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        W.land_deliveries(wh, batch)
    return _run(wh, stream, handle, checkpoint, "land_deliveries")


def land_api_stream(wh: Warehouse, stream: DataFrame, checkpoint: str) -> StreamingQuery:
    """Append the new delivery texts of a stream that asks the API (see ``sources.delivery_api``).

    What a batch fetches is written before it is landed, so that the API is asked once.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        load = wh.begin()
        load.replace(POLLED_TABLE, batch)
        W.land_deliveries(load, load.read(POLLED_TABLE, DELIVERY_FEED))
        load.commit()
    return _run(wh, stream, handle, checkpoint, "land_api_deliveries")


def land_dimension_stream(wh: Warehouse, table: str, stream: DataFrame,
                          checkpoint: str) -> StreamingQuery:
    """Append each batch's new texts to stg.couriers or stg.restaurants."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        W.land_dimension(wh, table, batch)
    return _run(wh, stream, handle, checkpoint, f"land_{table.split('.')[1]}")


# -- ledger state -------------------------------------------------------------
def fold_new_facts(wh: Warehouse) -> DataFrame:
    """Fold facts above the state's watermark into the courier-month state; rebuild the ledger.

    The state is additive, so the ledger after a batch costs one pass over
    the new facts and one over the courier-month rows, not over all facts.
    The watermark is the largest fact id already folded; new payloads get
    fact ids above every earlier one, so a repeated fold adds nothing.
    """
    schema = W.month_state_schema()
    state = wh.read(W.STATE_TABLE, schema)
    mark = state.agg({"last_fact_id": "max"}).first()[0] or 0
    facts = W.read(wh, "dds.deliveries")
    new = facts.where(facts["id"] > mark)
    merged = G.merge_states(state, G.courier_month_state(new))
    wh.replace(W.STATE_TABLE, merged.select(*schema.fieldNames()))
    current = wh.read(W.STATE_TABLE, schema)
    ledger = G.ledger_from_state(current, W.read(wh, "dds.couriers"))
    pending = wh.stage("cdm.dm_courier_ledger", ledger, "replace")
    W.validate_ledger(wh.read_pending(pending, W.LEDGER))
    wh.publish(pending)
    return W.read(wh, "cdm.dm_courier_ledger")


def refresh_ledger_stream(wh: Warehouse, stream: DataFrame, checkpoint: str) -> StreamingQuery:
    """Per batch: land new texts, append their facts, fold them into the ledger, all in one commit."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        load = wh.begin()
        W.append_new_facts(load, batch)
        fold_new_facts(load)
        load.commit()
    return _run(wh, stream, handle, checkpoint, "ledger_refresh")
