"""One run of the loader: from the order export and the API's pages to the staging tables.

The records that the API returns are written once and then landed, so the API is asked once. All three
staging tables change in one commit. A run that stops before it leaves them as they were and can
simply be repeated; records that an earlier run has landed are not landed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.plans import warehouse as W
from settlekit.schemas import FETCHED
from settlekit.sources import documents, paged
from settlekit.sources.tables import Warehouse

FETCHED_TABLE = "stg.fetched"


def page_requests(polls: DataFrame, orders: DataFrame) -> DataFrame:
    """What to ask the API for: the ``polls`` with parameters and page budgets.

    A poll has an entity ('couriers', 'restaurants' or 'deliveries'), an endpoint, its source and
    polled_at, and for deliveries a load window. The orders in the window set how many pages the
    deliveries may have.
    """
    deliveries = polls.where("entity = 'deliveries'").withColumn("as_of", F.to_date("polled_at"))
    counted = documents.window_order_counts(orders, deliveries)
    windowed = (counted.withColumn("params", paged.window_order(F.col("window_from"), F.col("window_to")))
                .withColumn("max_pages", F.col("page_budget").cast("int")))
    others = (polls.where("entity <> 'deliveries'").withColumn("params", paged.id_order())
              .withColumn("max_pages", F.lit(paged.MAX_PAGES)))
    columns = [*polls.columns, "params", "max_pages"]
    return windowed.select(*columns).unionByName(others.select(*columns))


def load_raw_data(wh: Warehouse, polls: DataFrame, orders: DataFrame, transport: paged.Transport, headers: dict[str, str]) -> None:
    """Fetch all ``polls`` (see ``page_requests``) and land what they return."""
    records = paged.fetch_collections(page_requests(polls, orders), transport, headers)
    # The written ids are the same for every later step, whichever executor reads them.
    rows = records.withColumn("fetch_id", F.monotonically_increasing_id()).withColumnRenamed("record", "payload")
    load = wh.begin()
    load.replace(FETCHED_TABLE, rows.select(*FETCHED.fieldNames()))
    fetched = load.read(FETCHED_TABLE, FETCHED)
    W.run_concurrently(
        lambda: W.land_dimension(load, "stg.couriers", fetched.where("entity = 'couriers'")),
        lambda: W.land_dimension(load, "stg.restaurants", fetched.where("entity = 'restaurants'")),
        lambda: W.land_deliveries(load, fetched.where("entity = 'deliveries'")))
    load.commit()


def staged_records(wh: Warehouse) -> DataFrame:
    """The three staging tables together; couriers and restaurants have no load window."""
    tables = [W.read(wh, f"stg.{entity}").withColumn("entity", F.lit(entity)) for entity in ("deliveries", "couriers", "restaurants")]
    rows = tables[0].unionByName(tables[1], allowMissingColumns=True).unionByName(tables[2], allowMissingColumns=True)
    return rows.select("entity", "id", "workflow_value", "from_date", "to_date")
