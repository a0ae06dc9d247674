"""The deliveries of the API as a Spark data source, for batch reads and for streams.

The API is polled at fixed times, and each poll asks for the load window of the month before it. Rows have the
columns of the recorded delivery polls. ``register`` makes the source known to a session::

    delivery_api.register(spark, paged.HttpTransport("https://api.example.com"), headers)
    spark.read.format("delivery_api").option("first", "2025-02-01").load().where("window_from = TIMESTAMP_NTZ '2025-03-01'")

* A batch read covers the window of every poll so far. Filters on ``window_from`` and ``window_to`` decide
  which windows are asked for.
* A stream counts the polls it has made, and goes on with the next one after a restart. Polls that it missed are made
  up for, once for each window, since they would all get today's answer.

Options: ``first``, the time of the first poll; ``until``, after which no more are made (default: now, in UTC); ``minutes``
between polls (60); ``source``, the name of the gateway; ``endpoint`` (deliveries); ``max_pages``, beyond which a window fails
(default: a window is read to its end, however many pages it has); and ``readers``, the number of tasks that share the pages of a window (4).
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from settlekit.functions.periods import python_window
from settlekit.schemas import DELIVERY_FEED
from settlekit.session import ship_package
from settlekit.sources import paged

#: Filters that a load window can be tested with.
TESTS = {ds.EqualTo: operator.eq, ds.EqualNullSafe: operator.eq, ds.GreaterThan: operator.gt, ds.GreaterThanOrEqual: operator.ge,
         ds.LessThan: operator.lt, ds.LessThanOrEqual: operator.le, ds.In: lambda value, values: value in values}


#: Above the fetch ids of all polls' first 100,000 records; from here on come the next 100,000 of each poll, and so on.
NEXT_IDS = 2 ** 36


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class WindowPages(ds.InputPartition):
    """The share of one task in the pages of a load window, and the poll that asks for it."""

    poll: int
    polled_at: dt.datetime
    window_from: dt.datetime
    window_to: dt.datetime
    reader: int


class Polls:
    """When the API is polled, and what each poll reads."""

    def __init__(self, transport: paged.Transport, headers: dict[str, str], options: dict[str, str]):
        self.transport, self.headers = transport, headers
        self.first = dt.datetime.fromisoformat(options["first"])
        self.until = dt.datetime.fromisoformat(options["until"]) if "until" in options else None
        self.every = dt.timedelta(minutes=int(options.get("minutes", 60)))
        self.source, self.endpoint = options.get("source"), options.get("endpoint", "deliveries")
        self.max_pages = int(options["max_pages"]) if "max_pages" in options else None
        self.readers = int(options.get("readers", 4))

    def due(self) -> int:
        """How many polls there have been by now."""
        return max(0, (min(self.until or _utc_now(), _utc_now()) - self.first) // self.every + 1)

    def windows(self, done: int, due: int) -> list[WindowPages]:
        """The load windows of the polls after the first ``done``, each at the last poll that asks for it."""
        last = {}
        for poll in range(done, due):
            polled_at = self.first + poll * self.every
            last[python_window(polled_at.date())] = poll, polled_at
        return [WindowPages(*at, *window, reader) for window, at in last.items() for reader in range(self.readers)]

    def read(self, part: WindowPages) -> Iterator[tuple]:
        params = {"sort_field": "date", "sort_direction": "asc", "from": str(part.window_from), "to": str(part.window_to)}
        pages = paged.read_pages(self.transport, self.endpoint, params, self.max_pages, self.headers, part.reader, self.readers)
        span = (self.max_pages or paged.MAX_PAGES) * paged.PAGE_SIZE
        for offset, records in pages:
            further, place = divmod(offset, span)
            received_at, first_id = _utc_now(), further * NEXT_IDS + part.poll * span + place
            for position, record in enumerate(records):
                yield (first_id + position, self.source, part.polled_at, received_at, part.window_from, part.window_to, offset, record)


class WindowReader(ds.DataSourceReader):
    """Reads the windows of all polls so far that pass the filters on them."""

    def __init__(self, polls: Polls):
        self.polls, self.tests = polls, []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for f in filters:
            if type(f) in TESTS and f.attribute in (("window_from",), ("window_to",)):
                self.tests.append((f.attribute[0], type(f), f.value))
            else:
                yield f

    def partitions(self) -> list[WindowPages]:
        return [w for w in self.polls.windows(0, self.polls.due())
                if all(TESTS[kind](getattr(w, column), value) for column, kind, value in self.tests)]

    def read(self, partition: WindowPages) -> Iterator[tuple]:
        return self.polls.read(partition)


class PollStream(ds.DataSourceStreamReader):
    """Polls one after the other; the offset is the number of polls made."""

    def __init__(self, polls: Polls):
        self.polls = polls

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def latestOffset(self) -> dict:
        return {"polls": self.polls.due()}

    def partitions(self, start: dict, end: dict) -> list[WindowPages]:
        return self.polls.windows(start["polls"], end["polls"])

    def read(self, partition: WindowPages) -> Iterator[tuple]:
        return self.polls.read(partition)


class DeliveryApi(ds.DataSource):
    """The data source without a way to reach the API, which ``register`` adds."""

    transport: paged.Transport
    headers: dict[str, str]

    @classmethod
    def name(cls) -> str:
        return "delivery_api"

    def schema(self) -> StructType:
        return DELIVERY_FEED

    def reader(self, schema: StructType) -> WindowReader:
        return WindowReader(Polls(self.transport, self.headers, self.options))

    def streamReader(self, schema: StructType) -> PollStream:
        return PollStream(Polls(self.transport, self.headers, self.options))


def register(spark: SparkSession, transport: paged.Transport, headers: dict[str, str]) -> None:
    """Make the source ``delivery_api`` known to the session. The headers stay out of its options, which plans show."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(type("ConnectedDeliveryApi", (DeliveryApi,), {"transport": transport, "headers": headers}))
