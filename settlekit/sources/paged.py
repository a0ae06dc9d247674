"""Reads the paged JSON API of the delivery platform.

The API returns a collection in pages of 50 records, selected by an ``offset`` parameter and sorted
on the server. What to read is a table: one row for each collection, with its endpoint,
its parameters and how many pages it may have. Spark tasks fetch the pages of their own rows, so
neither the requests nor the records pass through the driver. A collection is read from its first page
until one holds fewer than 50 records; if the last allowed page is full, the read fails
instead of leaving records out.

Records are kept as their exact JSON text, so landing can compare texts byte for byte.
"""

from __future__ import annotations

import itertools
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.session import ship_package

PAGE_SIZE = 50
MAX_PAGES = 2000
# Authentication headers the API expects on every request.
AUTH_HEADERS = ("X-Nickname", "X-Cohort", "X-API-KEY")


class PagingError(RuntimeError):
    """The API answered with an error status or the page budget ran out."""


def auth_headers(nickname: str, cohort: str, api_key: str) -> dict[str, str]:
    return dict(zip(AUTH_HEADERS, (nickname, cohort, api_key)))


def split_array(body: str) -> list[str]:
    """The exact text of each element of a JSON array."""
    decoder = json.JSONDecoder()
    text = body.strip()
    if not text.startswith("["):
        raise PagingError("page is not a JSON array")
    out, pos = [], 1
    while True:
        while pos < len(text) and text[pos] in " \t\r\n,":
            pos += 1
        if pos >= len(text) or text[pos] == "]":
            return out
        _, end = decoder.raw_decode(text, pos)
        out.append(text[pos:end])
        pos = end


class Transport(Protocol):
    """Gets one page: the texts of its records. An error status raises a PagingError."""

    def fetch(self, endpoint: str, params: dict[str, str], headers: dict[str, str]) -> list[str]: ...


class HttpTransport:
    """Pages from the API over HTTPS."""

    def __init__(self, base: str, timeout: float = 60.0):
        self.base = base.rstrip("/")
        self.timeout = timeout

    def fetch(self, endpoint: str, params: dict[str, str], headers: dict[str, str]) -> list[str]:
        url = f"{self.base}/{endpoint.lstrip('/')}?{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return split_array(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            raise PagingError(f"HTTP {e.code} for {url}") from e


def read_pages(transport: Transport, endpoint: str, params: dict[str, str], max_pages: int | None,
               headers: dict[str, str], first: int = 0, step: int = 1) -> Iterator[tuple[int, list[str]]]:
    """(offset, records) of the pages of one collection, up to the first short one.

    Without ``max_pages`` there may be any number. Several readers can share a collection: each takes
    every ``step``-th page from its own ``first`` one on.
    """
    for page in itertools.count(first, step) if max_pages is None else range(first, max_pages, step):
        offset = page * PAGE_SIZE
        records = transport.fetch(endpoint, {**params, "limit": str(PAGE_SIZE), "offset": str(offset)}, headers)
        yield offset, records
        if len(records) < PAGE_SIZE:
            return
        if page + 1 == max_pages:
            raise PagingError(f"{endpoint} {params}: the last of {max_pages} allowed pages is full")


def _fetched(transport: Transport, headers: dict[str, str], keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                endpoint, params, max_pages = (row.column(c)[0].as_py() for c in ("endpoint", "params", "max_pages"))
                for offset, records in read_pages(transport, endpoint, dict(params), max_pages, headers):
                    n = len(records)
                    kept = [pa.repeat(row.column(c)[0], n) for c in keep]
                    yield pa.RecordBatch.from_arrays(
                        [*kept, pa.array([offset] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(records, pa.string())],
                        [*keep, "page_offset", "position", "record"])

    return fetch


def fetch_collections(requests: DataFrame, transport: Transport, headers: dict[str, str], tasks: int | None = None) -> DataFrame:
    """Every record of the collections that ``requests`` lists, with its page_offset and its position on the page.

    ``requests`` has the columns endpoint, params (a map of texts) and max_pages; all its other
    columns come along with the records. ``tasks`` bounds how many collections are read at a time.
    Each action on the result fetches anew, so write it first if several steps need it.
    """
    ship_package(requests.sparkSession)
    keep = [c for c in requests.columns if c not in ("endpoint", "params", "max_pages")]
    kept = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in requests.select(*keep).schema.fields)
    return (requests.repartition(tasks or requests.sparkSession.sparkContext.defaultParallelism, "endpoint")
            .mapInArrow(_fetched(transport, headers, keep), f"{kept}page_offset int, position int, record string"))


def id_order() -> Column:
    """Request parameters of couriers and restaurants: sorted by id."""
    return F.create_map(*map(F.lit, ("sort_field", "id", "sort_direction", "asc")))


def window_order(window_from: Column, window_to: Column) -> Column:
    """Request parameters of the deliveries of one load window: sorted by date."""
    def text(at: Column) -> Column:
        return F.date_format(at, "yyyy-MM-dd HH:mm:ss")

    return F.create_map(F.lit("sort_field"), F.lit("date"), F.lit("sort_direction"), F.lit("asc"),
                        F.lit("from"), text(window_from), F.lit("to"), text(window_to))
