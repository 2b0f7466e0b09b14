"""Fetching listing pages and order documents from the commerce API, on the executors.

Both sources take a *transport*: the import path (``"package.module:function"``)
of a function that performs one request. Text after a ``#`` is passed to it first,
such as the service's address. The engine never holds credentials
or an HTTP client of its own; whatever the transport returns is landed in the
same shape as the ``header_pages`` and ``order_feed`` tables, so every load
job runs unchanged on live data.

- Listing: a Python data source with one input partition per time slice
  (a creation day by default), so the partition count caps how many slices
  are fetched at once. The API stops listing after a fixed number of pages;
  a slice that would need more is split in half and each half is listed
  again, so no order is silently missed.
- Documents: ``mapInPandas`` over a frame of order ids; each task fetches its
  ids in turn and lands the body text, or the error, per id.

Every fetched page and document gets an id of its own. Land what these sources
return before reading it twice: a second read would fetch again.
"""

from __future__ import annotations

import importlib
import uuid
from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from orderlens.sources.schemas import HEADER_PAGES_DDL

# The listing API's page limit per query, and its largest page size.
MAX_PAGES = 30
PER_PAGE = 100
# Documents fetched at the same time.
REQUESTS = 32

_HEADER_FIELDS = ("orderId", "sequence", "status", "creationDate", "lastChange", "salesChannel")


def load_transport(path: str) -> Callable:
    path, _, first = path.partition("#")
    module, _, name = path.partition(":")
    function = getattr(importlib.import_module(module), name)
    return partial(function, first) if first else function


def new_id() -> int:
    return uuid.uuid4().int >> 65


class SlicePartition(InputPartition):
    def __init__(self, start: datetime, end: datetime):
        super().__init__((start, end))
        self.start = start
        self.end = end


def _iso(ts: datetime) -> str:
    return ts.strftime("%Y-%m-%dT%H:%M:%S.000Z")


class OrderListingReader(DataSourceReader):
    def __init__(self, options: dict):
        self.start = date.fromisoformat(options["start"])
        self.end = date.fromisoformat(options["end"])
        self.transport = options["transport"]
        self.max_pages = int(options.get("max_pages", MAX_PAGES))
        self.per_page = int(options.get("per_page", PER_PAGE))
        self.channel = options.get("sales_channel")

    def partitions(self):
        days = (self.end - self.start).days + 1
        first = datetime.combine(self.start, datetime.min.time())
        return [SlicePartition(first + timedelta(days=i), first + timedelta(days=i + 1)) for i in range(days)]

    def read(self, partition: SlicePartition) -> Iterator[tuple]:
        fetch = load_transport(self.transport)
        pending = [(partition.start, partition.end)]
        while pending:
            lo, hi = pending.pop()
            first = fetch(_iso(lo), _iso(hi), 1, self.per_page, self.channel)
            pages = int(first["paging"]["pages"] or 0)
            if pages > self.max_pages and hi - lo <= timedelta(seconds=1):
                raise RuntimeError(f"{pages} pages from {_iso(lo)} to {_iso(hi)}: the service lists no more than {self.max_pages}")
            if pages > self.max_pages:
                middle = lo + (hi - lo) / 2
                pending.extend([(middle, hi), (lo, middle)])
                continue
            for page in range(1, max(pages, 1) + 1):
                body = first if page == 1 else fetch(_iso(lo), _iso(hi), page, self.per_page, self.channel)
                yield self._row(lo, body)

    def _row(self, lo: datetime, body: dict) -> tuple:
        headers = [tuple(h.get(f) for f in _HEADER_FIELDS) for h in body.get("list") or []]
        p = body.get("paging") or {}
        paging = (p.get("total"), p.get("pages"), p.get("currentPage"), p.get("perPage"))
        return new_id(), lo.date(), datetime.utcnow(), headers, paging


class OrderListingSource(DataSource):
    """``spark.read.format("order_listing")``: live listing pages shaped like ``header_pages``.

    Options: ``start``, ``end`` (inclusive creation days), ``transport``, and
    optionally ``sales_channel``, ``max_pages``, ``per_page``.
    """

    @classmethod
    def name(cls) -> str:
        return "order_listing"

    def schema(self) -> str:
        return HEADER_PAGES_DDL

    def reader(self, schema) -> DataSourceReader:
        return OrderListingReader(self.options)


def read_live_pages(spark: SparkSession, start: date, end: date, transport: str,
                    sales_channel: str | None = None, max_pages: int = MAX_PAGES,
                    per_page: int = PER_PAGE) -> DataFrame:
    """Listing pages of orders created from ``start`` to ``end``, fetched by ``transport``."""
    spark.dataSource.register(OrderListingSource)
    reader = (spark.read.format("order_listing").option("start", start.isoformat()).option("end", end.isoformat())
              .option("transport", transport).option("max_pages", str(max_pages))
              .option("per_page", str(per_page)))
    if sales_channel is not None:
        reader = reader.option("sales_channel", sales_channel)
    return reader.load()


def fetch_documents(ids: DataFrame, transport: str, requests: int = REQUESTS) -> DataFrame:
    """Fetch each order id's document; lands ``order_feed`` rows plus a per-id ``error``.

    ``transport(order_id)`` returns the body text or raises; a failure lands
    a NULL body and the error text, and fails only that order. At most
    ``requests`` documents are fetched at the same time, each task asking for
    neighbouring ids in order, which services that store orders by id answer fastest.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = load_transport(transport)
        for batch in batches:
            rows = []
            for order_id in batch["order_id"]:
                fetched = datetime.utcnow()
                try:
                    body, error = get(order_id), None
                except Exception as exc:
                    body, error = None, f"{type(exc).__name__}: {exc}"[:2000]
                rows.append((new_id(), order_id, fetched, body, error))
            yield pd.DataFrame(rows, columns=["landing_id", "order_id", "fetched_at", "body", "error"])

    schema = "landing_id BIGINT, order_id STRING, fetched_at TIMESTAMP_NTZ, body STRING, error STRING"
    distinct = ids.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return distinct.repartitionByRange(requests, "order_id").sortWithinPartitions("order_id").mapInPandas(fetch, schema)
