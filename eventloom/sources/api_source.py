"""A Spark data source that reads a paged HTTP API into a page log.

The API opens a session for a label, then serves pages 0, 1, 2, ... of at
most ``row_count`` records, optionally bounded by ``created_after`` and
``created_before`` (epoch ns); the only end-of-data signal is an empty page.
The reader finds the end on the driver by doubling and bisection (pages
must be stable and re-readable), then hands out page ranges as partitions
that executors fetch in parallel.  Every attempt becomes one row with the
page-log columns, so ``eventloom.sources.pages`` decodes and scans it like
a stored log: retries, failed pages and the end page are all kept.

Register with ``spark.dataSource.register(PagedApiDataSource)`` and read
with ``spark.read.format("paged_api").option("label", ...)``.  Options:

- ``transport``: ``files`` (``path``: a folder ``<label>/<page>.json`` of
  bodies, a missing file answering 404) or ``http`` (``session_url`` and
  ``data_url``);
- ``label``, ``row_count`` (default 1000), ``created_after``,
  ``created_before``;
- ``max_attempts`` per page (default 3), ``pages_per_partition`` (default 8).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PAGE_LOG_SCHEMA = StructType([
    StructField("label", StringType()),
    StructField("page_number", LongType()),
    StructField("row_count", IntegerType()),
    StructField("created_after", LongType()),
    StructField("created_before", LongType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("fetched_at", TimestampNTZType()),
])


class FileTransport:
    """Pages kept as files ``<root>/<label>/<page>.json``."""

    def __init__(self, root: str):
        self.root = root

    def open_session(self, label: str) -> str:
        return label

    def fetch(self, label, page, row_count, created_after, created_before) -> tuple[int, str]:
        path = os.path.join(self.root, label, f"{page}.json")
        if not os.path.exists(path):
            return 404, ""
        with open(path, encoding="utf-8") as f:
            return 200, f.read()


class HttpTransport:
    """POST ``{"label": ...}`` to ``session_url``; GET ``data_url`` with a
    JSON body naming the label, page, size and optional bounds."""

    def __init__(self, session_url: str, data_url: str, timeout: float = 60.0):
        self.session_url, self.data_url, self.timeout = session_url, data_url, timeout

    def _call(self, url: str, method: str, payload: dict) -> tuple[int, str]:
        req = urllib.request.Request(url, data=json.dumps(payload).encode("utf-8"), method=method,
                                     headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")

    def open_session(self, label: str) -> str:
        status, _ = self._call(self.session_url, "POST", {"label": label})
        if status != 200:
            raise RuntimeError(f"could not open an API session for {label}: HTTP {status}")
        return label

    def fetch(self, label, page, row_count, created_after, created_before) -> tuple[int, str]:
        payload = {"label": label, "page_number": page, "row_count": row_count}
        if created_after is not None:
            payload["created_after"] = created_after
        if created_before is not None:
            payload["created_before"] = created_before
        return self._call(self.data_url, "GET", payload)


def make_transport(options: dict):
    kind = options.get("transport", "http")
    if kind == "files":
        return FileTransport(options["path"])
    return HttpTransport(options["session_url"], options["data_url"])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def page_has_records(body: str) -> bool | None:
    """True for a page with records, False for the empty end page, None when
    the body is not a usable page (same unwrapping rules as the decoder)."""
    t = body.strip(" \t\r\n")
    try:
        lit = json.loads(t) if t.startswith('"') else None
    except ValueError:
        lit = None
    if isinstance(lit, str):
        t = lit
    elif len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1]
    try:
        obj = json.loads(t)
        data = json.loads(obj["data"]) if isinstance(obj, dict) and isinstance(obj.get("data"), str) else None
    except ValueError:
        return None
    if not isinstance(data, list) or not all(isinstance(x, dict) for x in data):
        return None
    return bool(data)


class _Pages:
    def __init__(self, options: dict):
        self.options = options
        self.label = options["label"]
        self.row_count = int(options.get("row_count", 1000))
        self.after = int(options["created_after"]) if options.get("created_after") is not None else None
        self.before = int(options["created_before"]) if options.get("created_before") is not None else None
        self.max_attempts = int(options.get("max_attempts", 3))

    def attempts(self, transport, page: int):
        """Fetch ``page`` until it is usable or attempts run out; yields one
        page-log row per attempt."""
        for attempt in range(self.max_attempts):
            try:
                status, body = transport.fetch(self.label, page, self.row_count, self.after, self.before)
            except OSError as e:
                status, body = 599, str(e)
            row = (self.label, page, self.row_count, self.after, self.before, status, body, _now())
            yield row
            if status == 200 and page_has_records(body) is not None:
                return
            time.sleep(min(2 ** attempt * 0.1, 5.0))

    def usable(self, transport, page: int) -> bool | None:
        last = None
        for last in self.attempts(transport, page):
            pass
        return page_has_records(last[6]) if last and last[5] == 200 else None


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.pages = _Pages(self.options)

    def _end_page(self) -> int:
        """First empty page, found by doubling then bisection; a page that
        cannot be read counts as the end of what can be scanned."""
        transport = make_transport(self.options)
        transport.open_session(self.pages.label)

        def has_records(p: int) -> bool:
            return bool(self.pages.usable(transport, p))

        if not has_records(0):
            return 0
        lo, hi = 0, 1
        while has_records(hi):
            lo, hi = hi, hi * 2
        while hi - lo > 1:
            mid = (lo + hi) // 2
            if has_records(mid):
                lo = mid
            else:
                hi = mid
        return hi

    def partitions(self):
        end = self._end_page()
        step = int(self.options.get("pages_per_partition", 8))
        return [PageRange(p, min(p + step - 1, end)) for p in range(0, end + 1, step)]

    def read(self, partition: PageRange):
        transport = make_transport(self.options)
        for page in range(partition.first, partition.last + 1):
            yield from self.pages.attempts(transport, page)


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")``: the page log of one API session."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self):
        return PAGE_LOG_SCHEMA

    def reader(self, schema: StructType):
        return PagedApiReader(self.options)


def read_api_pages(spark: SparkSession, **options) -> DataFrame:
    """Fetch one API session's page log and checkpoint it.  A live API read
    is not repeatable (every read fetches again, at new times), so the log
    is fetched once and stored before it is scanned several ways."""
    from eventloom.storage import checkpoint

    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format(PagedApiDataSource.name())
    for k, v in options.items():
        if v is not None:
            reader = reader.option(k, str(v))
    return checkpoint(reader.load())
