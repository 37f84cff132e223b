"""Scanning API sessions in order, one client for each.

A page of a live session exists only once the ones before it are read, so a session is
read page by page: open it, request a page until it is usable or the retries are used up,
go on to the next, and stop at the first empty page.  Sessions run in parallel, each in
one task, and every attempt becomes a row of a page log.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.sources.api_source import make_transport, page_has_records

LOG_SCHEMA = "label string, page_number long, status int, body string, fetched_at timestamp_ntz"
#: Statuses for a request that got no answer, and for a page that the log doesn't have.
NO_ANSWER, NOT_FOUND = 599, 404


def session_attempts(transport, label: str, row_count: int, retries: int, wait: float) -> Iterator[tuple[int, int, str]]:
    """Every attempt of one session, in order: page, status, body.  A session that can't be
    opened, or a page that stays unusable, ends it."""
    try:
        transport.open_session(label)
    except (OSError, RuntimeError) as error:
        yield 0, NO_ANSWER, str(error)
        return
    for page in itertools.count():
        records = None
        for attempt in range(retries + 1):
            if attempt:
                time.sleep(min(wait * 2**attempt, 60))
            try:
                status, body = transport.fetch(label, page, row_count, None, None)
            except OSError as error:
                status, body = NO_ANSWER, str(error)
            yield page, status, body
            records = page_has_records(body) if status == 200 else None
            if records is not None:
                break
        if not records:
            return


def _scan(sessions: DataFrame, clients: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], row_count: int, retries: int,
          wait: float) -> DataFrame:
    """``clients`` turns a task's rows into pairs of label and transport."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, transport in clients(batches):
            for page, status, body in session_attempts(transport, label, row_count, retries, wait):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label]), pa.array([page], pa.int64()), pa.array([status], pa.int32()), pa.array([body]),
                     pa.array([time.time_ns() // 1000], pa.timestamp("us"))],
                    names=["label", "page_number", "status", "body", "fetched_at"])

    return sessions.mapInArrow(run, LOG_SCHEMA)


def scan_live(labels: DataFrame, options: dict[str, str], row_count: int = 1000, retries: int = 3, wait: float = 0.5) -> DataFrame:
    """The page log of all sessions in ``labels`` (``label``).  ``options`` name the transport as
    for the ``paged_api`` data source.  Store the result before using it twice: reading it
    again would ask the API again."""
    def clients(batches):
        for batch in batches:
            for label in batch.column(0).to_pylist():
                yield label, make_transport(options)

    return _scan(labels.select("label").distinct().repartition("label"), clients, row_count, retries, wait)


class LoggedAnswers:
    """Plays the API for one session from its logged answers, which come in order of page and
    time.  They are read as the client goes on, so only one is held.  When those of a page are
    used up, the last one is repeated."""

    def __init__(self, answers: Iterator[tuple[int, int, str]]):
        self.answers = answers
        self.next = next(answers, None)
        self.page = self.last = None

    def open_session(self, label: str) -> str:
        return label

    def fetch(self, label, page, row_count, created_after, created_before) -> tuple[int, str]:
        if page != self.page:
            self.page, self.last = page, (NOT_FOUND, "")
            while self.next and self.next[0] < page:
                self.next = next(self.answers, None)
        if self.next and self.next[0] == page:
            self.last, self.next = self.next[1:], next(self.answers, None)
        return self.last


def scan_logged(log: DataFrame, retries: int) -> DataFrame:
    """Run the client over logged sessions: ``label``, ``page_number``, ``status``, ``body``,
    ``fetched_at``.  Returns the log of its own attempts."""
    def clients(batches):
        rows = ((label.as_py(), page.as_py(), status.as_py(), body.as_py())
                for batch in batches for label, page, status, body in zip(*batch.columns))
        for label, answers in itertools.groupby(rows, key=lambda row: row[0]):
            yield label, LoggedAnswers(row[1:] for row in answers)

    ordered = log.repartition("label").sortWithinPartitions("label", "page_number", "fetched_at")
    return _scan(ordered.select("label", "page_number", "status", "body"), clients, 0, retries, 0.0)


def most_attempts(log: DataFrame) -> int:
    """The most answers that any page of the log has."""
    return log.groupBy("label", "page_number").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
