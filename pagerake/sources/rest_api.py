"""The ``rest_api`` data source: a paginated HTTP API read as a table or a stream.

Batch::

    pagerake.register(spark)
    pages = (spark.read.format("rest_api")
             .options(specPath="orders.json", waitMili="0")
             .load("https://api.example.com"))

One row per successful response (``value``); with ``includeMetadata`` or
``onError=keep`` also ``page_index, request_value, status, attempts, error``.

Planning: when page numbers are known in advance (increment paging by 1 with
``totalPages`` or ``totalPagesKey``) the first page is fetched on the driver
to learn the page count, and the scan is split into contiguous page ranges,
one per partition, so partitions fetch at the same time; the probed page is
handed to the first partition and never requested again.  Otherwise the scan
is one chain in one partition, because each request depends on the previous
response.

Streams: page-numbered APIs are read by executors in page ranges, the
offset being the server's page count; cursor APIs are polled one trigger at a
time, the offset holding the page position and the next paging value (never
credentials).  Re-polling the last page of a finished chain emits it again
only when its body changed; consumers keep the latest version per
``page_index``.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import PySparkNotImplementedError
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
    SimpleDataSourceStreamReader,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from ..fetch import (
    PAGE_SCHEMA,
    FetchError,
    Pacer,
    PageResult,
    Request,
    continues,
    fetch_page,
    fetch_page_range,
    next_value,
    open_session,
    parse_body,
    place_value,
    probe_total_pages,
    range_mode,
    request_value,
    run_chain,
    token_of,
)
from ..spec import Spec, load_spec

VALUE_SCHEMA = "value string"
# A task hands its pages on once it holds this many, or bodies of this many characters.
BATCH_ROWS = 256
BATCH_CHARS = 8 << 20


def _schema_of(spec: Spec) -> str:
    return PAGE_SCHEMA if (spec.include_metadata or spec.on_error == "keep") else VALUE_SCHEMA


def _to_tuple(row: dict, metadata: bool) -> tuple:
    if not metadata:
        return (row["value"],)
    return (row["value"], row["page_index"], row["request_value"], row["status"], row["attempts"], row["error"])


def _batches(rows: Iterable[dict], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Pages as Arrow batches of few bytes; Spark would gather rows by number, whole bodies included."""
    arrow_schema, metadata = to_arrow_schema(schema), len(schema) > 1
    out: list[tuple] = []
    size = 0
    for row in rows:
        out.append(_to_tuple(row, metadata))
        size += len(row["value"] or "")
        if len(out) >= BATCH_ROWS or size >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist([dict(zip(arrow_schema.names, page)) for page in out], schema=arrow_schema)
            out, size = [], 0
    if out:
        yield pa.RecordBatch.from_pylist([dict(zip(arrow_schema.names, page)) for page in out], schema=arrow_schema)


def _split(count: int, parts: int) -> list[tuple[int, int]]:
    """Contiguous ranges over ``count`` items; the first ``count % parts`` get one extra."""
    parts = max(1, min(parts, count))
    size, extra = divmod(count, parts)
    out, start = [], 0
    for i in range(parts):
        stop = start + size + (1 if i < extra else 0)
        out.append((start, stop))
        start = stop
    return out


@dataclass
class PageRangePartition(InputPartition):
    """Page numbers ``start`` .. ``stop - 1``; ``probe`` is the already fetched first page."""

    start: int
    stop: int
    first_number: int
    probe: PageResult | None = None


@dataclass
class ChainPartition(InputPartition):
    """One whole chain, from the spec's first request."""

    index: int = 0


class RestApiDataSource(DataSource):
    """``spark.read.format("rest_api")`` / ``spark.readStream.format("rest_api")``."""

    @classmethod
    def name(cls) -> str:
        return "rest_api"

    def _spec(self) -> Spec:
        return load_spec(self.options)

    def schema(self) -> str:
        return _schema_of(self._spec())

    def reader(self, schema: StructType) -> DataSourceReader:
        spec = self._spec()
        _check_schema(schema, spec)
        return RestApiReader(spec, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        spec = self._spec()
        _check_schema(schema, spec)
        if not range_mode(spec):
            raise PySparkNotImplementedError(
                errorClass="NOT_IMPLEMENTED", messageParameters={"feature": "page-range reading of cursor streams"})
        return PageRangeStreamReader(spec, schema)

    def simpleStreamReader(self, schema: StructType) -> SimpleDataSourceStreamReader:
        spec = self._spec()
        _check_schema(schema, spec)
        return CursorStreamReader(spec)


def _expected_types(spec: Spec) -> list:
    if _schema_of(spec) == VALUE_SCHEMA:
        return [StringType()]
    return [StringType(), LongType(), StringType(), IntegerType(), IntegerType(), StringType()]


def _check_schema(schema: StructType, spec: Spec) -> None:
    """A user schema may rename the single value column; any other shape is rejected."""
    if [f.dataType for f in schema.fields] != _expected_types(spec):
        raise ValueError(
            f"the rest_api source returns {_schema_of(spec)}; parse records with "
            "pagerake.parse_records instead of a reader schema"
        )


class RestApiReader(DataSourceReader):
    def __init__(self, spec: Spec, schema: StructType | None = None):
        self.spec = spec
        self.schema = schema or StructType.fromDDL(_schema_of(spec))

    def partitions(self) -> list[InputPartition]:
        spec = self.spec
        if not range_mode(spec):
            return [ChainPartition(0)]
        first = int(str(spec.first_value()).strip())
        probe = None
        if spec.total_pages is not None:
            total = spec.total_pages
        else:
            session = open_session(spec)
            try:
                total, probe = probe_total_pages(session, spec, Pacer(spec.wait_ms))
            finally:
                session.close()
        if total is None:  # the failed first page is all there is to report
            total = first
        count = max(0, min(total - first + 1, spec.num_values))
        if count == 0:
            return [ChainPartition(0)] if probe is None else [PageRangePartition(first, first + 1, first, probe)]
        ranges = _split(count, spec.num_partitions)
        return [
            PageRangePartition(first + a, first + b, first, probe if a == 0 else None)
            for a, b in ranges
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        spec = self.spec
        session = open_session(spec)
        pacer = Pacer(spec.wait_ms)
        try:
            if isinstance(partition, PageRangePartition):
                rows = fetch_page_range(session, spec, partition.first_number, partition.start,
                                        partition.stop, pacer, partition.probe)
            else:
                rows = run_chain(session, spec, Request.first(spec), pacer)
            yield from _batches(rows, self.schema)
        finally:
            session.close()


class PageRangeStreamReader(DataSourceStreamReader):
    """Page-numbered stream: the latest offset is the server's page count, never lower."""

    def __init__(self, spec: Spec, schema: StructType | None = None):
        self.spec = spec
        self.schema = schema or StructType.fromDDL(_schema_of(spec))
        self.first = int(str(spec.first_value()).strip())
        self._read = 0  # pages that earlier batches have read
        self._latest = 0  # the highest page count seen, also in the offsets of earlier runs

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        spec = self.spec
        if spec.total_pages is not None:
            total = spec.total_pages
        else:
            session = open_session(spec)
            try:
                total, _probe = probe_total_pages(session, spec, Pacer(spec.wait_ms))
            finally:
                session.close()
        self._latest = max(self._latest, min((total or 0) - self.first + 1, spec.num_values))
        return {"pages": self._latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        lo, hi = int(start["pages"]), int(end["pages"])
        # after a restart the server may first report fewer pages than were read; those stay read
        self._read = lo = max(self._read, lo)
        self._latest = max(self._latest, lo)
        if hi <= lo:
            return []
        return [
            PageRangePartition(self.first + lo + a, self.first + lo + b, self.first)
            for a, b in _split(hi - lo, self.spec.num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        spec = self.spec
        session = open_session(spec)
        try:
            yield from _batches(fetch_page_range(session, spec, partition.first_number, partition.start,
                                                 partition.stop, Pacer(spec.wait_ms)), self.schema)
        finally:
            session.close()

    def commit(self, end: dict) -> None:
        pass


def _digest(body: str | None) -> str | None:
    return None if body is None else hashlib.sha256(body.encode("utf-8")).hexdigest()


class CursorStreamReader(SimpleDataSourceStreamReader):
    """Cursor stream polled on the driver.

    A trigger reads to the end of the chain, so an ``availableNow`` run is complete; with
    ``maxPagesPerTrigger`` it reads that many pages and the next trigger goes on.  The chain ends
    at a paging value already sent in the same trigger.  It pauses after ``numValues`` pages in all;
    a restart with a higher number reads on.

    Offset: ``{"page_index", "value", "done", "digest", "failures"}``.  While the chain goes on,
    ``value`` is the next paging value to send; ``failures`` counts triggers that ended in an error row.  Once the last page
    was read (``done``), ``value`` is that page's paging value and the page
    is re-polled each trigger; it is emitted again only if its digest changed.
    """

    def __init__(self, spec: Spec):
        self.spec = spec

    def schema(self) -> str:
        return PAGE_SCHEMA

    def initialOffset(self) -> dict:
        return {"page_index": 0, "value": self.spec.first_value(), "done": False, "digest": None, "failures": 0}

    def _request_for(self, value):
        request = Request.first(self.spec)
        if self.spec.location is None:
            return request
        if value is None:
            if self.spec.location == "endpoint":
                return request
            params = dict(getattr(request, self.spec.location))
            params.pop(self.spec.attr_name, None)
            from dataclasses import replace
            return replace(request, **{self.spec.location: params})
        return place_value(self.spec, request, value)

    def _poll(self, start: dict, max_pages: int | None) -> tuple[list[tuple], dict]:
        spec = self.spec
        session = open_session(spec)
        pacer = Pacer(spec.wait_ms)
        rows: list[tuple] = []
        index, value = int(start["page_index"]), start["value"]
        try:
            request = self._request_for(value)
            budget = max_pages if max_pages is not None else spec.num_values
            failures = int(start.get("failures", 0))
            sent = {value}
            first_poll_of_done = bool(start.get("done"))
            while budget > 0 and (index < spec.num_values or first_poll_of_done):
                result = fetch_page(session, spec, request, pacer)
                if result.error is not None:
                    if spec.on_error == "fail":
                        raise FetchError(f"page {index} failed after {result.attempts} attempt(s): {result.error}")
                    rows.append((None, index, value, result.status, result.attempts, result.error))
                    return rows, {"page_index": index, "value": value, "done": False, "digest": None, "failures": failures + 1}
                digest = _digest(result.body)
                if first_poll_of_done and digest == start.get("digest"):
                    return rows, dict(start)
                first_poll_of_done = False
                rows.append((result.body, index, value, result.status, result.attempts, None))
                budget -= 1
                token = token_of(parse_body(result.body), spec.token_key) if spec.paginated else "null"
                nxt = next_value(spec, value, token) if spec.paginated and continues(token, spec.op, spec.operand) else None
                if nxt is None or nxt in sent:
                    return rows, {"page_index": index, "value": value, "done": True, "digest": digest, "failures": failures}
                index, value = index + 1, nxt
                sent.add(nxt)
                request = place_value(spec, request, nxt)
            return rows, {"page_index": index, "value": value, "done": False, "digest": None, "failures": failures} if rows else dict(start)
        finally:
            session.close()

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        rows, end = self._poll(start, self.spec.max_pages_per_trigger)
        return iter(rows), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        """Replay of a planned batch after a restart: fetch again from ``start`` up to ``end``."""
        failed = int(end.get("failures", 0)) > int(start.get("failures", 0))
        pages = int(end["page_index"]) - int(start["page_index"]) + (bool(end.get("done")) or failed)
        rows, _ = self._poll(start, pages) if pages else ([], end)
        return iter(rows)

    def commit(self, end: dict) -> None:
        pass
