"""Table-driven fetch: one page chain per row of a request table, across the cluster.

``fetch_pages(requests_df, options)`` spreads the request rows over tasks
(round robin, so a hot tenant's many chains land on many tasks) and runs each
row's whole chain inside one task with ``mapInArrow``.  Every request-table
column passes through to each page row, followed by ``value, page_index,
request_value, status, attempts, error``.

Recognised request columns override the spec for that row: ``base_url``,
``endpoint``, ``method`` (or ``request_method`` / ``requestMethod``),
``params``, ``headers``, ``data`` and ``cookies`` (map entries override the
spec's entries key by key, header names without case), and ``spec_json``
(a whole spec document for that row; reader options still win over it).
A chain goes on where an earlier run stopped if its row has ``resume_value``
(the paging value to send first) and ``resume_index`` (that page's index);
``max_pages`` ends it after so many more pages.

The same loop is available in SQL as the ``fetch_chain`` table function::

    SELECT u.user_id, p.*
    FROM users u,
         LATERAL fetch_chain('https://api.example.com', '{...spec json...}',
                             map('user_id', CAST(u.user_id AS STRING))) p
"""

from __future__ import annotations

import json
from typing import Any, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..fetch import (
    PAGE_COLUMNS,
    PAGE_SCHEMA,
    FetchError,
    Pacer,
    Request,
    connection_key,
    merge_headers,
    open_session,
    page_row,
    place_value,
    run_chain,
)
from ..session import ship_self
from ..spec import Spec, SpecError, build_spec, canonical_options, load_spec, merge_fields, parse_spec_document

REQUEST_COLUMNS = ("base_url", "endpoint", "method", "request_method", "requestMethod", "params", "headers",
                   "data", "cookies", "spec_json", "resume_value", "resume_index", "max_pages")
_FLUSH_ROWS = 256
_FLUSH_BYTES = 8 << 20


def _row_spec(default: Spec | None, options: Mapping[str, Any], row: Mapping[str, Any], cache: dict) -> Spec:
    text, base = row.get("spec_json"), row.get("base_url")
    if text is None:
        if default is None:
            raise SpecError("parse", "no spec: give options or a spec_json column")
        return default if base is None else default.with_request(base_url=str(base).strip())
    key = (text, base)
    if key not in cache:
        document = parse_spec_document(text)
        if document is None:
            raise SpecError("parse", "spec_json is not a JSON object")
        fields = merge_fields(document, {k: v for k, v in options.items() if k.lower() != "path"})
        cache[key] = build_spec(fields, base if base is not None else options.get("path"))
    return cache[key]


def _as_dict(value: Any) -> dict | None:
    if value is None:
        return None
    return dict(value) if not isinstance(value, dict) else value


def row_request(spec: Spec, row: Mapping[str, Any]) -> Request:
    """The first request of a row's chain: the spec with the row's overrides applied."""
    request = Request.first(spec)
    method = row.get("method") or row.get("request_method") or row.get("requestMethod")
    endpoint = row.get("endpoint")
    params, data, cookies = (_as_dict(row.get(k)) for k in ("params", "data", "cookies"))
    return Request(
        base_url=request.base_url,
        method=method.strip().upper() if method and method.strip() else request.method,
        endpoint=endpoint.strip() if endpoint and endpoint.strip() else request.endpoint,
        params={**request.params, **(params or {})},
        headers=merge_headers(request.headers, _as_dict(row.get("headers"))),
        data={**request.data, **(data or {})},
        cookies={**request.cookies, **(cookies or {})},
    )


def _spec_options(spec: Spec | Mapping[str, Any] | None) -> tuple[Spec | None, dict]:
    if isinstance(spec, Spec):
        return spec, {}
    options = canonical_options(dict(spec or {}))
    try:
        return load_spec(options), options
    except SpecError:
        if "spec_json" in options:
            raise
        return None, options


def fetch_pages(requests_df: DataFrame, spec: Spec | Mapping[str, Any] | None = None, *,
                partitions: int | None = None) -> DataFrame:
    """Run one chain per request row, in parallel; pages keep the row's columns.

    ``spec`` is a :class:`Spec` or reader-style options (``path`` is the base
    URL).  Rows may bring their own ``spec_json``.  A request column named
    like an output column is rejected before anything is fetched.
    """
    ship_self(requests_df.sparkSession)
    clash = sorted(set(requests_df.columns) & set(PAGE_COLUMNS))
    if clash:
        raise ValueError(f"request columns clash with page columns: {clash}; rename them first")
    default, options = _spec_options(spec)
    if default is None and "spec_json" not in requests_df.columns:
        load_spec(options)  # raises the validation error
    out_schema = StructType(requests_df.schema.fields + StructType.fromDDL(PAGE_SCHEMA).fields)
    arrow_schema = to_arrow_schema(out_schema)
    names = requests_df.columns
    keep_errors = (default.on_error if default is not None else str(options.get("onError", "fail")).lower()) == "keep"
    n = partitions or (default.num_partitions if default is not None else requests_df.rdd.getNumPartitions())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict = {}
        sessions: dict = {}
        pacers: dict = {}
        out: list[dict] = []
        size = 0
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    try:
                        spec_row = _row_spec(default, options, row, cache)
                    except SpecError as exc:
                        if not keep_errors:
                            raise
                        out.append({**{k: row[k] for k in names}, **page_row(None, 0, None, None, 0, str(exc))})
                        continue
                    session_key = connection_key(spec_row)
                    if session_key not in sessions:
                        sessions[session_key] = open_session(spec_row)
                    pacer = pacers.setdefault(spec_row.wait_ms, Pacer(spec_row.wait_ms))
                    request = row_request(spec_row, row)
                    if row.get("resume_value") is not None:
                        try:
                            request = place_value(spec_row, request, row["resume_value"])
                        except FetchError as exc:
                            if not keep_errors:
                                raise
                            out.append({**{k: row[k] for k in names}, **page_row(None, row.get("resume_index") or 0, row["resume_value"], None, 0, str(exc))})
                            continue
                    for page in run_chain(sessions[session_key], spec_row, request, pacer, start_index=row.get("resume_index") or 0,
                                          max_pages=row.get("max_pages")):
                        record = {k: row[k] for k in names}
                        record.update(page)
                        out.append(record)
                        size += len(page["value"] or "")
                        if len(out) >= _FLUSH_ROWS or size >= _FLUSH_BYTES:
                            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                            out, size = [], 0
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
        finally:
            for session in sessions.values():
                session.close()

    return requests_df.repartition(n).mapInArrow(run, out_schema)


@udtf(returnType=PAGE_SCHEMA)
class FetchChain:
    """SQL table function ``fetch_chain(base_url, spec_json[, params[, headers[, data[, cookies]]]])``.

    Runs one whole chain per call; the maps override the spec key by key.
    """

    def __init__(self):
        self._cache: dict = {}
        self._sessions: dict = {}
        self._pacers: dict = {}

    def eval(self, base_url: str, spec_json: str, params=None, headers=None, data=None, cookies=None):
        row = {"base_url": base_url, "spec_json": spec_json, "params": params, "headers": headers,
               "data": data, "cookies": cookies}
        spec = _row_spec(None, {}, row, self._cache)
        key = connection_key(spec)
        if key not in self._sessions:
            self._sessions[key] = open_session(spec)
        pacer = self._pacers.setdefault(spec.wait_ms, Pacer(spec.wait_ms))
        for page in run_chain(self._sessions[key], spec, row_request(spec, row), pacer):
            yield tuple(page[c] for c in PAGE_COLUMNS)

    def terminate(self):
        for session in self._sessions.values():
            session.close()
