"""Spec files as a typed table.

``spec_table(api_specs)`` parses each spec file with the same rules the
source applies before a scan (:mod:`pagerake.spec`), so a table of specs and
a live scan never disagree about validity, defaults or the continue test.
A table of spec files is a small dimension table (one row per API resource);
the parse is a per-row Python helper run inside tasks with Arrow batches.
"""

from __future__ import annotations

from typing import Any, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import ship_self
from ..spec import (
    DEFAULT_NUM_PARTITIONS,
    DEFAULT_NUM_VALUES,
    DEFAULT_TIMEOUT_MS,
    DEFAULT_WAIT_MS,
    _as_map,
    _as_text,
    check_spec_fields,
    compress_mode,
    legacy_predicate,
    parse_spec_document,
    resolve_predicate,
)

SPEC_TABLE_SCHEMA = (
    "spec_id bigint, base_url string, records_path string, spec_json string, parsed boolean, "
    "valid boolean, reason string, page_type string, paginated boolean, location string, "
    "attr_name string, inc_step bigint, add_days int, template string, regex string, replacement string, "
    "token_key string, op string, operand string, "
    "paginator_object boolean, filter_text string, legacy boolean, declared_op string, declared_value string, "
    "method string, endpoint string, params map<string,string>, headers map<string,string>, "
    "data map<string,string>, cookies map<string,string>, ssl map<string,string>, "
    "connect_timeout_ms int, read_timeout_ms int, compress string, max_redirects int, "
    "verify_certs boolean, auto_decompress boolean, proxy string, num_partitions int, num_values int, "
    "wait_ms bigint, total_pages_key string"
)


def _int(value: Any, default: int | None) -> int | None:
    if value is None or isinstance(value, bool):
        return default
    try:
        return int(str(value).strip())
    except ValueError:
        return default


def _bool(value: Any, default: bool) -> bool:
    if isinstance(value, bool):
        return value
    if isinstance(value, str) and value.strip().lower() in ("true", "false"):
        return value.strip().lower() == "true"
    return default


def _safe_map(value: Any) -> dict | None:
    try:
        return _as_map(value)
    except Exception:
        return None


def describe_spec(spec_id: int, base_url: str | None, records_path: str | None, text: str | None) -> dict:
    """One spec file as a flat record of settings, validity and paging rules."""
    doc = parse_spec_document(text)
    row: dict[str, Any] = {"spec_id": spec_id, "base_url": base_url, "records_path": records_path,
                           "spec_json": text, "parsed": doc is not None}
    reason = check_spec_fields(doc, base_url)
    row.update(valid=reason is None, reason=reason)
    if doc is None:
        return row
    attr = _safe_map(doc.get("paginatorAttr")) or {}
    raw_pag = doc.get("paginator")
    pag = _safe_map(raw_pag) or {}
    predicate = resolve_predicate(pag) if pag else None
    paginated = bool(pag) or bool(attr)
    proxy_host, proxy_port = _as_text(doc.get("proxyHost")), _int(doc.get("proxyPort"), 0)
    row.update(
        page_type=attr.get("type"),
        paginated=paginated,
        location=attr.get("reqLocation"),
        attr_name=attr.get("attrName"),
        inc_step=_int(attr.get("incStep"), 1),
        add_days=_int(attr.get("addDays"), None),
        template=attr.get("template"),
        regex=attr.get("regex"),
        replacement=attr.get("replacement", "") if attr.get("regex") is not None else None,
        token_key=pag.get("key"),
        op=predicate[0] if predicate else None,
        operand=predicate[1] if predicate else None,
        paginator_object=isinstance(raw_pag, dict),
        filter_text=pag.get("validationFilter"),
        legacy="validationFilter" in pag,
        declared_op=pag.get("op"),
        declared_value=pag.get("value"),
        method=(_as_text(doc.get("requestMethod")) or "GET"),
        endpoint=(_as_text(doc.get("endpoint")) or ""),
        params=_safe_map(doc.get("params")) or {},
        headers=_safe_map(doc.get("headers")) or {},
        data=_safe_map(doc.get("data")) or {},
        cookies=_safe_map(doc.get("cookies")) or {},
        ssl=_safe_map(doc.get("sslContext")) or {},
        connect_timeout_ms=_int(doc.get("connectTimeoutMili"), DEFAULT_TIMEOUT_MS),
        read_timeout_ms=_int(doc.get("readTimeoutMili"), DEFAULT_TIMEOUT_MS),
        compress=compress_mode(doc.get("compress")),
        max_redirects=_int(doc.get("maxRedirects"), 0),
        verify_certs=_bool(doc.get("verifySslCerts"), True),
        auto_decompress=_bool(doc.get("autoDecompress"), True),
        proxy=f"{proxy_host}:{proxy_port}" if proxy_host and proxy_port else None,
        num_partitions=_int(doc.get("numPartitions"), DEFAULT_NUM_PARTITIONS),
        num_values=_int(doc.get("numValues"), DEFAULT_NUM_VALUES),
        wait_ms=_int(doc.get("waitMili"), DEFAULT_WAIT_MS),
        total_pages_key=_as_text(doc.get("totalPagesKey")),
    )
    return row


def spec_table(api_specs: DataFrame) -> DataFrame:
    """``api_specs`` (spec_id, base_url, spec_json, records_path) as typed, validated settings."""
    ship_self(api_specs.sparkSession)
    schema = StructType.fromDDL(SPEC_TABLE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    map_fields = [f.name for f in schema.fields if f.dataType.typeName() == "map"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rec in batch.to_pylist():
                row = describe_spec(rec["spec_id"], rec["base_url"], rec["records_path"], rec["spec_json"])
                for name in map_fields:
                    if row.get(name) is not None:
                        row[name] = list(row[name].items())
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return api_specs.select("spec_id", "base_url", "records_path", "spec_json").mapInArrow(run, schema)


__all__ = ["spec_table", "describe_spec", "SPEC_TABLE_SCHEMA", "legacy_predicate"]
