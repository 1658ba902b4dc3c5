"""Request specs: how one request looks and how the next one is derived.

A spec is the JSON document a scan is configured with (the same field names
that existing spec files use, including the ``Mili`` spelling), optionally
overridden field by field by reader options.  ``load_spec`` merges, applies
defaults, validates and returns an immutable, picklable :class:`Spec` that
is shipped to every fetch task.  ``check_spec_fields`` gives the first
failing reason for a spec document; the same rules are applied to tables of
spec files by :mod:`pagerake.plans.specs`.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field, replace
from typing import Any, Mapping

# Paging styles a chain can use.
PAGING_TYPES = ("increment", "value_inc", "value", "eval")
# Places the next paging value can be written to.
LOCATIONS = ("params", "headers", "data", "cookies", "endpoint")
MAP_LOCATIONS = ("params", "headers", "data", "cookies")
# Declared continue tests (the token is compared with the operand).
PREDICATE_OPS = ("eq", "ne", "in", "matches", "lt", "le", "gt", "ge")
# HTTP verbs a chain may send.
METHODS = ("GET", "POST", "PUT", "PATCH", "DELETE", "HEAD")

# Defaults of a spec field that is absent or JSON null.
DEFAULT_TIMEOUT_MS = 30000
DEFAULT_NUM_PARTITIONS = 200
DEFAULT_NUM_VALUES = 2147483647
DEFAULT_WAIT_MS = 1001

# Spec fields, as written in spec files.
MAP_FIELDS = ("headers", "data", "cookies", "params", "paginatorAttr", "paginator", "sslContext")
STRING_FIELDS = ("endpoint", "requestMethod", "compress", "proxyHost")
INT_FIELDS = (
    "connectTimeoutMili", "readTimeoutMili", "numPartitions", "numValues",
    "waitChanSec", "maxRedirects", "proxyPort", "waitMili",
)
BOOL_FIELDS = ("autoDecompress", "verifySslCerts")
# Options this library adds on top of the spec file fields.
EXTRA_FIELDS = (
    "specPath", "totalPages", "totalPagesKey", "maxRetries", "onError",
    "includeMetadata", "maxPagesPerTrigger", "transport", "transportArgs",
)
ALL_FIELDS = MAP_FIELDS + STRING_FIELDS + INT_FIELDS + BOOL_FIELDS + EXTRA_FIELDS
_CANONICAL = {name.lower(): name for name in ALL_FIELDS}

_LEGACY_FILTER = re.compile(r'^(==|!=) "([^"]*)"$')


class SpecError(ValueError):
    """A spec that cannot be run; ``reason`` is a short machine-readable code."""

    def __init__(self, reason: str, message: str):
        super().__init__(f"invalid spec ({reason}): {message}")
        self.reason = reason


def _as_text(value: Any) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return str(value)


def _as_map(value: Any) -> dict[str, str]:
    if value is None:
        return {}
    if isinstance(value, str):
        value = json.loads(value) if value.strip() else {}
    if not isinstance(value, dict):
        raise SpecError("parse", "map fields must be JSON objects")
    return {str(k): _as_text(v) for k, v in value.items() if v is not None}


def _as_int(value: Any, default: int | None) -> int | None:
    if value is None:
        return default
    if isinstance(value, bool):
        raise SpecError("parse", f"expected an integer, got {value!r}")
    try:
        return int(str(value).strip())
    except ValueError as exc:
        raise SpecError("parse", f"expected an integer, got {value!r}") from exc


def _as_bool(value: Any, default: bool) -> bool:
    if value is None:
        return default
    if isinstance(value, bool):
        return value
    text = str(value).strip().lower()
    if text in ("true", "1", "yes"):
        return True
    if text in ("false", "0", "no"):
        return False
    raise SpecError("parse", f"expected a boolean, got {value!r}")


def parse_spec_document(text: str | None) -> dict[str, Any] | None:
    """Parse spec file text; ``None`` unless it is a JSON object.  Null fields are dropped."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict):
        return None
    return {k: v for k, v in doc.items() if v is not None}


def canonical_options(options: Mapping[str, Any]) -> dict[str, Any]:
    """Map option names, matched without case, to spec field names; unknown names are kept."""
    out: dict[str, Any] = {}
    for key, value in options.items():
        out[_CANONICAL.get(key.lower(), key)] = value
    return out


def merge_fields(document: Mapping[str, Any] | None, options: Mapping[str, Any]) -> dict[str, Any]:
    """Spec file fields overridden field by field by explicit options (options win)."""
    fields = dict(document or {})
    for key, value in canonical_options(options).items():
        if key in ("path", "specPath") or value is None:
            continue
        if key in MAP_FIELDS and isinstance(value, str):
            value = json.loads(value) if value.strip() else {}
        fields[key] = value
    return fields


def legacy_predicate(text: str | None) -> tuple[str, str] | None:
    """Translate ``== "x"`` / ``!= "x"`` (outer spaces ignored) to ``(op, operand)``; never evaluates."""
    if text is None:
        return None
    match = _LEGACY_FILTER.match(text.strip())
    if not match:
        return None
    return ("eq" if match.group(1) == "==" else "ne", match.group(2))


def resolve_predicate(paginator: Mapping[str, Any]) -> tuple[str, str] | None:
    """The continue test of a paginator: a supported legacy filter, else declared op/value."""
    legacy = legacy_predicate(_as_text(paginator.get("validationFilter")))
    if legacy is not None:
        return legacy
    op, value = paginator.get("op"), paginator.get("value")
    if op in PREDICATE_OPS and value is not None:
        return op, _as_text(value)
    return None


def check_spec_fields(fields: Mapping[str, Any] | None, base_url: str | None) -> str | None:
    """First failing reason of a spec document, or ``None`` when it can run.

    Reasons, checked in this order: parse, base_url, type, location, attr_name,
    start, eval, predicate, ssl.
    """
    if fields is None:
        return "parse"
    if base_url is None or not str(base_url).strip():
        return "base_url"
    try:
        attr = _as_map(fields.get("paginatorAttr"))
        pag = _as_map(fields.get("paginator"))
        ssl = _as_map(fields.get("sslContext"))
    except (SpecError, ValueError):
        return "parse"
    if pag or attr:
        if attr.get("type") not in PAGING_TYPES:
            return "type"
        location = attr.get("reqLocation")
        if location not in LOCATIONS:
            return "location"
        name = attr.get("attrName")
        if location != "endpoint" and name is None:
            return "attr_name"
        if attr["type"] == "increment" and location != "endpoint":
            try:
                start_map = _as_map(fields.get(location))
            except (SpecError, ValueError):
                return "parse"
            if name not in start_map:
                return "start"
        if attr["type"] == "eval":
            if "eval" in attr or not any(k in attr for k in ("addDays", "template", "regex")):
                return "eval"
        if pag.get("key") is None or resolve_predicate(pag) is None:
            return "predicate"
    if "secureRandom" in ssl or any(
        str(ssl.get(k, "")).lower().endswith(".jks") for k in ("identityMaterial", "trustMaterial")
    ):
        return "ssl"
    return None


# JSONPath subset understood by token extraction: $, .name, ['name'], [n], .length()
_PATH_STEP = re.compile(r"""\.([A-Za-z_$][\w$-]*)|\[\s*'([^']*)'\s*\]|\[\s*"([^"]*)"\s*\]|\[\s*(-?\d+)\s*\]""")


def parse_json_path(path: str) -> tuple[list[str | int], bool]:
    """Split a JSONPath into steps; returns ``(steps, length)``.  Raises for unsupported syntax."""
    text = path.strip()
    if not text.startswith("$"):
        raise SpecError("predicate", f"JSON path must start with $: {path!r}")
    length = False
    if text.endswith(".length()"):
        text, length = text[: -len(".length()")], True
    steps: list[str | int] = []
    pos = 1
    while pos < len(text):
        match = _PATH_STEP.match(text, pos)
        if not match:
            raise SpecError("predicate", f"unsupported JSON path syntax: {path!r}")
        name = match.group(1) or match.group(2) or match.group(3)
        steps.append(int(match.group(4)) if match.group(4) is not None else name)
        pos = match.end()
    return steps, length


@dataclass(frozen=True)
class Spec:
    """A validated request spec plus the scan options of this library."""

    base_url: str
    method: str = "GET"
    endpoint: str = ""
    params: dict = field(default_factory=dict)
    headers: dict = field(default_factory=dict)
    data: dict = field(default_factory=dict)
    cookies: dict = field(default_factory=dict)
    paging_type: str | None = None
    location: str | None = None
    attr_name: str | None = None
    inc_step: int = 1
    add_days: int | None = None
    template: str | None = None
    regex: str | None = None
    replacement: str = ""
    token_key: str | None = None
    op: str | None = None
    operand: str | None = None
    connect_timeout_ms: int = DEFAULT_TIMEOUT_MS
    read_timeout_ms: int = DEFAULT_TIMEOUT_MS
    auto_decompress: bool = True
    compress: str = "none"
    max_redirects: int = 0
    verify_certs: bool = True
    proxy_host: str | None = None
    proxy_port: int = 0
    ssl: dict = field(default_factory=dict)
    num_partitions: int = DEFAULT_NUM_PARTITIONS
    num_values: int = DEFAULT_NUM_VALUES
    wait_ms: int = DEFAULT_WAIT_MS
    total_pages: int | None = None
    total_pages_key: str | None = None
    max_retries: int = 3
    on_error: str = "fail"
    include_metadata: bool = False
    max_pages_per_trigger: int | None = None
    transport: str | None = None
    transport_args: str | None = None

    @property
    def paginated(self) -> bool:
        return self.paging_type is not None

    @property
    def proxy(self) -> str | None:
        if self.proxy_host and self.proxy_port:
            return f"{self.proxy_host}:{self.proxy_port}"
        return None

    def first_value(self) -> str | None:
        """The paging value the first request sends."""
        if self.location is None:
            return None
        if self.location == "endpoint":
            return self.endpoint
        return getattr(self, self.location).get(self.attr_name)

    def with_request(self, **overrides: Any) -> "Spec":
        return replace(self, **overrides)


def compress_mode(value: Any) -> str:
    text = (_as_text(value) or "").lower()
    return text if text in ("gzip", "deflate") else "none"


def build_spec(fields: Mapping[str, Any], base_url: str | None) -> Spec:
    """Validate merged spec fields and return the runnable :class:`Spec`."""
    reason = check_spec_fields(fields, base_url)
    if reason is not None:
        raise SpecError(reason, _REASON_TEXT[reason])
    attr = _as_map(fields.get("paginatorAttr"))
    pag = _as_map(fields.get("paginator"))
    ssl = _as_map(fields.get("sslContext"))
    paging: dict[str, Any] = {}
    if pag or attr:
        op, operand = resolve_predicate(pag)  # validated above
        if op in ("lt", "le", "gt", "ge"):
            _as_int(operand, None)
        if op == "matches":
            re.compile(operand)
        parse_json_path(pag["key"])
        paging = dict(
            paging_type=attr["type"], location=attr["reqLocation"], attr_name=attr.get("attrName"),
            inc_step=_as_int(attr.get("incStep"), 1), token_key=pag["key"], op=op, operand=operand,
            add_days=_as_int(attr.get("addDays"), None), template=attr.get("template"),
            regex=attr.get("regex"), replacement=attr.get("replacement", ""),
        )
    on_error = (_as_text(fields.get("onError")) or "fail").lower()
    if on_error not in ("fail", "keep"):
        raise SpecError("parse", "onError must be 'fail' or 'keep'")
    total_pages_key = _as_text(fields.get("totalPagesKey"))
    if total_pages_key is not None:
        parse_json_path(total_pages_key)
    spec = Spec(
        base_url=str(base_url).strip(),
        method=(_as_text(fields.get("requestMethod")) or "GET").strip().upper() or "GET",
        endpoint=(_as_text(fields.get("endpoint")) or "").strip(),
        params=_as_map(fields.get("params")),
        headers=_as_map(fields.get("headers")),
        data=_as_map(fields.get("data")),
        cookies=_as_map(fields.get("cookies")),
        connect_timeout_ms=_as_int(fields.get("connectTimeoutMili"), DEFAULT_TIMEOUT_MS),
        read_timeout_ms=_as_int(fields.get("readTimeoutMili"), DEFAULT_TIMEOUT_MS),
        auto_decompress=_as_bool(fields.get("autoDecompress"), True),
        compress=compress_mode(fields.get("compress")),
        max_redirects=_as_int(fields.get("maxRedirects"), 0),
        verify_certs=_as_bool(fields.get("verifySslCerts"), True),
        proxy_host=_as_text(fields.get("proxyHost")),
        proxy_port=_as_int(fields.get("proxyPort"), 0),
        ssl=ssl,
        num_partitions=max(1, _as_int(fields.get("numPartitions"), DEFAULT_NUM_PARTITIONS)),
        num_values=max(1, _as_int(fields.get("numValues"), DEFAULT_NUM_VALUES)),
        wait_ms=max(0, _as_int(fields.get("waitMili"), DEFAULT_WAIT_MS)),
        total_pages=_as_int(fields.get("totalPages"), None),
        total_pages_key=total_pages_key,
        max_retries=max(0, _as_int(fields.get("maxRetries"), 3)),
        on_error=on_error,
        include_metadata=_as_bool(fields.get("includeMetadata"), False),
        max_pages_per_trigger=_as_int(fields.get("maxPagesPerTrigger"), None),
        transport=_as_text(fields.get("transport")),
        transport_args=_as_text(fields.get("transportArgs")),
        **paging,
    )
    if spec.method not in METHODS:
        raise SpecError("method", f"unsupported HTTP method {spec.method!r}")
    return spec


_REASON_TEXT = {
    "parse": "the spec is not a JSON object",
    "base_url": "a base URL (the load path) is required",
    "type": "paginatorAttr.type must be increment, value_inc, value or eval",
    "location": "paginatorAttr.reqLocation must be params, headers, data, cookies or endpoint",
    "attr_name": "paginatorAttr.attrName is required unless the location is endpoint",
    "start": "increment paging needs a start value at reqLocation/attrName",
    "eval": "eval paging takes exactly one of addDays, template or regex; code text is not run",
    "predicate": "paginator needs a key and a continue test: == \"x\", != \"x\", or op and value",
    "ssl": "sslContext takes PEM files; JKS key stores and secureRandom are not supported",
}


def read_spec_file(path: str) -> str:
    """Text of a spec file: a local path, or a URI of any store Arrow can open (``hdfs://``, ``s3://``, ``gs://``)."""
    if "://" in path:
        from pyarrow import fs

        store, inner = fs.FileSystem.from_uri(path)
        with store.open_input_stream(inner) as stream:
            return stream.read().decode("utf-8")
    with open(path, encoding="utf-8") as handle:
        return handle.read()


def load_spec(options: Mapping[str, Any], base_url: str | None = None) -> Spec:
    """Spec from reader options, over the spec file named by ``specPath`` when given."""
    opts = canonical_options(options)
    document: dict[str, Any] | None = {}
    spec_path = opts.get("specPath")
    if spec_path:
        document = parse_spec_document(read_spec_file(spec_path))
        if document is None:
            raise SpecError("parse", f"spec file {spec_path!r} is not a JSON object")
    url = base_url if base_url is not None else opts.get("path")
    return build_spec(merge_fields(document, opts), url)
