"""The per-task page loop shared by the batch source, the stream source and
the table-driven fetch.

Everything here runs inside one Spark task (or, for cursor streams, on the
driver for one trigger): it sends one chain's requests in order with one HTTP
session, paces them, retries transient failures, reads the continue token,
derives the next paging value and places it into the next request.  Rows are
plain dicts; the callers turn them into Arrow batches or tuples.
"""

from __future__ import annotations

import datetime as _dt
import email.utils
import gzip
import heapq
import importlib
import json
import os
import re
import sys
import ssl as _ssl
import time
import zlib
from dataclasses import dataclass, replace
from http.cookiejar import DefaultCookiePolicy
from typing import Any, Iterator
from urllib.parse import urlencode, urlsplit

from .spec import Spec, SpecError, parse_json_path

# Status codes that are retried (timeouts and connection resets are too).
RETRY_STATUSES = frozenset({408, 429, *range(500, 600)})
# Shortest pause before a first retry, also for specs that ask for no pause between pages.
LEAST_RETRY_PAUSE_S = 0.05
# Most pages of a range that wait for their retries while the task goes on with others.
MOST_WAITING_PAGES = 32
# Output columns of every landed page.
PAGE_COLUMNS = ("value", "page_index", "request_value", "status", "attempts", "error")
PAGE_SCHEMA = "value string, page_index bigint, request_value string, status int, attempts int, error string"


class FetchError(RuntimeError):
    """A page failed and the scan runs with ``onError=fail``."""


# --------------------------------------------------------------------------
# Tokens, continue tests and next values
# --------------------------------------------------------------------------

_MISSING = object()


def _walk(doc: Any, steps: list) -> Any:
    node = doc
    for step in steps:
        if isinstance(step, int):
            if not isinstance(node, list) or not -len(node) <= step < len(node):
                return _MISSING
            node = node[step]
        else:
            if not isinstance(node, dict) or step not in node:
                return _MISSING
            node = node[step]
    return node


def render_token(node: Any) -> str:
    """Scalar text as read from JSON: strings unquoted, true/false, null, numbers, compact JSON."""
    if node is _MISSING or node is None:
        return "null"
    if isinstance(node, bool):
        return "true" if node else "false"
    if isinstance(node, str):
        return node
    if isinstance(node, (int, float)):
        return repr(node)
    return json.dumps(node, separators=(",", ":"), ensure_ascii=False)


def parse_body(body: str | None) -> Any:
    if body is None:
        return _MISSING
    try:
        return json.loads(body)
    except ValueError:
        return _MISSING


def token_of(doc: Any, path: str) -> str:
    """The continue token at ``path`` of a parsed body; ``'null'`` when absent, null or unreadable."""
    if doc is _MISSING:
        return "null"
    steps, length = parse_json_path(path)
    node = _walk(doc, steps)
    if length:
        return str(len(node)) if isinstance(node, (list, dict, str)) else "null"
    return render_token(node)


def _as_long(text: str | None) -> int | None:
    if text is None:
        return None
    stripped = text.strip()
    if not re.fullmatch(r"[+-]?\d+", stripped):
        return None
    return int(stripped)


def continues(token: str, op: str, operand: str) -> bool:
    """Apply a declared continue test to a token; text is never evaluated."""
    if op == "eq":
        return token == operand
    if op == "ne":
        return token != operand
    if op == "in":
        try:
            options = json.loads(operand)
            options = [render_token(o) for o in options] if isinstance(options, list) else [operand]
        except ValueError:
            options = [o.strip() for o in operand.split(",")]
        return token in options
    if op == "matches":
        return re.search(operand, token) is not None
    left, right = _as_long(token), _as_long(operand)
    if left is None or right is None:
        return False
    return {"lt": left < right, "le": left <= right, "gt": left > right, "ge": left >= right}[op]


def next_value(spec: Spec, current: str | None, token: str) -> str | None:
    """The next paging value, or ``None`` when it cannot be derived."""
    kind = spec.paging_type
    if kind == "increment":
        base = _as_long(current)
        return None if base is None else str(base + spec.inc_step)
    if kind == "value_inc":
        base = _as_long(token)
        return None if base is None else str(base + spec.inc_step)
    if kind == "value":
        return token
    if kind == "eval":
        if current is None:
            return None
        if spec.add_days is not None:
            text = current.strip()
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
                return None
            try:
                day = _dt.date.fromisoformat(text)
            except ValueError:
                return None
            return (day + _dt.timedelta(days=spec.add_days)).isoformat()
        if spec.template is not None:
            return spec.template.replace("%s", current)
        if spec.regex is not None:
            return re.sub(spec.regex, spec.replacement, current)
    raise SpecError("type", f"unknown paging type {kind!r}")


# --------------------------------------------------------------------------
# Requests
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class Request:
    """One request of a chain; maps are plain ``dict[str, str]``."""

    base_url: str
    method: str
    endpoint: str
    params: dict
    headers: dict
    data: dict
    cookies: dict

    @classmethod
    def first(cls, spec: Spec) -> "Request":
        return cls(spec.base_url, spec.method, spec.endpoint, dict(spec.params), dict(spec.headers),
                   dict(spec.data), dict(spec.cookies))

    @property
    def url(self) -> str:
        if re.match(r"(?i)^https?://", self.endpoint or ""):
            return self.endpoint.strip()
        return join_url(self.base_url, self.endpoint)


def join_url(base: str, endpoint: str | None) -> str:
    """Base URL and endpoint joined with exactly one slash, also when the endpoint is empty."""
    return base.rstrip("/") + "/" + (endpoint or "").strip().lstrip("/")


def _origin(url: str) -> tuple[str, str]:
    parts = urlsplit(url.strip())
    scheme = parts.scheme.lower()
    host = (parts.hostname or "").lower()
    port = parts.port
    if port is not None and not ((scheme == "http" and port == 80) or (scheme == "https" and port == 443)):
        host = f"{host}:{port}"
    return scheme, host


def same_origin(a: str, b: str) -> bool:
    return _origin(a) == _origin(b)


def merge_headers(base: dict, override: dict | None) -> dict:
    """Header entries of ``override`` replace same-named ones (case ignored), keeping its spelling."""
    if not override:
        return dict(base)
    lowered = {k.lower() for k in override}
    merged = {k: v for k, v in base.items() if k.lower() not in lowered}
    merged.update(override)
    return merged


def cookie_value(stored: str | None) -> str:
    """The plain value sent for a stored cookie: text before the first ';', trimmed."""
    return (stored or "").split(";", 1)[0].strip()


def request_value(spec: Spec, request: Request) -> str | None:
    """The paging value a request sends (its attrName entry, or its endpoint)."""
    if spec.location is None:
        return None
    if spec.location == "endpoint":
        return request.endpoint
    return getattr(request, spec.location).get(spec.attr_name)


def place_value(spec: Spec, request: Request, value: str) -> Request:
    """Upsert the next paging value at the spec's location; all other fields carry over."""
    loc = spec.location
    if loc == "endpoint":
        if re.match(r"(?i)^https?://", value):
            if not same_origin(value, request.base_url):
                raise FetchError("next link points to another origin; not followed with the chain's credentials")
            return replace(request, endpoint=value)
        return replace(request, endpoint=value)
    if loc == "headers":
        return replace(request, headers=merge_headers(request.headers, {spec.attr_name: value}))
    updated = dict(getattr(request, loc))
    updated[spec.attr_name] = value
    return replace(request, **{loc: updated})


# --------------------------------------------------------------------------
# HTTP session
# --------------------------------------------------------------------------


# Transports registered by name in this process (see ``register_transport``).
_TRANSPORTS: dict = {}


def register_transport(name: str, factory) -> None:
    """Register a ``requests`` adapter factory under a name usable as the ``transport`` option.

    The registry travels with the pickled fetch code, so the name resolves in
    every Python process Spark starts, not only where the factory's module is
    importable.
    """
    _TRANSPORTS[name] = factory


def _add_shipped_zips() -> None:
    """Put zips shipped with ``addPyFile`` on ``sys.path`` in Python processes Spark starts without them."""
    try:
        from pyspark import SparkFiles

        root = SparkFiles.getRootDirectory()
    except Exception:
        return
    for folder, _dirs, files in os.walk(root):
        for name in files:
            path = os.path.join(folder, name)
            if name.endswith(".zip") and path not in sys.path:
                sys.path.insert(1, path)
    importlib.invalidate_caches()


def _import_object(path: str) -> Any:
    module, _, attr = path.partition(":")
    try:
        obj = importlib.import_module(module)
    except ModuleNotFoundError:
        _add_shipped_zips()
        obj = importlib.import_module(module)
    for part in attr.split(".") if attr else []:
        obj = getattr(obj, part)
    return obj


def local_file(path: str | None) -> str | None:
    """A PEM path as given, or the copy shipped to this task with ``SparkContext.addFile``."""
    if not path or os.path.exists(path):
        return path
    try:
        from pyspark import SparkFiles

        shipped = SparkFiles.get(os.path.basename(path))
    except Exception:
        return path
    return shipped if os.path.exists(shipped) else path


def _tls_adapter(spec: Spec):
    import requests.adapters

    context = _ssl.create_default_context(cafile=local_file(spec.ssl.get("trustMaterial")))
    if not spec.verify_certs:
        context.check_hostname = False
        context.verify_mode = _ssl.CERT_NONE
    if spec.ssl.get("ciphers"):
        context.set_ciphers(":".join(spec.ssl["ciphers"].split("::")))
    protocols = [p.strip() for p in spec.ssl.get("protocols", "").split("::") if p.strip()]
    versions = {"TLSv1.2": _ssl.TLSVersion.TLSv1_2, "TLSv1.3": _ssl.TLSVersion.TLSv1_3}
    chosen = [versions[p] for p in protocols if p in versions]
    if chosen:
        context.minimum_version, context.maximum_version = min(chosen), max(chosen)
    if spec.ssl.get("identityMaterial"):
        context.load_cert_chain(local_file(spec.ssl["identityMaterial"]), password=spec.ssl.get("identityPassword"))

    class _TLSAdapter(requests.adapters.HTTPAdapter):
        def init_poolmanager(self, *args, **kwargs):
            kwargs["ssl_context"] = context
            return super().init_poolmanager(*args, **kwargs)

        def proxy_manager_for(self, proxy, **kwargs):
            return super().proxy_manager_for(proxy, ssl_context=context, **kwargs)

    return _TLSAdapter()


def connection_key(spec: Spec) -> tuple:
    """The settings that decide whether two specs can share a session."""
    return (spec.transport, spec.transport_args, spec.proxy, json.dumps(spec.ssl, sort_keys=True),
            spec.max_redirects, spec.verify_certs)


def open_session(spec: Spec):
    """One HTTP session per task, configured from the spec's connection settings.

    The session keeps no cookies, so nothing a server sets for one chain is sent with another.
    """
    import requests

    session = requests.Session()
    session.cookies.set_policy(DefaultCookiePolicy(allowed_domains=[]))
    session.max_redirects = max(spec.max_redirects, 0)
    session.trust_env = False
    if spec.proxy:
        proxy = f"http://{spec.proxy}"
        session.proxies = {"http": proxy, "https": proxy}
    if spec.ssl:
        session.mount("https://", _tls_adapter(spec))
    if spec.transport:
        factory = _TRANSPORTS.get(spec.transport) or _import_object(spec.transport)
        adapter = factory(spec.transport_args) if spec.transport_args is not None else factory()
        session.mount("http://", adapter)
        session.mount("https://", adapter)
    return session


def _timeout(ms: int) -> float | None:
    return None if ms == 0 else ms / 1000.0


def _charset(content_type: str | None) -> str:
    match = re.search(r"charset=([\w.:-]+)", content_type or "", re.IGNORECASE)
    return match.group(1).strip('"') if match else "utf-8"


def _encode_body(spec: Spec, request: Request) -> tuple[bytes | None, dict]:
    if not request.data:
        return None, {}
    body = urlencode(request.data).encode("utf-8")
    extra = {"Content-Type": "application/x-www-form-urlencoded"}
    if spec.compress == "gzip":
        body, extra["Content-Encoding"] = gzip.compress(body), "gzip"
    elif spec.compress == "deflate":
        body, extra["Content-Encoding"] = zlib.compress(body), "deflate"
    return body, extra


@dataclass
class Attempt:
    status: int | None
    body: str | None
    error: str | None
    retryable: bool
    retry_after_s: float | None = None


def _retry_after(value: str | None) -> float | None:
    if not value:
        return None
    try:
        return max(0.0, float(value))
    except ValueError:
        try:
            when = email.utils.parsedate_to_datetime(value)
        except (TypeError, ValueError):
            return None
        return max(0.0, when.timestamp() - time.time())


def send_once(session, spec: Spec, request: Request) -> Attempt:
    """One HTTP attempt.  Error texts never include URLs, headers or cookies."""
    import requests
    import urllib3

    body, extra_headers = _encode_body(spec, request)
    headers = merge_headers(request.headers, extra_headers)
    cookies = {k: cookie_value(v) for k, v in request.cookies.items()}
    verify: Any = local_file(spec.ssl.get("trustMaterial")) or spec.verify_certs
    cert = local_file(spec.ssl.get("identityMaterial")) if spec.ssl and "identityPassword" not in spec.ssl else None
    try:
        response = session.request(
            request.method, request.url, params=request.params or None, data=body, headers=headers,
            cookies=cookies or None, timeout=(_timeout(spec.connect_timeout_ms), _timeout(spec.read_timeout_ms)),
            allow_redirects=spec.max_redirects > 0, verify=verify, cert=cert, stream=True,
        )
    except requests.exceptions.TooManyRedirects:
        return Attempt(None, None, "too many redirects", False)
    except requests.exceptions.Timeout:
        return Attempt(None, None, "timeout", True)
    except requests.exceptions.ConnectionError:
        return Attempt(None, None, "connection error", True)
    except (requests.exceptions.RequestException, ValueError) as exc:
        # an address or header that cannot be sent; the exception's own text may hold it
        return Attempt(None, None, f"request cannot be sent ({type(exc).__name__})", False)
    status = response.status_code
    try:
        raw = response.content if spec.auto_decompress else response.raw.read(decode_content=False)
    except (requests.exceptions.RequestException, urllib3.exceptions.HTTPError, OSError):
        return Attempt(status, None, "body cut off", True)
    finally:
        response.close()
    try:
        text = raw.decode(_charset(response.headers.get("Content-Type")), errors="replace")
    except LookupError:  # a charset nobody knows
        text = raw.decode("utf-8", errors="replace")
    if 200 <= status < 300:
        return Attempt(status, text, None, False)
    return Attempt(status, text, f"HTTP {status}", status in RETRY_STATUSES,
                   _retry_after(response.headers.get("Retry-After")))


class Pacer:
    """Per-task pacing: consecutive requests start at least ``wait_ms`` apart."""

    def __init__(self, wait_ms: int):
        self.wait = max(wait_ms, 0) / 1000.0
        self._last_start: float | None = None

    def start(self) -> None:
        if self._last_start is not None and self.wait:
            delay = self._last_start + self.wait - time.monotonic()
            if delay > 0:
                time.sleep(delay)
        self._last_start = time.monotonic()

    def retry_pause(self, attempt_no: int, retry_after_s: float | None) -> float:
        """Seconds to wait once more before a retry: the pause (doubling), or the server's Retry-After."""
        return max(max(self.wait, LEAST_RETRY_PAUSE_S) * (2 ** (attempt_no - 1)), retry_after_s or 0.0)

    def after_failure(self, attempt_no: int, retry_after_s: float | None) -> None:
        """Send nothing until the pause before a retry is over."""
        time.sleep(self.retry_pause(attempt_no, retry_after_s))
        self._last_start = time.monotonic()


@dataclass
class PageResult:
    status: int | None
    body: str | None
    error: str | None
    attempts: int


def _outcome(spec: Spec, attempt: Attempt, attempt_no: int) -> PageResult | None:
    """What a page ended with, or None if it is to be asked for again."""
    if attempt.error is not None and attempt.retryable and attempt_no <= spec.max_retries:
        return None
    body = attempt.body if attempt.error is None else None
    return PageResult(attempt.status, body, attempt.error, attempt_no)


def fetch_page(session, spec: Spec, request: Request, pacer: Pacer) -> PageResult:
    """Send a request, retrying 408, 429, 5xx and timeouts up to ``maxRetries`` times."""
    attempt_no = 0
    while True:
        attempt_no += 1
        pacer.start()
        attempt = send_once(session, spec, request)
        result = _outcome(spec, attempt, attempt_no)
        if result is not None:
            return result
        pacer.after_failure(attempt_no, attempt.retry_after_s)


def page_row(value, page_index, req_value, status, attempts, error) -> dict:
    return {"value": value, "page_index": page_index, "request_value": req_value,
            "status": status, "attempts": attempts, "error": error}


def run_chain(session, spec: Spec, request: Request, pacer: Pacer, *, start_index: int = 0,
              max_pages: int | None = None) -> Iterator[dict]:
    """Fetch one chain in order: request n+1 is derived from request n and response n.

    Stops after the first page whose continue test is false (that page is
    emitted), after ``numValues`` successful pages, or at a failed page.  A
    paging value sent twice in one chain stops the chain as an error.
    """
    limit = spec.num_values if max_pages is None else min(spec.num_values, max_pages)
    seen: set = set()
    index, landed = start_index, 0
    while True:
        value = request_value(spec, request)
        if spec.paginated and value in seen:
            message = "paging value repeated; the server is looping"
            if spec.on_error == "fail":
                raise FetchError(f"chain stopped at page {index}: {message}")
            yield page_row(None, index, value, None, 0, message)
            return
        seen.add(value)
        result = fetch_page(session, spec, request, pacer)
        if result.error is not None:
            if spec.on_error == "fail":
                raise FetchError(f"page {index} failed after {result.attempts} attempt(s): {result.error}")
            yield page_row(None, index, value, result.status, result.attempts, result.error)
            return
        yield page_row(result.body, index, value, result.status, result.attempts, None)
        landed += 1
        if not spec.paginated or landed >= limit:
            return
        doc = parse_body(result.body)
        token = token_of(doc, spec.token_key)
        if not continues(token, spec.op, spec.operand):
            return
        nxt = next_value(spec, value, token)
        if nxt is None:
            message = "next paging value could not be derived"
            if spec.on_error == "fail":
                raise FetchError(f"chain stopped after page {index}: {message}")
            yield page_row(None, index + 1, None, None, 0, message)
            return
        try:
            request = place_value(spec, request, nxt)
        except FetchError as exc:
            if spec.on_error == "fail":
                raise
            yield page_row(None, index + 1, nxt, None, 0, str(exc))
            return
        index += 1


def probe_total_pages(session, spec: Spec, pacer: Pacer) -> tuple[int | None, PageResult]:
    """Fetch the first page and read the page count from ``totalPagesKey``; with ``onError=keep`` a failed page has none."""
    result = fetch_page(session, spec, Request.first(spec), pacer)
    if result.error is not None and spec.on_error == "keep":
        return None, result
    if result.error is not None:
        raise FetchError(f"first page failed after {result.attempts} attempt(s): {result.error}")
    total = _as_long(token_of(parse_body(result.body), spec.total_pages_key))
    if total is None:
        raise FetchError("the first page holds no integer page count at totalPagesKey")
    return total, result


def range_mode(spec: Spec) -> bool:
    """Page numbers are known in advance: increment paging by 1 with a known page count."""
    return (spec.paging_type == "increment" and spec.inc_step == 1 and spec.location != "endpoint"
            and (spec.total_pages is not None or spec.total_pages_key is not None))


def fetch_page_range(session, spec: Spec, first_number: int, start: int, stop: int, pacer: Pacer,
                     first_result: PageResult | None = None) -> Iterator[dict]:
    """Fetch page numbers ``start`` .. ``stop - 1``; pages are independent of each other.

    While a failed page waits for its retry, the task goes on with other pages, so pages come in the order in which
    they end.  A server that throttles (429 or a ``Retry-After``) is sent nothing until the pause is over.
    """
    request, upcoming = Request.first(spec), start
    waiting: list[tuple[float, int, int]] = []  # when the retry is due, page number, attempts so far
    while upcoming < stop or waiting:
        if waiting and (upcoming == stop or len(waiting) == MOST_WAITING_PAGES or waiting[0][0] <= time.monotonic()):
            due, number, attempts = heapq.heappop(waiting)
            time.sleep(max(0.0, due - time.monotonic()))
        else:
            number, attempts, upcoming = upcoming, 0, upcoming + 1
        value = str(number)
        if number == first_number and first_result is not None:
            result = first_result
        else:
            pacer.start()
            attempt, attempts = send_once(session, spec, place_value(spec, request, value)), attempts + 1
            result = _outcome(spec, attempt, attempts)
            if result is None:
                if attempt.status == 429 or attempt.retry_after_s:
                    pacer.after_failure(attempts, attempt.retry_after_s)
                    due = time.monotonic()
                else:
                    due = time.monotonic() + pacer.retry_pause(attempts, None) + pacer.wait
                heapq.heappush(waiting, (due, number, attempts))
                continue
        if result.error is not None and spec.on_error == "fail":
            raise FetchError(f"page {number - first_number} failed after {result.attempts} attempt(s): {result.error}")
        yield page_row(result.body, number - first_number, value, result.status, result.attempts, result.error)
