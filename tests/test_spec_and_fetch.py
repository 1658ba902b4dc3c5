"""Spec validation and the in-task page loop, against a made-up in-process API."""

from __future__ import annotations

import http.client
import json
import time
import types

import pytest
import requests
from requests.cookies import extract_cookies_to_jar
from urllib3.exceptions import ProtocolError

from pagerake.fetch import (
    FetchError,
    Pacer,
    Request,
    connection_key,
    continues,
    fetch_page,
    fetch_page_range,
    join_url,
    next_value,
    open_session,
    place_value,
    register_transport,
    run_chain,
    token_of,
    parse_body,
)
from pagerake.spec import SpecError, build_spec, check_spec_fields, legacy_predicate, load_spec

from .fake_api import FakeApi

BASE = "http://api.test"
ITEMS = {
    "endpoint": "items", "params": json.dumps({"page": "1"}),
    "paginatorAttr": json.dumps({"type": "increment", "reqLocation": "params", "attrName": "page"}),
    "paginator": json.dumps({"key": "$.more", "validationFilter": '== "true"'}), "waitMili": "0",
}


def make(options: dict, api: FakeApi | None = None):
    api = api or FakeApi()
    register_transport("fake", lambda: api)
    spec = load_spec({**options, "transport": "fake"}, BASE)
    return spec, open_session(spec), api


def test_tokens_render_like_json_text():
    body = parse_body('{"a": true, "b": null, "c": "x", "d": 1.50, "e": {"k": [1, 2]}, "f": 99}')
    assert token_of(body, "$.a") == "true"
    assert token_of(body, "$.b") == "null"
    assert token_of(body, "$.missing") == "null"
    assert token_of(body, "$.c") == "x"
    assert token_of(body, "$.d") == "1.5"
    assert token_of(body, "$.e") == '{"k":[1,2]}'
    assert token_of(body, "$['e'].k[-1]") == "2"
    assert token_of(parse_body("<html>"), "$.a") == "null"


def test_continue_tests_never_evaluate_text():
    assert continues('a"b', "eq", 'a"b')
    assert continues("5", "lt", "6") and not continues("x", "lt", "6")
    assert continues("null", "ne", "x") and not continues("null", "ne", "null")
    assert legacy_predicate(' == "true" ') == ("eq", "true")
    assert legacy_predicate('.length > 0') is None


def test_next_values():
    spec = build_spec({"paginatorAttr": {"type": "increment", "reqLocation": "params", "attrName": "p",
                                         "incStep": "25"}, "params": {"p": "0"},
                       "paginator": {"key": "$.m", "op": "eq", "value": "true"}}, BASE)
    assert next_value(spec, "0", "true") == "25"
    assert next_value(spec, " 01", "true") == "26"
    keyset = spec.with_request(paging_type="value_inc", inc_step=1)
    assert next_value(keyset, None, "99") == "100"
    assert next_value(keyset, None, "null") is None
    daily = spec.with_request(paging_type="eval", add_days=1)
    assert next_value(daily, "2024-02-28", "true") == "2024-02-29"


def test_url_join_and_placement():
    assert join_url("http://h", "/a") == "http://h/a"
    assert join_url("http://h/", "a") == "http://h/a"
    assert join_url("http://h/v1", "") == join_url("http://h/v1/", None) == "http://h/v1/"
    spec = build_spec({"headers": {"x-page": "1"}, "paginatorAttr": {"type": "value", "reqLocation": "headers",
                      "attrName": "X-Page"}, "paginator": {"key": "$.n", "op": "ne", "value": "null"}}, BASE)
    placed = place_value(spec, Request.first(spec), "7")
    assert placed.headers == {"X-Page": "7"}


@pytest.mark.parametrize("fields, reason", [
    (None, "parse"),
    ({"paginatorAttr": {"type": "cursor", "reqLocation": "params", "attrName": "p"}}, "type"),
    ({"paginatorAttr": {"type": "value", "reqLocation": "url", "attrName": "p"}}, "location"),
    ({"paginatorAttr": {"type": "value", "reqLocation": "params"}}, "attr_name"),
    ({"paginatorAttr": {"type": "increment", "reqLocation": "params", "attrName": "p"}}, "start"),
    ({"paginatorAttr": {"type": "eval", "reqLocation": "params", "attrName": "p", "eval": ".toInt"},
      "params": {"p": "1"}}, "eval"),
    ({"paginatorAttr": {"type": "value", "reqLocation": "params", "attrName": "p"},
      "paginator": {"key": "$.n", "validationFilter": ".length > 0"}}, "predicate"),
    ({"sslContext": {"identityMaterial": "/k/client.jks"}}, "ssl"),
])
def test_spec_reasons(fields, reason, tmp_path):
    assert check_spec_fields(fields, BASE) == reason
    if fields is None:
        broken = tmp_path / "broken.json"
        broken.write_text('{"requestMethod": "GET", "endp')  # a truncated spec file, made up for the test
        with pytest.raises(SpecError):
            load_spec({"specPath": str(broken)}, BASE)
    else:
        with pytest.raises(SpecError):
            build_spec(fields, BASE)


def test_spec_needs_base_url():
    assert check_spec_fields({}, None) == "base_url"


def test_increment_chain_emits_last_page_and_stops():
    spec, session, api = make(ITEMS)
    rows = list(run_chain(session, spec, Request.first(spec), Pacer(0)))
    assert [r["page_index"] for r in rows] == [0, 1, 2, 3]
    assert [r["request_value"] for r in rows] == ["1", "2", "3", "4"]
    assert len(api.calls) == 4


def test_page_limit_counts_successful_pages_only():
    spec, session, api = make({**ITEMS, "endpoint": "flaky", "numValues": "2"})
    rows = list(run_chain(session, spec, Request.first(spec), Pacer(0)))
    assert [r["attempts"] for r in rows] == [1, 3]
    assert len(api.calls) == 4


def test_permanent_error_raises_or_is_kept():
    spec, session, _ = make({**ITEMS, "endpoint": "gone"})
    with pytest.raises(FetchError, match="page 2"):
        list(run_chain(session, spec, Request.first(spec), Pacer(0)))
    spec, session, api = make({**ITEMS, "endpoint": "gone", "onError": "keep"})
    rows = list(run_chain(session, spec, Request.first(spec), Pacer(0)))
    assert [(r["status"], r["error"] is not None) for r in rows] == [(200, False), (200, False), (404, True)]
    assert len(api.calls) == 3


def test_cursor_chain_and_loop_detection():
    cursor = {"endpoint": "cursor", "params": json.dumps({"c": ""}), "waitMili": "0",
              "paginatorAttr": json.dumps({"type": "value", "reqLocation": "params", "attrName": "c"}),
              "paginator": json.dumps({"key": "$.next", "op": "ne", "value": "null"})}
    spec, session, _ = make(cursor)
    rows = list(run_chain(session, spec, Request.first(spec), Pacer(0)))
    assert [r["request_value"] for r in rows] == ["", "a", "b"]
    spec, session, api = make({**cursor, "endpoint": "loop", "onError": "keep"})
    rows = list(run_chain(session, spec, Request.first(spec), Pacer(0)))
    assert rows[-1]["error"] is not None and rows[-1]["status"] is None
    assert len(api.calls) == 2


def test_links_to_another_origin_are_not_followed():
    links = {"endpoint": "links/1", "waitMili": "0", "onError": "keep",
             "paginatorAttr": json.dumps({"type": "value", "reqLocation": "endpoint"}),
             "paginator": json.dumps({"key": "$.next", "op": "ne", "value": "null"})}
    spec, session, api = make(links)
    rows = list(run_chain(session, spec, Request.first(spec), Pacer(0)))
    assert [r["request_value"] for r in rows[:2]] == ["links/1", "/links/2"]
    assert "another origin" in rows[-1]["error"]
    assert all("elsewhere" not in url for url in api.calls)


class _Scripted(FakeApi):
    """Answers in turn with made-up failures, then with a page."""

    def __init__(self, *answers):
        super().__init__()
        self.answers = list(answers)

    def send(self, request, **kwargs):
        answer = self.answers.pop(0) if self.answers else 200
        reply = self._reply(request, 200 if answer == "cut" else answer, {"data": []})
        if answer == "cut":
            def broken(*_args, **_kwargs):
                raise ProtocolError("the connection closed inside the body")
                yield b""

            reply.raw.stream = broken
        return reply


@pytest.mark.parametrize("failure", [500, 501, 520, 524, 599, 429, "cut"])
def test_passing_failures_are_retried(failure):
    spec = load_spec({"waitMili": "0"}, BASE)
    session = open_session(spec)
    session.mount("http://", _Scripted(failure, failure))
    started = time.monotonic()
    page = fetch_page(session, spec, Request.first(spec), Pacer(0))
    assert (page.status, page.error, page.attempts) == (200, None, 3)
    assert time.monotonic() - started >= 0.1


def test_other_pages_of_a_range_are_read_while_one_waits_for_its_retry():
    spec, session, api = make({**ITEMS, "endpoint": "flaky"})
    rows = list(fetch_page_range(session, spec, 1, 1, 5, Pacer(0)))
    assert sorted((r["page_index"], r["attempts"], r["error"]) for r in rows) == [(0, 1, None), (1, 3, None), (2, 1, None), (3, 1, None)]
    assert [url.rsplit("=", 1)[1] for url in api.calls] == ["1", "2", "3", "4", "2", "2"]


def test_a_throttled_range_sends_nothing_until_its_pause_is_over():
    asked = []

    class Throttled(FakeApi):
        def send(self, request, **kwargs):
            asked.append((request.url.rsplit("=", 1)[1], time.monotonic()))
            return self._reply(request, 429 if len(asked) == 1 else 200, {"data": []})

    spec, session, _api = make(ITEMS, Throttled())
    assert len(list(fetch_page_range(session, spec, 1, 1, 4, Pacer(0)))) == 3
    assert [page for page, _at in asked] == ["1", "1", "2", "3"] and asked[1][1] - asked[0][1] >= 0.05


def test_sessions_keep_no_cookies():
    session = open_session(load_spec({}, BASE))
    head = http.client.HTTPMessage()
    head["Set-Cookie"] = "session=of-the-first-chain; Path=/"  # made up
    raw = types.SimpleNamespace(_original_response=types.SimpleNamespace(msg=head))
    extract_cookies_to_jar(session.cookies, requests.Request("GET", "http://api.test/").prepare(), raw)
    assert not list(session.cookies)


def test_connection_settings_decide_on_sharing_a_session():
    keys = {connection_key(load_spec(extra, BASE)) for extra in (
        {}, {"maxRedirects": "3"}, {"proxyHost": "p", "proxyPort": "8080"}, {"verifySslCerts": "false"}, {"sslContext": '{"ciphers": "AES256"}'})}
    assert len(keys) == 5


def test_compound_legacy_tests_are_rejected():
    assert legacy_predicate('== "a" || "x" == "x"') is None
