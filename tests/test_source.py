"""The rest_api source, the table-driven fetch and record parsing on Spark, against a made-up API."""

from __future__ import annotations

import json

import pytest

from pagerake import fetch_pages, parse_records
from pagerake.fetch import Request
from pagerake.plans.scans import scan
from pagerake.session import use_transport
from pagerake.spec import load_spec

from .fake_api import FakeApi

BASE = "http://api.test"
ITEMS = {
    "endpoint": "items", "params": json.dumps({"page": "1"}), "waitMili": "0",
    "paginatorAttr": json.dumps({"type": "increment", "reqLocation": "params", "attrName": "page"}),
    "paginator": json.dumps({"key": "$.more", "validationFilter": '== "true"'}), "transport": "fake",
}
CURSOR = {
    "endpoint": "cursor", "params": json.dumps({"c": ""}), "waitMili": "0", "transport": "fake",
    "paginatorAttr": json.dumps({"type": "value", "reqLocation": "params", "attrName": "c"}),
    "paginator": json.dumps({"key": "$.next", "op": "ne", "value": "null"}),
}


@pytest.fixture(scope="module")
def api(spark):
    use_transport(spark, "fake", FakeApi)
    return spark


def read(spark, **options):
    return spark.read.format("rest_api").options(**options).load(BASE)


def pages(df):
    return sorted((r["page_index"], r["value"]) for r in df.collect())


def test_page_ranges_do_not_depend_on_partition_count(api):
    base = {**ITEMS, "totalPagesKey": "$.total", "includeMetadata": "true"}
    results = [pages(read(api, **base, numPartitions=str(n))) for n in (1, 3, 16)]
    assert results[0] == results[1] == results[2]
    assert [p for p, _ in results[0]] == [0, 1, 2, 3]
    chain = pages(read(api, **ITEMS, includeMetadata="true"))
    assert chain == results[0]


def test_value_only_schema_and_page_limit(api):
    df = read(api, **ITEMS, numValues="2")
    assert df.columns == ["value"]
    data = [json.loads(r["value"])["data"] for r in df.collect()]
    assert sorted(x for d in data for x in d) == list(range(10))


def test_spec_is_validated_before_any_request(api):
    bad = {**ITEMS, "paginator": json.dumps({"key": "$.more", "validationFilter": "x => true"})}
    with pytest.raises(Exception, match="predicate"):
        read(api, **bad).collect()


def test_fetch_pages_runs_one_chain_per_row(api):
    requests_df = api.createDataFrame([(1, "x"), (2, "y")], "tenant long, label string")
    out = fetch_pages(requests_df, {**CURSOR, "path": BASE}, partitions=2)
    rows = sorted((r["tenant"], r["label"], r["page_index"], r["request_value"]) for r in out.collect())
    assert rows == [(t, lbl, i, v) for t, lbl in ((1, "x"), (2, "y")) for i, v in enumerate(["", "a", "b"])]


def test_fetch_pages_rejects_clashing_columns(api):
    requests_df = api.createDataFrame([(1, "v")], "tenant long, value string")
    with pytest.raises(ValueError, match="clash"):
        fetch_pages(requests_df, {**CURSOR, "path": BASE})


def test_requests_that_cannot_be_sent_become_rows(api):
    # made-up requests: a header with a line end, base URLs without scheme or host, a resumed link to another origin
    rows = [(1, BASE, {"X-Bad": "a\nb"}, None), (2, "api.test", None, None), (3, "http://", None, None), (4, BASE, None, None), (5, BASE, None, "http://elsewhere.example/x")]
    requests_df = api.createDataFrame(rows, "id bigint, base_url string, headers map<string,string>, resume_value string")
    links = {**CURSOR, "endpoint": "links/2", "paginatorAttr": json.dumps({"type": "value", "reqLocation": "endpoint"}), "onError": "keep"}
    landed = fetch_pages(requests_df, {**links, "path": BASE}, partitions=2).collect()
    first = {row["id"]: row for row in landed if row["page_index"] == 0}
    assert {key for key, row in first.items() if row["error"]} == {1, 2, 3, 5}
    assert first[4]["status"] == 200
    assert "a\nb" not in "".join(row["error"] or "" for row in landed)
    with pytest.raises(Exception, match="cannot be sent"):
        fetch_pages(requests_df.where("id = 1"), {**links, "path": BASE, "onError": "fail"}, partitions=1).collect()


def test_parse_records_keeps_other_fields_when_one_is_bad(spark):
    # made-up page bodies: a wrong type, a missing field, a non-object element and a non-JSON body
    bodies = ['{"data": [{"id": 1, "n": "x", "s": "a"}, {"id": "two", "s": "b"}, {"id": 3, "n": 4}]}',
              '{"data": []}', "<html>maintenance</html>", None]
    df = spark.createDataFrame([(b,) for b in bodies], "value string")
    out = parse_records(df, "$.data", "id bigint, n int, s string", position="pos").collect()
    assert sorted((r["pos"], r["id"], r["n"], r["s"]) for r in out) == [(0, 1, None, "a"), (1, None, None, "b"),
                                                                        (2, 3, 4, None)]


def test_page_ranges_never_read_a_page_twice_after_a_smaller_count():
    from pagerake.sources.rest_api import PageRangeStreamReader

    reader = PageRangeStreamReader(load_spec({**ITEMS, "totalPages": "3"}, BASE))
    assert reader.latestOffset() == {"pages": 3}
    assert reader.partitions({"pages": 4}, {"pages": 3}) == []  # four pages were read before a restart
    assert reader.latestOffset() == {"pages": 4}
    assert reader.partitions({"pages": 3}, {"pages": 4}) == []
    assert [(part.start, part.stop) for part in reader.partitions({"pages": 4}, {"pages": 5})] == [(5, 6)]


def test_tasks_hand_large_pages_on_before_they_have_read_all(monkeypatch):
    from pagerake.sources import rest_api

    monkeypatch.setattr(rest_api, "BATCH_CHARS", 20)
    use = load_spec({**ITEMS, "includeMetadata": "true"}, BASE)
    taken = []

    def bodies():
        for index in range(4):
            taken.append(index)
            yield {"value": "x" * 15, "page_index": index, "request_value": str(index), "status": 200, "attempts": 1, "error": None}

    batches = rest_api._batches(bodies(), rest_api.RestApiReader(use).schema)
    assert next(batches)["page_index"].to_pylist() == [0, 1] and taken == [0, 1]
    assert next(batches)["page_index"].to_pylist() == [2, 3]


def test_page_range_stream_tasks_return_arrow_batches(monkeypatch):
    from pagerake.fetch import _TRANSPORTS
    from pagerake.sources import rest_api

    monkeypatch.setattr(rest_api, "BATCH_ROWS", 2)
    monkeypatch.setitem(_TRANSPORTS, "fake", FakeApi)
    reader = rest_api.PageRangeStreamReader(load_spec({**ITEMS, "totalPages": "4", "includeMetadata": "true"}, BASE))
    batches = list(reader.read(rest_api.PageRangePartition(1, 5, 1)))
    assert [batch["page_index"].to_pylist() for batch in batches] == [[0, 1], [2, 3]]


def test_a_chain_scan_spreads_its_pages_without_sorting_them(api):
    plan = scan(api, BASE, {**ITEMS, "includeMetadata": "true"})._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and "RoundRobinPartitioning" not in plan
