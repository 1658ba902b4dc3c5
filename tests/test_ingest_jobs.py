"""Jobs that read an API over several ranges, levels, runs or triggers, against a made-up API."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pagerake import parse_records
from pagerake.plans import bulk_lookup, catalog, crawl, key_ranges, mirror, sync, trees
from pagerake.session import use_transport

from .fake_api import KEYS, FakeApi
from .test_source import BASE, CURSOR, ITEMS

PLAIN = {"waitMili": "0", "transport": "fake"}


@pytest.fixture(scope="module")
def api(spark):
    use_transport(spark, "fake", FakeApi)
    return spark


@pytest.mark.parametrize("most_parts", [2, 1000])
def test_key_ranges_read_every_record_once(api, monkeypatch, most_parts):
    monkeypatch.setattr(key_ranges, "MOST_PARTS", most_parts)
    pages = key_ranges.read_by_key_ranges(api, BASE, {**PLAIN, "endpoint": "search"}, window=20, page_size=5)
    assert sorted(row.id for row in parse_records(pages, "$.data", "id bigint").collect()) == KEYS


def test_key_ranges_fail_when_one_key_fills_the_window(api):
    with pytest.raises(ValueError, match="matches each"):
        key_ranges.read_by_key_ranges(api, BASE, {**PLAIN, "endpoint": "search", "params": '{"same": "1"}'}, window=20, page_size=5)


def test_crawl_joins_both_levels(api):
    options = {**ITEMS, "endpoint": "parents"}
    details = {**CURSOR, "endpoint": "", "params": "{}"}
    found = crawl.crawl_details(api, BASE, options, "id bigint", "id", details, F.format_string("parents/%d/children", "id"), "child bigint", partitions=2)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, None), (2, 21), (3, 31), (3, 32), (4, 41), (4, 42), (4, 43)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_sync_merges_changes_once(api, tmp_path, monkeypatch):
    records, target = tmp_path / "records.json", str(tmp_path / "table")
    options = {**PLAIN, "endpoint": "changes", "transportArgs": str(records)}

    def run(number: int, *rows: tuple) -> list[tuple]:
        records.write_text(json.dumps([{"id": key, "at": f"2026-01-{day:02d}T00:00:00.000000", "v": value} for key, day, value in rows]))
        sync.sync_changes(api, BASE, options, target, number, schema="id bigint, at timestamp_ntz, v string", key="id", changed_at="at")
        return sorted((row.id, row.at.day, row.v, row.n_changes) for row in sync.read_synced(api, target, "id").collect())

    first = run(0, (1, 3, "a"), (2, 5, "b"), (None, 6, "x"))
    assert first == [(1, 3, "a", 1), (2, 5, "b", 1)]
    assert sync.last_mark(api, target) == "2026-01-05T00:00:00.000000"
    assert run(0, (1, 9, "z")) == first  # a finished run changes nothing

    with monkeypatch.context() as broken:  # the second run stops after its rows are merged
        def fail(_target):
            raise OSError("made up for the test")
        broken.setattr(sync, "append_batches", fail)
        with pytest.raises(OSError, match="made up"):
            run(1, (1, 3, "a"), (2, 5, "b"), (3, 7, "c"))
    second = [(1, 3, "a", 1), (2, 5, "b", 1), (3, 7, "c", 1)]
    assert run(1, (1, 3, "a"), (2, 5, "b"), (3, 7, "c"), (1, 8, "late")) == second
    assert sync.last_mark(api, target) == "2026-01-07T00:00:00.000000"  # so the late change is asked for next time
    assert run(2, (2, 5, "b"), (3, 7, "c"), (1, 8, "late")) == [(1, 8, "late", 2), *second[1:]]


def test_catalog_keeps_failures_apart(api, tmp_path):
    folder, target = tmp_path / "specs", str(tmp_path / "tables")
    folder.mkdir()

    def spec(options: dict, **more) -> str:
        fields = {name: json.loads(value) if value[0] == "{" else value for name, value in options.items()}
        return json.dumps({**fields, **more})

    texts = {"items": spec(ITEMS, recordsPath="$.total", recordSchema="id bigint"), "cursor": spec(CURSOR, recordSchema="id bigint"),
             "gone": spec({**ITEMS, "endpoint": "gone"}, recordSchema="id bigint"), "broken": "{", "untyped": spec(CURSOR)}
    for name, text in texts.items():
        (folder / f"{name}.json").write_text(text)
    report = {row.api: tuple(row)[1:] for row in catalog.ingest_catalog(api, BASE, str(folder), PLAIN, target).collect()}
    assert report["items"] == ("ok", None, 4, 0, 0)
    assert report["cursor"][:3] == ("ok", None, 3)
    assert report["gone"] == ("failed", "HTTP 404", 0, 0, 0)
    assert report["broken"][0] == report["untyped"][0] == "failed"
    assert not (tmp_path / "tables" / "gone").exists()


def test_keys_are_packed_once_and_all_rows_stay(api):
    keys = [*range(40), None, None, *[6] * 30, 7]
    rows = api.createDataFrame([(place, key) for place, key in enumerate(keys)], "place int, key bigint").repartition(5)
    packed = [row["keys"] for row in bulk_lookup.packed_keys(rows, "key", 3).collect()]
    assert sorted(key for one in packed for key in one) == list(range(40))
    assert max(map(len, packed)) == 3

    def look(asked):
        found = bulk_lookup.lookup_by_keys(asked, BASE, {**PLAIN, "endpoint": "bulk"}, "key", "id bigint, name string", "id", most_keys=3)
        assert found.columns == ["place", "key", "found", "name"]
        return sorted(map(tuple, found.collect()))

    assert look(rows) == [(place, key, key is not None and key % 2 == 0, f"n{key}" if key is not None and key % 2 == 0 else None)
                          for place, key in enumerate(keys)]
    assert look(rows.where("false")) == []
    assert {row[2:] for row in look(rows.where("key IS NULL"))} == {(False, None)}


def test_folders_are_walked_once_despite_ways_back(api):
    options = {**CURSOR, "endpoint": "", "params": "{}"}
    items = trees.walk_folders(api, BASE, options, "top", F.concat(F.lit("tree/"), "folder"), "id bigint, size bigint, opens string", "id", F.col("opens"))
    found = trees.totals_below(items, "id", "size").select("id", F.array_join("trail", "/"), "n_below", "total_size")
    assert sorted(map(tuple, found.collect())) == [(1, "1", 2, 13), (2, "2", 0, 0), (3, "1/3", 1, 8), (4, "1/3/4", 0, 1)]


def test_mirror_deletes_only_after_complete_reads(api, tmp_path, monkeypatch):
    listing, target = tmp_path / "listing.json", str(tmp_path / "mirror")
    options = {**ITEMS, "endpoint": "listed", "transportArgs": str(listing)}

    def run(number: int, *pages: list[tuple] | None) -> list[tuple]:
        listing.write_text(json.dumps([page and [{"id": key, "v": value} for key, value in page] for page in pages]))
        mirror.mirror_list(api, BASE, options, target, number, schema="id bigint, v string", key="id")
        return sorted((row.id, row.v, row.deleted, row.n_deletions) for row in mirror.read_mirror(api, target, "id").collect())

    first = [(1, "a", False, 0), (2, None, False, 0), (3, "c", False, 0)]
    assert run(1, [(1, "a"), (2, None)], [(3, "c"), (3, "c"), (None, "x")]) == first
    assert run(1, [(9, "z")]) == first  # a finished run changes nothing
    assert run(2, [(1, "b")], None) == [(1, "b", False, 0), *first[1:]]

    with monkeypatch.context() as broken:  # the third run stops after its pages have landed
        def fail(*_args):
            raise OSError("made up for the test")
        broken.setattr(mirror, "upsert_latest", fail)
        with pytest.raises(OSError, match="made up"):
            run(3, [(1, "b"), (4, "d")])
    third = [(1, "b", False, 0), (2, None, True, 1), (3, "c", True, 1), (4, "d", False, 0)]
    assert run(3, [(9, "not asked for again")]) == third
    assert run(4, [(1, "b"), (3, "c"), (4, "d")]) == [third[0], third[1], (3, "c", False, 1), third[3]]
    assert run(5, [(1, "b"), (4, "d")]) == [third[0], third[1], (3, "c", True, 2), third[3]]
    runs = {row.run: (row.n_pages, row.error, row.complete) for row in mirror.read_runs(api, target).collect()}
    assert runs[1] == (2, None, True) and runs[2] == (1, "HTTP 404", False)
