"""Record extraction checked against a row-at-a-time version."""

from __future__ import annotations

import pytest

from pagerake.plans import records

from . import brute
from .compare import normalise


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_records_parse_matches_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = normalise(tuple(r) for r in records.landed_records_parse(spark, folder).collect())
    want = normalise(brute.landed_records(folder))
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]


def test_run_content_diff_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = normalise(tuple(r) for r in records.run_content_diff(spark, folder).collect())
    want = normalise(brute.run_content_diff(folder))
    assert got == want


@pytest.mark.parametrize("job, rows", [
    (records.record_latest_version, brute.latest_versions),
    (records.record_version_history, brute.version_history),
    (records.field_drift_report, brute.field_drift),
], ids=["latest", "history", "drift"])
def test_record_jobs_match_brute_force(spark, data_root, job, rows):
    folder = f"{data_root}/odd"
    got = normalise(tuple(r) for r in job(spark, folder).collect())
    want = normalise(rows(folder))
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]
