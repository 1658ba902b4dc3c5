"""Continue tests read the same in a task and as columns; odd record paths affect only themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pagerake.functions.json import parsed, record_array, utc_time
from pagerake.spec import read_spec_file


def test_a_bad_record_path_reads_as_absent(spark):
    paths = ["$.data", "data", "$..x", "$.data[*]", "$['data']"]
    rows = spark.createDataFrame([('{"data":[{"id":1},{"id":2}]}', p) for p in paths], "v string, p string")
    found = rows.select("p", F.size(record_array(parsed("v"), F.col("p"), paths)).alias("n")).collect()
    assert {r["p"]: r["n"] for r in found if (r["n"] or -1) > 0} == {"$.data": 2, "$['data']": 2}


@pytest.mark.parametrize("offset", ["Z", "+00", "+00:00"])
def test_offsets_in_hours_or_minutes(spark, offset):
    row = spark.sql(f"""SELECT parse_json('"2024-01-02T03:04:05{offset}"') AS v""").select(utc_time(F.col("v")).alias("t")).first()
    assert str(row["t"]) == "2024-01-02 03:04:05"


def test_spec_files_by_uri(tmp_path):
    (tmp_path / "spec.json").write_text('{"endpoint": "é"}', encoding="utf-8")
    assert read_spec_file((tmp_path / "spec.json").as_uri()) == read_spec_file(str(tmp_path / "spec.json"))
