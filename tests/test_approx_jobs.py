"""Jobs whose answers are approximate or learned, checked by their stated bounds."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from pagerake.plans import  records


def test_distinct_records_within_five_percent(spark, medium):
    exact = {r["spec_id"]: r["n"] for r in records.typed_records(spark, medium).groupBy("spec_id").agg(
        F.countDistinct("record_id").alias("n")).collect()}
    for r in records.distinct_records_approx(spark, medium).collect():
        assert abs(r["approx_ids"] - exact[r["spec_id"]]) <= 0.05 * max(exact[r["spec_id"]], 1)
