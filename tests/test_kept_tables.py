"""Tables that one run leaves for the next."""

from __future__ import annotations
from pagerake.plans.common import keep_table, kept_table


def test_readers_get_the_newest_version(spark):
    for number in range(3):
        written = keep_table(spark, spark.range(number), "test-numbers")
        assert written.count() == kept_table(spark, "test-numbers").count() == number
