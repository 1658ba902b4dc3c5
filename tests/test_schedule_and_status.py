"""Task plans and daily status counts against row-at-a-time versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from pagerake.plans import records, schedule


@pytest.mark.parametrize("times", ["mixed", "zero", "none"])
def test_no_task_gets_more_than_its_share_and_one_chain(spark, tmp_path, times):
    rng = random.Random(4)
    rows = {"mixed": [(rng.randrange(300) or None, rng.choice([None, -5, 10, 2_000_000_000])) for _ in range(4000)] + [(999, 2_000_000_000)] * 900,
            "zero": [(1, 0), (2, None), (2, -3)], "none": []}[times]
    plans = []
    for part, order in enumerate((rows, rows[::-1])):
        folder = str(tmp_path / str(part))
        spark.createDataFrame(order, "chain_id bigint, elapsed_ms int").repartition(1 + 6 * part).write.parquet(f"{folder}/fetch_attempts.parquet")
        plans.append(sorted(map(tuple, schedule.balanced_task_plan(spark, folder).collect()), key=str))
    assert plans[0] == plans[1]
    loads = Counter()
    for chain, elapsed in rows:
        loads[chain] += max(elapsed or 0, 0)
    assert {chain: load for chain, load, _task in plans[0]} == dict(loads)
    tasks = Counter()
    for _chain, load, task in plans[0]:
        assert 0 <= task < 16
        tasks[task] += load
    assert not tasks or max(tasks.values()) <= sum(loads.values()) / 16 + max(loads.values())


def test_status_counts_follow_every_record(spark):
    rng = random.Random(9)
    start = dt.datetime(2026, 1, 1)
    rows = [(api, rng.randrange(12), start + dt.timedelta(hours=37 * rng.randrange(14), seconds=i), rng.choice(["open", "Open ", None, "done"]))
            for i, api in enumerate([1, 2, None] * 60)]
    frame = spark.createDataFrame(rows, "spec_id bigint, record_id bigint, updated_at timestamp_ntz, status string")
    want = {}
    for api in {row[0] for row in rows}:
        own = sorted((row for row in rows if row[0] == api), key=lambda row: row[2])
        day, state = own[0][2].date(), {}
        while day <= own[-1][2].date():
            state |= {record: status for _api, record, at, status in own if at.date() == day}
            want |= {(api, day, status): count for status, count in Counter(state.values()).items()}
            day += dt.timedelta(days=1)
    got = records.status_by_day(frame).collect()
    assert {tuple(row)[:3]: row[3] for row in got} == want and len(got) == len(want)
