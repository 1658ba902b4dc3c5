"""Hard negatives against a plain comparison of all rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagerake.llm import hard_negatives


def plain(rows: list[tuple], is_anchor, positives: int = 5, negatives: int = 5) -> list[tuple]:
    usable = [(key, label, [math.floor(256 * x) for x in vector]) for key, vector, label in rows
              if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for key, label, vector in {row[0]: row for row in usable if is_anchor(row[0])}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=False)), k, lab) for k, lab, other in usable if k != key)
        for minus, positive, _label in [row for row in scored if row[2] == label][:positives]:
            window = [row for row in scored if row[2] != label and -80 * minus <= -100 * row[0] <= -100 * minus]
            found += [(key, positive, rank + 1, row[1], -minus, -row[0]) for rank, row in enumerate(window[:negatives])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    middle = rng.normal(size=12)
    vectors = [middle + rng.normal(size=12) * (0.2 if i % 3 else 1.5) for i in range(260)]
    found = [(i, [float(np.float32(x)) for x in v], int(rng.integers(0, 4)) if i % 17 else None) for i, v in enumerate(vectors)]
    copy = found[20][1]
    found += [(1000 + i, copy, i % 2) for i in range(120)]  # one vector many times under two labels
    found += [(300, None, 1), (301, [None] * 12, 1), (302, [math.nan] * 12, 1), (303, [math.inf] + [0.0] * 11, 1), (310, [0.0] * 12, 2),
              (None, copy, 1), (304, copy[:5], 1), (320, copy, 9), (330, [-x for x in copy], 1), (5, found[5][1], found[5][2])]
    return found


@pytest.mark.parametrize("anchor_bytes", [hard_negatives.ANCHOR_BYTES, 1000], ids=["one part", "several parts"])
def test_negatives_match_plain_comparison(spark, rows, monkeypatch, anchor_bytes):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", anchor_bytes)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumns({"slot": F.lit(1), "id": F.lit("x")})
    got = hard_negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    want = plain(rows, lambda key: key % 10 == 0)
    assert len(want) > 100
    assert sorted(tuple(row) for row in got.collect()) == want


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0


def test_given_vectors(spark):
    from pagerake.llm import queries

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    data = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding", "label").collect()
    moved = [(row[0], row[1], (row[2] + 1) % 10 if row[0] % 7 == 0 and row[2] is not None else row[2]) for row in data]
    assert sorted(tuple(row) for row in queries.hard_negatives(spark, folder).collect()) == plain(moved, lambda key: key % 100 == 0)
