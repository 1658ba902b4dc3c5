"""The continue token read in a task and read by a column expression agree on generated bodies."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagerake.fetch import parse_body, token_of
from pagerake.functions.json import token, tokens_at

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2 ** 53), max_value=2 ** 53),
    st.decimals(min_value=-10 ** 6, max_value=10 ** 6, places=2, allow_nan=False).map(float),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
)
values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(alphabet="abcxyz", min_size=1, max_size=3), inner,
                                                 max_size=3)), max_leaves=6)
# Tokens are scalars (a flag, a number, a cursor or a link); other fields may hold anything.
bodies = st.fixed_dictionaries({"next": scalars}, optional={"more": values, "page": values, "other": values})


@settings(max_examples=8, deadline=None)
@given(st.lists(bodies, min_size=20, max_size=40))
def test_task_and_column_tokens_agree(spark, docs):
    texts = [json.dumps(d) for d in docs]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [r["t"] for r in df.select(token(F.col("value"), "$.next").alias("t")).collect()]
    want = [token_of(parse_body(t), "$.next") for t in texts]
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(bodies, st.lists(st.fixed_dictionaries({"id": scalars}), max_size=4), scalars), min_size=20, max_size=40))
def test_tokens_from_the_end_agree(spark, docs):
    texts = [json.dumps(d) for d in docs]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    paths = ["$[-1].id", "$[0].id", "$.length()", "$.more.length()", "$[-2].id"]
    got = df.select(*[token("value", path) for path in paths]).collect()
    assert [tuple(row) for row in got] == [tuple(token_of(parse_body(t), path) for path in paths) for t in texts]


def test_tokens_read_together(spark):
    # made-up bodies; one path runs through another, one counts from the end
    texts = ['{"a": {"b": 1.50, "c": [1, 2]}, "d": "x"}', '{"a": "text", "d": true}', '{"a": null, "d": null}', "[]", '{"a": {"b": 12345678901234567890}, "d": 7}', "oops", None]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    paths = ["$.a.b", "$.d", "$.a", "$.a.c[-1]", "$.a.b.z", "$['d']"]
    both = df.select(tokens_at("value", paths).alias("all"), *[token("value", path).alias(str(at)) for at, path in enumerate(paths)]).collect()
    for row in both:
        assert [row["all"][path] for path in paths] == [row[str(at)] for at in range(len(paths))]
