"""Keyed draws equal their definition, computed independently in Python."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txrisk.functions.draws import round_cents, u


def python_u(tag, seed, *keys):
    text = ":".join([tag, str(seed), *[str(k) for k in keys]])
    head = int.from_bytes(hashlib.md5(text.encode()).digest()[:4], "big")
    return (head + 0.5) / 2 ** 32


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 15, 10 ** 15), st.integers(0, 400)),
                min_size=1, max_size=50), st.integers(0, 10 ** 6))
def test_spark_draw_equals_definition(spark, rows, seed):
    df = spark.createDataFrame(rows, "k long, d int")
    got = [r[0] for r in df.select(u("pick", "d", "k", seed=seed)).collect()]
    assert got == [python_u("pick", seed, d, k) for k, d in rows]


def test_cents_round_half_to_even_like_numpy(spark):
    values = [0.125, 1.005, 2.675, -0.125, 10.0049999, 220.005, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r[0] for r in df.select(round_cents(F.col("a"))).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
