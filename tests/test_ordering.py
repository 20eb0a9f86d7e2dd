"""Block-wise order helpers against brute force, for any block size."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialbridge.operators.ordering import dense_position, kth_smallest, running_max_before


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 500)), min_size=1, max_size=60,
                unique=True), st.sampled_from([1, 3, 64]))
def test_dense_position(spark, rows, block):
    df = spark.createDataFrame(rows, "g string, o long")
    got = {(r.g, r.o): r.position for r in dense_position(df, ["g"], "o", block=block).collect()}
    for g in {g for g, _ in rows}:
        for i, o in enumerate(sorted(o for gg, o in rows if gg == g)):
            assert got[(g, o)] == i


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 10_000)), min_size=1, max_size=40), st.sampled_from([1, 4, 1024]))
def test_running_max_before(spark, values, block):
    base = dt.datetime(2024, 1, 1)
    rows = [(i * 3, None if v is None else base + dt.timedelta(minutes=v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "e long, m timestamp")
    start = base - dt.timedelta(days=1)
    got = {r.e: r.c for r in running_max_before(df, "e", "m", F.lit(start), "c", block=block).collect()}
    best = start
    for e, m in rows:
        assert got[e] == best
        if m is not None and m > best:
            best = m


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(-5, 3000)), min_size=1, max_size=80),
       st.sampled_from([0, 2, 16]))
def test_kth_smallest(spark, rows, shift):
    df = spark.createDataFrame(rows, "g string, v long")
    hist = df.groupBy("g", "v").agg(F.count("*").alias("n"))
    ranks = df.groupBy("g").agg(F.ceil(F.count("*") / 2).cast("long").alias("k"))
    got = {r.g: r.med for r in kth_smallest(hist, ["g"], "v", "n", ranks, "med", coarse_shift=shift).collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 50)), min_size=1, max_size=30, unique=True),
       st.integers(1, 4))
def test_first_k_per_group(spark, rows, k):
    from trialbridge.operators.ordering import first_k_per_group
    df = spark.createDataFrame(rows, "g string, o long")
    got = {r.g: [x.o for x in r.first] for r in first_k_per_group(df, ["g"], ["o"], k).collect()}
    for g in {g for g, _ in rows}:
        assert got[g] == sorted(o for gg, o in rows if gg == g)[:k]
