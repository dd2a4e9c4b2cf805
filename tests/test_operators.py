"""Unit tests of the cleaning, join and column operators on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kpiforge.functions import columns as C
from kpiforge.operators import cleaning as CL
from kpiforge.operators.joins import join_evenly, join_keys, mark
from kpiforge.operators.ranking import rank_counts
from kpiforge.operators.reshape import step_conversions, top_k, top_k_per_group


def test_title_case_and_trim_match_python(spark):
    words = ["  new-york city's 3rd ", "\tCAPITAL PROVINCE  ", "o'neil", "", "école-élan", "x"]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "s string")
    got = [r.t for r in df.select(C.title_case(C.trim_ws("s")).alias("t")).collect()]
    assert got == [w.strip().title() for w in words] + [None]


def test_parse_number_and_dates(spark):
    df = spark.createDataFrame([("9,00,00,000",), ("1,234",), ("-",), ("12 500",), (None,), ("1.5",)], "s string")
    assert [r.n for r in df.select(C.parse_number("s").alias("n")).collect()] == [90000000, 1234, None, 12500, None, None]
    d = spark.createDataFrame([("2013-07-11",), ("0213-07-11",), ("2014-13-01",), ("",), (None,)], "s string")
    got = [r.d for r in d.select(C.parse_date("s", min_year=1900).alias("d")).collect()]
    assert got == [dt.date(2013, 7, 11), None, None, None, None]


def test_elapsed_day_modes(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(C.elapsed_days("a", "b", "floor").alias("f"), C.elapsed_days("b", "a", "floor").alias("rf"),
                  C.elapsed_days("b", "a", "trunc").alias("rt"), F.datediff("b", "a").alias("cal")).first()
    assert (r.f, r.rf, r.rt, r.cal) == (0, -1, 0, 1)


def test_json_struct_blanks_invalid_payloads(spark):
    # made-up payloads for the test, including a truncated one
    rows = [('{"os": " Android ", "device": "Mobile"}',), ('{"os": "ios", "dev',), ("{}",), (None,), ('{"os": null}',)]
    df = spark.createDataFrame(rows, "p string").select(C.json_struct("p", ["os", "device"]).alias("j"))
    got = [(r.j.os, r.j.device) if r.j is not None else None for r in df.collect()]
    assert got == [(" Android ", "Mobile"), (None, None), (None, None), (None, None), (None, None)]


def test_cleaning_operators(spark):
    df = spark.createDataFrame([(" A b", None, float("nan"), 2.01), ("x", "y", 1.0, None)],
                               "`Market Name` string, `Region-Code` string, amt double, mln double")
    assert CL.normalize_names(df).columns == ["market_name", "region_code", "amt", "mln"]
    filled = CL.fill_defaults(CL.normalize_names(df), {"region_code": "unknown", "amt": 0.0}).collect()
    assert [(r.region_code, r.amt) for r in filled] == [("unknown", 0.0), ("y", 1.0)]
    assert [r.mln for r in CL.rescale_units(df, ["mln"]).collect()] == [2_010_000, None]
    t = CL.normalize_text(CL.normalize_names(df), {"market_name": "title"}).collect()
    assert t[0].market_name == "A B"


def test_null_safe_join_marks_and_subsets(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "k int, v string")
    right = spark.createDataFrame([(1, 10), (None, 20)], "k int, w int")
    got = sorted((r.v, r.w) for r in join_keys(left, right, ["k"], "left").collect())
    assert got == [("a", 10), ("b", 20), ("c", None)]
    marked = {r.v: r.f for r in mark(left, right, ["k"], "f").collect()}
    assert marked == {"a": True, "b": False, "c": False}
    r = CL.is_subset(right.where("k is not null"), left, ["k"]).first()
    assert r.is_subset and r.missing_keys == 0


def test_step_conversions_zero_denominators(spark):
    rows = spark.createDataFrame([(1, 0), (2, 0), (3, 5)], "step_no int, users long")
    got = [(r.pct_of_previous, r.pct_of_first) for r in step_conversions(rows).orderBy("step_no").collect()]
    assert got == [(100.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_top_k_ranks_with_tie_break(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, v int")
    got = [(r.rank, r.k) for r in top_k(df, [F.desc("v"), F.asc("k")], 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]



def test_top_k_per_group_matches_brute_force_on_a_hot_group(spark):
    # one group holds most rows, another a handful, a third fewer rows than k; NULL values and ties included
    rows = [("hot", i, float(i % 97) if i % 11 else None) for i in range(3000)]
    rows += [("warm", i, float(i % 5)) for i in range(12)] + [("cold", 0, 1.0)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    order = [F.desc_nulls_last("v"), F.asc("id")]
    got = sorted((r.g, r["rank"], r.id) for r in top_k_per_group(df, "g", order, 4, slices=7).collect())
    want = []
    for g in ("hot", "warm", "cold"):
        members = sorted((r for r in rows if r[0] == g),
                         key=lambda r: (r[2] is None, -(r[2] or 0.0), r[1]))
        want += [(g, i + 1, r[1]) for i, r in enumerate(members[:4])]
    assert got == sorted(want)


def test_even_join_cuts_up_a_hot_key(spark):
    # one key has most rows, others a few; both sides hold a NULL key and keys without a match
    left = spark.createDataFrame([(0, i) for i in range(4000)] + [(i % 50, i) for i in range(4000, 4200)] + [(None, 1)], "k int, id int")
    right = spark.createDataFrame([(k, f"{k}{x}") for k in range(40) for x in "ab"] + [(None, "c"), (99, "d")], "k int, v string")
    rows = join_evenly(left, right, ["k"], "id", 100, 40)
    assert sorted(map(tuple, rows.select("k", "id", "v").collect())) == sorted(map(tuple, left.join(right, "k").select("k", "id", "v").collect()))
    assert rows.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0] < 2000


def test_label_spine_keeps_absent_labels(spark):
    df = spark.createDataFrame([("high", 3)], "tier string, n int")
    got = [(r.tier, r.n) for r in CL.with_all_labels(df, "tier", ["low", "medium", "high", "critical"]).collect()]
    assert got == [("low", None), ("medium", None), ("high", 3), ("critical", None)]


def test_neighbouring_values_spread_over_buckets(spark):
    """Whole numbers side by side, far from 0, and a few far-flung ones: no bucket holds much of either."""
    near = spark.range(1_700_000_000, 1_700_200_000).select(F.col("id").alias("_v"), F.lit(1).cast("long").alias("_cnt"))
    ranked, buckets, _ = rank_counts(near)
    assert buckets.agg(F.max("_bt")).first()[0] < 2000
    assert ranked.where(F.col("_before") != F.col("_v") - 1_700_000_000).count() == 0
    values = [-1.7e308, -5.0, 0.0, 1e-300, 2.0, 2.0000001, 1.7e308, float("inf")]
    for ends in (values[:-1], values):
        ranked, _, _ = rank_counts(spark.createDataFrame([(v, 1) for v in ends], "_v double, _cnt long"))
        assert [r._v for r in ranked.orderBy("_before").collect()] == ends
