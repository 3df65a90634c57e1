"""Operators against brute-force Python versions on small generated inputs."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lifelens.functions import anniversary, band, classify_keywords, first_match, whole_months, whole_years
from lifelens.operators import (first_by, global_positions, group_positions, join_any_key, join_asof, join_effective,
                                ntile_groups, percent_rank_global, pick_per_key)

SETTINGS = settings(max_examples=8, deadline=None)


@SETTINGS
@given(st.lists(st.integers(0, 5), min_size=1, max_size=40))
def test_global_positions_follow_the_total_order(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r._pos for r in global_positions(df, [F.col("v").desc(), F.col("id")], partitions=4).collect()}
    expected = {i: p + 1 for p, (v, i) in enumerate(sorted(((v, i) for i, v in enumerate(values)), key=lambda x: (-x[0], x[1])))}
    assert got == expected


@SETTINGS
@given(st.lists(st.integers(0, 4), min_size=1, max_size=40))
def test_percent_rank_shares_ties(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.pr for r in percent_rank_global(df, "v", tie=["id"]).collect()}
    n = len(values)
    for i, v in enumerate(values):
        rank = 1 + sum(1 for w in values if w > v)
        assert abs(got[i] - (0.0 if n == 1 else (rank - 1) / (n - 1))) < 1e-12


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 5)))), min_size=1, max_size=30))
def test_first_by_is_the_first_row_of_each_group(spark, rows):
    df = spark.createDataFrame([(g, d, f"p{i:02d}", i) for i, (g, d) in enumerate(rows)], "g string, d date, p string, v int")
    order = ["d desc nulls last", "p"]
    got = {r.g: (r.pick.p, r.pick.v, r.n) for r in df.groupBy("g").agg(first_by(df, order, ["p", "v"]).alias("pick"), F.count("*").alias("n")).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        members = [(d, f"p{i:02d}", i) for i, (h, d) in enumerate(rows) if h == g]
        d, p, v = sorted(members, key=lambda m: (m[0] is None, -(m[0].toordinal() if m[0] else 0), m[1]))[0]
        expected[g] = (p, v, len(members))
    assert got == expected
    assert {r.g: (r.p, r.v) for r in pick_per_key(df, "g", order).collect()} == {g: e[:2] for g, e in expected.items()}


def test_ntile_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "id int")
    tiles = [r.tile for r in ntile_groups(df, ["id"], 3).collect()]
    assert sorted(tiles.count(k) for k in (1, 2, 3)) == [2, 2, 3] and tiles.count(1) == 3


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 9)), min_size=1, max_size=60))
def test_group_positions_match_row_number(spark, pairs):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(pairs)], "id int, g string, v int")
    got = {r.id: r.rank for r in group_positions(df, ["g"], [F.col("v").desc(), F.col("id")]).collect()}
    for i, (g, v) in enumerate(pairs):
        ahead = sum(1 for j, (h, w) in enumerate(pairs) if h == g and (w > v or (w == v and j < i)))
        assert got[i] == ahead + 1


def test_pick_per_key_ignores_input_order(spark):
    data = [("C1", "P2", dt.date(2024, 1, 1)), ("C1", "P1", dt.date(2024, 1, 1))]
    for rows in (data, list(reversed(data))):
        df = spark.createDataFrame(rows, "k string, p string, d date").repartition(3)
        assert [r.p for r in pick_per_key(df, "k", [F.col("d").desc(), F.col("p")]).collect()] == ["P1"]


@SETTINGS
@given(st.lists(st.integers(0, 30), min_size=1, max_size=15), st.lists(st.integers(0, 30), min_size=0, max_size=8))
def test_asof_join_picks_latest_version(spark, at_days, eff_days):
    base = dt.date(2024, 1, 1)
    left = spark.createDataFrame([(i, "k", base + dt.timedelta(d)) for i, d in enumerate(at_days)], "id int, key string, at date")
    versions = sorted(set(eff_days))
    right = spark.createDataFrame([("k", base + dt.timedelta(d), d) for d in versions], "key string, eff date, val int")
    got = {r.id: r.val for r in join_asof(left, right, ["key"], "at", "eff", ["eff", "val"]).collect()}
    for i, d in enumerate(at_days):
        earlier = [v for v in versions if v <= d]
        assert got[i] == (max(earlier) if earlier else None)


def test_effective_margin_valid_three_months(spark):
    facts = spark.createDataFrame([(1, "p", dt.date(2024, 3, 31)), (2, "p", dt.date(2024, 4, 1))], "id int, plan string, at date")
    rates = spark.createDataFrame([("p", dt.date(2024, 1, 1), 0.5)], "plan string, eff date, rate double")
    got = {r.id: r.rate for r in join_effective(facts, rates, ["plan"], "at", "eff", "rate", months=3).collect()}
    assert got == {1: 0.5, 2: None}


def test_any_key_join_counts_a_pair_once(spark):
    left = spark.createDataFrame([("r1", "k1", "p1")], "rid string, kid string, pid string")
    right = spark.createDataFrame([("k1", "p1")], "kid2 string, pid2 string")
    out = join_any_key(left, right, "rid", "kid2", [("kid", "kid2"), ("pid", "pid2")], how="inner")
    assert out.count() == 1


def test_band_left_closed_with_null_label(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "v int")
    got = [r.b for r in df.select(band(F.col("v"), [0, 1, 2], ["first", "second"], null_label="none").alias("b")).collect()]
    assert got == ["first", "second", "none", "none"]


def test_date_rules(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29), dt.date(2023, 2, 28), dt.date(2024, 12, 31), dt.date(2025, 3, 15))], "a date, b date, c date, d date")
    r = df.select(
        anniversary(F.col("a"), 2025).alias("ann"), whole_years(F.col("a"), F.col("b")).alias("y"),
        whole_months(F.col("c"), F.col("d")).alias("m"), whole_months(F.col("d"), F.col("c")).alias("neg"),
    ).first()
    assert (r.ann, r.y, r.m, r.neg) == (dt.date(2025, 2, 28), 3, 2, -2)


def test_keyword_rules_first_match_and_empty(spark):
    rules = (("CLAIM", ("claim",)), ("DIGITAL", ("app",)))
    df = spark.createDataFrame([("The APP and the claim",), ("",), (None,), ("nothing",)], "t string")
    got = [r.k for r in df.select(classify_keywords(F.col("t"), rules).alias("k")).collect()]
    assert got == ["CLAIM", "", "", "OTHER"]


def test_first_match_treats_null_as_false(spark):
    df = spark.createDataFrame([(None,), (1,)], "v int")
    got = [r.x for r in df.select(first_match([(F.col("v") == 1, "one")], "other").alias("x")).collect()]
    assert got == ["other", "one"]


def test_random_order_does_not_change_a_report(spark, tiny_dir):
    from lifelens.plans.holdings import vip_tiers
    from lifelens.tables import Tables

    t = Tables(spark, tiny_dir)
    shuffled = t.with_frames(pol_snap=t.pol_snap.orderBy(F.rand(random.randint(0, 99))).repartition(5))
    a = sorted(map(tuple, vip_tiers(t).collect()))
    b = sorted(map(tuple, vip_tiers(shuffled).collect()))
    assert a == b


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["v1", "v2"]), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))), min_size=1, max_size=30))
def test_fill_nearest_matches_scan(spark, rows):
    from lifelens.operators import fill_nearest

    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "i int, g string, v string")
    nxt = {r.i: r.next_v for r in fill_nearest(df, ["g"], ["i"], "v", "next", block=4).collect()}
    prv = {r.i: r.prev_v for r in fill_nearest(df, ["g"], ["i"], "v", "prev", block=4).collect()}
    both = {r.i: (r.n, r.p) for r in fill_nearest(df, ["g"], ["i"], "v", ("next", "prev"), name=("n", "p"), block=4).collect()}
    assert both == {i: (nxt[i], prv[i]) for i in nxt}
    for i, (g, _) in enumerate(rows):
        after = [v for j, (h, v) in enumerate(rows) if h == g and j >= i and v is not None]
        before = [v for j, (h, v) in enumerate(rows) if h == g and j <= i and v is not None]
        assert nxt[i] == (after[0] if after else None)
        assert prv[i] == (before[-1] if before else None)
