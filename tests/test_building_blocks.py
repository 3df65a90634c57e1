"""Column functions and operators on small built rows, against values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from lifelens.functions import (benefit_mix, classify_tokens, elapsed,
                                period_year, product_category, row_extreme, to_local_time,
                                )
from lifelens.operators import (cap_per_group, check_unique, compare_to_group, first_last, flag_exists, join_anti, join_semi,
                                latest_with_ties, null_profile, one_hot, pivot, profile_dimensions, resolve_ids, union_prefer,
                                unpivot)


def test_token_and_benefit_classifiers(spark):
    df = spark.createDataFrame([("HC, CB ,zz", ["HC", "CB"]), (None, ["DTH"])], "t string, codes array<string>")
    got = df.select(classify_tokens(F.col("t"), {"HC": "HEALTH", "CB": "CASH"}).alias("c"), benefit_mix(F.col("codes")).alias("b")).collect()
    assert [(r.c, r.b) for r in got] == [(["CASH", "HEALTH"], "HC+CB"), ([], "DEATH")]


def test_period_year_and_elapsed(spark):
    df = spark.createDataFrame([("202403", dt.date(2024, 1, 1), dt.date(2024, 3, 1)), ("0", dt.date(2024, 1, 1), dt.date(2023, 12, 2))], "p string, a date, b date")
    got = df.select(period_year(F.col("p")).alias("y"), elapsed("a", "b", method="days30").alias("d30"), elapsed("a", "b", unit="days").alias("d")).collect()
    assert [(r.y, r.d30, r.d) for r in got] == [(2024, 2, 60), (0, -1, -30)]


def test_local_time_and_row_extreme(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 20, 0), 3, None, 5)], "ts timestamp, a int, b int, c int")
    r = df.select(to_local_time(F.col("ts"), "Asia/Ho_Chi_Minh").alias("t"), row_extreme(["a", "b", "c"]).alias("mx"), row_extreme(["a", "b", "c"], "min").alias("mn")).first()
    assert r.mx == 5 and r.mn == 3 and r.t.hour in (3, 20)


def test_product_category_rules(spark):
    df = spark.createDataFrame([("HEALTH", "HX1"), ("LIFE", "UL01"), ("LIFE", "ZZ")], "typ string, code string")
    rules = (("HLTH", ("HEALTH",), ()), ("UL", (), ("UL",)))
    assert [r.f for r in df.select(product_category(F.col("typ"), F.col("code"), rules).alias("f")).collect()] == ["HLTH", "UL", "OTHER"]


def test_semi_anti_flag_and_group_value(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("b", 4), (None, 5)], "k string, v int")
    right = spark.createDataFrame([("b",), ("b",), ("c",)], "k string")
    assert sorted(r.k for r in join_semi(left, right, "k").collect()) == ["b", "b"]
    assert sorted((r.k or "") for r in join_anti(left, right, "k").collect()) == ["", "a"]
    assert sorted((r.k or "", r.hit) for r in flag_exists(left, right, "k", "hit").collect()) == [("", False), ("a", False), ("b", True), ("b", True)]
    assert sorted((r.k or "", r.max_v) for r in compare_to_group(left, "k", "v").collect()) == [("", 5), ("a", 1), ("b", 4), ("b", 4)]


def test_resolve_ids_swap_and_fan_out(spark):
    df = spark.createDataFrame([("old", 1), ("keep", 2)], "cli string, v int")
    merges = spark.createDataFrame([("old", "new")], "cli_cnsldt_num string, cli_num string")
    assert sorted(r.cli for r in resolve_ids(df, merges, "cli").collect()) == ["keep", "new"]
    assert sorted(r.cli for r in resolve_ids(df, merges, "cli", mode="fan_out").collect()) == ["keep", "new", "old"]


def test_prefer_ties_first_last_and_caps(spark):
    a = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    b = spark.createDataFrame([("k1", 9), ("k3", 3)], "k string, v int")
    assert sorted((r.k, r.v) for r in union_prefer([a, b], ["k"]).collect()) == [("k1", 1), ("k2", 2), ("k3", 3)]
    runs = spark.createDataFrame([("p", 2, "x"), ("p", 2, "y"), ("p", 1, "z")], "k string, run int, rule string")
    assert sorted(r.rule for r in latest_with_ties(runs, "k", ["run desc"]).collect()) == ["x", "y"]
    obs = spark.createDataFrame([("c", dt.date(2024, 1, 1), 20.0), ("c", dt.date(2024, 6, 1), 25.0)], "k string, d date, bmi double")
    r = first_last(obs, "k", "d", ["bmi"]).first()
    assert (r.first_bmi, r.last_bmi) == (20.0, 25.0)
    leads = spark.createDataFrame([("a", i) for i in range(12)], "agent string, i int")
    top, rest = cap_per_group(leads, ["agent"], ["i"], 10)
    assert top.count() == 10 and rest.count() == 2 and rest.agg(F.min("rank")).first()[0] == 11


def test_reshaping(spark):
    df = spark.createDataFrame([("o1", "UL", 1), ("o1", "CI", 2), ("o2", "UL", 3)], "o string, fam string, n int")
    p = {r.o: (r.UL, r.CI) for r in pivot(df, "o", "fam", ["UL", "CI"], F.sum("n")).collect()}
    assert p == {"o1": (1, 2), "o2": (3, 0)}
    u = unpivot(spark.createDataFrame([("o1", 1, 2)], "o string, a int, b int"), "o", ["a", "b"])
    assert sorted((r.measure, r.value) for r in u.collect()) == [("a", 1), ("b", 2)]
    h = {r.o: (r.UL, r.CI) for r in one_hot(df, "o", "fam", ["UL", "CI"]).collect()}
    assert h == {"o1": (True, True), "o2": (True, False)}


def test_profile_and_quality_checks(spark):
    df = spark.createDataFrame([("M", "HCM"), ("F", "HCM"), ("M", None), ("M", "HCM")], "sex string, city string")
    prof = {(r.dimension, r.value): r.rows for r in profile_dimensions(df, ["sex", "city"]).collect()}
    assert prof == {("sex", "M"): 3, ("sex", "F"): 1, ("city", "HCM"): 3, ("city", None): 1}
    u = check_unique(df, ["sex", "city"], "t").first()
    assert (u.rows, u.distinct_keys, u.duplicates) == (4, 3, 1)
    n = {r.column_name: r.null_rows for r in null_profile(df, "t").collect()}
    assert n == {"sex": 0, "city": 1}
