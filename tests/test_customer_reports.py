"""Worked cases of contact groups, portal, partner, care and new business reports, on rows made up for the tests."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from lifelens.operators.joins import join_during, longest_prefix
from lifelens.plans import agents, care, movement
from lifelens.sources.files import save_table, scan_shared_columns

from .frames import PLAN, coverage, policy, tables


def test_groups_follow_chains_of_shared_contacts(spark):
    t = tables(spark, cli_dim=[
        {"cli_num": "1", "cli_nm": "a", "id_num": "X1", "mobl_phon_num": "+84 901 234 567"},
        {"cli_num": "2", "cli_nm": "b", "id_num": " X2", "mobl_phon_num": "0901234567"},
        {"cli_num": "2", "cli_nm": "b", "id_num": " X2", "mobl_phon_num": "0901234567"},
        {"cli_num": "3", "cli_nm": "c", "id_num": "X2 ", "mobl_phon_num": "123"},
        {"cli_num": "4", "cli_nm": "d", "id_num": " ", "mobl_phon_num": "123"},
        {"cli_num": "5", "cli_nm": "e", "id_num": None, "mobl_phon_num": None},
    ], agt_dim=[{"agt_code": "A", "id_num": "X9", "mobl_phon_num": "0909999999"}, {"agt_code": "B", "id_num": "X1", "mobl_phon_num": ""}])
    got = {(r.party_type, r.party_id): (r.group_id, r.clients, r.agents) for r in agents.shared_contact_groups(t).collect()}
    assert got == {k: ("AGENT:B", 3, 1) for k in [("CLIENT", "1"), ("CLIENT", "2"), ("CLIENT", "3"), ("AGENT", "B")]}


def test_windows_meet_events_on_their_edges(spark):
    day = dt.date(2024, 1, 1)
    windows = [(1, "k", day, day + dt.timedelta(200)), (2, "k", day + dt.timedelta(5), day), (3, None, day, day), (4, "k", None, day)]
    w = spark.createDataFrame(windows, "id int, k string, lo date, hi date")
    e = spark.createDataFrame([("k", day + dt.timedelta(n)) for n in (-1, 0, 63, 64, 200, 201)] + [("k", None), ("other", day)], "k string, at date")
    got = sorted((r.id, (r.at - day).days) for r in join_during(e, w, "k", "at", "lo", "hi").collect())
    assert got == [(1, 0), (1, 63), (1, 64), (1, 200)]


def event(i, user, at, kind, code, cli=None):
    typ = {"register": "create", "login": "authenticate"}[kind]
    return {"event_id": i, "user_id": user, "event_ts": at, "trxn_typ": kind, "event_typ": typ, "rspns_stat": code, "cli_num": cli}


def test_longest_prefix_wins(spark):
    df = spark.createDataFrame([(1, "L00001"), (2, "L00002"), (3, "L0"), (4, None), (5, "L00001x")], "id int, loc string")
    prefixes = spark.createDataFrame([("L0000", "EAST"), ("L00001", "WEST")], "prefix string, partner string")
    assert {r.id: r.partner for r in longest_prefix(df, "loc", prefixes).collect()} == {1: "WEST", 2: "EAST", 5: "WEST"}


def test_partner_relation_over_several_policies(spark):
    prefixes = spark.createDataFrame([("L1", "ONE"), ("L2", "TWO")], "prefix string, partner string")
    t = tables(spark, agt_dim=[{"agt_code": "A1", "loc_cd": "L11"}, {"agt_code": "A2", "loc_cd": "L12"}, {"agt_code": "A3", "loc_cd": "L2"}, {"agt_code": "A4"}],
               cli_dim=[{"cli_num": "C1", "email_addr": "a@b", "mobl_phon_num": "0901234567"}],
               pol_snap=[policy(pol_num="P1", wa_code="A1", sa_code="A3"), policy(pol_num="P2", wa_code="A4", sa_code="A2"), policy(pol_num="P3", po_num="C2", wa_code="A1", sa_code=None)])
    got = {(r.po_num, r.partner): (r.relation, r.channel, r.email_addr) for r in agents.partner_contact_list(prefixes, t).collect()}
    assert got == {("C1", "ONE"): ("ONBOARDED AND SERVED", "PHONE", None), ("C1", "TWO"): ("SERVED", "PHONE", None), ("C2", "ONE"): ("ONBOARDED", "NONE", None)}


def test_bitmaps_of_months_merge_into_a_year(spark):
    sold = [policy(pol_num=f"P{i}", po_num=f"C{i % 4}", pol_iss_dt=f"2024-{1 + i % 12:02d}-15") for i in range(30)]
    riders = [coverage(cvg_id=i, pol_num=f"P{i % 7}", cvg_typ="R", plan_code=p) for i, p in enumerate(["P1", "R2"] * 10)]
    t = tables(spark, plan_dim=[PLAN, {**PLAN, "plan_code": "R2", "prod_cat": "CI"}], pol_snap=sold, cvg_dtl=riders)
    bitmaps = movement.new_business_bitmaps(t).cache()
    assert {r.kind: r.policies for r in movement.flagged_policies(bitmaps, "kind").collect()} == {"PRODUCT": 30, "RIDER": 30}
    quarters = movement.flagged_policies(bitmaps.where("kind = 'RIDER'"), F.quarter("month_end").alias("q"))
    assert {r.q: r.policies for r in quarters.collect()} == {1: 9, 2: 9, 3: 6, 4: 6}
    matrix = movement.new_business_matrix(t)
    assert matrix.count() == 12 * 2 * len({(r.kind, r.flag) for r in matrix.collect()})
    assert movement.new_business_matrix(tables(spark)).count() == 0


def test_claims_on_unknown_policies_share_a_row(spark):
    claim = lambda i, pol, status, amount, code="HC": {"clm_id": i, "pol_num": pol, "cli_num": "X", "clm_code": code, "clm_stat_code": status, "clm_recv_dt": "2024-03-01", "clm_aprov_dt": "2024-03-11",
                                                       "clm_aprov_amt": amount, "payo_typ": "BT", "direct_billing": "N"}
    answer = lambda i, score, day, **kw: {"response_id": i, "score": score, "local_dt": day, **kw}
    t = tables(spark, plan_dim=[PLAN], pol_snap=[policy()], claim_det=[claim("1", "P001", "A", 5), claim("1", "P001", "P", 9), claim("2", "gone", "D", None), claim("3", "lost", "A", 7, "CI")],
               survey_resp=[answer(1, 9, "2024-02-01", clm_id="1", pol_num="P001"), answer(2, 3, "2024-04-01", pol_num="P001"), answer(3, None, "2024-05-01", pol_num="P001"), answer(4, 1, "2024-02-01", pol_num="gone")])
    got = {r.po_num: r for r in care.claims_experience_report(t).collect()}
    assert set(got) == {"C1", None}
    own, none = got["C1"], got[None]
    assert (own.claims, own.approved, float(own.approved_amt), own.pay_days, own.portfolio, own.last_score, own.prev_score) == (1, 1, 5.0, 13.0, "UL only", 3, 9)
    assert (none.claims, none.approved, none.benefits, none.portfolio, none.last_score) == (2, 1, ["CI", "HC"], None, None)


def test_vip_values_at_onboarding_and_later(spark):
    big = policy(mode_prem=100_000, pol_num="P1", pol_eff_dt="2012-01-31", pd_to_dt="2025-01-10")
    t = tables(spark, plan_dim=[PLAN], pol_snap=[big, {**big, "pol_num": "P2", "pol_eff_dt": "2014-01-31", "pol_stat_cd": "B"}, {**big, "pol_num": "P3", "pol_eff_dt": "2014-02-01"}, policy(pol_num="Q", po_num="C9")],
               trxn_hist=[{"trxn_id": i, "pol_num": "P1", "trxn_cd": "T0010", "trxn_dt": d} for i, d in enumerate(["2024-01-10", "2024-01-10", "2024-02-01"])])
    (r,) = care.vip_care_report(t).collect()
    assert (r.po_num, r.tier, r.movement, r.old_policies, r.early, r.same_day, r.late, r.unpaid) == ("C1", "GOLD", "new", 2, 0, 1, 0, 1)
    assert (str(r.first_eff), r.first_ape, r.later_ape, r.lapsed, r.lapsed_ape) == ("2012-01-31", 100_000, 100_000, 1, 100_000)


def test_extracts_with_different_columns(spark, tmp_path):
    parts = ["id long, a string, b int", "B int, extra date, ID long", "b int, id long"]
    for i, (schema, rows) in enumerate(zip(parts, [[(1, "x", 2)], [(3, None, 4)], []])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{i}")
    out = scan_shared_columns(spark, [f"{tmp_path}/{i}" for i in range(3)])
    assert out.columns == ["id", "b"] and sorted(map(tuple, out.collect())) == [(1, 2), (4, 3)]
    spark.createDataFrame([(1,)], "other int").write.parquet(f"{tmp_path}/3")
    with pytest.raises(ValueError, match="no column in common"):
        scan_shared_columns(spark, [f"{tmp_path}/0", f"{tmp_path}/3"])


def test_bucketed_tables_join_without_exchange(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("pol_num"), "id")
    for name in ("bucketed_policies", "bucketed_coverages"):
        save_table(rows, name, bucket_by=["pol_num"], buckets=4)
    joined = spark.table("bucketed_policies").hint("merge").join(spark.table("bucketed_coverages"), "pol_num")
    assert joined.count() == 1000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    for name in ("bucketed_policies", "bucketed_coverages"):
        spark.sql(f"DROP TABLE {name}")
