"""Worked cases of report rules, on small tables made up for the tests."""
import datetime as dt

from pyspark.sql import functions as F

from lifelens import jobs
from lifelens.functions import benefit_mix
from lifelens.operators.windows import group_positions


def test_every_eligible_owner_is_kept(spark, small_dir):
    eligible = jobs.preapproval_eligibility(spark, small_dir).where("eligible").count()
    listed = jobs.preapproval_lead_list(spark, small_dir)
    assert listed.count() == eligible
    assert listed.where("agt_code = 'HA000001' OR (agt_code IS NULL AND status <> 'REMAINING')").count() == 0
    assert jobs.preapproval_sizing(spark, small_dir).agg(F.sum("owners")).first()[0] == eligible


def test_leakage_counts_each_case_of_every_year(spark, small_dir):
    mart = spark.read.parquet(f"{small_dir}/pol_snap.parquet").where("image_date = '2024-12-31'")
    cases = jobs.stp_leakage(spark, small_dir)
    months = {r.month[:4] for r in cases.select("month").distinct().collect()}
    assert min(months) < "2023" and 0 < cases.agg(F.sum("cases")).first()[0] <= mart.count()


def test_positions_of_rows_without_a_key(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v int")
    assert sorted((r.v, r.rank) for r in group_positions(df, ["k"], [F.col("v")], name="rank").collect()) == [(1, 1), (2, 2), (3, 1)]


def test_death_claim_beside_healthcare(spark):
    assert spark.range(1).select(benefit_mix(F.array(F.lit("DTH"), F.lit("HC")))).first()[0] == "HC+DEATH"


def test_young_cohorts_have_no_rates(spark, small_dir):
    rows = {r.cohort_month: r for r in jobs.cohort_kpi_report(spark, small_dir).collect()}
    assert all(r.non_member_persistency is None for m, r in rows.items() if m > dt.date(2023, 9, 1))
    assert any(r.non_member_persistency is not None for m, r in rows.items() if m <= dt.date(2023, 9, 1))
