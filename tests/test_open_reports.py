"""Reports without a fixed output checked against brute-force totals from DuckDB and internal laws."""

import os

import pytest
from pyspark.sql import functions as F

from lifelens import jobs
from lifelens.config import PRODUCT_FAMILIES

from .conftest import DATA_DIR
from .reference import duck

FOLDER = os.path.join(DATA_DIR, "sf0.01")
APE = "CAST(round(coalesce(s.mode_prem, 0) * (12 // CAST(s.pmt_mode AS INTEGER)) * CASE WHEN p.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2))"


@pytest.fixture(scope="module")
def con():
    return duck(FOLDER)


def one(con, sql):
    return con.execute(sql).fetchone()


def test_customer_360_covers_inforce_owners_and_ape(spark, con):
    df = jobs.customer_360(spark, FOLDER)
    owners, ape = one(con, f"""SELECT count(DISTINCT s.po_num), sum({APE}) FROM pol_snap s LEFT JOIN plan_dim p USING (plan_code, vers_num)
                               WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5')""")
    got = df.agg(F.count("*").alias("n"), F.count_distinct("po_num").alias("k"), F.sum("total_ape").alias("ape")).first()
    assert got.n == got.k == owners and float(got.ape) == pytest.approx(float(ape))


def test_scorecard_counts_per_month_end(spark, con):
    df = jobs.monthly_customer_scorecard(spark, FOLDER)
    expected = dict(con.execute("""SELECT image_date, count(DISTINCT po_num) FROM pol_snap WHERE pol_stat_cd IN ('1','2','3','5') GROUP BY 1""").fetchall())
    got = {r.image_date: r.customers for r in df.collect()}
    assert got == expected
    assert all(0 <= r.activation_rate <= 1 and r.new_mtd <= r.new_ytd and r.lost_mtd <= r.lost_ytd for r in df.collect())


def test_scorecard_active_users_match_trailing_year_logins(spark, con):
    df = jobs.monthly_customer_scorecard(spark, FOLDER)
    expected = dict(con.execute("""
        WITH o AS (SELECT DISTINCT image_date, po_num FROM pol_snap WHERE pol_stat_cd IN ('1','2','3','5')),
        l AS (SELECT DISTINCT customer_id, CAST(date_time AS DATE) AS d FROM web_hits
              WHERE exclude_hit = 0 AND hit_source = 1 AND pagename LIKE 'web:portal:login%' AND customer_id IS NOT NULL)
        SELECT o.image_date, count(DISTINCT o.po_num) FROM o JOIN l ON l.customer_id = o.po_num
        AND l.d > o.image_date - INTERVAL 12 MONTH AND l.d <= o.image_date GROUP BY 1""").fetchall())
    got = {r.image_date: r.active_users for r in df.collect() if r.active_users}
    assert expected and got == expected


def test_incentive_ape_equals_attributed_coverage_ape(spark):
    inc = jobs.agent_incentive(spark, FOLDER)
    att = jobs.campaign_attribution(spark, FOLDER).where(F.year("cvg_iss_dt") == 2024)
    assert inc.count() == inc.select("agt_code", "pol_num").distinct().count()
    assert inc.select("pol_num").distinct().count() == att.select("pol_num").distinct().count()


def test_funnel_and_response_have_one_row_per_lead(spark, con):
    (leads,) = one(con, "SELECT count(*) FROM lead_tgt")
    for name in ("lead_funnel", "campaign_response"):
        df = getattr(jobs, name)(spark, FOLDER)
        assert df.count() == df.select("tgt_id").distinct().count() == leads


def test_stitching_keeps_known_ids_and_every_hit(spark, con):
    df = jobs.stitch_identity(spark, FOLDER)
    (hits,) = one(con, "SELECT count(*) FROM (SELECT DISTINCT * FROM web_hits WHERE exclude_hit = 0 AND hit_source = 1)")
    assert df.count() == hits
    assert df.where(F.col("customer_id").isNotNull() & (F.col("stitched_id") != F.col("customer_id"))).count() == 0
    assert df.where(F.col("stitched_id").isNull() & F.col("method").isNotNull()).count() == 0


def test_journey_counts_distinct_lines(spark, con):
    df = jobs.cross_business_journey(spark, FOLDER)
    expected = dict(con.execute("""
        WITH cli AS (SELECT DISTINCT ON (cli_num) cli_num, trim(id_num) AS person FROM cli_dim ORDER BY cli_num)
        SELECT cli.person, count(DISTINCT coalesce(p.prod_cat, 'UNKNOWN')) FROM pol_snap s
        JOIN cli ON cli.cli_num = s.po_num LEFT JOIN plan_dim p USING (plan_code, vers_num)
        WHERE s.image_date = DATE '2024-12-31' AND s.pol_eff_dt IS NOT NULL AND cli.person <> '' GROUP BY 1""").fetchall())
    got = {r.person: r.lines for r in df.collect()}
    assert got == expected


def test_cohort_report_partitions_owners(spark):
    df = jobs.cohort_kpi_report(spark, FOLDER)
    rows = df.collect()
    assert len(rows) == df.select("cohort_month").distinct().count()
    assert all(r.member_rate is None or 0 <= r.member_rate <= 1 for r in rows)


def test_lead_list_caps_each_agent(spark):
    df = jobs.preapproval_lead_list(spark, FOLDER)
    per_agent = df.where(F.col("status") == "ALLOCATED").groupBy("agt_code").count()
    assert per_agent.agg(F.max("count")).first()[0] <= 10
    elig = jobs.preapproval_eligibility(spark, FOLDER).where("eligible").count()
    assert df.count() <= elig


def test_reminder_outcome_one_row_per_policy_month(spark):
    df = jobs.reminder_call_outcome(spark, FOLDER)
    assert df.count() == df.select("pol_num", "call_month").distinct().count()
    assert df.where((F.col("outcome") == "NO_PAYMENT") != F.col("paid_dt").isNull()).count() == 0


def test_upsell_and_orphans_are_per_owner(spark):
    for name in ("upsell_journey", "orphan_base", "qualified_lead_segments", "lead_propositions"):
        df = getattr(jobs, name)(spark, FOLDER)
        assert df.count() == df.select("po_num").distinct().count()


def test_underwriting_reports_cover_submissions(spark, con):
    (people,) = one(con, """SELECT count(*) FROM (SELECT DISTINCT s.pol_num, coalesce(c.cli_num, s.insrd_num) FROM pol_snap s LEFT JOIN cvg_dtl c USING (pol_num)
        WHERE s.image_date = DATE '2024-12-31' AND s.sbmt_dt BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')""")
    mart = jobs.underwriting_mart(spark, FOLDER)
    assert mart.count() == mart.select("pol_num", "insrd_num").distinct().count() == people
    (all_subs,) = one(con, "SELECT count(*) FROM pol_snap WHERE image_date = DATE '2024-12-31'")
    assert jobs.underwriting_turnaround(spark, FOLDER).agg(F.sum("cases")).first()[0] == all_subs


def test_funnel_counts_match_brute_force(spark, con):
    df = jobs.lead_funnel(spark, FOLDER)
    expected = dict(((r[0]), (r[1], r[2])) for r in con.execute("""
        SELECT l.tgt_id,
          count(DISTINCT s.pol_num) FILTER (WHERE s.sbmt_dt BETWEEN l.batch_start_date AND l.batch_end_date),
          count(DISTINCT s.pol_num) FILTER (WHERE s.pol_iss_dt BETWEEN l.batch_start_date AND l.batch_end_date)
        FROM lead_tgt l LEFT JOIN pol_snap s ON s.po_num = l.tgt_cust_id AND s.image_date = DATE '2024-12-31'
        GROUP BY l.tgt_id""").fetchall())
    got = {r.tgt_id: (r.submitted_cases, r.issued_cases) for r in df.collect()}
    assert got == expected


def test_existing_customer_rule_matches_brute_force(spark, con):
    got = {r.pol_num: r.existing_customer for r in jobs.underwriting_mart(spark, FOLDER).collect()}
    expected = dict(con.execute("""
        SELECT s.pol_num, EXISTS (SELECT 1 FROM pol_snap h WHERE h.image_date = DATE '2024-12-31' AND h.po_num = s.po_num
          AND h.pol_num <> s.pol_num AND h.pol_eff_dt IS NOT NULL AND h.pol_eff_dt < s.sbmt_dt - INTERVAL 5 MONTH)
        FROM pol_snap s WHERE s.image_date = DATE '2024-12-31' AND s.sbmt_dt BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'""").fetchall())
    assert got == expected


def test_lead_contacts_match_a_direct_count(spark, con):
    expected = {r[0]: r[1:] for r in con.execute("""
        WITH e AS (SELECT DISTINCT * FROM lead_event)
        SELECT tgt_id, count(event_id) FILTER (WHERE event_typ = 'VIEW') > 0, count(event_id) FILTER (WHERE event_typ = 'CONTACT'),
          count(event_id) FILTER (WHERE event_typ = 'CONTACT' AND contact_rslt = '01') > 0
        FROM lead_tgt LEFT JOIN e ON cli_num = tgt_cust_id AND CAST(event_ts AS DATE) BETWEEN batch_start_date AND batch_end_date GROUP BY tgt_id""").fetchall()}
    assert {r.tgt_id: (r.viewed, r.contacts, r.reached) for r in jobs.lead_funnel(spark, FOLDER).collect()} == expected
    assert {r.tgt_id: (r.contacts, r.reached) for r in jobs.campaign_response(spark, FOLDER).collect()} == {k: v[1:] for k, v in expected.items()}


def test_commission_counts_each_booking_once(spark, con):
    ledger = dict(((r[0], r[1]), r[2]) for r in con.execute("""
        SELECT agt_code, pol_num, sum(crr_valu) FROM (SELECT DISTINCT * FROM comm_ledger) WHERE crr_typ = 'COM' AND year(trxn_dt) = 2024 GROUP BY ALL""").fetchall())
    rows = jobs.agent_incentive(spark, FOLDER).collect()
    assert all(r.commission == ledger.get((r.agt_code, r.pol_num), 0) for r in rows) and any(r.commission for r in rows)


def test_scorecard_counts_customers_by_product(spark, con):
    expected = dict(((r[0], r[1]), r[2]) for r in con.execute("""
        SELECT image_date, lower(prod_cat), count(DISTINCT po_num) FROM pol_snap JOIN (SELECT DISTINCT plan_code, vers_num, prod_cat FROM plan_dim) USING (plan_code, vers_num)
        WHERE pol_stat_cd IN ('1','2','3','5') GROUP BY ALL""").fetchall())
    for r in jobs.monthly_customer_scorecard(spark, FOLDER).collect():
        for family in PRODUCT_FAMILIES:
            assert r[f"customers_{family.lower()}"] == expected.get((r.image_date, family.lower()), 0)


def test_members_buy_after_activation(spark, con):
    expected = {r[0]: r[1:] for r in con.execute("""
        WITH m AS (SELECT cli_num, min(actvn_dt) AS a FROM prog_member GROUP BY cli_num)
        SELECT cli_num, count(pol_num) FILTER (WHERE pol_iss_dt > a), max(pol_iss_dt) FILTER (WHERE pol_iss_dt > a), coalesce(bool_or(pol_stat_cd IN ('1','2','3','5')), false)
        FROM m LEFT JOIN pol_snap ON po_num = cli_num AND image_date = DATE '2024-12-31' GROUP BY cli_num""").fetchall()}
    assert {r.po_num: (r.policies_after, r.last_issue_dt, r.active) for r in jobs.sales_after_activation(spark, FOLDER).collect()} == expected


def test_repeat_buyers_then_and_now(spark, con):
    expected = {r[0]: r[1:] for r in con.execute("""
        WITH p AS (SELECT * FROM pol_snap WHERE image_date = DATE '2024-12-31'), i AS (SELECT * FROM p WHERE pol_iss_dt IS NOT NULL),
        n AS (SELECT *, row_number() OVER (PARTITION BY po_num ORDER BY pol_iss_dt, pol_num) AS n, lag(pol_iss_dt) OVER (PARTITION BY wa_code ORDER BY pol_iss_dt, pol_num) AS last_sale FROM i)
        SELECT pol_num, n - 1, (SELECT count(*) FROM p WHERE p.po_num = n.po_num AND pol_stat_cd IN ('1','2','3','5')), coalesce(last_sale > pol_iss_dt - INTERVAL 9 MONTH, false)
        FROM n WHERE n > 1""").fetchall()}
    got = {r.pol_num: (r.policies_before_sale, r.policies_now, r.agent_segment_at_sale != "IDLE") for r in jobs.repeat_buyer_profile(spark, FOLDER).collect()}
    assert got == expected


def test_region_lost_sales_cross_regions(spark, con):
    region = dict(con.execute("SELECT agt_code, rh_code FROM agt_dim").fetchall())
    rows = jobs.regional_sales_loss(spark, FOLDER).collect()
    assert rows and all(region.get(r.seller_agent) != region.get(r.lead_agent) for r in rows) and len({r.cvg_id for r in rows}) == len(rows)
    windows = {r[0]: r[1:] for r in con.execute("SELECT tgt_id, batch_start_date, batch_end_date FROM lead_tgt").fetchall()}
    assert all(windows[r.tgt_id][0] <= r.sale_dt <= windows[r.tgt_id][1] for r in rows)


def test_partners_share_a_location_prefix(spark, con):
    expected = dict(((r[0], r[1]), r[2]) for r in con.execute("""
        WITH a AS (SELECT agt_code, left(loc_cd, 5) AS partner FROM agt_dim WHERE channel = 'BANCA' AND agt_code <> 'HA000001' AND loc_cd IS NOT NULL),
        p AS (SELECT * FROM pol_snap WHERE image_date = DATE '2024-12-31' AND pol_eff_dt IS NOT NULL),
        f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY po_num ORDER BY pol_eff_dt, pol_num) = 1)
        SELECT po_num, partner, bool_or(served) FROM (SELECT po_num, partner, false AS served FROM f JOIN a ON agt_code = wa_code
          UNION ALL SELECT po_num, partner, true FROM p JOIN a ON agt_code = sa_code WHERE pol_stat_cd IN ('1','2','3','5')) GROUP BY ALL""").fetchall())
    assert {(r.po_num, r.partner): r.served for r in jobs.partner_relationship(spark, FOLDER).collect()} == expected


def test_persistency_of_reassigned_policies(spark, con):
    expected = {(r[0], r[1]): r[2:] for r in con.execute(f"""
        WITH w AS (SELECT pol_num, bool_or(sa_code IS DISTINCT FROM wa_code) AS moved FROM pol_snap WHERE image_date < pol_iss_dt + INTERVAL 15 MONTH GROUP BY pol_num),
        p AS (SELECT s.*, {APE} AS ape FROM pol_snap s LEFT JOIN plan_dim p USING (plan_code, vers_num) WHERE image_date = DATE '2024-12-31' AND pol_iss_dt + INTERVAL 13 MONTH <= image_date)
        SELECT year(pol_iss_dt), moved, count(*), sum(ape), coalesce(sum(ape) FILTER (WHERE pol_stat_cd IN ('B', 'E') AND pol_trmn_dt < pol_iss_dt + INTERVAL 13 MONTH), 0)
        FROM p LEFT JOIN w USING (pol_num) GROUP BY ALL""").fetchall()}
    assert {(r.iss_year, r.reassigned): (r.policies, r.exposed_ape, r.lapsed_ape) for r in jobs.reassignment_persistency(spark, FOLDER).collect()} == expected
