"""Worked business cases on small hand-built tables (all values made up for the tests)."""

import datetime as dt

from lifelens.plans import campaigns, holdings, monthly

from .frames import PLAN, coverage, policy, tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_lapsed_plus_inforce_owner_is_not_attrited(spark):
    t = tables(spark, pol_snap=[policy(pol_num="P1", pol_stat_cd="B", pol_trmn_dt="2023-01-01"), policy(pol_num="P2")], plan_dim=[PLAN])
    assert monthly.customer_attrition(t).count() == 0
    t2 = tables(spark, pol_snap=[policy(pol_num="P1", pol_stat_cd="B", pol_trmn_dt="2023-01-01")], plan_dim=[PLAN])
    assert rows(monthly.customer_attrition(t2), "po_num", "exit_reason") == [("C1", "LAPSED")]


def test_swapped_height_and_weight(spark):
    t = tables(spark, cvg_dtl=[coverage(height_cm=60.0, weight_kg=170.0)])
    (r,) = holdings.health_profile(t).collect()
    assert r.last_bmi == 20.76 and r.last_band == "NORMAL"


def test_confirmation_window_of_twenty_days(spark):
    lead = {"tgt_id": 1, "cmpgn_id": "K", "btch_id": "B", "tgt_cust_id": "C1", "tgt_ctrl_ind": "T", "priority": 1,
            "batch_start_date": "2024-01-01", "batch_end_date": "2024-03-01"}
    covs = [coverage(cvg_id=1, cvg_iss_dt="2024-01-10", new_cnfrm_dt="2024-01-30"), coverage(cvg_id=2, cvg_iss_dt="2024-01-10", new_cnfrm_dt="2024-01-31")]
    t = tables(spark, pol_snap=[policy()], cvg_dtl=covs, lead_tgt=[lead])
    assert rows(campaigns.campaign_attribution(t), "cvg_id") == [(1,)]


def test_exclusion_rules_apply_independently(spark):
    pols = [policy(pol_num=f"P{i}", po_num=f"C{i}", insrd_num=f"C{i}") for i in range(10)]
    covs = [coverage(cvg_id=i, pol_num=f"P{i}", cli_num=f"C{i}", face_ratg=150 if i in (2, 3, 4, 5) else 100) for i in range(10)]
    claims = [{"clm_id": f"K{i}", "pol_num": f"P{i}", "cli_num": f"C{i}", "clm_code": "HC", "clm_stat_code": "A", "clm_eff_dt": "2024-01-01",
               "clm_recv_dt": "2024-01-02", "direct_billing": "N", "clm_prvd_amt": 1} for i in (0, 1, 2)]
    t = tables(spark, pol_snap=pols, cvg_dtl=covs, claim_det=claims)
    got = {r.rule: (r.total, r.hit, r.remaining) for r in campaigns.exclusion_funnel(t).collect()}
    assert got["HAS_CLAIM"] == (10, 3, 7) and got["RATED"] == (10, 4, 6)


def test_lead_cap_keeps_the_overflow(spark):
    leads = [{"tgt_id": i, "cmpgn_id": "K", "btch_id": "B", "tgt_cust_id": f"C{i:010d}", "tgt_agt_code": "A1", "tgt_ctrl_ind": "T", "priority": 1,
              "batch_start_date": "2024-01-01", "batch_end_date": "2024-03-01"} for i in range(12)]
    t = tables(spark, lead_tgt=leads)
    got = [r.status for r in campaigns.allocate_leads(t).collect()]
    assert got.count("ALLOCATED") == 10 and got.count("REMAINING") == 2


def hit(page_num, secs, page="web:portal:home", customer=None, visit=1):
    return {"visid_high": 1, "visid_low": 2, "visit_num": visit, "visit_page_num": page_num, "hit_time_gmt": 1_700_000_000 + secs,
            "date_time": dt.datetime(2024, 11, 1, 10, 0, 0) + dt.timedelta(seconds=secs), "exclude_hit": 0, "hit_source": 1,
            "pagename": page, "customer_id": customer}
