"""Runnable jobs: one function per report, each taking a SparkSession and the folder that holds
the source tables (`<root>/<table>.parquet`) and returning the result DataFrame.

They apply each analysis with its default business parameters. Jobs that
produce files (extracts, ingested tables, merged tables) write them under a
fresh folder inside the session's checkpoint directory and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.quality import check_unique, null_profile as profile_nulls
from .plans import agents, campaigns, care, digital, holdings, monthly, movement, portal, retention, sales, underwriting, value
from .sources.files import work_dir, write_csv, write_parquet, write_partitions
from .sources.ingest import clean_status, export_allocation, export_leads_csv, ingest_hits, rewrite_snapshot_month
from .streaming.merge import current_rows, land_loads
from .tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Value measures
def annualized_premium(spark, root): return value.annualized_premium(_t(spark, root))
def sales_channel(spark, root): return value.sales_channel(_t(spark, root))
def new_business_value(spark, root): return value.new_business_value(_t(spark, root))
def premium_distribution(spark, root): return value.premium_distribution(_t(spark, root))
def income_statistics(spark, root): return value.income_statistics(_t(spark, root))
def protection_gap(spark, root): return value.protection_gap(_t(spark, root))
def maturity_value(spark, root): return value.maturity_value(_t(spark, root))


# Monthly customer reporting
def inforce_policy_base(spark, root): return monthly.inforce_policy_base(_t(spark, root))
def life_stage(spark, root): return monthly.life_stage(_t(spark, root))
def needs_holding(spark, root): return monthly.needs_holding(_t(spark, root))
def digital_adoption(spark, root): return monthly.digital_adoption(_t(spark, root))
def customer_360(spark, root): return monthly.customer_360(_t(spark, root))
def customer_attrition(spark, root): return monthly.customer_attrition(_t(spark, root))
def new_customers(spark, root): return monthly.new_customers(_t(spark, root))
def portal_active_users(spark, root): return monthly.portal_active_users(_t(spark, root))
def monthly_customer_scorecard(spark, root): return monthly.monthly_customer_scorecard(_t(spark, root))


# Holdings and segments
def product_portfolio(spark, root): return holdings.product_portfolio(_t(spark, root))
def rider_holding(spark, root): return holdings.rider_holding(_t(spark, root))
def family_coverage(spark, root): return holdings.family_coverage(_t(spark, root))
def child_coverage(spark, root): return holdings.child_coverage(_t(spark, root))
def anniversary_segments(spark, root): return holdings.anniversary_segments(_t(spark, root))
def tenure_profile(spark, root): return holdings.tenure_profile(_t(spark, root))
def vip_tiers(spark, root): return holdings.vip_tiers(_t(spark, root))
def vip_payment_ratio(spark, root): return holdings.vip_payment_ratio(_t(spark, root))
def health_profile(spark, root): return holdings.health_profile(_t(spark, root))
def survey_profile(spark, root): return holdings.survey_profile(_t(spark, root))
def survey_verbatim_topics(spark, root): return holdings.survey_verbatim_topics(_t(spark, root))


def cross_business_journey(spark, root):
    t = _t(spark, root)
    return holdings.cross_business_journey(holdings.person_product_lines(t))


# Sales and repurchase
def repeat_sales(spark, root): return sales.repeat_sales(_t(spark, root))
def purchase_transition(spark, root): return sales.purchase_transition(_t(spark, root))
def additional_sales(spark, root): return sales.additional_sales(_t(spark, root))
def upsell_journey(spark, root): return sales.upsell_journey(_t(spark, root))
def repeat_buyer_profile(spark, root): return sales.repeat_buyer_profile(_t(spark, root))
def cohort_kpi_report(spark, root): return sales.cohort_kpi_report(_t(spark, root))
def sales_after_activation(spark, root): return sales.sales_after_activation(_t(spark, root))


# Retention and payments
def cohort_persistency(spark, root): return retention.cohort_persistency(_t(spark, root))
def reassignment_persistency(spark, root): return retention.reassignment_persistency(_t(spark, root))
def payment_timing(spark, root): return retention.payment_timing(_t(spark, root))
def due_date_behaviour(spark, root): return retention.due_date_behaviour(_t(spark, root))
def premium_reminder_list(spark, root): return retention.premium_reminder_list(_t(spark, root))
def surrender_trend(spark, root): return retention.surrender_trend(_t(spark, root))
def maturities_due(spark, root): return retention.maturities_due(_t(spark, root))


def reminder_call_outcome(spark, root):
    t = _t(spark, root)
    return retention.reminder_call_outcome(retention.reminder_calls(t), t)


# Agents
def agent_segments(spark, root): return agents.agent_segments(_t(spark, root))
def agent_hierarchy(spark, root): return agents.agent_hierarchy(_t(spark, root))
def agent_performance(spark, root): return agents.agent_performance(_t(spark, root))
def servicing_relationship(spark, root): return agents.servicing_relationship(_t(spark, root))
def orphan_base(spark, root): return agents.orphan_base(_t(spark, root))
def owners_who_are_agents(spark, root): return agents.owners_who_are_agents(_t(spark, root))
def shared_contact_groups(spark, root): return agents.shared_contact_groups(_t(spark, root))
def partner_relationship(spark, root): return agents.partner_relationship(_t(spark, root))


# Campaigns and leads
def campaign_attribution(spark, root): return campaigns.campaign_attribution(_t(spark, root))
def campaign_conversion(spark, root): return campaigns.campaign_conversion(_t(spark, root))
def agent_incentive(spark, root): return campaigns.agent_incentive(_t(spark, root))
def regional_sales_loss(spark, root): return campaigns.regional_sales_loss(_t(spark, root))
def campaign_response(spark, root): return campaigns.campaign_response(_t(spark, root))
def lead_funnel(spark, root): return campaigns.lead_funnel(_t(spark, root))
def preapproval_eligibility(spark, root): return campaigns.preapproval_eligibility(_t(spark, root))
def exclusion_funnel(spark, root): return campaigns.exclusion_funnel(_t(spark, root))
def preapproval_sizing(spark, root): return campaigns.preapproval_sizing(_t(spark, root))
def lead_propositions(spark, root): return campaigns.lead_propositions(_t(spark, root))
def contact_validity(spark, root): return campaigns.contact_validity(_t(spark, root))
def contactability(spark, root): return campaigns.contactability(_t(spark, root))
def resolve_location(spark, root): return campaigns.resolve_location(_t(spark, root))
def qualified_lead_segments(spark, root): return campaigns.qualified_lead_segments(_t(spark, root))


def enrich_list(spark, root):
    t = _t(spark, root)
    return campaigns.enrich_list(campaigns.uploaded_policy_list(t), t)


def allocate_leads(spark, root):
    """Allocate leads and write the allocated and remaining lists."""
    out = work_dir(spark, "allocate_leads")
    export_allocation(campaigns.allocate_leads(_t(spark, root)), out)
    return spark.read.parquet(f"{out}/allocated").unionByName(spark.read.parquet(f"{out}/remaining"))


def preapproval_lead_list(spark, root):
    """Build the pre-approved list and write it as masked allocated / remaining extracts."""
    out = work_dir(spark, "preapproval_lead_list")
    export_allocation(campaigns.preapproval_lead_list(_t(spark, root)), out)
    return spark.read.parquet(f"{out}/allocated").unionByName(spark.read.parquet(f"{out}/remaining"))


def lead_list_export(spark, root):
    """Write one campaign's target leads as a single CSV with header and byte-order mark."""
    out = work_dir(spark, "lead_list_export")
    export_leads_csv(campaigns.campaign_leads_for_export(_t(spark, root)), out)
    text = spark.read.option("header", True).option("escape", '"').schema("tgt_id bigint, tgt_cust_id string, tgt_agt_code string, batch_start_date string").csv(out)
    return text


# Underwriting, claims and fraud signals
def claims_summary(spark, root): return underwriting.claims_summary(_t(spark, root))
def claim_payment_date(spark, root): return underwriting.claim_payment_date(_t(spark, root))
def claim_survey_link(spark, root): return underwriting.claim_survey_link(_t(spark, root))
def minor_claim_history(spark, root): return underwriting.minor_claim_history(_t(spark, root))
def claim_ratio_by_cohort(spark, root): return underwriting.claim_ratio_by_cohort(_t(spark, root))
def phone_change_risk(spark, root): return underwriting.phone_change_risk(_t(spark, root))
def claim_policy_status_asof(spark, root): return underwriting.claim_policy_status_asof(_t(spark, root))
def policy_remarks(spark, root): return underwriting.policy_remarks(_t(spark, root))
def claims_experience_report(spark, root): return care.claims_experience_report(_t(spark, root))
def underwriting_mart(spark, root): return underwriting.underwriting_mart(_t(spark, root))
def underwriting_turnaround(spark, root): return underwriting.underwriting_turnaround(_t(spark, root))
def stp_leakage(spark, root): return underwriting.stp_leakage(_t(spark, root))


# Digital and service
def portal_engagement(spark, root): return digital.portal_engagement(_t(spark, root))
def page_dwell(spark, root): return digital.page_dwell(_t(spark, root))
def stitch_identity(spark, root): return digital.stitch_identity(_t(spark, root))
def portal_registration(spark, root): return digital.portal_registration(_t(spark, root))
def service_case_mart(spark, root): return digital.service_case_mart(_t(spark, root))
def contact_volume(spark, root): return digital.contact_volume(_t(spark, root))
def portal_account_activity(spark, root): return portal.portal_account_activity(_t(spark, root))


def _written_once(report: DataFrame, name: str) -> DataFrame:
    """Write a report as a table and, from that, as one CSV file for business users; return the table read back."""
    out = work_dir(report.sparkSession, name)
    rows = write_parquet(report, f"{out}/table")
    write_csv(rows, f"{out}/csv", single=True, bom=True)
    return rows


def product_page_leads(spark, root):
    """Build the lead list and write it as one CSV with header and byte-order mark."""
    return _written_once(portal.product_page_leads(_t(spark, root)), "product_page_leads")


def survey_customer_report(spark, root):
    """Build the survey list and write it as one CSV with header and byte-order mark."""
    return _written_once(care.survey_customer_report(_t(spark, root)), "survey_customer_report")


def vip_care_report(spark, root):
    """Build the VIP table and write it by month; months that the run does not cover stay as they are."""
    out, report = work_dir(spark, "vip_care_report"), care.vip_care_report(_t(spark, root))
    write_partitions(report, out, ["image_date"])
    return spark.read.schema(report.schema).parquet(out).select(*report.columns)


# Sources, sinks and data quality
def hit_log_ingest(spark, root):
    """Ingest the hit log: clean hits and a quarantine of invalid ones."""
    return ingest_hits(spark, _t(spark, root).path("web_hits"), work_dir(spark, "hit_log_ingest"))


def snapshot_month_rewrite(spark, root):
    """Store the snapshot table partitioned by month-end and rewrite the last month only."""
    t = _t(spark, root)
    table = work_dir(spark, "pol_snap_table")
    rewrite_snapshot_month(spark, t.pol_snap, table, F.to_date(F.lit("2024-12-31")), clean_status)
    return rewrite_snapshot_month(spark, t.pol_snap, table, F.to_date(F.lit("2024-12-31")), clean_status).select("pol_num", "image_date", "pol_stat_cd")


def inforce_movement(spark, root): return movement.inforce_movement(_t(spark, root))
def new_business_matrix(spark, root): return movement.new_business_matrix(_t(spark, root))


def check_unique_keys(spark, root):
    t = _t(spark, root)
    checks = [("cli_dim", ["cli_num"]), ("pol_snap", ["pol_num", "image_date"]), ("trxn_hist", ["trxn_id"]), ("claim_det", ["clm_id"])]
    out = None
    for name, keys in checks:
        one = check_unique(t[name], keys, name)
        out = one if out is None else out.unionByName(one)
    return out


def null_profile(spark, root):
    t = _t(spark, root)
    out = None
    for name in ("cli_dim", "pol_snap", "cvg_dtl", "claim_det"):
        one = profile_nulls(t[name], name)
        out = one if out is None else out.unionByName(one)
    return out


def trxn_history_merge(spark, root):
    """Land the daily loads of the transaction log and write the current row of every transaction."""
    base = work_dir(spark, "trxn_history_merge")
    return write_parquet(current_rows(land_loads(_t(spark, root).trxn_hist, f"{base}/loads")), f"{base}/table")
