"""Customer care: monthly VIP table, claims experience and the satisfaction survey list."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import AS_OF, DEFAULT, Config, as_date
from ..functions.dates import whole_years
from ..functions.rules import band
from ..operators.windows import latest_and_previous, pick_per_key
from ..tables import Tables
from .agents import agent_segments
from .common import MONEY, clients, in_force, inforce_snapshot, lit_date, mode_months, snapshot, with_ape
from .holdings import product_portfolio, rider_holding, survey_profile, vip_tiers
from .portal import account_clients, audit_events, successful_login
from .retention import payment_band
from .underwriting import claim_pay_date, survey_responses_of


def vip_care_report(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per VIP owner and month-end: tier and movement, onboarding value, later purchases, payment
    punctuality and lapses.

    Only VIP owners' policies are priced and matched with payments. Payments are reduced to the first
    one around each due date before policies are summed, so a policy counts once.
    """
    tiers = vip_tiers(t, cfg).select("po_num", "image_date", "owner_ape", "tier", "movement")
    owner = ["po_num", "image_date"]
    pol = t.pol_snap.select(*owner, "pol_num", "plan_code", "vers_num", "pol_stat_cd", "mode_prem", "pmt_mode", "pol_eff_dt", "pd_to_dt")
    pol = with_ape(pol.join(tiers, owner, "left_semi"), t, cfg)
    on = in_force(cfg=cfg)

    due = pol.where(on).select(*owner, "pol_num", F.add_months("pd_to_dt", -mode_months()).alias("prev_due"))
    bands = payment_band(due, t).groupBy(*owner).agg(
        F.count_if(F.col("band").isin("EARLY", "EARLY_30PLUS")).alias("early"), F.count_if(F.col("band") == "SAME_DAY").alias("same_day"),
        F.count_if(F.col("band").isin("LATE", "LATE_30PLUS")).alias("late"), F.count_if(F.col("band") == "NO_PAYMENT").alias("unpaid"),
    )
    first = pol.groupBy(*owner).agg(F.min("pol_eff_dt").alias("first_eff"))
    eff, start = F.col("pol_eff_dt"), F.col("first_eff")
    ape_if = lambda c: F.coalesce(F.sum(F.when(c, F.col("ape"))), F.lit(Decimal("0"))).cast(MONEY)
    lapsed = F.col("pol_stat_cd") == "B"
    value = pol.join(first, owner).groupBy(*owner, "first_eff").agg(
        F.count_if(on & (eff <= F.col("image_date")) & (whole_years(eff, F.col("image_date")) >= 10)).alias("old_policies"),
        ape_if(eff == start).alias("first_ape"), ape_if((eff > start) & (eff <= F.add_months(start, 24))).alias("later_ape"),
        F.count_if(lapsed).alias("lapsed"), ape_if(lapsed).alias("lapsed_ape"),
    )
    out = tiers.join(value, owner).join(bands, owner)
    return out.select(*owner, "owner_ape", "tier", "movement", "old_policies", "early", "same_day", "late", "unpaid", "first_eff", "first_ape", "later_ape", "lapsed", "lapsed_ape")


def claims_experience_report(t: Tables, start="2024-01-01", end="2024-12-31", snapshot_date=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per policy owner with claims received in a period: claims, benefits, approved amount, days to
    payment, portfolio, and the latest two survey scores tied to the claims.

    Claims on policies that the snapshot lacks share one row without an owner.
    """
    decided = F.when(F.col("clm_stat_code") == "A", 0).when(F.col("clm_stat_code") == "D", 1).otherwise(2)
    others = sorted(set(t.claim_det.columns) - {"clm_id", "clm_aprov_amt", "clm_recv_dt", "pol_num", "clm_code"})
    order = ["_pref", "clm_aprov_amt desc nulls last", "clm_recv_dt desc nulls last", "pol_num", "clm_code", *[f"{c} asc nulls last" for c in others]]
    claims = pick_per_key(t.claim_det.withColumn("_pref", decided), "clm_id", order).where(F.col("clm_recv_dt").between(as_date(start), as_date(end)))
    owned = claims.join(snapshot(t, snapshot_date).select("pol_num", "po_num"), "pol_num", "left")
    yes = F.col("clm_stat_code") == "A"
    report = owned.groupBy("po_num").agg(
        F.count("*").alias("claims"), F.count_if(yes).alias("approved"), F.coalesce(F.sum(F.when(yes, F.col("clm_aprov_amt"))), F.lit(Decimal("0"))).cast(MONEY).alias("approved_amt"),
        F.array_sort(F.collect_set("clm_code")).alias("benefits"), F.avg(F.when(yes, F.datediff(claim_pay_date(), "clm_recv_dt"))).alias("pay_days"),
    )
    tied = survey_responses_of(owned.select("clm_id", "pol_num", "cli_num", "clm_recv_dt"), t).join(owned.select("clm_id", "po_num"), "clm_id")
    scores = latest_and_previous(tied.select("po_num", "response_id", "score", "local_dt").distinct(), "po_num", ["local_dt", "response_id"], ["score"])
    scores = scores.select(F.col("po_num").alias("_owner"), F.col("score").cast("int").alias("last_score"), F.col("prev_score").cast("int").alias("prev_score"))
    held = product_portfolio(t, snapshot_date, cfg).select("po_num", "portfolio")
    return report.join(scores, F.col("po_num").eqNullSafe(F.col("_owner")), "left").drop("_owner").join(held, "po_num", "left").select(
        "po_num", "claims", "approved", "approved_amt", "benefits", "pay_days", "portfolio", "last_score", "prev_score"
    )


def survey_customer_report(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Surveyed clients with latest and previous score, earlier portal use, holdings, age, occupation
    and their servicing agent's segment. Clients without a master record stay in the list."""
    surveyed = survey_profile(t, cfg)
    events = audit_events(t)
    logins = events.where(successful_login()).groupBy("user_id").agg(F.min(F.to_date("at")).alias("first_login"))
    first = logins.join(account_clients(events), "user_id").groupBy("cli_num").agg(F.min("first_login").alias("first_login"))
    held = product_portfolio(t, as_of, cfg).select(F.col("po_num").alias("cli_num"), "portfolio")
    riders = rider_holding(t, as_of, cfg).groupBy(F.col("po_num").alias("cli_num")).agg(F.bool_or(F.col("rider_count") > 0).alias("has_rider"))
    latest = pick_per_key(inforce_snapshot(t, as_of, cfg).select("po_num", "pol_num", "pol_eff_dt", "sa_code"), "po_num", ["pol_eff_dt desc nulls last", "pol_num"])
    agent = latest.join(agent_segments(t, as_of, cfg).select(F.col("agt_code").alias("sa_code"), "segment"), "sa_code").select(F.col("po_num").alias("cli_num"), F.col("segment").alias("agt_segment"))
    part = lambda c: F.when(F.trim(c) != "", F.trim(c))
    cut = F.instr("occp_desc", " - ")
    industry = F.when(cut > 0, F.expr("left(occp_desc, instr(occp_desc, ' - ') - 1)")).otherwise(F.col("occp_desc"))
    job = F.when(cut > 0, F.expr("substring(occp_desc, instr(occp_desc, ' - ') + 3)"))
    age = band(whole_years(F.col("birth_dt"), lit_date(as_of)), [18, 30, 35, 45, 55], ["<18", "18-29", "30-34", "35-44", "45-54", "55+"])
    cli = clients(t).select("cli_num", age.alias("age_band"), part(industry).alias("industry"), part(job).alias("job"))
    out = surveyed
    for more in (first, held, riders, agent, cli):
        out = out.join(more, "cli_num", "left")
    return out.select(
        "cli_num", "last_score", "last_dt", "last_class", "prev_score", F.coalesce(F.col("first_login") < F.to_date("last_dt"), F.lit(False)).alias("prior_login"),
        F.coalesce("portfolio", F.lit("Lapsed/Surr/Expired")).alias("portfolio"), F.coalesce("has_rider", F.lit(False)).alias("has_rider"), "age_band", "industry", "job", "agt_segment",
    )
