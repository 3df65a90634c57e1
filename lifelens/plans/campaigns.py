"""Campaigns and leads: attribution, incentives, conversion, pre-approval, propositions,
allocation and contact data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import AS_OF, DEFAULT, Config, as_date
from ..functions.dates import anniversary, whole_years
from ..functions.rules import band, first_match
from ..functions.text import email_status, fold_accents, mask_id, name_key, normalize_names, phone_status
from ..operators.aggregates import share_of_total
from ..operators.joins import join_during
from ..operators.windows import group_positions, ntile_groups, pick_per_key
from ..tables import Tables
from .common import (MONEY, annualize, clients, in_force, inforce_snapshot, lit_date, mode_months, premium_payments,
                     snapshot, unreversed, with_ape, with_plan)
from .value import new_business_value, protection_gap


def _owners(t: Tables, snapshot_date=AS_OF) -> DataFrame:
    return snapshot(t, snapshot_date).select("pol_num", "po_num")


def campaign_attribution(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Credit each coverage sold to a target lead's customer to at most one lead.

    Candidates: coverage issued inside the lead's batch window to a policy the
    lead's customer owns, and confirmed within the confirmation window (an
    unconfirmed coverage qualifies only while still younger than it). The
    winner per coverage: highest priority, then latest batch, then lowest id.
    """
    d = lit_date(as_of)
    leads = t.lead_tgt.where(F.col("tgt_ctrl_ind") == "T").select("tgt_id", "cmpgn_id", F.col("tgt_cust_id").alias("po_num"), "priority", "batch_start_date", "batch_end_date")
    cov = t.cvg_dtl.select("cvg_id", "pol_num", "cvg_iss_dt", "new_cnfrm_dt").join(_owners(t, as_of), "pol_num")
    cand = join_during(cov, leads, "po_num", "cvg_iss_dt", "batch_start_date", "batch_end_date")
    days = cfg.confirm_days
    confirmed = F.when(F.col("new_cnfrm_dt").isNull(), F.col("cvg_iss_dt") >= F.date_sub(d, days)).otherwise(F.datediff("new_cnfrm_dt", "cvg_iss_dt") <= days)
    best = pick_per_key(cand.where(confirmed), "cvg_id", ["priority", "batch_start_date desc", "tgt_id"])
    return best.select("cvg_id", "tgt_id", "cmpgn_id", "pol_num", "cvg_iss_dt")


def campaign_conversion(t: Tables, snapshot_date=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per campaign and target/control group: leads, buyers, conversion, cases and APE of base sales in the batch window."""
    leads = t.lead_tgt.select("tgt_id", "cmpgn_id", "tgt_ctrl_ind", F.col("tgt_cust_id").alias("po_num"), "batch_start_date", "batch_end_date")
    pol = with_ape(snapshot(t, snapshot_date).select("pol_num", "po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode"), t, cfg)
    base = t.cvg_dtl.where(F.col("cvg_typ") == "B").select("pol_num", "cvg_iss_dt").join(pol, "pol_num")
    bought = join_during(base, leads, "po_num", "cvg_iss_dt", "batch_start_date", "batch_end_date")
    grp = ["cmpgn_id", "tgt_ctrl_ind"]
    lead_counts = leads.groupBy(*grp).agg(F.count_distinct("tgt_id").alias("leads"))
    buyers = bought.groupBy(*grp).agg(F.count_distinct("tgt_id").alias("buyers"), F.count_distinct("pol_num").alias("cases"))
    ape = bought.select(*grp, "pol_num", "ape").dropDuplicates([*grp, "pol_num"]).groupBy(*grp).agg(F.sum("ape").alias("ape"))
    out = lead_counts.join(buyers, grp, "left").join(ape, grp, "left")
    return out.select(
        *grp, "leads", F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        (F.coalesce("buyers", F.lit(0)) / F.col("leads")).alias("conversion"),
        F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
        F.coalesce("ape", F.lit(Decimal("0"))).cast(MONEY).alias("ape"),
    )


def _coverage_ape(t: Tables, snapshot_date, cfg: Config) -> DataFrame:
    """Coverage APE: the coverage premium annualised with its policy's payment mode and plan weighting."""
    pol = with_plan(snapshot(t, snapshot_date).select("pol_num", "po_num", "plan_code", "vers_num", "pmt_mode", "wa_code", "pol_iss_dt"), t, ("sngl_prem_ind",))
    cov = t.cvg_dtl.select("cvg_id", "pol_num", "cvg_typ", "cvg_prem", "cvg_iss_dt", "cvg_eff_dt", "new_cnfrm_dt")
    j = cov.join(pol.select("pol_num", "po_num", "pmt_mode", "sngl_prem_ind", "wa_code", "pol_iss_dt"), "pol_num")
    return j.withColumn("cvg_ape", annualize(F.col("cvg_prem"), mode_months(), F.col("sngl_prem_ind") == "Y", cfg))


def agent_incentive(t: Tables, start="2024-01-01", end="2024-12-31", as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per writing agent and policy sold to campaign leads: credited APE plus 10% of top-ups,
    first-year premium plus 6% of top-ups, the agent's commission on the policy in the period, lead
    count, and whether the seller is the agent of any credited lead, at its location or in its region.

    Top-ups, premiums and commission are summed per policy before they meet, and only rows of credited
    policies are shuffled. An archived booking that is still in the live ledger counts once.
    """
    first, last = as_date(start), as_date(end)
    att = campaign_attribution(t, as_of, cfg).where(F.col("cvg_iss_dt").between(first, last))
    att = att.join(_coverage_ape(t, as_of, cfg).select("cvg_id", "cvg_ape", "wa_code", "pol_iss_dt"), "cvg_id")
    ag = t.agt_dim.select("agt_code", "loc_cd", "rh_code")
    as_of_side = lambda side, key: ag.select(F.col("agt_code").alias(key), F.col("loc_cd").alias(f"{side}_loc"), F.col("rh_code").alias(f"{side}_rh"))
    att = att.join(t.lead_tgt.select("tgt_id", "tgt_agt_code"), "tgt_id", "left")
    att = att.join(as_of_side("_w", "wa_code"), "wa_code", "left").join(as_of_side("_l", "tgt_agt_code"), "tgt_agt_code", "left")
    same = lambda a, b: F.coalesce(F.bool_or(F.col(a) == F.col(b)), F.lit(False))
    per_pol = att.groupBy("wa_code", "pol_num").agg(
        F.sum("cvg_ape").alias("credited_ape"), F.min("pol_iss_dt").alias("pol_iss_dt"),
        same("wa_code", "tgt_agt_code").alias("same_agent"), same("_w_loc", "_l_loc").alias("same_location"), same("_w_rh", "_l_rh").alias("same_region"),
    )
    credited = per_pol.select("pol_num").distinct()
    paid = t.trxn_hist.join(credited, "pol_num", "left_semi")
    topups = paid.where((F.col("trxn_cd") == "T0045") & F.col("trxn_dt").between(first, last))
    topups = topups.select("trxn_id", "pol_num", "trxn_amt").dropDuplicates(["trxn_id"]).groupBy("pol_num").agg(F.sum("trxn_amt").alias("topup"))
    own = t.with_frames(trxn_hist=paid)
    premiums = unreversed(premium_payments(own), t).select("pol_num", "trxn_dt", "trxn_amt").join(per_pol.select("pol_num", "pol_iss_dt").distinct(), "pol_num")
    in_first_year = (F.col("trxn_dt") >= F.col("pol_iss_dt")) & (F.col("trxn_dt") < F.add_months("pol_iss_dt", 12))
    premiums = premiums.where(in_first_year).groupBy("pol_num").agg(F.sum("trxn_amt").alias("fyp"))
    ledger = t.comm_ledger.where((F.col("crr_typ") == "COM") & F.col("trxn_dt").between(first, last)).join(credited, "pol_num", "left_semi").dropDuplicates(["comm_id"])
    commission = ledger.groupBy("pol_num", F.col("agt_code").alias("wa_code")).agg(F.sum("crr_valu").alias("commission"))
    lead_count = t.lead_tgt.where(F.col("tgt_agt_code").isNotNull()).groupBy(F.col("tgt_agt_code").alias("wa_code")).agg(F.count(F.lit(1)).alias("lead_count"))
    j = per_pol.join(topups, "pol_num", "left").join(premiums, "pol_num", "left").join(commission, ["pol_num", "wa_code"], "left").join(lead_count, "wa_code", "left")
    zero = F.lit(Decimal("0"))
    top, fyp = F.coalesce("topup", zero), F.coalesce("fyp", zero)
    return j.select(
        F.col("wa_code").alias("agt_code"), "pol_num", F.col("credited_ape").cast(MONEY).alias("ape"),
        (F.col("credited_ape") + top * F.lit(Decimal(str(cfg.topup_ape_weight)))).cast(MONEY).alias("ape_with_topup"),
        fyp.cast(MONEY).alias("fyp"), (fyp + top * F.lit(Decimal(str(cfg.topup_fyp_weight)))).cast(MONEY).alias("fyp_with_topup"),
        F.coalesce("commission", zero).cast(MONEY).alias("commission"), F.coalesce("lead_count", F.lit(0)).cast("bigint").alias("lead_count"),
        "same_agent", "same_location", "same_region",
    )


def regional_sales_loss(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Coverages sold to campaign leads' customers by an agent outside the lead agent's region.

    Wider than the incentive rules: target and control leads, no confirmation
    window, base coverages dated by issue and riders by effective date; each
    coverage goes to one lead by priority. Rows are the sales whose writing
    agent's region differs from the lead agent's region (the region's lost APE).
    """
    leads = t.lead_tgt.where(F.col("tgt_agt_code").isNotNull()).select("tgt_id", "cmpgn_id", "tgt_agt_code", F.col("tgt_cust_id").alias("po_num"), "priority", "batch_start_date", "batch_end_date")
    cov = _coverage_ape(t, as_of, cfg).withColumn("sale_dt", F.when(F.col("cvg_typ") == "B", F.col("cvg_iss_dt")).otherwise(F.col("cvg_eff_dt")))
    cand = join_during(cov, leads, "po_num", "sale_dt", "batch_start_date", "batch_end_date")
    best = pick_per_key(cand, "cvg_id", ["priority", "batch_start_date desc", "tgt_id"])
    ag = t.agt_dim.select("agt_code", "rh_code")
    j = best.join(ag.select(F.col("agt_code").alias("wa_code"), F.col("rh_code").alias("seller_region")), "wa_code", "left")
    j = j.join(ag.select(F.col("agt_code").alias("tgt_agt_code"), F.col("rh_code").alias("lead_region")), "tgt_agt_code", "left")
    lost = j.where(~F.col("seller_region").eqNullSafe(F.col("lead_region")))
    return lost.select("cvg_id", "pol_num", "tgt_id", "cmpgn_id", "cvg_typ", "sale_dt", F.col("wa_code").alias("seller_agent"), "seller_region", F.col("tgt_agt_code").alias("lead_agent"), "lead_region", F.col("cvg_ape").alias("lost_ape"))


def campaign_response(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per target and control lead: reachable (valid phone or e-mail), contacts made and base sales in the batch window
    with APE and NBV, and a profile from the month-end snapshot before the batch (policies and APE in
    force then; NULL when that snapshot is not kept)."""
    leads = t.lead_tgt.select("tgt_id", "cmpgn_id", "tgt_ctrl_ind", F.col("tgt_cust_id").alias("po_num"), "batch_start_date", "batch_end_date")
    nbv = new_business_value(t, "1900-01-01", "2999-12-31", as_of, cfg).select("cvg_id", "pol_num", "ape", "nbv")
    sales = t.cvg_dtl.where(F.col("cvg_typ") == "B").select("cvg_id", "cvg_iss_dt").join(nbv, "cvg_id").join(_owners(t, as_of), "pol_num")
    s = join_during(sales, leads, "po_num", "cvg_iss_dt", "batch_start_date", "batch_end_date")
    s = s.groupBy("tgt_id").agg(F.count_distinct("pol_num").alias("cases"), F.sum("ape").alias("ape"), F.sum("nbv").alias("nbv"))
    cli = clients(t).select(F.col("cli_num").alias("po_num"), ((email_status(F.col("email_addr")) == "VALID") | (phone_status(F.col("mobl_phon_num")) == "VALID")).alias("reachable"))
    keyed = leads.withColumn("image_date", F.last_day(F.add_months("batch_start_date", -1)))
    # Only the (month-end, owner) pairs some lead profiles are aggregated; the
    # semi-join's partitioning on those keys is reused by the aggregation.
    wanted = keyed.select("image_date", "po_num").distinct()
    pre = t.pol_snap.where(in_force(cfg=cfg)).select("image_date", "po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode")
    pre = with_ape(pre.join(wanted, ["image_date", "po_num"], "left_semi"), t, cfg)
    pre = pre.groupBy("image_date", "po_num").agg(F.count(F.lit(1)).alias("pre_policies"), F.sum("ape").alias("pre_ape"))
    out = keyed.join(s, "tgt_id", "left").join(lead_contacts(leads, t), "tgt_id", "left").join(cli, "po_num", "left").join(pre, ["image_date", "po_num"], "left")
    zero = F.lit(Decimal("0"))
    return out.select(
        "tgt_id", "cmpgn_id", "tgt_ctrl_ind", "po_num", F.coalesce("reachable", F.lit(False)).alias("reachable"),
        F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"), (F.coalesce("reached", F.lit(0)) > 0).alias("reached"),
        F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"), (F.coalesce("cases", F.lit(0)) > 0).alias("responded"),
        F.coalesce("ape", zero).cast(MONEY).alias("ape"), F.coalesce("nbv", zero).cast(MONEY).alias("nbv"),
        F.col("image_date").alias("profile_date"), "pre_policies", F.col("pre_ape").cast(MONEY).alias("pre_ape"),
    )


def lead_contacts(leads: DataFrame, t: Tables) -> DataFrame:
    """(tgt_id, views, contacts, reached) of leads (tgt_id, po_num, batch_start_date, batch_end_date).

    Lead events name no lead, only the customer, so an event counts for each of the customer's leads
    whose batch window holds it. Views are by agents; a contact is any attempt, reached or not.
    """
    events = t.lead_event.dropDuplicates(["event_id"]).select(F.col("cli_num").alias("po_num"), "event_typ", "contact_rslt", F.to_date("event_ts").alias("at"))
    seen = join_during(events, leads.select("tgt_id", "po_num", "batch_start_date", "batch_end_date"), "po_num", "at", "batch_start_date", "batch_end_date")
    contact = F.col("event_typ") == "CONTACT"
    return seen.groupBy("tgt_id").agg(F.count_if(F.col("event_typ") == "VIEW").alias("views"), F.count_if(contact).alias("contacts"), F.count_if(contact & (F.col("contact_rslt") == "01")).alias("reached"))


def lead_funnel(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per lead: viewed by an agent, contacted and reached, submitted and issued a policy in the batch
    window, issued APE and case size (APE per issued case), for target and control.

    Each policy becomes two dated events (submission and issue), matched to
    the lead's window day by day in one join, so only policies inside the
    window meet the lead and the policies are read once.
    """
    leads = t.lead_tgt.select("tgt_id", "cmpgn_id", "tgt_ctrl_ind", "tgt_agt_code", F.col("tgt_cust_id").alias("po_num"), "batch_start_date", "batch_end_date")
    pol = with_ape(snapshot(t, as_of).select("pol_num", "po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode", "sbmt_dt", "pol_iss_dt"), t, cfg)
    windows = leads.select("tgt_id", "po_num", "batch_start_date", "batch_end_date")
    events = pol.select("po_num", "pol_num", "ape", F.explode(F.array(
        F.struct(F.lit(False).alias("issue"), F.col("sbmt_dt").alias("at")),
        F.struct(F.lit(True).alias("issue"), F.col("pol_iss_dt").alias("at")),
    )).alias("_e")).select("po_num", "pol_num", "ape", "_e.issue", "_e.at")
    matched = join_during(events, windows, "po_num", "at", "batch_start_date", "batch_end_date")
    issue = F.col("issue")
    counts = matched.groupBy("tgt_id").agg(
        F.count_distinct(F.when(~issue, F.col("pol_num"))).alias("submitted_cases"),
        F.count_distinct(F.when(issue, F.col("pol_num"))).alias("issued_cases"),
        F.sum(F.when(issue, F.col("ape"))).alias("issued_ape"),
    )
    g = leads.join(counts, "tgt_id", "left").join(lead_contacts(leads, t), "tgt_id", "left")
    zero = F.lit(0).cast("bigint")
    contacts = F.coalesce("contacts", zero)
    sub, iss = F.coalesce("submitted_cases", zero), F.coalesce("issued_cases", zero)
    ape = F.coalesce(F.col("issued_ape"), F.lit(Decimal("0"))).cast(MONEY)
    return g.select(
        "tgt_id", "cmpgn_id", "tgt_ctrl_ind", F.col("tgt_agt_code").isNotNull().alias("assigned"),
        (F.coalesce("views", zero) > 0).alias("viewed"), (contacts > 0).alias("contacted"), contacts.alias("contacts"), (F.coalesce("reached", zero) > 0).alias("reached"),
        (sub > 0).alias("submitted"), (iss > 0).alias("issued"), sub.alias("submitted_cases"), iss.alias("issued_cases"), ape.alias("issued_ape"),
        F.try_divide(ape.cast("double"), iss.cast("double")).alias("case_size"),
    )


EXCLUSION_REASONS = ("CLAIM", "RATED", "RISKY_OCCUPATION", "DECLINED", "NOT_INSURED")


def preapproval_eligibility(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Owners eligible for pre-approved underwriting, with the sorted reasons that exclude the others.

    Every rule yields (pol_num, reason) hits; the hits are united and reduced
    in one aggregate per owner instead of one join per rule.
    """
    snap = snapshot(t, as_of).select("pol_num", "po_num", "insrd_num", "pol_stat_cd")
    population = snap.where(in_force(cfg=cfg)).select("po_num").distinct()
    pols = snap.select("pol_num", "po_num")
    hits = (
        t.claim_det.select("pol_num").distinct().withColumn("reason", F.lit("CLAIM"))
        .unionByName(t.cvg_dtl.where(F.col("face_ratg") > 100).select("pol_num").distinct().withColumn("reason", F.lit("RATED")))
        .unionByName(t.cvg_dtl.where(F.col("occp_clas").isin(*cfg.risky_occupation)).select("pol_num").distinct().withColumn("reason", F.lit("RISKY_OCCUPATION")))
        .unionByName(snap.where(F.col("pol_stat_cd").isin("R", "N")).select("pol_num").withColumn("reason", F.lit("DECLINED")))
    )
    owner_hits = hits.join(pols, "pol_num").select("po_num", "reason")
    not_insured = snap.groupBy("po_num").agg(F.bool_or(F.col("insrd_num") == F.col("po_num")).alias("_self")).where(~F.col("_self")).select("po_num").withColumn("reason", F.lit("NOT_INSURED"))
    reasons = owner_hits.unionByName(not_insured).groupBy("po_num").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    out = population.join(reasons, "po_num", "left")
    r = F.coalesce(F.col("reasons"), F.array().cast("array<string>"))
    return out.select("po_num", (F.size(r) == 0).alias("eligible"), r.alias("reasons"))


def exclusion_funnel(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """For each exclusion rule applied to the whole owner population independently: owners hit,
    percent and owners remaining.

    Rule hits are reduced to one row per owner with a flag per rule, then one
    global aggregate counts the population and every rule at once; the result
    is unpivoted to one row per rule.
    """
    snap = snapshot(t, as_of).select("pol_num", "po_num", "pol_stat_cd")
    pols = snap.select("pol_num", "po_num")
    hits = (
        t.claim_det.select("pol_num").join(pols, "pol_num").select("po_num").withColumn("rule", F.lit("HAS_CLAIM"))
        .unionByName(t.cvg_dtl.where(F.col("face_ratg") > 100).select("pol_num").join(pols, "pol_num").select("po_num").withColumn("rule", F.lit("RATED")))
        .unionByName(snap.where(F.col("pol_stat_cd").isin("R", "N")).select("po_num").withColumn("rule", F.lit("DECLINED")))
        .unionByName(
            t.cvg_dtl.where(F.col("smkr_code") == "Y").select("pol_num", "cli_num").join(pols, "pol_num").where(F.col("cli_num") == F.col("po_num")).select("po_num").withColumn("rule", F.lit("SMOKER"))
        )
    )
    rules = ["HAS_CLAIM", "RATED", "DECLINED", "SMOKER"]
    flags = hits.groupBy("po_num").agg(*[F.bool_or(F.col("rule") == r).alias(r) for r in rules])
    owners = snap.select("po_num").distinct().join(flags, "po_num", "left")
    counts = owners.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.coalesce(F.col(r), F.lit(False))).alias(r) for r in rules])
    long = counts.unpivot(["total"], rules, "rule", "hit")
    hit = F.col("hit").cast("bigint")
    return long.select("rule", F.col("total").cast("bigint").alias("total"), hit.alias("hit"), F.try_divide(100.0 * hit, F.col("total").cast("double")).alias("pct_hit"), (F.col("total") - hit).cast("bigint").alias("remaining"))


def _title_rank(cfg: Config):
    pairs = []
    for i, title in enumerate(cfg.titles):
        pairs += [F.lit(title), F.lit(i)]
    return F.create_map(*pairs)


def offering_agents(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Agents who can take a pre-approved offer to an owner: active ones, without the house agent."""
    ag = t.agt_dim.where((F.col("stat_cd") == "1") & (F.col("agt_code") != cfg.house_agent))
    return ag.select(F.col("agt_code").alias("sa_code"), "title", F.lit(True).alias("_active"))


def preapproval_sizing(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Eligible owners and their agents by agent title, product family and APE band.

    Each eligible owner gets the best-titled active servicing agent among its
    in-force policies, ties broken by the newest policy, then policy number. Owners whose policies
    have no active agent are counted with agent_title NULL.
    """
    elig = preapproval_eligibility(t, as_of, cfg).where("eligible").select("po_num")
    pol = with_ape(inforce_snapshot(t, as_of, cfg).select("pol_num", "po_num", "sa_code", "plan_code", "vers_num", "mode_prem", "pmt_mode", "pol_eff_dt"), t, cfg, keep_plan=True)
    pol = pol.join(elig, "po_num")
    cand = pol.join(offering_agents(t, cfg), "sa_code", "left").withColumn("_title_rank", F.try_element_at(_title_rank(cfg), F.col("title")))
    best = pick_per_key(cand, "po_num", ["_active desc nulls last", "_title_rank desc nulls last", "pol_eff_dt desc nulls last", "pol_num"])
    best = best.withColumn("sa_code", F.when(F.col("_active"), F.col("sa_code")))
    owner_ape = pol.groupBy("po_num").agg(F.sum("ape").alias("owner_ape"))
    j = best.select("po_num", "sa_code", "title", "prod_cat").join(owner_ape, "po_num")
    ape_band = band(F.col("owner_ape"), [0, 20000, 65000, 150000], ["<20k", "20-65k", "65-150k", "150k+"], null_label="UNKNOWN")
    g = j.groupBy(F.col("title").alias("agent_title"), F.coalesce("prod_cat", F.lit("UNKNOWN")).alias("prod_cat"), ape_band.alias("ape_band")).agg(
        F.count_distinct("po_num").alias("owners"), F.count_distinct("sa_code").alias("agents"), F.sum("owner_ape").cast(MONEY).alias("ape")
    )
    return share_of_total(g, "owners", name="owner_share")


def owner_assignment(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Every eligible owner with its chosen agent (best title, then newest policy), NULL if none is active."""
    elig = preapproval_eligibility(t, as_of, cfg).where("eligible").select("po_num")
    pol = inforce_snapshot(t, as_of, cfg).select("pol_num", "po_num", "sa_code", "pol_eff_dt").join(elig, "po_num")
    cand = pol.join(offering_agents(t, cfg), "sa_code", "left").withColumn("_title_rank", F.try_element_at(_title_rank(cfg), F.col("title")))
    best = pick_per_key(cand, "po_num", ["_active desc nulls last", "_title_rank desc nulls last", "pol_eff_dt desc nulls last", "pol_num"])
    return best.select("po_num", F.when(F.col("_active"), F.col("sa_code")).alias("agt_code"), "title")


def lead_propositions(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """One sales proposition per eligible owner, the first that applies of: borderline age (next
    birthday enters a new five-year premium band), maturing policy (within 12 months), protection
    gap (cover ratio 20 or less with declared income), policy anniversary next month, birthday next
    month, insured by riders only; else none."""
    d = lit_date(as_of)
    elig = preapproval_eligibility(t, as_of, cfg).where("eligible").select("po_num")
    pol = inforce_snapshot(t, as_of, cfg).select("pol_num", "po_num", "xpry_dt", "pol_eff_dt").join(elig, "po_num")
    nxt = F.add_months(d, 1)
    insured = t.cvg_dtl.where(F.col("cvg_stat_cd") == "1").groupBy(F.col("cli_num").alias("po_num")).agg(
        (F.bool_or(F.col("cvg_typ") == "R") & ~F.bool_or(F.col("cvg_typ") == "B")).alias("rider_only")
    )
    p = pol.withColumn("_anniv", anniversary(F.col("pol_eff_dt"), F.year(nxt)))
    owner = p.groupBy("po_num").agg(
        F.bool_or(F.col("xpry_dt").between(d, F.add_months(d, 12))).alias("maturing"),
        F.bool_or((F.month("_anniv") == F.month(nxt)) & (F.col("pol_eff_dt") < d)).alias("anniversary"),
        F.max("pol_num").alias("_any_pol"),
    )
    gap = protection_gap(t, as_of, cfg).select("po_num", "ratio_band")
    cli = clients(t).select(F.col("cli_num").alias("po_num"), "birth_dt", "mthly_incm", whole_years(F.col("birth_dt"), d).alias("age"))
    j = owner.join(gap, "po_num", "left").join(cli, "po_num", "left").join(insured, "po_num", "left")
    prop = first_match([
        ((F.col("age") % 5) == 4, "BORDERLINE_AGE"),
        (F.col("maturing"), "MATURING"),
        (F.col("ratio_band").isin("NONE", "0-20") & (F.col("mthly_incm") > 0), "PROTECTION_GAP"),
        (F.col("anniversary"), "ANNIVERSARY"),
        (F.month("birth_dt") == F.month(nxt), "BIRTHDAY"),
        (F.coalesce("rider_only", F.lit(False)), "RIDER_ONLY"),
    ], "NONE")
    return j.select("po_num", "age", prop.alias("proposition"))


def allocate_leads(t: Tables, cap: int | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Allocate target leads to their agents, at most `cap` per agent, youngest customers first.

    The per-agent order is computed with `group_positions`, so an agent
    holding a third of all leads is still ranked across many tasks. Every lead
    is kept: the first `cap` are ALLOCATED, the rest REMAINING.
    """
    k = cap if cap is not None else cfg.leads_per_agent
    leads = t.lead_tgt.where((F.col("tgt_ctrl_ind") == "T") & F.col("tgt_agt_code").isNotNull()).select("tgt_id", "tgt_agt_code", "tgt_cust_id")
    cli = clients(t).select(F.col("cli_num").alias("tgt_cust_id"), "birth_dt")
    j = leads.join(cli, "tgt_cust_id", "left")
    ranked = group_positions(j, ["tgt_agt_code"], [F.col("birth_dt").desc_nulls_last(), F.col("tgt_id")], name="rank")
    return ranked.select("tgt_id", "tgt_agt_code", mask_id(F.col("tgt_cust_id")).alias("masked_id"), "rank", F.when(F.col("rank") <= k, "ALLOCATED").otherwise("REMAINING").alias("status"))


def contact_validity(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """E-mail and mobile validity per client, with missing as its own status."""
    return clients(t).select("cli_num", email_status(F.col("email_addr")).alias("email_status"), phone_status(F.col("mobl_phon_num")).alias("phone_status"))


def contactability(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """How each in-force owner can be reached: e-mail, phone, both or none, with SMS consent."""
    owners = inforce_snapshot(t, as_of, cfg).select("po_num").distinct()
    cli = clients(t).select(
        F.col("cli_num").alias("po_num"), (email_status(F.col("email_addr")) == "VALID").alias("email_ok"),
        (phone_status(F.col("mobl_phon_num")) == "VALID").alias("phone_ok"), "sms_ind",
    )
    j = owners.join(cli, "po_num", "left")
    e, p = F.coalesce("email_ok", F.lit(False)), F.coalesce("phone_ok", F.lit(False))
    channel = F.when(e & p, "EMAIL+PHONE").when(e, "EMAIL").when(p, "PHONE").otherwise("NONE")
    return j.select("po_num", e.alias("email_ok"), p.alias("phone_ok"), (p & F.coalesce(F.col("sms_ind") == "Y", F.lit(False))).alias("sms_ok"), channel.alias("channel"))


def enrich_list(ids: DataFrame, t: Tables, snapshot_date=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Attach owner contacts and the servicing agent's phone to a list of policy numbers."""
    pol = snapshot(t, snapshot_date).select("pol_num", "po_num", "sa_code")
    cli = clients(t).select(F.col("cli_num").alias("po_num"), "email_addr", "mobl_phon_num")
    ag = t.agt_dim.select(F.col("agt_code").alias("sa_code"), F.col("mobl_phon_num").alias("agent_phone"))
    j = ids.select("pol_num").distinct().join(pol, "pol_num", "left").join(cli, "po_num", "left").join(ag, "sa_code", "left")
    return j.select("pol_num", "po_num", "email_addr", "mobl_phon_num", "sa_code", "agent_phone")


def uploaded_policy_list(t: Tables) -> DataFrame:
    """Policy numbers referred to by campaign leads, standing in for an uploaded list."""
    return t.lead_tgt.where(F.col("prev_pol_num").isNotNull()).select(F.col("prev_pol_num").alias("pol_num")).distinct()


def resolve_location(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Canonical city per client from free-text spellings (accents, case and spaces folded)."""
    key = F.trim(F.regexp_replace(fold_accents(F.col("city")), r"\s+", " "))
    key = F.regexp_replace(key, r"^tp\. ", "")
    pairs = []
    for k, v in cfg.city_aliases.items():
        pairs += [F.lit(k), F.lit(v)]
    alias = F.try_element_at(F.create_map(*pairs), key)
    std = F.when(key.isNull() | (key == "") | (key == "n/a"), "UNKNOWN").otherwise(F.coalesce(alias, F.upper(key)))
    return clients(t).select("cli_num", std.alias("city_std"))


def qualified_lead_segments(t: Tables, as_of=AS_OF, usd_rate: float = 25.0, cfg: Config = DEFAULT) -> DataFrame:
    """Among owners aged 27-45 who are not over-protected (cover ratio 75 or less): AFFLUENT (value
    decile 1-3, declared income above USD 2,000 a month, one product family), EMERGING (other
    declared income above that), RETAINER (lower declared income); undeclared income is OTHER.

    Income is in thousands of local currency; usd_rate is local thousands per
    USD. The value decile is an equal-count tile of owner APE over all
    in-force owners, computed without a single-task window.
    """
    d = lit_date(as_of)
    pol = with_ape(inforce_snapshot(t, as_of, cfg).select("po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode"), t, cfg, keep_plan=True)
    owner = pol.groupBy("po_num").agg(F.sum("ape").alias("owner_ape"), F.count_distinct("prod_cat").alias("families"))
    owner = ntile_groups(owner, [F.col("owner_ape").desc(), F.col("po_num")], 10, name="value_decile").drop("_pos")
    gap = protection_gap(t, as_of, cfg).select("po_num", "ratio")
    cli = clients(t).select(F.col("cli_num").alias("po_num"), whole_years(F.col("birth_dt"), d).alias("age"), "mthly_incm")
    j = owner.join(gap, "po_num", "left").join(cli, "po_num", "left")
    usd = F.col("mthly_incm").cast("double") / F.lit(usd_rate)
    in_scope = F.col("age").between(27, 45) & (F.coalesce("ratio", F.lit(0.0)) <= 75)
    seg = first_match([
        (~in_scope | F.col("age").isNull(), "OUT_OF_SCOPE"),
        (F.col("mthly_incm").isNull(), "OTHER"),
        ((F.col("value_decile") <= 3) & (usd > 2000) & (F.col("families") == 1), "AFFLUENT"),
        (usd > 2000, "EMERGING"),
        (usd <= 2000, "RETAINER"),
    ], "OTHER")
    return j.select("po_num", "age", "value_decile", F.col("owner_ape").cast(MONEY).alias("owner_ape"), (usd).alias("income_usd"), seg.alias("segment")).where(F.col("segment") != "OUT_OF_SCOPE")


PROPOSAL_SCHEMA = T.StructType([
    T.StructField("createdDate", T.StringType()),
    T.StructField("proposalData", T.StructType([
        T.StructField("customer", T.StructType([
            T.StructField("owner", T.StructType([T.StructField("fullName", T.StringType()), T.StructField("dob", T.StringType()), T.StructField("gender", T.StringType())])),
            T.StructField("insured", T.StructType([T.StructField("fullName", T.StringType()), T.StructField("dob", T.StringType()), T.StructField("gender", T.StringType())])),
        ])),
    ])),
])


def proposal_matching(proposals: DataFrame, t: Tables, snapshot_date=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Match JSON sales proposals to clients on name, birth date and sex; the owner is tried
    before the insured. A proposal is converted when the matched client owns a policy submitted
    on or after the proposal date.

    Names are compared after Unicode NFC (a vectorised pandas UDF), accent,
    case and space folding. Several clients with the same identity resolve to
    the smallest client number.
    """
    p = proposals.select("proposal_id", "status", F.from_json("details", PROPOSAL_SCHEMA).alias("_j"))

    def person(role):
        return F.col(f"_j.proposalData.customer.{role}")

    p = p.select(
        "proposal_id", "status", F.to_date(F.col("_j.createdDate")).alias("created_dt"),
        *[e for role in ("owner", "insured") for e in (
            name_key(normalize_names(person(role)["fullName"])).alias(f"{role}_name"),
            F.to_date(person(role)["dob"]).alias(f"{role}_dob"),
            F.upper(F.substring(F.trim(person(role)["gender"]), 1, 1)).alias(f"{role}_sex"),
        )],
    )
    cli = clients(t).select("cli_num", name_key(normalize_names(F.col("cli_nm"))).alias("_name"), F.col("birth_dt").alias("_dob"), F.upper(F.trim("sex_code")).alias("_sex"))
    ident = cli.groupBy("_name", "_dob", "_sex").agg(F.min("cli_num").alias("cli_num"))
    own = ident.select(F.col("_name").alias("owner_name"), F.col("_dob").alias("owner_dob"), F.col("_sex").alias("owner_sex"), F.col("cli_num").alias("_own_cli"))
    ins = ident.select(F.col("_name").alias("insured_name"), F.col("_dob").alias("insured_dob"), F.col("_sex").alias("insured_sex"), F.col("cli_num").alias("_ins_cli"))
    j = p.join(own, ["owner_name", "owner_dob", "owner_sex"], "left").join(ins, ["insured_name", "insured_dob", "insured_sex"], "left")
    j = j.withColumn("matched_cli_num", F.coalesce("_own_cli", "_ins_cli")).withColumn(
        "matched_role", F.when(F.col("_own_cli").isNotNull(), "OWNER").when(F.col("_ins_cli").isNotNull(), "INSURED")
    )
    # Converted: some policy of the client was submitted on or after the
    # proposal date, i.e. the client's latest submission is; one row per client
    # meets each proposal, never every pair of proposal and policy.
    last = snapshot(t, snapshot_date).groupBy(F.col("po_num").alias("matched_cli_num")).agg(F.max("sbmt_dt").alias("_last_sbmt"))
    out = j.join(last, "matched_cli_num", "left")
    return out.select(
        "proposal_id", "status", "created_dt", "matched_cli_num", "matched_role",
        (F.upper(F.col("status")) == "FINAL").alias("final"), F.coalesce(F.col("_last_sbmt") >= F.col("created_dt"), F.lit(False)).alias("converted"),
    )


def proposal_summary(matched: DataFrame) -> DataFrame:
    """Proposals, final and converted ones, per month and by whether the owner, the insured or nobody was matched."""
    return matched.groupBy(F.trunc("created_dt", "month").alias("month"), F.coalesce("matched_role", F.lit("UNMATCHED")).alias("matched_role")).agg(
        F.count(F.lit(1)).alias("proposals"), F.count(F.when(F.col("final"), 1)).alias("final"), F.count(F.when(F.col("converted"), 1)).alias("converted")
    )


def preapproval_lead_list(t: Tables, as_of=AS_OF, cap: int | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """End-to-end pre-approved lead list: eligibility, agent choice, proposition, then at most
    `cap` leads per agent (youngest first, then the largest APE), masked for export.
    Every eligible owner appears once, ALLOCATED or REMAINING; those without an active agent remain."""
    k = cap if cap is not None else cfg.leads_per_agent
    d = lit_date(as_of)
    assign = owner_assignment(t, as_of, cfg)
    props = lead_propositions(t, as_of, cfg).select("po_num", "proposition")
    ape = with_ape(inforce_snapshot(t, as_of, cfg).select("po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode"), t, cfg).groupBy("po_num").agg(F.sum("ape").cast(MONEY).alias("owner_ape"))
    cli = clients(t).select(F.col("cli_num").alias("po_num"), "birth_dt")
    j = assign.join(props, "po_num", "left").join(ape, "po_num", "left").join(cli, "po_num", "left")
    ranked = group_positions(j, ["agt_code"], [F.col("birth_dt").desc_nulls_last(), F.col("owner_ape").desc_nulls_last(), F.col("po_num")], name="rank")
    return ranked.select(
        "agt_code", "title", mask_id(F.col("po_num")).alias("masked_id"), whole_years(F.col("birth_dt"), d).alias("age"),
        "owner_ape", "proposition", "rank", F.when(F.col("agt_code").isNotNull() & (F.col("rank") <= k), "ALLOCATED").otherwise("REMAINING").alias("status"),
    )


def campaign_leads_for_export(t: Tables, cmpgn_id: str = "CMP-2024-Q4-RET") -> DataFrame:
    """A campaign's target leads as export text columns (empty agent code when none)."""
    leads = t.lead_tgt.where((F.col("cmpgn_id") == cmpgn_id) & (F.col("tgt_ctrl_ind") == "T"))
    return leads.select("tgt_id", "tgt_cust_id", "tgt_agt_code", F.date_format("batch_start_date", "yyyy-MM-dd").alias("batch_start_date"))
