"""Holdings and segments: portfolios, riders, family cover, tenure, VIP tiers, health and surveys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import AS_OF, DEFAULT, Config, as_date
from ..functions.dates import whole_months, whole_years
from ..functions.rules import band, classify_keywords, first_match, recode
from ..operators.windows import latest_and_previous, pick_per_key
from ..tables import Tables
from .common import (MONEY, clients, in_force, inforce_snapshot, lit_date, plans, premium_payments, snapshot,
                     unreversed, with_ape, with_plan, year_bounds)


def product_portfolio(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per in-force owner: product families held, a holding label and a policy-count band."""
    pol = with_plan(inforce_snapshot(t, as_of, cfg).select("pol_num", "po_num", "plan_code", "vers_num"), t, ("prod_cat",))
    g = pol.groupBy("po_num").agg(F.array_sort(F.collect_set("prod_cat")).alias("families"), F.count(F.lit(1)).alias("policies"))
    n = F.size("families")
    portfolio = F.when(n == 1, F.concat(F.col("families")[0], F.lit(" only"))).when(n > 1, "MULTIPLE").otherwise("UNKNOWN")
    pband = band(F.col("policies"), [1, 2, 3, 5], ["1", "2", "3-4", "5+"])
    return g.select("po_num", "families", portfolio.alias("portfolio"), "policies", pband.alias("policy_band"))


def rider_holding(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per in-force policy: rider families (waivers excluded), rider count and a rider-mix label."""
    pol = inforce_snapshot(t, as_of, cfg).select("pol_num", "po_num")
    p = plans(t).select("plan_code", "vers_num", "prod_cat")
    riders = t.cvg_dtl.where((F.col("cvg_typ") == "R") & (F.col("cvg_stat_cd") == "1")).select("pol_num", "plan_code", "vers_num")
    per_pol = riders.join(p, ["plan_code", "vers_num"], "left").groupBy("pol_num").agg(
        F.array_sort(F.collect_set("prod_cat")).alias("rider_families"), F.count(F.lit(1)).alias("rider_count")
    )
    j = pol.join(per_pol, "pol_num", "left")
    fams = F.coalesce(F.col("rider_families"), F.array().cast("array<string>"))
    cnt = F.coalesce(F.col("rider_count"), F.lit(0)).cast("bigint")
    mix = F.when(cnt == 0, "NO RIDER").when(F.size(fams) == 1, fams[0]).when(F.size(fams) == 0, "NO RIDER").otherwise("MIXED")
    return j.select("pol_num", "po_num", fams.alias("rider_families"), cnt.alias("rider_count"), mix.alias("rider_mix"))


def _active_coverages_of_inforce(t: Tables, as_of, cfg):
    pol = inforce_snapshot(t, as_of, cfg).select("pol_num", "po_num")
    cov = t.cvg_dtl.where(F.col("cvg_stat_cd") == "1")
    return cov.join(pol, "pol_num")


def family_coverage(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Whom each owner insures (self, spouse, child, parent, other) by base versus rider coverage."""
    cov = _active_coverages_of_inforce(t, as_of, cfg)
    rel = recode(F.col("rel_to_insrd"), cfg.relations, "OTHER")
    kind = F.when(F.col("cvg_typ") == "B", "BASE").otherwise("RIDER")
    return cov.groupBy("po_num", rel.alias("relation"), kind.alias("kind")).agg(
        F.count_distinct("cli_num").alias("insured"), F.count(F.lit(1)).alias("coverages")
    )


def child_coverage(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Owners, insured children and policies by owner age band x child age band."""
    cov = _active_coverages_of_inforce(t, as_of, cfg).where(F.col("rel_to_insrd") == "03").select("pol_num", "po_num", "cli_num")
    ages = clients(t).select("cli_num", whole_years(F.col("birth_dt"), lit_date(as_of)).alias("age"))
    j = cov.join(ages.select(F.col("cli_num").alias("po_num"), F.col("age").alias("owner_age")), "po_num", "left")
    j = j.join(ages.select("cli_num", F.col("age").alias("child_age")), "cli_num", "left")
    ob = band(F.col("owner_age"), [0, 30, 40, 50], ["<30", "30-39", "40-49", "50+"], null_label="UNKNOWN")
    cb = band(F.col("child_age"), [0, 6, 12, 18], ["0-5", "6-11", "12-17", "18+"], null_label="UNKNOWN")
    return j.groupBy(ob.alias("owner_band"), cb.alias("child_band")).agg(
        F.count_distinct("po_num").alias("owners"), F.count_distinct("cli_num").alias("children"), F.count_distinct("pol_num").alias("policies")
    )


def anniversary_segments(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per in-force owner, its latest policy in force three or more years, segmented HIGH / MEDIUM / LOW."""
    pol = with_ape(inforce_snapshot(t, as_of, cfg).select("pol_num", "po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode", "pol_eff_dt", "lapse_decile", "sa_code", "wa_code"), t, cfg)
    owner_ape = pol.groupBy("po_num").agg(F.sum("ape").cast(MONEY).alias("owner_ape"))
    cand = pol.where(F.col("pol_eff_dt") <= F.add_months(lit_date(as_of), -36))
    latest = pick_per_key(cand, "po_num", ["pol_eff_dt desc", "pol_num"])
    j = latest.join(owner_ape, "po_num")
    d = F.col("lapse_decile")
    seg = (
        F.when(d.between(1, 2) & (F.col("owner_ape") > 65000), "HIGH")
        .when(d.between(3, 5) & (F.col("owner_ape") <= 65000) & (F.col("sa_code") == F.col("wa_code")), "MEDIUM")
        .otherwise("LOW")
    )
    return j.select("po_num", "pol_num", d.cast("int").alias("decile"), "owner_ape", seg.alias("segment"))


def _tenure_band(years):
    return band(years, [1, 3, 5, 10], ["<1", "1-2", "3-4", "5-9", "10+"], null_label="UNKNOWN")


def tenure_profile(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """In-force customers by their own tenure band and their servicing agent's tenure band."""
    pol = inforce_snapshot(t, as_of, cfg).select("pol_num", "po_num", "sa_code", "pol_eff_dt")
    latest = pick_per_key(pol, "po_num", ["pol_eff_dt desc nulls last", "pol_num"]).select("po_num", "sa_code")
    cli = clients(t).select(F.col("cli_num").alias("po_num"), whole_years(F.col("frst_join_dt"), lit_date(as_of)).alias("_cy"))
    ag = t.agt_dim.select(F.col("agt_code").alias("sa_code"), whole_years(F.col("agt_join_dt"), lit_date(as_of)).alias("_ay"))
    j = latest.join(cli, "po_num", "left").join(ag, "sa_code", "left")
    return j.groupBy(_tenure_band(F.col("_cy")).alias("cust_band"), _tenure_band(F.col("_ay")).alias("agent_band")).agg(
        F.count_distinct("po_num").alias("customers")
    )


def vip_tier_expr(owner_ape, cfg: Config = DEFAULT):
    return first_match([(owner_ape >= floor, label) for label, floor in cfg.vip_tiers], None)


def vip_tiers(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """VIP tier of each owner at each month-end from in-force APE, with movement since the previous month-end.

    The previous month-end comes from the list of snapshot dates (a few rows),
    so a missing month is skipped rather than assumed.
    """
    pol = with_ape(t.pol_snap.where(in_force(cfg=cfg)).select("image_date", "po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode"), t, cfg)
    owners = pol.groupBy("image_date", "po_num").agg(F.sum("ape").cast(MONEY).alias("owner_ape"))
    tiers = owners.withColumn("tier", vip_tier_expr(F.col("owner_ape"), cfg)).where(F.col("tier").isNotNull())
    dates = t.pol_snap.select("image_date").distinct()
    dates = dates.withColumn("_prev_date", F.lag("image_date").over(Window.orderBy("image_date")))
    cur = tiers.join(F.broadcast(dates), "image_date")
    prev = tiers.select("po_num", F.col("image_date").alias("_prev_date"), F.col("tier").alias("prev_tier"))
    j = cur.join(prev, ["po_num", "_prev_date"], "left")
    rank = {label: i for i, (label, _) in enumerate(reversed(cfg.vip_tiers))}
    r_now, r_prev = recode(F.col("tier"), rank), recode(F.col("prev_tier"), rank)
    move = F.when(F.col("prev_tier").isNull(), "new").when(r_now > r_prev, "up").when(r_now < r_prev, "down").otherwise("same")
    return j.select("po_num", "image_date", "owner_ape", "tier", "prev_tier", move.alias("movement"))


def vip_payment_ratio(t: Tables, year: int = 2024, cfg: Config = DEFAULT) -> DataFrame:
    """Premium paid in a year over policy APE and over owner APE, for VIP owners' in-force policies."""
    snap_date = as_date(f"{year}-12-31")
    pol = with_ape(inforce_snapshot(t, snap_date, cfg).select("pol_num", "po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode"), t, cfg)
    owner = pol.groupBy("po_num").agg(F.sum("ape").alias("owner_ape"))
    vip = owner.withColumn("tier", vip_tier_expr(F.col("owner_ape"), cfg)).where(F.col("tier").isNotNull())
    pay = unreversed(premium_payments(t, *year_bounds(year)), t)
    paid = pay.groupBy("pol_num").agg(F.sum("trxn_amt").alias("paid"))
    j = pol.join(vip, "po_num").join(paid, "pol_num", "left").withColumn("paid", F.coalesce(F.col("paid"), F.lit(Decimal("0"))).cast(MONEY))
    j = j.join(j.groupBy("po_num").agg(F.sum("paid").alias("_owner_paid")), "po_num")
    owner_paid = F.col("_owner_paid")
    return j.select(
        "pol_num", "po_num", "tier", F.col("ape").cast(MONEY).alias("ape"), "paid",
        F.when(F.col("ape") == 0, F.lit(None).cast("double")).otherwise(F.col("paid").cast("double") / F.col("ape").cast("double")).alias("policy_ratio"),
        F.try_divide(owner_paid.cast("double"), F.col("owner_ape").cast("double")).alias("owner_ratio"),
        (F.col("paid") >= F.col("ape")).alias("paid_in_full"),
    )


def health_profile(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per insured: repaired height and weight, first and last BMI, BMI band and smoker flag."""
    m = t.cvg_dtl.where((F.col("cvg_typ") == "B") & F.col("height_cm").isNotNull() & F.col("weight_kg").isNotNull())
    h0 = F.when(F.col("height_cm") < 3, F.col("height_cm") * 100).otherwise(F.col("height_cm"))
    m = m.withColumn("_h0", h0)
    swap = F.col("_h0") < F.col("weight_kg")
    m = m.withColumn("_h", F.when(swap, F.col("weight_kg")).otherwise(F.col("_h0"))).withColumn("_w", F.when(swap, F.col("_h0")).otherwise(F.col("weight_kg")))
    m = m.withColumn("_bmi", F.round(F.col("_w") / F.pow(F.col("_h") / 100, 2), 2))
    order = F.struct("cvg_eff_dt", "cvg_id")
    g = m.groupBy("cli_num").agg(F.min_by("_bmi", order).alias("first_bmi"), F.max_by("_bmi", order).alias("last_bmi"))
    smk = t.cvg_dtl.groupBy("cli_num").agg(F.bool_or(F.col("smkr_code") == "Y").alias("smoker"))
    out = g.join(smk, "cli_num", "left")
    b = band(F.col("last_bmi"), [18.5, 23, 25, 30], ["UNDER", "NORMAL", "OVER", "PRE_OBESE", "OBESE"])
    return out.select("cli_num", "first_bmi", "last_bmi", b.alias("last_band"), F.coalesce("smoker", F.lit(False)).alias("smoker"))


def promoter_class(score):
    return F.when(score <= 6, "DETRACTOR").when(score <= 8, "NEUTRAL").when(score.isNotNull(), "PROMOTER")


def survey_profile(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Latest and previous survey response per client, with promoter class."""
    r = t.survey_resp.where(F.col("cli_num").isNotNull() & F.col("score").isNotNull())
    lp = latest_and_previous(r, "cli_num", ["local_dt", "response_id"], ["score"])
    return lp.select(
        "cli_num", F.col("score").cast("int").alias("last_score"), F.col("local_dt").alias("last_dt"),
        promoter_class(F.col("score")).alias("last_class"), F.col("prev_score").cast("int").alias("prev_score"),
    )


def survey_verbatim_topics(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Topic of each survey comment: the first rule with a phrase in the lower-cased text."""
    return t.survey_resp.select("response_id", classify_keywords(F.col("verbatim"), cfg.verbatim_topics, "OTHER", "").alias("topic"))


def cross_business_journey(holdings: DataFrame) -> DataFrame:
    """Entry order across business lines per person.

    Input rows are (person, line, entry_date, value): one person may hold
    several lines. Output per person: lines in entry order (date, then line
    name, so every ordering can occur), first and second line, whole months
    from the first to the second entry, the number of lines and the value
    total. The ordering is a sort of a small per-person array, not a window.
    """
    per_line = holdings.groupBy("person", "line").agg(F.min("entry_date").alias("entry_date"), F.sum("value").alias("value"))
    g = per_line.groupBy("person").agg(
        F.array_sort(F.collect_list(F.struct("entry_date", "line"))).alias("_entries"),
        F.sum("value").alias("total_value"),
    )
    e = F.col("_entries")
    return g.select(
        "person",
        F.transform(e, lambda x: x["line"]).alias("line_order"),
        e[0]["line"].alias("first_line"),
        F.try_element_at(e, F.lit(2))["line"].alias("second_line"),
        whole_months(e[0]["entry_date"], F.try_element_at(e, F.lit(2))["entry_date"]).alias("months_to_second"),
        F.size(e).alias("lines"),
        F.when(F.size(e) > 1, "MULTI_LINE").otherwise("SINGLE_LINE").alias("breadth"),
        "total_value",
    )


def person_product_lines(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """(person, line, entry_date, value) rows derived from the tables.

    A person is a trimmed identity number shared by one or more client
    records; a line is the product family of a policy the person owns; entry
    is the policy's effective date; value is its APE.
    """
    cli = clients(t).select("cli_num", F.trim("id_num").alias("person")).where(F.col("person") != "")
    pol = with_ape(snapshot(t, as_of).where(F.col("pol_eff_dt").isNotNull()).select("po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode", "pol_eff_dt"), t, cfg, keep_plan=True)
    j = pol.join(cli, pol["po_num"] == cli["cli_num"])
    return j.select("person", F.coalesce("prod_cat", F.lit("UNKNOWN")).alias("line"), F.col("pol_eff_dt").alias("entry_date"), F.col("ape").alias("value"))
