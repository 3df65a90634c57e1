"""Monthly customer reporting: the in-force base, segments, attrition, new customers and the scorecard.

Every function works at one month-end `as_of` (a partition filter on the
snapshot) except `monthly_customer_scorecard`, which keeps the month-end as a
grouping key so all months are computed in one plan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import AS_OF, DEFAULT, PRODUCT_FAMILIES, Config, as_date
from ..functions.dates import whole_years
from ..functions.rules import recode
from ..operators.windows import first_by, pick_per_key
from ..tables import Tables
from .common import (MONEY, clients, in_force, inforce_snapshot, lit_date, plans, premium_payments, snapshot,
                     valid_hits, with_ape, with_sales_channel)
from .value import new_business_value


def inforce_policy_base(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """In-force policies effective by as_of, with owner, APE, plan family and whole years in force."""
    pol = inforce_snapshot(t, as_of, cfg).where(F.col("pol_eff_dt") <= lit_date(as_of))
    pol = with_ape(pol.select("pol_num", "po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode", "pol_eff_dt"), t, cfg, keep_plan=True)
    return pol.select(
        "pol_num", "po_num", "plan_code", "prod_cat", "ape",
        whole_years(F.col("pol_eff_dt"), lit_date(as_of)).alias("tenure_years"),
    )


def _ages(t: Tables, as_of):
    return clients(t).select("cli_num", whole_years(F.col("birth_dt"), lit_date(as_of)).alias("age"), "no_dpnd")


def life_stage(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Life-stage rank 1..7 of each in-force owner: the lowest rank over its in-force policies.

    Over the age limit: with dependants 1, without 2. At or under it, with
    dependants: insured child 3, adult a generation apart 4, adult of the
    same generation 5, else 7. At or under it, self-insured without
    dependants 6. Anything else (unknown ages too) 7.
    """
    pol = inforce_snapshot(t, as_of, cfg).select("po_num", "insrd_num")
    ages = _ages(t, as_of)
    owner = ages.select(F.col("cli_num").alias("po_num"), F.col("age").alias("a"), (F.coalesce(F.col("no_dpnd"), F.lit(0)) > 0).alias("dep"))
    insured = ages.select(F.col("cli_num").alias("insrd_num"), F.col("age").alias("i"))
    j = pol.join(owner, "po_num", "left").join(insured, "insrd_num", "left")
    a, i, dep = F.col("a"), F.col("i"), F.coalesce(F.col("dep"), F.lit(False))
    gap = F.abs(a - i)
    limit = cfg.life_stage_age
    stage = (
        F.when(a.isNull(), 7)
        .when(a > limit, F.when(dep, 1).otherwise(2))
        .when(dep & (i < 18), 3)
        .when(dep & (i >= 18) & (gap >= cfg.dependant_age_gap), 4)
        .when(dep & (i >= 18) & (gap <= cfg.same_generation_gap), 5)
        .when(dep, 7)
        .when(F.col("insrd_num") == F.col("po_num"), 6)
        .otherwise(7)
    )
    return j.groupBy("po_num").agg(F.min(stage).cast("int").alias("stage"))


def needs_holding(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per in-force owner: customer needs served by its active coverages, need and product-family counts."""
    pol = inforce_snapshot(t, as_of, cfg).select("pol_num", "po_num")
    cov = t.cvg_dtl.where(F.col("cvg_stat_cd") == "1").select("pol_num", "plan_code", "vers_num")
    p = plans(t).select("plan_code", "vers_num", "prod_cat", "customer_needs")
    j = cov.join(pol, "pol_num").join(p, ["plan_code", "vers_num"])
    needs = F.transform(F.split(F.col("customer_needs"), r"\|"), lambda x: F.upper(F.trim(x)))
    # One row per (coverage, need); collect_set merges on the map side, so an
    # owner's state is its distinct needs, not one entry per coverage.
    j = j.withColumn("_need", F.explode_outer(F.filter(needs, lambda x: x != "")))
    g = j.groupBy("po_num").agg(
        F.array_sort(F.collect_set("_need")).alias("needs"),
        F.count_distinct("prod_cat").cast("int").alias("product_count"),
    )
    return g.select(
        "po_num", "needs", F.size("needs").cast("int").alias("need_count"), "product_count",
        F.when(F.col("product_count") == 1, "SINGLE").otherwise("MULTIPLE").alias("holding"),
    )


def digital_adoption(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per in-force owner: online and cash premium payments, online claims and latest portal visit.

    Payments and claims are reduced to owner grain before they meet the owner
    list, so each join runs once per owner.
    """
    snap = snapshot(t, as_of).select("pol_num", "po_num", "pol_stat_cd")
    owners = snap.where(in_force(cfg=cfg)).select("po_num").distinct()
    pols = snap.select("pol_num", "po_num")
    pay = premium_payments(t, end=as_of).select("pol_num", "trxn_id", "payment_method")
    pay = pay.join(pols, "pol_num").groupBy("po_num").agg(
        F.count_distinct(F.when(F.col("payment_method").isin(*cfg.online_methods), F.col("trxn_id"))).alias("online_payments"),
        F.count_distinct(F.when(F.col("payment_method").isin(*cfg.cash_methods), F.col("trxn_id"))).alias("cash_payments"),
    )
    clm = t.claim_det.where(F.col("submit_channel") == "ONLINE").select("pol_num", "clm_id").join(pols, "pol_num")
    clm = clm.groupBy("po_num").agg(F.count_distinct("clm_id").alias("online_claims"))
    visits = valid_hits(t).where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("po_num")).agg(F.max("date_time").alias("last_visit"))
    out = owners.join(pay, "po_num", "left").join(clm, "po_num", "left").join(visits, "po_num", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "po_num",
        F.coalesce("online_payments", zero).alias("online_payments"),
        F.coalesce("cash_payments", zero).alias("cash_payments"),
        F.coalesce("online_claims", zero).alias("online_claims"),
        "last_visit",
    )


def customer_attrition(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Owners with no in-force policy and at least one exited policy, with exit date and reason."""
    snap = snapshot(t, as_of).select("pol_num", "po_num", "pol_stat_cd", "pol_trmn_dt", "xpry_dt")
    status = snap.groupBy("po_num").agg(
        F.bool_or(in_force(cfg=cfg)).alias("_any_in_force"),
        F.bool_or(F.col("pol_stat_cd").isin(*cfg.exit_statuses)).alias("_any_exit"),
    )
    left = status.where(~F.col("_any_in_force") & F.col("_any_exit")).select("po_num")
    exits = snap.where(F.col("pol_stat_cd").isin(*cfg.exit_statuses)).withColumn("exit_dt", F.coalesce("pol_trmn_dt", "xpry_dt"))
    exits = exits.join(left, "po_num", "left_semi")
    last = pick_per_key(exits, "po_num", ["exit_dt desc nulls last", "pol_num"])
    return last.select("po_num", "exit_dt", recode(F.col("pol_stat_cd"), cfg.exit_reasons, "OTHER").alias("exit_reason"))


def new_customers(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Owners whose first effective policy falls in as_of's year and who hold an in-force policy effective that year."""
    d = as_date(as_of)
    snap = snapshot(t, as_of).select("po_num", "pol_stat_cd", "pol_eff_dt")
    g = snap.groupBy("po_num").agg(
        F.min("pol_eff_dt").alias("first_eff"),
        F.bool_or(in_force(cfg=cfg) & (F.year("pol_eff_dt") == d.year)).alias("_new_policy"),
    )
    g = g.where(F.col("_new_policy") & (F.year("first_eff") == d.year))
    return g.select("po_num", "first_eff", (F.month("first_eff") == d.month).alias("new_this_month"))


def portal_logins(t: Tables) -> DataFrame:
    """Valid login hits of identified customers."""
    return valid_hits(t).where(F.col("pagename").startswith("web:portal:login") & F.col("customer_id").isNotNull())


def login_months_covering(t: Tables) -> DataFrame:
    """Each customer's login months, fanned out to the month keys whose trailing year they fall in.

    Logins are first reduced to (customer, month, first day, last day); a
    login month can lie in the trailing twelve months of a month-end at most
    twelve months later, so each row becomes 13 (customer, month key) rows.
    Joining on that key touches at most 13 rows per customer and month-end,
    never every pair of a customer's month-ends and login days.
    """
    days = portal_logins(t).select(F.col("customer_id").alias("po_num"), F.to_date("date_time").alias("_d"))
    months = days.groupBy("po_num", F.last_day("_d").alias("_m")).agg(F.min("_d").alias("_first"), F.max("_d").alias("_last"))
    ahead = F.sequence(F.lit(0), F.lit(12))
    return months.select(
        F.col("po_num").alias("_cov_po"), "_first", "_last", F.explode(F.transform(ahead, lambda k: F.last_day(F.add_months("_m", k)))).alias("_key")
    )


def flag_trailing_year_login(df: DataFrame, t: Tables, name: str = "active") -> DataFrame:
    """df (one row per po_num and image_date) with a flag: a portal login d with
    add_months(image_date, -12) < d <= image_date.

    Within the month of image_date only the first login day can qualify,
    within the month twelve back only the last one, and every month between
    qualifies whole, so the two day bounds decide exactly. Each row meets at
    most 13 login-month rows; the regrouping is on keys that contain the join
    keys, so it reuses the join's partitioning.
    """
    carried = [c for c in df.columns if c not in ("po_num", "image_date")]
    m = df.withColumn("_m", F.last_day("image_date"))
    cond = [
        F.col("po_num") == F.col("_cov_po"),
        F.col("_m") == F.col("_key"),
        F.col("_first") <= F.col("image_date"),
        F.col("_last") > F.add_months("image_date", -12),
    ]
    j = m.join(login_months_covering(t), cond, "left")
    return j.groupBy("po_num", "_m", "image_date").agg(
        *[F.any_value(c).alias(c) for c in carried], F.bool_or(F.col("_key").isNotNull()).alias(name)
    ).drop("_m")


def portal_active_users(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """In-force owners with a portal login in the 12 months up to as_of, with the latest login."""
    hi = lit_date(as_of)
    lo = F.add_months(hi, -12)
    logins = portal_logins(t).where((F.to_date("date_time") > lo) & (F.to_date("date_time") <= hi))
    last = logins.groupBy(F.col("customer_id").alias("po_num")).agg(F.max("date_time").alias("last_login"))
    owners = inforce_snapshot(t, as_of, cfg).select("po_num").distinct()
    return owners.join(last, "po_num")


def customer_360(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """One row per in-force owner: demographics, APE, NBV, latest policy's channel and agent,
    life stage, needs held and digital adoption. Every feature is reduced to owner grain
    before the joins."""
    pol = inforce_snapshot(t, as_of, cfg).select("pol_num", "po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode", "wa_code", "sa_code", "dist_chnl_cd", "pol_eff_dt")
    pol = with_sales_channel(with_ape(pol, t, cfg), t, cfg)
    nbv = new_business_value(t, "1900-01-01", as_date(as_of), as_of, cfg).groupBy("pol_num").agg(F.sum("nbv").alias("_nbv"))
    pol = pol.join(nbv, "pol_num", "left")
    latest = first_by(pol, ["pol_eff_dt desc nulls last", "pol_num"], ["pol_num", "sales_channel", "sa_code"])
    money = pol.groupBy("po_num").agg(
        F.sum("ape").cast(MONEY).alias("total_ape"),
        F.coalesce(F.sum("_nbv"), F.lit(Decimal("0"))).cast(MONEY).alias("total_nbv"),
        F.count(F.lit(1)).alias("inforce_policies"),
        latest.alias("_latest"),
    ).select(
        "po_num", "total_ape", "total_nbv", "inforce_policies", F.col("_latest.pol_num").alias("latest_pol_num"),
        F.col("_latest.sales_channel").alias("latest_channel"), F.col("_latest.sa_code").alias("latest_agent"),
    )
    cli = clients(t).select(
        F.col("cli_num").alias("po_num"), "sex_code", "city", whole_years(F.col("birth_dt"), lit_date(as_of)).alias("age"),
        whole_years(F.col("frst_join_dt"), lit_date(as_of)).alias("tenure_years"), "mthly_incm",
    )
    stage = life_stage(t, as_of, cfg)
    needs = needs_holding(t, as_of, cfg).select("po_num", "needs", "need_count", "product_count", "holding")
    digital = digital_adoption(t, as_of, cfg)
    out = money.join(cli, "po_num", "left").join(stage, "po_num", "left")
    out = out.join(needs, "po_num", "left").join(digital, "po_num", "left")
    return out.withColumn("is_new", F.col("tenure_years") < 1)


def monthly_customer_scorecard(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """One row per month-end snapshot: customers, also by product family, products per customer, customers by need count,
    new and lost customers month- and year-to-date, APE, NBV of the month's sales and portal
    activation rate.

    The month-end is a grouping key throughout, so every month is computed in
    the same scan and shuffle rather than one job per month.
    """
    # Only sales of the reported months are priced, as the latest snapshot has them.
    months = t.pol_snap.agg(F.coalesce(F.min("image_date"), lit_date(AS_OF)).alias("first"), F.coalesce(F.max("image_date"), lit_date(AS_OF)).alias("last")).first()
    snap = t.pol_snap.select("image_date", "pol_num", "po_num", "plan_code", "vers_num", "mode_prem", "pmt_mode", "pol_stat_cd", "pol_eff_dt", "pol_trmn_dt", "xpry_dt")
    snap = with_ape(snap, t, cfg, keep_plan=True).withColumn("_if", in_force(cfg=cfg))
    per_owner = snap.groupBy("image_date", "po_num").agg(
        F.bool_or("_if").alias("_any_if"),
        F.bool_or(F.col("pol_stat_cd").isin(*cfg.exit_statuses)).alias("_any_exit"),
        F.min("pol_eff_dt").alias("_first_eff"),
        F.max(F.when(F.col("pol_stat_cd").isin(*cfg.exit_statuses), F.coalesce("pol_trmn_dt", "xpry_dt"))).alias("_exit_dt"),
        F.count(F.when(F.col("_if"), 1)).alias("_pols"),
        F.collect_set(F.when(F.col("_if"), F.col("prod_cat"))).alias("_families"),
        F.sum(F.when(F.col("_if"), F.col("ape"))).alias("_ape"),
    )
    cov = t.cvg_dtl.where(F.col("cvg_stat_cd") == "1").select("pol_num", "plan_code", "vers_num")
    p = plans(t).select("plan_code", "vers_num", "customer_needs")
    needs = (
        cov.join(p, ["plan_code", "vers_num"])
        .withColumn("_need", F.explode(F.split("customer_needs", r"\|")))
        .select("pol_num", F.upper(F.trim("_need")).alias("_need"))
        .distinct()
    )
    owner_needs = snap.where("_if").select("image_date", "po_num", "pol_num").join(needs, "pol_num").groupBy("image_date", "po_num").agg(F.count_distinct("_need").alias("_needs"))
    o = flag_trailing_year_login(per_owner.join(owner_needs, ["image_date", "po_num"], "left"), t, "_active")
    same_month = (F.year("_first_eff") == F.year("image_date")) & (F.month("_first_eff") == F.month("image_date"))
    same_year = F.year("_first_eff") == F.year("image_date")
    lost = ~F.col("_any_if") & F.col("_any_exit")
    nbv = (
        new_business_value(t, months.first.replace(day=1), months.last, months.last, cfg)
        .join(t.cvg_dtl.select("cvg_id", "cvg_iss_dt"), "cvg_id")
        .groupBy(F.last_day("cvg_iss_dt").alias("image_date")).agg(F.sum("nbv").alias("nbv_month"))
    )
    rep = o.groupBy("image_date").agg(
        F.count(F.when(F.col("_any_if"), 1)).alias("customers"),
        F.sum("_pols").alias("inforce_policies"),
        *[F.count_if(F.array_contains("_families", f)).alias(f"customers_{f.lower()}") for f in PRODUCT_FAMILIES],
        F.count(F.when(F.col("_any_if") & (F.col("_needs") == 1), 1)).alias("customers_1_need"),
        F.count(F.when(F.col("_any_if") & (F.col("_needs") == 2), 1)).alias("customers_2_needs"),
        F.count(F.when(F.col("_any_if") & (F.col("_needs") >= 3), 1)).alias("customers_3plus_needs"),
        F.count(F.when(F.col("_any_if") & same_month, 1)).alias("new_mtd"),
        F.count(F.when(F.col("_any_if") & same_year, 1)).alias("new_ytd"),
        F.count(F.when(lost & (F.last_day("_exit_dt") == F.col("image_date")), 1)).alias("lost_mtd"),
        F.count(F.when(lost & (F.year("_exit_dt") == F.year("image_date")) & (F.col("_exit_dt") <= F.col("image_date")), 1)).alias("lost_ytd"),
        F.sum("_ape").cast(MONEY).alias("total_ape"),
        F.count(F.when(F.col("_any_if") & F.col("_active"), 1)).alias("active_users"),
    )
    rep = rep.join(nbv, "image_date", "left")
    return rep.select(
        "image_date", "customers", "inforce_policies",
        F.try_divide(F.col("inforce_policies").cast("double"), F.col("customers").cast("double")).alias("products_per_customer"),
        *[f"customers_{f.lower()}" for f in PRODUCT_FAMILIES], "customers_1_need", "customers_2_needs", "customers_3plus_needs", "new_mtd", "new_ytd", "lost_mtd", "lost_ytd",
        "total_ape", F.coalesce(F.col("nbv_month"), F.lit(Decimal("0"))).cast(MONEY).alias("nbv_month"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        F.try_divide(F.coalesce("active_users", F.lit(0)).cast("double"), F.col("customers").cast("double")).alias("activation_rate"),
    )
