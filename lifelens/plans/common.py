"""Shared business building blocks: snapshots, in-force filter, APE, client rows.

These are small lazy DataFrame functions that every analysis reuses, so a rule
(what counts as in force, how APE is annualised) is written once.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import AS_OF, DEFAULT, Config, as_date
from ..functions.rules import recode
from ..operators.joins import broadcast_if_small
from ..operators.windows import pick_per_key
from ..tables import Tables

MONEY = "decimal(18,2)"


def lit_date(d) -> Column:
    return F.lit(as_date(d))


def snapshot(t: Tables, as_of=AS_OF) -> DataFrame:
    """Policy headers of one month-end snapshot (a partition filter on image_date)."""
    return t.pol_snap.where(F.col("image_date") == lit_date(as_of))


def in_force(col: str = "pol_stat_cd", cfg: Config = DEFAULT) -> Column:
    return F.col(col).isin(*cfg.in_force)


def inforce_snapshot(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    return snapshot(t, as_of).where(in_force(cfg=cfg))


def plans(t: Tables) -> DataFrame:
    """Product catalogue, one row per (plan_code, vers_num); a bounded lookup, broadcast when proven small."""
    return t.memo("plans", lambda: broadcast_if_small(t.plan_dim.dropDuplicates(["plan_code", "vers_num"]), 100_000))


def mode_months(col: str = "pmt_mode") -> Column:
    """Payment mode read as months between payments (12, 6, 3, 1)."""
    return F.col(col).try_cast("int")


def annualize(premium: Column, mode: Column, single: Column, cfg: Config = DEFAULT) -> Column:
    """premium x 12 / mode, times the single-premium weight when single; NULL premium is 0.

    Decimal arithmetic throughout, rounded half up to 2 decimals.
    """
    base = F.try_divide(F.coalesce(premium, F.lit(Decimal("0"))) * F.lit(12), mode)
    weight = F.when(single, F.lit(Decimal(str(cfg.single_premium_weight)))).otherwise(F.lit(Decimal("1")))
    return F.round(F.coalesce(base, F.lit(Decimal("0"))) * weight, 2).cast(MONEY)


def with_plan(pol: DataFrame, t: Tables, cols=("prod_cat", "sngl_prem_ind")) -> DataFrame:
    """Attach plan attributes of each policy's base plan (NULL when the plan is unknown)."""
    p = plans(t).select("plan_code", "vers_num", *cols)
    return pol.join(p, ["plan_code", "vers_num"], "left")


def with_ape(pol: DataFrame, t: Tables, cfg: Config = DEFAULT, name: str = "ape", keep_plan: bool = False) -> DataFrame:
    """Attach policy APE (base premium annualised, single-premium plans weighted)."""
    cols = ("prod_cat", "sngl_prem_ind") if keep_plan else ("sngl_prem_ind",)
    joined = with_plan(pol, t, cols)
    out = joined.withColumn(name, annualize(F.col("mode_prem"), mode_months(), F.col("sngl_prem_ind") == "Y", cfg))
    return out if keep_plan else out.drop("sngl_prem_ind")


def clients(t: Tables) -> DataFrame:
    """One row per cli_num (repeated client rows are identical copies)."""
    return t.cli_dim.dropDuplicates(["cli_num"])


def agents(t: Tables) -> DataFrame:
    return t.agt_dim


def channel_of(dist_chnl_cd: Column, agent_loc: Column, agent_channel: Column, cfg: Config = DEFAULT) -> Column:
    """Sales channel: the policy channel code when the writing agent has no location, else the agent's channel ('*' is agency)."""
    by_code = recode(dist_chnl_cd, cfg.channel_codes, "UNKNOWN")
    return (
        F.when(agent_loc.isNull(), by_code)
        .when(agent_channel == "*", F.lit("AGENCY"))
        .otherwise(F.coalesce(agent_channel, F.lit("UNKNOWN")))
    )


def with_sales_channel(pol: DataFrame, t: Tables, cfg: Config = DEFAULT, name: str = "sales_channel") -> DataFrame:
    ag = t.agt_dim.select(F.col("agt_code").alias("wa_code"), F.col("loc_cd").alias("_wa_loc"), F.col("channel").alias("_wa_chnl"))
    out = pol.join(ag, "wa_code", "left")
    return out.withColumn(name, channel_of(F.col("dist_chnl_cd"), F.col("_wa_loc"), F.col("_wa_chnl"), cfg)).drop("_wa_loc", "_wa_chnl")


def unique_claims(t: Tables) -> DataFrame:
    """One row per clm_id: its row with status A or D if any, else any row, deterministically."""
    c = t.claim_det
    decided = F.when(F.col("clm_stat_code").isin("A", "D"), 0).otherwise(1)
    ranked = c.withColumn("_pref", decided)
    return pick_per_key(ranked, "clm_id", claim_row_order(c.columns)).drop("_pref")


def claim_row_order(columns) -> list[str]:
    """Total order of a claim's rows: decided first, latest approval, then every other column."""
    head = ["clm_stat_code", "clm_aprov_dt", "clm_recv_dt"]
    rest = [f"{c} asc nulls last" for c in columns if c not in head + ["clm_id", "_pref"]]
    return ["_pref", "clm_stat_code", "clm_aprov_dt desc nulls last", "clm_recv_dt desc nulls last", *rest]


def valid_hits(t: Tables) -> DataFrame:
    """Hits counted by analytics: not excluded and from the standard source."""
    return t.web_hits.where((F.col("exclude_hit") == 0) & (F.col("hit_source") == 1))


def premium_payments(t: Tables, start=None, end=None) -> DataFrame:
    """Applied premium transactions dated in [start, end], one row per trxn_id.

    Repeated rows are exact copies, so the dates are filtered first: they reach the scan, and only the
    period's rows are shuffled.
    """
    rows = t.trxn_hist.where(F.col("trxn_cd") == "T0010")
    if start is not None:
        rows = rows.where(F.col("trxn_dt") >= lit_date(start))
    if end is not None:
        rows = rows.where(F.col("trxn_dt") <= lit_date(end))
    return rows.dropDuplicates(["trxn_id"])


def unreversed(payments: DataFrame, t: Tables) -> DataFrame:
    """Payments not referenced by any reversal's undo_trxn_id."""
    undone = t.trxn_hist.where(F.col("undo_trxn_id").isNotNull()).select(F.col("undo_trxn_id").alias("trxn_id")).distinct()
    return payments.join(undone, "trxn_id", "left_anti")


def year_bounds(year: int) -> tuple[_dt.date, _dt.date]:
    return _dt.date(year, 1, 1), _dt.date(year, 12, 31)
