"""Agents: segments, hierarchy, performance tiers, servicing relationships, orphans and partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import AS_OF, DEFAULT, Config
from ..functions.dates import whole_months
from ..functions.text import email_status, normalized_mobile, phone_status
from ..operators.graph import connected_components
from ..operators.joins import longest_prefix
from ..operators.windows import global_positions, pick_per_key
from ..tables import Tables
from .common import MONEY, clients, in_force, inforce_snapshot, lit_date, snapshot, unique_claims, with_ape

MANAGER_LEVELS = [f"manager_code_{i}" for i in range(7)]


def agent_segments(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Agent segment from status and recency of the last sale; idle agents split into dormant and unassigned."""
    d = lit_date(as_of)
    snap = snapshot(t, as_of)
    sales = snap.where(F.col("pol_iss_dt").isNotNull() & (F.col("pol_iss_dt") <= d)).groupBy(F.col("wa_code").alias("agt_code")).agg(F.max("pol_iss_dt").alias("last_sale"))
    servicing = snap.where(in_force(cfg=cfg)).select(F.col("sa_code").alias("agt_code")).distinct().withColumn("_services", F.lit(True))
    j = t.agt_dim.select("agt_code", "stat_cd").join(sales, "agt_code", "left").join(servicing, "agt_code", "left")
    ls = F.col("last_sale")
    seg = (
        F.when(F.col("stat_cd") != "1", "INACTIVE")
        .when(ls > F.add_months(d, -1), "ACTIVE_1M")
        .when(ls > F.add_months(d, -3), "ACTIVE_3M")
        .when(ls > F.add_months(d, -9), "ACTIVE_9M")
        .when(F.coalesce("_services", F.lit(False)), "DORMANT")
        .otherwise("UNASSIGNED")
    )
    return j.select("agt_code", "last_sale", seg.alias("segment"))


def agent_hierarchy(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Nearest filled manager level (else 'Open'), number of filled levels and regional head."""
    levels = [F.col(c) for c in MANAGER_LEVELS]
    filled = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in levels)
    return t.agt_dim.select("agt_code", F.coalesce(*levels, F.lit("Open")).alias("unit_manager"), filled.cast("int").alias("levels_filled"), "rh_code")


def agent_performance(t: Tables, year: int = 2024, snapshot_date=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Agents with first-year APE in a year, ranked and tiered TOP20 / NEXT30 / REST.

    The rank is a global position computed without a single-task window;
    the tier cut-offs need the agent count, carried on every row.
    """
    pol = snapshot(t, snapshot_date).where(F.year("pol_iss_dt") == year).select("wa_code", "plan_code", "vers_num", "mode_prem", "pmt_mode")
    fy = with_ape(pol, t, cfg).groupBy(F.col("wa_code").alias("agt_code")).agg(F.sum("ape").cast(MONEY).alias("fy_ape"))
    agents = t.agt_dim.select("agt_code").join(fy, "agt_code").where(F.col("fy_ape") > 0)
    ranked = global_positions(agents, [F.col("fy_ape").desc(), F.col("agt_code")], name="rank")
    top = F.ceil(F.col("_n") * F.lit(0.2))
    nxt = F.ceil(F.col("_n") * F.lit(0.5))
    tier = F.when(F.col("rank") <= top, "TOP20").when(F.col("rank") <= nxt, "NEXT30").otherwise("REST")
    return ranked.select("agt_code", "fy_ape", F.col("rank").cast("int").alias("rank"), tier.alias("tier"))


def relationship_expr(cfg: Config = DEFAULT):
    orphan = F.col("sa_code").isNull() | (F.col("sa_code") == cfg.house_agent) | F.col("_sa_stat").isNull() | (F.col("_sa_stat") != "1")
    return F.when(orphan, "ORPHAN").when(F.col("sa_code") == F.col("wa_code"), "ORIGINAL").otherwise("REASSIGNED")


def servicing_relationship(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Per in-force policy: still with its original agent, reassigned, or orphaned."""
    pol = inforce_snapshot(t, as_of, cfg).select("pol_num", "wa_code", "sa_code")
    ag = t.agt_dim.select(F.col("agt_code").alias("sa_code"), F.col("stat_cd").alias("_sa_stat"))
    return pol.join(ag, "sa_code", "left").select("pol_num", "wa_code", "sa_code", relationship_expr(cfg).alias("relationship"))


def orphan_base(t: Tables, as_of=AS_OF, claim_months: int = 6, cfg: Config = DEFAULT) -> DataFrame:
    """Orphaned customers with the latest orphaning date over several logs, months orphaned,
    lowest lapse decile, next maturity and claims of the last months.

    Orphaning logs united: the termination date of the agent who serviced an
    orphaned policy, and the first snapshot in which the policy was serviced
    by the house agent or had no servicing agent.
    """
    d = lit_date(as_of)
    ag = t.agt_dim.select(F.col("agt_code").alias("sa_code"), F.col("stat_cd").alias("_sa_stat"))
    pol = inforce_snapshot(t, as_of, cfg).join(ag, "sa_code", "left").withColumn("relationship", relationship_expr(cfg))
    orphans = pol.where(F.col("relationship") == "ORPHAN")
    owners = orphans.select("po_num").distinct()
    log_terminated = orphans.join(t.agt_dim.select(F.col("agt_code").alias("sa_code"), "trmn_dt"), "sa_code").where(F.col("trmn_dt").isNotNull()).select("po_num", F.col("trmn_dt").alias("orphan_dt"))
    house = t.pol_snap.where(F.col("sa_code").isNull() | (F.col("sa_code") == cfg.house_agent)).groupBy("pol_num").agg(F.min("image_date").alias("orphan_dt"))
    log_house = house.join(orphans.select("pol_num", "po_num"), "pol_num").select("po_num", "orphan_dt")
    logs = log_terminated.unionByName(log_house).groupBy("po_num").agg(F.max("orphan_dt").alias("orphan_dt"))
    all_pol = inforce_snapshot(t, as_of, cfg).join(owners, "po_num")
    profile = all_pol.groupBy("po_num").agg(
        F.min("lapse_decile").alias("lowest_decile"),
        F.min(F.when(F.col("xpry_dt") > d, F.col("xpry_dt"))).alias("next_maturity"),
        F.count(F.lit(1)).alias("inforce_policies"),
    )
    clm = unique_claims(t).where(F.col("clm_recv_dt") > F.add_months(d, -claim_months)).select("clm_id", "pol_num")
    clm = clm.join(all_pol.select("pol_num", "po_num"), "pol_num").groupBy("po_num").agg(F.count_distinct("clm_id").alias("recent_claims"))
    out = owners.join(logs, "po_num", "left").join(profile, "po_num", "left").join(clm, "po_num", "left")
    return out.select(
        "po_num", "orphan_dt", whole_months(F.col("orphan_dt"), d).alias("months_orphaned"), "lowest_decile",
        "next_maturity", "inforce_policies", F.coalesce("recent_claims", F.lit(0)).cast("bigint").alias("recent_claims"),
    )


def owners_who_are_agents(t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Policy owners whose identity number is also an agent's, with e-mail reach."""
    owners = snapshot(t, as_of).select("po_num").distinct()
    cli = clients(t).select(F.col("cli_num").alias("po_num"), F.trim("id_num").alias("_id"), "email_addr")
    ag = t.agt_dim.select("agt_code", F.trim("id_num").alias("_id")).where(F.col("_id").isNotNull() & (F.col("_id") != ""))
    j = owners.join(cli, "po_num").where(F.col("_id").isNotNull() & (F.col("_id") != "")).join(ag, "_id")
    return j.select("po_num", "agt_code", (email_status(F.col("email_addr")) == "VALID").alias("has_email"))


def partner_relationship(t: Tables, as_of=AS_OF, partner_channel: str = "BANCA", prefix: int = 5, cfg: Config = DEFAULT) -> DataFrame:
    """Per customer and distribution partner: onboarded by it (the writing agent of the customer's
    first policy sits at the partner) and/or served by it (a servicing agent of an in-force policy
    sits there). A partner's locations are those of the partner channel whose codes begin
    with the same `prefix` characters, which name it; the house agent, who looks after orphaned policies, belongs to none."""
    ag = t.agt_dim.where((F.col("channel") == partner_channel) & (F.col("agt_code") != cfg.house_agent)).select("agt_code", F.left("loc_cd", F.lit(prefix)).alias("partner")).where("partner IS NOT NULL")
    pol = snapshot(t, as_of).where(F.col("pol_eff_dt").isNotNull()).select("pol_num", "po_num", "wa_code", "sa_code", "pol_eff_dt", "pol_stat_cd")
    first = pick_per_key(pol, "po_num", ["pol_eff_dt", "pol_num"])
    onboarded = first.join(ag.withColumnRenamed("agt_code", "wa_code"), "wa_code").select("po_num", "partner").withColumn("onboarded", F.lit(True))
    served = pol.where(in_force(cfg=cfg)).join(ag.withColumnRenamed("agt_code", "sa_code"), "sa_code").select("po_num", "partner").distinct().withColumn("served", F.lit(True))
    j = onboarded.join(served, ["po_num", "partner"], "full")
    on, sv = F.coalesce("onboarded", F.lit(False)), F.coalesce("served", F.lit(False))
    rel = F.when(on & sv, "ONBOARDED_AND_SERVED").when(on, "ONBOARDED_ONLY").otherwise("SERVED_ONLY")
    return j.select("po_num", "partner", on.alias("onboarded"), sv.alias("served"), rel.alias("relationship"))


def shared_contact_groups(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Clients and agents tied together, directly or through others, by a shared phone or identity
    number: a sign of customers whose contacts an agent controls. Parties that share nothing are left out.

    Every value is tied to its smallest party only, so a phone that a third of all clients give makes
    one link for each of them and never all their pairs.
    """
    party = lambda kind, key: F.concat(F.lit(f"{kind}:"), F.col(key)).alias("party")
    contacts = ["mobl_phon_num", "id_num"]
    parties = t.cli_dim.select(party("CLIENT", "cli_num"), *contacts).unionByName(t.agt_dim.select(party("AGENT", "agt_code"), *contacts))
    phone = F.when(phone_status(F.col("mobl_phon_num")) == "VALID", F.concat(F.lit("phone "), normalized_mobile(F.col("mobl_phon_num"))))
    identity = F.when(F.trim("id_num") != "", F.concat(F.lit("id "), F.trim("id_num")))
    values = parties.select("party", F.explode(F.array_compact(F.array(phone, identity))).alias("value"))
    smallest = values.groupBy("value").agg(F.min("party").alias("first"))
    groups = connected_components(values.join(smallest, "value").select(F.col("party").alias("a"), F.col("first").alias("b")))
    kind, key = F.substring_index("node", ":", 1), F.expr("substring(node, instr(node, ':') + 1)")
    sizes = groups.groupBy("component").agg(F.count_if(kind == "CLIENT").alias("clients"), F.count_if(kind == "AGENT").alias("agents"))
    return groups.join(sizes, "component").select(kind.alias("party_type"), key.alias("party_id"), F.col("component").alias("group_id"), "clients", "agents")


def partner_contact_list(prefixes: DataFrame, t: Tables, as_of=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """Mailing list of distribution partners: each in-force customer a partner's agent onboarded or
    serves, with the contacts that are valid.

    prefixes (prefix, partner) says which locations belong to whom; an agent is the partner's with the
    longest prefix of its location code.
    """
    ag = longest_prefix(t.agt_dim.select("agt_code", "loc_cd"), "loc_cd", prefixes).select("agt_code", "partner")
    pol = inforce_snapshot(t, as_of, cfg).select("po_num", F.explode(F.array(
        F.struct(F.lit(True).alias("wrote"), F.col("wa_code").alias("agt_code")), F.struct(F.lit(False).alias("wrote"), F.col("sa_code").alias("agt_code")),
    )).alias("a")).select("po_num", "a.*")
    ties = pol.join(ag, "agt_code").groupBy("po_num", "partner").agg(F.bool_or("wrote").alias("wrote"), F.bool_or(~F.col("wrote")).alias("serves"))
    relation = F.when(F.col("wrote") & F.col("serves"), "ONBOARDED AND SERVED").when(F.col("wrote"), "ONBOARDED").otherwise("SERVED")
    email = F.when(email_status(F.col("email_addr")) == "VALID", F.col("email_addr"))
    phone = F.when(phone_status(F.col("mobl_phon_num")) == "VALID", F.col("mobl_phon_num"))
    cli = clients(t).select(F.col("cli_num").alias("po_num"), email.alias("email_addr"), phone.alias("mobl_phon_num"))
    channel = F.when(F.col("email_addr").isNotNull() & F.col("mobl_phon_num").isNotNull(), "EMAIL+PHONE").when(F.col("email_addr").isNotNull(), "EMAIL").when(F.col("mobl_phon_num").isNotNull(), "PHONE").otherwise("NONE")
    return ties.join(cli, "po_num", "left").select("po_num", "partner", relation.alias("relation"), channel.alias("channel"), "email_addr", "mobl_phon_num")
