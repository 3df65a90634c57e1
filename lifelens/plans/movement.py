"""Movement of in-force business between month-ends, and new business by month."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import AS_OF, DEFAULT, NEVER_ISSUED, Config, as_date
from ..functions.rules import recode
from ..tables import Tables
from .common import MONEY, in_force, snapshot, with_ape, with_plan

EXITS = {"B": "LAPSED", "E": "SURRENDERED", "F": "MATURED", "D": "BENEFIT_PAID"}
EXIT_STATUS = ("B", "E", "F", "D", "C", "X")


def inforce_movement(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """New, reinstated, continued and ended policies with APE, by product family, between each
    snapshot date and the one before it.

    A policy that ended counts by its status now. The product family is that of the policy's plan
    now, or before if it is gone. Over a date, ape_after adds up to the next date's ape_before.
    """
    pol = with_ape(t.pol_snap.select("image_date", "pol_num", "pol_stat_cd", "plan_code", "vers_num", "mode_prem", "pmt_mode"), t, cfg, keep_plan=True)
    pol = pol.select("image_date", "pol_num", "prod_cat", "ape", "pol_stat_cd", in_force(cfg=cfg).alias("on"))
    dates = t.pol_snap.select("image_date").distinct().withColumn("next", F.lead("image_date").over(Window.orderBy("image_date")))  # one row per month-end
    before = pol.join(dates, "image_date").where(F.col("next").isNotNull())
    before = before.select(F.col("next").alias("image_date"), "pol_num", F.col("prod_cat").alias("cat0"), F.col("ape").alias("ape0"), F.col("pol_stat_cd").alias("stat0"), F.col("on").alias("on0"), F.lit(True).alias("was"))
    now = pol.join(dates.select(F.col("next").alias("image_date")), "image_date").withColumn("is", F.lit(True))
    j = now.join(before, ["image_date", "pol_num"], "full")
    on, on0 = F.coalesce("on", F.lit(False)), F.coalesce("on0", F.lit(False))
    movement = (
        F.when(on & on0, "CONTINUED")
        .when(on, F.when(F.col("stat0").isin(*EXIT_STATUS), "REINSTATED").otherwise("NEW"))
        .otherwise(recode(F.col("pol_stat_cd"), EXITS, "OTHER"))
    )
    family = F.when(F.col("is"), F.col("prod_cat")).otherwise(F.col("cat0"))
    amount = lambda flag, ape: F.coalesce(F.sum(F.when(flag, F.col(ape))), F.lit(0)).cast(MONEY)
    return j.where(on | on0).groupBy("image_date", family.alias("prod_cat"), movement.alias("movement")).agg(
        F.count(F.lit(1)).alias("policies"), amount(on0, "ape0").alias("ape_before"), amount(on, "ape").alias("ape_after")
    )


def new_business_bitmaps(t: Tables, start="2024-01-01", end="2024-12-31", snapshot_date=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """(month_end, existing, kind, flag, bucket, policies): which new policies carry each flag, as exact bitmaps.

    Kind PRODUCT flags the product family of the base plan, kind RIDER each family of the policy's
    riders (NONE without riders); an unknown plan is OTHER. A customer is existing when the policy was
    issued more than five months after its owner's first. Policies are numbered, and a bitmap holds one
    bit for each of a bucket's numbers. Bitmaps of months, flags or groups merge by `bitmap_or_agg` into
    those of quarters or years, and a policy with several flags still counts once.
    """
    never = F.col("pol_stat_cd").isin(*NEVER_ISSUED)
    issued = snapshot(t, snapshot_date).where(F.col("pol_iss_dt").isNotNull() & ~never).select("pol_num", "po_num", "plan_code", "vers_num", "pol_iss_dt")
    first = issued.groupBy("po_num").agg(F.min("pol_iss_dt").alias("first_iss"))
    sold = with_plan(issued.where(F.col("pol_iss_dt").between(as_date(start), as_date(end))), t, ("prod_cat",)).join(first, "po_num")
    family = F.coalesce("prod_cat", F.lit("OTHER"))
    riders = with_plan(t.cvg_dtl.where("cvg_typ = 'R'").select("pol_num", "plan_code", "vers_num"), t, ("prod_cat",)).groupBy("pol_num").agg(F.collect_set(family).alias("riders"))
    flag = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("flag"))
    flags = F.array_append(F.transform(F.coalesce("riders", F.array(F.lit("NONE"))), lambda r: flag("RIDER", r)), flag("PRODUCT", family))
    existing = F.col("pol_iss_dt") > F.add_months("first_iss", 5)
    numbered = sold.join(riders, "pol_num", "left").select(F.monotonically_increasing_id().alias("i"), F.last_day("pol_iss_dt").alias("month_end"), existing.alias("existing"), flags.alias("flags"))
    each = numbered.select("i", "month_end", "existing", F.explode("flags").alias("f"))
    keys = ["month_end", "existing", F.col("f.kind").alias("kind"), F.col("f.flag").alias("flag"), F.bitmap_bucket_number("i").alias("bucket")]
    return each.groupBy(*keys).agg(F.bitmap_construct_agg(F.bitmap_bit_position("i")).alias("policies"))


def flagged_policies(bitmaps: DataFrame, *by) -> DataFrame:
    """Distinct policies per group of `new_business_bitmaps`, by any of its columns or expressions over them."""
    names = [F.col(c) if isinstance(c, str) else c for c in by]
    merged = bitmaps.groupBy(*names, "bucket").agg(F.bitmap_or_agg("policies").alias("policies"))
    keys = merged.columns[: len(names)]
    return merged.groupBy(*keys).agg(F.sum(F.bitmap_count("policies")).alias("policies"))


def new_business_matrix(t: Tables, start="2024-01-01", end="2024-12-31", snapshot_date=AS_OF, cfg: Config = DEFAULT) -> DataFrame:
    """New policies per month by product and by rider family, for new and existing customers, with
    zeros where nothing was sold."""
    sold = flagged_policies(new_business_bitmaps(t, start, end, snapshot_date, cfg), "month_end", "existing", "kind", "flag")
    # The few months and flags that occur, each month with each flag.
    seen = sold.agg(F.collect_set("month_end").alias("months"), F.collect_set(F.struct("kind", "flag")).alias("flags"))
    grid = seen.select(F.explode("months").alias("month_end"), "flags").select("month_end", F.explode("flags").alias("f"))
    grid = grid.select("month_end", F.explode(F.array(F.lit(True), F.lit(False))).alias("existing"), "f.kind", "f.flag")
    keys = ["month_end", "existing", "kind", "flag"]
    return grid.join(sold, keys, "left").select(*keys, F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"))
