"""Join operators.

Equi-joins are left to Catalyst and AQE, which pick broadcast, shuffled hash or
sort-merge joins from runtime sizes and split skewed partitions. A broadcast
hint is only given behind `broadcast_if_small`, which checks a row bound first
and falls back to an ordinary (shuffled) join beyond it. Range-style joins
(as-of, interval, effective-dated) always keep an equality key so that they
never plan a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a side may have to be hinted for broadcast.
BROADCAST_ROWS = 1_000_000


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when df has at most max_rows rows (reads no more than max_rows + 1 rows)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """df with a broadcast hint if its row count is within the bound, else unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def join_anti(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left rows with no match."""
    return left.join(right.select(*_keys(keys)), _keys(keys), "left_anti")


def join_semi(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left rows with at least one match, each once."""
    return left.join(right.select(*_keys(keys)), _keys(keys), "left_semi")


def flag_exists(left: DataFrame, right: DataFrame, keys, name: str) -> DataFrame:
    """All left rows plus a boolean column telling whether a match exists."""
    k = _keys(keys)
    marks = right.select(*k).distinct().withColumn(name, F.lit(True))
    return left.join(marks, k, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def join_snapshot(events: DataFrame, snapshots: DataFrame, keys, event_date: str, lag: int = 0, snap_col: str = "image_date", how: str = "left") -> DataFrame:
    """Dimension row as it stood at the month-end `lag` months before the event's month-end."""
    k = _keys(keys)
    ev = events.withColumn("_snap", F.last_day(F.add_months(F.col(event_date), -lag)))
    sn = snapshots.withColumnRenamed(snap_col, "_snap")
    return ev.join(sn, k + ["_snap"], how).withColumnRenamed("_snap", "snap_date")


def join_asof(left: DataFrame, right: DataFrame, keys, left_at: str, right_at: str, right_cols: Sequence[str], how: str = "left", max_broadcast_rows: int = BROADCAST_ROWS, right_is_small: bool | None = None) -> DataFrame:
    """For each left row, the right row with the latest right_at <= left_at on the same keys.

    The right side is turned into validity intervals [right_at, next right_at)
    with one `lead` per key, so each left row matches at most one interval
    and no left x right product is ever formed. The join keeps its equality
    keys: a bounded right side is broadcast (no shuffle of the left side at
    all); a large one gives a sort-merge join whose hot keys AQE splits.
    Right rows with equal right_at on a key are ordered by their values so the
    pick is deterministic. `right_is_small` skips the row-bound check when the
    caller has already proven (True) or ruled out (False) that bound.
    """
    k = _keys(keys)
    extra = [c for c in right_cols if c != right_at]
    w = Window.partitionBy(*k).orderBy(F.col(right_at), *[F.col(c) for c in extra])
    r = right.select(*k, F.col(right_at).alias("_from"), *[F.col(c) for c in right_cols]).withColumn("_to", F.lead("_from").over(w))
    small = is_small(right, max_broadcast_rows) if right_is_small is None else right_is_small
    r = (F.broadcast(r) if small else r).alias("_r")
    l_ = left.alias("_l")
    cond = [F.col(f"_l.{c}") == F.col(f"_r.{c}") for c in k]
    at = F.col(f"_l.{left_at}")
    cond += [F.col("_r._from") <= at, F.col("_r._to").isNull() | (at < F.col("_r._to"))]
    out = l_.join(r, cond, how)
    return out.select(*[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}").alias(c) for c in right_cols if c not in left.columns or c == right_at])


def join_effective(facts: DataFrame, rates: DataFrame, keys, at: str, eff: str, value: str, months: int = 3, fallback: DataFrame | None = None, rates_are_small: bool | None = None) -> DataFrame:
    """Rate effective at `at`: the latest `eff` <= at, used only within `months` whole months of it.

    Outside that validity the value is taken from `fallback` (same keys, one
    row per key) when given, else NULL. Adds columns `value` and `<value>_eff`.
    """
    k = _keys(keys)
    picked = join_asof(facts, rates, k, at, eff, [eff, value], right_is_small=rates_are_small)
    valid = F.col(at) < F.add_months(F.col(eff), months)
    out = picked.withColumn(value, F.when(valid, F.col(value))).withColumnRenamed(eff, f"{value}_eff")
    if fallback is not None:
        fb = fallback.select(*k, F.col(value).alias("_fb"))
        out = out.join(fb, k, "left").withColumn(value, F.coalesce(F.col(value), F.col("_fb"))).drop("_fb")
    return out


def join_any_key(left: DataFrame, right: DataFrame, left_id: str, right_id: str, key_pairs: Sequence[tuple], how: str = "left") -> DataFrame:
    """Join on an OR of equalities without a nested loop.

    Each (left_col, right_col[, residual]) entry is its own equi-join, with an
    optional residual condition over the aliases 'l' and 'r'. The matched
    (left_id, right_id) pairs are united and de-duplicated, so a pair that
    matches on several keys appears once; then both sides are joined back.
    """
    l_, r_ = left.alias("l"), right.alias("r")
    pairs = None
    for pair in key_pairs:
        lc, rc = pair[0], pair[1]
        cond = F.col(f"l.{lc}") == F.col(f"r.{rc}")
        if len(pair) > 2 and pair[2] is not None:
            cond = cond & pair[2]
        m = l_.join(r_, cond, "inner").select(F.col(f"l.{left_id}").alias("_lid"), F.col(f"r.{right_id}").alias("_rid"))
        pairs = m if pairs is None else pairs.unionByName(m)
    pairs = pairs.distinct()
    matched = left.join(pairs, left[left_id] == pairs["_lid"], how).drop("_lid")
    return matched.join(right, matched["_rid"] == right[right_id], "left").drop("_rid")


def match_identity(left: DataFrame, right: DataFrame, left_id: str, right_id: str, how: str = "inner") -> DataFrame:
    """Match on trimmed identity numbers; blank or NULL never match."""
    lk = F.trim(left[left_id])
    rk = F.trim(right[right_id])
    cond = (lk == rk) & (lk != "")
    return left.join(right, cond, how)


def decode(df: DataFrame, col: str, code_values: DataFrame, field: str, out: str | None = None) -> DataFrame:
    """Label of a code from a generic (fld_nm, fld_valu, fld_valu_desc) dictionary."""
    lookup = code_values.where(F.col("fld_nm") == field).select(F.col("fld_valu").alias(col), F.col("fld_valu_desc").alias(out or f"{col}_desc"))
    return df.join(broadcast_if_small(lookup), [col], "left")


def resolve_ids(df: DataFrame, merges: DataFrame, col: str, mode: str = "swap", retired: str = "cli_cnsldt_num", surviving: str = "cli_num") -> DataFrame:
    """Replace retired client ids by the surviving id ('swap'), or keep both rows ('fan_out')."""
    m = merges.select(F.col(retired).alias("_old"), F.col(surviving).alias("_new")).distinct()
    j = df.join(m, df[col] == m["_old"], "left")
    if mode == "swap":
        return j.withColumn(col, F.coalesce(F.col("_new"), F.col(col))).drop("_old", "_new")
    both = j.where(F.col("_new").isNotNull()).withColumn(col, F.col("_new")).drop("_old", "_new")
    return df.unionByName(both)


def compare_to_group(df: DataFrame, key, col: str, agg: str = "max", name: str | None = None) -> DataFrame:
    """Attach a per-group aggregate beside each row (decorrelated scalar subquery)."""
    k = _keys(key)
    out = name or f"{agg}_{col}"
    per_group = df.groupBy(*k).agg(getattr(F, agg)(col).alias(out))
    cond = [df[c].eqNullSafe(per_group[c]) for c in k]
    return df.join(per_group, cond, "left").drop(*[per_group[c] for c in k])


BLOCK_DAYS = 64


def join_during(events: DataFrame, windows: DataFrame, keys, at: str, lo: str, hi: str, how: str = "inner") -> DataFrame:
    """Events whose date `at` falls inside a window [lo, hi] (inclusive) of the same keys.

    The calendar is cut into blocks of BLOCK_DAYS days. A window is listed under each block it
    touches (two for most campaigns), an event under its own, and both meet in an equi-join on
    (keys, block): a pair is found once, and a key with many rows is spread over its blocks. A NULL
    or reversed window matches nothing.
    """
    k = _keys(keys)
    block = lambda day: F.floor(F.unix_date(F.col(day).cast("date")) / BLOCK_DAYS)
    listed = windows.where(F.col(lo) <= F.col(hi)).withColumn("_block", F.explode(F.sequence(block(lo), block(hi))))
    e, w = events.withColumn("_block", block(at)).alias("e"), listed.alias("w")
    same = [F.col(f"e.{c}") == F.col(f"w.{c}") for c in [*k, "_block"]]
    day = F.col(f"e.{at}").cast("date")
    out = e.join(w, [*same, day >= F.col(f"w.{lo}"), day <= F.col(f"w.{hi}")], how)
    rest = [F.col(f"w.{c}") for c in windows.columns if c not in k]
    return out.select(*[F.col(f"e.{c}") for c in k], *[F.col(f"e.{c}") for c in events.columns if c not in k], *rest)


def longest_prefix(df: DataFrame, col: str, prefixes: DataFrame) -> DataFrame:
    """Rows of df with the columns of the longest `prefix` that their `col` starts with; others are left out.

    Each distinct code is expanded into its own prefixes, which meet the list by equality; the list
    holds a prefix once.
    """
    codes = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_code")).distinct()
    cut = codes.select("_code", F.explode(F.expr("transform(sequence(0, length(_code)), n -> left(_code, n))")).alias("prefix"))
    rest = [c for c in prefixes.columns if c != "prefix"]
    best = cut.join(prefixes, "prefix").groupBy("_code").agg(F.max_by(F.struct(*rest), F.length("prefix")).alias("_found"))
    return df.join(best, df[col] == best["_code"]).select(*[df[c] for c in df.columns], "_found.*")
