"""Aggregations and reshaping.

All of these are `groupBy().agg()` plans, which Spark runs as a partial
(map-side) aggregate, one shuffle on the group keys and a final aggregate, so
a hot group is reduced before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


_AGGS = {
    "count": lambda c: F.count(c),
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "avg": F.avg,
    "stddev": F.stddev_samp,
    "count_distinct": F.count_distinct,
    "sum_distinct": F.sum_distinct,
}


def collect_values(df: DataFrame, by, col: str, sep: str | None = None, distinct: bool = True, name: str | None = None) -> DataFrame:
    """Sorted set (or sorted list) per group, as an array or joined text."""
    gathered = F.collect_set(col) if distinct else F.collect_list(col)
    arr = F.array_sort(gathered)
    out = F.array_join(arr, sep) if sep is not None else arr
    return df.groupBy(*_keys(by)).agg(out.alias(name or f"{col}_values"))


def ratio_of_sums(df: DataFrame, by, num, den, name: str = "ratio") -> DataFrame:
    """sum(num) / sum(den) per group; NULL when the denominator is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return df.groupBy(*_keys(by)).agg(
        F.sum(n).alias("numerator"), F.sum(d).alias("denominator")
    ).withColumn(name, F.try_divide(F.col("numerator").cast("double"), F.col("denominator").cast("double")))


def share_of_total(df: DataFrame, value: str, within=None, name: str = "share") -> DataFrame:
    """Share of an already aggregated value within a group (or of the grand total).

    Use on aggregated rows: the window runs over the small aggregate, not the
    raw facts.
    """
    w = Window.partitionBy(*_keys(within)) if within else Window.partitionBy()
    return df.withColumn(name, F.col(value) / F.sum(value).over(w))


def pivot(df: DataFrame, rows, col: str, values: Sequence, agg: Column, fill=0) -> DataFrame:
    """Cross-tab with explicit pivot values (no extra pass to find them) and zero fill."""
    out = df.groupBy(*_keys(rows)).pivot(col, list(values)).agg(agg)
    if fill is not None:
        out = out.fillna(fill, subset=[str(v) for v in values])
    return out


def unpivot(df: DataFrame, ids, measures: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """Measures to rows."""
    return df.unpivot(_keys(ids), list(measures), name, value)


def one_hot(df: DataFrame, key, col: str, values: Sequence, prefix: str = "", count: bool = False) -> DataFrame:
    """One flag (or count) column per listed value, one row per key."""
    aggs = []
    for v in values:
        hit = F.col(col) == F.lit(v)
        aggs.append((F.count(F.when(hit, 1)) if count else F.bool_or(F.coalesce(hit, F.lit(False)))).alias(f"{prefix}{v}"))
    return df.groupBy(*_keys(key)).agg(*aggs)


def profile_dimensions(df: DataFrame, dims: Sequence[str], measure: Column | None = None) -> DataFrame:
    """Frequency table of each dimension separately, in one pass with grouping sets.

    Returns (dimension, value, rows[, measure]); the input is scanned and
    shuffled once for all dimensions.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    if measure is not None:
        aggs.append(measure.alias("measure"))
    grouped = df.groupingSets([[d] for d in dims], *dims).agg(*aggs, F.grouping_id(*dims).alias("_gid"))
    n = len(dims)
    rules_name, rules_value = [], []
    for i, d in enumerate(dims):
        only_d = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        cond = F.col("_gid") == only_d
        rules_name.append((cond, F.lit(d)))
        rules_value.append((cond, F.col(d).cast("string")))

    def chain(rules):
        e = None
        for c, v in rules:
            e = F.when(c, v) if e is None else e.when(c, v)
        return e

    keep = ["rows"] + (["measure"] if measure is not None else [])
    return grouped.select(chain(rules_name).alias("dimension"), chain(rules_value).alias("value"), *keep)
