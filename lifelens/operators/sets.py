"""Set operations over DataFrames matched by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .windows import pick_per_key


def union_all(frames: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Bag union by column name (e.g. live plus archive)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """SQL UNION: union then whole-row de-duplication."""
    return union_all(frames).distinct()


def union_prefer(frames: Sequence[DataFrame], keys, order=()) -> DataFrame:
    """One row per key across sources; the earlier source wins, then `order` breaks ties."""
    tagged = [f.withColumn("_src", F.lit(i)) for i, f in enumerate(frames)]
    u = union_all(tagged)
    return pick_per_key(u, keys, ["_src", *order]).drop("_src")
