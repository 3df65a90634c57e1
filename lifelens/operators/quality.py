"""Data-quality checks that return DataFrames (nothing is collected)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Sequence[str], table_name: str = "table") -> DataFrame:
    """One row: rows, distinct key tuples (a NULL part counts as a value) and their difference.

    Distinct tuples are counted by grouping on the keys, which treats NULL as a
    value, with partial aggregation on the map side.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    out = per_key.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"))
    return out.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("duplicates"),
    )


def null_profile(df: DataFrame, table_name: str = "table") -> DataFrame:
    """One row per column: rows holding NULL (empty text is not NULL) and whether any do.

    A single aggregate pass computes every column's count, then the one-row
    result is unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "null_rows")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        (F.col("null_rows") > 0).alias("has_nulls"),
    )
