"""Daily loads of a change table, and the current row of every key.

Arriving loads are kept in a landing table, each row with the day of its load. A run adds all loads
that the table lacks as one partition. Spark moves a partition into place only when its job ends, so
one that exists is complete, and the landing table itself records what has arrived: a job that was
stopped lands the missing loads and nothing else. The current table is one aggregation over all
loads, written to a new folder; readers keep the old one until it is whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.windows import pick_per_key
from ..sources.files import write_partitions

LOAD, RUN = "load_day", "landed_by_run"


def landed(loads: DataFrame, landing: str) -> DataFrame | None:
    """The landing table, or None before its first load."""
    schema = loads.withColumns({LOAD: F.lit(""), RUN: F.lit(0)}).schema
    try:
        return loads.sparkSession.read.schema(schema).parquet(landing)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def land_loads(loads: DataFrame, landing: str, loaded_at: str = "load_ts") -> DataFrame:
    """Add the daily loads that the landing table lacks, as one partition, and return the table.

    Rows without a load time are one load. One run at a time may write to a landing table.
    """
    new, run = loads.withColumn(LOAD, F.coalesce(F.date_format(loaded_at, "yyyy-MM-dd"), F.lit("none"))), 1
    before = landed(loads, landing)
    if before is not None:
        new = new.join(before.select(LOAD).distinct(), LOAD, "left_anti").select(*new.columns)
        run += before.agg(F.max(RUN)).first()[0] or 0
    write_partitions(new.withColumn(RUN, F.lit(run)), landing, [RUN])
    return landed(loads, landing)


def current_rows(changes: DataFrame, key: str = "trxn_id", loaded_at: str = "load_ts") -> DataFrame:
    """The newest row of every key; exact repeats are one row, and ties between others are broken by their values."""
    rows = changes.drop(LOAD, RUN)
    others = [f"{c} asc nulls last" for c in rows.columns if c not in (key, loaded_at)]
    return pick_per_key(rows, key, [f"{loaded_at} desc", *others])
