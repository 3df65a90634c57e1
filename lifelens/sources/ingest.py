"""Ingestion and rewrite jobs: web-hit log, snapshot partitions and business extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import write_csv, write_partitions

# Declared schema of the web-analytics hit log.
HIT_SCHEMA = T.StructType([
    T.StructField("visid_high", T.LongType()),
    T.StructField("visid_low", T.LongType()),
    T.StructField("visit_num", T.IntegerType()),
    T.StructField("visit_page_num", T.IntegerType()),
    T.StructField("hit_time_gmt", T.LongType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("exclude_hit", T.IntegerType()),
    T.StructField("hit_source", T.IntegerType()),
    T.StructField("pagename", T.StringType()),
    T.StructField("customer_id", T.StringType()),
])


def hit_is_valid():
    return (F.col("exclude_hit") == 0) & (F.col("hit_source") == 1)


def ingest_hits(spark: SparkSession, src: str, out_dir: str) -> DataFrame:
    """Read every hit file under src with the declared schema, write the valid hits once each to
    `<out_dir>/hits` and every other hit to `<out_dir>/quarantine`; return the clean table.

    Late rows are kept as they are. Duplicate removal is a distinct over the
    valid rows (one shuffle with map-side de-duplication).
    """
    raw = spark.read.schema(HIT_SCHEMA).option("recursiveFileLookup", True).parquet(src)
    valid = hit_is_valid()
    raw.where(~valid | valid.isNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    raw.where(valid).distinct().write.mode("overwrite").parquet(f"{out_dir}/hits")
    return spark.read.parquet(f"{out_dir}/hits")


def rewrite_snapshot_month(spark: SparkSession, source: DataFrame, table_path: str, month, transform=None) -> DataFrame:
    """Recompute one month-end of a snapshot table stored partitioned by image_date and replace
    only that partition (dynamic partition overwrite). The table is created from `source` on first
    use. Rerunning gives the same table. Returns the stored table read back."""
    try:
        spark.read.parquet(table_path).limit(1).count()
        exists = True
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        exists = False
    if not exists:
        source.write.mode("overwrite").partitionBy("image_date").parquet(table_path)
    rows = source.where(F.col("image_date") == F.lit(month))
    if transform is not None:
        rows = transform(rows)
    write_partitions(rows, table_path, ["image_date"])
    return spark.read.parquet(table_path)


def clean_status(df: DataFrame) -> DataFrame:
    """Status codes trimmed and upper-cased."""
    return df.withColumn("pol_stat_cd", F.upper(F.trim("pol_stat_cd")))


def export_leads_csv(leads: DataFrame, path: str) -> DataFrame:
    """Write a lead extract as one CSV file with a header and a UTF-8 byte-order mark."""
    write_csv(leads, path, single=True, bom=True)
    return leads


def export_allocation(allocation: DataFrame, out_dir: str) -> DataFrame:
    """Write the allocated and the remaining lead lists as separate extracts."""
    allocation.where(F.col("status") == "ALLOCATED").write.mode("overwrite").parquet(f"{out_dir}/allocated")
    allocation.where(F.col("status") == "REMAINING").write.mode("overwrite").parquet(f"{out_dir}/remaining")
    return allocation
