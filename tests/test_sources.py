"""Sources and sinks: exact round trips, partition rewrites and the restartable merge."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from lifelens.sources.files import orc_to_parquet, write_csv, write_partitions
from lifelens.sources.ingest import ingest_hits
from lifelens.streaming.merge import current_rows, land_loads


def test_csv_extract_has_bom_header_and_quotes(spark, tmp_path):
    df = spark.createDataFrame([(1, 'a,"b"', None)], "id int, txt string, code string")
    out = str(tmp_path / "csv")
    write_csv(df, out, single=True, bom=True)
    (part,) = glob.glob(os.path.join(out, "part-*.csv"))
    raw = open(part, "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfid,txt,code\n")
    assert raw.split(b"\n")[1] == b'1,"a,""b""",'


def test_partition_rewrite_leaves_other_months(spark, tmp_path):
    path = str(tmp_path / "table")
    jan = [("P1", dt.date(2024, 1, 31), "1"), ("P2", dt.date(2024, 1, 31), "B")]
    feb = [("P1", dt.date(2024, 2, 29), " 1 ")]
    schema = "pol_num string, image_date date, pol_stat_cd string"
    spark.createDataFrame(jan + feb, schema).write.partitionBy("image_date").parquet(path)
    for _ in range(2):
        write_partitions(spark.createDataFrame([("P1", dt.date(2024, 2, 29), "1")], schema), path, ["image_date"])
    got = sorted(map(tuple, spark.read.parquet(path).select("pol_num", "image_date", "pol_stat_cd").collect()))
    assert got == sorted(jan + [("P1", dt.date(2024, 2, 29), "1")])


def test_orc_round_trip_keeps_rows_and_types(spark, tmp_path):
    rows = [("P1", dt.date(2024, 1, 31), None), ("P1", dt.date(2024, 1, 31), None), ("P2", None, 3)]
    df = spark.createDataFrame(rows, "pol_num string, image_date date, lapse_decile int")
    wrapped = df.select(F.lit(1).alias("op"), F.struct(*df.columns).alias("row"), F.lit("x").alias("part"))
    wrapped.write.partitionBy("part").orc(str(tmp_path / "orc" / "nested"))
    out = orc_to_parquet(spark, str(tmp_path / "orc"), str(tmp_path / "parquet"))
    assert out.schema == df.schema
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(rows, key=repr)


def test_hit_ingest_counts(spark, tiny_dir, tmp_path):
    src = os.path.join(tiny_dir, "web_hits.parquet")
    clean = ingest_hits(spark, src, str(tmp_path / "hits"))
    raw = spark.read.parquet(src)
    valid = raw.where("exclude_hit = 0 AND hit_source = 1")
    assert clean.count() == valid.distinct().count()
    assert spark.read.parquet(str(tmp_path / "hits" / "quarantine")).count() == raw.count() - valid.count()


def test_stopped_loads_are_completed(spark, tiny_dir, tmp_path):
    log = spark.read.parquet(os.path.join(tiny_dir, "trxn_hist.parquet")).where("load_ts >= '2024-01-01'")
    want = sorted(map(tuple, current_rows(log).collect()), key=repr)
    landing = str(tmp_path / "loads")
    early = log.where("load_ts < '2024-05-01'")
    land_loads(early, landing)
    # A job that fails while it writes: made-up rows that can't be computed.
    broken = log.withColumn("trxn_desc", F.when(F.col("load_ts") >= "2024-09-01", F.raise_error(F.lit("stopped"))).otherwise(F.col("trxn_desc")))
    with pytest.raises(Exception, match="stopped"):
        land_loads(broken, landing)
    for _ in range(2):
        assert sorted(map(tuple, current_rows(land_loads(log, landing)).collect()), key=repr) == want
    assert land_loads(log, landing).count() == log.count()
