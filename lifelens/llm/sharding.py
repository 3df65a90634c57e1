"""Shards of nearly equal size by sampled splitters.

A size-weighted sample of keys gives splitters that cut the key order into ranges of about equal
bytes. Ranges whose measured size is over the limit are subdivided. The shards follow from the
running size over the ordered ranges, so no task holds more than one small range and equal sizes hold
however skewed the keys or sizes are. Only DataFrame functions run.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelens.llm.frames import stored, table

RANGES = 256
PER_RANGE = 32


def splitters(rows: DataFrame) -> list[tuple]:
    """Up to RANGES - 1 keys that cut rows (k1, k2, size) into ranges of about equal bytes.

    The sample holds RANGES * PER_RANGE keys at most, drawn without replacement with chances in
    proportion to size: each row gets an exponential waiting time with its size as rate, from a hash
    of its key, and the shortest are taken.
    """
    chance = (F.pmod(F.xxhash64("k1", "k2", F.lit(7)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    sample = rows.select("k1", "k2", (-F.log(chance) / F.col("size")).alias("wait")).orderBy("wait").limit(RANGES * PER_RANGE)
    keys = [(r.k1, r.k2) for r in sample.orderBy("k1", "k2").collect()]
    step = max(1, len(keys) / RANGES)
    return sorted({keys[int(i * step)] for i in range(1, RANGES) if int(i * step) < len(keys)})


def range_of(cuts: list[tuple], low: int = 0) -> Column:
    """Number of splitters at or below the row's key, by binary search."""
    if not cuts:
        return F.lit(low)
    mid = len(cuts) // 2
    k1, k2 = cuts[mid]
    below = (F.col("k1") < k1) | ((F.col("k1") == k1) & (F.col("k2") < k2))
    return F.when(below, range_of(cuts[:mid], low)).otherwise(range_of(cuts[mid + 1 :], low + mid + 1))


def shard_by_size(docs: DataFrame, shards: int = 8, range_bytes: int = 64 << 20) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of docs (doc_id, text).

    size is the UTF-8 bytes of the text (none if null) plus one. Shards follow the order of doc_id, a
    null id first, but for subdivided ranges; their sizes differ by about one document. slot numbers
    the rows of a shard from 0 without gaps. Rows that repeat an id are told apart by a hash of the
    text; exact repeats may swap places. text_crc32 of a null text is that of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("k1"), F.xxhash64("text").alias("k2"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = stored(rows, "sizes")
    rows = rows.withColumn("range", range_of(splitters(rows)))
    over = rows.groupBy("range").agg(F.ceil(F.sum("size") / range_bytes).alias("parts"))
    rows = rows.join(F.broadcast(over), "range").withColumn("part", F.pmod(F.xxhash64("k1", "k2"), "parts"))  # RANGES rows at most
    ranges = rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range, not for each document
    ranges = ranges.select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("range", "part").orderBy("k1", "k2")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    placed = rows.withColumn("upto", running).join(ranges, ["range", "part"]).withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
    placed = stored(placed.select("doc_id", "size", "text_crc32", "shard", "range", "part", "k1", "k2"), "placed")
    counts = placed.groupBy("shard", "range", "part").agg(F.count("*").alias("rows"))
    first = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "range", "part", F.coalesce(F.sum("rows").over(first), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "range", "part").orderBy("k1", "k2")) - 1
    return placed.withColumn("place", place).join(counts, ["shard", "range", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    out = shard_by_size(table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
