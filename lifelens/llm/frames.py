"""Small helpers for frames of documents."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.sources.files import work_dir

FIRST_ID = -(1 << 63)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet to a new folder that all executors share, and read again: later
    steps neither repeat the work nor lose it with an executor."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession, most: int = 16_000_000) -> None:
    """Rows reach Python tasks in batches of at most about `most` bytes, for the rest of the session. By
    default only their number is kept low, and with long texts the buffers on both sides grow large."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(most))


def text_of(batch: pa.RecordBatch) -> pa.Array:
    """The text column, also where it is a field of the struct `row`."""
    return batch.column("text") if "text" in batch.schema.names else batch.column("row").field("text")


def by_size(batches: Iterator[pa.RecordBatch], most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about `most` bytes of text, so that arrays computed for a whole batch stay small."""
    for batch in batches:
        at = np.cumsum(pc.fill_null(pc.binary_length(text_of(batch)), 0).to_numpy().astype(np.int64)) // most
        edges = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def row_key() -> Column:
    """Identifies a document by id and text, so rows that repeat an id with another text stay apart."""
    return F.xxhash64("doc_id", "text")


def text_bytes(df: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_columns(df: DataFrame, source: list[str], new: list[str]) -> DataFrame:
    """The source columns held in the struct `row`, then the new ones, which replace any of the same name."""
    return df.select(*[F.col("row")[c].alias(c) for c in source if c not in new], *new)
