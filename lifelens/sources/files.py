"""Sources and sinks: Parquet, ORC, CSV, catalog tables, SQL and partition-aware writes.

Reads declare or prune columns so that only what a query needs leaves the
scan; writes never collect data to the driver. Folders used as scratch space
live under the session's checkpoint directory (the shared folder a cluster
names in spark.checkpoint.dir); one is created only when the session has none.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; if it is unset, a new folder in the warehouse, which executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex[:12]}"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def scan_parquet(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet (one path or many), optionally with a declared schema and a column list."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.parquet(*paths)
    return df.select(*columns) if columns else df


def scan_snapshot(df: DataFrame, dates=None, start=None, end=None, col: str = "image_date") -> DataFrame:
    """One snapshot, a list of snapshots or a range, as a filter on the snapshot (partition) column."""
    if dates is not None:
        values = [dates] if not isinstance(dates, (list, tuple, set)) else list(dates)
        return df.where(F.col(col).isin(*values))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return df.where(cond)


def scan_glob(spark: SparkSession, patterns: Iterable[str], schema: T.StructType | None = None, columns: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read many files by glob into one DataFrame; with a declared schema every file yields the same columns."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(list(patterns))
    return df.select(*columns) if columns else df


def scan_shared_columns(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """One table of the columns that all extracts have, from extracts whose columns differ.

    Names match in any case and come out in lower case, in the order of the first extract; position
    doesn't matter. An extract without rows counts for the shared columns too. Types must agree, or be
    of one family, as in any union.
    """
    parts = [spark.read.format(fmt).load(p) for p in paths]
    named = [{c.lower(): c for c in part.columns} for part in parts]
    shared = [c for c in named[0] if all(c in names for names in named)]
    if not shared:
        raise ValueError("the extracts have no column in common")
    out = [part.select(*[F.col(f"`{names[c]}`").alias(c) for c in shared]) for part, names in zip(parts, named)]
    return reduce(DataFrame.unionByName, out)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, infer: bool = False, sep: str = ",") -> DataFrame:
    """Header CSV with a declared schema, an inferred one, or every column as text."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def last_struct_fields(df: DataFrame) -> DataFrame:
    """Unwrap the last struct column into top-level columns, dropping bookkeeping columns before it."""
    structs = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
    if not structs:
        return df
    return df.select(f"`{structs[-1]}`.*")


def orc_to_parquet(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Read ORC files in every subfolder of src, unwrap the row struct and write flat Parquet to dst.

    Returns the written table read back.
    """
    rows = spark.read.option("recursiveFileLookup", True).orc(src)
    last_struct_fields(rows).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def scan_table(spark: SparkSession, name: str, fmt: str | None = None) -> DataFrame:
    """A catalog table, or a file path queried directly (fmt given)."""
    if fmt:
        return spark.sql(f"SELECT * FROM {fmt}.`{name}`")
    return spark.table(name)


def load_tables(spark: SparkSession, roots: Sequence[str], names: Sequence[str], fmt: str = "parquet", views: bool = True) -> dict[str, DataFrame]:
    """Find each named table under the first root that has it; return them and register temp views."""
    found: dict[str, DataFrame] = {}
    for name in names:
        for root in roots:
            try:
                df = spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}" + (".parquet" if fmt == "parquet" else ""))
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                    continue
                raise
            found[name] = df
            if views:
                df.createOrReplaceTempView(name)
            break
    return found


def run_sql(spark: SparkSession, text: str, params: dict | None = None, **frames: DataFrame) -> DataFrame:
    """SQL with named parameters (:name) and DataFrame arguments referenced as {name}."""
    return spark.sql(text, args=params or None, **frames)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a stage output and return it read back (a lineage cut)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in df; other partitions stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def write_csv(df: DataFrame, path: str, single: bool = False, bom: bool = False, header: bool = True) -> None:
    """CSV extract with a header; `single` writes one file (small extracts only) and `bom`
    starts it with a UTF-8 byte-order mark. Text holding a comma or quote is quoted, with
    quotes doubled."""
    out = df
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    if single:
        out = out.repartition(1)
    (
        out.write.mode("overwrite").option("header", header).option("quote", '"').option("escape", '"')
        .option("encoding", "UTF-8").option("emptyValue", "").csv(path)
    )


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), fmt: str = "parquet", bucket_by: Sequence[str] = (), buckets: int = 0) -> None:
    """Create or replace a catalog table.

    With `bucket_by`, rows are laid out in `buckets` buckets by those columns and sorted in each, so
    later joins and groupings by them need no exchange. Tables to be joined must have equal `buckets`.
    Rows are brought together before the write, so a bucket is one file and not one for each task.
    """
    if bucket_by:
        df = df.repartition(buckets, *bucket_by)
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if bucket_by:
        w = w.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    w.saveAsTable(name)
