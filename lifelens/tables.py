"""The bundle of source tables an analysis reads.

`Tables` opens each table lazily from one folder of Parquet files (one
`<name>.parquet` file or folder per table) or from explicitly supplied
DataFrames. Nothing is read until a query needs a table, and only the columns a
query selects reach the scan, because Catalyst prunes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "plan_dim",
    "margin_hist",
    "agt_dim",
    "cli_dim",
    "pol_snap",
    "cvg_dtl",
    "trxn_hist",
    "claim_det",
    "lead_tgt",
    "web_hits",
    "cs_case",
    "survey_resp",
    "comm_ledger",
    "lead_event",
    "prog_member",
    "login_audit",
)


class Tables:
    """Lazy map of table name to DataFrame.

    `Tables(spark, root)` reads `<root>/<name>.parquet`; `Tables(spark,
    frames={...})` wraps DataFrames the caller already has (tests, streams or
    catalog tables). Attribute access and item access are equivalent.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._memo: dict = {}

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied and no root folder is set")
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def memo(self, key: str, build):
        """A value derived once per bundle (e.g. a size-checked lookup or a size check)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)
