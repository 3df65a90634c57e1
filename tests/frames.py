"""Small hand-built tables with the real table schemas, for rule tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lifelens.tables import Tables

from .conftest import DATA_DIR

_SCHEMAS: dict[str, T.StructType] = {}


def schema_of(spark: SparkSession, table: str) -> T.StructType:
    if table not in _SCHEMAS:
        path = os.path.join(DATA_DIR, "sf0.001", f"{table}.parquet")
        names = pq.ParquetFile(path).schema_arrow.names
        _SCHEMAS[table] = spark.read.parquet(path).select(*names).schema
    return _SCHEMAS[table]


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(dtype, T.DoubleType):
        return float(value)
    return value


def make(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = schema_of(spark, table)
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A Tables bundle of hand-built tables; tables not given are empty."""
    names = ["plan_dim", "margin_hist", "agt_dim", "cli_dim", "pol_snap", "cvg_dtl", "trxn_hist", "claim_det", "lead_tgt", "web_hits", "cs_case", "survey_resp", "comm_ledger", "lead_event", "prog_member", "login_audit"]
    return Tables(spark, frames={n: make(spark, n, rows.get(n, [])) for n in names})


PLAN = {"plan_code": "P1", "vers_num": "1", "cvg_typ": "B", "prod_cat": "UL", "prod_typ": "X", "customer_needs": "PROTECTION|SAVINGS", "sngl_prem_ind": "N", "maturity_factor": None}


def policy(**kw) -> dict:
    base = {"pol_num": "P001", "image_date": "2024-12-31", "po_num": "C1", "insrd_num": "C1", "plan_code": "P1", "vers_num": "1",
            "pol_stat_cd": "1", "dist_chnl_cd": "01", "wa_code": "A1", "sa_code": "A1", "pmt_mode": "12", "mode_prem": 100,
            "sbmt_dt": "2020-01-01", "pol_iss_dt": "2020-01-10", "pol_eff_dt": "2020-01-10", "xpry_dt": "2040-01-10"}
    base.update(kw)
    return base


def coverage(**kw) -> dict:
    base = {"cvg_id": 1, "pol_num": "P001", "cli_num": "C1", "plan_code": "P1", "vers_num": "1", "cvg_typ": "B", "cvg_stat_cd": "1",
            "rel_to_insrd": "01", "smkr_code": "N", "occp_clas": "1", "cvg_prem": 100, "face_amt": 1000, "face_ratg": 100,
            "cvg_eff_dt": "2020-01-10", "cvg_iss_dt": "2020-01-10", "xpry_dt": "2040-01-10"}
    base.update(kw)
    return base
