"""Declared schemas and readers for the input tables.

Every table is read with its declared schema, so a job never depends on
schema inference and Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampNTZType()
ARR = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTING_ADS = _schema(
    ("snapshot_id", S), ("seq", L), ("mark_model", S), ("complectation", S), ("modification", S),
    ("year", S), ("dealer", S), ("price_with_discount", S), ("price_no_discount", S),
    ("with_nds", B), ("link", S), ("condition", S), ("in_stock", S), ("services", ARR),
    ("tags", ARR), ("photos", I), ("error", S), ("ingested_at", TS),
)
SEARCH_SNAPSHOTS = _schema(
    ("snapshot_id", S), ("site", S), ("region", S), ("mark", S), ("search_url", S), ("captured_at", TS),
)
PAGE_CAPTURES = _schema(
    ("page_id", L), ("snapshot_id", S), ("site", S), ("url", S), ("source_no", I), ("page_no", I),
    ("captured_at", TS), ("html", S),
)
CONTACT_LOG = _schema(("link", S), ("phone", S), ("log_seq", L), ("logged_at", TS))
REPORT_JOBS = _schema(
    ("job_id", L), ("active", S), ("client", S), ("client_dealer", S), ("mark", S), ("site", S),
    ("search_url", S), ("region", S), ("emails", S), ("mode", S),
)
COUNT_JOBS = _schema(
    ("job_id", L), ("active", S), ("region", S), ("goods_type", S), ("type_of_vehicle", S),
    ("body_type", S), ("url", S),
)
DETAIL_TASKS = _schema(("job_id", L), ("active", S), ("name", S), ("links", S))
GOODS_JOBS = _schema(("job_id", L), ("name", S), ("url", S))

SCHEMAS = {
    "listing_ads": LISTING_ADS,
    "search_snapshots": SEARCH_SNAPSHOTS,
    "page_captures": PAGE_CAPTURES,
    "contact_log": CONTACT_LOG,
    "report_jobs": REPORT_JOBS,
    "count_jobs": COUNT_JOBS,
    "detail_tasks": DETAIL_TASKS,
    "goods_jobs": GOODS_JOBS,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the input tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
