"""Declared schemas of the raw input tables and a typed reader.

Every table is read with its declared schema, so no job depends on schema
inference and Parquet column pruning and filter pushdown always apply.
Timestamps carry no zone and are read as TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "accounts": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("archive_dir", T.StringType()),
        T.StructField("joined_at", T.TimestampNTZType()),
    ]),
    "captures": T.StructType([
        T.StructField("capture_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("visit_seq", T.IntegerType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]),
    "scroll_polls": T.StructType([
        T.StructField("crawl_id", T.LongType()),
        T.StructField("poll_seq", T.IntegerType()),
        T.StructField("height", T.LongType()),
        T.StructField("polled_at", T.TimestampNTZType()),
    ]),
    "archive_files": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("is_dir", T.BooleanType()),
    ]),
    "ledger_lines": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "fetch_attempts": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("already", T.BooleanType()),
        T.StructField("ok", T.BooleanType()),
    ]),
    "folder_snapshots": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("phase", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    """Location of table `name` under the folder `base`."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table `name` from folder `base` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
