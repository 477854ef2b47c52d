"""A keyed table kept as a log of micro-batch partitions.

Each micro-batch writes its rows under its own `batch_id` partition with
dynamic partition overwrite, so replaying a batch after a failure rewrites
the same partition and changes nothing. Reading takes, per key, the row of
the highest batch: the latest decision wins, which is an upsert without a
table format that supports MERGE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store `df` as micro-batch `batch_id` of the log at `path`, replacing an earlier attempt of it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the log, with the columns `schema` and batch_id; none when nothing was written yet."""
    columns = f"{schema}, batch_id long"
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of `log` that the highest batch wrote, without its batch_id."""
    columns = [c for c in log.columns if c != "batch_id"]
    values = [c for c in columns if c not in keys]
    best = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*columns)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current rows of the log at `path`."""
    return latest(read_log(spark, path, schema), keys)
