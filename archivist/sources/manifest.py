"""Archive folder listings as a clean manifest: one row per stored file.

A listing may show a name twice (relisted, or with a changed size or time)
and may include folders. The manifest keeps, per (account_id, file_name),
the row with the latest modified_at, ties broken by the larger size. That
rule is a max over a total order, so it is commutative and idempotent: the
incremental merge below gives the same table whatever the batch split.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivist.functions.columns import file_ext, file_stem

MANIFEST_COLUMNS = ["account_id", "file_name", "stem", "ext", "hidden", "size_bytes", "modified_at"]
_KEY = ["account_id", "file_name"]


def _latest_per_name(rows: DataFrame) -> DataFrame:
    """Latest (modified_at, size_bytes) per name; partial aggregation runs map-side."""
    best = F.max(F.struct("modified_at", "size_bytes")).alias("best")
    return rows.groupBy(*_KEY).agg(best).select(*_KEY, "best.modified_at", "best.size_bytes")


def _derive(rows: DataFrame) -> DataFrame:
    name = F.col("file_name")
    return rows.select(
        "account_id",
        "file_name",
        file_stem(name).alias("stem"),
        file_ext(name).alias("ext"),
        name.startswith(".").alias("hidden"),
        "size_bytes",
        "modified_at",
    )


def regular_files(archive_files: DataFrame) -> DataFrame:
    """Listing rows that are files: is_dir true is a folder, null counts as a file."""
    return archive_files.where(~F.coalesce(F.col("is_dir"), F.lit(False)))


def load_archive_manifest(archive_files: DataFrame) -> DataFrame:
    """One row per (account_id, file_name) with stem, ext and hidden derived."""
    rows = regular_files(archive_files).select(*_KEY, "modified_at", "size_bytes")
    return _derive(_latest_per_name(rows))


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Store the manifest as a Parquet table, replacing any earlier version."""
    manifest.write.mode("overwrite").parquet(path)


# Incremental upsert -----------------------------------------------------

_STORED = "account_id long, file_name string, modified_at timestamp_ntz, size_bytes long, merge_id long"


def _stored(spark: SparkSession, store: str) -> DataFrame:
    """All rows that merges have stored; none before the first one, or if no merge brought a file."""
    try:
        return spark.read.schema(_STORED).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED)


def read_merged_manifest(spark: SparkSession, store: str) -> DataFrame:
    """The current manifest of an incremental store: the winning row per name over all merges."""
    return _derive(_latest_per_name(_stored(spark, store).select(*_KEY, "modified_at", "size_bytes")))


def merge_listing(spark: SparkSession, batch: DataFrame, store: str, batch_id: int) -> None:
    """Merge one listing batch into the store under its own `merge_id` partition.

    Only rows that beat the stored winner of their name are written, so the
    store stays small. The partition for `batch_id` is overwritten, so a batch
    that is merged again, or replayed after a failure, changes nothing.
    """
    incoming = _latest_per_name(regular_files(batch).select(*_KEY, "modified_at", "size_bytes"))
    earlier = _stored(spark, store).where(F.col("merge_id") != batch_id)
    current = _latest_per_name(earlier).select(*_KEY, F.struct("modified_at", "size_bytes").alias("cur"))
    incoming = (
        incoming.join(current, _KEY, "left")
        .where(F.col("cur").isNull() | (F.struct("modified_at", "size_bytes") > F.col("cur")))
        .drop("cur")
    )
    (
        incoming.withColumn("merge_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("merge_id")
        .parquet(store)
    )
