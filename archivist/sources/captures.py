"""Batch ingest of raw page captures with a quarantine for unusable rows.

A capture is unusable when it has no HTML (`no_html`) or its URL is not an
http(s) URL (`bad_url`). Accepted rows are copied unchanged; cut-off pages,
error pages and late captures are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPTURE_COLUMNS = ["capture_id", "crawl_id", "visit_seq", "account_id", "url", "captured_at", "html"]


def rejection_reason():
    """Why a capture is rejected, or null when it is accepted."""
    html, url = F.col("html"), F.col("url")
    return (
        F.when(html.isNull() | (html == ""), F.lit("no_html"))
        .when(~(F.coalesce(url.startswith("http://") | url.startswith("https://"), F.lit(False))), F.lit("bad_url"))
    )


def split_captures(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): accepted rows keep their columns; quarantined ones add `reason`."""
    tagged = captures.select(*CAPTURE_COLUMNS, rejection_reason().alias("reason"))
    accepted = tagged.where(F.col("reason").isNull()).select(*CAPTURE_COLUMNS)
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def with_capture_date(df: DataFrame) -> DataFrame:
    return df.withColumn("capture_date", F.to_date("captured_at"))


def write_ingest(accepted: DataFrame, rejected: DataFrame, table: str, quarantine: str) -> None:
    """Store accepted captures partitioned by capture date, and the quarantine beside them.

    Both writes replace what was there, so running the job again on the same
    input leaves the same two tables.
    """
    with_capture_date(accepted).hint("rebalance", F.col("capture_date")).write.mode("overwrite").partitionBy("capture_date").parquet(table)
    rejected.write.mode("overwrite").parquet(quarantine)
