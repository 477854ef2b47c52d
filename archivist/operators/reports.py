"""Run, attempt, ledger and storage reports.

Attempt rows may be repeated; the repeats are copies of one attempt_id, so
each report first drops them (a partial aggregation on attempt_id before the
shuffle). Storage reports count the manifest's video files: no dot-files and
an extension from the counted list, compared case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archivist.functions.columns import ext_rank, outcome, seconds_between, to_gib
from archivist.profile import DEFAULT_PROFILE, Profile


def unique_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id (repeated rows are copies)."""
    return attempts.dropDuplicates(["attempt_id"])


def with_outcome(attempts: DataFrame) -> DataFrame:
    return attempts.withColumn("outcome", outcome(F.col("ok"), F.col("already")))


def _outcome_counts():
    o = F.col("outcome")
    return [
        F.count_if(o == "downloaded").alias("n_downloaded"),
        F.count_if(o == "skipped").alias("n_skipped"),
        F.count_if(o == "failed").alias("n_failed"),
        F.count_if(o == "unknown").alias("n_unknown"),
    ]


def items_of_interrupted_runs(attempts: DataFrame, listed: DataFrame) -> DataFrame:
    """What each run that stopped early had to store: its attempted items and those of the listing it started from.

    `listed` are (capture_id, account_id, captured_at, url, seq), the items of
    all listings; a run starts from the latest one before its first attempt.
    Returns run_id, account_id, url, attempt_id (the item's first in the run,
    if any), seq (place on the listing) and reason: how the last attempt ended
    (unfinished, failed, or unproven if it reported success), or unreached.
    """
    run, a = ["run_id", "account_id"], unique_attempts(attempts)
    open_runs = a.groupBy(*run).agg(F.bool_or(F.col("ok").isNull()).alias("open"), F.min_by("started_at", "attempt_id").alias("at")).where("open").drop("open")
    looks = listed.select("account_id", F.col("captured_at").alias("at"), "capture_id").distinct()
    timeline = open_runs.unionByName(looks, allowMissingColumns=True)
    so_far = Window.partitionBy("account_id").orderBy("at", F.col("run_id").isNotNull(), "capture_id").rowsBetween(Window.unboundedPreceding, 0)
    started = timeline.withColumn("listing", F.last("capture_id", ignorenulls=True).over(so_far)).where("run_id is not null")
    shown = started.select(*run, F.col("listing").alias("capture_id")).join(listed.select("capture_id", "url", "seq"), "capture_id").drop("capture_id")
    tried = a.join(open_runs.select(*run), run, "left_semi").groupBy(*run, "url").agg(
        F.min("attempt_id").alias("attempt_id"), F.max(F.struct("attempt_id", "ok"))["ok"].alias("ok"))
    reason = (
        F.when(F.col("attempt_id").isNull(), F.lit("unreached")).when(F.col("ok").isNull(), F.lit("unfinished"))
        .when(F.col("ok"), F.lit("unproven")).otherwise(F.lit("failed"))
    )
    return tried.join(shown, [*run, "url"], "full").select(*run, "url", "attempt_id", "seq", reason.alias("reason"))


def run_audit(attempts: DataFrame) -> DataFrame:
    """Per attempt: its run, account, URL, start time and outcome."""
    return with_outcome(unique_attempts(attempts)).select(
        "run_id", "attempt_id", "account_id", "url", "started_at", "outcome"
    )


def write_run_audit(audit: DataFrame, path: str) -> None:
    """Write the audit partitioned by run_id, few files a run; a rerun replaces only the runs it contains."""
    (audit.hint("rebalance", F.col("run_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def report_runs(attempts: DataFrame) -> DataFrame:
    """Per run: downloaded, skipped, failed, unknown and total attempts."""
    a = with_outcome(unique_attempts(attempts))
    out = a.groupBy("run_id").agg(F.min("account_id").alias("account_id"), *_outcome_counts(),
                                  F.count(F.lit(1)).alias("n_total"))
    return out.select("run_id", "account_id", "n_downloaded", "n_skipped", "n_failed", "n_unknown", "n_total")


def number_attempts(attempts: DataFrame) -> DataFrame:
    """Each attempt's 1-based position in its run by attempt_id, and the run's total.

    Runs are the window partitions; Spark's window buffer spills, and a run
    is one account's session, so it stays far below a task's memory.
    """
    a = unique_attempts(attempts).select("attempt_id", "run_id")
    per_run = a.groupBy("run_id").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("run_id").orderBy("attempt_id")
    return a.join(per_run, "run_id").select(
        "attempt_id", "run_id", F.row_number().over(w).cast("long").alias("idx"), F.col("total").cast("long")
    )


def retry_history(attempts: DataFrame) -> DataFrame:
    """Per item: attempts, runs, whether any succeeded, first success time and last outcome."""
    a = with_outcome(unique_attempts(attempts))
    out = a.groupBy("account_id", "url").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_distinct("run_id").alias("n_runs"),
        F.coalesce(F.bool_or(F.col("ok")), F.lit(False)).alias("ever_ok"),
        F.min(F.when(F.col("ok"), F.col("started_at"))).alias("first_ok_at"),
        F.max_by("outcome", "attempt_id").alias("last_outcome"),
    )
    return out


def run_durations(attempts: DataFrame) -> DataFrame:
    """Per run: first and last start time, duration in seconds, attempts and attempts per hour."""
    a = unique_attempts(attempts)
    out = a.groupBy("run_id").agg(
        F.min("account_id").alias("account_id"),
        F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_attempts"),
    )
    dur = seconds_between(F.col("first_at"), F.col("last_at")).alias("duration_s")
    out = out.select("run_id", "account_id", "first_at", "last_at", dur, "n_attempts")
    return out.withColumn(
        "per_hour", F.when(F.col("duration_s") != 0, F.col("n_attempts") / (F.col("duration_s") / 3600.0))
    )


def daily_attempt_throughput(attempts: DataFrame) -> DataFrame:
    """Per account and calendar day of started_at: attempts by outcome."""
    a = with_outcome(unique_attempts(attempts)).withColumn("day", F.to_date("started_at"))
    return a.groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("n_attempts"), *_outcome_counts())


def top_failing_accounts(attempts: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the most failed attempts, ties to the smaller account_id."""
    a = unique_attempts(attempts)
    per = a.groupBy("account_id").agg(
        F.count_if(F.col("ok") == F.lit(False)).alias("n_failed"), F.count(F.lit(1)).alias("n_attempts")
    ).where(F.col("n_failed") > 0)
    top = per.orderBy(F.col("n_failed").desc(), F.col("account_id")).limit(k)
    w = Window.orderBy(F.col("n_failed").desc(), F.col("account_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "n_failed", "n_attempts")


def approx_distinct_urls(attempts: DataFrame) -> DataFrame:
    """Per account, an estimate of its distinct item URLs: near exact for thousands, within about 1% beyond."""
    return attempts.groupBy("account_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", 16)).cast("double").alias("n_urls_est")
    )


def url_variants_per_item(attempts: DataFrame) -> DataFrame:
    """Items reached under several URL spellings: same last segment without query, different URLs."""
    tail = F.substring_index(F.col("url"), "/", -1)
    key = F.regexp_extract(tail, r"^([^?#]*)", 1)
    urls = attempts.select("account_id", "url").distinct().select("account_id", "url", key.alias("item_key"))
    out = urls.where(F.col("item_key") != "").groupBy("account_id", "item_key").agg(
        F.count(F.lit(1)).alias("n_urls"), F.array_sort(F.collect_list("url")).alias("urls")
    )
    return out.where(F.col("n_urls") >= 2)


# Storage --------------------------------------------------------------------------

def counted_files(manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Manifest rows the storage reports count."""
    return manifest.where(~F.col("hidden") & ext_rank(F.col("ext"), profile.id_exts).isNotNull())


def report_storage(manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per account with any listed file: counted video files, total bytes and GiB."""
    counted = ~F.col("hidden") & ext_rank(F.col("ext"), profile.id_exts).isNotNull()
    out = manifest.groupBy("account_id").agg(
        F.count_if(counted).alias("n_files"),
        F.coalesce(F.sum(F.when(counted, F.col("size_bytes"))), F.lit(0)).cast("long").alias("total_bytes"),
    )
    return out.select("account_id", "n_files", "total_bytes", to_gib(F.col("total_bytes")).alias("size_gib"))


def accounts_listed(archive_files: DataFrame) -> DataFrame:
    return archive_files.select("account_id").distinct()


def storage_by_extension(manifest: DataFrame) -> DataFrame:
    """Per account and extension: files, bytes and dot-files."""
    return manifest.groupBy("account_id", "ext").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.count_if(F.col("hidden")).alias("n_hidden"),
    )


def top_accounts_by_storage(storage: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the most counted bytes, ties to the smaller account_id."""
    top = storage.orderBy(F.col("total_bytes").desc(), F.col("account_id")).limit(k)
    w = Window.orderBy(F.col("total_bytes").desc(), F.col("account_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "total_bytes", "n_files")


def archive_growth_by_month(manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per account and month of modification: counted files, bytes and running total."""
    monthly = counted_files(manifest, profile).groupBy(
        "account_id", F.trunc(F.col("modified_at").cast("date"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").cast("long").alias("bytes"))
    w = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("account_id", "month", "n_files", "bytes", F.sum("bytes").over(w).cast("long").alias("cum_bytes"))


def partial_downloads(manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per account with unfinished downloads: how many and their bytes."""
    name = F.col("file_name")
    partial = F.lit(False)
    for suf in profile.partial_suffixes:
        partial = partial | name.endswith(suf)
    return manifest.where(partial).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_partial"), F.sum("size_bytes").cast("long").alias("partial_bytes")
    )


def approx_file_size_quantiles(manifest: DataFrame, profile: Profile = DEFAULT_PROFILE,
                               accuracy: int = 10000) -> DataFrame:
    """Per account, approximate 50th, 90th and 99th percentile of counted file sizes.

    percentile_approx returns actual sizes within 1/accuracy of the rank.
    """
    files = counted_files(manifest, profile)
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    out = files.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_files"), q.alias("q"))
    return out.select("account_id", "n_files", *[F.col("q")[i].cast("long").alias(n)
                                                   for i, n in enumerate(("p50", "p90", "p99"))])


# Ledger -----------------------------------------------------------------------------

def stale_ledger_entries(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Ledger entries whose file is not in the account's manifest."""
    return ledger.join(manifest.select("account_id", "file_name"), ["account_id", "file_name"], "left_anti").select(
        "account_id", "seq", "url", "file_name"
    )


def ledger_fanout(ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """URLs the ledger maps to two or more file names, with how many still exist."""
    present = manifest.select("account_id", "file_name", F.lit(True).alias("present"))
    per_file = ledger.groupBy("account_id", "url", "file_name").agg(F.count(F.lit(1)).alias("n"))
    tagged = per_file.join(present, ["account_id", "file_name"], "left")
    out = tagged.groupBy("account_id", "url").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("long").alias("n_lines"),
        F.count_if(F.coalesce("present", F.lit(False))).alias("n_existing"),
    )
    return out.where(F.col("n_files") >= 2)
