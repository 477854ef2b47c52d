"""Incremental versions of the batch jobs, on Structured Streaming.

Sources are Parquet folders read with the declared schema; every job runs
with a checkpoint, so a stopped job restarts with the next unprocessed
files. Sinks are either Spark's file sink (exactly-once through its commit
log) or `foreachBatch` writes into a batch-partitioned log (see `upsert`),
which are idempotent when a batch is replayed. The `(spark, data_dir)`
functions at the end drain the stream with `availableNow` and return the
final table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from archivist.operators import downloads, matching, reports
from archivist.plans import jobs as batch_jobs
from archivist.profile import DEFAULT_PROFILE
from archivist.sources import captures as cap_src
from archivist.sources import ledger as ledger_src
from archivist.sources import manifest as man_src
from archivist.sources.tables import SCHEMAS, Tables, table_path
from archivist.session import run_dir
from archivist.streaming.upsert import read_latest, read_log, write_batch


def read_stream(spark: SparkSession, source: str, table: str, max_files: int = 1000) -> DataFrame:
    """Stream the Parquet files that `source` names with the schema of `table`, at most `max_files` per micro-batch."""
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files).parquet(source)


def stream_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Stream a raw table of the folder `base`, whether it is one file or a folder of files."""
    # a file source takes a single file only through a pattern
    return read_stream(spark, table_path(base, table)[:-1] + "[t]", table)


def drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Capture ingest ------------------------------------------------------------------------------

def ingest_stream(spark: SparkSession, source: DataFrame, table: str, quarantine: str, checkpoint: str):
    """Start the two file-sink queries that store accepted captures and the quarantine.

    Spark's file sink commits each micro-batch in its metadata log, so a
    restart from the checkpoint neither loses nor repeats a row. No watermark
    is used: late captures are stored like any other.
    """
    accepted, rejected = cap_src.split_captures(source)
    q1 = (cap_src.with_capture_date(accepted).writeStream.format("parquet")
          .option("checkpointLocation", f"{checkpoint}/accepted").partitionBy("capture_date")
          .trigger(availableNow=True).start(table))
    q2 = (rejected.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rejected")
          .trigger(availableNow=True).start(quarantine))
    return q1, q2


def stream_capture_ingest(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "stream_capture_ingest")
    src = stream_table(spark, base, "captures")
    for q in ingest_stream(spark, src, f"{out}/captures", f"{out}/quarantine", f"{out}/_checkpoints"):
        drain(q)
    return spark.read.schema(SCHEMAS["captures"]).parquet(f"{out}/captures").select(*cap_src.CAPTURE_COLUMNS)


# Run counters ------------------------------------------------------------------------------

RUN_COUNTERS = ("run_id long, account_id long, n_downloaded long, n_skipped long, n_failed long, n_unknown long, "
                "n_total long")


def run_counters_stream(attempts: DataFrame, out: str, checkpoint: str):
    """Live per-run outcome counters.

    Repeated attempt_ids are dropped by streaming deduplication (its state
    remembers every attempt_id seen, so copies in later batches count once);
    the counts are a streaming aggregation in update mode, and each batch's
    updated runs are upserted into the log.
    """
    a = reports.with_outcome(attempts.dropDuplicates(["attempt_id"]))
    o = F.col("outcome")
    counts = a.groupBy("run_id").agg(
        F.min("account_id").alias("account_id"),
        F.sum(F.when(o == "downloaded", 1).otherwise(0)).cast("long").alias("n_downloaded"),
        F.sum(F.when(o == "skipped", 1).otherwise(0)).cast("long").alias("n_skipped"),
        F.sum(F.when(o == "failed", 1).otherwise(0)).cast("long").alias("n_failed"),
        F.sum(F.when(o == "unknown", 1).otherwise(0)).cast("long").alias("n_unknown"),
        F.count(F.lit(1)).cast("long").alias("n_total"),
    )
    return (counts.writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: write_batch(df, out, bid))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_run_counters(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "stream_run_counters")
    drain(run_counters_stream(stream_table(spark, base, "fetch_attempts"),
                               f"{out}/counters", f"{out}/_checkpoint"))
    return read_latest(spark, f"{out}/counters", ["run_id"], RUN_COUNTERS)


# Scroll plateaus ---------------------------------------------------------------------------

PLATEAUS = "crawl_id long, stop_seq int"


def follow_polls(crawl: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a crawl's new readings to those in its state, and give the poll where its height has settled.

    Late readings can break a run of equal ones, so the state keeps all
    readings of the crawl: 12 bytes each.
    """
    heights = dict(zip(*state.get)) if state.exists else {}
    for batch in batches:
        heights |= zip(batch["poll_seq"].tolist(), batch["height"].tolist())
    order = sorted(heights)
    state.update((order, [heights[k] for k in order]))
    stop, unchanged = None, 0
    for last, now in zip(order, order[1:]):
        unchanged = unchanged + 1 if heights[now] == heights[last] else 0
        if unchanged == DEFAULT_PROFILE.patience:
            stop = now
            break
    yield pd.DataFrame({"crawl_id": [crawl[0]], "stop_seq": pd.array([stop], "Int32")})


def plateaus_stream(polls: DataFrame, out: str, checkpoint: str):
    """Start the job that keeps each crawl's plateau up to date. A batch reads only its own polls and their crawls' states."""
    found = polls.select("crawl_id", "poll_seq", "height").groupBy("crawl_id").applyInPandasWithState(
        follow_polls, PLATEAUS, "seqs array<int>, heights array<long>", "update", "NoTimeout")
    return (found.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, out, bid))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_scroll_plateaus(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "stream_scroll_plateaus")
    drain(plateaus_stream(stream_table(spark, base, "scroll_polls"), f"{out}/plateaus", f"{out}/_checkpoint"))
    return read_latest(spark, f"{out}/plateaus", ["crawl_id"], PLATEAUS)


# Reconcile by ID and ledger ----------------------------------------------------------------

RECONCILED = ("account_id long, url string, item_id string, title string, status string, matched boolean, "
              "matched_file string, first_attempt_id long")
DECISIONS = "account_id long, url string, item_id string, status string, matched_file string"


def reconcile_batch(base: str, out: str):
    """foreachBatch body: decide the batch's items against the archive and ledger as they stand now."""
    def run(batch: DataFrame, bid: int) -> None:
        t = Tables(batch.sparkSession, base)
        manifest = man_src.load_archive_manifest(t.archive_files)
        ledger = batch_jobs.ledger_of(t)
        decided = matching.reconcile_by_id_and_ledger(batch.select("account_id", "url"), manifest, ledger)
        write_batch(decided, out, bid)
    return run


def stream_reconcile_by_id_and_ledger(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "stream_reconcile")
    src = stream_table(spark, base, "fetch_attempts")
    q = (src.writeStream.foreachBatch(reconcile_batch(base, f"{out}/decisions"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    drain(q)
    return read_latest(spark, f"{out}/decisions", ["account_id", "url"], DECISIONS)


# Full reconciliation -------------------------------------------------------------------------

def full_reconcile_batch(base: str, out: str):
    """foreachBatch body: the full decision, titles included, for the batch's items."""
    def run(batch: DataFrame, bid: int) -> None:
        t = Tables(batch.sparkSession, base)
        write_batch(batch_jobs.reconciled(t, matching.distinct_items(batch)), out, bid)
    return run


def latest_decisions(spark: SparkSession, log: str) -> DataFrame:
    """Each item's latest decision, with the smallest attempt seen in any batch."""
    decided = read_log(spark, log, RECONCILED)
    values = ["title", "status", "matched", "matched_file"]
    latest = decided.groupBy("account_id", "url").agg(
        F.max_by(F.struct(*values), "batch_id").alias("v"), F.min("first_attempt_id").alias("first_attempt_id"))
    return latest.select("account_id", "url", "v.*", "first_attempt_id")


def stream_reconcile_items(spark: SparkSession, base: str) -> DataFrame:
    """The full reconciliation, kept up to date as runs hand in their attempts."""
    out = run_dir(spark, "stream_reconcile_items")
    q = (stream_table(spark, base, "fetch_attempts").writeStream.foreachBatch(full_reconcile_batch(base, f"{out}/decisions"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    drain(q)
    return latest_decisions(spark, f"{out}/decisions")


# Ledger updates ----------------------------------------------------------------------------

SNAPSHOTS = "attempt_id long, phase string, file_name string, size_bytes long"
CREDITS = "attempt_id long, account_id long, url string, file_name string"


def credits_batch(base: str, snaps_store: str, out: str):
    """foreachBatch body: keep the batch's snapshot rows, then re-credit the attempts it touched."""
    def run(batch: DataFrame, bid: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.select("attempt_id", "phase", "file_name", "size_bytes"), snaps_store, bid)
        touched = batch.select("attempt_id").distinct()
        seen = read_log(spark, snaps_store, SNAPSHOTS).join(touched, "attempt_id", "left_semi")
        first = downloads.new_files(seen).groupBy("attempt_id").agg(F.min("file_name").alias("file_name"))
        a = reports.unique_attempts(Tables(spark, base).fetch_attempts).select("attempt_id", "account_id", "url")
        write_batch(touched.join(first, "attempt_id", "left").join(a, "attempt_id"), out, bid)
    return run


def update_ledger(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Credit attempts as snapshot rows stream in; once drained, add the new pairs to the ledger below `out`.

    The job can be stopped at any point and run again with the same `out`.
    The ledger keeps the old entries and the added pairs in two parts, and
    the second is always written as a whole from all credits: an append that
    is repeated changes nothing. Returns the pairs added.
    """
    q = (stream_table(spark, base, "folder_snapshots").writeStream
         .foreachBatch(credits_batch(base, f"{out}/snapshots", f"{out}/credits"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    drain(q)
    credits = read_latest(spark, f"{out}/credits", ["attempt_id"], CREDITS).where(F.col("file_name").isNotNull())
    old, added = f"{out}/ledger/part=old", f"{out}/ledger/part=added"
    ledger_src.write_ledger_table(batch_jobs.ledger_of(Tables(spark, base)), old)
    entries = ledger_src.numbered_pairs(credits, spark.read.schema(ledger_src.LEDGER_SCHEMA).parquet(old))
    ledger_src.write_ledger_table(entries, added)
    return spark.read.schema(ledger_src.LEDGER_SCHEMA).parquet(added).select("account_id", "url", "file_name")


def stream_ledger_updates(spark: SparkSession, base: str) -> DataFrame:
    """The pairs that a ledger update from streamed folder snapshots adds."""
    return update_ledger(spark, base, run_dir(spark, "stream_ledger_updates"))


# Archive listings --------------------------------------------------------------------------

def merge_listings_stream(source: DataFrame, store: str, checkpoint: str):
    """Merge each arriving listing batch into the manifest store."""
    return (source.writeStream
            .foreachBatch(lambda df, bid: man_src.merge_listing(df.sparkSession, df, store, bid))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def merge_archive_listings(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "merge_archive_listings")
    src = stream_table(spark, base, "archive_files")
    drain(merge_listings_stream(src, f"{out}/manifest", f"{out}/_checkpoint"))
    return man_src.read_merged_manifest(spark, f"{out}/manifest").select(*man_src.MANIFEST_COLUMNS)
