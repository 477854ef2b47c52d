"""Backup decisions that follow both streams: items that runs hand in, and files that reach the archive.

A decision is the smallest of all matches between an item and a file, and
files never leave a listing stream. So a match found once stays valid, and a
batch only has to look at new pairs: its new items against all files seen so
far, and its new files against the items stored before. Each item keeps its
best match, its title and its first attempt; its page is parsed once, and only
if neither its ID nor the ledger proved it at the start.

Both inputs arrive as one stream. Two separate ones could each miss what the
other stores at the same moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivist.functions.columns import is_generic_title, item_id
from archivist.operators import matching
from archivist.operators.matching import ITEM
from archivist.plans.jobs import ledger_of, titles_for
from archivist.profile import DEFAULT_PROFILE
from archivist.session import ensure_checkpoint_dir, run_dir
from archivist.sources.manifest import load_archive_manifest, regular_files
from archivist.sources.tables import Tables
from archivist.streaming.jobs import drain, stream_table
from archivist.streaming.upsert import latest, read_log, write_batch

FILES = "account_id long, file_name string, stem string, ext string, hidden boolean"
ITEMS = ("account_id long, url string, item_id string, title string, first_attempt_id long, "
         "best struct<tier:int,a:long,b:int,file_name:string,status:string>")


def arrivals(attempts: DataFrame, listings: DataFrame) -> DataFrame:
    """One stream of both: rows with a `url` are items, rows with a `file_name` are files."""
    items = attempts.select("account_id", "url", "attempt_id", F.lit(None).cast("string").alias("file_name"))
    files = regular_files(listings).select("account_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("long").alias("attempt_id"), "file_name")
    return items.unionByName(files)


def _strongest(candidates: DataFrame) -> DataFrame:
    match = F.struct("tier", F.col("a").cast("long").alias("a"), "b", "file_name", "status")
    return candidates.groupBy(*ITEM).agg(F.min(match).alias("found"))


def _first_decisions(t: Tables, items: DataFrame, files: DataFrame, ledger: DataFrame) -> DataFrame:
    """The stored rows of new `items` (account_id, url, item_id, first_attempt_id)."""
    named = items.where(F.col("item_id") != "")
    proven = _strongest(matching.evidence_candidates(named, files, ledger)).checkpoint(eager=True)
    titled = titles_for(t)(named.join(proven, ITEM, "left_anti"))
    found = proven.unionByName(_strongest(matching.title_candidates(titled, files)))
    return items.join(titled, ITEM, "left").join(found, ITEM, "left").select(*ITEM, "item_id", "title", "first_attempt_id", F.col("found").alias("best"))


def _later_decisions(items: DataFrame, asked: DataFrame, files: DataFrame, ledger: DataFrame) -> DataFrame:
    """The stored `items` that new `files` match better, or that an earlier attempt in `asked` names."""
    named = items.where(F.col("item_id") != "")
    unproven = named.where(F.col("best").isNull() | (F.col("best.tier") > 2))
    found = _strongest(matching.evidence_candidates(named, files, ledger).unionByName(matching.title_candidates(unproven, files)))
    seen = asked.select(*ITEM, F.col("first_attempt_id").alias("asked_id"))
    better = F.col("found").isNotNull() & (F.col("best").isNull() | (F.col("found") < F.col("best")))
    return items.join(found, ITEM, "left").join(seen, ITEM, "left").where(better | (F.col("asked_id") < F.col("first_attempt_id"))).select(
        *ITEM, "item_id", "title", F.least("first_attempt_id", "asked_id").alias("first_attempt_id"),
        F.when(better, F.col("found")).otherwise(F.col("best")).alias("best"))


def recheck_batch(base: str, store: str):
    """foreachBatch body: store the batch's new files, and every item whose decision it makes or changes."""
    def run(batch: DataFrame, bid: int) -> None:
        spark, t = batch.sparkSession, Tables(batch.sparkSession, base)
        ensure_checkpoint_dir(spark)
        batch = batch.distinct().persist()
        accounts = batch.select("account_id").distinct()

        def before(name: str, keys: list[str], schema: str) -> DataFrame:
            # a replayed batch must not see what its first try stored
            rows = read_log(spark, f"{store}/{name}", schema).where(F.col("batch_id") < bid)
            return latest(rows.join(F.broadcast(accounts) if accounts.count() <= 10_000 else accounts, "account_id", "left_semi"), keys)

        name = ["account_id", "file_name"]
        files, items = before("files", name, FILES), before("items", ITEM, ITEMS)
        listed = batch.where("file_name is not null").select(*name, F.lit(None).cast("timestamp_ntz").alias("modified_at"),
                                                            F.lit(None).cast("long").alias("size_bytes"), F.lit(False).alias("is_dir"))
        new_files = load_archive_manifest(listed).drop("modified_at", "size_bytes").join(files, name, "left_anti").checkpoint(eager=True)
        asked = matching.distinct_items(batch.where("url is not null"))
        new_items = asked.join(items, ITEM, "left_anti").withColumn("item_id", item_id(F.col("url"))).checkpoint(eager=True)

        ledger = ledger_of(t).join(accounts, "account_id", "left_semi").checkpoint(eager=True)
        changed = _later_decisions(items, asked, new_files, ledger)
        if not new_items.isEmpty():
            known = files.select(*new_files.columns).unionByName(new_files).checkpoint(eager=True)
            changed = changed.unionByName(_first_decisions(t, new_items, known, ledger))
        write_batch(changed, f"{store}/items", bid)
        write_batch(new_files, f"{store}/files", bid)
        batch.unpersist()
    return run


def recheck_stream(arriving: DataFrame, base: str, store: str, checkpoint: str):
    """Start the job on the stream of `arrivals`; pages and ledgers are read from the tables in `base`."""
    return (arriving.writeStream.foreachBatch(recheck_batch(base, store)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_decisions(spark: SparkSession, store: str) -> DataFrame:
    """The decision on every item seen so far, with the statuses of `matching.reconcile`."""
    items = latest(read_log(spark, f"{store}/items", ITEMS), ITEM)
    title, best = F.col("title"), F.col("best")
    status = (
        F.when(F.col("item_id") == "", F.lit("no_id"))
        .when(F.col("best.tier") <= 2, F.col("best.status"))
        .when(title.isNull() | (title == ""), F.lit("no_title"))
        .when(is_generic_title(title, DEFAULT_PROFILE), F.lit("generic"))
        .otherwise(F.coalesce("best.status", F.lit("no_match")))
    )
    matched = best.isNotNull()
    return items.select(*ITEM, F.when(~F.coalesce(F.col("best.tier") <= 2, F.lit(False)), title).alias("title"), status.alias("status"),
                        matched.alias("matched"), F.col("best.file_name").alias("matched_file"), "first_attempt_id")


def stream_recheck_pending(spark: SparkSession, base: str) -> DataFrame:
    """Every item's decision after all attempts and all archive files have streamed in."""
    out = run_dir(spark, "stream_recheck_pending")
    arriving = arrivals(stream_table(spark, base, "fetch_attempts"), stream_table(spark, base, "archive_files"))
    drain(recheck_stream(arriving, base, f"{out}/store", f"{out}/_checkpoint"))
    return current_decisions(spark, f"{out}/store")
