"""A stored table with the facts of every captured page, so that reports don't parse pages again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivist.operators.pages import page_facts
from archivist.session import ensure_checkpoint_dir, run_dir
from archivist.streaming.jobs import drain, stream_table
from archivist.streaming.upsert import read_log, write_batch

FACTS = ("capture_id long, title string, is_error boolean, has_items boolean, signed_in boolean, login_wall boolean, has_download boolean, "
         "n_links long, n_item_links long, n_images long, n_items long")
#: Ids of up to so many pages, 8 MB, are sent to every task, so that the pages themselves stay where they are.
BROADCAST_IDS = 1_000_000


def _lacking(captures: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of `captures` whose id is not in `known`, each id once. Only ids are compared."""
    ids = captures.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n")).join(known, "capture_id", "left_anti").checkpoint(eager=True)
    if not ids.where("n > 1").isEmpty():
        captures = captures.dropDuplicates(["capture_id"])
    wanted = ids.select("capture_id")
    return captures.join(F.broadcast(wanted) if ids.count() <= BROADCAST_IDS else wanted, "capture_id", "left_semi")


def facts_batch(store: str):
    """foreachBatch body: parse the captures that the stored table lacks, and add their facts."""
    def run(batch: DataFrame, bid: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        known = read_log(batch.sparkSession, store, FACTS).where(F.col("batch_id") != bid).select("capture_id")
        write_batch(page_facts(_lacking(batch.select("capture_id", "url", "html"), known)), store, bid)
    return run


def stored_facts(spark: SparkSession, store: str) -> DataFrame:
    """The facts of all captures so far: one row each."""
    return read_log(spark, store, FACTS).drop("batch_id")


def extend_page_facts(captures: DataFrame, store: str, checkpoint: str) -> None:
    """Add the facts of all captures that have arrived in the stream `captures` since the last call."""
    drain(captures.writeStream.foreachBatch(facts_batch(store)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def build_page_facts(spark: SparkSession, base: str) -> DataFrame:
    """Read every capture once and return the stored table of page facts."""
    out = run_dir(spark, "page_facts")
    extend_page_facts(stream_table(spark, base, "captures"), f"{out}/facts", f"{out}/_checkpoint")
    return stored_facts(spark, f"{out}/facts")
