"""The text logs of the backup tool as one row per handled item: for most users the only record of their runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archivist.session import ensure_checkpoint_dir
from archivist.sources.ledger import numbered_lines

#: How the tool's messages begin: a run, an item that is skipped or visited, and how a visit ends.
#: Item messages follow the item's number, as in `[4/5] (3/20) `.
RUN_STARTS = "🚀 Starting download of "
ITEM_STARTS = {"skipped": "⏭️  SKIPPING - already downloaded: ", "visited": "Visiting "}
VISIT_ENDS = {
    "downloaded": "     ✅ New file downloaded: ",
    "in_progress": "     ⏳ Download may still be in progress...",
    "failed": "     ❌ Error",
}
_LINE = r"(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d),(\d{3}) - [A-Z]+ - (.*)$"
_ITEM = r"(?s)^\[4/5\] \(\d+/\d+\) (.*)$"

#: Lines of a file that are counted together, so that a long log takes many tasks.
BLOCK_LINES = 100_000


def _messages(lines: DataFrame) -> DataFrame:
    """The lines that tell of runs and items: path, line_no, logged_at, kind and value."""
    said, item = F.regexp_extract("line", _LINE, 3), F.regexp_extract("said", _ITEM, 1)
    time = F.concat_ws(".", F.regexp_extract("line", _LINE, 1), F.regexp_extract("line", _LINE, 2)).try_cast("timestamp_ntz")
    kinds = [("run", F.col("said"), RUN_STARTS), *[(k, F.col("item"), start) for k, start in ITEM_STARTS.items()],
             *[(k, F.col("said"), start) for k, start in VISIT_ENDS.items()]]
    kind = F.coalesce(*[F.when(text.startswith(start), F.struct(F.lit(name).alias("kind"), F.substr(text, F.lit(len(start) + 1)).alias("value")))
                        for name, text, start in kinds])
    found = lines.select("path", "line_no", time.alias("logged_at"), said.alias("said")).withColumn("item", item)
    return found.withColumn("found", kind).where("found is not null and logged_at is not null").select("path", "line_no", "logged_at", "found.*")


def _counted(rows: DataFrame, **flags: Column) -> DataFrame:
    """`rows` with the number of lines so far in their file for which each flag holds, summed up by blocks."""
    block = rows.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
    sums = block.groupBy("path", "block").agg(*[F.count_if(flag).alias(f"{name}_own") for name, flag in flags.items()])
    all_before = Window.partitionBy("path").orderBy("block")
    before = sums.select("path", "block", *[(F.sum(f"{n}_own").over(all_before) - F.col(f"{n}_own")).alias(f"{n}_before") for n in flags])
    so_far = Window.partitionBy("path", "block").orderBy("line_no")
    counted = block.select("*", *[F.count_if(flag).over(so_far).alias(f"{name}_here") for name, flag in flags.items()]).join(before, ["path", "block"])
    return counted.select(*rows.columns, *[(F.col(f"{n}_before") + F.col(f"{n}_here")).alias(n) for n in flags])


def read_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item that the logs `<account_id>.log` in `folder` tell of.

    Columns: account_id, run (from 1 in the log), idx and total (place in the
    run and its number of items), logged_at, outcome (skipped, downloaded,
    in_progress, failed, or unknown if the log says no more), url and
    file_name where they are logged. Other lines are passed over.
    """
    ensure_checkpoint_dir(spark)
    messages = _messages(numbered_lines(spark, folder))
    is_item = F.col("kind").isin(*ITEM_STARTS)
    counted = _counted(messages, run=F.col("kind") == "run", item=is_item)
    value_of = lambda *kinds: F.min_by("value", F.when(F.col("kind").isin(*kinds), F.col("line_no")))
    items = counted.groupBy("path", "run", "item").agg(
        F.min(F.when(is_item, F.col("logged_at"))).alias("logged_at"), F.collect_set("kind").alias("kinds"),
        value_of("visited").alias("url"), value_of("skipped", "downloaded").alias("file_name")).where("logged_at is not null")
    outcome = F.coalesce(*[F.when(F.array_contains("kinds", k), F.lit(k)) for k in ("skipped", *VISIT_ENDS)], F.lit("unknown"))
    run = Window.partitionBy("path", "run")
    return items.select(
        F.regexp_extract("path", r"([^/]*)\.log$", 1).cast("long").alias("account_id"), F.col("run").cast("int").alias("run"),
        F.row_number().over(run.orderBy("item")).cast("long").alias("idx"), F.count(F.lit(1)).over(run).alias("total"),
        "logged_at", outcome.alias("outcome"), "url", "file_name")
