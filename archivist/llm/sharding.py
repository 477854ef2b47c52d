"""Contiguous shards of nearly equal size, from prefix sums of the documents' bytes.

Documents are dealt to ranges of doc_id. The ranges' totals, one row each,
give every range its place in the whole; a running sum within each range does
the rest. So no task sees more than one range, and the cut needs no sort of
the whole table in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archivist.llm.rows import stored


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, size, text_crc32, shard, slot.

    `size` is the UTF-8 length of the text plus 1; a null text counts as
    empty. In the order of doc_id (nulls first), a document belongs to the
    shard in whose share of all bytes its middle falls, so shards differ by
    about one document. `slot` counts a shard's documents from 0. Rows that
    repeat an id keep apart.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    ranges = stored(sized.repartitionByRange("doc_id", "text_crc32").withColumn("part", F.spark_partition_id()), "ranges")

    # one row per range
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    places = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                           F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))

    within = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.withColumns({"end": F.sum("size").over(within), "nth": F.count(F.lit(1)).over(within)})
    middle = F.col("bytes_before") + F.col("end") - F.col("size") / 2
    cut = running.join(places, "part").select(
        "doc_id", "size", "text_crc32", F.floor(middle * shards / F.col("all_bytes")).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("nth") - 1).alias("nth"))
    cut = stored(cut, "shards")
    firsts = cut.groupBy("shard").agg(F.min("nth").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot"))
