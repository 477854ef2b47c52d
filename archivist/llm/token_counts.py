"""Token counts of the documents in flat token files that have no index.

A file is a plain array of token identifiers in which a separator ends each
document. Tasks search fixed-size blocks for separators with one vectorised
comparison. A document may begin in an earlier block, so a prefix scan over
the blocks' summaries gives each block the number of documents and the last
separator before it. The scan handles one row a block, never the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archivist.sources.files import store
from archivist.llm.rows import stored

BLOCK_TOKENS = 1 << 23
MAX_TASKS = 20_000
_ENDS = "path string, block long, place long, start long, end long"


def _separators(batches: Iterator[pa.RecordBatch], separator: int, dtype: str, block_tokens: int) -> Iterator[pa.RecordBatch]:
    width = np.dtype(dtype).itemsize
    for batch in batches:
        for row in batch.to_pylist():
            files, path = store(row["path"])
            with files.open_input_file(path) as source:
                tokens = np.frombuffer(source.read_at(block_tokens * width, row["block"] * block_tokens * width), dtype)
            ends = np.flatnonzero(tokens == separator) + 1 + row["block"] * block_tokens
            n = len(ends)
            starts = np.concatenate([[0], ends[:-1]]) if n else ends
            yield pa.RecordBatch.from_arrays([
                pa.array([row["path"]] * n, pa.string()), pa.array(np.full(n, row["block"]), pa.int64()),
                pa.array(np.arange(n), pa.int64()), pa.array(starts, pa.int64(), mask=np.arange(n) == 0),
                pa.array(ends, pa.int64())], names=["path", "block", "place", "start", "end"])


def token_counts(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: path, document (0, 1, ... in its file), start, n_tokens, ended.

    `start` counts tokens from the start of the file; `n_tokens` leaves out
    the separator, so two separators in a row hold an empty document. Tokens
    after the last separator are a document with `ended` false. Empty files
    give no rows. `dtype` is the numpy type of an identifier.
    """
    width = np.dtype(dtype).itemsize
    files = stored(spark.read.format("binaryFile").load(folder).select(
        "path", F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0"), "token_files")
    last = F.floor((F.col("tokens") - 1) / block_tokens)
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    tasks = min(max(blocks.count(), 1), MAX_TASKS)
    ends = stored(blocks.repartition(tasks).mapInArrow(
        lambda batches: _separators(batches, separator, dtype, block_tokens), _ENDS), "token_ends")

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("carry"))
    closed = ends.join(carried, ["path", "block"]).select(
        "path", (F.col("documents") + F.col("place")).alias("document"),
        F.coalesce("start", "carry").alias("start"), "end", F.lit(True).alias("ended"))
    tails = files.join(ends.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("last")), "path", "left")
    start = F.coalesce("last", F.lit(0))
    unfinished = tails.where(start < F.col("tokens")).select(
        "path", F.coalesce("n", F.lit(0)).alias("document"), start.alias("start"), (F.col("tokens") + 1).alias("end"),
        F.lit(False).alias("ended"))
    return closed.unionByName(unfinished).select(
        "path", "document", "start", (F.col("end") - F.col("start") - 1).alias("n_tokens"), "ended")
