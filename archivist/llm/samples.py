"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivist.llm.rows import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of up to `rows` documents with a non-null label, stored; chosen by a hash of doc_id."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label").repartition(16), "labelled")


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold from 0, by the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")
