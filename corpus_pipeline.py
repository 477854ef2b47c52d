"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps
with all their columns; the last one returns packed pieces. `run` writes each
result to the shared folder and gives it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivist.llm import jobs
from archivist.llm.decontamination import leaks
from archivist.llm.exact_dedup import without_exact_duplicates
from archivist.llm.rows import stored
from archivist.llm.simhash import without_near_duplicates
from archivist.llm.toxicity import toxicity, train
from archivist.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; it learns from the labels of `data_dir`."""
    model = train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(toxicity(F.col("text"), model) < jobs.THRESHOLD)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set with equal texts up to white space."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates."""
    return without_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, verbatim or edited."""
    return docs.where(F.size(leaks(F.col("text"), spark.read.parquet(table_path(data_dir, "benchmark")))) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces, packed into sequences of 2,048 tokens."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole table `documents` of `data_dir`."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
