"""The corpus queries: each takes (spark, data_dir) and reads the tables there whole.

`documents` has doc_id and text, `labels` has doc_id, quality and toxic,
`benchmark` has item_id and text, `pages` has page_id, url and html.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivist.llm import decontamination, exact_dedup, language, main_text, packing, quality, sharding, simhash, toxicity, warc
from archivist.llm.rows import stored
from archivist.llm.samples import fold
from archivist.session import run_dir
from archivist.sources.tables import table_path

THRESHOLD = 0.3
SHARDS = 8
SEQUENCE_TOKENS = 2048
SEPARATOR = 0
SHINGLE_WORDS = 4
MAX_BITS = 4


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def tokenizer_file() -> str:
    """The packing tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every document the one that stays of all with an equal text, up to white space."""
    return exact_dedup.exact_duplicates(_read(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page into web archives, equal payloads once, and list the records read back."""
    archives = warc.write_archives(_read(spark, base, "pages"), run_dir(spark, "warc"))
    return warc.page_records(stored(warc.read_chunks(spark, archives, payload=False), "records"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and other parts."""
    pages = _read(spark, base, "pages")
    return main_text.extract_main_text(pages, main_text.train(pages))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, similarity, first_word, last_word."""
    found = decontamination.with_leaks(_read(spark, base, "documents").select("doc_id", "text"), _read(spark, base, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, from a model that saw no label of the held-out fold."""
    docs, held_out = _read(spark, base, "documents"), fold(F.col("doc_id"), 5) == 0
    model = quality.train(docs, _read(spark, base, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, from dictionaries without text of the held-out fold."""
    docs, held_out = _read(spark, base, "documents"), fold(F.col("doc_id"), 3) == 1
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin", "found.rejected")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_read(spark, base, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in eight contiguous shards of nearly equal bytes."""
    found = sharding.balanced_shards(_read(spark, base, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, from a model that saw no label of the held-out fold."""
    docs, held_out = _read(spark, base, "documents"), fold(F.col("doc_id"), 4) == 2
    model = toxicity.train(docs, _read(spark, base, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    return pack_documents(_read(spark, base, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of `docs` with a checksum of their tokens, packed."""
    pieces = packing.token_pieces(docs, tokenizer_file(), SEPARATOR, SEQUENCE_TOKENS)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)
