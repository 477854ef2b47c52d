"""Exact duplicates by a distributed radix partition on the bytes of the text.

Texts are compared in a length-prefixed form: the first digit is the byte
length and the first bytes, each later digit is the next and longer run of
bytes. Every round splits the groups that are still open by their next digit.
A group of one row is done, and so is a group whose texts have ended: its
rows are equal byte for byte, so no digest decides equality.

Only rows that share a digit with another row are carried to the next round,
and digits grow sixteenfold, so few rounds read even very long texts. Large
groups of copies shrink to one row a task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivist.llm.rows import ROW, marked, marks, numbered, packed, stored

FIRST_DIGIT = 64
GROWTH = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    # single spaces stay as they are, so the pattern need not match them
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def _split(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Groups of two rows or more by `keys`: the smallest row number names the group."""
    return rows.groupBy(*keys).agg(F.min(ROW).alias("_next"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")


def equal_text_groups(rows: DataFrame, text: Column) -> DataFrame:
    """(`_row`, `_group`) of every row whose `text` another row has too.

    `rows` must come from `numbered`, and `text` must not be null. Texts of
    any length, empty ones included, are compared whole.
    """
    body = text.cast("binary")
    heads = rows.select(ROW, body.alias("_body")).select(
        ROW, F.octet_length("_body").alias("_size"), F.substring("_body", 1, FIRST_DIGIT).alias("_digit"))
    heads = stored(heads, "radix")
    shared = heads.join(_split(heads, ["_size", "_digit"]), ["_size", "_digit"])
    shared = stored(shared.select(ROW, "_size", F.col("_next").alias("_group")), "radix")
    done = shared.where(F.col("_size") <= FIRST_DIGIT).select(ROW, "_group")
    longer = marked(rows, marks(shared.where(F.col("_size") > FIRST_DIGIT)))
    # the next digit takes in the first one, so the length alone names these groups
    still_open = stored(longer.select(ROW, F.octet_length(text).cast("long").alias("_group"), body.alias("_rest")), "radix")
    width = FIRST_DIGIT
    while not still_open.isEmpty():
        width *= GROWTH
        cut = still_open.withColumn("_digit", F.substring("_rest", 1, width))
        split = cut.join(_split(cut, ["_group", "_digit"]), ["_group", "_digit"])
        split = stored(split.select(ROW, F.col("_next").alias("_group"),
                                    F.substring("_rest", width + 1, 2**31 - 1).alias("_rest")), "radix")
        ended = F.octet_length("_rest") == 0
        done = done.unionByName(split.where(ended).select(ROW, "_group"))
        still_open = split.where(~ended)
    return done


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id stays; a null id comes
    after all others, and of rows that repeat an id one stays. Null and empty
    texts are equal. Other columns of `docs` are ignored.
    """
    rows = numbered(docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("text")))
    digests = rows.select(ROW, "doc_id", F.sha2("text", 256).alias("text_sha256"))
    return _verdicts(rows, F.col("text"), digests).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _verdicts(rows: DataFrame, text: Column, facts: DataFrame) -> DataFrame:
    """`facts`, which has a line for each of `rows`, with keep_id, group_size and kept."""
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(ROW).alias("row"))
    members = equal_text_groups(rows, text).join(facts.select(ROW, "doc_id"), ROW)
    members = stored(members.select(ROW, "_group", first.alias("_first")), "radix")
    stays = members.groupBy("_group").agg(F.min("_first").alias("_stays"), F.count(F.lit(1)).alias("_size"))
    named = members.join(stays, "_group").select(ROW, "_stays", "_size")
    alone = F.col("_size").isNull()
    return facts.join(named, ROW, "left").select(
        *facts.columns,
        F.when(alone, F.col("doc_id")).otherwise(F.col("_stays.id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_stays.row") == F.col(ROW))).alias("kept"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with all their columns; needs doc_id and text."""
    rows = numbered(packed(docs))
    verdicts = _verdicts(rows, normalised(F.col("row.text")), rows.select(ROW, "row.doc_id"))
    return marked(rows, marks(verdicts.where("not kept")), keep=False).select("row.*")
