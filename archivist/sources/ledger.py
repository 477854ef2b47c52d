"""The URL-to-file ledger: parsing raw lines and appending new pairs.

A ledger line is `url|file_name`, split at the first pipe, so file names may
hold further pipes. Lines without a pipe (blank lines, comments, bare URLs)
are not entries. Line order is kept as `seq`, since the earliest entry wins.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archivist.functions.columns import py_strip
from archivist.sources.files import write_texts

LEDGER_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("file_name", T.StringType()),
])


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Turn (account_id, line_no, line) rows into (account_id, seq, url, file_name) entries.

    Rows repeated with the same (account_id, line_no) are copies and count once.
    """
    text = py_strip(F.col("line"))
    return (
        lines.dropDuplicates(["account_id", "line_no"])
        .where(F.col("line").contains("|"))
        .select("account_id", F.col("line_no").alias("seq"), text.alias("text"))
        .select(
            "account_id",
            "seq",
            F.substring_index("text", "|", 1).alias("url"),
            F.expr("substring(text, instr(text, '|') + 1)").alias("file_name"),
        )
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files at `path`, numbered from 1 in each: path, line_no, line.

    Large files are read in splits. The rows of a split are in order, and the
    splits' line counts give each its place in the file. Lines end at a line
    feed, a carriage return or both. A missing path has no lines; any other
    failure is raised. Needs a checkpoint folder.
    """
    try:
        raw = spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, line_no long, line string")
    split = ["path", "block"]
    rows = raw.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")).checkpoint(eager=True)
    splits = rows.groupBy(*split).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block")) - F.col("n")
    return rows.join(splits.withColumn("before", before), split).select(
        "path", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "line")


def read_ledger_text(spark: SparkSession, path: str, account_id: int) -> DataFrame:
    """The entries of one account's ledger text file; a missing file is an empty ledger."""
    return parse_ledger_lines(numbered_lines(spark, path).select(F.lit(account_id).cast("long").alias("account_id"), "line_no", "line"))


def read_ledger_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of all accounts' ledger files in `folder`, as `write_ledger_texts` names them, in one read."""
    account = F.regexp_extract("path", r"([^/]*)\.txt$", 1).cast("long")
    return parse_ledger_lines(numbered_lines(spark, folder).select(account.alias("account_id"), "line_no", "line"))


def fits_a_line(url: Column, file_name: Column) -> Column:
    """Whether a ledger line gives back this entry: no line break, no pipe in the URL, no white space at the ends."""
    line = F.concat(url, F.lit("|"), file_name)
    return ~url.contains("|") & ~F.regexp_like(line, F.lit(r"[\r\n]")) & (py_strip(line) == line)


def write_ledger_texts(entries: DataFrame, folder: str, rejected: str) -> None:
    """Write each account's ledger as the text file `<account_id>.txt` that the backup tool reads.

    Lines go in the order of `seq`. Entries that no line can hold are stored as
    a table at `rejected`.
    """
    marked = entries.withColumn("fits", fits_a_line(F.col("url"), F.col("file_name")))
    marked.where("not fits").drop("fits").write.mode("overwrite").parquet(rejected)

    line = F.when(F.col("fits"), F.concat("url", F.lit("|"), "file_name"))
    write_texts(marked.select(F.concat("account_id", F.lit(".txt")).alias("name"), F.col("seq").alias("place"), line.alias("line")), folder)


def write_ledger_table(entries: DataFrame, path: str) -> None:
    """Store parsed entries as a Parquet table.

    The table is not partitioned by account: with millions of accounts that
    would be millions of folders of tiny files. Readers filter on account_id,
    which Parquet statistics prune.
    """
    entries.write.mode("overwrite").parquet(path)


def new_pairs(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct (account_id, url, file_name) candidates that the ledger does not hold yet."""
    keys = ["account_id", "url", "file_name"]
    return candidates.select(*keys).distinct().join(ledger.select(*keys), keys, "left_anti")


def numbered_pairs(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """The pairs not yet in `ledger`, as entries that follow each account's last one.

    Sequence numbers go in (url, file_name) order and with gaps: the rows are
    sorted in ranges, so a large account takes many tasks.
    """
    last = ledger.groupBy("account_id").agg(F.max("seq").alias("last_seq"))
    order = ["account_id", "url", "file_name"]
    return (
        new_pairs(candidates, ledger).join(last, "account_id", "left")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select(
            "account_id",
            (F.coalesce("last_seq", F.lit(0)) + 1 + F.monotonically_increasing_id()).alias("seq"),
            "url",
            "file_name",
        )
    )


def append_ledger(spark: SparkSession, candidates: DataFrame, ledger_path: str, staging: str) -> DataFrame:
    """Append the pairs not yet in the ledger table at `ledger_path`; returns the appended rows.

    The new rows are written to `staging` before the append, so the job never
    reads the table it is writing.
    """
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
        ledger.columns
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    numbered_pairs(candidates, ledger).write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(LEDGER_SCHEMA).parquet(staging)
    staged.write.mode("append").parquet(ledger_path)
    return staged
