"""Row numbers that survive recomputation, and exact bitmaps that pick rows by number.

Document ids may repeat or be null, so operators that drop rows tell them
apart by a row number. The number is stored with the rows before anything
depends on it; a lost executor then reads the same numbers again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivist.session import run_dir

ROW = "_row"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a new table in the shared folder and read it back: a lineage cut with known size."""
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame) -> DataFrame:
    """`df` with all its columns in the struct `row`, so that no name of theirs meets one used here."""
    return df.select(F.struct("*").alias("row"))


def numbered(df: DataFrame) -> DataFrame:
    """The rows of `df`, stored, with a unique long in the column `_row`."""
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def marks(rows: DataFrame) -> DataFrame:
    """One bitmap for each run of 32,768 row numbers that holds any row of `rows`, stored.

    A bit for each row is 1/64 of a list of row numbers, so Spark can
    broadcast the marks of tens of millions of rows under its usual limit,
    and shuffles both sides beyond it.
    """
    maps = rows.groupBy(F.bitmap_bucket_number(ROW).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(ROW)).alias("bits"))
    return stored(maps, "marks")


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0, F.lit(False))


def marked(df: DataFrame, maps: DataFrame, keep: bool = True) -> DataFrame:
    """The rows of `df` whose number is marked, or with `keep=False` those whose number is not."""
    names = df.columns
    maps = maps.select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"))
    joined = df.join(maps, F.bitmap_bucket_number(df[ROW]) == F.col("_bucket"), "inner" if keep else "left")
    hit = _is_set(F.col("_bits"), F.bitmap_bit_position(ROW))
    return joined.where(hit if keep else ~hit).select(*[F.col(f"`{c}`") for c in names])
