"""The video catalogue as CSV files that give back exactly the values written.

Every text is quoted, so commas, quotes, line breaks and outer white space
stay. `\\N` stands for null, which keeps it apart from an empty text; a text
that looks like that mark gets one more backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {
    "header": True, "quoteAll": True, "escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n",
    "nullValue": "\\N", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FILE_ROWS = 1_000_000


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else f.name for f in df.schema])


def _protect(text: Column) -> Column:
    return F.regexp_replace(text, r"\A(\\+N)\z", r"\\$1")


def _restore(text: Column) -> Column:
    return F.regexp_replace(text, r"\A\\(\\+N)\z", "$1")


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write `catalog` to a new folder of UTF-8 CSV files, each with a header line.

    A reader takes a file with line breaks inside texts as a whole, so files
    hold at most a million rows.
    """
    _texts(catalog, _protect).write.options(maxRecordsPerFile=FILE_ROWS, **FORMAT).csv(path)


def read_catalog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The catalogue at `path`, as it was before it was written."""
    return _texts(spark.read.schema(schema).options(multiLine=True, **FORMAT).csv(path), _restore)
