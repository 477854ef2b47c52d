"""Spellings of a name that people take for the same, in one form."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column) -> Column:
    """`text` in lower case, composed Unicode form and with single inner spaces; `/` counts as `_`.

    Spark has no function for Unicode forms, so this runs in Python, a batch
    at a time. Null stays null.
    """
    @F.pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            if t is None:
                return None
            t = unicodedata.normalize("NFC", t.lower().replace("ς", "σ"))
            return re.sub(r"\s+", " ", t.replace("/", "_")).strip()

        return texts.map(one)

    return fold(text)
