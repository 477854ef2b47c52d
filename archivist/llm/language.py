"""Language identification by compression: the language whose dictionary packs a text smallest wins.

Each language has a raw-content dictionary of sample text for zstandard. A
text is compressed in windows, so that also deep in a long text the matches
come from the dictionary and not from the text itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import regex
import zstandard as zstd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLES = 200
SAMPLE_CHARS = 1000
WINDOW = 4000
LEVEL = 3
MIN_MARGIN = 0.05
PREDICTION = "lang string, score double, margin double, rejected boolean"


def letters(text: str | None) -> str:
    """Lower-case words of letters only, with a space around each."""
    return " " + " ".join(regex.findall(r"\p{L}+", (text or "").lower())) + " "


def learn_dictionaries(docs: DataFrame, samples: int = SAMPLES, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary for each non-null `lang` of `docs` (doc_id, text, lang).

    For each language `samples` documents, chosen by a hash of doc_id, give a
    passage of at most `sample_chars` characters from their middle. That
    bounds what the driver holds at 200,000 characters a language.
    """
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = docs.where("lang is not null").select("doc_id", "lang").withColumn("n", F.row_number().over(pick)).where(F.col("n") <= samples)
    middle = F.greatest(F.lit(1), ((F.length("text") - sample_chars) / 2).cast("int"))
    texts = docs.where("lang is not null and text is not null").select("doc_id", "lang", F.substring("text", middle, F.lit(sample_chars)).alias("text"))
    found = defaultdict(list)
    # at most `samples` short rows for each language
    for row in texts.join(F.broadcast(picked.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).orderBy("doc_id").collect():
        found[row["lang"]].append(letters(row["text"]))
    return {lang: "".join(parts).encode() for lang, parts in sorted(found.items()) if "".join(parts).strip()}


def language(text: Column, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """Struct of lang, score, margin and rejected for each text.

    `margin` is how much larger the second smallest size is, as a share of it.
    A prediction with a margin under `min_margin` is `rejected`: the text is
    too short or too mixed to tell, and `lang` is only the best guess. `score`
    is the probability of the language if each size is a code length. A null
    text or one without a letter is `und` with score 0 and margin 0, and so is
    every text if there is no dictionary; these are rejected too.
    """
    names = list(dictionaries)
    contents = list(dictionaries.values())

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packers = []
        for content in contents:
            own = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=LEVEL)
            packers.append(zstd.ZstdCompressor(dict_data=own, write_content_size=False, write_dict_id=False))
        for texts in batches:
            out = []
            for text in texts:
                plain = letters(text)
                if plain.isspace() or not packers:
                    out.append((UNKNOWN, 0.0, 0.0, True))
                    continue
                parts = [plain[k:k + WINDOW].encode() for k in range(0, len(plain), WINDOW)]
                sizes = np.array([sum(len(p.compress(part)) for part in parts) for p in packers], float)
                best = int(sizes.argmin())
                rest = np.delete(sizes, best)
                likely = 1 / np.exp2(8 * (sizes[best] - sizes)).sum()
                margin = float(1 - sizes[best] / rest.min()) if len(rest) else 1.0
                out.append((names[best], float(likely), margin, margin < min_margin))
            yield pd.DataFrame(out, columns=["lang", "score", "margin", "rejected"])

    return predict(text)
