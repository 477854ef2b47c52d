"""Toxicity classifier that is trained not to react to the mere mention of a group.

Features are the words of a text and their beginnings. Of those the ones that
differ most between the labels enter a logistic regression. In labelled
sentences that name a group, the name is swapped for another group's, and
training penalises any change of the score that the swap causes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivist.llm.rows import stored
from archivist.llm.samples import labelled_sample

#: Names of groups; within a set each name may be swapped for the next.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("gay", "straight", "lesbian", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("immigrant", "native", "refugee"), ("immigrants", "natives", "refugees"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
SWAPS = {name: group[(k + 1) % len(group)] for group in IDENTITY_TERMS for k, name in enumerate(group)}
SAMPLE_ROWS = 8000
HASH_BITS = 20
PREFIXES = range(3, 9)
MAX_FEATURES = 1000
#: Texts whose features are held as a table at once.
BLOCK_ROWS = 1000


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of a word: itself and its first three to eight letters."""
    names = [f"={word}"] + [word[:n] for n in PREFIXES if n <= len(word)]
    return tuple(crc32(n.encode()) >> (32 - HASH_BITS) for n in names)


def words(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def swapped_sentences(text: str | None) -> Iterator[tuple[set[str], set[str]]]:
    """Words of each sentence that names a group, before and after the swap."""
    for sentence in re.split(r"[.!?\n]+", text or ""):
        found = words(sentence)
        if not SWAPS.keys().isdisjoint(found):
            yield found, {SWAPS.get(w, w) for w in found}


@dataclass
class Model:
    """A weight for each chosen hashed feature."""

    features: Mapping[int, float]
    bias: float

    def scorer(self):
        """Function from text to probability; it remembers the features of words it has seen."""
        seen: dict[str, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            present: set[int] = set()
            for word in words(text):
                found = seen.get(word)
                if found is None:
                    if len(seen) > 1_000_000:
                        seen.clear()
                    found = seen[word] = tuple(f for f in word_features(word) if f in self.features)
                if found:
                    present.update(found)
            return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.features[f] for f in present), -30, 30))))

        return score


def _featurised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of each text, and of each sentence that names a group (label -1) before and after the swap."""
    pack = lambda found: np.array(sorted({f for w in found for f in word_features(w)}), np.int32)
    for batch in batches:
        rows = []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            rows.append((label, pack(words(text)), []))
            rows += [(-1, pack(before), pack(after)) for before, after in swapped_sentences(text)]
        types = pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=["label", "features", "swapped"])


def choose_features(found: DataFrame) -> list[int]:
    """The features whose share of texts differs most surely between the labels, at most `MAX_FEATURES`."""
    texts = found.where("label >= 0")
    yes, no = texts.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    yes, no = max(1, yes), max(1, no)
    counts = texts.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if(F.col("label") == 1).alias("yes"), F.count_if(F.col("label") == 0).alias("no"))
    share = (F.col("yes") + F.col("no") + 1) / (yes + no + 2)
    sure = F.abs(F.col("yes") / yes - F.col("no") / no) / F.sqrt(share * (1 - share) * (1 / yes + 1 / no))
    likely = counts.where((F.col("yes") + F.col("no") >= 4) & (share < 1)).select("feature", sure.alias("sure")).where("sure >= 4")
    return [r.feature for r in likely.orderBy(F.desc("sure"), "feature").limit(MAX_FEATURES).collect()]


def fit(chosen: Sequence[int], rows: Sequence[Sequence[int]], label: np.ndarray, before: Sequence[Sequence[int]], after: Sequence[Sequence[int]],
        ridge: float = 1.0, fairness: float = 10.0) -> Model:
    """Logistic regression by Newton steps; `fairness` weighs the squared change of the logit under a swap.

    Rows are the places in `chosen` of the features that a text has.
    """
    def blocks(sets: Sequence[Sequence[int]]) -> Iterator[tuple[slice, np.ndarray]]:
        """The table of the chosen features, a few rows at a time; its last column is 1."""
        for start in range(0, len(sets), BLOCK_ROWS):
            part = sets[start:start + BLOCK_ROWS]
            x = np.zeros((len(part), len(chosen) + 1))
            x[:, -1] = 1
            for k, found in enumerate(part):
                x[k, found] = 1
            yield slice(start, start + len(part)), x

    fixed = ridge * np.eye(len(chosen) + 1)
    for (_, x), (_, y) in zip(blocks(before), blocks(after)):
        fixed += fairness * (x - y).T @ (x - y)
    fixed[-1, -1] = 1e-6
    w = np.zeros(len(chosen) + 1)
    for _ in range(25):
        curve, slope = fixed.copy(), -fixed @ w
        for rows_of, x in blocks(rows):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve += (x * (p * (1 - p))[:, None]).T @ x
            slope += x.T @ (label[rows_of] - p)
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return Model(dict(zip(chosen, w[:-1].tolist())), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on up to `sample_rows` labelled documents; `labels` has doc_id and toxic, where null means unknown.

    Without labelled rows, or with one label only, every text gets about the
    same score.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    found = stored(sample.mapInArrow(_featurised, "label int, features array<int>, swapped array<int>"), "features")
    chosen = choose_features(found)
    # only the chosen features of each text go to the driver
    known = F.array(*[F.lit(f) for f in chosen]).cast("array<int>")
    number = {f: k for k, f in enumerate(chosen)}
    own = found.select("label", F.array_intersect("features", known), F.array_intersect("swapped", known)).collect()
    rows = sorted((label, [number[f] for f in before], [number[f] for f in after]) for label, before, after in own)
    texts, swaps = [r for r in rows if r[0] >= 0], [r for r in rows if r[0] < 0]
    return fit(chosen, [r[1] for r in texts], np.array([r[0] for r in texts], float), [r[1] for r in swaps], [r[2] for r in swaps])


def toxicity(text: Column, model: Model) -> Column:
    """Probability from 0 to 1 that a text is toxic; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return score(text)
