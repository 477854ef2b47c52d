"""Benchmark decontamination: find test items in training text, also edited or paraphrased ones.

One pass over the text, which doesn't shuffle it. Seeds join passages to items.
A three-word run of an item is a seed if few items have it. A run that many
items share is one only together with four rare words of the item nearby: a
passage of similarity s matches at least s of the item's words, so it can't miss
more than 1 - s of them, rare ones or not. So no edited copy is lost, and a
common phrase doesn't point to every item that has it. A count of shared words drops passages that can't
reach the wanted similarity, and the others are scored by Smith-Waterman
alignment over words, many pairs at a time.

In scripts that put no spaces between words, each character counts as a word.
An item of one or two words is a seed as a whole, so only exact copies of it
are found.

Tasks turn the items into blocks of bounded size in the shared folder. Workers
load one block at a time, so a larger benchmark takes more blocks, not more
memory, and no items pass through the driver.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivist.session import run_dir
from archivist.sources.files import new_file, store

SEED_WORDS = 3
#: A run that more items than this share is a seed only with so many rare words.
SHARED_ITEMS = 8
RARE_WORDS = 4
#: Thai, Lao, Burmese, Khmer and Tai letters, kana, bopomofo and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\ua9e0-\ua9ff\uaa60-\uaadf\u3005-\u3007\u3040-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|\w")
#: A block holds about so many items, or fewer if their texts have more bytes than this.
BLOCK_ITEMS = 20_000
BLOCK_BYTES = 32 << 20
#: Passages are aligned together as long as they have no more words than this, padding included.
ALIGNED_WORDS = 1 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
LEAKS = "array<struct<item_id: long, similarity: double, first_word: int, last_word: int>>"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class Items:
    """Benchmark items as word numbers, with the sorted keys of their runs as seeds."""

    def __init__(self, items: Sequence[tuple[int, str]], min_similarity: float):
        self.vocabulary: dict[str, int] = {}
        self.ids, self.texts = [], []
        for item_id, text in items:
            found = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            if found:
                self.ids.append(item_id)
                self.texts.append(np.array(found, np.int32))
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.run_sizes = sorted({SEED_WORDS, *(min(len(t), SEED_WORDS) for t in self.texts)})
        runs = [run_keys(t, min(len(t), SEED_WORDS)) for t in self.texts]
        key = np.concatenate([np.zeros(0, np.uint64), *(keys for _, keys in runs)])
        item = np.repeat(np.arange(len(runs)), [len(keys) for _, keys in runs])
        offset = np.concatenate([np.zeros(0, np.int64), *(places for places, _ in runs)])
        keys, where, found = np.unique(key, return_inverse=True, return_counts=True)
        self.shared = keys[found > SHARED_ITEMS]
        common = (found > SHARED_ITEMS)[where]
        rare = self._rarest(np.unique(item[common]), min_similarity)
        both = [(key[~common], item[~common], offset[~common])]
        for k in np.flatnonzero(common):
            words_of = rare[item[k]]
            both.append((with_word(key[k], words_of), np.full(len(words_of), item[k]), np.full(len(words_of), offset[k])))
        key, item, offset = map(np.concatenate, zip(*both))
        order = np.argsort(key, kind="stable")
        self.seed_key, self.seed_item, self.seed_offset = key[order], item[order], offset[order]
        #: how far from a run the passage of an item can go
        self.reach = max((len(self.texts[i]) + 3 * max(8, len(self.texts[i]) // 4) for i in rare), default=0)

    def _rarest(self, wanted: np.ndarray, min_similarity: float) -> dict[int, np.ndarray]:
        """For each item its rarest words: `RARE_WORDS` more than a passage of the least similarity may miss.

        `self.needed` is how many of these every such passage has: fewer in an
        item of few different words.
        """
        items_with = np.bincount(np.concatenate([np.zeros(0, np.int64), *map(np.unique, self.texts)]), minlength=len(self.vocabulary) + 1)
        self.needed, out = np.ones(len(self.texts), np.int64), {}
        for i in wanted.tolist():
            different = np.unique(self.texts[i])
            missed = len(self.texts[i]) - int(np.ceil(min_similarity * len(self.texts[i]) - 1e-9))
            out[i] = different[np.argsort(items_with[different], kind="stable")[:missed + RARE_WORDS]]
            self.needed[i] = max(1, len(out[i]) - missed)
        return out

    def numbers(self, text: str | None) -> np.ndarray:
        """The text's words by number; 0 for words that no item has."""
        found = words(text)
        return np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int32, len(found))


def run_keys(numbers: np.ndarray, size: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Places and 64-bit keys of the runs of `size` words, three at most, that are all known."""
    n = len(numbers) - size + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    known = numbers > 0
    places = np.flatnonzero(np.logical_and.reduce([known[k:k + n] for k in range(size)]))
    a, b, c = (numbers[places + k].astype(np.uint64) if k < size else np.uint64(0) for k in range(SEED_WORDS))
    return places, (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F) + c


def with_word(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of a run together with a word."""
    return (np.uint64(key) ^ (word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)


def _matches(items: Items, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a key, by its place in `keys`, and a seed with that key."""
    low, high = np.searchsorted(items.seed_key, keys), np.searchsorted(items.seed_key, keys, "right")
    hits = high - low
    return np.repeat(np.arange(len(keys)), hits), np.repeat(high - np.cumsum(hits), hits) + np.arange(hits.sum())


def _seed_hits(items: Items, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a text and the seeds found there."""
    places, keys = map(np.concatenate, zip(*(run_keys(numbers, size) for size in items.run_sizes)))
    at, seed = _matches(items, keys)
    found = [(places[at], seed)]
    if len(items.shared):
        for k in np.flatnonzero(items.shared[np.searchsorted(items.shared, keys) % len(items.shared)] == keys):
            near = np.unique(numbers[max(0, places[k] - items.reach):places[k] + items.reach + 1])
            _, seed = _matches(items, with_word(keys[k], near[near > 0]))
            _, first, words_met = np.unique(items.seed_item[seed] << 32 | items.seed_offset[seed], return_index=True, return_counts=True)
            seed = seed[first[words_met >= items.needed[items.seed_item[seed[first]]]]]
            found.append((np.full(len(seed), places[k]), seed))
    places, seeds = map(np.concatenate, zip(*found))
    return places, seeds


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment score of each pair, and where it ends in item and passage."""
    pairs, m, n = len(items), max(map(len, items)), max(map(len, passages))
    a, b = np.full((pairs, m), -1, np.int32), np.zeros((pairs, n), np.int32)
    for k, (x, y) in enumerate(zip(items, passages)):
        a[k, :len(x)], b[k, :len(y)] = x, y
    slope = GAP * np.arange(n + 1, dtype=np.int32)
    above = np.zeros((pairs, n + 1), np.int32)
    best, row, column = np.zeros(pairs, np.int32), np.zeros(pairs, np.int64), np.zeros(pairs, np.int64)
    for i in range(m):
        here = np.zeros_like(above)
        here[:, 1:] = above[:, :-1] + np.where(b == a[:, i:i + 1], MATCH, MISMATCH)
        np.maximum(here, above + GAP, out=here)
        np.maximum(here, 0, out=here)
        # a gap along the passage: the best earlier cell less the distance to it
        here = np.maximum.accumulate(here - slope, axis=1) + slope
        at = here.argmax(axis=1)
        top = here[np.arange(pairs), at]
        better = top > best
        best[better], row[better], column[better] = top[better], i, at[better] - 1
        above = here
    return best, row, column


def _candidates(items: Items, numbers: np.ndarray, min_similarity: float) -> list[tuple[int, int, int]]:
    """(item, first word, end) of the passages that a seed hit points to; hits on nearby diagonals share one.

    Each match takes a word of the passage that the item has too, so passages
    with fewer such words than the similarity needs matches are left out.
    """
    places, seed = _seed_hits(items, numbers)
    if not len(seed):
        return []
    item = items.seed_item[seed]
    size = items.sizes[item]
    step = np.maximum(8, size // 4)
    near = (places - items.seed_offset[seed]) // step * step
    found = set(zip(item.tolist(), np.maximum(0, near - step).tolist(), np.minimum(len(numbers), near + 2 * step + size).tolist()))
    shared, out = np.zeros(len(items.vocabulary) + 1, bool), []
    for i, start, end in sorted(found):
        text = items.texts[i]
        shared[text] = True
        if np.count_nonzero(shared[numbers[start:end]]) >= min_similarity * len(text):
            out.append((i, start, end))
        shared[text] = False
    return out


def leaks_in(items: Items, texts: Sequence[str | None], min_similarity: float, pairs: int = 1024) -> list[list[dict]]:
    """For each text the items found in it, each with its best passage."""
    numbers = [items.numbers(t) for t in texts]
    todo = [(len(items.texts[c[0]]), d, *c) for d, n in enumerate(numbers) for c in _candidates(items, n, min_similarity)]
    todo.sort()
    best: dict[tuple[int, int], tuple] = {}
    while todo:
        longest = max(end - start for *_, start, end in todo[:pairs])
        fit = max(1, min(pairs, ALIGNED_WORDS // longest))
        part, todo = todo[:fit], todo[fit:]
        wanted, passages = [items.texts[i] for _, _, i, _, _ in part], [numbers[d][s:e] for _, d, _, s, e in part]
        score, row, column = align(wanted, passages)
        for p in np.flatnonzero(score >= min_similarity * MATCH * np.array([x[0] for x in part])):
            size, d, i, s, _ = part[p]
            if (d, i) not in best or best[d, i][0] < score[p]:
                # the same alignment backwards finds where the passage begins
                _, _, back = align([wanted[p][row[p]::-1]], [passages[p][column[p]::-1]])
                end = s + int(column[p])
                best[d, i] = (int(score[p]), size, end - int(back[0]), end)
    out: list[list[dict]] = [[] for _ in texts]
    for (d, i), (score, size, first, last) in sorted(best.items()):
        out[d].append({"item_id": items.ids[i], "similarity": score / (MATCH * size), "first_word": first, "last_word": last})
    return out


def _store_blocks(benchmark: DataFrame, min_similarity: float, block_items: int) -> list[str]:
    """Write the items, prepared for the search, as one file a block; returns the paths."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    if not count:
        return []
    blocks = max(-(-count // block_items), -(-size // BLOCK_BYTES))
    folder = run_dir(benchmark.sparkSession, "benchmark_items")

    def write(block: pa.Table) -> pa.Table:
        name = f"block-{block.column('block')[0].as_py():06d}"
        rows = sorted(zip(block.column("item_id").to_pylist(), block.column("text").to_pylist()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        with new_file(folder, name) as out:
            out.write(pickle.dumps(vars(Items(rows, min_similarity))))
        return pa.table({"path": [f"{folder}/{name}"]})

    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    return sorted(r.path for r in dealt.groupBy("block").applyInArrow(write, "path string").collect())


def _load_block(path: str) -> Items:
    files, at = store(path)
    items = Items.__new__(Items)
    with files.open_input_stream(at) as source:
        vars(items).update(pickle.loads(source.read()))
    return items


def leaks(text: Column, benchmark: DataFrame, min_similarity: float = 0.5, block_items: int = BLOCK_ITEMS) -> Column:
    """The items of `benchmark` (item_id, text) found in `text`: an array of item_id, similarity, first_word, last_word.

    The similarity of an item is the alignment score of its best passage as a
    share of the score of the whole item word for word; `first_word` and
    `last_word` place the passage. Case, punctuation and white space don't
    count. Null or empty texts have no leaks. Items of one or two words are
    found wherever a text holds exactly these words.
    """
    paths = _store_blocks(benchmark, min_similarity, block_items)

    held: dict[str, Items] = {}

    def block(path: str) -> Items:
        if path not in held:
            held.clear()
            held[path] = _load_block(path)
        return held[path]

    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        found = [leaks_in(block(path), texts, min_similarity) for path in paths]
        return pd.Series([[leak for own in blocks for leak in own] for blocks in zip(*found)])

    return find(text) if paths else F.array().cast(LEAKS)


def with_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.5, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """`docs` with the column `leaks` of its `text`; a column of that name is replaced."""
    return docs.withColumn("leaks", leaks(F.col("text"), benchmark, min_similarity, block_items))
