"""Near-duplicates by SimHash: fingerprints that differ in a few bits are linked.

Fingerprints are cut into blocks of bits. If two differ in at most d bits, then
of d + 3 blocks at least three are equal, so joining on every choice of three
blocks finds all pairs. Rows with equal fingerprints count as one. Within a
key the rows are compared by Hamming distance, but only links that connect
something new leave the task: a group of near copies gives about as many
links as it has members, not one for each pair. A key with very many
fingerprints is cut into tiles, which different tasks compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivist.llm.rows import ROW, marked, marks, numbered, packed, stored
from archivist.operators.graph import connected_components

TILE = 4096
MATCHING_BLOCKS = 3


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of the text's word shingles, as a signed integer.

    A bit is set if it is set in over half of the shingles' hashes. A text of
    fewer words is one shingle; a null text or one without words has 0.
    """
    tokens = (text or "").encode().lower().split()  # bytes.lower changes A-Z only
    if not tokens:
        return 0
    joined, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens]) - 1
    width = min(shingle_words, len(tokens))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(tokens) - width + 1]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def block_keys(fp: Column, max_bits: int) -> Column:
    """Array of keys: each choice of three blocks, with the number of the choice."""
    blocks = max_bits + MATCHING_BLOCKS
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << b for k in chosen for b in range(cuts[k], cuts[k + 1])) for chosen in combinations(range(blocks), MATCHING_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(n).alias("choice"), fp.bitwiseAND(F.lit(m)).alias("bits")) for n, m in enumerate(signed)])


def _spanning(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of `group` just as all pairs within `max_bits` do."""
    left, links = np.arange(len(group)), []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            new = []
            for f in frontier:
                near = np.bitwise_count(group[left] ^ group[f]) <= max_bits
                links += [(group[f], group[x]) for x in left[near]]
                new.append(left[near])
                left = left[~near]
            frontier = np.concatenate(new)
    return links


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within the runs of equal keys; rows come sorted by key, and a run may cross batches."""
    def of(key: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        sizes = np.diff(np.append(starts, len(key)))
        pairs = starts[sizes == 2]  # most shared keys have two rows
        pairs = pairs[np.bitwise_count(fp[pairs] ^ fp[pairs + 1]) <= max_bits] if len(pairs) else pairs
        links = [np.stack([fp[pairs], fp[pairs + 1]], axis=1)]
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            links.append(np.array(_spanning(fp[s:s + n], max_bits), np.uint64).reshape(-1, 2))
        a, b = np.concatenate(links).view(np.int64).T
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    key, fp = np.zeros((0, 4), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        more = np.stack([batch.column(k).to_numpy() for k in ("choice", "bits", "i", "j")], axis=1)
        key, fp = np.concatenate([key, more]), np.concatenate([fp, batch.column("fp").to_numpy().view(np.uint64)])  # bitwise_count drops the sign
        changed = np.flatnonzero((key[1:] != key[:-1]).any(axis=1))
        if len(changed):
            cut = changed[-1] + 1
            yield of(key[:cut], fp[:cut])
            key, fp = key[cut:], fp[cut:]
    if len(fp):
        yield of(key, fp)


def links(distinct: DataFrame, max_bits: int, tile: int = TILE) -> DataFrame:
    """Links (a > b) among the distinct fingerprints `fp` that connect all pairs within `max_bits`."""
    keys = distinct.select("fp", F.inline(block_keys(F.col("fp"), max_bits)))
    large = keys.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile)
    large = stored(large.select("choice", "bits", F.ceil(F.col("n") / tile).alias("tiles")), "large_keys")
    tiled = keys.join(large, ["choice", "bits"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("tiles"))
    tiled = tiled.withColumn("own", own).select(
        "choice", "bits", "own", "fp", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    tiled = tiled.select(F.col("choice").cast("long").alias("choice"), "bits", F.least("own", "other").alias("i"),
                         F.greatest("own", "other").alias("j"), "fp")
    by = ["choice", "bits", "i", "j"]
    return tiled.repartition(*by).sortWithinPartitions(*by).mapInArrow(
        lambda batches: _links(batches, max_bits), "a long, b long").distinct()


def _components(rows: DataFrame, max_bits: int) -> DataFrame:
    """For each distinct fingerprint the smallest id that links reach from it: fp, component_id."""
    distinct = stored(rows.groupBy("fp").agg(F.min("id").alias("id")), "fingerprints")
    roots = connected_components(stored(links(distinct, max_bits), "links"), "a", "b")
    named = distinct.join(roots.select(F.col("node").alias("fp"), "component"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return stored(named.join(smallest, "component").select("fp", "component_id"), "components")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, fp, component_id.

    `component_id` is the smallest doc_id that links reach, itself included;
    texts without words share the fingerprint 0 and are linked like others. It
    is null only where no row of the component has an id.
    """
    rows = stored(docs.select(F.col("doc_id").alias("id"), fingerprints(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    return rows.join(_components(rows, max_bits), "fp").select(F.col("id").alias("doc_id"), "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of `docs` without all but the first row of each group of near-duplicates; needs text."""
    rows = numbered(packed(docs))
    found = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "row.text"), shingle_words, max_bits)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias(ROW))
    return marked(rows, marks(dropped), keep=False).select("row.*")
