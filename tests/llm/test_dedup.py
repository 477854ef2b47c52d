"""Exact and near-duplicates against brute force, on small rows that are made up for the test."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from archivist.llm import simhash
from archivist.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from archivist.llm.rows import ROW, marked, marks, numbered

DOCS = "doc_id long, text string, kept string"
LONG = "word " * 30_000
ROWS = [(5, "a  b", "x"), (3, "a\tb", "y"), (9, "a b", None), (1, None, "z"), (2, "", "z"), (7, " ", "z"), (8, "c", "z"),
        (10, LONG + "x", "z"), (11, LONG + "y", "z"), (12, LONG + "x", "z"), (13, "é" * 40, "z"), (14, "é" * 40, "z"),
        (None, "a b", "z"), (20, "same", "z"), (20, "same", "z"), (21, "p" * 64, "z"), (22, "p" * 64, "z"), (23, "p" * 65, "z")]


def test_marks_pick_rows_exactly(spark):
    rows = numbered(spark.range(0, 100_000, numPartitions=3))
    maps = marks(rows.where("id % 7 = 0"))
    assert marked(rows, maps).where("id % 7 != 0").isEmpty() and marked(rows, maps).count() == 14286
    assert marked(rows, maps, keep=False).count() == 100_000 - 14286
    assert marked(rows, maps).columns == ["id", ROW]


def test_exact_duplicates(spark):
    got = exact_duplicates(spark.createDataFrame(ROWS, DOCS).repartition(5)).collect()
    assert len(got) == len(ROWS)
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = sorted((str(i), min(x for x in ids if x is not None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                      for text, ids in groups.items() for i in ids)
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    got = without_exact_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [1, 3, 7, 8, 10, 11, 13, 20, 21, 23]


def test_columns_with_the_names_that_dedup_uses(spark):
    docs = spark.createDataFrame(ROWS, DOCS).selectExpr("*", "doc_id AS _row", "text AS _bits", "kept AS _bucket", "kept AS row", "doc_id AS leaks")
    for kept in (without_exact_duplicates(docs), simhash.without_near_duplicates(docs)):
        assert kept.columns == docs.columns
        assert all(r._row == r.leaks == r.doc_id and r._bits == r.text and r._bucket == r.row == r.kept for r in kept.collect())


def plain_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "A b\tC", "É a É a É a", "x y z w " * 50, "a b c d e f"])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 4) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("tile", [4, 4096])
def test_links_connect_what_all_pairs_connect(spark, tile):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 64, 12, np.uint64, endpoint=False)
    noise = [np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 5)).astype(np.uint64)) for _ in range(400)]
    values = np.unique(np.array([centres[k % 12] ^ n for k, n in enumerate(noise)], np.uint64))
    distinct = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    links = simhash.links(distinct, 4, tile).collect()

    def parts(pairs):
        root = {int(v): int(v) for v in values}
        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            root[find(a % (1 << 64))] = find(b % (1 << 64))
        return sorted(sorted(v for v in root if find(v) == r) for r in {find(v) for v in root})

    near = [(int(a), int(b)) for k, a in enumerate(values) for b in values[k + 1:] if (int(a) ^ int(b)).bit_count() <= 4]
    assert parts([(r.a, r.b) for r in links]) == parts(near)
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 4 for r in links)


def test_near_duplicates_and_what_stays(spark):
    base = " ".join(f"w{k}" for k in range(3000))
    rows = [(4, base, "a"), (2, base + " end", "b"), (3, "other text of its own here", "c"), (7, None, "d"), (6, "", "e"), (None, "lone words that stand alone", "f")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == {4: 2, 2: 2, 3: 3, 7: 6, 6: 6, None: None}
    assert simhash.without_near_duplicates(docs).count() == 4
    empty = docs.limit(0)
    assert simhash.near_duplicates(empty).isEmpty() and exact_duplicates(empty).isEmpty()
    assert without_exact_duplicates(empty).isEmpty() and simhash.without_near_duplicates(empty).isEmpty()
