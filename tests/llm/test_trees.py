"""The manifest and the conversation trie against plain Python, on small rows that are made up for the test."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from archivist.llm import merkle
from archivist.llm.prefix_trie import prefix_trie, turn_sequences


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            other = place ^ 1
            paths[k].append((place % 2 == 1, nodes[other] if other < len(nodes) else None))
            at[k] = place // 2
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 8])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BROADCAST_ROWS", 2)
    sizes = {None: 1, "a": 37, "b": 2, "z": 18, "é": 700}
    rows = [(f"{tree}{k:05d}", tree, k) for tree, n in sizes.items() for k in range(n)]
    rows[-1] = rows[-2]  # a repeated row
    # `rank` and `path` are also names that the operator uses
    docs = spark.createDataFrame(rows, "rank string, path string, n int").repartition(7)
    got = merkle.proofs(docs, F.col("path"), F.col("rank"), merkle.row_digest(F.col("rank"), F.col("path"), F.col("n")))
    got = got.withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).collect()

    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    trees = [plain_tree([leaf(r) for r in sorted(x for x in rows if x[1] == tree)]) for tree in sizes]
    root, above = plain_tree([subroot for subroot, _ in trees])
    expected = sorted((leaf(r), subroot, root, root, path + up) for tree, (subroot, paths), up in zip(sizes, trees, above)
                      for r, path in zip(sorted(x for x in rows if x[1] == tree), paths))
    key = lambda r: (r[0], str(r[4]))
    assert sorted(((r.leaf, r.subroot, r.root, r.folded, [tuple(s) for s in r.path]) for r in got), key=key) == sorted(expected, key=key)
    assert merkle.folded(F.lit("x"), F.array()) is not None
    assert merkle.proofs(docs.limit(0), F.col("path"), F.col("rank"), F.col("rank")).isEmpty()


def plain_trie(convs):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(x for x, _ in below) or 1, sum(y for _, y in below) + (len(members[node]) - 1) * words)
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]), *totals[n],
                   digest(",".join(map(str, sorted(ends[n]))))) for n in members)


def rows_of(nodes):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                   r.ends_sha256) for r in nodes.collect())


@pytest.mark.parametrize("limit", [40, 50_000])
def test_trie_equals_a_plain_one(spark, limit):
    opening = [("system", "be brief"), ("user", "hello  there"), ("assistant", "")]
    convs = {k: (opening * 3)[:k % 10] + [("user", f"turn {k % 7}")] * (k % 4) for k in range(0, 30_000, 97)}
    convs |= {-5: opening, 8_000_000_000: [("user", "a" * 5), ("use", "ra" + "a" * 4)], 50_001: opening * 40}
    turns = [(conv, t, *turn) for conv, all_turns in convs.items() for t, turn in enumerate(all_turns)]
    sequences = turn_sequences(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5))
    silent = spark.createDataFrame([(conv, []) for conv, t in convs.items() if not t], "conv_id long, turns array<struct<id:binary,words:long>>")
    assert rows_of(prefix_trie(sequences.unionByName(silent), limit)) == plain_trie(convs)


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, top int"
    rows = [(1, None, None, None, 1), (1, 2, "user", "b c", 1), (1, 2, "user", "b c", 1), (2, 0, "", "", 1), (None, 0, "x", "y", 1)]
    turns = spark.createDataFrame(rows, schema)
    nodes = {(r.depth, r.conv_id): r for r in prefix_trie(turn_sequences(turns)).collect()}
    assert set(nodes) == {(0, 1), (1, 1), (1, None), (2, 1), (3, 1)}
    assert nodes[0, 1].n_convs == 3 and nodes[1, 1].n_convs == 2 and nodes[3, 1].n_children == 0
    assert prefix_trie(turn_sequences(turns.limit(0))).isEmpty()
