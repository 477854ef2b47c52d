"""Clusters, one-to-one assignment, ledger parsing and appends, and report laws."""

import random

from pyspark.sql import functions as F

from archivist.operators import graph, reports
from archivist.sources import ledger as ledger_src


def random_pairs(seed, n_items=40, n_files=30, n_edges=70):
    rnd = random.Random(seed)
    tiers = ["id", "ledger", "exact", "prefix", "truncated", "flexible"]
    out = set()
    for _ in range(n_edges):
        acc = rnd.randint(1, 2)
        out.add((acc, f"u{rnd.randint(0, n_items)}", f"f{rnd.randint(0, n_files)}.mp4", rnd.choice(tiers)))
    return sorted(out)


def brute_clusters(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, u, f, _ in pairs:
        parent[find(("f", a, f))] = find(("i", a, u))
    groups = {}
    for a, u, f, _ in pairs:
        for node in (("i", a, u), ("f", a, f)):
            groups.setdefault(find(node), set()).add(node)
    out = {}
    for nodes in groups.values():
        label = min(n[2] for n in nodes if n[0] == "i")
        ni = sum(1 for n in nodes if n[0] == "i")
        for n in nodes:
            out[(n[1], "item" if n[0] == "i" else "file", n[2])] = (label, ni, len(nodes) - ni)
    return out


def brute_assignment(pairs):
    order = {"id": 1, "ledger": 2, "exact": 3, "prefix": 4, "truncated": 5, "flexible": 6}
    best = {}
    for a, u, f, t in pairs:
        k = (order[t], a, u, f)
        best[(a, u, f)] = min(best.get((a, u, f), k), k)
    used_i, used_f, out = set(), set(), {}
    for t, a, u, f in sorted(best.values()):
        if (a, u) not in used_i and (a, f) not in used_f:
            used_i.add((a, u))
            used_f.add((a, f))
            out[(a, u)] = f
    return out


def test_clusters_and_assignment_equal_sequential_versions(spark):
    for seed in (1, 2):
        pairs = random_pairs(seed)
        df = spark.createDataFrame(pairs, "account_id long, url string, file_name string, tier string")
        got = {(r.account_id, r.kind, r.name): (r.cluster, r.n_items, r.n_files)
               for r in graph.match_clusters(df).collect()}
        assert got == brute_clusters(pairs)
        got = {(r.account_id, r.url): r.file_name for r in graph.one_to_one_assignment(df).collect()}
        assert got == brute_assignment(pairs)


def test_ledger_parse_and_idempotent_append(spark, scratch):
    # made-up ledger lines for the test
    lines = spark.createDataFrame(
        [(1, 1, "u|a|b.mp4"), (1, 2, "no pipe here"), (1, 3, "  v|c.mp4\r"), (1, 3, "  v|c.mp4\r"), (1, 4, "")],
        "account_id long, line_no long, line string")
    parsed = sorted((r.seq, r.url, r.file_name) for r in ledger_src.parse_ledger_lines(lines).collect())
    assert parsed == [(1, "u", "a|b.mp4"), (3, "v", "c.mp4")]
    path = f"{scratch}/ledger"
    ledger_src.write_ledger_table(ledger_src.parse_ledger_lines(lines), path)
    cand = spark.createDataFrame([(1, "u", "a.mp4"), (1, "u", "a.mp4")], "account_id long, url string, file_name string")
    assert ledger_src.append_ledger(spark, cand, path, f"{scratch}/s1").count() == 1
    assert ledger_src.append_ledger(spark, cand, path, f"{scratch}/s2").count() == 0
    more = spark.createDataFrame([(1, "u", "b.mp4")], "account_id long, url string, file_name string")
    assert ledger_src.append_ledger(spark, more, path, f"{scratch}/s3").count() == 1
    assert spark.read.parquet(path).where(F.col("url") == "u").count() == 3


def test_missing_ledger_file_is_empty(spark, scratch):
    assert ledger_src.read_ledger_text(spark, f"{scratch}/absent.txt", 1).count() == 0


def test_run_summary_law(spark):
    rows = [(1, 7, 1, "u1", None, True, True), (2, 7, 1, "u2", None, False, True),
            (3, 7, 1, "u3", None, True, False), (4, 7, 1, "u4", None, False, False),
            (4, 7, 1, "u4", None, False, False)]
    df = spark.createDataFrame(rows, "attempt_id long, run_id long, account_id long, url string, "
                                     "started_at timestamp_ntz, already boolean, ok boolean")
    r = reports.report_runs(df).first()
    assert (r.n_skipped, r.n_downloaded, r.n_failed, r.n_unknown, r.n_total) == (1, 1, 2, 0, 4)


def test_text_ledger_keeps_line_order(spark, scratch):
    # made-up ledger file for the test
    path = f"{scratch}/ledger.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("https://x.example/video/A|a.mp4\r\n# comment\n\nhttps://x.example/video/A|b|c.mp4\nbare-url\n")
    got = [(r.seq, r.url, r.file_name) for r in ledger_src.read_ledger_text(spark, path, 9).orderBy("seq").collect()]
    assert got == [(1, "https://x.example/video/A", "a.mp4"), (4, "https://x.example/video/A", "b|c.mp4")]
