"""Ledger text files, renames, site history, interrupted runs and rule reliability against plain Python, on made-up rows."""

import math
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

from archivist.operators import matching, reports
from archivist.sources import ledger
from archivist.sources.tables import SCHEMAS

DAY = datetime(2025, 1, 1)


def plain_entries(path):
    """A ledger file read line by line, as the backup tool reads it."""
    with open(path, encoding="utf-8") as file:
        return [(n, *line.strip().split("|", 1)) for n, line in enumerate(file, 1) if "|" in line]


def test_ledger_files_of_several_splits(spark, scratch):
    rng, folder = random.Random(2), f"{scratch}/ledgers"
    os.makedirs(folder)
    for account in (3, 44):
        with open(f"{folder}/{account}.txt", "w", encoding="utf-8", newline="") as out:
            for k in range(4000):
                out.write(rng.choice((f"https://é.example/{k}|file {k}.mp4", f" u{k}|a|b ", "# comment", "")) + rng.choice(("\n", "\r\n", "\r")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = ledger.read_ledger_texts(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for account in (3, 44):
        mine = sorted((r.seq, r.url, r.file_name) for r in got if r.account_id == account)
        assert mine == plain_entries(f"{folder}/{account}.txt")


def test_ledger_files_hold_what_a_line_can(spark, scratch):
    pairs = [("u", "a.mp4"), ("", "x"), ("u|v", "a.mp4"), ("u", "a|b.mp4"), ("u", "a\nb"), ("u", "a\rb"), ("u", "end "), (" u", "a"), ("u", " "), ("u", ""), ("ü", " x")]
    rows = [(account, seq, *pair) for account in (1, 2) for seq, pair in enumerate(pairs, 5)] + [(3, 1, "u", "bad ")]
    ledger.write_ledger_texts(spark.createDataFrame(rows, ledger.LEDGER_SCHEMA), f"file:{scratch}/ledgers", f"{scratch}/rejected")
    got = sorted(map(tuple, ledger.read_ledger_texts(spark, f"{scratch}/ledgers").collect()))
    kept = [("u", "a.mp4"), ("", "x"), ("u", "a|b.mp4"), ("u", ""), ("ü", " x")]
    assert got == [(account, n, *pair) for account in (1, 2) for n, pair in enumerate(kept, 1)]
    assert plain_entries(f"{scratch}/ledgers/1.txt") == [(n, *pair) for n, pair in enumerate(kept, 1)]
    assert os.path.getsize(f"{scratch}/ledgers/3.txt") == 0 and spark.read.parquet(f"{scratch}/rejected").count() == 13


def test_items_of_interrupted_runs(spark):
    hour = lambda h: DAY + timedelta(hours=h)
    attempts = [(1, 10, 1, "a", hour(5), False, True), (2, 10, 1, "a", hour(6), False, None), (3, 10, 1, "b", hour(6), False, False), (3, 10, 1, "b", hour(6), False, False),
                (4, 10, 1, "c", hour(7), False, True), (5, 11, 1, "a", hour(8), False, True), (6, 12, 2, "z", hour(1), False, None)]
    listed = [(100, 1, hour(1), "old", 1), (101, 1, hour(5), "d", 2), (101, 1, hour(5), "a", 1), (102, 1, hour(6), "late", 1), (103, 2, hour(2), "late", 1)]
    got = reports.items_of_interrupted_runs(spark.createDataFrame(attempts, SCHEMAS["fetch_attempts"]), spark.createDataFrame(
        listed, "capture_id long, account_id long, captured_at timestamp_ntz, url string, seq long")).collect()
    assert sorted((r.run_id, r.url, r.attempt_id or 0, r.seq or 0, r.reason) for r in got) == [
        (10, "a", 1, 1, "unfinished"), (10, "b", 3, 0, "failed"), (10, "c", 4, 0, "unproven"), (10, "d", 0, 2, "unreached"), (12, "z", 6, 0, "unfinished")]


def test_rule_reliability(spark):
    rng = random.Random(6)
    matches = list({(1, f"u{rng.randrange(40)}", f"f{rng.randrange(40)}", rule) for rule in ("prefix", "exact") for _ in range(150)}) + [(1, "u1", "own", "flexible")]
    proven = [(1, f"u{k}", f"f{k if k % 3 else k + 1}") for k in range(30)] + [(1, "u1", "own"), (2, "u2", "f39")]
    counts = defaultdict(lambda: [0, 0])
    for account, url, name, rule in matches:
        owners = {u for a, u, f in proven if (a, f) == (account, name)}
        if owners:
            counts[rule][url not in owners] += 1
    got = {r.rule: r for r in matching.rule_reliability(spark.createDataFrame(matches, "account_id long, url string, file_name string, rule string"),
                                                        spark.createDataFrame(proven, "account_id long, url string, file_name string"), matching.TITLE_RULES).collect()}
    assert set(got) == set(matching.TITLE_RULES) and tuple(got["truncated"])[1:] == (0, 0, None, None, None)
    for rule, (right, wrong) in counts.items():
        n, p, z = right + wrong, wrong / (right + wrong), 1.96
        around = z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
        low, high = ((p + z * z / (2 * n) + s * around) / (1 + z * z / n) for s in (-1, 1))
        r = got[rule]
        assert (r.n_right, r.n_wrong, r.error_rate) == (right, wrong, p)
        assert math.isclose(r.low, low if wrong else 0, abs_tol=1e-12) and math.isclose(r.high, high if right else 1, abs_tol=1e-12)
    assert got["flexible"].low == 0.0
