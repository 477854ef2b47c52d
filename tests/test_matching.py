"""Matching rules on small archives built by the tests."""

import random

from pyspark.sql import functions as F

from archivist.operators import matching
from archivist.sources.manifest import load_archive_manifest

ORIGIN = "https://media.example.com/video/ABC123"
FILE_SCHEMA = "account_id long, file_name string, size_bytes long, modified_at timestamp_ntz, is_dir boolean"

# (case, title, files, ledger files, expected status, expected file)
CASES = [
    ("R01", "Beach", ["x_ABC123_HD.mp4"], [], "id", "x_ABC123_HD.mp4"),
    ("R02", None, ["ABC123.wmv"], [], "no_title", None),
    ("R03", "Beach", ["ABC123.avi", "ABC123.mov"], [], "id", "ABC123.mov"),
    ("R04", "Beach", ["Beach.avi", "Beach.mov"], [], "exact", "Beach.avi"),
    ("R05", "Beach", ["a.bin", "z.bin"], ["gone.mp4", "z.bin", "a.bin"], "ledger", "z.bin"),
    ("R06", "Untitled", ["Untitled.mp4"], [], "generic", None),
    ("R07", "Untitled", ["ABC123.mp4"], [], "id", "ABC123.mp4"),
    ("R08", "Beach", ["Beach_FULL_HD.mp4", "Beach_HD.mp4"], [], "exact", "Beach_HD.mp4"),
    ("R09", "Beach", ["Beach.avi", "Beach party.mp4"], [], "prefix", "Beach party.mp4"),
    ("R10", "beach", ["Beach.mp4"], [], "no_match", None),
    ("R11", "my-very-long-video-name-from-vacation-2025", ["my-very-long-video-_FULL_HD.mp4"], [], "flexible",
     "my-very-long-video-_FULL_HD.mp4"),
    ("R12", "my-very-long-video-name-from-vacation-2025", ["my-very-long-video-n_HD.mp4"], [], "truncated",
     "my-very-long-video-n_HD.mp4"),
    ("R13", "abcdefghijklmnop", ["abcdefghijklmno_HD.mp4"], [], "flexible", "abcdefghijklmno_HD.mp4"),
    ("R14", "abcdefghijklmnop", ["abcdefghijklmnoXYZ.mp4"], [], "no_match", None),
    ("R15", "abcdefghijklmno", ["abcdefghijklmn.mp4"], [], "no_match", None),
    ("R16", "Summer holiday 2019", ["Summer holiday 2020.mp4"], [], "flexible", "Summer holiday 2020.mp4"),
    ("R17", "Beach", ["Beach.mp4.crdownload", "Beach.MP4"], [], "no_match", None),
    ("R18", "Beach", [".ABC123.mp4"], [], "no_match", None),
    ("R19", "Beach", ["Beach.mp4"], [], "no_id", None),
    ("R20", "BEZ NÁZVU", ["kept.mp4"], ["kept.mp4"], "ledger", "kept.mp4"),
    ("R21", "Trip [2020]", ["Trip [2020] copy.mp4"], [], "prefix", "Trip [2020] copy.mp4"),
]


def build(spark, cases):
    items, files, ledger, titles = [], [], [], []
    for k, (case, title, names, led, _, _) in enumerate(cases):
        url = ORIGIN + ("/" if case == "R19" else "")
        items.append((k, url, k))
        titles.append((k, url, title))
        files += [(k, n, 100, None, False) for n in names]
        ledger += [(k, i + 1, url, n) for i, n in enumerate(led)]
    it = spark.createDataFrame(items, "account_id long, url string, first_attempt_id long")
    ti = spark.createDataFrame(titles, "account_id long, url string, title string")
    fi = spark.createDataFrame(files, FILE_SCHEMA)
    le = spark.createDataFrame(ledger, "account_id long, seq long, url string, file_name string")
    return it, ti, load_archive_manifest(fi), le


def test_golden_cases(spark):
    it, ti, man, le = build(spark, CASES)

    def titles_for(items):
        return items.join(ti, ["account_id", "url"], "left")

    got = {r.account_id: (r.status, r.matched_file)
           for r in matching.reconcile(it, man, le, titles_for).collect()}
    for k, (case, _, _, _, status, file_name) in enumerate(CASES):
        assert got[k] == (status, file_name), case


def test_plans_have_no_nested_loops_or_python(spark):
    it, ti, man, le = build(spark, CASES)
    for df in [matching.match_by_id(it, man), matching.match_title_prefix(ti, man),
               matching.match_flexible_title(ti, man), matching.match_exact_title(ti, man),
               matching.match_truncated_title(ti, man), matching.match_by_ledger(it, le, man)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def naive(titles, files, rule):
    """Brute force over all (item, file) pairs of an account, with Python string tests."""
    exts = ["mp4", "avi", "mov", "mkv", "wmv", "webm"]
    out = {}
    for acc, url, t in titles:
        best = None
        for facc, name in files:
            if facc != acc or name.startswith(".") or "." not in name.lstrip("."):
                continue
            stem, ext = name.rsplit(".", 1)
            if ext not in exts:
                continue
            if rule(t, stem):
                key = (exts.index(ext), name)
                best = key if best is None or key < best else best
        if best is not None:
            out[(acc, url)] = best[1]
    return out


def strip_q(s):
    for tok in ("_FULL_HD", "_HD", "_HQ", "_FULL"):
        s = s.replace(tok, "")
    return s


def test_keyed_joins_equal_brute_force(spark):
    rnd = random.Random(7)
    alphabet = ["a", "b", "B", "_HD", " ", "x", "é", "[", "_FULL"]
    titles, files = [], []
    for acc in range(3):
        for i in range(25):
            t = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(14, 24)))
            titles.append((acc, f"u{acc}-{i}", t))
            for _ in range(rnd.randint(0, 3)):
                cut = t[: rnd.randint(10, len(t))]
                tail = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 4)))
                files.append((acc, f"{cut}{tail}.{rnd.choice(['mp4', 'avi', 'wmv', 'MP4'])}"))
    ti = spark.createDataFrame(titles, "account_id long, url string, title string")
    fi = spark.createDataFrame([(a, n, 1, None, None) for a, n in set(files)], FILE_SCHEMA)
    man = load_archive_manifest(fi)

    def got(df):
        return {(r.account_id, r.url): r.file_name for r in df.collect()}

    assert got(matching.match_title_prefix(ti, man)) == naive(titles, files, lambda t, s: s.startswith(t))
    assert got(matching.match_truncated_title(ti, man)) == naive(
        titles, files, lambda t, s: len(t) > 20 and s.startswith(t[:20]))
    assert got(matching.match_flexible_title(ti, man)) == naive(
        titles, files, lambda t, s: len(t) > 15 and s.startswith(t[:15])
        and strip_q(s).lower().startswith(t[:15].lower()) and len(strip_q(s)) <= len(t))


def test_repartitioning_changes_nothing(spark):
    it, ti, man, le = build(spark, CASES)

    def titles_for(items):
        return items.join(ti, ["account_id", "url"], "left")

    a = matching.reconcile(it, man, le, titles_for)
    b = matching.reconcile(it.repartition(5), man.repartition(3), le.repartition(2), titles_for)
    cols = ["account_id", "status", "matched_file"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect())
    assert a.groupBy("account_id").count().where(F.col("count") != 1).count() == 0


def test_files_are_cut_into_keys_in_many_tasks(spark):
    files = spark.range(200).select(F.lit(1).cast("long").alias("account_id"), F.col("id").cast("string").alias("file_name"))
    lengths = spark.createDataFrame([(1, 4), (1, 6)], "account_id long, n int")
    spread = matching.spread_files(files, lengths).select(F.spark_partition_id().alias("task")).collect()
    assert len(spread) == 400 and len({r.task for r in spread}) > 1
