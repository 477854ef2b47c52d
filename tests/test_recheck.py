"""Decisions kept current over two streams equal the batch job, whatever arrives first and wherever it stops."""

import shutil
from pathlib import Path

import pytest

from archivist.plans import jobs
from archivist.streaming import recheck
from archivist.streaming.jobs import drain, read_stream

from test_streaming import split_files

COLUMNS = ["account_id", "url", "title", "status", "matched", "matched_file", "first_attempt_id"]


@pytest.fixture(scope="module")
def expected(spark, data_root):
    return sorted(map(str, jobs.reconcile_items(spark, f"{data_root}/odd").select(*COLUMNS).collect()))


@pytest.mark.parametrize("order", ["items first", "files first", "mixed"])
def test_any_order_gives_the_batch_decisions(spark, data_root, scratch, expected, order):
    base, tables = f"{data_root}/odd", ["fetch_attempts", "archive_files"]
    waiting, live = {}, {}
    for table in tables:
        for folders, name in ((waiting, "waiting"), (live, "live")):
            folders[table] = Path(scratch, name, table)
            folders[table].mkdir(parents=True)
        split_files(f"{base}/{table}.parquet", str(waiting[table]), 2, seed=5)
    steps = {"items first": [[tables[0]], [tables[1]]], "files first": [[tables[1]], [tables[0]]], "mixed": [tables]}[order]

    def run():
        arriving = recheck.arrivals(*(read_stream(spark, str(live[t]), t, max_files=1) for t in tables))
        drain(recheck.recheck_stream(arriving, base, f"{scratch}/store", f"{scratch}/checkpoint"))

    for step in steps:
        for table in step:
            for file in waiting[table].iterdir():
                shutil.copy(file, live[table])
        run()
    got = recheck.current_decisions(spark, f"{scratch}/store").select(*COLUMNS)
    assert sorted(map(str, got.collect())) == expected


def test_a_replayed_batch_changes_nothing(spark, scratch):
    account = [(1, "a", "https://site.example", None, None)]
    Path(scratch, "base").mkdir()
    from archivist.sources.tables import SCHEMAS
    for table, rows in {"accounts": account, "captures": [(1, 1, 1, 1, "https://site.example/video/ABCDE", None, "<h1>Summer in the hills</h1>")],
                        "ledger_lines": [(1, 1, "https://site.example/video/LATER|kept.bin")]}.items():
        spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(f"{scratch}/base/{table}.parquet")
    schema = "account_id long, url string, attempt_id long, file_name string"
    batches = [[(1, "https://site.example/video/ABCDE", 7, None), (1, "https://site.example/video/LATER", 8, None), (1, "https://site.example/video/", 9, None)],
               [(1, None, None, "Summer in the hills.avi")], [(1, None, None, "Summer in the hills_HD.mp4"), (1, "https://site.example/video/ABCDE", 3, None)],
               [(1, None, None, "x ABCDE.mkv"), (1, None, None, "kept.bin")]]
    run = recheck.recheck_batch(f"{scratch}/base", f"{scratch}/store")
    seen = []
    for number, rows in enumerate(batches):
        for _ in range(2):
            run(spark.createDataFrame(rows, schema), number)
            now = {r.url[-5:]: (r.status, r.matched_file, r.first_attempt_id) for r in recheck.current_decisions(spark, f"{scratch}/store").collect()}
            seen.append(now)
    assert seen[::2] == seen[1::2]
    assert [s["ABCDE"] for s in seen[::2]] == [("no_match", None, 7), ("exact", "Summer in the hills.avi", 7), ("exact", "Summer in the hills_HD.mp4", 3),
                                               ("id", "x ABCDE.mkv", 3)]
    assert [s["LATER"] for s in seen[::2]] == [("no_title", None, 8)] * 3 + [("ledger", "kept.bin", 8)]
    assert seen[-1]["ideo/"] == ("no_id", None, 9)
