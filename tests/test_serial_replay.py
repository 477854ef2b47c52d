"""Replay of one made-up run: the second item with the same title sees the file the first one fetched."""

import datetime

from archivist.plans import jobs
from archivist.sources.tables import SCHEMAS

T0 = datetime.datetime(2025, 1, 1, 12, 0, 0)
ORIGIN = "https://www.reelnest.example"


def page(title):
    return (f"<!DOCTYPE html><html><head><title>{title} | Reelnest</title></head><body><main>"
            f"<div class='player-widget'><h1>{title}</h1><span>Download</span></div></main></body></html>")


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def made_run(spark, scratch):
    u1, u2, u3 = (f"{ORIGIN}/video/AAAA1111", f"{ORIGIN}/video/BBBB2222", f"{ORIGIN}/video/CCCC3333")
    write(spark, scratch, "accounts", [(1, "h", ORIGIN, None, T0)])
    write(spark, scratch, "captures", [
        (10, 5, 1, 1, u1, T0, page("Beach trip 2020")),
        (11, 5, 2, 1, u2, T0, page("Beach trip 2020")),
        (12, 5, 3, 1, u3, T0, page("Mountain walk")),
    ])
    write(spark, scratch, "fetch_attempts", [
        (100, 7, 1, u1, T0, False, True),
        (101, 7, 1, u2, T0, False, True),
        (102, 7, 1, u3, T0, False, True),
    ])
    write(spark, scratch, "folder_snapshots", [
        (100, "after", "Beach trip 2020.mp4", 5),
        (102, "before", "old.mp4", 1), (102, "after", "old.mp4", 1), (102, "after", "Mountain walk.mp4", 5),
    ])
    write(spark, scratch, "archive_files", [(1, "unrelated.mp4", 1, T0, False)])
    write(spark, scratch, "ledger_lines", [(1, 1, "# ledger")])
    write(spark, scratch, "scroll_polls", [])


def test_second_item_with_same_title_is_skipped(spark, scratch):
    made_run(spark, scratch)
    got = {r.attempt_id: (r.idx, r.run_match, r.replay_skip, r.agrees)
           for r in jobs.serial_run_replay(spark, scratch).collect()}
    assert got[100] == (1, None, False, True)
    assert got[101] == (2, "title", True, False)
    assert got[102] == (3, None, False, True)


def test_no_table_is_held_whole_in_the_driver(spark, scratch):
    made_run(spark, scratch)
    replay = jobs.serial_run_replay(spark, scratch)
    assert len(replay.collect()) == 3
    assert "Broadcast" not in replay._jdf.queryExecution().executedPlan().toString()
