"""Text logs, made up for the test in the backup tool's words, give one row per item."""

from datetime import datetime

import pytest

from archivist.sources import run_logs

LOG = """2025-03-01 10:00:00,001 - INFO - [1/5] Opening login page...
2025-03-01 10:00:01,001 - INFO - 🚀 Starting download of 3 videos...
2025-03-01 10:00:02,250 - INFO - [4/5] (1/3) ⏭️  SKIPPING - already downloaded: a: b.mp4
2025-03-01 10:00:03,000 - INFO - [4/5] (2/3) Visiting https://site.example/video/One
2025-03-01 10:00:04,000 - INFO -      → Clicked Download button...
2025-03-01 10:00:05,000 - INFO -      ✅ New file downloaded: One .mp4
2025-03-01 10:00:06,000 - INFO - [4/5] (3/3) Visiting https://site.example/video/Two
2025-03-01 10:00:07,000 - ERROR -      ❌ Error processing video https://site.example/video/Two: timeout
Traceback (most recent call last):
2025-03-02 10:00:00,000 - INFO - 🚀 Starting download of 2 videos...
2025-03-02 10:00:01,000 - INFO - [4/5] (1/2) Visiting https://site.example/video/Two
2025-03-02 10:00:02,000 - INFO -      ⏳ Download may still be in progress...
2025-03-02 10:00:03,000 - INFO - [4/5] (2/2) Visiting https://site.example/video/Six
2025-03-03 10:00:00,000 - INFO - 🚀 Starting download of 1 videos...
"""
ITEMS = [
    (1, 1, 3, datetime(2025, 3, 1, 10, 0, 2, 250_000), "skipped", None, "a: b.mp4"),
    (1, 2, 3, datetime(2025, 3, 1, 10, 0, 3), "downloaded", "https://site.example/video/One", "One .mp4"),
    (1, 3, 3, datetime(2025, 3, 1, 10, 0, 6), "failed", "https://site.example/video/Two", None),
    (2, 1, 2, datetime(2025, 3, 2, 10, 0, 1), "in_progress", "https://site.example/video/Two", None),
    (2, 2, 2, datetime(2025, 3, 2, 10, 0, 3), "unknown", "https://site.example/video/Six", None),
]


@pytest.mark.parametrize("block", [2, 100_000])
def test_items_of_the_logs(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(run_logs, "BLOCK_LINES", block)
    for account in (5, 17):
        with open(f"{scratch}/{account}.log", "w", encoding="utf-8") as out:
            out.write(LOG)
    got = run_logs.read_run_logs(spark, scratch).orderBy("account_id", "run", "idx").collect()
    assert [tuple(r) for r in got] == [(account, *item) for account in (5, 17) for item in ITEMS]
    assert run_logs.read_run_logs(spark, f"{scratch}/none").isEmpty()
