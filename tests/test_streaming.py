"""Streaming jobs equal their batch versions whatever the file split, also across a restart."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest

from archivist.operators import reports
from archivist.plans import jobs
from archivist.sources import captures as cap_src
from archivist.sources import ledger as ledger_src
from archivist.sources import manifest as man_src
from archivist.sources.tables import SCHEMAS, read_table
from archivist.streaming import jobs as sj
from archivist.streaming.upsert import read_latest


def split_files(src_path, folder, parts, seed):
    """Write the rows of one table as `parts` files in shuffled order; returns the file paths."""
    table = pq.read_table(src_path)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    paths = []
    for k in range(parts):
        path = f"{folder}/part-{k:03d}.parquet"
        pq.write_table(table.take(idx[k::parts]), path)
        paths.append(path)
    return paths


def staged(data_root, scratch, table, parts=4, seed=1):
    """A folder holding the rows of one table as several shuffled files."""
    src = f"{data_root}/sf0.01/{table}.parquet"
    full = f"{scratch}/{table}-all"
    os.makedirs(full)
    split_files(src, full, parts, seed)
    return full


def test_run_counters_restart(spark, data_root, scratch):
    full = staged(data_root, scratch, "fetch_attempts", parts=6)
    live = f"{scratch}/live"
    os.makedirs(live)
    files = sorted(os.listdir(full))
    for f in files[:3]:
        shutil.copy(f"{full}/{f}", live)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    sj.drain(sj.run_counters_stream(sj.read_stream(spark, live, "fetch_attempts", max_files=1), out, ck))
    for f in files[3:]:
        shutil.copy(f"{full}/{f}", live)
    sj.drain(sj.run_counters_stream(sj.read_stream(spark, live, "fetch_attempts", max_files=1), out, ck))
    got = read_latest(spark, out, ["run_id"], sj.RUN_COUNTERS)
    exp = reports.report_runs(read_table(spark, f"{data_root}/sf0.01", "fetch_attempts"))
    assert sorted(got.collect()) == sorted(exp.select(*got.columns).collect())


def test_capture_ingest_restart(spark, data_root, scratch):
    full = staged(data_root, scratch, "captures", parts=5, seed=3)
    live = f"{scratch}/live"
    os.makedirs(live)
    files = sorted(os.listdir(full))
    table, quar, ck = f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck"
    for batch in (files[:2], files[2:]):
        for f in batch:
            shutil.copy(f"{full}/{f}", live)
        for q in sj.ingest_stream(spark, sj.read_stream(spark, live, "captures", max_files=1), table, quar, ck):
            sj.drain(q)
    got = spark.read.parquet(table).select(*cap_src.CAPTURE_COLUMNS)
    acc, rej = cap_src.split_captures(read_table(spark, f"{data_root}/sf0.01", "captures"))
    assert got.count() == acc.count()
    assert got.exceptAll(acc).count() == 0 and acc.exceptAll(got).count() == 0
    assert spark.read.parquet(quar).count() == rej.count()


def test_merge_listings_any_split_and_remerge(spark, data_root, scratch):
    base = f"{data_root}/odd"
    folder = f"{scratch}/af"
    os.makedirs(folder)
    split_files(f"{base}/archive_files.parquet", folder, 5, 11)
    store = f"{scratch}/store"
    sj.drain(sj.merge_listings_stream(sj.read_stream(spark, folder, "archive_files", max_files=1), store, f"{scratch}/ck"))
    cols = man_src.MANIFEST_COLUMNS
    first = sorted(man_src.read_merged_manifest(spark, store).select(cols).collect())
    again = spark.read.schema(SCHEMAS["archive_files"]).parquet(f"{folder}/part-002.parquet")
    man_src.merge_listing(spark, again, store, 2)
    second = man_src.read_merged_manifest(spark, store)
    exp = man_src.load_archive_manifest(read_table(spark, base, "archive_files"))
    assert first == sorted(exp.select(cols).collect())
    assert sorted(second.select(cols).collect()) == sorted(exp.select(cols).collect())


@pytest.mark.parametrize("job, batch, table", [
    (sj.stream_run_counters, jobs.report_runs, "fetch_attempts"),
    (sj.stream_scroll_plateaus, jobs.detect_scroll_plateau, "scroll_polls"),
    (sj.merge_archive_listings, jobs.load_archive_manifest, "archive_files"),
    (sj.stream_capture_ingest, jobs.ingest_captures, "captures"),
])
def test_streams_read_a_table_stored_as_a_folder(spark, data_root, scratch, job, batch, table):
    os.makedirs(f"{scratch}/{table}.parquet")
    split_files(f"{data_root}/sf0.001/{table}.parquet", f"{scratch}/{table}.parquet", 3, 2)
    got = job(spark, scratch)
    exp = batch(spark, f"{data_root}/sf0.001").select(got.columns)
    assert exp.count() > 0
    assert got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()


@pytest.mark.parametrize("failing", ["write_batch", "write_ledger_table"])
def test_ledger_updates_survive_a_stop_at_any_write(spark, data_root, scratch, monkeypatch, failing):
    base = f"{data_root}/sf0.001"
    for name in ("fetch_attempts", "ledger_lines"):
        os.symlink(f"{base}/{name}.parquet", f"{scratch}/{name}.parquet")
    os.makedirs(f"{scratch}/folder_snapshots.parquet")
    split_files(f"{base}/folder_snapshots.parquet", f"{scratch}/folder_snapshots.parquet", 2, 4)
    owner = sj if failing == "write_batch" else ledger_src
    write, calls = getattr(owner, failing), []

    def stops_after_the_second(*args):
        write(*args)
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(owner, failing, stops_after_the_second)
    with pytest.raises(Exception, match="stopped"):
        sj.update_ledger(spark, scratch, f"{scratch}/out")
    want = sorted(jobs.record_new_downloads(spark, base).collect())
    for _ in range(2):
        assert sorted(sj.update_ledger(spark, scratch, f"{scratch}/out").collect()) == want
    assert len(want) > 0 and spark.read.parquet(f"{scratch}/out/ledger").where("part = 'added'").count() == len(want)


def test_jobs_without_a_ledger_or_files(spark, data_root, scratch):
    os.symlink(f"{data_root}/odd/fetch_attempts.parquet", f"{scratch}/fetch_attempts.parquet")
    folder = [(1, "folder", 0, None, True)]
    spark.createDataFrame(folder, SCHEMAS["archive_files"]).write.parquet(f"{scratch}/archive_files.parquet")
    got = sj.stream_reconcile_by_id_and_ledger(spark, scratch)
    assert sorted(got.collect()) == sorted(jobs.reconcile_by_id_and_ledger(spark, scratch).select(*got.columns).collect())
    assert sj.merge_archive_listings(spark, scratch).isEmpty()


@pytest.mark.parametrize("job, table", [
    (sj.stream_run_counters, "fetch_attempts"), (sj.stream_scroll_plateaus, "scroll_polls"),
    (sj.stream_reconcile_by_id_and_ledger, "fetch_attempts"), (sj.stream_ledger_updates, "folder_snapshots"), (sj.merge_archive_listings, "archive_files")])
def test_streams_of_empty_tables_are_empty(spark, scratch, job, table):
    for name in {table, "fetch_attempts", "archive_files", "ledger_lines"}:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() == 0
