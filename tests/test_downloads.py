"""Download evidence, rebuilt ledgers, planned runs and decisions as of an attempt, on made-up rows."""

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from archivist.operators import pages, reports
from archivist.plans import jobs
from archivist.sources.tables import SCHEMAS, read_table
from archivist.streaming import jobs as streams

T0 = datetime.datetime(2025, 1, 1, 12, 0, 0)
ORIGIN = "https://www.reelnest.example"


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def write(spark, folder, name, rows):
    table(spark, name, rows).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_rebuilt_ledger_is_numbered_and_stable(spark, scratch):
    write(spark, scratch, "ledger_lines", [(1, 1, "u9|old.mp4"), (1, 2, "u1|gone.mp4"), (1, 5, "u2|b.mp4.part.crdownload"), (1, 7, "u2|b.mp4")])
    write(spark, scratch, "fetch_attempts", [(n, 1, a, u, T0, False, True) for n, a, u in ((3, 1, "u0"), (4, 1, "u9"), (5, 2, "u0"))])
    write(spark, scratch, "folder_snapshots", [
        (3, "after", "a.mp4.crdownload", None), (3, "after", "c.mp4", 1), (4, "after", "old.mp4", 1), (5, "after", "c.mp4.part", 1)])
    write(spark, scratch, "archive_files", [(a, n, 1, T0, False) for a in (1, 2) for n in ("old.mp4", "b.mp4", "a.mp4", "c.mp4")])
    want = [(1, 1, "u9", "old.mp4"), (1, 2, "u2", "b.mp4"), (1, 3, "u0", "c.mp4"), (2, 1, "u0", "c.mp4")]
    got = sorted(tuple(r) for r in jobs.rebuild_ledger(spark, scratch).collect())
    assert got == want
    write(spark, scratch, "ledger_lines", [(a, n, f"{u}|{f}") for a, n, u, f in got])
    assert sorted(tuple(r) for r in jobs.rebuild_ledger(spark, scratch).collect()) == want


def test_evidence_counts_from_the_moment_it_was_stored(spark, scratch):
    hours = [T0 + datetime.timedelta(hours=n) for n in range(5)]
    u1, u2 = f"{ORIGIN}/video/AAAA1111", f"{ORIGIN}/video/BBBB2222"
    write(spark, scratch, "captures", [])
    write(spark, scratch, "fetch_attempts", [
        (1, 1, 1, u1, hours[0], False, True), (2, 2, 1, u1, hours[2], False, True), (3, 2, 1, u2, hours[2], True, True),
        (4, 3, 1, u2, hours[4], True, True)])
    write(spark, scratch, "archive_files", [(1, "AAAA1111.mp4", 1, hours[1], False), (1, "b.mp4", 1, hours[3], False)])
    write(spark, scratch, "ledger_lines", [(1, 1, f"{u2}|b.mp4")])
    got = {r.attempt_id: (r.kind, r.status, r.matched_file) for r in jobs.skip_decision_disagreements(spark, scratch).collect()}
    assert got == {2: ("fetched_though_stored", "id", "AAAA1111.mp4"), 3: ("skipped_without_evidence", "no_title", None)}


def test_empty_crawls_show_the_page_they_read(spark, scratch):
    html = "<title> My \n page </title><a href='/help'>Help</a><a>no</a><img><a href='/video/1'></a>"
    write(spark, scratch, "accounts", [(1, "h", ORIGIN, None, T0)])
    write(spark, scratch, "captures", [
        (10, 1, 0, 1, f"{ORIGIN}/start", T0, "<p>x"), (11, 1, 1, 1, f"{ORIGIN}/about", T0, html.replace("/video/1", "/x")),
        (20, 2, 0, 1, f"{ORIGIN}/start", T0, None),
        (30, 3, 0, 1, f"{ORIGIN}/video/mine", T0, html), (31, 3, 1, 1, f"{ORIGIN}/about", T0, "<p>x"),
        (40, 4, 0, 1, f"{ORIGIN}/video/mine", T0, "<div class='video-card'><a href='/video/ABC123'>A</a></div>")])
    got = {r.crawl_id: r for r in jobs.explain_empty_crawls(spark, scratch).collect()}
    assert {k: r.capture_id for k, r in got.items()} == {1: 11, 2: 20, 3: 30}
    assert got[1].page_title == "My page" and got[1].item_links == [] and (got[1].n_links, got[1].n_images) == (2, 1)
    assert got[2].page_title is None and got[2].n_links is None and got[2].first_links is None
    assert [tuple(x) for x in got[3].first_links] == [(f"{ORIGIN}/help", "Help"), (f"{ORIGIN}/video/1", "")]
    assert [tuple(x) for x in got[3].item_links] == [(f"{ORIGIN}/video/1", "No text")]


def test_empty_crawls_are_explained_from_one_parse(spark, scratch, monkeypatch):
    write(spark, scratch, "accounts", [(1, "h", ORIGIN, None, T0)])
    write(spark, scratch, "captures", [(10, 1, 0, 1, f"{ORIGIN}/start", T0, "<p>x")])
    parses, parse = [], pages.page_elements
    monkeypatch.setattr(pages, "page_elements", lambda *a, **b: parses.append(1) or parse(*a, **b))
    assert [r.capture_id for r in jobs.explain_empty_crawls(spark, scratch).collect()] == [10]
    assert len(parses) == 1


def test_planned_runs_decide_like_the_reconciliation(spark, data_root):
    base = f"{data_root}/sf0.001"
    plan = jobs.plan_backup_runs(spark, base)
    found = {(r.crawl_id, r.url): (r.idx, r.total) for r in jobs.discover_items(spark, base).collect()}
    decided = {(r.account_id, r.url): (r.status, r.matched_file, not r.matched) for r in jobs.reconcile_items(spark, base).collect()}
    rows = plan.collect()
    assert {(r.crawl_id, r.url): (r.idx, r.total) for r in rows} == found
    both = [r for r in rows if (r.account_id, r.url) in decided]
    assert both and all((r.status, r.matched_file, r.fetch) == decided[r.account_id, r.url] for r in both)


def test_streamed_reconciliation_equals_the_batch_job(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    for name in ("captures", "archive_files", "ledger_lines"):
        os.symlink(f"{base}/{name}.parquet", f"{scratch}/{name}.parquet")
    rows = pq.read_table(f"{base}/fetch_attempts.parquet")
    log, source = f"{scratch}/log", f"{scratch}/attempts"
    os.makedirs(source)
    for part in (1, 0):  # the second run starts from the checkpoint and finds older attempts
        pq.write_table(rows.take(list(range(part, rows.num_rows, 2))), f"{source}/{part}.parquet")
        streams.drain(streams.read_stream(spark, source, "fetch_attempts").writeStream
                       .foreachBatch(streams.full_reconcile_batch(scratch, log))
                       .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    want = jobs.reconcile_items(spark, base)
    got = streams.latest_decisions(spark, log)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(got.columns).collect()))


def test_streamed_reconciliation_of_no_attempts_is_empty(spark, scratch):
    write(spark, scratch, "fetch_attempts", [])
    for name in ("captures", "archive_files", "ledger_lines"):
        write(spark, scratch, name, [])
    assert streams.stream_reconcile_items(spark, scratch).count() == 0


def test_rerun_replaces_only_its_own_audit(spark, scratch, data_root):
    audit = reports.run_audit(read_table(spark, f"{data_root}/sf0.001", "fetch_attempts"))
    out, run = f"{scratch}/audit", audit.first().run_id
    reports.write_run_audit(audit.repartition(6), out)
    parts = spark.read.parquet(out).select("run_id", F.input_file_name().alias("file")).distinct()
    assert parts.groupBy("run_id").count().where("count > 1").isEmpty()
    reports.write_run_audit(audit.where(f"run_id = {run}").limit(1), out)
    left = spark.read.schema(audit.schema).parquet(out)
    assert left.where(f"run_id = {run}").count() == 1
    assert left.where(f"run_id != {run}").count() == audit.where(f"run_id != {run}").count()
