"""Missing tables, inputs that are rejected whole, session time zones, long chains and empty link parts."""

from datetime import datetime

import pytest

from archivist.functions.html_tree import resolve_url
from archivist.operators import graph, matching, reports
from archivist.plans import jobs
from archivist.sources.tables import SCHEMAS


def test_missing_ledger_is_empty(spark, scratch):
    assert jobs.import_ledger(spark, scratch).count() == 0


def test_ingest_when_every_capture_is_rejected(spark, scratch):
    row = (1, 1, 0, 1, "https://a.example/", datetime(2025, 1, 1), None)
    spark.createDataFrame([row], SCHEMAS["captures"]).write.parquet(f"{scratch}/captures.parquet")
    assert jobs.ingest_captures(spark, scratch).count() == 0


def test_durations_do_not_depend_on_the_session_zone(spark):
    rows = [(n, 1, 1, "u", datetime(2025, 3, 30, hour, minute), False, True) for n, hour, minute in ((1, 1, 50), (2, 2, 10))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")  # clocks change at 02:00 that day
    try:
        attempts = spark.createDataFrame(rows, SCHEMAS["fetch_attempts"])
        assert reports.run_durations(attempts).first().duration_s == 1200.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_small_distinct_counts_are_near_exact(spark):
    rows = spark.range(20_000).selectExpr("id % 2000 AS account_id", "concat('https://a.example/', id) AS url")
    assert {r.n_urls_est for r in reports.approx_distinct_urls(rows).collect()} == {10.0}


def test_a_long_chain_is_one_cluster(spark):
    pairs = [(1, f"u{k:04d}", f"f{k + d:04d}") for k in range(300) for d in (0, 1)]
    found = graph.match_clusters(spark.createDataFrame(pairs, "account_id long, url string, file_name string")).collect()
    assert {r.cluster for r in found} == {"u0000"} and len(found) == 601 and found[0].n_items == 300


def test_a_large_account_is_cut_into_keys_by_file(spark):
    files = spark.createDataFrame([(1, "a"), (1, "b")], "account_id long, file_name string")
    lengths = spark.createDataFrame([(1, 3), (1, 5)], "account_id long, n int")
    dealt = matching.spread_files(files, lengths)
    assert sorted((r.file_name, r.n) for r in dealt.collect()) == [("a", 3), ("a", 5), ("b", 3), ("b", 5)]
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("RepartitionByExpression [account_id")


@pytest.mark.parametrize("href, url", [
    ("#", "https://a.example/b?x=1#"), ("?", "https://a.example/b?"), ("?#", "https://a.example/b?#"),
    ("#top", "https://a.example/b?x=1#top"), ("/c?y=2", "https://a.example/c?y=2"), ("c#", "https://a.example/c#"),
])
def test_links_keep_empty_parts(href, url):
    assert resolve_url("https://a.example/b?x=1", href) == url
