"""Stored page facts equal the page jobs, in any split, and no page is parsed twice."""

import os
import shutil

from pyspark.sql import functions as F

from archivist.operators import pages
from archivist.plans import jobs
from archivist.sources.tables import read_table
from archivist.streaming import page_facts
from archivist.streaming.jobs import read_stream

from test_streaming import split_files


def facts_of_the_single_jobs(spark, base):
    caps = read_table(spark, base, "captures").select("capture_id", F.col("html").isNotNull().alias("full"))
    valid = jobs.validate_item_urls(spark, base).where("valid").groupBy("capture_id").agg(F.count(F.lit(1)).alias("n_items"))
    there = lambda df, name: df.select("capture_id", F.lit(True).alias(name))
    out = caps
    for df in (jobs.extract_page_title(spark, base), jobs.flag_error_pages(spark, base), jobs.flag_item_pages(spark, base),
               jobs.flag_signed_in(spark, base).drop("evidence"), there(jobs.detect_login_wall(spark, base), "login_wall"),
               there(jobs.find_download_controls(spark, base), "has_download"), jobs.page_census(spark, base), valid):
        out = out.join(df, "capture_id", "left")
    for name, none in (("login_wall", F.lit(False)), ("has_download", F.lit(False)), ("n_items", F.lit(0))):
        out = out.withColumn(name, F.when(F.col("full"), F.coalesce(name, none)))
    return sorted(map(str, out.select(*[c.split()[0] for c in page_facts.FACTS.split(", ")]).collect()))


def test_facts_equal_the_single_jobs_in_any_split(spark, data_root, scratch, monkeypatch):
    base = f"{data_root}/odd"
    for folder in ("all", "live"):
        os.makedirs(f"{scratch}/{folder}")
    files = split_files(f"{base}/captures.parquet", f"{scratch}/all", 3, seed=8)
    parsed = []

    def counted(rows):
        parsed.append(rows.count())
        return pages.page_facts(rows)

    monkeypatch.setattr(page_facts, "page_facts", counted)
    for k, file in enumerate([files[0], *files]):  # the first file comes twice
        shutil.copy(file, f"{scratch}/live/{k}.parquet")
        page_facts.extend_page_facts(read_stream(spark, f"{scratch}/live", "captures"), f"{scratch}/facts", f"{scratch}/checkpoint")
    shutil.copy(files[1], f"{scratch}/live/again.parquet")
    shutil.copy(files[1], f"{scratch}/live/again-2.parquet")
    page_facts.extend_page_facts(read_stream(spark, f"{scratch}/live", "captures"), f"{scratch}/facts", f"{scratch}/checkpoint")
    got = sorted(map(str, page_facts.stored_facts(spark, f"{scratch}/facts").collect()))
    assert got == facts_of_the_single_jobs(spark, base)
    assert sum(parsed) == len(got)


def test_repeated_captures_in_one_batch(spark, scratch):
    rows = [(1, "https://site.example/video/ABCDE", "<a href='/video/ABCDE'>x</a>")] * 2 + [(2, "https://site.example/profile", None)]
    page_facts.facts_batch(f"{scratch}/facts")(spark.createDataFrame(rows, "capture_id long, url string, html string"), 0)
    got = {r.capture_id: r for r in page_facts.stored_facts(spark, f"{scratch}/facts").collect()}
    assert len(got) == 2 and got[1].n_links == 1 and got[1].n_item_links == 1
    assert got[2].signed_in and got[2].n_links is None and got[2].login_wall is None


def test_one_parse_in_the_plans(spark, data_root):
    for job in (jobs.crawl_outcomes, jobs.url_funnel):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("MapInArrow") <= 1
