"""Page rules on small pages built by the tests (made-up markup, not real captures)."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from archivist.operators import pages

URL = "https://www.reelnest.example/video/ABC123"


def page_rows(spark, bodies):
    rows = [(i, URL, f"<!DOCTYPE html><html><head><title>T{i}</title></head><body>{b}</body></html>")
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "capture_id long, url string, html string")


def test_titles(spark):
    p = page_rows(spark, [
        "<h1>12:34</h1><h1>First</h1><h2>Second</h2>",
        "<h1>2024</h1><h2>Download now</h2><h3>ab</h3>",
        "<div><div class='info'><p>Trip to the lake</p></div><div class='actions'><span>Download</span></div></div>",
        "<h1>  Padded   title </h1>",
    ])
    got = {r.capture_id: r.title for r in pages.extract_page_title(pages.page_elements(p)).collect()}
    assert got == {0: "Second", 1: None, 2: "Trip to the lake", 3: "Padded title"}


def test_download_controls(spark):
    p = page_rows(spark, [
        "<span>Download</span><button>Download</button>",
        "<span>Download</span>",
        "<button disabled>Download</button><a class='download-link'>Get</a>",
    ])
    got = {r.capture_id: (r.primary_rule, r.primary_pos, r.confirm_pos)
           for r in pages.find_download_controls(pages.page_elements(p)).collect()}
    assert got[0] == (1, 4, 5)
    assert got[1] == (1, 4, None)
    assert got[2][0] == 7


def test_error_pages_and_login_wall(spark):
    p = page_rows(spark, [
        '<script>m="Not Found"</script>',
        "<p>fine</p>",
        "<form><input name='email'><button>Sign in</button></form><a>Log in</a>",
    ])
    sig = pages.page_signals(p)
    err = {r.capture_id: r.is_error for r in pages.flag_error_pages(sig).collect()}
    assert err == {0: True, 1: False, 2: False}
    wall = {r.capture_id: (r.rule_rank, r.pos) for r in pages.detect_login_wall(sig).collect()}
    assert wall == {2: (1, 7)}


def test_page_census_and_signed_in(spark):
    p = page_rows(spark, ['<a href="/video/x1">a</a><a href="">b</a><a>c</a><img src="t.jpg">'
                          '<div class="user-avatar"></div>'])
    els = pages.page_elements(p)
    c = pages.page_census(els).first()
    # the empty href resolves to the page URL, which is an item path
    assert (c.n_links, c.n_item_links, c.n_images) == (2, 2, 1)
    s = pages.flag_signed_in(pages.page_signals(p), p).first()
    assert s.signed_in and s.evidence == "page"
    assert pages.page_elements(p).where(F.col("tag") == "a").count() == 3


def test_signals_read_each_page_once_and_cover_empty_ones(spark, scratch):
    rows = [(1, URL, ""), (2, URL, None), (3, URL, "page NOT found"), (4, URL, "<!-- nothing -->")]
    spark.createDataFrame(rows, "capture_id long, url string, html string").write.parquet(f"{scratch}/pages")
    signals = pages.page_signals(spark.read.parquet(f"{scratch}/pages"))
    assert {r.capture_id: r.is_error for r in pages.flag_error_pages(signals).collect()} == {1: False, 3: True, 4: False}
    assert signals._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_deeply_nested_pages_come_in_several_batches(spark):
    p = page_rows(spark, ["<div>" * 600 + "x"])
    found = pages.page_elements(p).where("tag = 'div'").select("pos", F.size("ancestors").alias("n")).collect()
    assert sorted(r.n for r in found) == list(range(2, 602))


def test_pages_of_a_batch_become_texts_one_at_a_time():
    n, html = 2000, "<p>" + "x" * 20_000
    batch = pa.RecordBatch.from_pydict({"capture_id": list(range(n)), "url": [URL] * n, "html": [html] * n})
    tracemalloc.start()
    rows = sum(out.num_rows for out in pages._element_batches([batch], frozenset(), frozenset()))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows == 4 * n
    assert peak < n * len(html) / 2


def test_only_named_tags_carry_their_ancestors(spark):
    p = page_rows(spark, ['<div class="video-card"><p><a href="/video/ABC123">x</a></p><b>y</b></div>'])
    every = {r.tag: [a.tag for a in r.ancestors] for r in pages.page_elements(p).collect()}
    links = {r.tag: [a.tag for a in r.ancestors] for r in pages.page_elements(p, ancestor_tags=("a",)).collect()}
    assert every["a"] == ["html", "body", "div", "p"] and every["b"] == ["html", "body", "div"]
    assert links == {tag: every["a"] if tag == "a" else [] for tag in every}
