"""Text extraction from pages that are made up for the test."""

import html
import itertools

import numpy as np
import pytest

from archivist.llm import boosting, jobs, main_text
from archivist.llm.page_layouts import practice_pages

BODY = ["Storm floods the old harbour", "The water rose &amp; rose,\n  all   night, until the <b>quay</b> was gone.", "No one was hurt.",
        "Repairs will take months, the mayor said on Monday, and cost more than the town has."]
PLAIN = "\n\n".join(" ".join(html.unescape(b).replace("<b>", "").replace("</b>", "").split()) for b in BODY)
STORY = f"<h1>{BODY[0]}</h1>" + "".join(f"<p>{b}</p>" for b in BODY[1:])
LINKS = "<ul>" + "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("World", "Sports", "Money", "Weather")) + "</ul>"
LAYOUTS = {
    "tags": f"<header><a href='/'>The Daily</a></header><nav>{LINKS}</nav><main><article>{STORY}</article></main><aside><h3>More</h3>{LINKS}</aside><footer>&copy; The Daily</footer>",
    "classes": f"<div class='top-menu'>{LINKS}</div><div id='wrap'><div class='post-content'>{STORY}</div><div class='sidebar'>{LINKS}</div></div><div id='footer'>&copy; The Daily</div>",
    "comments": f"<article>{STORY}</article><section id='comments'><h2>2 comments</h2><div class='comment'><p>I was there, and it was far worse than you write, believe me.</p>"
                "</div><div class='comment'><p>Get well soon, harbour.</p></div></section>",
    "notices": f"<div class='cookie-notice'><p>We use cookies to improve your visit, as the law requires us to say.</p></div><article>{STORY}</article>"
               "<form class='newsletter'><p>Get our news by mail, every morning at six.</p><input name='mail'></form>",
    "unseen": f"<style>p{{}}</style><article>{STORY}<script>var a = '<p>no</p>';</script><p hidden>draft</p></article>",
}


@pytest.fixture(scope="module")
def trees():
    words = "the harbour was built in stone and wood long before any road led to town so boats brought all it needed".split()
    prose = [" ".join(itertools.islice(itertools.cycle(words[k:] + words[:k]), 10 + 7 * k)).capitalize() + "." for k in range(len(words))]
    phrases = [" ".join(words[k:k + 1 + k % 4]).capitalize() for k in range(len(words))]
    nodes = [main_text.page_nodes(s, {}) for s in practice_pages(prose, phrases, 1500)]
    table, labels = main_text.features(*main_text._stack(nodes)), np.array([a for n in nodes for a in n[3]], float)
    cut = len(table) * 3 // 4
    fitted = boosting.fit(table[:cut], labels[:cut])
    assert ((fitted.log_odds(table[cut:]) > 0) == labels[cut:]).mean() > 0.98  # pages that it has not seen
    return fitted


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_without_the_other_parts(trees, layout):
    assert main_text.main_texts([f"<html><head><title>The Daily</title></head><body>{LAYOUTS[layout]}</body></html>"], trees) == [PLAIN]


def test_the_likeliest_choice_that_contradicts_no_parent():
    rng = np.random.default_rng(3)
    for _ in range(50):
        parents = [-1, 0, 1, 2, 1, 0, 5, 5, 0] if _ % 2 else [-1, 0, 1, 1, 0, 4, 4, 6, 6]
        odds = rng.normal(0, 2, 9)
        choices = [c for c in itertools.product((False, True), repeat=9) if all(p < 0 or not kept or c[p] for p, kept in zip(parents, c))]
        best = max(choices, key=lambda c: sum(-np.logaddexp(0, -o if kept else o) for o, kept in zip(odds, c)))
        assert main_text.decide(parents, odds) == list(best)


def test_odd_pages(spark, trees):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (None, "u", "no tags at all", "x"), (4, "u", f"<article>{STORY}", "x"), (4, "u", f"<article>{STORY}", "x"),
            (5, "u", "<" * 1000 + "<div>" * 2000, "x"), (6, "u", f"<article><p>{'long text, ' * 200_000}</p></article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = main_text.extract_main_text(pages, trees).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert [r.text for r in got if r.page_id in (1, 2)] == ["", ""] and [r.text for r in got if r.page_id == 4] == [PLAIN] * 2
    assert [r.n_chars for r in got if r.page_id == 6] == [2_199_999]
    assert main_text.extract_main_text(pages.limit(0), main_text.train(pages.limit(0), 5)).isEmpty()


def test_every_stored_page(spark, data_root):
    got = {r.page_id: r for r in jobs.page_texts(spark, f"{data_root}/sf0.001").collect()}
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect()}
    assert set(got) == set(pages)
    for k, source in pages.items():
        article = source.partition("<article>")[2].partition("</article>")[0]
        for tag in ("<b>", "<br>", "</b>"):
            article = article.replace(tag, "")
        blocks = [" ".join(html.unescape(b).split()) for b in article.replace("</p>", "<p>").replace("<h1>", "<p>").replace("</h1>", "<p>").split("<p>")]
        assert got[k].text == "\n\n".join(filter(None, blocks))
