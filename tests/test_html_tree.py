import pytest

from archivist.functions.html_tree import build_tree, collapse, resolve_url


def tree(src):
    els, segs = build_tree(src)
    return [(e.pos, e.depth, e.tag, e.first_text, collapse("".join(segs[e.seg_start:e.seg_end]))) for e in els]


def test_implied_document_elements():
    t = tree('<div class="video-card"><a href="/video/ABC123">x</a></div>')
    assert [r[2] for r in t] == ["html", "head", "body", "div", "a"]
    assert t[4][1] == 3


def test_paragraph_closed_by_block_and_formatting_reopened():
    t = tree("<p>one<div>two</div><p><b>bo<p>ld</b> after</p>")
    tags = [(r[2], r[1]) for r in t[3:]]
    assert tags == [("p", 2), ("div", 2), ("p", 2), ("b", 3), ("p", 2), ("b", 3)]
    assert t[-2][3] == " after"


def test_script_content_is_raw_text():
    t = tree('<head><script>var tip="</p>";</script></head><body><p>x</p></body>')
    assert [r[2] for r in t] == ["html", "head", "script", "body", "p"]
    assert t[0][4] == "x"


def test_truncated_tail_is_dropped():
    t = tree('<h1>A</h1><a href="/video/ab')
    assert [r[2] for r in t][-1] == "h1"


def test_stray_end_tags_create_elements():
    t = tree("<span>Download</span></br></p>")
    assert [r[2] for r in t][-2:] == ["br", "p"]


def test_template_contents_are_not_elements():
    t = tree("<template><a>hid</a></template><p>x</p>")
    assert "a" not in [r[2] for r in t]


def test_list_items_close_each_other():
    t = tree("<ul><li>a<li>b</ul>")
    assert [(r[2], r[1]) for r in t[3:]] == [("ul", 2), ("li", 3), ("li", 3)]


def test_entities_and_whitespace():
    t = tree("<h1>  Tom &amp; Jerry\n  2020 </h1>")
    assert t[3][4] == "Tom & Jerry 2020"


def test_resolve_url():
    base = "https://www.reelnest.example/my-movies"
    assert resolve_url(base, "/video/AB12") == "https://www.reelnest.example/video/AB12"
    assert resolve_url(base, "https://reelnest.example/video/X?ref=grid") == "https://reelnest.example/video/X?ref=grid"
    assert resolve_url(base, " /video/a b ") == "https://www.reelnest.example/video/a%20b"
    assert resolve_url(base, None) is None


@pytest.mark.parametrize("source, tags", [
    ("<table><tr><td>a<td>b<tr><th>c</table><p>", "table tbody tr td td tr th p"),
    ("<table><td>a<table><tr><td>b</table>c<td>d</table>", "table tbody tr td table tbody tr td td"),
    ("<table><caption>x<colgroup><col><thead><tr><td>a</thead><tbody><tr><td>b</td></tr></tbody></table>",
     "table caption colgroup col thead tr td tbody tr td"),
    ("<table><col><tr><td></table>", "table colgroup col tbody tr td"),
    ("<div><tr><td>no table</td></tr></div>", "div"),
])
def test_tables_get_their_implied_parts(source, tags):
    elements, _ = build_tree(source)
    assert [e.tag for e in elements[3:]] == tags.split()


def test_formatting_goes_on_after_a_table_with_open_cells():
    elements, _ = build_tree("<p><b>x<div><table><tr><td>y</tr></table>z</div>")
    assert [e.tag for e in elements[3:]] == ["p", "b", "div", "table", "tbody", "tr", "td", "b"]


def test_self_closed_images_end():
    elements, _ = build_tree("<svg class='video-card'/><a href='1'>x</a><svg><path/><g><circle/></g></svg><a href='2'>y</a>")
    assert [(e.tag, e.parent.tag) for e in elements[3:]] == [
        ("svg", "body"), ("a", "body"), ("svg", "body"), ("path", "svg"), ("g", "svg"), ("circle", "g"), ("a", "body")]


@pytest.mark.parametrize("href, url", [
    ("?x=\\b", "https://a.example/p?x=\\b"), ("a\\b", "https://a.example/a/b"), ("?q=it's", "https://a.example/p?q=it%27s"),
    ("https://b.example", "https://b.example/"), ("https://b.example:443/x", "https://b.example/x"), ("http://b.example:443/x", "http://b.example:443/x"),
    ("http://b.example:80", "http://b.example/"), ("https://b.example?x", "https://b.example/?x"), ("mailto:a@b.example", "mailto:a@b.example"),
])
def test_urls_as_a_browser_resolves_them(href, url):
    assert resolve_url("https://a.example/p", href) == url
