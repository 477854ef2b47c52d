"""Stored pages as element rows, and the page rules that run on them.

`page_elements` is the only step that runs Python: one `mapInArrow` pass
parses each page and emits one row per element with its tag, attributes,
ancestry, preorder position, subtree end, first direct text node, collapsed
descendant text and resolved href. Every rule afterwards is a native Column
predicate, and "first element of the first rule that matches" is a single
aggregation per page of `min(when(rule_k, pos))` columns, so no rule needs
a join of its own.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archivist.functions.columns import contains_any, is_valid_title
from archivist.functions.html_tree import build_tree, collapse, resolve_url, shared_base
from archivist.operators.urls import invalid_reason, is_candidate
from archivist.profile import DEFAULT_PROFILE, Profile

import archivist

# The parse runs in Python workers; shipping this package by value means the
# workers need no copy of it on their path.
cloudpickle.register_pickle_by_value(archivist)

ANCESTOR_ATTRS = ("class", "id", "data-test", "data-test-id", "data-testid")

_MAP = T.MapType(T.StringType(), T.StringType())
ELEMENT_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("parent_pos", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("end_pos", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", _MAP),
    T.StructField("ancestors", T.ArrayType(T.StructType([
        T.StructField("pos", T.IntegerType()),
        T.StructField("end_pos", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("attrs", _MAP),
    ]))),
    T.StructField("first_text", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("href", T.StringType()),
])

#: Bytes, about, that one output batch may hold.
_FLUSH_SIZE = 4_000_000

_ARROW_MAP = pa.map_(pa.string(), pa.string())
_PLAIN = {
    "capture_id": pa.int64(), "pos": pa.int32(), "parent_pos": pa.int32(), "depth": pa.int32(), "end_pos": pa.int32(),
    "tag": pa.string(), "first_text": pa.string(), "text": pa.string(), "href": pa.string(),
}


class _Maps:
    """A growing column of attribute maps, held as flat keys and values."""

    def __init__(self):
        self.ends, self.keys, self.values = [0], [], []

    def add(self, attrs: Mapping[str, str], keep=None) -> None:
        for k, v in attrs.items():
            if keep is None or k in keep:
                self.keys.append(k)
                self.values.append(v)
        self.ends.append(len(self.keys))

    def column(self) -> pa.Array:
        return pa.MapArray.from_arrays(pa.array(self.ends, pa.int32()), pa.array(self.keys, pa.string()), pa.array(self.values, pa.string()))


class _ElementColumns:
    """The columns of one output batch.

    An element that has others below it is held once, and their ancestors are
    lists of places among those; Arrow copies the elements in at the end.
    """

    def __init__(self, text_tags, ancestor_tags, keep_attrs, flags, resolve):
        self.resolve = resolve
        self.text_tags, self.ancestor_tags, self.keep_attrs = text_tags, ancestor_tags, keep_attrs
        self.plain = {name: [] for name in _PLAIN}
        self.flags = {name: [] for name in flags}
        self.attrs = _Maps()
        self.parents, self.parent_attrs = [], _Maps()
        self.path, self.places = [], array("i")  # from the root down to the latest parent
        self.above, self.above_ends = array("i"), array("i", [0])
        self.size = 0

    def start_page(self) -> None:
        self.path, self.places = [], array("i")

    def _go_to(self, parent) -> None:
        """Make `path` lead down to `parent`."""
        new = []
        while parent is not None and not (parent.depth < len(self.path) and self.path[parent.depth] is parent):
            new.append(parent)
            parent = parent.parent
        shared = 0 if parent is None else parent.depth + 1
        del self.path[shared:], self.places[shared:]
        for el in reversed(new):
            self.path.append(el)
            self.places.append(len(self.parents))
            self.parents.append((el.pos, el.end_pos, el.depth, el.tag))
            self.parent_attrs.add(el.attrs, self.keep_attrs)

    def add(self, capture_id, url, el, segs, marks) -> None:
        href = el.attrs.get("href")
        text = None
        if self.text_tags is None or el.tag in self.text_tags:
            text = collapse("".join(segs[el.seg_start:el.seg_end]))
        row = (capture_id, el.pos, None if el.parent is None else el.parent.pos, el.depth, el.end_pos, el.tag, el.first_text, text,
               None if href is None else self.resolve(shared_base(url, href), href))
        for column, value in zip(self.plain.values(), row):
            column.append(value)
        for column, value in zip(self.flags.values(), marks):
            column.append(value)
        self.attrs.add(el.attrs)
        self.size += 200 + len(text or "") + len(el.first_text or "")
        if self.ancestor_tags is None or el.tag in self.ancestor_tags:
            self._go_to(el.parent)
            self.above.extend(self.places)
            self.size += 50 * len(self.places)
        self.above_ends.append(len(self.above))

    def _ancestors(self) -> pa.Array:
        pos, end_pos, depth, tag = zip(*self.parents) if self.parents else ((), (), (), ())
        held = pa.StructArray.from_arrays(
            [pa.array(pos, pa.int32()), pa.array(end_pos, pa.int32()), pa.array(depth, pa.int32()), pa.array(tag, pa.string()),
             self.parent_attrs.column()], ["pos", "end_pos", "depth", "tag", "attrs"])
        return pa.ListArray.from_arrays(pa.array(self.above_ends, pa.int32()), held.take(pa.array(self.above, pa.int32())))

    def batch(self) -> pa.RecordBatch:
        made = {name: pa.array(values, _PLAIN[name]) for name, values in self.plain.items()}
        made |= {"attrs": self.attrs.column(), "ancestors": self._ancestors()}
        made |= {name: pa.array(values, pa.bool_()) for name, values in self.flags.items()}
        names = [*ELEMENT_SCHEMA.names, *self.flags]
        return pa.RecordBatch.from_arrays([made[n] for n in names], names)


def _element_batches(batches: Iterable[pa.RecordBatch], text_tags, keep_attrs, flags=(), ancestor_tags=None) -> Iterable[pa.RecordBatch]:
    # The pages of a site repeat its menus.
    resolve = lru_cache(maxsize=4096)(resolve_url)
    new = lambda: _ElementColumns(text_tags, ancestor_tags, keep_attrs, flags, resolve)
    out = new()
    for batch in batches:
        columns = [batch.column(name) for name in ("capture_id", "url", "html", *flags)]
        # A batch may hold thousands of pages, so they become Python texts one at a time.
        for row in range(batch.num_rows):
            capture_id, url, page, *marks = (c[row].as_py() for c in columns)
            if page is None:
                continue
            elements, segs = build_tree(page)
            out.start_page()
            for el in elements:
                out.add(capture_id, url, el, segs, marks)
                # Deeply nested pages repeat ancestors and text, so a page may take several batches.
                if out.size >= _FLUSH_SIZE:
                    yield out.batch()
                    out = new()
    if out.size:
        yield out.batch()


def page_elements(pages: DataFrame, text_tags: Sequence[str] | None = None,
                  ancestor_attrs: Sequence[str] | None = ANCESTOR_ATTRS,
                  flags: Mapping[str, Column] | None = None, ancestor_tags: Sequence[str] | None = None) -> DataFrame:
    """One row per element of every page with non-null html.

    `pages` needs capture_id, url and html; only those columns are shipped to
    Python. Descendant text is the largest column, so `text_tags` limits the
    elements that carry it (None: all, empty: none). `ancestor_attrs` limits
    the attributes copied into each ancestor (None keeps all of them). `flags`
    are true-or-false facts about a page that each of its elements carries.
    `ancestor_tags` limits the elements that carry their ancestors, like
    `text_tags`; the others have an empty list.
    """
    keep = None if ancestor_attrs is None else frozenset(ancestor_attrs)
    tags = None if text_tags is None else frozenset(text_tags)
    above = None if ancestor_tags is None else frozenset(ancestor_tags)
    flags = flags or {}
    src = pages.select("capture_id", "url", "html", *[c.alias(n) for n, c in flags.items()]).where(F.col("html").isNotNull())
    schema = T.StructType(ELEMENT_SCHEMA.fields + [T.StructField(n, T.BooleanType()) for n in flags])
    names = tuple(flags)
    return src.mapInArrow(lambda it: _element_batches(it, tags, keep, names, above), schema)


# Predicates -------------------------------------------------------------------

def attr(name: str, attrs: Column | None = None) -> Column:
    return F.try_element_at(F.col("attrs") if attrs is None else attrs, F.lit(name))


def has_attr(name: str) -> Column:
    return attr(name).isNotNull()


def attr_eq(name: str, value: str, attrs: Column | None = None) -> Column:
    return F.coalesce(attr(name, attrs) == value, F.lit(False))


def attr_contains(name: str, value: str, attrs: Column | None = None) -> Column:
    return F.coalesce(attr(name, attrs).contains(value), F.lit(False))


def has_class(token: str, attrs: Column | None = None) -> Column:
    """The class attribute holds `token` as a whole white-space separated token."""
    tokens = F.split(attr("class", attrs), r"[ \t\n\f\r]+")
    return F.coalesce(F.array_contains(tokens, token), F.lit(False))


def tag_is(*tags: str) -> Column:
    return F.col("tag").isin(*tags)


def text_has(value: str) -> Column:
    """The element's first direct text node contains `value` (XPath contains(text(), ...))."""
    return F.coalesce(F.col("first_text").contains(value), F.lit(False))


def inside(pred: Callable[[Column], Column]) -> Column:
    """Some ancestor satisfies `pred`, which receives the ancestor struct."""
    return F.coalesce(F.exists("ancestors", pred), F.lit(False))


def anc_class(token: str) -> Callable[[Column], Column]:
    return lambda a: has_class(token, a["attrs"])


# Rule sets --------------------------------------------------------------------

def link_rules() -> list[Column]:
    """The fourteen ordered item-link rules, each a predicate on an `a` element."""
    a = tag_is("a")
    never = F.lit(False)
    return [
        a & attr_eq("data-test-id", "movie-card"),
        a & attr_contains("data-testid", "movie"),
        a & attr_contains("data-testid", "video"),
        a & inside(anc_class("video-card")),
        a & inside(anc_class("movie-card")),
        never,  # a selector the browser rejects as invalid
        never,  # a selector the browser rejects as invalid
        a & inside(lambda x: attr_contains("data-test", "video", x["attrs"])),
        a & inside(lambda x: attr_contains("data-test", "movie", x["attrs"])),
        a & inside(lambda x: (x["tag"] == "div") & attr_contains("class", "video", x["attrs"])),
        a & inside(lambda x: (x["tag"] == "div") & attr_contains("class", "movie", x["attrs"])),
        a & inside(lambda x: x["tag"] == "article") & attr_contains("href", "/video/"),
        a & inside(anc_class("thumbnail")),
        a & inside(anc_class("video-thumbnail")),
    ]


def probe_rules() -> list[Column]:
    """The nine probes that show a page lists items at all."""
    a = tag_is("a")
    return [
        a & attr_eq("data-test-id", "movie-card"),
        a & attr_contains("data-testid", "movie"),
        a & attr_contains("data-testid", "video"),
        has_class("video-card"),
        has_class("movie-card"),
        a & attr_contains("href", "/video/"),
        a & attr_contains("href", "/movie/"),
        attr_contains("data-test", "video"),
        attr_contains("data-test", "movie"),
    ]


def signed_in_rules() -> list[Column]:
    """Page markers of a signed-in session."""
    a = tag_is("a")
    return [
        a & attr_contains("href", "/video/mine"),
        a & attr_contains("href", "/my-movies"),
        tag_is("button") & text_has("Profile"),
        tag_is("div") & attr_contains("class", "user-menu"),
        attr_contains("data-test-id", "user"),
        has_class("user-avatar"),
        a & text_has("My Videos"),
        a & text_has("Dashboard"),
    ]


def login_wall_rules() -> list[Column]:
    """Ordered rules that find a sign-in control or form."""
    return [
        tag_is("a") & text_has("Log in"),
        tag_is("a") & text_has("Sign in"),
        tag_is("button") & text_has("Log in"),
        tag_is("button") & text_has("Sign in"),
        has_class("login-btn"),
        attr_eq("data-test-id", "login-button"),
        tag_is("input") & attr_eq("name", "email"),
    ]


def _div_class_is(value: str) -> Callable[[Column], Column]:
    return lambda x: (x["tag"] == "div") & attr_eq("class", value, x["attrs"])


def _enabled() -> Column:
    return ~has_attr("disabled") & ~has_attr("hidden")


def primary_control_rules() -> list[Column]:
    """Ordered rules for the download control."""
    rules = [
        tag_is("span") & text_has("Download"),
        tag_is("button") & text_has("Download"),
        tag_is("button") & text_has("download"),
        tag_is("a") & text_has("Download"),
        tag_is("a") & text_has("download"),
        tag_is("button") & attr_contains("class", "download"),
        tag_is("a") & attr_contains("class", "download"),
        tag_is("span") & attr_contains("class", "download"),
        attr_contains("data-test-id", "download"),
        attr_contains("data-testid", "download"),
        has_class("download-btn"),
        has_class("download-button"),
    ]
    return [r & _enabled() for r in rules]


def confirm_control_rules() -> list[Column]:
    """Ordered rules for a confirmation control shown after the download control."""
    button_dl = tag_is("button") & text_has("Download")
    rules = [
        button_dl,
        tag_is("span") & text_has("Download"),
        tag_is("button") & text_has("Confirm"),
        tag_is("button") & text_has("OK"),
        tag_is("button") & text_has("Yes"),
    ] + [button_dl & inside(_div_class_is(c)) for c in ("modal", "popup", "dialog")]
    return [r & _enabled() for r in rules]


# Page jobs --------------------------------------------------------------------

def extract_links(elements: DataFrame) -> DataFrame:
    """One row per (page, rule, anchor) that an item-link rule matches; an anchor repeats per rule."""
    ranks = F.array(*[F.when(r, F.lit(i)) for i, r in enumerate(link_rules(), start=1)])
    hits = elements.where(tag_is("a")).select(
        "capture_id", "pos", "href", "text", F.explode(F.filter(ranks, lambda x: x.isNotNull())).alias("rule_rank")
    )
    return hits.select("capture_id", F.col("rule_rank").cast("int"), "pos", "href", "text")


def _any(rules: Sequence[Column]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | r
    return out


def _not_found() -> dict[str, Column]:
    return {"not_found": F.lower("html").contains("not found")}


def _noted(elements: DataFrame, marks: Mapping[str, Column], *keep: str) -> DataFrame:
    """Of each element only what `marks` say, and of the elements only a page's root and those with a mark.

    An aggregation that keeps texts sorts its input, so that should be small.
    """
    told = [F.coalesce(F.col(n), F.lit(False)) if t == "boolean" else F.col(n).isNotNull()
            for n, t in elements.select(*[c.alias(n) for n, c in marks.items()]).dtypes]
    return elements.select("capture_id", "pos", *keep, *[c.alias(n) for n, c in marks.items()]).where(_any([F.col("pos") == 0, *told]))


def _by_name(marks: Mapping[str, Column]) -> dict[str, Column]:
    return {n: F.col(n) for n in marks}


def _signal_marks() -> dict[str, Column]:
    return {"has_items": _any(probe_rules()), "page_mark": _any(signed_in_rules()), "title_el": F.when(tag_is("title"), F.struct("pos", "text"))}


def _signal_parts(marks: Mapping[str, Column]) -> list[Column]:
    """Aggregates of a page's elements that tell whether it is an error page, lists items or shows a session."""
    return [
        F.bool_or(marks["has_items"]).alias("has_items"),
        F.bool_or(marks["page_mark"]).alias("page_mark"),
        F.min(marks["title_el"]).alias("title_el"),
        F.bool_or("not_found").alias("not_found"),
    ]


def page_signals(pages: DataFrame) -> DataFrame:
    """Everything the listing and session jobs need from a page, in one parse and one aggregation.

    One row per page with html: has_items (a probe matched), page_mark (a
    signed-in marker matched), login_rank/login_pos (first sign-in rule and
    its first element, null if none), page_title (text of the first `title`
    element) and not_found (the raw source says "not found", any case).
    """
    login = login_wall_rules()
    elements = page_elements(pages, text_tags=("title",), flags=_not_found(), ancestor_tags=())
    marks = _signal_marks()
    logins = {f"l{i}": F.when(r, F.col("pos")) for i, r in enumerate(login, start=1)}
    agg = _noted(elements, marks | logins, "not_found").groupBy("capture_id").agg(
        *_signal_parts(_by_name(marks)), *[F.min(n).alias(n) for n in logins])
    first_login = F.coalesce(*[
        F.when(F.col(f"l{i}").isNotNull(), F.struct(F.lit(i).alias("rank"), F.col(f"l{i}").alias("pos")))
        for i in range(1, len(login) + 1)
    ])
    return agg.select(
        "capture_id", "has_items", "page_mark", first_login["rank"].alias("login_rank"), first_login["pos"].alias("login_pos"),
        F.col("title_el.text").alias("page_title"), "not_found",
    )


def flag_item_pages(signals: DataFrame) -> DataFrame:
    """has_items per page with html: any element matches any of the nine probes."""
    return signals.select("capture_id", "has_items")


def is_error_col() -> Column:
    """A soft error page: the page title mentions an error, or the source says "not found"."""
    return F.coalesce(F.lower("page_title").contains("error"), F.lit(False)) | F.col("not_found")


def flag_error_pages(signals: DataFrame) -> DataFrame:
    """is_error per page with html."""
    return signals.select("capture_id", is_error_col().alias("is_error"))


def flag_signed_in(signals: DataFrame, pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per capture, whether it was made inside a session: `page` markers first, then `url` markers."""
    out = pages.select("capture_id", "url").join(signals.select("capture_id", "page_mark"), "capture_id", "left")
    evidence = (
        F.when(F.coalesce("page_mark", F.lit(False)), F.lit("page"))
        .when(contains_any(F.col("url"), profile.signed_in_urls), F.lit("url"))
    )
    return out.select("capture_id", evidence.isNotNull().alias("signed_in"), evidence.alias("evidence"))


def detect_login_wall(signals: DataFrame) -> DataFrame:
    """Per page, the first sign-in rule that matches and its first element."""
    return signals.where(F.col("login_rank").isNotNull()).select(
        "capture_id", F.col("login_rank").cast("int").alias("rule_rank"), F.col("login_pos").alias("pos")
    )


def find_download_controls(elements: DataFrame) -> DataFrame:
    """Per page, the download control and a confirmation control that is a different element."""
    prim = primary_control_rules()
    conf = confirm_control_rules()
    firsts = elements.groupBy("capture_id").agg(
        *[F.min(F.when(r, F.col("pos"))).alias(f"p{i}") for i, r in enumerate(prim, start=1)],
        *[F.min(F.when(r, F.col("pos"))).alias(f"c{i}") for i, r in enumerate(conf, start=1)],
    )
    primary = F.coalesce(*[
        F.when(F.col(f"p{i}").isNotNull(), F.struct(F.lit(i).alias("rule"), F.col(f"p{i}").alias("pos")))
        for i in range(1, len(prim) + 1)
    ])
    with_primary = firsts.select("*", primary.alias("pm")).where(F.col("pm").isNotNull())
    confirms = F.array(*[F.col(f"c{i}") for i in range(1, len(conf) + 1)])
    confirm = F.get(F.filter(confirms, lambda x: x.isNotNull() & (x != F.col("pm.pos"))), 0)
    return with_primary.select(
        "capture_id",
        F.col("pm.rule").alias("primary_rule"),
        F.col("pm.pos").alias("primary_pos"),
        confirm.alias("confirm_pos"),
    )


def _census_parts() -> list[Column]:
    is_link = tag_is("a") & has_attr("href")
    return [
        F.count_if(is_link).alias("n_links"),
        F.count_if(is_link & F.coalesce(F.col("href").contains("/video/"), F.lit(False))).alias("n_item_links"),
        F.count_if(tag_is("img")).alias("n_images"),
    ]


def page_census(elements: DataFrame) -> DataFrame:
    """Per page with html: anchors with an href, those resolving to an item path, and images."""
    return elements.groupBy("capture_id").agg(*_census_parts())


def page_overview(pages: DataFrame, n: int = 10, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per page with html, what shows why a crawl found no items there, from one parse and one aggregation.

    Columns: page_title, the counts of `page_census`, the first `n` links and
    item links (texts cut to 50 and 30 characters; item links without text say
    so), has_candidates (an item-link rule matches a link that looks like one
    item's), and has_items and not_found as in `page_signals`.
    """
    elements = page_elements(pages, text_tags=("a", "title"), flags=_not_found(), ancestor_tags=("a",))
    link = tag_is("a") & has_attr("href")
    marks = {
        "title_el": F.when(tag_is("title"), F.struct("pos", "text")),
        "link": F.when(link, F.struct("pos", "href", "text")),
        "is_item": link & F.coalesce(F.col("href").contains("/video/"), F.lit(False)),
        "is_image": tag_is("img"),
        "has_items": _any(probe_rules()),
        "has_candidates": tag_is("a") & _any(link_rules()) & is_candidate(F.col("href"), profile),
    }

    def first(found: Column, text: Callable[[Column], Column]) -> Column:
        return F.transform(F.slice(F.array_sort(F.collect_list(found)), 1, n), lambda x: F.struct(x["href"].alias("href"), text(x["text"]).alias("text")))

    return _noted(elements, marks, "not_found").groupBy("capture_id").agg(
        F.coalesce(F.min("title_el")["text"], F.lit("")).alias("page_title"),
        F.count("link").alias("n_links"), F.count_if("is_item").alias("n_item_links"), F.count_if("is_image").alias("n_images"),
        first(F.col("link"), lambda t: F.substring(t, 1, 50)).alias("first_links"),
        first(F.when(F.col("is_item"), F.col("link")), lambda t: F.when(t == "", F.lit("No text")).otherwise(F.substring(t, 1, 30))).alias("item_links"),
        F.bool_or("has_items").alias("has_items"), F.coalesce(F.bool_or("has_candidates"), F.lit(False)).alias("has_candidates"),
        F.bool_or("not_found").alias("not_found"),
    )


def _direct_title_rules() -> list[Column]:
    return [
        tag_is("h1"), tag_is("h2"), tag_is("h3"),
        has_class("video-title"), has_class("title"), has_class("video-name"), has_class("media-title"),
        attr_eq("data-test-id", "video-title"), attr_eq("data-testid", "video-title"),
    ]


#: Elements whose ancestors the title rules ask for.
TITLE_ANCESTORS = ("span",)


def _title_marks() -> dict[str, Column]:
    long_text = F.coalesce(F.length("first_text") > 3, F.lit(False))
    is_span = tag_is("span") & text_has("Download") & (F.size("ancestors") >= 2)
    place = lambda at, name: F.struct(*[F.element_at("ancestors", at)[c].alias(c) for c in ("pos", "end_pos", "depth")]).alias(name)
    return {
        **{f"t{i}": r for i, r in enumerate(_direct_title_rules(), start=1)},
        "span": F.when(is_span, F.struct(place(-1, "par"), place(-2, "gp"))),
        "cand": F.when(tag_is("h1", "h2", "h3") | long_text, F.struct("pos", "depth", "tag", "text", long_text.alias("long_text"))),
    }


def _title_parts(marks: Mapping[str, Column]) -> list[Column]:
    """Aggregates that `_offered_title` reads: first elements of direct rules, and what stands near download spans."""
    return [
        *[F.min(F.when(marks[f"t{i}"], F.struct("pos", "text"))).alias(f"t{i}") for i in range(1, len(_direct_title_rules()) + 1)],
        F.collect_list(marks["span"]).alias("spans"),
        F.collect_list(marks["cand"]).alias("cands"),
    ]


def _offered_title(profile: Profile) -> Column:
    def first_near(cond) -> Column:
        hits = F.filter("cands", lambda c: F.exists("spans", lambda s: cond(c, s)))
        return F.array_min(hits)["text"]

    def below_gp(c, s):
        return (c["pos"] > s["gp"]["pos"]) & (c["pos"] <= s["gp"]["end_pos"])

    def before(c, s):
        return ((c["pos"] > s["gp"]["pos"]) & (c["pos"] < s["par"]["pos"])
                & (c["depth"] > s["par"]["depth"]) & c["long_text"])

    def after(c, s):
        return ((c["pos"] > s["par"]["end_pos"]) & (c["pos"] <= s["gp"]["end_pos"])
                & (c["depth"] > s["par"]["depth"]) & c["long_text"])

    offered = [F.col(f"t{i}.text") for i in range(1, len(_direct_title_rules()) + 1)] + [
        first_near(lambda c, s: below_gp(c, s) & (c["tag"] == "h1")),
        first_near(lambda c, s: below_gp(c, s) & (c["tag"] == "h2")),
        first_near(lambda c, s: below_gp(c, s) & (c["tag"] == "h3")),
        first_near(before),
        first_near(after),
    ]
    return F.get(F.filter(F.array(*offered), lambda t: is_valid_title(t, profile)), 0)


def extract_page_title(elements: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per page with html, the first text offered by the fourteen title rules that is a valid title.

    Rules 1-9 test each element alone. Rules 10-14 look around each span
    whose first text node says "Download": headings below the span's
    grandparent, then descendants of the siblings before and after the span's
    parent. With preorder positions and subtree ends those are range tests.
    One aggregation per page keeps the first element of each direct rule and
    the page's few spans and candidate elements; the relative rules are then
    evaluated on those arrays, so no join is needed.
    """
    marks = _title_marks()
    return _noted(elements, marks, "text").groupBy("capture_id").agg(*_title_parts(_by_name(marks))).select("capture_id", _offered_title(profile).alias("title"))


def page_facts(pages: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per page with everything that reports ask of it, from one parse and one aggregation.

    `pages` needs capture_id (each once), url and html. Columns: title,
    is_error, has_items, signed_in, login_wall, has_download, n_links,
    n_item_links, n_images, n_items (different valid item URLs). Without html
    all are null but signed_in, which the URL can still tell.
    """
    elements = page_elements(pages, flags=_not_found())
    link, href = tag_is("a") & _any(link_rules()), F.col("href")
    valid = link & is_candidate(href, profile) & invalid_reason(href, profile).isNull()
    parsed = elements.groupBy("capture_id").agg(
        *_title_parts(_title_marks()), *_signal_parts(_signal_marks()), *_census_parts(),
        F.bool_or(_any(login_wall_rules())).alias("login_wall"), F.bool_or(_any(primary_control_rules())).alias("has_download"),
        F.size(F.collect_set(F.when(valid, href))).cast("long").alias("n_items"),
    ).withColumn("page_title", F.col("title_el.text"))
    found = parsed.select(
        "capture_id", _offered_title(profile).alias("title"), is_error_col().alias("is_error"), "has_items", "page_mark", "login_wall", "has_download",
        "n_links", "n_item_links", "n_images", "n_items")
    signed_in = F.coalesce("page_mark", F.lit(False)) | contains_any(F.col("url"), profile.signed_in_urls)
    return pages.select("capture_id", "url").join(found, "capture_id", "left").select(
        "capture_id", "title", "is_error", "has_items", signed_in.alias("signed_in"), "login_wall", "has_download",
        "n_links", "n_item_links", "n_images", "n_items")
