"""The main text of web pages: boosted trees judge every part of a page, and the page is decided as a whole.

A page is a tree of blocks whose leaves are runs of text. Each node gets
features: how much text and how many links its subtree holds for its size, the
words in its class, id and role and in those above it, its depth, and how it
compares with its siblings. Trees give each node's chance of holding main text.
The decision is the most likely one for the whole page in which a node is kept
only if all nodes above it are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivist.functions.html_tree import build_tree, collapse
from archivist.llm import boosting
from archivist.llm.page_layouts import ANSWER, ARTICLE_TAGS, ARTICLE_WORDS, PARTS, practice_pages

#: Elements inside a line of text, which do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q ruby rb rp rt s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is not text of the page.
UNSEEN = frozenset("head title script style noscript template iframe noembed noframes object svg math audio video canvas textarea select button datalist".split())

#: Pages sampled for practice texts, texts taken from each and their length, and practice pages made of them.
SAMPLE_PAGES, SAMPLE_TEXTS, SAMPLE_CHARS, PRACTICE_PAGES = 200, 20, 2000, 1500
#: Characters of HTML that are judged together.
GROUP_CHARS = 4_000_000

_OTHER_TAGS = frozenset(tag for tags, _ in PARTS.values() for tag in tags) - {"header"}
_OTHER_WORDS = frozenset(word for part, (_, words) in PARTS.items() for word in words if part != "header")
_HEADER_WORDS = frozenset(PARTS["header"][1])
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STOPS = re.compile(r"[.,;:!?。，、]")
_GROUPS = [frozenset(g.split()) for g in ("h1", "h2 h3 h4 h5 h6", "p blockquote pre figcaption", "ul ol dl li dt dd", "table tbody tr td th")]

#: What is first noted of each node. `of_*` counts names that state another part of the page, a header or the
#: article, in the node itself and then in it and all above it; the rest is of the node's own text.
_FACTS = ("parent", "depth", "of_other", "of_header", "of_article", "in_other", "in_header", "in_article", "group", "runs", "chars", "linked", "stops")


def _stated(tag: str, attrs: dict[str, str], known: dict) -> tuple[int, int, int]:
    """How often an element's names point to other parts of a page, to a header and to the article."""
    names = (tag, attrs.get("class"), attrs.get("id"), attrs.get("role"))
    if names not in known:
        words = {w.lower() for n in names[1:] if n for w in _WORDS.findall(n)}
        known[names] = ((tag in _OTHER_TAGS) + len(words & _OTHER_WORDS), (tag == "header") + len(words & _HEADER_WORDS),
                        (tag in ARTICLE_TAGS) + len(words & frozenset(ARTICLE_WORDS)))
    return known[names]


def _is_unseen(tag: str, attrs: dict[str, str]) -> bool:
    return tag in UNSEEN or "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", "")


def page_nodes(source: str, known: dict) -> tuple[list[tuple], dict[int, str], list[int], list[bool]]:
    """The blocks and text runs of a page in preorder.

    Returns their `_FACTS`, the texts of the runs by node, the last node below
    each node, and whether it holds text marked as the answer. `known` keeps
    what names state.
    """
    elements, segments = build_tree(source)
    facts: list[tuple] = []
    runs: dict[int, str] = {}
    answers: list[bool] = []
    place: list[tuple[int, bool, bool]] = []  # of each element: its block's node (-1 if unseen), and if in a link and in the answer
    stack: list = []
    at, block, fresh, in_answer, linked = 0, -1, True, False, 0
    parts: list[str] = []

    def add(parent: int, names: tuple[int, int, int], *own: int) -> None:
        _, depth, _, _, _, *above = facts[parent][:8] if parent >= 0 else (0, -1, 0, 0, 0, 0, 0, 0)
        facts.append((parent, depth + 1, *names, *(a + b for a, b in zip(above, names)), *own))

    def end_run() -> None:
        nonlocal linked
        text = collapse("".join(parts))
        if text:
            runs[len(facts)] = text
            add(block, (0, 0, 0), facts[block][8], 1, len(text), min(linked, len(text)), len(_STOPS.findall(text)))
            answers.append(in_answer)
        parts.clear()
        linked = 0

    for element in [*elements, None]:
        until = element.seg_start if element else len(segments)
        while at < until:
            while stack[-1].seg_end <= at:
                fresh |= stack.pop().tag not in INLINE
            now, link, answer = place[stack[-1].pos]
            if now >= 0:
                if parts and (fresh or now != block):
                    end_run()
                block, fresh, in_answer = now, False, answer
                parts.append(segments[at])
                linked += len(segments[at]) * link
            at += 1
        if element is None:
            break
        tag, attrs = element.tag, element.attrs
        now, link, answer = place[element.parent.pos] if element.parent else (0, False, False)
        if now < 0 or _is_unseen(tag, attrs):
            place.append((-1, False, False))
        elif tag in INLINE and element.parent:
            place.append((now, link or tag == "a", answer))
            if tag == "br" and parts:
                parts.append(" ")
        else:
            end_run()
            fresh, answer = True, answer or ANSWER in attrs
            group = next((k for k, tags in enumerate(_GROUPS, 1) if tag in tags), 0)
            add(now if element.parent else -1, _stated(tag, attrs, known), group, 0, 0, 0, 0)
            answers.append(False)
            place.append((len(facts) - 1, link, answer))
        stack.append(element)
    end_run()
    last = list(range(len(facts)))
    for k in range(len(facts) - 1, 0, -1):
        parent = facts[k][0]
        last[parent] = max(last[parent], last[k])
        answers[parent] |= answers[k]
    return facts, runs, last, answers


def features(facts: np.ndarray, last: np.ndarray, page: np.ndarray) -> np.ndarray:
    """A row for each node; `page` is the node of the page's root."""
    column = dict(zip(_FACTS, facts.T))
    node = np.arange(len(facts))
    parent = np.where(column["parent"] < 0, node, column["parent"])

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last + 1] - sums[node]

    chars, linked, stops, runs = (below(column[c]).astype(float) for c in ("chars", "linked", "stops", "runs"))
    before = np.cumsum(column["chars"]) - column["chars"]
    siblings = np.bincount(parent, minlength=len(facts))[parent]
    by_parent = np.argsort(parent, kind="stable")
    firsts = np.searchsorted(parent[by_parent], parent)
    nth = np.empty(len(facts))
    nth[by_parent] = node
    alike = np.bincount(parent * 8 + column["group"], minlength=8 * len(facts))[parent * 8 + column["group"]]
    some = chars + 1
    return np.column_stack([
        np.log1p(chars), linked / some, 100 * stops / some, np.log(some / (last - node + 1)), np.log1p(runs), column["depth"],
        chars / (chars[page] + 1), chars / (chars[parent] + 1), (before - before[page]) / (chars[page] + 1),
        siblings, (nth - firsts) / siblings, alike / siblings, np.log(some / ((chars[parent] + 1) / siblings)), linked[parent] / some[parent],
        *(column[c] for c in _FACTS[2:8]), column["runs"], *(column["group"] == g for g in range(1, len(_GROUPS) + 1))])


def _stack(nodes: Sequence[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Facts, last nodes and root nodes of several pages as one forest."""
    sizes = [len(n[0]) for n in nodes]
    start = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
    facts = np.array([f for n in nodes for f in n[0]], np.int64)
    facts[:, 0] = np.where(facts[:, 0] < 0, -1, facts[:, 0] + start)
    return facts, np.array([k for n in nodes for k in n[2]]) + start, start


def decide(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Which nodes of a tree in preorder to keep: the likeliest choice that keeps no node below a dropped one."""
    odds = np.asarray(log_odds)
    keep, drop = (-np.logaddexp(0, -odds)).tolist(), (-np.logaddexp(0, odds)).tolist()
    for k in range(len(parents) - 1, 0, -1):
        keep[parents[k]] += max(keep[k], drop[k])
        drop[parents[k]] += drop[k]
    kept: list[bool] = []
    for parent, yes, no in zip(parents, keep, drop):
        kept.append(yes > no and (parent < 0 or kept[parent]))
    return kept


def main_texts(sources: Sequence[str], trees: boosting.Trees) -> list[str]:
    """The main text of each page: its blocks in page order, with an empty line between them."""
    known: dict = {}
    nodes = [page_nodes(s, known) for s in sources]
    facts, last, start = _stack(nodes)
    odds, texts, at = trees.log_odds(features(facts, last, start)), [], 0
    for page, runs, _, _ in nodes:
        kept = decide([f[0] for f in page], odds[at:at + len(page)])
        texts.append("\n\n".join(text for k, text in runs.items() if kept[k]))
        at += len(page)
    return texts


def _sample_texts(pages: DataFrame, rows: int) -> tuple[list[str], list[str]]:
    """Paragraphs and short phrases of up to `rows` pages, chosen by a hash of page_id."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0):
                found = [r[:SAMPLE_CHARS] for r in page_nodes(source.as_py(), {})[1].values()]
                found = [*sorted(found, key=len)[-SAMPLE_TEXTS // 2:], *found[:SAMPLE_TEXTS // 2]]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["text"])

    full = pages.where("html is not null")
    picked = full.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    found = full.select("page_id", "html").join(F.broadcast(picked), "page_id").select("html").mapInArrow(texts, "text string")
    all_texts = sorted({r.text for r in found.limit(rows * SAMPLE_TEXTS).collect()})
    return [t for t in all_texts if len(t) >= 60] or ["text"], [t for t in all_texts if len(t) < 60] or ["text"]


def train(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> boosting.Trees:
    """Fit the trees on practice pages made of texts from up to `sample_pages` pages."""
    nodes = [page_nodes(s, {}) for s in practice_pages(*_sample_texts(pages, sample_pages), PRACTICE_PAGES)]
    return boosting.fit(features(*_stack(nodes)), np.array([a for n in nodes for a in n[3]], float))


def extract_main_text(pages: DataFrame, trees: boosting.Trees) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of `pages` (page_id, url, html).

    A null or empty page, and one without main text, has an empty text.
    Repeated rows give repeated results; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, sources = 0, 0, []
            for k, source in enumerate(batch.column(2)):
                sources.append(source.as_py() or "")
                held += len(sources[-1])
                if held >= GROUP_CHARS or k == batch.num_rows - 1:
                    texts = main_texts(sources, trees)
                    part = batch.slice(first, len(sources))
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                     names=["page_id", "url", "text", "n_chars"])
                    first, held, sources = k + 1, 0, []

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
