"""Practice pages for the text extractor: known layouts, filled with the corpus's own words.

Web pages do not say which of their text is the article, so the extractor
learns from pages whose answer is known. They vary what real sites vary: which
parts there are and where, whether a tag, a class or nothing names a part, and
how deeply the article is wrapped.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

#: Marks the elements that hold the article; the extractor never reads it.
ANSWER = "data-answer"

#: Parts that are not the article: tags that state the part, and words that sites use in class names and ids.
PARTS = {
    "menu": (["nav", "menu"], ["nav", "navbar", "navigation", "menu", "breadcrumbs", "toolbar", "tabs", "pager", "pagination", "skip"]),
    "header": (["header"], ["header", "masthead", "topbar", "branding", "logo"]),
    "footer": (["footer"], ["footer", "bottom", "copyright", "legal", "colophon", "imprint"]),
    "sidebar": (["aside"], ["sidebar", "aside", "rail", "widget", "related", "recommended", "trending", "popular", "teaser"]),
    "notice": (["dialog"], ["notice", "cookie", "consent", "gdpr", "banner", "popup", "modal", "overlay", "alert", "disclaimer", "paywall"]),
    "advert": ([], ["ad", "ads", "advert", "advertisement", "adsense", "sponsor", "sponsored", "promo", "promotion", "outbrain", "taboola"]),
    "form": (["form"], ["form", "newsletter", "subscribe", "signup", "login", "search", "contact", "poll"]),
    "share": ([], ["share", "sharing", "social", "follow", "tags", "print", "meta"]),
    "comments": ([], ["comment", "comments", "respond", "reply", "replies", "disqus", "discussion", "reactions", "feedback"]),
}
ARTICLE_TAGS = ["article", "main"]
ARTICLE_WORDS = ["article", "post", "story", "entry", "content", "body", "main", "text", "prose", "blog", "news"]
_NEUTRAL = ["row", "col", "box", "wrap", "inner", "container", "block", "site", "page", "left", "center", "clearfix", "grid"]


class _Page:
    def __init__(self, rng: random.Random, prose: Sequence[str], phrases: Sequence[str]):
        self.rng, self.prose, self.phrases = rng, prose, phrases

    def sentence(self) -> str:
        words = self.rng.choice(self.prose).split()
        most = self.rng.choice((3, 12, 40, 120, 400))
        return html.escape(" ".join(words[:self.rng.randint(1, most)]))

    def phrase(self) -> str:
        return html.escape(self.rng.choice(self.phrases))

    def links(self) -> str:
        items = [f'<a href="/{k}">{self.phrase()}</a>' for k in range(self.rng.randint(1, 12))]
        return f"<ul>{''.join(f'<li>{i}</li>' for i in items)}</ul>" if self.rng.random() < 0.7 else " ".join(items)

    def box(self, content: str, tags: Sequence[str], words: Sequence[str], silent: float = 0.0) -> str:
        """`content` in an element that a tag, a class, an id or nothing names."""
        kind = self.rng.random()
        if kind < silent:
            return f'<div class="{self.rng.choice(_NEUTRAL)}">{content}</div>'
        if tags and kind < 0.5 + silent / 2:
            tag = self.rng.choice(tags)
            return f"<{tag}>{content}</{tag}>"
        other = self.rng.choice(_NEUTRAL + ["top", "main", "page", "post", "article", "site"])
        name = self.rng.choice(("{0}", "{0}-{1}", "{1}-{0}", "{1} {0}", "{1}_{0}")).format(self.rng.choice(words), other)
        tag = self.rng.choice(("div", "div", "section", "ul" if content.startswith("<li") else "div"))
        return f'<{tag} {self.rng.choice(("class", "class", "id"))}="{name}">{content}</{tag}>'

    def part(self, kind: str) -> str:
        heading = f"<h3>{self.phrase()}</h3>" if self.rng.random() < 0.4 else ""
        if kind == "comments":
            one = [f"<div><b>{self.phrase()}</b><p>{self.sentence()}</p><a href='#'>{self.phrase()}</a></div>" for _ in range(self.rng.randint(1, 8))]
            content = heading + "".join(one)
        elif kind in ("notice", "advert"):
            content = heading + self.rng.choice(("<p>{}</p>", "{}", "<div>{}</div>")).format(self.sentence()) + self.rng.choice(("", f"<a href='/ok'>{self.phrase()}</a>"))
        elif kind == "footer":
            content = self.rng.choice(("&copy; {}", "<p>{}</p>", "&copy; {} &middot; {}")).format(self.phrase(), self.sentence()) + self.rng.choice(("", self.links()))
        elif kind == "header":
            content = self.rng.choice(("<a href='/'>{}</a>", "<h1>{}</h1>", "<p>{}</p>")).format(self.phrase()) + self.rng.choice(("", self.links()))
        elif kind == "form":
            content = heading + f"<label>{self.phrase()}</label><input name='q'><p>{self.sentence()}</p>"
        else:
            content = heading + self.links() + self.rng.choice(("", f"<p>{self.sentence()}</p>"))
        return self.box(content, *PARTS[kind], silent=0.2 if kind in ("menu", "sidebar") else 0.0)

    def article(self) -> str:
        rng, blocks = self.rng, []
        for _ in range(rng.choice((1, 2, 4, 8, 20))):
            kind = rng.random()
            if kind < 0.8:
                text = self.sentence()
                blocks.append(rng.choice(("<p {a}>{t}</p>",) * 5 + ("<p {a}><b>{t}<br>", "<div {a}>{t}</div>", "<p {a}>{t} <a href='/x'>{w}</a></p>")).format(
                    a=ANSWER, t=text, w=self.phrase()))
            elif kind < 0.87:
                blocks.append(f"<h2 {ANSWER}>{self.phrase()}</h2>")
            elif kind < 0.93:
                blocks.append("<ul>" + "".join(f"<li {ANSWER}>{self.sentence()}</li>" for _ in range(rng.randint(1, 6))) + "</ul>")
            else:
                blocks.append(rng.choice(("<blockquote {a}>{t}</blockquote>", "<pre {a}>{t}</pre>", "<table><tr><td {a}>{t}</td></tr></table>",
                                          "<figure><img src='i'><figcaption {a}>{t}</figcaption></figure>")).format(a=ANSWER, t=self.sentence()))
        if rng.random() < 0.4:
            blocks.insert(rng.randint(0, len(blocks)), self.part(rng.choice(("advert", "share", "form", "sidebar", "notice"))))
        title = f"<h1 {ANSWER}>{self.phrase() if rng.random() < 0.5 else self.sentence()}</h1>"
        if rng.random() < 0.2:
            title = f"<header>{title}</header>"
        if rng.random() < 0.9:
            blocks.insert(0, title)
        return self.box("".join(blocks), ARTICLE_TAGS, ARTICLE_WORDS, silent=0.15)

    def whole(self) -> str:
        rng = self.rng
        before = [k for k in ("header", "menu", "notice", "advert", "form") if rng.random() < 0.45]
        after = [k for k in ("comments", "sidebar", "share", "advert", "form", "notice", "footer") if rng.random() < 0.4]
        rng.shuffle(before)
        near = [self.article()]
        if rng.random() < 0.3:
            near.insert(rng.randint(0, 1), self.part(rng.choice(("sidebar", "comments"))))
        body = "".join(near)
        for _ in range(rng.randint(0, 3)):
            body = f'<div class="{rng.choice(_NEUTRAL)}">{body}</div>'
        return "<html><body>" + "".join(map(self.part, before)) + body + "".join(map(self.part, after)) + "</body></html>"


def practice_pages(prose: Sequence[str], phrases: Sequence[str], pages: int) -> list[str]:
    """`pages` pages with texts from `prose` and `phrases`; the article's blocks carry the attribute `ANSWER`."""
    rng = random.Random(7)
    return [_Page(rng, prose, phrases).whole() for _ in range(pages)]
