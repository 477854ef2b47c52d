"""Build the element tree of a stored page, close to how a browser builds it.

Python's `html.parser` only tokenizes. This module adds the parts of the
HTML tree-construction rules that change which elements exist and where
they sit: implied html/head/body, void elements, raw-text elements (script,
style, noscript), RCDATA title and textarea, implied end tags (p, li, dd,
dt, option, table cells), scope checks on end tags, `</p>` and `</br>` without
an opening tag, and reopening of formatting elements (b, i, a, ...) that a
block closed early. Tags cut off at the end of a truncated page are dropped,
as a browser drops them; template contents are not part of the document.

The result is a list of element records in preorder, which the page jobs
turn into rows.
"""

from __future__ import annotations

import html as _html
import re
from html.parser import HTMLParser
from urllib.parse import quote, urljoin, urlsplit, urlunsplit

VOID = frozenset(
    "area base basefont bgsound br col embed frame hr image img input keygen link meta param source track wbr".split()
)
RAW_TEXT = frozenset("script style noscript iframe noembed noframes xmp".split())
RCDATA = frozenset(("title", "textarea"))
HEAD_TAGS = frozenset("base basefont bgsound link meta title noscript script style template".split())
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset figcaption figure
    footer header hgroup main menu nav ol p search section summary ul h1 h2 h3 h4 h5 h6 pre listing
    form li dd dt plaintext table hr xmp""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
SPECIAL = frozenset(
    """address applet area article aside base basefont bgsound blockquote body br button caption center
    col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset
    h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing main marquee
    menu meta nav noembed noframes noscript object ol p param plaintext pre script search section
    select source style summary table tbody td template textarea tfoot th thead title tr track ul wbr
    xmp""".split()
)
RECONSTRUCT_BEFORE = FORMATTING | frozenset("applet marquee object area br embed img keygen wbr input image select".split())
TABLE_SECTIONS = frozenset("tbody thead tfoot".split())
TABLE_PARTS = TABLE_SECTIONS | frozenset("caption colgroup col tr td th".split())
FOREIGN = frozenset(("svg", "math"))
_WS_ONLY = re.compile(r"^[ \t\n\f\r]*$")


class Element:
    __slots__ = ("pos", "parent", "depth", "tag", "attrs", "first_text", "_ft_open", "seg_start", "seg_end",
                 "end_pos")

    def __init__(self, pos, parent, tag, attrs, seg_start):
        self.pos = pos
        self.parent = parent
        self.depth = 0 if parent is None else parent.depth + 1
        self.tag = tag
        self.attrs = attrs
        self.first_text = None
        self._ft_open = False
        self.seg_start = seg_start
        self.seg_end = None
        self.end_pos = pos


def _attr_dict(attrs) -> dict[str, str]:
    out: dict[str, str] = {}
    for k, v in attrs:
        if k not in out:  # the first of repeated attributes wins
            out[k] = "" if v is None else v
    return out


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.segs: list[str] = []
        self.stack: list[Element] = []
        self.active: list[Element | None] = []  # active formatting elements; None is a marker
        self.html_el = self.head_el = self.body_el = None
        self.head_closed = False
        self.form_open = False
        self.raw_owner: Element | None = None
        self.template_depth = 0

    # tree primitives ---------------------------------------------------------
    def _new(self, tag, attrs) -> Element:
        parent = self.stack[-1] if self.stack else None
        el = Element(len(self.elements), parent, tag, attrs, len(self.segs))
        if parent is not None:
            parent._ft_open = False
        self.elements.append(el)
        return el

    def _push(self, tag, attrs) -> Element:
        el = self._new(tag, attrs)
        self.stack.append(el)
        return el

    def _pop(self) -> Element:
        el = self.stack.pop()
        self._close(el)
        return el

    def _close(self, el):
        el.seg_end = len(self.segs)
        el.end_pos = len(self.elements) - 1

    def _pop_until(self, tags):
        while self.stack:
            el = self._pop()
            if el.tag in tags:
                return

    def _in_scope(self, tags, extra=frozenset()) -> bool:
        for el in reversed(self.stack):
            if el.tag in tags:
                return True
            if el.tag in SCOPE_BOUNDARY or el.tag in extra:
                return False
        return False

    def _close_p(self):
        if self._in_scope({"p"}, {"button"}):
            self._implied_end(exclude="p")
            self._pop_until({"p"})

    def _implied_end(self, exclude=None):
        while self.stack and self.stack[-1].tag in IMPLIED_END and self.stack[-1].tag != exclude:
            self._pop()

    def _text(self, data):
        node = self.stack[-1]
        if node.first_text is None:
            node.first_text, node._ft_open = data, True
        elif node._ft_open:
            node.first_text += data
        self.segs.append(data)

    # document structure ------------------------------------------------------
    def _ensure_html(self):
        if self.html_el is None:
            self.html_el = self._push("html", {})

    def _ensure_body(self):
        self._ensure_html()
        if self.body_el is None:
            if self.head_el is None:
                self.head_el = self._push("head", {})
            self._leave_head()
            self.body_el = self._push("body", {})

    def _leave_head(self):
        if self.head_el is not None and not self.head_closed:
            while self.stack and self.stack[-1] is not self.html_el:
                self._pop()
            self.head_closed = True

    def _reconstruct(self):
        if not self.active or self.active[-1] is None or self.active[-1] in self.stack:
            return
        i = len(self.active) - 1
        while i > 0 and self.active[i - 1] is not None and self.active[i - 1] not in self.stack:
            i -= 1
        for j in range(i, len(self.active)):
            old = self.active[j]
            self.active[j] = self._push(old.tag, dict(old.attrs))

    # tokenizer callbacks -----------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._start(tag, _attr_dict(attrs), self_closing=False)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, _attr_dict(attrs), self_closing=True)

    def _start(self, tag, attrs, self_closing):
        if self.template_depth:
            if tag == "template":
                self.template_depth += 1
            return
        if tag == "image":
            tag = "img"
        if tag == "html":
            if self.html_el is None:
                self.html_el = self._push("html", attrs)
            else:
                for k, v in attrs.items():
                    self.html_el.attrs.setdefault(k, v)
            return
        if tag == "head":
            if self.head_el is None and self.body_el is None:
                self._ensure_html()
                self.head_el = self._push("head", attrs)
            return
        if tag == "body":
            if self.body_el is None:
                self._ensure_html()
                if self.head_el is None:
                    self.head_el = self._push("head", {})
                self._leave_head()
                self.body_el = self._push("body", attrs)
            else:
                for k, v in attrs.items():
                    self.body_el.attrs.setdefault(k, v)
            return
        if self.body_el is None:
            if tag in HEAD_TAGS:
                self._ensure_html()
                if self.head_el is None:
                    self.head_el = self._push("head", {})
                if self.head_closed:
                    self._insert(tag, attrs, self_closing, parent_override=self.head_el)
                else:
                    self._insert(tag, attrs, self_closing)
                return
            self._ensure_body()
        self._body_start(tag, attrs, self_closing)

    def _insert(self, tag, attrs, self_closing, parent_override=None):
        if parent_override is not None:
            # content that belongs in a head that was already closed goes back into it
            self.stack.append(parent_override)
            self._insert(tag, attrs, self_closing)
            self.stack = [el for el in self.stack if el is not parent_override]
            return
        if tag in VOID or self_closing and (tag in FOREIGN or self._in_foreign()):
            self._close(self._new(tag, attrs))
            return
        el = self._push(tag, attrs)
        if tag in RAW_TEXT or tag in RCDATA:
            self.raw_owner = el
            self.set_cdata_mode(tag)
        elif tag == "template":
            self.template_depth = 1
            self._pop()

    def _body_start(self, tag, attrs, self_closing):
        if tag in CLOSES_P:
            if tag == "li":
                for el in reversed(self.stack):
                    if el.tag == "li":
                        self._implied_end(exclude="li")
                        self._pop_until({"li"})
                        break
                    if el.tag in SPECIAL and el.tag not in ("address", "div", "p"):
                        break
            elif tag in ("dd", "dt"):
                for el in reversed(self.stack):
                    if el.tag in ("dd", "dt"):
                        self._implied_end(exclude=el.tag)
                        self._pop_until({el.tag})
                        break
                    if el.tag in SPECIAL and el.tag not in ("address", "div", "p"):
                        break
            elif tag == "form" and self.form_open:
                return
            self._close_p()
            if tag in HEADINGS and self.stack and self.stack[-1].tag in HEADINGS:
                self._pop()
            if tag == "form":
                self.form_open = True
            if tag == "table":
                self.active.append(None)
            self._insert(tag, attrs, self_closing)
            return
        if tag in TABLE_PARTS:
            self._table_part(tag, attrs, self_closing)
            return
        if tag == "button" and self._in_scope({"button"}):
            self._implied_end()
            self._pop_until({"button"})
        if tag in ("option", "optgroup") and self.stack and self.stack[-1].tag == "option":
            self._pop()
        if tag == "a":
            for el in reversed(self.active):
                if el is None:
                    break
                if el.tag == "a":
                    self._end_formatting("a")
                    if el in self.active:
                        self.active.remove(el)
                    if el in self.stack:
                        self.stack.remove(el)
                        self._close(el)
                    break
        if tag in RECONSTRUCT_BEFORE or tag not in SPECIAL:
            self._reconstruct()
        self._insert(tag, attrs, self_closing)
        if tag in FORMATTING:
            self.active.append(self.stack[-1])

    def _close_cell(self):
        for cell in ("td", "th", "caption"):
            if self._in_scope({cell}, {"table"}):
                self._implied_end()
                self._pop_until({cell})
                self._clear_to_marker()

    def _table_part(self, tag, attrs, self_closing):
        """Open a part of the innermost table, with the section, row or column group that it needs; ignored outside tables."""
        if not any(el.tag == "table" for el in self.stack):
            return
        self._close_cell()
        parents = {"tr": TABLE_SECTIONS, "td": TABLE_SECTIONS | {"tr"}, "th": TABLE_SECTIONS | {"tr"}, "col": {"colgroup"}}.get(tag, frozenset())
        while self.stack[-1].tag != "table" and self.stack[-1].tag not in parents:
            self._pop()
        if self.stack[-1].tag == "table" and parents:
            self._push("colgroup" if tag == "col" else "tbody", {})
        if tag in ("td", "th") and self.stack[-1].tag != "tr":
            self._push("tr", {})
        self._insert(tag, attrs, self_closing)
        if tag in ("td", "th", "caption"):
            self.active.append(None)

    def _in_foreign(self) -> bool:
        """The current element is part of an SVG image or a formula, where a tag may close itself."""
        for el in reversed(self.stack):
            if el.tag in FOREIGN:
                return True
            if el.tag == "foreignobject" or el.tag in SPECIAL:
                return False
        return False

    def _clear_to_marker(self):
        while self.active:
            if self.active.pop() is None:
                break

    def _end_formatting(self, tag) -> bool:
        """Simplified adoption agency: close the latest open formatting element `tag`."""
        fe = None
        for el in reversed(self.active):
            if el is None:
                break
            if el.tag == tag:
                fe = el
                break
        if fe is None:
            return False
        if fe not in self.stack:
            self.active.remove(fe)
            return True
        if not self._in_scope({tag}):
            return True
        while self.stack:
            el = self._pop()
            if el is fe:
                break
        self.active.remove(fe)
        return True

    def handle_endtag(self, tag):
        if self.template_depth:
            if tag == "template":
                self.template_depth -= 1
            return
        if self.raw_owner is not None and tag == self.raw_owner.tag:
            self.raw_owner = None
            if self.stack and self.stack[-1].tag == tag:
                self._pop()
            return
        if tag in ("html", "body"):
            return
        if tag == "head":
            if self.body_el is None and self.head_el is not None:
                self._leave_head()
            return
        if tag == "br":
            if self.body_el is None:
                self._ensure_body()
            self._reconstruct()
            self._close(self._new("br", {}))
            return
        if self.body_el is None:
            if self.head_el is not None and not self.head_closed and self.stack and self.stack[-1].tag == tag:
                self._pop()
            return
        if tag == "p":
            if not self._in_scope({"p"}, {"button"}):
                self._reconstruct()
                self._close(self._new("p", {}))
            else:
                self._implied_end(exclude="p")
                self._pop_until({"p"})
            return
        if tag == "li":
            if self._in_scope({"li"}, {"ol", "ul"}):
                self._implied_end(exclude="li")
                self._pop_until({"li"})
            return
        if tag in ("dd", "dt"):
            if self._in_scope({tag}):
                self._implied_end(exclude=tag)
                self._pop_until({tag})
            return
        if tag in HEADINGS:
            if self._in_scope(HEADINGS):
                self._implied_end()
                self._pop_until(HEADINGS)
            return
        if tag in TABLE_SECTIONS or tag in ("tr", "table"):
            self._close_cell()
        elif tag == "form":
            self.form_open = False
        if tag in FORMATTING and self._end_formatting(tag):
            return
        if tag in ("td", "th", "caption", "table", "applet", "marquee", "object") and self._in_scope({tag}):
            self._implied_end()
            self._pop_until({tag})
            self._clear_to_marker()
            return
        if tag in SPECIAL and tag not in ("td", "th", "caption", "table", "applet", "marquee", "object"):
            if self._in_scope({tag}):
                self._implied_end()
                self._pop_until({tag})
            return
        for el in reversed(self.stack):
            if el.tag == tag:
                self._implied_end(exclude=tag)
                while self.stack:
                    if self._pop() is el:
                        break
                return
            if el.tag in SPECIAL:
                return

    def handle_data(self, data):
        if self.template_depth:
            return
        if self.raw_owner is not None:
            if self.raw_owner.tag in RCDATA:
                self._text(_html.unescape(data))
            return
        if self.body_el is None:
            if _WS_ONLY.match(data):
                if self.stack:
                    self._text(data)
                return
            self._ensure_body()
        self._reconstruct()
        self._text(data)

    def handle_comment(self, data):
        if self.stack:
            self.stack[-1]._ft_open = False

    def finish(self):
        rest = self.rawdata
        if self.raw_owner is not None:
            if rest and self.raw_owner.tag in RCDATA:
                self._text(_html.unescape(rest))
        elif rest and not rest.startswith("<"):
            self.handle_data(_html.unescape(rest))
        self.rawdata = ""
        while self.stack:
            self._pop()


def build_tree(source: str) -> tuple[list[Element], list[str]]:
    """Parse `source` into (elements in preorder, text segments in document order)."""
    b = _TreeBuilder()
    b.feed(source)
    b.finish()
    if not b.elements:
        b._ensure_body()
        while b.stack:
            b._pop()
    return b.elements, b.segs


def collapse(text: str) -> str:
    """Collapse white-space runs to one space and strip both ends."""
    return " ".join(text.split())


_C0_SPACE = "".join(chr(i) for i in range(0x21))
#: Default ports, which a browser leaves out.
_PORTS = {"http": ":80", "https": ":443"}


#: A path from the root of its site: it leads to the same place from every page there.
_ROOTED = re.compile(r"/[A-Za-z0-9]")
_SITE = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*")


def shared_base(base: str | None, href: str) -> str | None:
    """The shortest base from which `href` resolves as from `base`: the site alone for a path from its root."""
    site = _SITE.match(base) if base and _ROOTED.match(href) else None
    return site.group() if site else base


def resolve_url(base: str | None, href: str | None) -> str | None:
    """Resolve a raw href against the page URL, with a browser's clean-up of the raw text."""
    if href is None:
        return None
    ref = href.strip(_C0_SPACE).replace("\t", "").replace("\n", "").replace("\r", "")
    path_end = re.search(r"[?#]|$", ref).start()
    if ref.lower().startswith(("http:", "https:", "/", "\\")) or "://" not in ref:
        ref = ref[:path_end].replace("\\", "/") + ref[path_end:]
    try:
        out = urljoin(base or "", ref)
        parts = urlsplit(out)
    except ValueError:
        return ref
    site, path = parts.netloc.lower(), quote(parts.path, safe="/:@!$&'()*+,;=%~-._[]|^")
    if parts.scheme in _PORTS:
        site, path = site.removesuffix(_PORTS[parts.scheme]), path or "/"
    query = quote(parts.query, safe="/:@!$&()*+,;=%~-._?[]|^`{}\\")
    frag = quote(parts.fragment, safe="/:@!$&'()*+,;=%~-._?#[]|^{}\\")
    # browsers keep an empty query or fragment, which urlunsplit drops
    before, mark, _ = ref.partition("#")
    if before.endswith("?") and before.count("?") == 1:
        page = urlunsplit((parts.scheme, site, path, "", "")) + "?"
    else:
        page = urlunsplit((parts.scheme, site, path, query, ""))
    return page + mark + (frag if mark else "")
