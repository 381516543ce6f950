"""Main text of web pages, by wrappers learned from pages of the same host.

A page is read as a tree of elements. Pages of a host with the same containers
outside their frame have one layout. All pages of a layout are aligned into a
pattern without alternatives, a union-free regular expression:
elements on both sides stay, those on one side become optional, runs of alike
elements become repeated groups, and texts that differ become slots. The
pattern shows which part of the layout's pages holds the changing text; the rest
is frame, whatever its length. Inside that part, elements that are no article by their tag or their
class (menus, adverts, forms, comments and the like) are left out, and so are
blocks that stay the same on every page where the layout marks no article.
A page with a layout of its own is read by itself.

Null and empty pages have an empty text. Pages whose host can't be read from
the address count as pages of one host.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank.llm.batches import bound_batches

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|select|object)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NUMBER = re.compile(r"\d+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: An element of this kind ends where the next one begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that lay out a page; only these are told apart by class, id and role.
CONTAINERS = set("html body div section article main center table tbody tr td ul ol dl".split())
#: Deeper levels say nothing about a page's frame.
DEEPEST = 200
#: Patterns that a task holds before it passes them on.
HELD = 5000
FRAME_TAGS = set("nav footer aside form button dialog menu head".split())
#: Words in classes, ids and roles of what is no article.
FRAME_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments commentlist complementary consent contentinfo cookie cookies "
    "disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that turn such a name into a remark on the page, as in ``no-sidebar`` or ``has-comments``.
REMARKS = {"no", "has", "with", "without"}
ARTICLE_NAMES = {"article", "main", "post-content", "entry-content", "article-body", "articlebody"}


class Element:
    """An element of a page or, merged with others, of a pattern."""

    __slots__ = ("tag", "names", "key", "children", "text", "chars", "pages", "optional", "repeated")

    def __init__(self, tag: str, names: tuple[str, ...] = (), text: str | None = None):
        self.tag, self.names, self.text = tag, names, text
        self.key = ".".join((tag, *names)) if tag in CONTAINERS else tag
        self.children: list[Element] = []
        self.chars, self.pages, self.optional, self.repeated = len(text or ""), 1, False, False

    @property
    def is_frame(self) -> bool:
        if self.tag == "header":  # of the page; an article's own header holds its title
            return True
        if self.tag in ("html", "body"):
            return False
        parts = [set(re.split("[-_]", n)) for n in self.names]
        return self.tag in FRAME_TAGS or any(not FRAME_NAMES.isdisjoint(p) and REMARKS.isdisjoint(p) for p in parts)

    @property
    def is_article(self) -> bool:
        return self.tag in ("article", "main") or not ARTICLE_NAMES.isdisjoint(self.names)


def parse(page: str) -> Element:
    root = Element("page")
    path = [root]
    for token in _TOKEN.finditer(page):
        tag = (token[3] or "").lower()
        if token[1] or token[0].startswith(("<!", "<?")):
            continue
        if not tag:
            path[-1].children.append(Element("#", text=token[0]))
        elif token[2]:
            at = next((k for k in range(len(path) - 1, 0, -1) if path[k].tag == tag), 0)
            if at:
                del path[at:]
        else:
            if tag not in INLINE and (at := next((k for k in range(len(path) - 1, 0, -1) if path[k].tag == "p" or path[k].tag in SIBLINGS.get(tag, ())), 0)):
                if path[at].tag == "p" or not any(x.tag in ("ul", "ol", "dl", "table") for x in path[at:]):
                    del path[at:]
            found = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4] or "")).lower().split()
            new = Element(tag, tuple(sorted({_NUMBER.sub("0", x) for x in found})))
            path[-1].children.append(new)
            if tag not in VOID and not (token[4] or "").endswith("/"):
                path.append(new)
    for element in _walk(root, backwards=True):
        element.chars += sum(c.chars for c in element.children)
    return root


def _walk(root: Element, backwards: bool = False) -> list[Element]:
    found = [root]
    for element in found:
        found += element.children
    return found[::-1] if backwards else found


def merge(a: Element, b: Element, depth: int = 0, one_page: bool = False) -> Element:
    """The pattern that both match; of two elements of ``one_page`` it keeps both texts."""
    if one_page:
        text, pages = f"{a.text} {b.text}" if a.text and b.text else None, max(a.pages, b.pages)
    else:
        text, pages = a.text if a.text == b.text else None, a.pages + b.pages
    out = Element(a.tag, a.names, text)
    out.chars, out.pages = a.chars + b.chars, pages
    out.optional, out.repeated = a.optional or b.optional, a.repeated or b.repeated
    if depth > DEEPEST:
        return out
    left, right = fold(a.children), fold(b.children)
    if [x.key for x in left] == [x.key for x in right]:
        out.children = [merge(x, y, depth + 1, one_page) for x, y in zip(left, right)]
        return out
    for how, i, j, k, m in SequenceMatcher(None, [x.key for x in left], [x.key for x in right], autojunk=False).get_opcodes():
        if how == "equal":
            out.children += [merge(x, y, depth + 1, one_page) for x, y in zip(left[i:j], right[k:m])]
        else:
            for x in left[i:j] + right[k:m]:
                x.optional = True
                out.children.append(x)
    return out


def fold(children: list[Element]) -> list[Element]:
    """Turn runs of alike elements into repeated groups."""
    runs: list[list[Element]] = []
    for child in children:
        if child.tag == "#" and not (child.text is None or child.text.strip()):
            continue
        if runs and runs[-1][0].key == child.key:
            runs[-1].append(child)
        else:
            runs.append([child])
    return [_group(run) if len(run) > 1 else run[0] for run in runs]


def _group(run: list[Element]) -> Element:
    while len(run) > 1:  # in pairs, as joined texts grow
        run = [merge(*run[k : k + 2], one_page=True) if k + 1 < len(run) else run[k] for k in range(0, len(run), 2)]
    run[0].repeated = True
    return run[0]


def expression(pattern: Element) -> str:
    """The pattern as a regular expression over tags, ``#`` standing for a text slot."""
    inner = "".join(map(expression, pattern.children))
    own = (html.escape(pattern.text.strip()) if pattern.text else "#") if pattern.tag == "#" else f"<{pattern.key}>{inner}</{pattern.tag}>"
    return f"({own}){'*' if pattern.optional else '+'}" if pattern.repeated else f"({own})?" if pattern.optional else own


def main_part(pattern: Element) -> tuple[list[str], bool]:
    """The way to the element that holds the article, and whether the page marks it as one."""
    marked: list[tuple[int, list[str]]] = []
    todo = [(pattern, [])]
    while todo:
        element, way = todo.pop()
        for child in element.children:
            if child.tag != "#" and not child.is_frame:
                here = [*way, child.key]
                if child.is_article:
                    marked.append((child.chars, here))
                todo.append((child, here))
    if marked:
        most = max(chars for chars, _ in marked)
        return min((way for chars, way in marked if chars >= 0.5 * most), key=lambda w: (-len(w), w)), True
    way, element = [], pattern
    while True:
        inner = [c for c in element.children if c.tag != "#" and c.tag not in INLINE and not c.is_frame]
        best = max(inner, key=lambda c: c.chars, default=None)
        if best is None or best.tag in ("p", "li", "td") or best.repeated or best.chars < 0.7 * sum(c.chars for c in element.children if not c.is_frame):
            return way, False
        way, element = [*way, best.key], best


def fixed_texts(pattern: Element) -> list[str]:
    """The texts that every page has in the same place; they no longer count in ``chars``."""
    found: set[str] = set()
    for x in _walk(pattern, backwards=True):
        if x.tag != "#":
            x.chars = sum(c.chars for c in x.children)
        elif x.text and x.pages == pattern.pages:
            found.update(x.text.split())
            x.chars = 0
    return sorted(found)


def _digest(text: str) -> str:
    return hashlib.blake2b(text.strip().encode("utf-8", "replace"), digest_size=8).hexdigest()


def layout_of(root: Element) -> str:
    """A digest of the containers outside the frame and of what they stand in."""
    found, todo = set(), [root]
    while todo:
        element = todo.pop()
        for child in element.children:
            if child.tag in CONTAINERS and not child.is_frame:
                found.add(f"{element.key}>{child.key}")
                todo.append(child)
    return _digest(" ".join(sorted(found)))


def pack(root: Element) -> str:
    """A page or pattern without its frame, digests in place of texts."""
    rows, todo = [], [(0, root)]
    while todo:
        depth, x = todo.pop()
        rows.append((depth, x.tag, x.names, x.text, x.chars, x.pages, x.optional, x.repeated))
        todo += [(depth + 1, c) for c in x.children[::-1]]
    return json.dumps(rows)


def unpack(packed: str) -> Element:
    path: list[Element] = []
    for depth, tag, names, text, chars, pages, optional, repeated in json.loads(packed):
        new = Element(tag, tuple(names), text)
        new.chars, new.pages, new.optional, new.repeated = chars, pages, optional, repeated
        del path[depth:]
        if path:
            path[-1].children.append(new)
        path.append(new)
    return path[0]


def _without_frame(root: Element) -> Element:
    level, depth = [root], 0
    while level:
        for x in level:
            if x.tag == "#":
                x.text = _digest(x.text)
            x.children = [c for c in x.children if (c.text.strip() if c.tag == "#" else c.tag == "header" or not c.is_frame)] if depth < DEEPEST else []
        level, depth = [c for x in level for c in x.children], depth + 1
    return root


def _patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A pattern for each layout among a task's pages, with up to three hashes of different pages."""
    known: dict[tuple[str, str], tuple[Element, set[int]]] = {}

    def held() -> pd.DataFrame:
        rows = [(*key, pack(pattern), sorted(hashes)) for key, (pattern, hashes) in known.items()]
        known.clear()
        return pd.DataFrame(rows, columns=["host", "layout", "pattern", "hashes"])

    for pages in batches:
        for host, own, source in zip(pages["host"], pages["hash"], pages["html"]):
            root = parse(source)
            key = host, layout_of(root)
            root = _without_frame(root)
            pattern, hashes = known.get(key, (None, set()))
            known[key] = merge(pattern, root) if pattern else root, hashes if len(hashes) > 2 else hashes | {own}
            if len(known) >= HELD:
                yield held()
    yield held()


def _wrapper(group: pd.DataFrame) -> pd.DataFrame:
    """Where a layout has the article, and which of its texts never change; nothing for a single page."""
    hashes = {x for own in group["hashes"] for x in own}
    if len(hashes) < 2:
        return pd.DataFrame({"host": [], "layout": [], "wrapper": []}, dtype=object)
    packed = sorted(group["pattern"])
    pattern = unpack(packed[0])
    for other in packed[1:]:
        pattern = merge(pattern, unpack(other))
    way, marked = main_part(pattern)
    same: list[str] = []
    if not marked and len(hashes) > 2:
        same = fixed_texts(pattern)
        if pattern.chars:
            way, _ = main_part(pattern)
    return pd.DataFrame({"host": group["host"].iloc[:1], "layout": group["layout"].iloc[:1], "wrapper": [json.dumps({"way": way, "same": same})]})


def _inside(root: Element, way: list[str]) -> list[Element]:
    found = [root]
    for key in way:
        found = [c for x in found for c in x.children if c.key == key]
    return found


@lru_cache(maxsize=256)
def _read_wrappers(packed: str) -> dict[str, dict]:
    return {layout: json.loads(w) for layout, w in json.loads(packed).items()}


def article_text(page: str, wrappers: dict[str, dict]) -> str:
    """The page's blocks of article text, one a line; ``wrappers`` are those of its host, by layout."""
    root = parse(page)
    wrapper = wrappers.get(layout_of(root)) if wrappers else None
    parts = _inside(root, wrapper["way"]) if wrapper else []
    if not any(p.chars for p in parts):  # unlike all other pages of the host
        wrapper = {"way": main_part(root)[0], "same": []}
        parts = _inside(root, wrapper["way"])
    same = set(wrapper["same"])
    blocks: list[list[str]] = [[]]
    todo: list[Element | None] = [None, *parts[::-1]]
    while todo:
        element = todo.pop()
        if element is None:
            blocks.append([])
        elif element.tag == "#":
            blocks[-1].append(element.text)
        elif element.tag == "br":
            blocks[-1].append(" ")
        elif element in parts or element.tag == "header" or not element.is_frame:
            block = element.tag not in INLINE
            todo += [*([None] if block else []), *element.children[::-1]]
            if block:
                blocks.append([])
    changing = (b for b in blocks if not same or any(x.strip() and _digest(x) not in same for x in b))
    lines = (" ".join(html.unescape("".join(b)).split()) for b in changing)
    return "\n".join(x for x in lines if x)


def extract_articles(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the article text of each whole page; the page's source goes.

    Wrappers are learned from all pages: tasks merge theirs into patterns, which
    are then merged by host and layout. They are broadcast if they take under
    64 MB, else joined.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^:/?#]*:?//([^/?#]*)", 1)), F.lit(""))
    sources = bound_batches(pages).where(F.length(html_col) > 0).select(host.alias("host"), F.xxhash64(html_col).alias("hash"), F.col(html_col).alias("html"))
    patterns = sources.mapInPandas(_patterns, "host string, layout string, pattern string, hashes array<long>")
    layouts = patterns.groupBy("host", "layout").applyInPandas(_wrapper, "host string, layout string, wrapper string")
    by_layout = F.to_json(F.map_from_entries(F.collect_list(F.struct("layout", "wrapper"))))
    wrappers = layouts.groupBy(F.col("host").alias("__host")).agg(by_layout.alias("__wrapper")).persist()
    size = wrappers.agg(F.sum(F.length("__wrapper") + F.length("__host"))).first()[0] or 0

    def extract(source: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([article_text(s, _read_wrappers(w) if w else {}) if s else "" for s, w in zip(source, wrapper)], dtype=object)

    joined = bound_batches(pages).join(F.broadcast(wrappers) if size < 64e6 else wrappers, host == F.col("__host"), "left")
    found = joined.withColumn("__text", F.pandas_udf(extract, "string")(F.col(html_col), F.col("__wrapper")))
    return found.drop("__host", "__wrapper", html_col, text_col).withColumnRenamed("__text", text_col)
