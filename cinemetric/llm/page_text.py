"""The main text of web pages by composite text density.

A page becomes a tree of blocks; inline marks count as tags of their block. What
is no content by its nature (menus, forms, adverts, comments and the like) is left
out first. Each block then has a density: characters per tag, less where links hold
them. The block whose parts have the greatest sum of densities is the core of the
article. Around it, parts count too that are as dense as the thinnest block on the
way from the core up to the page's body.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.text import slices
from cinemetric.workspace import table_path

#: Elements whose text stands on lines of its own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section "
    "select summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, up to their end tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that hold no part of an article.
OUTSIDE = frozenset(
    "aside audio button canvas dialog fieldset footer form map menu nav noscript object select svg template video".split()
)
OUTSIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
#: First or last words of class names and ids that tell the same.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices "
    "overlay pager pagination popup promo promotion recommended related respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: The same for heads of pages; an article's own head stays.
HEADER_NAMES = frozenset("header masthead topbar".split())
#: Words after which a name tells of something else beside the element.
BESIDE = re.compile(r"(^|[^a-z])(has|no|with|without)[^a-z].*")
#: A start tag closes these open elements, up to the nearest of the second group.
CLOSES = (
    {tag: ("p", ()) for tag in BLOCKS - {"option", "tr", "td", "th", "tbody", "thead", "tfoot", "caption", "legend"}}
    | {"li": ("p li", ("ul", "ol", "menu", "dir")), "dt": ("p dt dd", ("dl",)), "dd": ("p dt dd", ("dl",))}
    | {"option": ("option", ("select",)), "tr": ("tr td th", ("table",)), "a": ("a", tuple(BLOCKS))}
    | {tag: ("td th", ("tr", "table")) for tag in ("td", "th")}
    | {tag: ("tr td th tbody thead tfoot", ("table",)) for tag in ("tbody", "thead", "tfoot")}
)
_NO_TAG = re.compile("<(?:[!?]|/[^a-zA-Z])")
_TAG_START = re.compile("</?[a-zA-Z]")
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>""")
_ATTRIBUTE = re.compile(r"""(?:^|[\s/"'])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|(?=[\s/]|$))""", re.I)
_COMMENT_END = re.compile(r"--!?>")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_WORDS = re.compile(r"[a-z0-9]+")


def _is_outside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element, by its tag and attributes, holds no part of an article."""
    if tag in OUTSIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and _HIDDEN.search(value):
            return True
        if name == "role" and value.strip() in OUTSIDE_ROLES:
            return True
        if name in ("class", "id"):
            for words in (_WORDS.findall(BESIDE.sub("", one)) for one in value.split()):
                ends = {words[0], words[-1]} if words else set()
                if ends & OUTSIDE_NAMES or ends & HEADER_NAMES and not in_article:
                    return True
    return False


class Page:
    """A page's blocks in document order, each with its parent, and the texts between tags."""

    def __init__(self, source: str):
        self.tags = ["body"]
        self.parents = [-1]
        self.marks = [1]
        self.link_marks = [0]
        #: (block, line, text, whether in a link); equal lines belong to one block of text.
        self.texts: list[tuple[int, int, str, bool]] = []
        self._line = 0
        #: Open elements: tag, block, whether left out.
        self._open: list[tuple[str, int, bool]] = [("body", 0, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._block_places = [0]
        self._read(source)

    def _read(self, source: str) -> None:
        at, end = 0, len(source)
        while at < end:
            start = source.find("<", at)
            if start < 0:
                start = end
            if start > at:
                self._text(source[at:start])
            if start == end:
                return
            if source.startswith("<!--", start):
                close = _COMMENT_END.search(source, start + 2)
                at = close.end() if close else end
            elif _NO_TAG.match(source, start):
                at = source.find(">", start) + 1 or end
            elif _TAG_START.match(source, start):
                found = _TAG.match(source, start)
                if not found:  # the page breaks off within a tag
                    return
                at = found.end()
                closing, tag, attributes = found[1], found[2].lower(), found[3]
                if closing:
                    self._end(tag)
                elif tag in RAW:
                    close = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(source, at)
                    at = close.start() if close else end
                elif tag not in ("html", "head", "body"):
                    self._start(tag, attributes)
            else:
                self._text("<")
                at = start + 1

    def _text(self, text: str) -> None:
        _, block, left_out = self._open[-1]
        if not left_out:
            self.texts.append((block, self._line, html.unescape(text), bool(self._places["a"])))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in CLOSES:
            names, within = CLOSES[tag]
            limit = max((self._places[t][-1] for t in within if self._places[t]), default=0)
            first = min((p for n in names.split() for p in self._places[n][-1:] if p > limit), default=0)
            if first:
                self._close(first)
        _, block, left_out = self._open[-1]
        is_block = tag in BLOCKS
        if is_block:
            self._line += 1
        elif tag == "br":
            self._text(" ")
        left_out = left_out or _is_outside(tag, attributes, bool(self._places["article"] or self._places["main"]))
        if not left_out:
            if is_block:
                self.tags.append(tag)
                self.parents.append(block)
                self.marks.append(0)
                self.link_marks.append(0)
                block = len(self.tags) - 1
            self.marks[block] += 1
            self.link_marks[block] += tag == "a"
        if tag not in VOID:
            if is_block:
                self._block_places.append(len(self._open))
            self._places[tag].append(len(self._open))
            self._open.append((tag, block, left_out))

    def _end(self, tag: str) -> None:
        places = self._places[tag]
        if tag in BLOCKS:
            self._line += 1
        # The end of an inline element closes no block.
        if places and (tag in BLOCKS or places[-1] > self._block_places[-1]):
            self._close(places[-1])

    def _close(self, place: int) -> None:
        while len(self._open) > place:
            tag = self._open.pop()[0]
            self._places[tag].pop()
            if tag in BLOCKS:
                self._block_places.pop()


def _density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag, weighed by how little of them links hold; 0 where links hold them all."""
    if not chars:
        return 0.0
    weight = math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1))
    scale = math.log(math.e + chars * link_chars / max(chars - link_chars, 1) + chars * link_share)
    return chars / tags * max(weight, 0.0) / scale


def main_blocks(page: Page) -> set[int]:
    """The blocks that hold the article: the subtrees chosen by density."""
    n = len(page.tags)
    chars, link_chars = [0] * n, [0] * n
    for block, _, text, in_link in page.texts:
        size = len(text) - text.isspace() * len(text)
        chars[block] += size
        link_chars[block] += size * in_link
    tags, link_tags = page.marks[:], page.link_marks[:]
    for i in range(n - 1, 0, -1):  # children come after their parents
        up = page.parents[i]
        for counts in (chars, link_chars, tags, link_tags):
            counts[up] += counts[i]
    share = link_chars[0] / max(chars[0], 1)
    density = [_density(*x, share) for x in zip(chars, tags, link_chars, link_tags, strict=True)]
    total = [0.0] * n
    for i in range(1, n):
        total[page.parents[i]] += density[i]
    core = max(range(n), key=total.__getitem__)
    path = [core]
    while path[-1]:
        path.append(page.parents[path[-1]])
    around = next((i for i in path if page.tags[i] == "article"), None)
    if around is None:
        around = next((i for i in path if page.tags[i] == "main"), None)
    threshold = min(density[i] for i in path)
    chosen = {core if around is None else around}
    ways = set(path)
    for i in range(1, n):
        up = page.parents[i]
        # A list of links alone is a menu, wherever it stands.
        is_menu = link_tags[i] > 2 and link_chars[i] == chars[i]
        if up in chosen:
            if not is_menu:
                chosen.add(i)
        elif around is None and up in ways and i not in ways and chars[i] and not is_menu:
            if density[i] >= threshold or page.tags[i] in HEADINGS:
                chosen.add(i)
    return chosen


def main_text(source: str | None) -> str:
    """The article of one page: its blocks of text, a line each, with single spaces."""
    if not source:
        return ""
    page = Page(source)
    chosen = main_blocks(page)
    lines: dict[int, list[str]] = defaultdict(list)
    for block, line, text, _ in page.texts:
        if block in chosen:
            lines[line].append(text)
    joined = (" ".join("".join(parts).split()) for parts in lines.values())
    return "\n".join(line for line in joined if line)


def with_main_text(pages: DataFrame, into: str = "text", source: str = "html") -> DataFrame:
    """Every column of ``pages`` but ``source``, plus ``into``, the page's main text.

    Null and empty pages, and pages without an article, have an empty text.
    Pages may break off anywhere, leave tags open or nest them wrongly. A column
    called ``into`` is replaced.
    """
    kept = pages.drop(*{into} - {source})
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != source]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column=source):
            found = pa.array([main_text(page) for page in batch.column(source).to_pylist()], pa.string())
            yield batch.drop_columns([source]).append_column(into, found)

    return kept.mapInArrow(run, ", ".join([*others, f"`{into}` string"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
