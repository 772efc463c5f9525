"""Main text of web pages by tag-path ratios.

Text that belongs together sits under the same path of tags. For every path
from the root to a text, the text length outside links and the punctuation per
text node are counted; paths are smoothed with those that share their parents,
both ratios are fused, and a path counts by the share of its text that is no
link. Paths at the page's level are the article's paragraphs. The elements that
hold them keep their short texts too, such as cells and list items; other text
stays only if its path comes near that level.

Names settle what ratios cannot, such as reader comments as long as the article.
Elements that are page furniture by their tag, role or class do not count, unless
they are wrapped around the article or most of the text. Names that sections of an
article may have as well only count where the text does not read like paragraphs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck.session import ship_package
from tunedeck.sources.inputs import read_input

# A path stays if its fused ratio reaches this share of the page's text-weighted mean.
KEEP_SHARE = 0.1
# Paths from this share of that mean on are the article's paragraphs.
PARAGRAPH_SHARE = 0.5
# Paths with less of their text outside links are lists of links.
LOOSE_SHARE = 0.2

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*+>""", re.S
)
_ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_PUNCTUATION = re.compile(r"[.,;:!?。、،]")

# A heading stays with the block below it.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose content is no markup, or no text of the page.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "noembed", "noframes", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var",
}
_FURNITURE_TAGS = {
    "nav", "footer", "aside", "button", "select", "dialog", "menu", "svg", "canvas", "object", "audio", "video",
    "head",
}
# Words in class, id or role that mark page furniture.
_FURNITURE_WORDS = {
    "ad", "ads", "adsbygoogle", "advert", "advertisement", "adverts", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "gdpr", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "pager", "pagination", "popup", "promo", "promoted",
    "sidebar", "signup", "sponsor", "sponsored", "subscribe", "toolbar",
}
# Words that also name sections of articles, as in "related-work" or "search-results".
_DOUBTFUL_WORDS = {
    "alert", "banner", "discussion", "login", "notice", "notification", "recommended", "related", "replies",
    "responses", "search", "share", "sharing", "skip", "social", "widget",
}
# Elements whose names say nothing about their text.
_PAGE_TAGS = {"html", "body", "article", "main"}
# A start tag of the key ends an open element of these names.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """A text with the tags and the numbers of the elements around it, outermost first."""

    path: tuple[str, ...]
    elements: tuple[int, ...]
    text: str
    loose: int  # characters outside links
    doubtful: int  # the outermost element with a doubtful name, or 0


def _names(attributes: str) -> set[str]:
    """The words of an element's class, id and role."""
    return {
        word
        for value in _ROLE.findall(attributes)
        for word in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", value).lower())
    }


def _furniture(tag: str, names: set[str], inside_article: bool) -> int:
    """2 for page furniture, 1 for what is furniture unless it wraps the article, 0 for anything else."""
    if tag in _FURNITURE_TAGS or tag == "header" and not inside_article:
        return 2
    return int(tag == "form" or tag not in _PAGE_TAGS and not names.isdisjoint(_FURNITURE_WORDS))


def _hidden(tags: list[str], parents: list[int], marks: list[int], sizes: list[int]) -> list[bool]:
    """Whether each element is or lies in page furniture. Element 0 is the page; parents come before children.

    ``marks`` are those of _furniture, ``sizes`` the characters outside links.
    An element marked 1 is open, and its children are judged by themselves, if it
    contains the article or most of the article's text. Where no article can be
    seen from outside, one with most of the page's text is open too.
    """
    n, below = len(tags), list(sizes)
    for i in range(n - 1, 0, -1):
        below[parents[i]] += below[i]
    worst = list(marks)
    for i in range(1, n):
        worst[i] = max(worst[i], worst[parents[i]])
    if not any(m == 1 for m in worst):
        return [m == 2 for m in worst]
    find = lambda mark: next(
        (max(found, key=below.__getitem__) for tag in ("article", "main") if (found := [i for i in range(n) if tags[i] == tag and worst[i] == mark and below[i]])), 0
    )
    seen = find(0)
    article = seen or find(1)
    around, i = set(), article
    while i:
        i = parents[i]
        around.add(i)
    inside, hidden = [i == article for i in range(n)], [False] * n
    for i in range(1, n):
        inside[i] = inside[i] or inside[parents[i]]
        most = inside[i] and 2 * below[i] > below[article] or not seen and 2 * below[i] > below[0]
        hidden[i] = hidden[parents[i]] or marks[i] == 2 or marks[i] == 1 and i not in around and not most
    return hidden


def text_blocks(html: str) -> list[Block]:
    """Every block of text outside page furniture, in page order.

    References are decoded and white space is one space. Inline elements and
    line breaks do not end a block; block elements do.
    """
    tags, parents, marks, sizes = [""], [0], [0], [0]  # of every block element; the first is the page
    # Open elements: tag, number, whether they are or lie in furniture of mark 2, and the outermost doubtful one.
    stack: list[tuple[str, int, bool, int]] = []
    blocks, held, loose, at, raw, linked = [], [], 0, 0, None, False

    def end_block() -> None:
        nonlocal loose
        text = _SPACE.sub(" ", unescape("".join(held)).replace("\xa0", " ")).strip() if held else ""
        held.clear()
        if text:
            path, elements, _, doubtful = zip(*stack) if stack else ((), (), (), (0,))
            blocks.append(Block(path, elements, text, min(loose, len(text)), doubtful[-1]))
        loose = 0

    def hold(text: str) -> None:
        nonlocal loose
        held.append(text)
        if not linked:
            size = len(text.strip())
            loose += size
            sizes[stack[-1][1] if stack else 0] += size

    for token in _TOKEN.finditer(html):
        closing, tag = token[1], (token[2] or "").lower()
        if raw:
            if closing and tag == raw:
                raw, at = None, token.end()
            continue
        if token.start() < at:
            continue
        if at < token.start() and not (stack and stack[-1][2]):
            hold(html[at : token.start()])
        at = token.end()
        if tag == "a":
            linked = not closing
        if not tag or tag in _INLINE:
            continue
        if tag in _RAW:
            raw = None if closing else tag
            continue
        if tag == "br":
            held.append(" ")
            continue
        end_block()
        if tag in _VOID:
            continue
        linked = False  # a link that is never closed ends with its block
        if closing:
            names = [name for name, *_ in stack]
            if tag in names:
                del stack[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        while stack and stack[-1][0] in _CLOSES.get(tag, ()):
            stack.pop()
        names = _names(token[3]) if "=" in (token[3] or "") else set()
        mark = _furniture(tag, names, any(name in ("article", "main") for name, *_ in stack))
        _, parent, within, doubtful = stack[-1] if stack else ("", 0, False, 0)
        if not doubtful and tag not in _PAGE_TAGS and not names.isdisjoint(_DOUBTFUL_WORDS):
            doubtful = len(tags)
        parents.append(parent)
        stack.append((tag, len(tags), within or mark == 2, doubtful))
        tags.append(tag)
        marks.append(mark)
        sizes.append(0)
    if not raw and not (stack and stack[-1][2]):
        hold(html[at:])
    end_block()
    hidden = _hidden(tags, parents, marks, sizes)
    return [b for b in blocks if not (b.elements and hidden[b.elements[-1]])]


class _Ratio:
    """Text length outside links, punctuation and number of the texts added."""

    def __init__(self) -> None:
        self.loose = self.chars = self.marks = self.nodes = 0

    def add(self, block: Block) -> None:
        self.loose += block.loose
        self.chars += len(block.text)
        self.marks += len(_PUNCTUATION.findall(block.text))
        self.nodes += 1

    def fused(self) -> float:
        return self.loose / self.nodes * (1 + self.marks / self.nodes) if self.nodes else 0.0

    def loose_share(self) -> float:
        return self.loose / self.chars if self.chars else 0.0


def path_ratios(blocks: list[Block]) -> tuple[dict[tuple[str, ...], float], float]:
    """The fused and smoothed ratio of every path, and the page's level: their mean over the text outside links."""
    own, under = defaultdict(_Ratio), defaultdict(_Ratio)
    for block in blocks:
        own[block.path].add(block)
        under[block.path[:-1]].add(block)
    smoothed = {}
    for path, ratio in own.items():
        around = [under[p].fused() if p in under else 0.0 for p in (path[:-1], path[:-2])]
        share = ratio.loose_share()
        smoothed[path] = (ratio.fused() + around[0] / 2 + around[1] / 4) * (share if share >= LOOSE_SHARE else 0)
    total = sum(r.loose for r in own.values())
    return smoothed, sum(smoothed[p] * r.loose for p, r in own.items()) / total if total else 0.0


def _article_blocks(blocks: list[Block]) -> list[bool]:
    """Whether each block belongs to the article by the ratio of its path or of the paragraphs it lies among."""
    ratios, level = path_ratios(blocks)
    articles, holders = set(), set()  # numbers of article elements with paragraphs, and of other parents of paragraphs
    for path, elements, *_ in blocks:
        if elements and ratios[path] >= PARAGRAPH_SHARE * level:
            articles.update(n for tag, n in zip(path, elements) if tag in ("article", "main"))
            if len(path) > 1 and path[-2] not in ("html", "body"):
                holders.add(elements[-2])
    doubtful = defaultdict(_Ratio)
    for block in blocks:
        doubtful[block.doubtful].add(block)

    def stays(block: Block) -> bool:
        in_article = not articles.isdisjoint(block.elements)
        if block.doubtful and (articles and not in_article or doubtful[block.doubtful].fused() < KEEP_SHARE * level):
            return False
        if in_article:
            return True
        # Cells, list items and captions are short, but belong to the paragraphs around them; lists of links do not.
        among = ratios[block.path] > 0 and not holders.isdisjoint(block.elements)
        return among or ratios[block.path] >= (PARAGRAPH_SHARE if articles else KEEP_SHARE) * level

    return [stays(block) for block in blocks]


def main_text(html: str | None) -> str:
    """The page's article, one block a line; empty for a null or empty page."""
    blocks = text_blocks(html or "")
    kept, below = [], False
    for block, keep in zip(reversed(blocks), reversed(_article_blocks(blocks))):
        below = keep or below and bool(block.path) and block.path[-1] in _HEADINGS
        if below:
            kept.append(block.text)
    return "\n".join(reversed(kept))


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Adds the main text of each page; other columns stay, and one named like ``text`` is replaced."""
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(documents: pa.Array) -> pa.Array:
        return pa.array([main_text(d.as_py()) for d in documents], pa.string())

    return pages.withColumn(text, extract(F.col(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_main_text(read_input(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
