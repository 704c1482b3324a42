"""Main text of web pages by block rules in two passes.

The first pass looks at each block of text alone: its length, the share of its letters inside
links and the share of stop words decide that it is content, boilerplate or too short to tell.
The second pass gives the undecided blocks the label of their nearest decided neighbour. What
the markup itself names (an article, a menu, a form, an advert) counts as decided beforehand.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paylens.llm.texts import map_batches

#: Elements without text of their own to read.
HIDDEN = {"script", "style", "title", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio", "video"}
#: Elements that are never part of an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu", "fieldset"}
#: Those of them that may still stand around a whole page or article.
AROUND = {"form", "fieldset"}
#: A class, id or role made up of these words, and of none but words of layout beside them, marks such parts; ``no-sidebar`` does not.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
LAYOUT_WORDS = {
    "area", "bar", "block", "bottom", "box", "container", "form", "group", "inner", "item", "items", "left", "links", "list", "outer", "panel",
    "reader", "readers", "right", "section", "site", "slot", "thread", "top", "unit", "user", "widget", "wrap", "wrapper",
}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
#: Frequent words of English, German, French and Spanish.
STOP_WORDS = set(
    "the of and to in is that it for was on are with as be at by this have from or not but "
    "der die das und ist nicht ein eine zu den mit von für auf dem sich des im auch als "
    "le la les et est un une des que qui dans pour pas sur avec du au ce il "
    "el los las y es en que de por con para una su se lo del al como más".split()
)

SHORT, LONG = 70, 200
DENSE_SCRIPT = 3  # letters of other scripts that one letter of a language without spaces stands for
LINKED = 0.5
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.12, 0.25


@dataclass
class Block:
    text: str
    linked: int
    in_article: bool
    in_list: bool


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = self.articles = self.mains = self.lists = 0  # mains count as articles, too
        self.skipped, self.depth = "", 0  # the element left out just now, and how many of its name are open
        self.resume: set[str] = set()  # elements that show that it should not be left out

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.articles > 0, self.lists > 0))
        self.parts, self.linked = [], 0

    def is_named_aside(self, tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> bool:
        """Whether a class, id or role says that the element is no part of an article."""
        if tag in ("html", "body", "main") or (tag == "article" and not inside):
            return False
        names = [re.findall("[a-z]+", name) for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()]
        return any((ASIDE_WORDS.intersection(words) and not set(words) - ASIDE_WORDS - LAYOUT_WORDS) or (words == ["header"] and not self.articles) for words in names)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped and tag in self.resume:
            self.skipped = ""
        if self.skipped:
            if tag == self.skipped and tag not in ("p", "li"):
                self.depth += 1
                return
            if tag != self.skipped:
                return
            self.skipped = ""  # a new paragraph or list item ends the one before
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        inside = self.articles > self.mains  # an article within an article is a comment or a teaser
        if tag in HIDDEN or tag in ASIDE or (tag == "header" and not self.articles) or self.is_named_aside(tag, attrs, inside):
            self.skipped, self.depth = tag, 1
            self.resume = set() if tag in HIDDEN else {"main"} if inside or tag in ASIDE - AROUND else MAIN
        elif tag in MAIN:
            self.articles += 1
            self.mains += tag == "main"
        elif tag == "a":
            self.links += 1
        elif tag in ("ul", "ol"):
            self.lists += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.skipped and tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag == self.skipped:
                self.depth -= 1
                if not self.depth:
                    self.skipped = ""
            return
        if tag not in INLINE:
            self.end_block()
        if tag in MAIN:
            self.articles = max(0, self.articles - 1)
            self.mains = max(0, self.mains - (tag == "main"))
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in ("ul", "ol"):
            self.lists = max(0, self.lists - 1)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def _stop_words(text: str) -> float:
    words = text.lower().split()
    return sum(word in STOP_WORDS for word in words) / len(words)


def _decide(block: Block, has_article: bool, known_language: bool) -> bool | None:
    """Content, boilerplate or None for undecided, from one block alone.

    In a language whose stop words are not known, length and links decide.
    """
    if has_article and not block.in_article:
        return False
    size, linked = len(block.text), block.linked / len(block.text)
    if linked > LINKED:
        return None if block.in_article else False
    if size > 15 * len(block.text.split()):
        size *= DENSE_SCRIPT
    if size < SHORT:
        return None
    if block.in_article:
        return True  # its words need not look like prose
    if not known_language:
        return True if size >= LONG else None
    share = _stop_words(block.text)
    if share >= MANY_STOP_WORDS or (share >= FEW_STOP_WORDS and size >= LONG):
        return True
    return None if share >= FEW_STOP_WORDS else False


def main_text(html: str) -> str:
    """Main text of one page: content blocks in page order, joined by single spaces."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    has_article = any(block.in_article for block in blocks)
    prose = " ".join(block.text for block in blocks if len(block.text) >= SHORT)
    known_language = not prose or _stop_words(prose) >= FEW_STOP_WORDS / 2
    first = [_decide(block, has_article, known_language) for block in blocks]
    region = [block.in_article for block in blocks]
    n = len(blocks)
    before: list[int] = [-1] * n  # nearest decided block of the same region on either side
    after: list[int] = [-1] * n
    for order, nearest, step in ((range(n), before, -1), (reversed(range(n)), after, 1)):
        for i in order:
            if first[i] is not None:
                nearest[i] = i
            elif 0 <= i + step < n and region[i + step] == region[i]:
                nearest[i] = nearest[i + step]
    kept = []
    for i, block in enumerate(blocks):
        sides = [j for j in (before[i], after[i]) if j >= 0]
        label = first[min(sides, key=lambda j: (abs(i - j), not first[j]))] if sides else block.in_article
        if label:
            kept.append(block.text)
    return " ".join(kept)


def extract_main_text(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row ``(id_col, url_col, text)`` for each row of ``df``, from the whole page.

    Null and empty pages, and pages without an article, give an empty text. Repeated rows, null
    ids and null URLs pass through; further columns of ``df`` are ignored.
    """
    schema = StructType([df.schema[id_col], df.schema[url_col], StructField("text", StringType())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([main_text(html) for html in batch.column(2).to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["id", "url", "text"]).rename_columns(schema.names)

    pages = df.select(id_col, url_col, F.coalesce(F.col(html_col), F.lit("")).alias(html_col))
    return map_batches(pages, run, schema)
