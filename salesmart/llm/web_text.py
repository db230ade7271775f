"""Main text of web pages by two passes of block rules.

A page falls into blocks of text.  The first pass looks at each block alone: its
length, the share of common little words (prose is full of them, menus are not) and
the share of text inside links.  Markup that names its purpose, such as a menu, a
footer or an advert, settles its blocks too.  Short and doubtful blocks stay open; in
the second pass they follow their nearest settled neighbours.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Common little words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in is that it for was on are as with be at by this have from or an not but they which you his her
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach bei
le la les de des du et un une en est que qui dans pour pas au sur avec il elle par plus ce se sont ne ou
el los las y del que en un una por con no para su se al lo como más pero sus le o ha son
""".split())

#: Elements whose text is never part of an article.
CHROME = frozenset("nav footer aside form menu dialog button select noscript template svg object audio video canvas map".split())
#: Elements whose content is not markup.
RAW = frozenset("script style title textarea iframe xmp noembed noframes".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul
""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of class names, ids and roles that name something beside the article.
HINTS = frozenset("""
ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
cookie cookies disclaimer disqus footer gdpr masthead menu nav navbar navigation newsletter notice popup promo promotion related respond
search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
""".split())

SHORT, LONG = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.15, 0.25
MANY_LINKS = 0.5

# A quote matters only right after an equals sign, and a comment without an end reaches to the end of the page.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])(?!\s*=\s*["']?until)|display\s*:\s*none""", re.I)
_WORDS = re.compile(r"[^\W\d_]+")


class Block:
    """A block of text, with what the rules look at."""

    __slots__ = ("text", "links", "heading", "beside", "article")

    def __init__(self, text: str, links: float, heading: bool, beside: bool, article: int):
        self.text, self.links, self.heading, self.beside, self.article = text, links, heading, beside, article

    def stop_words(self) -> float:
        """Share of common little words."""
        words = _WORDS.findall(self.text.lower())
        return sum(w in STOP_WORDS for w in words) / len(words) if words else 0.0


def _names_chrome(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is set apart from the article by its purpose."""
    if tag in CHROME or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    if "hidden" in attributes or "none" in attributes:
        bare = re.sub(r"""(?<!style)=\s*(?:"[^"]*"|'[^']*')""", "", attributes, flags=re.I)
        if _HIDDEN.search(bare):
            return True
    for value in _NAMED.findall(attributes):
        for name in "".join(value).split():
            parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
            parts = [p.lower() for p in parts]
            # An article's classes often name its topics.
            if tag == "article":
                parts = [p for p in parts[:1] if p.startswith("comment")]
            if parts and parts[0] not in ("has", "no", "with", "without") and not HINTS.isdisjoint(parts):
                return True
    return False


def page_blocks(html: str) -> list[Block]:
    """All blocks of a page with text in them, in page order.

    `beside` marks blocks in elements that are no part of an article, and `article`
    numbers the outermost article or main element around a block (0: none).
    """
    blocks: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    links = articles = inside = 0
    heading = False
    chrome, depth, since = "", 0, 0
    at, size = 0, len(html)

    def finish() -> None:
        text = " ".join("".join(p for p, _ in pieces).split())
        if text:
            linked = sum(len("".join(p.split())) for p, link in pieces if link)
            blocks.append(Block(text, linked / len(text.replace(" ", "")), heading, bool(chrome), articles if inside else 0))
        pieces.clear()

    while at < size:
        found = _TAG.search(html, at)
        end = found.start() if found else size
        if end > at:
            pieces.append((unescape(html[at:end]), links > 0))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        closing, tag = bool(found[1]), found[2].lower()
        if tag in RAW and not closing:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = close.end() if close else size
            continue
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            pieces.append((" ", False))
        if tag in BLOCKS:
            finish()
            heading = tag in HEADINGS and not closing
            links = 0
        if tag in EMPTY:
            continue
        if chrome:
            if tag == chrome:
                depth += -1 if closing else 1
            # Some pages are one large form.
            if not depth or (chrome == "form" and tag in ("article", "main")):
                finish()
                chrome = ""
        elif not closing and _names_chrome(tag, found[3], inside > 0):
            finish()
            chrome, depth, since = tag, 1, len(blocks)
            continue
        if tag in ("article", "main") and not chrome:
            if closing:
                inside = max(0, inside - 1)
            else:
                articles += not inside
                inside += 1
    finish()
    if chrome and chrome != "footer":
        # The element has no end, so nothing tells what belongs to it.
        for block in blocks[since:]:
            block.beside = False
    return blocks


def settle(block: Block, has_article: bool) -> bool | None:
    """First pass: whether a block is main text by itself, or None if that is open."""
    if block.beside or (has_article and not block.article):
        return False
    if block.links > MANY_LINKS and not block.heading:
        return False
    if len(block.text) < SHORT or block.heading:
        return None
    share = block.stop_words()
    if share >= MANY_STOP_WORDS or (share >= FEW_STOP_WORDS and len(block.text) >= LONG):
        return True
    # An article may be in any language; elsewhere text without little words is no prose.
    return None if block.article or share >= FEW_STOP_WORDS else False


def main_blocks(blocks: list[Block]) -> list[Block]:
    """Both passes: the blocks that form the main text.

    An open block follows its nearest settled neighbours if they agree, and the nearer
    one if not; a heading follows what comes after it.  Inside an article element it
    is left out only between two blocks of the same article that are.  If nothing on a
    page is settled, all of it counts.
    """
    has_article = any(b.article and not b.beside for b in blocks)
    labels = [settle(b, has_article) for b in blocks]
    if all(label is None for label in labels):
        return blocks
    before: list[int] = []
    last = -1
    for k, label in enumerate(labels):
        before.append(last)
        last = last if label is None else k
    kept = []
    after = len(blocks)
    for k in reversed(range(len(blocks))):
        label, block = labels[k], blocks[k]
        if label is None:
            sides = [j for j in (before[k], after) if 0 <= j < len(blocks)]
            if block.article:
                sides = [j for j in sides if blocks[j].article == block.article]
                label = len(sides) < 2 or any(labels[j] for j in sides)
            elif block.heading:
                label = after < len(blocks) and labels[after]
            else:
                left, right = before[k] >= 0 and labels[before[k]], after < len(blocks) and labels[after]
                label = left if left == right or k - before[k] < after - k else right if after - k < k - before[k] else False
        else:
            after = k
        if label:
            kept.append(block)
    return kept[::-1]


def main_text(html: str | None) -> str:
    """Main text of a page, one block a line; empty if the page is null or has none."""
    return "\n".join(b.text for b in main_blocks(page_blocks(html or "")))


@F.arrow_udf(T.StringType())
def _extract(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(page.as_py()) for page in pages), pa.string())


def extract_text(html: Column) -> Column:
    """`main_text` for a column of pages."""
    return _extract(html)
