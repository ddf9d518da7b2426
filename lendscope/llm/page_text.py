"""Main text of web pages by deducing the template of each site.

Tokens of a site's pages (tags in their place, and blocks of text) that occur
equally often on every page have the same occurrence vector and form a class.  A
class of several tokens found on several pages belongs to the site's template, and
between its tokens lie the slots that each page fills.  Text of the template goes,
also from within an article.  Names of elements are a further hint: they tell slots
that serve as menus, adverts, forms and the like from those for the page's text.

Copies of an article repeat its text as a template does.  But a template brings
the frame of its pages, their outermost elements, and copies bring none of their
own.  Where a layout of some pages has no frame of its own either, its text is told
from a copied text by being the smaller part of the page.

An occurrence vector has one entry per page of a site, which may be a third of
all pages.  It is never built: a hash of each page and the token's occurrences on
it, joined by exclusive or and by a sum, tells vectors apart and adds up in any
order; the sum also counts pages that come several times.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tables import read_table, stored
from lendscope.llm.words import blocks

LEAST_PAGES = 4  # of a site that share a class
LEAST_TOKENS = 3  # in a class
BLOCK_CHARS = 2_000_000

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# elements whose content is not markup
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
# elements without an end tag
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# elements that do not end the block of text around them
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# elements that hold no article text
_APART = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "figure"} | _RAW
# words in a class, id or role that say the same
_APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|side|header|footer|"
    r"comments?|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|share|social|related|"
    r"recommended|widget|toolbar|pagination|search|form|contentinfo|complementary|navigation)(?:$|[\s_-])", re.I,
)
# such names of a page with a sidebar, or without one, say nothing about the element
_OTHER_NAMES = re.compile(r"(?<!\S)(?:has|with|no|without)[_-]\S+", re.I)
_MAIN = {"article", "main"}
_BY_NAME, _BY_ELEMENT = 1, 2  # what sets text apart
_FRAME, _TAG, _TEXT, _MAIN_TEXT = range(4)  # kinds of tokens


def page_blocks(page: str) -> tuple[list[tuple[str, str, bool, int]], list[tuple[str, int]]]:
    """A page's blocks of text, and its tags with their depth.

    A block is its place (the open elements that structure the page), its text,
    whether it lies in an element for the main text, and whether it lies apart.
    """
    found, tags, parts = [], [], []
    open_elements: list[tuple[str, bool, int, str]] = [("", False, 0, "")]
    at, has_main = 0, False

    def end_block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, main, apart, place = open_elements[-1]
            found.append((place, text, main, apart))

    while True:
        tag = _MARKUP.search(page, at)
        parts.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    break
            continue
        _, main, apart, place = open_elements[-1]
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _EMPTY and name not in _INLINE:
            if name == "p" and open_elements[-1][0] == "p":
                open_elements.pop()
                _, main, apart, place = open_elements[-1]
            names = " ".join(n.strip("\"'") for n in _NAMES.findall(tag[3])) if tag[3] else ""
            inside = main or name in _MAIN
            if inside and not has_main:
                has_main = True
                apart = apart if apart == _BY_ELEMENT else 0  # a name around the main text is the page's
            # an article's own header holds its title
            if name in _APART and not (inside and name in ("header", "figure")):
                apart = _BY_ELEMENT
            elif names and name not in ("html", "body") and _APART_NAMES.search(_OTHER_NAMES.sub("", names)):
                apart = max(apart, _BY_NAME)
            below = f"{place}/{name}.{names}" if not main else place
            if not main:
                tags.append((below, len(open_elements)))
            open_elements.append((name, inside, apart, below))
    end_block()
    return found, tags


def _code(token: str) -> int:
    return xxhash.xxh3_64_intdigest(token.encode("utf-8", "surrogatepass")) >> 1


def _text_code(place: str, text: str, main: bool) -> int:
    return _code(f"{place} {'main' if main else ''} {text}")


def page_tokens(page: str) -> Counter:
    """Occurrences of the tokens that a template may have, with their kind: tags in their place, and text."""
    found, tags = page_blocks(page)
    return Counter(
        [(_code(t), _FRAME if depth <= 2 else _TAG) for t, depth in tags]
        + [(_text_code(place, text, main), _MAIN_TEXT if main else _TEXT) for place, text, main, _ in found]
    )


def site(url: str = "url"):
    """The host of a URL in lower case; null and odd URLs share one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def templates(pages: DataFrame) -> DataFrame:
    """``page`` and the text tokens it has of its site's template: ``framed``, of classes with the pages' frame, and ``others``.

    Takes ``page``, ``site`` and ``html``.  Within an article only framed tokens count.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames, "html", BLOCK_CHARS):
            rows = [
                (number, host, token, kind, n)
                for number, host, page in zip(block["page"], block["site"], block["html"])
                for (token, kind), n in page_tokens(page or "").items()
            ]
            yield pd.DataFrame(rows, columns=["page", "site", "token", "kind", "n"])

    tokens = stored(
        pages.select("page", "site", "html").mapInPandas(count, "page long, site string, token long, kind int, n int"), "page-tokens"
    )
    entry = F.xxhash64("page", "n")
    often = tokens.groupBy("site", "token", "kind").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(entry).alias("vector"), F.sum(F.shiftright(entry, 31)).alias("total")
    ).filter(F.col("pages") >= LEAST_PAGES)
    often = stored(often, "page-often")
    classes = often.groupBy("site", "pages", "vector", "total").agg(
        F.count(F.lit(1)).alias("tokens"), (F.min("kind") == _FRAME).alias("is_framed")
    ).filter(F.col("tokens") >= LEAST_TOKENS)
    of_template = often.filter(F.col("kind") >= _TEXT).join(classes, ["site", "pages", "vector", "total"])
    of_template = of_template.filter(F.col("is_framed") | (F.col("kind") == _TEXT)).select("site", "token", "is_framed")
    found = tokens.filter(F.col("kind") >= _TEXT).select("page", "site", "token").join(stored(of_template, "page-templates"), ["site", "token"])
    return found.groupBy("page").agg(
        F.collect_set(F.when(F.col("is_framed"), F.col("token"))).alias("framed"),
        F.collect_set(F.when(~F.col("is_framed"), F.col("token"))).alias("others"),
    )


def slot_text(page: str, framed: set[int], others: set[int]) -> str:
    """What fills the slots for text, one block per line."""
    found, _ = page_blocks(page)
    found = [(_text_code(place, text, main), text, main) for place, text, main, apart in found if not apart]
    rest = [(code, text, main) for code, text, main in found if code not in framed]
    if any(main for *_, main in found):
        # an article that all pages of a site repeat is no template
        return "\n".join(text for _, text, main in rest if main) or "\n".join(text for _, text, main in found if main)
    own = [text for code, text, _ in rest if code not in others]
    is_copy = 2 * sum(map(len, own)) < sum(len(text) for _, text, _ in rest)
    if not rest:  # a page that a site serves under several URLs is all template, and no template
        return "\n".join(text for _, text, _ in found)
    return "\n".join([text for _, text, _ in rest] if is_copy else own)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null or empty page has no text; a site with few pages has no template and
    is judged by its elements alone.  Repeated rows give repeated results.
    """
    pages = pages.select("page_id", "url", "html", site().alias("site"), F.xxhash64("page_id", "html").alias("page"))
    known = stored(templates(pages), "page-known")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames, "html", BLOCK_CHARS):
            texts = [
                slot_text(page or "", *(set() if tokens is None else set(tokens.tolist()) for tokens in known_tokens))
                for page, *known_tokens in zip(block["html"], block["framed"], block["others"])
            ]
            yield pd.DataFrame({
                "page_id": block["page_id"], "url": block["url"], "text": texts, "n_chars": [len(t) for t in texts]
            })

    return pages.join(known, "page", "left").select("page_id", "url", "html", "framed", "others").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return main_text(read_table(spark, tables_dir, "pages"))
