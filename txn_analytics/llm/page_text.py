"""Main text of web pages by site style trees.

All pages of a host are merged into one tree of styles: a node stands for the elements that
share a path of tags and class names. A node matters if it varies between pages, in how it is
laid out (the elements below it) or in what it says (the text below it); both are measured by
entropy over the host's distinct pages. Branches of low importance are removed from each page.
How a style fares on other hosts counts like ``PRIOR_PAGES`` pages of the host's own, so a host
with few pages is judged by what is known of the style elsewhere, and none is left unjudged.

Comments, adverts, menus and forms differ from page to page like the article does, so entropy
cannot tell them from it. They go by their tags and names, however long they are. A name may also
belong to a wrapper of the whole page: an element stays if it holds the page's own ``article`` or
``main``. On pages without these, and inside them, it also stays if its name is not one of
readers' or advertisers' text and it clearly holds the story: most of the page's paragraphs, and
more text in them than in links and labels.

Null and empty pages give an empty text, and an empty table an empty one. Repeated pages count
once. Markup need not be well formed; a tag that is never closed is text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_analytics.llm.storage import stored
from txn_analytics.llm.url_templates import url_host

PRIOR_PAGES = 2
PROSE_CHARACTERS = 80  # text of this length outside links is prose even outside a paragraph
MIN_IMPORTANCE = 0.3

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""",
    re.S,
)
_ATTRIBUTES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
HIDDEN = frozenset("script style noscript template iframe svg object textarea title head select canvas math".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu button dialog".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe signup login sidebar menu navbar nav navigation breadcrumb breadcrumbs "
    "footer header masthead contentinfo complementary search comment comments disqus respond reply replies share sharing "
    "social related recommended widget pagination pager toolbar skip".split()
)
# Elements whose text may look like a story but is never the page's own.
FOREIGN_TAGS = frozenset("nav footer aside menu button dialog".split())
FOREIGN_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "newsletter subscribe footer contentinfo complementary comment comments disqus respond reply replies related recommended".split()
)
HEADER_WORDS = frozenset(("header", "masthead"))  # inside an article they name its own heading
CONTENT_TAGS = frozenset(("article", "main"))
ASIDE_WORDS = frozenset("comment comments reply replies related recommended".split())  # articles that are not the page's own
# Elements that end an open element of the same group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class _Element:
    __slots__ = ("content", "dropped", "foreign", "holds_content", "inside", "layout", "length", "named", "prose", "style", "tag", "up", "varying")

    def __init__(self, tag: str, style: int, up: _Element | None, inside: bool, named: bool, foreign: bool):
        self.tag, self.style, self.up, self.inside, self.named, self.foreign = tag, style, up, inside, named, foreign
        self.layout = self.content = self.varying = self.prose = self.length = 0
        self.holds_content = self.dropped = False


def _style(tag: str, attributes: str) -> tuple[int, set[str]]:
    names = set()
    if "=" in attributes:
        for _, *values in _ATTRIBUTES.findall(attributes):
            names |= set(_WORDS.findall("".join(values).lower()))
    return crc32(" ".join([tag, *sorted(names)]).encode()), names


def _is_named(tag: str, names: set[str], inside: bool) -> bool:
    """Whether tag or names suggest boilerplate; ``inside`` an article or main, headers do not."""
    if tag in BOILERPLATE_TAGS or (tag == "header" and not inside):
        return True
    words = BOILERPLATE_WORDS - HEADER_WORDS if inside else BOILERPLATE_WORDS
    return tag not in ("body", "html", "header") and not names.isdisjoint(words)


def _judge(elements: list[_Element], removed: frozenset[int]) -> None:
    """Mark the elements to drop; ``elements`` lists each one after its parent, the root first."""
    for e in reversed(elements[1:]):
        e.up.holds_content |= e.holds_content
        if not e.foreign or e.holds_content:
            e.up.varying += e.varying
            e.up.prose += e.prose
            e.up.length += e.length
    page = elements[0]
    for e in elements[1:]:
        if e.up.dropped:
            e.dropped = True
        elif e.holds_content:
            continue
        elif e.named:
            is_story = 2 * e.prose > max(page.prose, e.length)
            e.dropped = e.foreign or not is_story or (page.holds_content and not e.inside)
        else:
            e.dropped = e.style in removed and 2 * e.varying <= page.varying


def read_page(page: str | None, removed: frozenset[int] = frozenset()) -> tuple[str, dict[int, list[int]]]:
    """The page's main text, and for each style its layout and content below it as hashes.
    Pages repeat the styles in ``removed``."""
    page = page or ""
    root = _Element("", 0, None, False, False, False)
    stack, elements, out, styles = [root], [root], [], {}
    at, skip_to, in_link = 0, "", False
    last_end = page.rfind(">")  # no tag begins after it

    def close() -> None:
        done = stack.pop()
        up = stack[-1]
        up.layout = (up.layout * 31 + done.layout * 7 + done.style) & 0xFFFFFFFF
        up.content = (up.content * 31 + done.content) & 0xFFFFFFFF
        seen = styles.setdefault(done.style, [0, 0])
        seen[0] = (seen[0] * 31 + done.layout) & 0xFFFFFFFF
        seen[1] = (seen[1] * 31 + done.content) & 0xFFFFFFFF
        out.append((root, " "))

    def say(text: str) -> None:
        top = stack[-1]
        if text and not text.isspace():
            top.content = (top.content * 31 + crc32(text.encode())) & 0xFFFFFFFF
            top.length += len(text)
            if not in_link and (top.tag == "p" or (len(text) >= PROSE_CHARACTERS and not top.named)):
                top.prose += len(text)
            if top.style not in removed:
                top.varying += len(text)
        out.append((top, text))

    while at < len(page):
        if skip_to:  # the content of a script and its like is not markup
            end = re.compile(rf"</{re.escape(skip_to)}\b[^>]*>?", re.I).search(page, at)
            at, skip_to = (end.end() if end else len(page)), ""
            continue
        start = page.find("<", at)
        if start < 0 or (start > last_end and not page.startswith("<!--", start)):
            say(page[at:])
            break
        match = _MARKUP.match(page, start)
        if not match:
            say(page[at : start + 1])
            at = start + 1
            continue
        say(page[at:start])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not (match[1] or match[4])
        elif tag in VOID:
            out.append((root, " "))
        elif match[1] or match[4]:
            if tag not in INLINE and any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag in HIDDEN and tag != "head":
            if not (match[3] or match[6] or "").endswith("/"):
                skip_to = tag
        elif tag not in INLINE and tag != "head":
            while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag in _ENDS.get(tag, ())):
                close()
            own, names = _style(tag, match[3] or match[6] or "")
            up = stack[-1]
            style = (up.style * 1_000_003 + own) & 0x7FFFFFFFFFFFFFFF
            inside = up.inside or up.tag in CONTENT_TAGS
            own_content = tag in CONTENT_TAGS and names.isdisjoint(ASIDE_WORDS)
            named = tag not in CONTENT_TAGS and _is_named(tag, names, inside)
            # A form may be wrapped around a whole page, but not around a part of an article.
            foreign = named and (tag in FOREIGN_TAGS or (inside and tag == "form") or not names.isdisjoint(FOREIGN_WORDS))
            element = _Element(tag, style, up, inside, named, foreign)
            element.holds_content = own_content
            out.append((root, " "))
            stack.append(element)
            elements.append(element)
            in_link = False
    while len(stack) > 1:
        close()
    styles[0] = [root.layout, root.content]
    _judge(elements, removed)
    kept = "".join([html.unescape(text) if "&" in text else text for element, text in out if not element.dropped])
    return " ".join(kept.split()), styles


def _page_styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            styles = read_page(page)[1]
            whole = styles.pop(0)[1]
            rows += [(host, style, layout, content, whole) for style, (layout, content) in styles.items()]
        columns = list(zip(*rows)) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
            ["host", "style", "layout", "content", "page"],
        )


def style_importance(pages: DataFrame) -> DataFrame:
    """``(host, style, importance)`` from ``pages (host, html)``.

    Importance is the larger of the entropies of layout and content over the host's distinct
    pages, as a share of the greatest possible; copies of a page count once. The mean importance
    of the style on other hosts is mixed in with the weight of ``PRIOR_PAGES`` pages. It starts
    from 1, so that what is unknown stays.
    """
    seen = pages.select("host", "html").mapInArrow(_page_styles, "host string, style long, layout long, content long, page long")
    distinct = seen.distinct()

    def entropy(of: str) -> DataFrame:
        counts = distinct.groupBy("host", "style", of).agg(F.count(F.lit(1)).alias("c"))
        n = F.sum("c")
        share = (F.log(n) - F.sum(F.col("c") * F.log("c")) / n) / F.log(F.greatest(n, F.lit(2)))
        return counts.groupBy("host", "style").agg(n.alias("pages"), share.alias(of))

    own = (
        entropy("layout")
        .join(entropy("content").drop("pages"), ["host", "style"])
        .select("host", "style", "pages", F.greatest("layout", "content").alias("own"), (F.col("pages") - 1).alias("weight"))
    )
    known = own.groupBy("style").agg(F.sum("weight").alias("weights"), F.sum(F.col("weight") * F.col("own")).alias("total"))
    elsewhere = (F.col("total") - F.col("weight") * F.col("own") + 1) / (F.col("weights") - F.col("weight") + 1)
    mixed = (F.col("pages") * F.col("own") + PRIOR_PAGES * elsewhere) / (F.col("pages") + PRIOR_PAGES)
    return own.join(known, "style").select("host", "style", mixed.alias("importance"))


@F.arrow_udf(T.StringType())
def _main_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch))
        texts = [read_page(page, frozenset(removed or ()))[0] for page, removed in rows]
        yield pa.array(texts, pa.string())


def main_texts(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_importance: float = MIN_IMPORTANCE,
) -> DataFrame:
    """The pages' columns with ``main_text`` added (replaced, if there is one)."""
    host = url_host(F.col(url_col))
    trees = style_importance(pages.select(host.alias("host"), F.col(html_col).alias("html")))
    dull = trees.where(F.col("importance") < min_importance)
    judged = stored(dull.groupBy(F.col("host").alias("_host")).agg(F.collect_list("style").alias("_removed")), "style-trees")
    return (
        pages.drop("main_text")
        .withColumn("_own_host", host)
        .join(judged, F.col("_own_host") == F.col("_host"), "left")
        .withColumn("main_text", _main_text(html_col, "_removed"))
        .drop("_own_host", "_host", "_removed")
    )
