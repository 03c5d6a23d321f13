"""Main text of web pages by differencing pages of near URLs.

The different pages of a host are numbered by URL path, so that the pages
before and after one have the nearest URLs.  A page becomes lines of text, one a
block; all of them, menus and footers too, are aligned with those of both
neighbours by a longest common subsequence.  Shared lines are the site's
template, not the page's text, and are deleted, even if only the neighbour's markup
tells what they are.  Headings are shared only with headings of the same level, not with links to the page.

What is left is then checked against the page's own markup, for what differencing
can't see.  Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
styles and comments often differ from page to page; where their markup names
them, they go whole, each up to where HTML ends it, with or without an end tag.
A part that holds the page's article or main element is never left out.  Where a
page marks its article, the lines outside are not its text.  Articles also quote
each other: inside an article a shared line goes only with its whole box (a
section, div, list or article), when the neighbours share all of that box, as
they do a notice or a teaser; else it is put back.  Boxes that hold half of the text or more are the story itself and stay.

Defined cases: null or empty HTML gives an empty text.  Copies of a page have
the same text and are never compared with each other.  A page alone on its host
keeps its lines.  A tag or comment that never ends takes the rest of the page, as in a browser.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from hashlib import blake2b
from html import unescape
from itertools import accumulate
from math import isqrt
from struct import Struct
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cxtriage.llm.common import read_table, ship_package, text_or_empty, text_slices
from cxtriage.llm.url_filter import url_host, url_path
from cxtriage.operators.joins import materialize
from cxtriage.operators.paging import numbered

# Elements that never hold main text.
LEFT_OUT = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video nav header footer aside menu dialog form button select textarea".split()
)
# Elements that hold their text as it stands, up to their end tag.
RAW = frozenset("script style textarea title iframe noscript".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main"
    " menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that group lines of an article.
BOXES = frozenset("article div main ol section ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names of a class, id or role that name parts other than the main text by how they begin: "sidebar", "site-footer" or "comment-list", but not "with-sidebar".
_WORD = (
    r"(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|masthead|menu|navbar|navigation|nav|newsletter"
    r"|notices?|popup|promo|related|replies|respond|sharing|share|sidebar|social|sponsored|subscribe|toolbar|widget)"
)
_PURPOSE = re.compile(rf"(?<!\S)(?:(?:site|page|user|post|main)[_-])?{_WORD}(?![^\s_-])", re.IGNORECASE)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Quotes hold a value only right after "=".  Nothing is ever read twice, whatever stays open.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+)(?:>|\Z)""",
    re.DOTALL,
)
# Browsers nest no deeper either: further elements follow each other.
_DEPTH = 512


# Most tags inside these elements end nothing outside them.
_SCOPE = frozenset("caption marquee object table td template th".split())
_TABLE = frozenset(["table", "template"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELLS = frozenset("caption colgroup td th".split())
_ROWS = _CELLS | {"tr"}
_ROW_GROUPS = _ROWS | {"tbody", "tfoot", "thead"}
_INSIDE_ITEMS = (BLOCKS | _SCOPE) - {"address", "div", "p"}
# By start tag: the open elements it ends, those it can't reach beyond, and whether what they hold ends too.
_ENDED_BY = (
    {"li": (frozenset(["li"]), _INSIDE_ITEMS), "a": (frozenset("a"), _SCOPE, False), "button": (frozenset(["button"]), _SCOPE), "tr": (_ROWS, _TABLE)}
    | dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), _INSIDE_ITEMS))
    | dict.fromkeys(("rp", "rt"), (frozenset(["rp", "rt"]), BLOCKS))
    | dict.fromkeys(("optgroup", "option"), (frozenset(["option"]), BLOCKS))
    | dict.fromkeys(_HEADINGS, (_HEADINGS, BLOCKS))
    | dict.fromkeys(("td", "th"), (_CELLS, _TABLE))
    | dict.fromkeys(("tbody", "tfoot", "thead"), (_ROW_GROUPS, _TABLE))
)
# By end tag: the elements it can't reach beyond, where not _SCOPE.
_LIMITS = {"li": _SCOPE | {"ol", "ul"}, "template": frozenset()} | dict.fromkeys(_ROW_GROUPS | {"table"}, _TABLE)
_PARAGRAPH = frozenset("p")
_ENDS_PARAGRAPH = BLOCKS - _ROW_GROUPS - {"html", "body"}


class Line(NamedTuple):
    # The text, or its digest.
    text: str | bytes
    # Level of the heading that it stands in, or 0.
    heading: int
    length: int
    # Whether the markup names it as part of a menu, notice or the like.
    left_out: bool
    in_article: bool
    # Number of the innermost box around the line, or 0.
    box: int


# A line with its digest.  Text and heading tell whether two lines are the same.
_PACKED = Struct("<8sbi??i")


class _Element(NamedTuple):
    name: str
    # Number of the left-out part that the element is, or 0; articles open around it.
    part: int
    articles: int
    box: int
    heading: int


# What stands around the outermost elements.
_PAGE = _Element("", 0, 0, 0, 0)


def _is_left_out(name: str, attributes: str) -> bool:
    return name in LEFT_OUT or ("=" in attributes and any(_PURPOSE.search("".join(m)) for m in _NAMED.findall(attributes)))


def page_lines(html: str) -> list[Line]:
    """The page's blocks in order, with what its markup says about them."""
    # Every line with the innermost left-out part around it (0: none): whether the part holds the article is known only at the end.
    lines: list[tuple[Line, int]] = []
    words: list[str] = []
    elements: list[_Element] = []
    open_names: Counter[str] = Counter()
    articles, part, position, boxes = 0, 0, 0, 0
    # The part around each part, and the parts that have ended.
    outer, ended_parts = [0], set()
    # Parts that hold the page's text, and the part around each article.
    shown, article_parts = {0}, []

    def end_block() -> None:
        if text := " ".join("".join(words).split()):
            around = elements[-1] if elements else _PAGE
            lines.append((Line(text, around.heading, len(text), False, articles > 0, around.box), part))
        words.clear()

    def show(inner: int) -> None:
        while inner not in shown:
            shown.add(inner)
            inner = outer[inner]

    def end_element(names: frozenset[str], limits: frozenset[str], with_inner: bool = True) -> _Element | None:
        """Ends and returns the innermost open element of these names, unless one of ``limits`` stands before it."""
        nonlocal part, articles
        if not any(open_names[n] for n in names):
            return None
        for i in range(len(elements) - 1, -1, -1):
            if elements[i].name in names:
                place = slice(i, None if with_inner else i + 1)
                ended = elements[place]
                if left_out := [e for e in ended if e.part]:
                    end_block()
                    articles = left_out[0].articles
                    ended_parts.update(e.part for e in left_out)
                    while part in ended_parts:
                        part = outer[part]
                open_names.subtract(e.name for e in ended)
                del elements[place]
                return ended[0]
            if elements[i].name in limits:
                break
        return None

    while True:
        tag = _MARKUP.search(html, position)
        text = html[position : tag.start() if tag else len(html)]
        if elements and elements[-1].name == "head" and text.strip():
            end_element(frozenset(["head"]), _SCOPE)
        words.append(unescape(text))
        if tag is None:
            break
        position = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        opens = bool(name) and not closing and name not in EMPTY and not attributes.endswith("/")
        if opens and name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*+(?:>|\Z)", re.IGNORECASE).search(html, position)
            position = end.end() if end else len(html)
            continue
        if name in BLOCKS:
            end_block()
        elif name == "br":
            words.append(" ")
        if not name or name in ("html", "body") and closing:
            continue
        if closing:
            # The end tag of a form or of an inline element leaves open what was opened inside.
            ended = end_element(frozenset([name]), _LIMITS.get(name, _SCOPE), name != "form" and (name in BLOCKS or name in LEFT_OUT))
            if name in ("article", "main") and not (ended and ended.part):
                articles = max(0, articles - 1)
            continue
        if elements and elements[-1].name == "head" and opens and name != "template":
            end_element(frozenset(["head"]), _SCOPE)
        if name in _ENDS_PARAGRAPH:
            end_element(_PARAGRAPH, _SCOPE)
        if name in _ENDED_BY:
            while end_element(*_ENDED_BY[name]):
                pass
        if not opens or name in ("html", "body"):
            continue
        # An article inside another is a comment on it or a teaser; one in a template isn't on the page.
        holds_text = name == "main" or name == "article" and not open_names["article"]
        if holds_text and not open_names["template"]:
            if name == "main":
                show(part)
            else:
                article_parts.append(part)
        own_part = 0
        if not holds_text and _is_left_out(name, attributes):
            end_block()
            outer.append(part)
            part = own_part = len(outer) - 1
        if len(elements) >= _DEPTH:
            end_element(frozenset([elements[-1].name]), frozenset())
        boxes += name in BOXES
        around = elements[-1] if elements else _PAGE
        heading = int(name[1]) if name in _HEADINGS else 0 if name in BLOCKS else around.heading
        elements.append(_Element(name, own_part, articles, boxes if name in BOXES else around.box, heading))
        open_names[name] += 1
        articles += name in ("article", "main")
    end_block()
    # Articles in left-out parts are comments or teasers where another stands outside; else they are the page's own.
    if shown.isdisjoint(article_parts):
        for inner in article_parts:
            show(inner)
    return [line if inner in shown else line._replace(left_out=True) for line, inner in lines]


def common_lines(a: Sequence, b: Sequence) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both.

    A row of the usual table of lengths is one number: bit j is 0 where line j
    of ``b`` makes the subsequence longer.  So lines that repeat thousands of
    times cost no more than others.  Only some rows are kept; those between are computed again.
    """
    places: defaultdict = defaultdict(int)
    for j, line in enumerate(b):
        places[line] |= 1 << j
    every_bit = (1 << len(b)) - 1

    def next_row(row: int, line: object) -> int:
        matches = row & places.get(line, 0)
        return (row + matches | row - matches) & every_bit

    step = isqrt(len(a)) + 1
    kept = [every_bit]
    for start in range(0, len(a), step):
        kept.append(reduce(next_row, a[start : start + step], kept[-1]))
    found, end = set(), len(b)
    for start in reversed(range(0, len(a), step)):
        rows = list(accumulate(a[start : start + step], next_row, initial=kept[start // step]))
        for i in range(len(rows) - 1, 0, -1):
            # The last line of b that still adds to the length; it is matched here unless the row before has it too.
            end = (~rows[i] & (1 << end) - 1).bit_length()
            if end and rows[i - 1] >> end - 1 & 1:
                found.add(start + i - 1)
                end -= 1
    return found


def own_lines(page: list[Line], shared: Collection[int] = ()) -> list[int]:
    """Positions of the lines that are the page's text; ``shared`` are the positions of those that a neighbour has too."""
    different = [i for i in range(len(page)) if i not in shared]
    own = [i for i in different if not page[i].left_out]
    article = [i for i, x in enumerate(page) if x.in_article and not x.left_out]
    if not article:
        return own
    own_boxes = {page[i].box for i in own if page[i].in_article}
    kept = [i for i in article if page[i].box in own_boxes]
    return kept if 2 * sum(page[i].length for i in kept) > sum(page[i].length for i in article) else article


def main_text(page: list[Line], shared: Collection[int] = ()) -> str:
    return "\n".join(page[i].text for i in own_lines(page, shared))


def _packed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(html, host, path, page) -> (host, path, page, lines): a few bytes for every line."""
    for batch in batches:
        for part, htmls in text_slices(batch, 0):
            lines = [b"".join(_PACKED.pack(blake2b(x.text.encode("utf-8", "replace"), digest_size=8).digest(), *x[1:]) for x in page_lines(html)) for html in htmls]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(lines, pa.binary())], names=["host", "path", "page", "lines"])


def _lost_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, page, lines, nearest) -> (host, page, lost): positions of the lines that the page loses to its neighbours."""
    for batch in batches:
        lost = []
        for lines, nearest in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            page = [Line._make(x) for x in _PACKED.iter_unpack(lines)]
            others = [[x[:2] for x in _PACKED.iter_unpack(near)] for near in nearest]
            shared = set().union(*(common_lines([x[:2] for x in page], other) for other in others))
            lost.append(sorted({*own_lines(page)}.difference(own_lines(page, shared))))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lost, pa.list_(pa.int32()))], names=["host", "page", "lost"])


def _own_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(html, lost, id, url) -> (id, url, text)."""
    for batch in batches:
        for part, htmls in text_slices(batch, 0):
            texts = [main_text(page_lines(html), set(lost or ())) for html, lost in zip(htmls, part.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[2:], pa.array(texts, pa.string())], names=[*part.schema.names[2:], "text"])


def lost_lines(rows: DataFrame) -> DataFrame:
    """(host, page, lost) of the pages that lose lines to a neighbour, from (html, host, path, page); page is a digest of the HTML.

    Positions come from a global sort, so hosts of any size spread over all
    tasks and the result is the same for any number of partitions.  Only
    digests of the lines are sorted and joined, never the pages.
    """
    lines = rows.select("html", "host", "path", "page").mapInArrow(_packed_lines, "host string, path string, page binary, lines binary")
    different = lines.groupBy("host", "page").agg(F.min("path").alias("path"), F.max("lines").alias("lines"))
    places = numbered(different, ["host", "path", "page"], "place", "long").select("host", "page", "place", "lines")
    beside = places.select("host", F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"), F.col("lines").alias("near"))
    nearest = places.join(beside, ["host", "place"]).groupBy("host", "page", "lines").agg(F.collect_list("near").alias("nearest"))  # two at most
    return nearest.mapInArrow(_lost_lines, "host string, page binary, lost array<int>").filter("size(lost) > 0")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every page."""
    ship_package(pages.sparkSession)
    url, html = F.col(url_col).cast("string"), text_or_empty(html_col)
    rows = pages.select(
        html.alias("html"), F.col(id_col).alias("id"), url.alias("url"), F.coalesce(url_host(url), F.lit("")).alias("host"),
        F.coalesce(url_path(url), F.lit("")).alias("path"), F.unhex(F.sha2(html, 256)).alias("page"),
    )
    # Written as a table, it is broadcast if its size allows, and the pages stay where they are.
    lost = materialize(lost_lines(rows), max_files=None)
    id_type = pages.schema[id_col].dataType.simpleString()
    texts = rows.join(lost, ["host", "page"], "left").select("html", "lost", "id", "url").mapInArrow(_own_text, f"id {id_type}, url string, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
