"""Extract the article of a web page: the best-scoring stretch of its words and tags.

Words score positive, tags negative, and one scan finds the stretch with the
highest sum. What a tag costs, and which class names stand for boilerplate, is
learnt from pages that mark their article themselves; conventional names serve
as a start. Elements taken for boilerplate are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostat.llm.common import slices
from aerostat.sources.tables import read_table

# Pages to learn from, at most.
LABELLED_PAGES = 2000
SLICE_BYTES = 8 << 20
# A tag that never stands in articles costs as much as this many words bring.
TAG_COST = 3.0
# Tags and words seen in no page count as this many, of which the given share lies outside articles.
PRIOR, PRIOR_OUTSIDE = 20, 0.05

MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(script|style|textarea|title|iframe)\b[^>]*>.*?(?:</\1\b[^>]*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)
    | <[!?/][^>]*>?""", re.S | re.I | re.X)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-zà-ÿ]+|[A-Z]+")

ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
BOILERPLATE_ELEMENTS = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "noscript", "object", "select", "svg",
                        "template"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "copyright", "disqus", "footer", "header", "hidden", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "overlay", "pagination", "popup", "promo", "promotion", "related", "replies", "reply", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}


@dataclass
class Weights:
    """What is known of tags and class names. Counts are of tags, or of words below a name, in and outside articles."""

    tags_inside: Counter = field(default_factory=Counter)
    tags_outside: Counter = field(default_factory=Counter)
    names_inside: Counter = field(default_factory=Counter)
    names_outside: Counter = field(default_factory=Counter)

    def tag_cost(self, tag: str) -> float:
        inside, outside = self.tags_inside[tag], self.tags_outside[tag]
        return TAG_COST * (outside + PRIOR * PRIOR_OUTSIDE) / (inside + outside + PRIOR)

    def is_boilerplate(self, element: str, names: set[str], in_article: bool) -> bool:
        """Whether an element holds no article text. An article's own header belongs to it."""
        if element in ("html", "body"):
            return False
        if element in BOILERPLATE_ELEMENTS and not (in_article and element == "header"):
            return True
        return any((self.names_outside[n] + PRIOR * (n in BOILERPLATE_NAMES and not (in_article and n == "header")))
                   > self.names_inside[n] + PRIOR / 2 for n in names)


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Kind (``text``, ``open`` or ``close``), text or tag name, and attributes, in page order."""
    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            yield "text", html[at:found.start()], ""
        at = found.end()
        if found[3]:
            yield "close" if found[2] else "open", found[3].lower(), found[4]
    if at < len(html):
        yield "text", html[at:], ""


def _names(attributes: str) -> set[str]:
    """The words in an element's class, id and role, such as ``post`` and ``comments`` of ``post-comments``."""
    if "=" not in attributes:
        return set()
    return {part.lower() for values in NAMING.findall(attributes) for part in NAME_PART.findall(" ".join(values))}


def _ends(skipped: str, kind: str, name: str) -> bool:
    """Whether a token ends an element that needs no end tag of its own."""
    if skipped == "p":
        return name not in INLINE and name not in VOID
    return skipped == "li" and (name == "li" and kind == "open" or name in ("ul", "ol") and kind == "close")


def _visible(html: str, weights: Weights) -> Iterator[tuple[str, str]]:
    """The tokens outside boilerplate, without attributes. A boilerplate element leaves a ``gap``."""
    skipped, depth, articles = "", 0, 0
    for kind, value, attributes in _tokens(html):
        if skipped:
            if kind == "text":
                continue
            marks_article = kind == "open" and value in ARTICLE and not weights.is_boilerplate(value, _names(attributes), False)
            if not marks_article and not _ends(skipped, kind, value):
                if value == skipped:
                    depth += 1 if kind == "open" else -1
                    if not depth:
                        skipped = ""
                continue
            skipped = ""
        if kind == "open" and value not in VOID and weights.is_boilerplate(value, _names(attributes), articles > 0):
            skipped, depth = value, 1
            yield "gap", ""
            continue
        if kind != "text" and value in ARTICLE:
            articles = max(0, articles + (1 if kind == "open" else -1))
        yield kind, value


def article_text(html: str, weights: Weights) -> str:
    """The blocks of the page's best stretch, one a line; empty if the page has no word outside boilerplate."""
    pieces: list[str | None] = []  # text, or None between two blocks
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    costs: dict[str, float] = {}
    for kind, value in _visible(html, weights):
        if kind == "text":
            if total <= 0:
                total, start = 0.0, len(pieces)
            pieces.append(unescape(value))
            total += len(value.split())
            if total > best:
                best, best_range = total, (start, len(pieces))
            continue
        if kind == "gap":  # free, as adverts stand between a short title and its text
            pieces.append(None)
            continue
        if value not in costs:
            costs[value] = weights.tag_cost(value)
        total -= costs[value]
        if value == "br":
            pieces.append(" ")
        elif value not in INLINE:
            pieces.append(None)
    blocks: list[list[str]] = [[]]
    for piece in pieces[slice(*best_range)]:
        if piece is None:
            blocks.append([])
        else:
            blocks[-1].append(piece)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def count_page(html: str, weights: Weights) -> None:
    """Add a page that marks its article to the counts of ``weights``."""
    inside = 0
    for kind, value in _visible(html, Weights()):
        if kind in ("open", "close"):
            inside -= kind == "close" and value in ARTICLE
            (weights.tags_inside if inside > 0 else weights.tags_outside)[value] += 1
            inside += kind == "open" and value in ARTICLE
    # Words below every element that is still open, and whether some of them are the article's.
    open_: list[tuple[str, set[str], list[int]]] = [("", set(), [0, 0])]

    def close() -> None:
        _, names, (outside, within) = open_.pop()
        open_[-1][2][0] += outside
        open_[-1][2][1] += within
        for name in names:
            if within:
                weights.names_inside[name] += within
            else:
                weights.names_outside[name] += outside

    for kind, value, attributes in _tokens(html):
        if kind == "text":
            open_[-1][2][any(element in ARTICLE for element, _, _ in open_)] += len(value.split())
        elif kind == "open" and value not in VOID:
            open_.append((value, _names(attributes), [0, 0]))
        elif kind == "close" and any(element == value for element, _, _ in open_):
            while open_[-1][0] != value:
                close()
            close()
    while len(open_) > 1:
        close()


def learn_weights(pages: DataFrame, max_pages: int = LABELLED_PAGES) -> Weights:
    """Weights from up to ``max_pages`` pages that mark their article, drawn by a hash of ``page_id``.

    Without such pages the conventional names and equal tag costs are left.
    """
    labelled = pages.filter(F.lower("html").rlike("<(article|main)[\\s>]"))
    drawn = labelled.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    parts = ("tags_inside", "tags_outside", "names_inside", "names_outside")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Weights()
        for batch in batches:
            for html in batch["html"].to_pylist():
                count_page(html, found)
        rows = [(part, name, times) for part in parts for name, times in getattr(found, part).items()]
        yield pa.record_batch([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                               pa.array([r[2] for r in rows], pa.int64())], ["part", "name", "times"])

    counts = labelled.join(F.broadcast(drawn), "page_id", "left_semi").select("html").mapInArrow(count, "part string, name string, times long")
    weights = Weights()
    for part, name, times in counts.groupBy("part", "name").agg(F.sum("times")).collect():
        getattr(weights, part)[name] = times
    return weights


def with_article_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """``pages`` with ``text``, the article of ``html``: one line for each of its blocks, with single blanks inside.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out, and character references decoded. A null or
    empty page, or one without words outside boilerplate, gives the empty text.
    Rows are judged one by one, so repeated rows get the same text. An input
    column named ``text`` is replaced.
    """
    kept = [f for f in pages.schema if f.name.lower() != "text"]
    schema = T.StructType([*kept, T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", SLICE_BYTES):
                texts = [article_text(html or "", weights) for html in part["html"].to_pylist()]
                yield pa.record_batch([*(part[f.name] for f in kept), pa.array(texts, pa.string())], schema.names)

    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, url``, the article text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    found = with_article_text(pages.select("page_id", "url", "html"), learn_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
