"""Main text of web pages.

What a page declares as boilerplate (menus, footers, adverts, ...) goes by its tags, classes
and roles. A name is no proof: an element stays if it is a heading, or holds a main headline or,
on a page without one, most of the paragraphs. What a page does not declare shows across a site: the same element, with the same
content, on many pages. Every element subtree outside a declared article is hashed, and the
hashes are counted per host; subtrees on many different pages of a host are its template and
are deleted. Copies of a page count once, so a page stored many times is not taken for a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import takewhile

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import materialize

TEMPLATE_SHARE = 0.3  # of the different pages of a small host
TEMPLATE_PAGES = (3, 20)  # pages that are needed at least, and that are enough on any host

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?>[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_RAW = {"script", "style", "textarea", "title"}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE = {"article", "main"}
_BOILERPLATE = _RAW | set("head noscript template nav header footer aside form button select iframe svg object dialog".split())
_BLOCKS = set("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
              "html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()) | _BOILERPLATE
_BOILERPLATE_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
                         "cookies disqus footer header menu nav navbar navigation newsletter notice popup promo related search share sharing "
                         "sidebar social sponsored subscribe toolbar widget".split())


_LISTS = {"table", "ul", "ol", "dl"}
_ENDS = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}  # of elements left open
_HEADLINE = 1 << 32  # outweighs all paragraphs
_HEADINGS = {f"h{i}" for i in range(1, 7)}


class _Element:
    __slots__ = ("tag", "start", "first_block", "skipped", "article", "named", "weight")

    def __init__(self, tag: str, start: int, first_block: int, skipped: bool, article: bool, named: bool, weight: int):
        self.tag, self.start, self.first_block, self.skipped, self.article = tag, start, first_block, skipped, article
        self.named, self.weight = named, weight  # weight: headlines and paragraphs before it


def _is_boilerplate(tag: str, in_article: bool) -> bool:
    return tag in _BOILERPLATE and not (in_article and tag == "header")  # an article's own header holds its headline


def _has_boilerplate_name(tag: str, attributes: str) -> bool:
    """Does a whole class, id or role say so? ``related-work`` is not ``related``."""
    if tag in ("html", "body") or tag in _ARTICLE or tag in _HEADINGS or "=" not in attributes:
        return False
    return any(name in _BOILERPLATE_NAMES for names in _NAMES.findall(attributes) for name in names.strip("\"'").lower().split())


def read_page(html: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Text blocks in page order, and the subtrees that could be a template.

    A subtree is ``(hash, first block, end block)``. Elements without an end tag last as long as their parent.
    """
    blocks, pieces, subtrees, named, open_ = [], [], [], [], [_Element("", 0, 0, False, False, False, 0)]
    weight = paragraphs = 0

    def end_block() -> None:
        if pieces and (text := " ".join(unescape("".join(pieces)).split())):
            blocks.append(text)
        pieces.clear()

    def close(count: int, at: int) -> None:
        for _ in range(count):
            e = open_.pop()
            if e.tag in _BLOCKS:
                end_block()
            if e.named and not e.skipped:
                named.append((weight - e.weight, e.first_block, len(blocks)))
            if not (e.skipped or e.article) and e.tag not in ("html", "body") and len(blocks) > e.first_block:
                subtrees.append((xxhash.xxh3_64_intdigest(html[e.start:at]) - (1 << 63), e.first_block, len(blocks)))

    at = 0
    while True:
        found = _MARKUP.search(html, at)
        if not open_[-1].skipped:
            pieces.append(html[at:found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            depth = next((k for k in range(1, len(open_)) if open_[-k].tag == tag), 0)
            close(depth, at)
            continue
        if tag in _ARTICLE:  # a menu left open ends here
            close(next((len(open_) - k for k, e in enumerate(open_) if e.skipped), 0), found.start())
        if tag in _ENDS:
            inner = list(takewhile(lambda e: e.tag not in _LISTS, reversed(open_)))
            close(max((k for k, e in enumerate(inner, 1) if e.tag in _ENDS[tag]), default=0), found.start())
        if tag in _BLOCKS and open_[-1].tag == "p":
            close(1, found.start())
        if tag in _BLOCKS:
            end_block()
        elif tag == "br" and not open_[-1].skipped:
            pieces.append(" ")
        if tag in _VOID or found["attributes"].endswith("/"):
            continue
        parent = open_[-1]
        article = parent.article or tag in _ARTICLE
        skipped = parent.skipped or _is_boilerplate(tag, parent.article)
        open_.append(_Element(tag, found.start(), len(blocks), skipped, article, _has_boilerplate_name(tag, found["attributes"]), weight))
        if not skipped:
            paragraphs += tag == "p"
            weight += _HEADLINE if tag == "h1" or tag in _ARTICLE else tag == "p"
        if tag in _ARTICLE:
            for e in open_:  # what holds an article is no template
                e.article = True
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
    close(len(open_) - 1, len(html))
    end_block()
    for held, first, end in named:
        if held < _HEADLINE <= weight or 2 * held <= paragraphs or held < 2:
            blocks[first:end] = [""] * (end - first)
    return blocks, subtrees


def _subtree_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        found = [sorted({h for h, _, _ in read_page(html or "")[1]}) for html in rows["html"].to_pylist()]
        yield pa.record_batch([rows["host"], rows["page_key"], pa.array(found, pa.list_(pa.int64()))],
                              ["host", "page_key", "subtrees"])


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES[0],
                   enough: int = TEMPLATE_PAGES[1]) -> DataFrame:
    """``(host, page_key, template)``: for each page, the hashes of its subtrees that belong to its host's template.

    A subtree does if it is on ``enough`` different pages of the host, or on ``share`` of them and at least on ``least``.
    """
    hashed = pages.mapInArrow(_subtree_hashes, "host string, page_key bigint, subtrees array<bigint>")
    hashed = materialize(hashed.groupBy("host", "page_key").agg(F.first("subtrees").alias("subtrees")), "page_subtrees")
    each = hashed.select("host", "page_key", F.explode("subtrees").alias("subtree"))
    sizes = materialize(hashed.groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "host_sizes")
    counts = each.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    template = materialize(counts.join(sizes, "host").where((F.col("n") >= enough) | (F.col("n") >= share * F.col("pages")))
                           .select("host", "subtree"), "template_subtrees")
    return each.join(template, ["host", "subtree"]).groupBy("host", "page_key").agg(F.collect_list("subtree").alias("template"))


def main_text(html: str | None, template: set[int]) -> str:
    blocks, subtrees = read_page(html or "")
    for subtree, first, end in subtrees:
        if subtree in template:
            blocks[first:end] = [""] * (end - first)
    return " ".join(filter(None, blocks))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        texts = [main_text(html, set(template or ())) for html,
                 template in zip(rows["html"].to_pylist(), rows["template"].to_pylist())]
        yield pa.record_batch([rows["page_id"], rows["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page; empty if it has none.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Blocks are joined by one
    space. A null page is empty. Pages whose address has no host keep everything undeclared. Repeated rows are kept.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html",
                        F.lower(F.try_parse_url(F.col("url"), F.lit("HOST"))).alias("host"))
    rows = rows.withColumn("page_key", F.xxhash64("html"))
    known = rows.where("host is not null and html is not null").select("host", "page_key", "html")
    templates = materialize(site_templates(known), "site_templates")
    return rows.join(templates, ["host", "page_key"], "left").select("page_id", "url", "html", "template").mapInArrow(
        _extract, "page_id bigint, url string, text string")
