"""Extracts the main text of web pages with a style tree for each site.

The pages of a host are merged into one tree of elements. An element whose
text and layout hardly vary between the host's pages is a template part, one
that varies is content. An element's importance combines the entropy of its
content and presentation over the host with the role that its tag and names
give it, and branches of low importance are cut from every page.
"""

from __future__ import annotations

import hashlib
import html
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Elements below this importance are cut.
LEAST_IMPORTANCE = 0.45

#: What an element's role adds to its entropy before both are halved. Content goes only if it hardly varies at all, and
#: a part with the name of a notice stays only if it differs on nearly every page.
CONTENT_ROLE, OPEN_ROLE, NOTICE_ROLE, TEMPLATE_ROLE = 0.8, 0.5, 0.0, -1.0

#: What few pages share may be chance. So elements outside template parts count as seen on this many more pages, with a
#: text of its own on each.
UNSEEN_PAGES = 1

#: Pages of a host are spread over this many groups when they meet its style tree, as one host may hold most pages.
HOST_GROUPS = 32

_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_UNREAD = frozenset("script style title textarea noscript template iframe svg math object".split())
_TEMPLATE_TAGS = frozenset("nav footer aside form menu dialog select button fieldset head".split())
_CONTENT_TAGS = frozenset(("article", "main"))

#: Words in a class, id or role that mark template parts, also those that differ from page to page.
_TEMPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments footer masthead menu nav navbar"
    " navigation promo related replies reply share sidebar social sponsor sponsored toolbar widget".split()
)

#: Words that mark template parts only where the text is the same on many pages.
_NOTICE_NAMES = frozenset(
    "alert banner consent cookie cookies disclaimer header login modal newsletter notice notices popup search"
    " subscribe".split()
)
_READER_NAMES = frozenset("comment comments replies reply".split())

#: An opening tag of the first kind ends an open element of the second kind, but not beyond its container.
_ENDS_SAME = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table"}
_KEEPS_PARAGRAPH = frozenset("li dt dd tr td th tbody thead tfoot caption body html head".split())

# A tag without an end stops at the next one.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)(?:>|(?=<))", re.DOTALL
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)


class Element(NamedTuple):
    """An open element: its tag, its place in the style tree (a digest of the labels down to it) and its role."""

    tag: str
    path: str
    role: float


class Piece(NamedTuple):
    """A block's text with the element that holds it."""

    path: str
    role: float
    text: str


def _open(parent: Element, tag: str, attributes: str) -> Element:
    names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(attributes)) if attributes.strip() else ""
    words = set(re.split(r"[^a-z]+", names.lower()))
    role = parent.role
    if tag not in ("html", "body", "main"):
        own = _READER_NAMES if tag == "article" else _TEMPLATE_NAMES
        if tag in _TEMPLATE_TAGS or words & own or (tag == "header" and role != CONTENT_ROLE) or _HIDDEN.search(attributes):
            role = TEMPLATE_ROLE
        elif tag != "article" and words & _NOTICE_NAMES:
            role = min(role, NOTICE_ROLE)
    if tag in _CONTENT_TAGS and role >= OPEN_ROLE:
        role = CONTENT_ROLE
    label = ".".join([tag, *sorted(w for w in words if w)])
    return Element(tag, hashlib.blake2b(f"{parent.path}>{label}".encode(errors="replace"), digest_size=8).hexdigest(), role)


def read_blocks(page: str) -> list[Piece]:
    """The text blocks of a page in order, character references decoded and white space turned into single spaces."""
    stack, out, text = [Element("", "", OPEN_ROLE)], [], []
    opened: Counter[str] = Counter()

    def close_block() -> None:
        if words := html.unescape("".join(text)).split():
            out.append(Piece(stack[-1].path, stack[-1].role, " ".join(words)))
        text.clear()

    def end(tag: str, within: frozenset[str] = frozenset()) -> None:
        if not opened[tag]:
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag == tag:
                opened.subtract(element.tag for element in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    at = 0
    while found := _TOKEN.search(page, at):
        text.append(page[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in _INLINE:
            continue
        close_block()
        if found[1]:
            end(tag)
        elif tag in _UNREAD:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
        elif tag not in _VOID:
            if tag not in _KEEPS_PARAGRAPH:
                end("p", frozenset(("table", "button")))
            if tag in _ENDS_SAME:
                end(tag, frozenset(_ENDS_SAME[tag].split()))
            stack.append(_open(stack[-1], tag, found[3]))
            opened[tag] += 1
    text.append(page[at:])
    close_block()
    return out


def _digest(parts: Iterable[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def style_nodes(pages: DataFrame) -> DataFrame:
    """(host, path, role, content, layout): one row for each element of a page that holds text, with digests of both.

    Pages of a host with the same elements and texts are copies and count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, 64):
                for host, page in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns)):
                    texts: dict[tuple[str, float], list[str]] = {}
                    for piece in read_blocks(page or ""):
                        texts.setdefault((piece.path, piece.role), []).append(piece.text)
                    whole = _digest(part for (path, _), found in texts.items() for part in (path, *found))
                    rows += [(host, *key, _digest(found), len(found), whole) for key, found in texts.items()]
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["host", "path", "role", "content", "layout", "page"]
            )

    schema = "host string, path string, role double, content bigint, layout bigint, page bigint"
    return pages.select("host", "html").mapInArrow(run, schema).distinct().drop("page")


def host_importance(nodes: DataFrame) -> DataFrame:
    """(host, path, role, pages, entropy): how much an element's content or layout varies over a host, from 0 to 1.

    1 means that no two pages agree; an element seen on one page only counts as 1.
    """
    element = ["host", "path", "role"]
    counted = nodes.groupBy(*element, "content", "layout").agg(F.count("*").alias("n"))
    part = lambda column: (
        counted.groupBy(*element, column)
        .agg(F.sum("n").alias("n"))
        .groupBy(*element)
        .agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("agreed"))
        .select(
            *element,
            "pages",
            F.when(F.col("pages") > 1, 1 - F.col("agreed") / F.col("pages") / F.log("pages"))
            .otherwise(1.0)
            .alias("entropy"),
        )
    )
    both = part("content").unionByName(part("layout"))
    return both.groupBy(*element).agg(F.max("pages").alias("pages"), F.max("entropy").alias("entropy"))


def unusual_elements(nodes: DataFrame) -> DataFrame:
    """(host, unusual): the elements that a host's pages show to be the opposite of what their role alone says."""
    unseen = F.when(F.col("role") >= OPEN_ROLE, UNSEEN_PAGES).otherwise(0)
    entropy = (F.col("entropy") * F.col("pages") + unseen) / (F.col("pages") + unseen)
    important = (entropy + F.col("role")) / 2 >= LEAST_IMPORTANCE
    return (
        host_importance(nodes)
        .where((F.col("pages") > 1) & (important != (F.col("role") >= OPEN_ROLE)))
        .groupBy("host")
        .agg(F.collect_list(F.struct("path", "role")).alias("unusual"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every page.

    Kept blocks stand in page order, one to a line. A null or empty page, and
    one without main text, has an empty text. Pages without a readable host
    share one tree. Repeated rows are answered alike, and columns other than
    page_id, url and html are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1))
    group = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_GROUPS)).cast("int")
    hosted = pages.select("page_id", "url", "html", host.alias("host"), group.alias("group"))
    groups = F.explode(F.sequence(F.lit(0), F.lit(HOST_GROUPS - 1)))
    unusual = unusual_elements(style_nodes(hosted)).select("host", "unusual", groups.alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 64):
                for page, found in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns[2:])):
                    turned = {(element["path"], element["role"]) for element in found or ()}
                    kept = (
                        p.text
                        for p in read_blocks(page or "")
                        if (p.role >= OPEN_ROLE) != ((p.path, p.role) in turned)
                    )
                    texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return (
        hosted.join(unusual, ["host", "group"], "left")
        .select("page_id", "url", "html", "unusual")
        .mapInArrow(run, f"page_id {kind}, url string, text string")
    )


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of the whole pages table, with its length in characters."""
    pages = spark.read.parquet(os.path.join(source_dir, "pages.parquet"))
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
