"""Main text of web pages, by comparing each page with its neighbours on the same host.

Pages are sorted by host and URL path, so that pages made from one template come
next to each other. Each page is broken into lines of text, one per block, and
the lines of neighbouring pages are aligned by their longest common subsequence:
what they share belongs to the template and is deleted from both.

Markup decides where comparing cannot. Scripts, menus, forms and blocks that are
named as adverts, notices or comments are no text, though they may be new on each
page. If there is an article or main element, what is outside goes. Prose inside
an article stays, though a nearby page may quote it; elsewhere in a main element
shared lines go as on any page. And two pages that share nearly all of their lines are copies of one
page, not of one template, so their lines stay too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sentinela.llm.common import byte_texts

COPY_SHARE = 0.9
"""Pages are copies if they share so much of the longer one, both in lines and in characters."""

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|template|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>
    |<[!?/a-z][^>]*>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NO_TEXT = frozenset("nav footer aside form menu dialog button select svg".split())
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
ASIDE = r"""(?:(?:site|page|main|top|left|right|user|reader|cookie)[-_])?
    (?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|sidebar|menu|nav|navbar|navigation|breadcrumbs?|header|footer|comments?
    |share|social|related|popup|modal|newsletter|subscribe|complementary|contentinfo)"""
ASIDE_NAME = re.compile(
    ASIDE + r"""(?:[-_](?:[0-9]+|area|articles|banner|bar|block|box|buttons?|consent|container|form|icons|inner|items|links|list|media|menu|notice
    |overlay|panel|popup|posts|section|signup|slot|stories|thread|unit|widget|wrapper|wrap))*""",
    re.IGNORECASE | re.VERBOSE,
)
ASIDE_PREFIX = re.compile(ASIDE + r"(?:[-_][\w-]*)?", re.IGNORECASE | re.VERBOSE)
HEADED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
HOST_AND_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"


class Line(NamedTuple):
    text: str
    in_main: bool
    """Inside a main or article element."""
    in_article: bool
    is_prose: bool


def is_aside(element: str, attributes: str, in_article: bool) -> bool:
    """Whether the element is named as a part of the page that is no text.

    Ids are often made from headings, such as ``related-work``, so only whole
    known names count there, and none on headings and sections. Inside an
    article that holds for classes too.
    """
    names = {m[1].lower(): m[2].strip("\"'").split() for m in NAMED.finditer(attributes)}
    if element in HEADED or "section" in names.get("class", ()):
        names.pop("id", None)
    whole = lambda kind: in_article or kind == "id"
    return any((ASIDE_NAME if whole(kind) else ASIDE_PREFIX).fullmatch(n) for kind, values in names.items() for n in values)


def page_lines(html: str) -> list[Line]:
    """Text of each block in page order, white space in it turned into single spaces."""
    lines: list[Line] = []
    pieces: list[str] = []
    linked = main = article = link = 0  # characters inside links; how deep in main or article elements, articles and links
    skipped, depth = "", 0  # element that is being left out, and how many of its kind are open

    def add(text: str) -> None:
        nonlocal linked
        if text and not skipped:
            text = unescape(text)
            pieces.append(text)
            linked += len(text) if link else 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            lines.append(Line(text, main > 0, article > 0, 2 * linked <= len(text)))
        pieces.clear()
        linked = 0

    at = 0
    for tag in MARKUP.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        closing, name, attributes = bool(tag[2]), tag[3].lower(), tag[4]
        is_main = name in ("article", "main")
        if name in BLOCKS:
            end_line()
        elif name in ("br", "td", "th"):
            add(" ")
        if skipped:
            depth += 0 if name != skipped else -1 if closing else 1
            # an article does not begin inside a menu that someone forgot to close
            if not depth or (is_main and not closing and not main):
                skipped = ""
            if skipped or not is_main or closing:
                continue
        if closing:
            main -= is_main and main > 0
            article -= name == "article" and article > 0
            link -= name == "a" and link > 0
        elif name not in VOID:
            named = name not in ("html", "body") and is_aside(name, attributes, main > 0)
            if name in NO_TEXT or (name == "header" and not main) or named:
                skipped, depth = name, 1
            else:
                main += is_main
                article += name == "article"
                link += name == "a"
    add(html[at:])
    end_line()
    return lines


def common_lines(a: list[str], b: list[str]) -> tuple[set[int], set[int]]:
    """Positions in ``a`` and in ``b`` of their longest common subsequence.

    The n-th time that a line occurs in one list is matched with the n-th in the
    other, so this takes time in proportion to the lines even if all are equal.
    """

    def numbered(lines: list[str]) -> Iterator[tuple[str, int]]:
        seen: Counter[str] = Counter()
        for line in lines:
            seen[line] += 1
            yield line, seen[line]

    places = {line: i for i, line in enumerate(numbered(b))}
    ends: list[int] = []  # smallest end in b of a common subsequence, by its length less one
    tails: list[tuple] = []
    for i, line in enumerate(numbered(a)):
        if (j := places.get(line)) is not None:
            length = bisect_left(ends, j)
            entry = (i, j, tails[length - 1] if length else None)
            ends[length : length + 1], tails[length : length + 1] = [j], [entry]
    in_a, in_b = set(), set()
    step = tails[-1] if tails else None
    while step:
        in_a.add(step[0])
        in_b.add(step[1])
        step = step[2]
    return in_a, in_b


class Page:
    """One page's lines; those outside its main and article elements go if there are any."""

    def __init__(self, page_id: int | None, url: str | None, host: str, html: str):
        self.page_id, self.url, self.host = page_id, url, host
        lines = page_lines(html)
        if any(line.in_main for line in lines):
            lines = [line for line in lines if line.in_main]
        self.lines = [line.text for line in lines]
        self.kept = [line.in_article and line.is_prose for line in lines]
        self.shared: set[int] = set()

    def compare(self, other: Page) -> None:
        """Mark the lines that both pages share, unless the pages are copies."""
        if not self.host or self.host != other.host or (all(self.kept) and all(other.kept)):
            return
        own, others = common_lines(self.lines, other.lines)
        shared = sum(len(self.lines[i]) for i in own)
        longest = max(sum(map(len, page.lines)) for page in (self, other))
        if len(own) < COPY_SHARE * max(len(self.lines), len(other.lines)) or shared < COPY_SHARE * longest:
            self.shared |= own
            other.shared |= others

    def text(self) -> str:
        return "\n\n".join(line for i, line in enumerate(self.lines) if self.kept[i] or i not in self.shared)


def _deal_in_order(pages: DataFrame, order: list[str]) -> DataFrame:
    """Sorted partitions, each also holding the last page before it and the first after it.

    Those are marked as ``guest``. The bounds are taken from the ``order`` columns alone.
    """
    count = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = pages.select(*order).repartitionByRange(count, *order).select(F.struct(*order).alias("at"), F.spark_partition_id().alias("range"))
    # null comes first, as in Spark's order
    place = lambda host, path, page_id: (host, path, page_id is not None, page_id or 0)
    bounds = sorted((place(*r.first), place(*r.last)) for r in ranges.groupBy("range").agg(F.min("at").alias("first"), F.max("at").alias("last")).collect())
    firsts, lasts = [b[0] for b in bounds], [b[1] for b in bounds]

    def parts_of(at: tuple) -> list[int]:
        own = max(bisect_right(firsts, at) - 1, 0)
        before = own > 0 and at == firsts[own] and at[0] == lasts[own - 1][0] != ""
        after = own + 1 < len(firsts) and at == lasts[own] and at[0] == firsts[own + 1][0] != ""
        return [own, *[own - 1] * before, *[own + 1] * after]

    @F.arrow_udf(ArrayType(IntegerType()))
    def parts(host: pa.Array, path: pa.Array, page_id: pa.Array) -> pa.Array:
        return pa.array([parts_of(place(*r)) for r in zip(host.to_pylist(), path.to_pylist(), page_id.to_pylist())], pa.list_(pa.int32()))

    dealt = pages.withColumn("parts", parts(*order)).select("*", F.posexplode("parts").alias("guest", "part")).drop("parts")
    return dealt.repartitionById(max(len(bounds), 1), F.col("part")).sortWithinPartitions("part", *order)


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` per row of ``pages``: its main text, blocks parted by an empty line.

    Null, empty and text-free pages have an empty text. Pages without a URL, and
    single pages of a host, are judged by their markup alone. Repeated rows are
    copies and get the same text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(done: list[Page]) -> pa.RecordBatch:
            columns = [p.page_id for p in done], [p.url for p in done], [p.text() for p in done]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], names=["page_id", "url", "text"])

        last, last_is_guest = None, False
        for batch in batches:
            done = []
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "host", "guest"))
            for page_id, url, host, guest, html in zip(*columns, byte_texts(batch, "html")):
                page = Page(page_id, url, host, html.decode("utf-8", "replace"))
                if last:
                    last.compare(page)
                    if not last_is_guest:
                        done.append(last)
                last, last_is_guest = page, guest > 0
            yield batch_of(done)
        if last and not last_is_guest:
            yield batch_of([last])

    url = F.col("url").cast("string")
    host, path = (F.regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    placed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), url.alias("url"), F.col("html").cast("string").alias("html"),
        F.coalesce(F.lower(host), F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"),
    )
    return _deal_in_order(placed, ["host", "path", "page_id"]).mapInArrow(compare, "page_id long, url string, text string")
