"""The main text of web pages.

Pages of one host share menus, notices and footers.  Each page is paired with the
pages whose URLs come nearest to its own within the host, the text lines of each pair
are aligned by their longest common subsequence, and lines shared in every pair are
deleted.  Lines of an ``article`` or ``main`` element need ``NEAREST`` such pairs, as
articles may quote each other.  Markup that names menus, adverts, forms or comments
goes in any case.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.common import table

#: Elements that never hold main text, void elements, and elements that stay within a line.
SKIPPED = set("script style noscript template head title nav footer aside form button select textarea iframe svg "
              "object canvas menu dialog".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
MAIN = {"article", "main"}
#: Words in ``class``, ``id`` and ``role`` that mark what is not main text.
MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notice|popup|modal|menu|nav|"
                   r"navbar|navigation|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|newsletter|"
                   r"subscribe|share|social|related|complementary|contentinfo)(?:$|[\s_-])", re.I)
#: Of these, the words that also mark single paragraphs of an article.
PARAGRAPH_MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|promo\w*|sponsor\w*|cookies?|consent|notice|newsletter)(?:$|[\s_-])",
                             re.I)
#: Pages that each page is compared with, and how many pages and characters of a host are held at once.
NEAREST, BLOCK, BLOCK_CHARS = 8, 200, 16_000_000


class Lines(HTMLParser):
    """Collects the text blocks of a page as (text, whether it lies in a main element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # elements, and whether each is skipped
        self.skipped = self.main = 0
        self.words: list[str] = []
        self.found: list[tuple[str, bool]] = []

    def end_line(self) -> None:
        line = " ".join("".join(self.words).split())
        if line:
            self.found.append((line, self.main > 0))
        self.words = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.words.append(" ")
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag == "p" and any(name == "p" for name, _ in self.open):
            self.handle_endtag("p")
        marks = PARAGRAPH_MARKS if tag == "p" and self.main else MARKS
        marked = any(k in ("class", "id", "role") and v and marks.search(v) for k, v in attrs)
        page_header = tag == "header" and not self.main
        skip = tag in SKIPPED or page_header or (marked and tag not in MAIN and tag not in ("body", "html"))
        self.open.append((tag, skip))
        self.skipped += skip
        self.main += tag in MAIN

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        if not any(name == tag for name, _ in self.open):
            return
        while self.open:
            name, skip = self.open.pop()
            self.skipped -= skip
            self.main -= name in MAIN
            if name == tag:
                return

    def handle_data(self, data):
        if not self.skipped:
            self.words.append(data)


def lines(html: str | None) -> list[tuple[str, bool]]:
    """The text blocks of a page in order; a page that breaks off keeps what it has."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.found


def common_lines(one: list[str], two: list[str]) -> set[int]:
    """The places in ``one`` of a longest common subsequence with ``two``.

    A row of the usual table is one integer: bit ``k`` is 0 where the length grows with
    line ``k`` of ``two``.  Every ``step``-th row is kept; the rows between are worked
    out again on the way back, so long pages take little memory.
    """
    both = set(one) & set(two)
    places = [k for k, line in enumerate(one) if line in both]
    two = [line for line in two if line in both]
    masks: dict[str, int] = defaultdict(int)
    for k, line in enumerate(two):
        masks[line] |= 1 << k
    full = (1 << len(two)) - 1

    def below(row: int, place: int) -> int:
        same = row & masks[one[place]]
        return ((row + same) | (row - same)) & full

    step = int(len(places) ** 0.5) + 1
    row, kept = full, []
    for k, place in enumerate(places):
        if k % step == 0:
            kept.append(row)
        row = below(row, place)
    found, left = set(), len(two)
    for part in range(len(kept) - 1, -1, -1):
        own = places[part * step:(part + 1) * step]
        rows = [kept[part]]
        for place in own:
            rows.append(below(rows[-1], place))
        for k in range(len(own), 0, -1):
            while left and rows[k] >> (left - 1) & 1:
                left -= 1
            if left and rows[k - 1] >> (left - 1) & 1:
                found.add(own[k - 1])
                left -= 1
    return found


class Page:
    """The lines of a page, all of them and those of its main element if that is more than a teaser."""

    def __init__(self, found: list[tuple[str, bool]]):
        self.found = found
        self.lines = [line for line, _ in found]
        self.all = set(self.lines)
        self.main = {line for line, main in found if main}
        self.size = sum(map(len, self.main))
        if 2 * self.size < sum(map(len, self.all - self.main)):
            self.main, self.size = set(), 0

    def like(self, other: Page) -> bool:
        """Whether both have the same content: equal lines, or half of the main element in common."""
        return self.lines == other.lines or (
            2 * sum(map(len, self.main & other.main)) > max(self.size, other.size))


def repeated_lines(page: Page, others: list[Page]) -> set[int]:
    """The places of the lines that a page shares with every one of ``others``."""
    if not others or not page.all.intersection(*(other.all for other in others)):
        return set()
    shared = set.intersection(*(common_lines(page.lines, other.lines) for other in others))
    return {k for k in shared if not page.found[k][1] or len(others) >= NEAREST}


def main_text(page: Page, others: list[Page]) -> str:
    """A page's text without the lines that it shares with all ``others``, pages of other content.

    Only the main element counts, unless twice as much text is left beside it: then it
    is a teaser and the whole page counts.
    """
    repeated = repeated_lines(page, others)
    left = [(line, main) for k, (line, main) in enumerate(page.found) if k not in repeated]
    inside = sum(len(line) for line, main in left if main)
    beside = sum(len(line) for line, main in left if not main)
    return "\n\n".join(line for line, main in left if main or beside > 2 * inside)


def nearest(pages: list[Page], at: int) -> list[Page]:
    """Up to ``NEAREST`` different pages around place ``at`` whose content is not that of its page."""
    chosen: list[Page] = []
    seen = {id(pages[at])}
    for pair in zip_longest(reversed(pages[:at]), pages[at + 1:]):
        for other in pair:
            if other and id(other) not in seen:
                seen.add(id(other))
                if not pages[at].like(other):
                    chosen.append(other)
                    if len(chosen) == NEAREST:
                        return chosen
    return chosen


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row; the text is empty where there is none.

    Rows are sorted by host, URL path and ``page_id`` over the whole cluster, so the
    pages of a large host lie in many partitions.  A partition is read in blocks of
    pages of one host; each page is compared with the nearest ones of its block and
    with the last ones before it.  Repeated rows are one page to compare with, and
    pages without a URL are not compared.
    """
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, size = None, 0
        block: list[tuple] = []
        before: list[Page] = []  # different pages of the host ahead of the block
        known: dict[tuple, Page] = {}  # equal pages are one object

        def finish() -> pa.RecordBatch:
            around = before + [page for _, _, page in block]
            texts: dict[int, str] = {}
            for k, (_, _, page) in enumerate(block, len(before)):
                if id(page) not in texts:
                    texts[id(page)] = main_text(page, nearest(around, k) if host else [])
            rows = [(page_id, url, texts[id(page)]) for page_id, url, page in block]
            last = list({id(page): page for page in around}.values())[-NEAREST:]
            before[:] = last
            known.clear()
            known.update((tuple(page.found), page) for page in last)
            block.clear()
            columns = list(zip(*rows)) or [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["host"] != host or len(block) == BLOCK or size > BLOCK_CHARS:
                    yield finish()
                    size = 0
                    if row["host"] != host:
                        host = row["host"]
                        before.clear()
                        known.clear()
                found = lines(row["html"])
                key = tuple(found)
                if key not in known:
                    known[key] = Page(found)
                    size += sum(len(line) for line, _ in found)
                block.append((row["page_id"], row["url"], known[key]))
        yield finish()

    host = F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    keyed = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    order = ["host", "path", "page_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages`` and its number of characters."""
    return extract(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
