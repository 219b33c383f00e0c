"""Main text of web pages, with the templates of each site removed."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from .common import in_small_batches, read_table, stored

MIN_PAGES = 10  # a template recurs on at least this many different pages of its host

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = set("aside details div dl fieldset figure footer form header menu nav ol section table ul".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
MAIN = {"article": 2, "main": 1}
#: Elements that never hold main text.
DROPPED = set("aside button dialog footer head iframe input menu nav noscript object script search select style svg template textarea title".split())
#: Words in class, id or role that mark page furniture.
FURNITURE = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
                "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related share "
                "sharing sidebar social sponsored subscribe toolbar widget".split())
#: What ends an open element without an end tag: the new tag, and the elements it closes up to the nearest of the last group.
IMPLIED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
           "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Text in these varies between pages that share a menu, so it does not count for a subtree's hash.
LABELS = {"a", "button", "label", "option"}

#: What is stored of a page.
READ = (StructType().add("texts", ArrayType(StringType())).add("levels", ArrayType(ArrayType(IntegerType())))
        .add("containers", ArrayType(ArrayType(LongType()))).add("digest", LongType()))


def _digest(parts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\x1f".join(parts).encode("utf-8", "replace")) >> 1


class _Open:
    """An open element: where its blocks begin, what its hash covers, whether its text is kept, and at which level.

    A level is the number of marked elements and forms around the text, its rank in ``MAIN``
    within the innermost of them, and the number of the article or main element it is in.
    """

    __slots__ = ("tag", "begin", "parts", "keep", "level")

    def __init__(self, tag: str, begin: int, mark: str, keep: str, level: tuple[int, int, int]) -> None:
        self.tag, self.begin, self.parts, self.keep, self.level = tag, begin, [tag, mark], keep, level


class PageText(HTMLParser):
    """Reads a page once into blocks of text, and hashes each element's subtree as it ends.

    ``containers`` has the hash of every container with text, its first block and the one after its last.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.containers: list[tuple[int, int, int]] = []
        self.blocks: list[tuple[tuple[int, int, int], str]] = []
        self.articles = 0
        self.text: list[str] = []
        self.open = [_Open("", 0, "", "all", (0, 0, 0))]
        self.feed(html)
        self.close()
        self._close_to(1)
        self._end_block()
        self.digest = _digest(self.open[0].parts)

    def _end_block(self) -> None:
        if self.text:
            if words := "".join(self.text).split():
                self.blocks.append((self.open[-1].level, " ".join(words)))
            self.text = []

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            done = self.open[-1]
            if done.tag in BLOCKS:
                self._end_block()
            self.open.pop()
            subtree = _digest(done.parts)
            above = self.open[-1].parts
            if above[-1] != (mark := f"{subtree:x}"):  # a list counts the same however long it is
                above.append(mark)
            if done.tag in CONTAINERS and len(self.blocks) > done.begin:
                self.containers.append((subtree, done.begin, len(self.blocks)))

    def _find(self, tags: set[str], within: set[str]) -> int:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in within:
                break
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            if depth := self._find({"p"}, {"button", "td", "th", "caption", "div", "article", "section"}):
                self._close_to(depth)
            closes, within = IMPLIED.get(tag, (set(), set()))
            if closes and (depth := self._find(closes, within)):
                self._close_to(depth)
            self._end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if attrs else ""
        above = self.open[-1]
        keep, (wraps, main, article) = above.keep, above.level
        marked = marks and tag not in ("html", "body", "main") and not (tag == "article" and main < 2 and not wraps) and not FURNITURE.isdisjoint(re.split(r"[^a-z0-9]+", marks))
        if tag in DROPPED or tag == "header" and (marked or not main):
            keep = "none"
        elif marked or tag == "form":
            wraps, main, article = wraps + 1, 0, 0
            if tag not in BLOCKS and keep != "none":
                keep = "articles"
        elif tag == "header" and keep == "all":
            keep = "headings"
        elif tag in HEADINGS and keep == "headings":
            keep = "all"
        if MAIN.get(tag, 0) > main:
            self.articles += not main
            main, article = MAIN[tag], article or self.articles
            keep = "all" if keep == "articles" else keep
        self.open.append(_Open(tag, len(self.blocks), marks, keep, (wraps, main, article)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if depth := self._find({tag}, set() if tag in BLOCKS else BLOCKS):
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if top.keep == "all":
            self.text.append(data)
        if top.tag not in LABELS and (words := data.split()):
            top.parts.append(" ".join(words))

    def main_text(self) -> str:
        """The main text of the page by itself."""
        return joined(self.blocks, main_blocks(self.blocks))


Blocks = list[tuple[tuple[int, int, int], str]]


def joined(blocks: Blocks, places: list[int]) -> str:
    return "\n\n".join(blocks[i][1] for i in places)


def main_blocks(blocks: Blocks) -> list[int]:
    """Where the blocks of the article are; of the main element, or else of the page, where there is none.

    A mark or a form may belong to a wrapper around the whole page.  So an article within
    them counts where no other is found and it is longer than the text around them, which
    single comments and teasers hardly are; other text in them, where there is nothing else.
    """
    levels: dict[tuple[int, int], list[int]] = {}
    for i, ((wraps, main, _), _) in enumerate(blocks):
        levels.setdefault((wraps, -main), []).append(i)
    best = min(levels, default=None)
    while best and best[1] > -2 and (inner := min((k for k in levels if k[0] > best[0] and k[1] < 0), default=None)):
        sizes = Counter()
        for i in levels[inner]:
            sizes[blocks[i][0][2]] += len(blocks[i][1])
        if max(sizes.values()) <= sum(len(blocks[i][1]) for i in levels[best]):
            break
        best = inner
    return levels.get(best, [])


def without_templates(blocks: Blocks, containers: list[tuple[int, int, int]], templates: set[int]) -> Blocks:
    """The blocks outside the given templates.

    A container with more than half of the page's main text is the article, not a template: a story
    under many addresses recurs like one where each copy differs in a line.
    """
    sizes = [0] * (len(blocks) + 1)  # characters of main text before each block
    for i in main_blocks(blocks):
        sizes[i + 1] = len(blocks[i][1])
    sizes = list(accumulate(sizes))
    gone = set()
    for container, begin, end in containers:
        if container in templates and 2 * (sizes[end] - sizes[begin]) <= sizes[-1]:
            gone.update(range(begin, end))
    return [block for i, block in enumerate(blocks) if i not in gone]


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def site_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``container``: hashes of the containers that recur on different pages of a host.

    ``pages`` has ``host``, ``digest`` and ``containers``.  Copies of a page under several
    addresses share a digest and count once, so an article is no template for being copied.
    """
    different = pages.groupBy("host", "digest").agg(F.any_value("containers").alias("containers"))
    counts = different.select("host", F.explode("containers").alias("container")).groupBy("host", "container").agg(F.count("*").alias("n"))
    return stored(counts.where(f"n >= {MIN_PAGES}").select("host", "container"), "site-templates")


@F.pandas_udf(READ)
def _read(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for pages in frames:
        rows = []
        for page in map(PageText, pages):
            rows.append(([text for _, text in page.blocks], [level for level, _ in page.blocks], page.containers, page.digest))
        yield pd.DataFrame(rows, columns=["texts", "levels", "containers", "digest"])


@F.pandas_udf(StringType())
def _main_text(frames: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    for columns in frames:
        found = []
        for texts, levels, containers, templates in zip(*columns):
            blocks = [(tuple(level), text) for level, text in zip(levels, texts)]
            if templates is not None:
                blocks = without_templates(blocks, containers, set(templates))
            found.append(joined(blocks, main_blocks(blocks)))
        yield pd.Series(found, dtype=object)


def extract_main_text(pages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The columns in ``carry``, all by default, and ``text``, the main text of each page's ``html``; a column of that name is replaced.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments go by
    element and by class, id or role, unless they wrap the main text; headings of an article's
    own header stay.  Containers that recur on different pages of a host go, unless they hold
    most of the page's main text; single paragraphs that recur are text and stay.  White space in a block becomes one
    blank, and blocks are parted by an empty line.  NULL or empty html gives an empty text;
    pages without a host have no site templates.

    Each page is read once, and its own containers are looked up among the templates.
    """
    row = F.struct(*(c for c in carry or pages.columns if c != "text"))
    read = stored(in_small_batches(pages).select(
        F.monotonically_increasing_id().alias("rid"), row.alias("row"), host_of(F.col("url")).alias("host"), _read(F.coalesce("html", F.lit(""))).alias("page")), "main-text")
    hashes = F.array_distinct(F.transform("page.containers", lambda c: c[0]))
    own = read.where("host <> ''").select("rid", "host", "page.digest", hashes.alias("containers"))
    found = own.select("rid", "host", F.explode("containers").alias("container")).join(site_templates(own), ["host", "container"])
    templates = stored(found.groupBy("rid").agg(F.collect_list("container").alias("templates")), "main-text")
    return read.join(templates, "rid", "left").select("row.*", _main_text("page.texts", "page.levels", "page.containers", "templates").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract_main_text(read_table(spark, folder, "pages"), carry=["page_id", "url"])
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
