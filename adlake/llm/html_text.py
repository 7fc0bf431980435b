"""Main text of web pages, by consensus of all pages of a host.

1. Each page votes for the container of its article: the outermost one that marks
   main content and holds nearly all text, or else the smallest one that does.
   Menus, adverts, notices, comments and the like don't count, unless what is
   named so frames the article.
2. The votes go to the containers' tag-class paths, with numbers in class names
   generalised (``div.post-#``), and are counted per host by Spark.
3. Each page is extracted again from the first of its host's winning paths that
   holds nearly all of the page's main text, or from its own choice if none does.
   On a page that marks main content, text outside it is no reason to leave the
   host's path.

Defined results: null or empty HTML, and pages without text, give an empty text;
pages without a host vote together; repeated pages give repeated rows.  Unclosed
and cut-off markup is read as far as it goes.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlake.llm.storage import sent_to_all, stored

#: Elements whose text is never part of an article.
APART = frozenset(
    "head script style noscript template nav footer aside button select textarea svg canvas iframe object dialog menu".split()
)
#: Words in a class, id or role that mark the same, if the container doesn't frame the article.
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent notice alert "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead comment comments disqus related "
    "share sharing social newsletter subscribe signup popup modal search login".split()
)
#: Names such as has-sidebar, no-comments and comments-open tell of the page, not of what the container holds.
STATE_NAME = re.compile(r"(?:^|[-_])(?:has|no|with|without)[-_]|[-_](?:open|closed|on|off)$")
COMMENT_WORDS = frozenset("comment comments disqus".split())
#: Main text of up to so many characters may be a title only.
TITLE_CHARS = 200
#: Elements that hold blocks of text, and so can hold an article.
CONTAINERS = frozenset("body main article section div form header table tbody tr td ul ol dl figure blockquote".split()) | APART
#: Elements that begin and end a block without holding others.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd th pre address hr caption figcaption summary details html".split())
#: Cells, rows and row groups end where the next one begins: what each one ends, and what it doesn't look beyond.
ENDED_BY = {"td": ({"td"}, {"tr", "table"}), "tr": ({"td", "tr"}, {"tbody", "table"}), "tbody": ({"td", "tr", "tbody"}, {"table"})}
MAIN_WORDS = frozenset("article main content post entry story body text".split())
#: The share of the text that the article's container must hold.
NEARLY_ALL = 0.98
WINNERS = 3
BROADCAST_HOSTS = 50_000


def label_names(attributes: dict[str, str | None]) -> list[str]:
    named = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return [name for name in named.lower().split() if not STATE_NAME.search(name)]


class SidePart:
    """A container that is named like a side part, and what tells whether it frames the article instead."""

    def __init__(self, names: list[str], words: set[str]) -> None:
        self.named_main = not MAIN_WORDS.isdisjoint(names)
        self.for_comments = not COMMENT_WORDS.isdisjoint(words)
        self.holds_main = False
        self.size = 0

    def frames_article(self, page_size: int, main_beside: int) -> bool:
        """``main_beside`` is the size of the main text outside all side parts."""
        if self.holds_main and not main_beside:
            return True
        most = 2 * self.size > page_size
        return most and (self.named_main or main_beside <= TITLE_CHARS and not self.for_comments)


class BlockReader(HTMLParser):
    """Collects the blocks of a page: (container path, text, characters in links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, tuple[SidePart, ...]]] = []  # element, path, apart, side parts around
        self.blocks: list[tuple[str, str, int]] = []
        self.titles: set[tuple[str, str, int]] = set()  # blocks that are an h1
        self.in_title = False
        self.around: list[tuple[SidePart, ...]] = []  # of each block
        self.main: set[str] = set()  # paths that mark main content
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1] if self.open else "", text, self.linked))
            self.around.append(self.open[-1][3] if self.open else ())
            if self.in_title:
                self.titles.add(self.blocks[-1])
        self.parts, self.linked, self.in_title = [], 0, False

    def drop_side_parts(self) -> None:
        """Keeps the blocks whose side parts all frame the article, or every block if none would stay."""
        page_size = main_beside = 0
        in_main = below_any([path for path, _, _ in self.blocks], self.main)
        for (path, text, linked), around in zip(self.blocks, self.around):
            size = max(0, len(text) - linked)
            page_size += size
            for part in around:
                part.size += size
            if not around and in_main[path]:
                main_beside += size
        frames = {part: part.frames_article(page_size, main_beside) for part in {part for around in self.around for part in around}}
        kept = [block for block, around in zip(self.blocks, self.around) if all(frames[part] for part in around)]
        self.blocks = kept or self.blocks

    def end_cells(self, tag: str) -> None:
        ended, stops = ENDED_BY[tag]
        first = None
        for i in reversed(range(len(self.open))):
            if self.open[i][0] in stops:
                break
            if self.open[i][0] in ended:
                first = i
        if first is not None:
            del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            self.in_title = tag == "h1"
        elif tag in CONTAINERS:
            self.end_block()
            if tag in ENDED_BY:
                self.end_cells(tag)
            if tag == "body":  # also ends a head that was left open
                self.open.clear()
            attributes = dict(attrs)
            names = label_names(attributes)
            words = set(re.split(r"[^a-z]+", " ".join(names)))
            classes = sorted(re.sub(r"\d+", "#", attributes.get("class") or "").split())
            parent, parent_apart, around = self.open[-1][1:] if self.open else ("", False, ())
            path = f"{parent}/{'.'.join([tag, *classes])}"
            if tag == "form" or tag == "header" and "/article" not in parent or tag not in ("body", "main", "article") and words & APART_WORDS:
                around = (*around, SidePart(names, words))
            if tag in ("main", "article") or tag != "body" and words & MAIN_WORDS:
                self.main.add(path)
            if tag in ("main", "article") and not words & APART_WORDS:
                for part in around:
                    part.holds_main = True
            self.open.append((tag, path, tag in APART or parent_apart, around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in CONTAINERS and tag != "body":  # browsers ignore the slash; an empty element is what was meant
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
        elif tag in CONTAINERS:
            self.end_block()
            at = next((i for i in reversed(range(len(self.open))) if self.open[i][0] == tag), None)
            if at is not None:
                del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)
            self.linked += len(data) if self.in_link else 0


def below_any(paths: list[str], tops: set[str]) -> dict[str, bool]:
    """Whether each path is one of ``tops`` or below one.  What is known of a path serves all below it."""
    known = {"": False}
    for path in paths:
        new = []
        while path not in known and path not in tops:
            new.append(path)
            path = path.rpartition("/")[0]
        known.setdefault(path, True)
        known.update(dict.fromkeys(new, known[path]))
    return known


def read_blocks(html: str | None) -> BlockReader:
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    reader.drop_side_parts()
    return reader


def inside(path: str, top: str) -> bool:
    return path == top or path.startswith(top + "/")


def unlinked(blocks: list[tuple[str, str, int]]) -> int:
    return sum(max(0, len(text) - linked) for _, text, linked in blocks)


def holds(top: str, blocks: list[tuple[str, str, int]], titles: set[tuple[str, str, int]]) -> bool:
    """Whether nearly all unlinked text of the blocks, and every title among them, is below ``top``."""
    below = [block for block in blocks if inside(block[0], top)]
    if not below or unlinked(below) < NEARLY_ALL * unlinked(blocks):
        return False
    return not any(block in titles and unlinked([block]) and not inside(block[0], top) for block in blocks)


def article_container(page: BlockReader) -> str | None:
    """The path that holds the page's article, empty for the whole page; None without text."""
    if not page.blocks:
        return None
    elements = {path for path in page.main if path.rsplit("/", 1)[1].split(".")[0] in ("main", "article")}
    in_elements = below_any([path for path, _, _ in page.blocks], elements)
    marked = [block for block in page.blocks if in_elements[block[0]]]
    wanted = marked if 2 * unlinked(marked) > unlinked(page.blocks) else page.blocks
    steps = max(wanted, key=lambda block: unlinked([block]))[0].split("/")
    tops = ["/".join(steps[:depth]) for depth in range(1, len(steps) + 1)]
    # What a container holds its parent holds too, so the last one that holds the text can be bisected.
    tops = tops[: bisect_left(tops, True, key=lambda top: not holds(top, wanted, page.titles))]
    return next((top for top in tops if top in page.main), tops[-1] if tops else "")


def extract(html: str | None, winners: list[str]) -> str:
    """The blocks below the first winning path that holds the page's main text, in page order."""
    page = read_blocks(html)
    in_main = below_any([path for path, _, _ in page.blocks], page.main)
    wanted = [block for block in page.blocks if in_main[block[0]]] or page.blocks
    top = next((w for w in winners if holds(w, wanted, page.titles)), None)
    if top is None:
        top = article_container(page) or ""
    return "\n".join(text for path, text, _ in page.blocks if inside(path, top))


def chosen_container(html: Column | str) -> Column:
    """The path of each page's article, null without text."""

    def chosen(pages: pd.Series) -> pd.Series:
        return pd.Series([article_container(read_blocks(page)) for page in pages], dtype=object)

    return F.pandas_udf(chosen, "string")(html)


def host_of(url: Column | str) -> Column:
    """The host of a URL in lower case, empty if it has none."""
    found = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.coalesce(found, F.lit(""))


def winning_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per host: ``winners``, its paths with the most votes, best first."""
    votes = (
        pages.select(host_of(url_col).alias("host"), chosen_container(html_col).alias("path"))
        .groupBy("host", "path")
        .agg(F.count("path").alias("votes"))
        .where("votes > 0")  # a filter on the path would choose it twice
    )
    best_first = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    top = votes.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= WINNERS)
    listed = F.array_sort(F.collect_list(F.struct("place", "path")))
    return top.groupBy("host").agg(listed.alias("listed")).select("host", F.col("listed.path").alias("winners"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, URL and ``text`` of every page."""
    winners = sent_to_all(stored(winning_paths(pages, url_col, html_col)), BROADCAST_HOSTS)

    def texts(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([extract(page, [] if top is None else list(top)) for page, top in zip(html, paths)], dtype=object)

    narrow = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return (
        narrow.withColumn("host", host_of("url"))
        .join(winners, "host", "left")
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.pandas_udf(texts, "string")("html", "winners").alias("text"))
    )
