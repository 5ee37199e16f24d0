"""Main text of web pages by host consensus.

Each page scores its containers by the text of the paragraphs in them. The
pages of a host vote on the container's path of tags and classes, generalised
by leaving out numbers, and the main text is then taken again from the path
that wins. A page without that path falls back on its own best container. The
path is widened to what belongs to the same article, such as a heading or a
section of another class.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.llm.shared import Scratch, join_measured, map_batches, read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
#: Elements that hold no part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "head", "menu", "dialog", "button", "select"}
#: Elements that can hold an article.
CONTAINERS = {"body", "main", "article", "section", "div", "td", "ul", "ol", "dl", "table", "center"}
BLOCKS = CONTAINERS | ASIDE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "th", "blockquote", "pre", "hr", "figure", "figcaption", "address", "html"}
#: Blocks without containers of their own that a name like "advert" sets aside; headings and table rows are often named "header".
NAMED_BLOCKS = {"p", "li", "dt", "dd", "blockquote", "figure", "address"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|widget|footer|header|masthead|cookies?|consent|"
    r"notice|popup|modal|newsletter|subscribe|share|sharing|social|related|recommended|comments?|replies|disqus|pagination|pager|login|search)(?:$|[\s_-])", re.I)


#: Elements that no name sets aside.
ARTICLES = {"main", "article"}
#: A container with a name like "has-sidebar" is the page's wrapper if it holds this many times the other text.
WRAPPER_TIMES = 10


class Block(NamedTuple):
    """A run of text between block elements: the containers around it, outermost first, and whether it stands aside."""

    path: tuple[str, ...]
    aside: bool
    text: str


def generalised(tag: str, attributes: str) -> tuple[str, bool]:
    names = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)] if attributes else []
    classes = sorted(re.sub(r"\d+", "", c) for kind, value in names if kind == "class" for c in value.lower().split())
    return ".".join([tag, *filter(None, classes)]), tag not in ARTICLES and tag != "body" and any(ASIDE_NAMES.search(value) for _, value in names)


def without_named(blocks: list[Block], around: list[tuple[int, ...]], named: list[tuple[str, ...]]) -> list[Block]:
    """Set the blocks in containers aside that their names mark, except in the page's wrapper.

    ``named`` has the paths of these containers, outer ones first, and ``around``
    the places there of those around each block. A wrapper holds nearly all text,
    and no article stands beside it.
    """
    sizes = [0] * len(named)
    for block, places in zip(blocks, around):
        for place in places if not block.aside else ():
            sizes[place] += len(block.text)
    total = sum(len(b.text) for b in blocks if not b.aside)
    wrappers: set[int] = set()
    for place, size in enumerate(sizes):
        if 2 * size > total:
            beside = [b for b, places in zip(blocks, around) if not b.aside and place not in places and wrappers.issuperset(places)]
            shared = [len(os.path.commonprefix([b.path, named[place]])) for b in beside]
            articles = any(name.split(".")[0] in ARTICLES for b, n in zip(beside, shared) for name in b.path[n:])
            if not articles and size >= WRAPPER_TIMES * sum(len(b.text) for b in beside):
                wrappers.add(place)
    return [b._replace(aside=b.aside or not wrappers.issuperset(places)) for b, places in zip(blocks, around)]


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single spaces."""
    page = page or ""
    open_tags: list[tuple[str, str, bool, tuple[int, ...]]] = []
    blocks, around, named, pieces, at = [], [], [], [], 0
    # The open block that its name sets aside, and the number of containers around it.
    marked: tuple[str, int] | None = None

    def close() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(tuple(name for _, name, _, _ in open_tags), marked is not None or bool(open_tags) and open_tags[-1][2], text))
                around.append(open_tags[-1][3] if open_tags else ())
            pieces.clear()

    while match := TAG.search(page, at):
        pieces.append(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if tag == "svg" and match[3].endswith("/"):
            continue
        if tag in RAW and not match[1]:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            close()
            # A paragraph ends where the next block begins, others where their like begins or ends.
            if marked and (marked[0] == "p" or marked == (tag, len(open_tags))):
                marked = None
            if tag in NAMED_BLOCKS and not match[1] and not marked and generalised(tag, match[3])[1]:
                marked = tag, len(open_tags)
            if tag in CONTAINERS or tag in ASIDE:
                if not match[1]:
                    name, beside = generalised(tag, match[3])
                    aside, places = open_tags[-1][2:] if open_tags else (False, ())
                    # An article's own header holds its title.
                    titled = tag == "header" and any(t == "article" for t, _, _, _ in open_tags)
                    outside = tag in ASIDE and not titled
                    if beside and not aside and not outside and not titled:
                        places = (*places, len(named))
                        named.append((*(n for _, n, _, _ in open_tags), name))
                    open_tags.append((tag, name, aside or outside, places))
                elif any(t == tag for t, _, _, _ in open_tags):
                    while open_tags.pop()[0] != tag:
                        pass
                    if marked and len(open_tags) < marked[1]:
                        marked = None
    pieces.append(page[at:])
    close()
    return without_named(blocks, around, named) if named else blocks


def container_scores(blocks: list[Block]) -> dict[str, float]:
    """Share of the page's paragraph text for each container path; a container counts half for each level above the text."""
    scores: dict[str, float] = defaultdict(float)
    for block in blocks:
        if not block.aside:
            for up in range(len(block.path)):
                scores[">".join(block.path[: len(block.path) - up])] += len(block.text) / 2**up
    total = sum(len(b.text) for b in blocks if not b.aside)
    return {path: score / total for path, score in scores.items()}


def widened(blocks: list[Block], inside: tuple[str, ...]) -> tuple[str, ...]:
    """The article around a path, or else its main element, and from there the outermost container that adds no text standing aside."""
    for kind in ("article", "main"):
        around = [n for n, name in enumerate(inside) if name.split(".")[0] == kind]
        if around:
            inside = inside[: around[0] + 1]
            break
    beside = [b.path for b in blocks if b.aside and b.path[: len(inside)] != inside]
    shared = max((len(os.path.commonprefix([path, inside])) for path in beside), default=-1)
    return inside[: shared + 1]


def main_text(blocks: list[Block], voted: str | None) -> str:
    """The blocks under the voted path, or under the page's own best container, widened and joined by line ends."""
    scores = container_scores(blocks)
    if voted not in scores:
        voted = max(scores, key=lambda path: (scores[path], path), default="")
    inside = widened(blocks, tuple(voted.split(">"))) if voted else ()
    return "\n".join(b.text for b in blocks if not b.aside and b.path[: len(inside)] == inside)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (page_id, url, html): page_id, url, text and its length n_chars; one row for each row.

    A null or empty page has an empty text. Pages without a url vote together.
    """
    scratch = Scratch(pages.sparkSession, "html-text")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), "html")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                for path, score in container_scores(page_blocks(page.as_py())).items():
                    votes[site, path] += score
            if votes:
                sites, paths = zip(*votes)
                yield pa.RecordBatch.from_arrays([pa.array(sites), pa.array(paths), pa.array(votes.values(), pa.float64())], ["host", "path", "score"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page_blocks(page.as_py()), path.as_py()) for page, path in zip(batch.column("html"), batch.column("path"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    votes = map_batches(pages.select("host", "html"), vote, "host string, path string, score double")
    # Rounding keeps the order of summation from deciding a tie.
    totals = votes.groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"))
    winners = scratch.save(totals.groupBy("host").agg(F.max(F.struct("score", "path"))["path"].alias("path")), "winners")
    kind = dict(pages.dtypes)["page_id"]
    return map_batches(join_measured(pages, winners, "host", "left"), extract, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
