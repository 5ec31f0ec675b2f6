"""Main text of web pages, by two passes of rules over their blocks.

Markup that names its part of the page (menus, footers, forms, adverts, comments) goes first. Of the blocks left, the
first pass judges those with enough text by stop words, length and links. The second lets the others inherit from their
nearest judged neighbours. Where a page marks its article, only that part is read, and there the first pass doubts a block
instead of rejecting it, unless it is one link of a menu.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstream.llm import tables
from logstream.llm.quality_rules import STOP_WORDS

#: Comments, elements whose content isn't markup, declarations, tags, and what the end of the page cuts off.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|math|select|object)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^\"'>]++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*+(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

FREQUENT = frozenset(STOP_WORDS)

#: Tags that begin or end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of a page that hold no article text. A header inside an article is that of the article.
UNWANTED_TAGS = frozenset("aside button datalist dialog footer form head menu nav".split())
#: The same as words of a class, an id or a role.
UNWANTED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adsense|advert\w*|alert|alertdialog|banner\w*|breadcrumbs?|comments?|commentlist|complementary|consent|"
    r"contentinfo|cookies?|dialog|disqus|footer|form|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|"
    r"notification|pager|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|subscription|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Names that only tell how the element relates to such a part, as in ``no-sidebar``.
RELATED_NAMES = re.compile(r"\b(?:has|with|without|no|open|closed)[_-][\w-]*|[\w-]*[_-](?:open|closed|enabled|disabled)\b", re.IGNORECASE)

#: Characters from which a block is judged by itself, and from which a few stop words do.
SHORT, LONG = 70, 200
#: Shares of stop words that tell prose, and of linked characters that tell a menu.
PROSE, SOME_PROSE, LINKED = 0.3, 0.12, 0.5
#: Neighbouring blocks of links alone that make a menu inside an article.
MENU_LINKS = 3


class Block(NamedTuple):
    text: str
    linked: int
    heading: bool
    in_article: bool

    @property
    def is_link(self) -> bool:
        return self.linked > LINKED * len(self.text)


class Tag(NamedTuple):
    name: str
    closes: bool
    names: str
    start: int
    end: int


def _tags(page: str) -> list[Tag]:
    """Tags in page order. Comments, scripts and the like have no name."""
    found = []
    for match in MARKUP.finditer(page):
        names = ""
        if match["attributes"]:
            names = " ".join("".join(values) for _, *values in ATTRIBUTE.findall(match["attributes"]))
        name = (match["name"] or match["raw"] or "").lower()
        found.append(Tag("" if match["raw"] else name, match["end"] == "/", names, match.start(), match.end()))
    return found


def _ends(tags: list[Tag]) -> dict[int, int]:
    """The closing tag of each opening tag that has one."""
    opened, ends = defaultdict(list), {}
    for at, tag in enumerate(tags):
        if tag.closes:
            if opened[tag.name]:
                ends[opened[tag.name].pop()] = at
        elif tag.name not in VOID_TAGS:
            opened[tag.name].append(at)
    return ends


def _article_starts(tags: list[Tag]) -> list[int]:
    """The tags that begin an article or, on a page without one, its main part."""
    opened = [at for at, tag in enumerate(tags) if not tag.closes]
    articles = [at for at in opened if tags[at].name == "article" or re.search(r"\barticleBody\b", tags[at].names)]
    return articles or [at for at in opened if tags[at].name == "main" or re.search(r"(?:^|\s)main(?:$|\s)", tags[at].names)]


def _unwanted(tag: Tag, in_article: bool) -> bool:
    if tag.closes or tag.name in ("", "html", "body", "main", *VOID_TAGS):
        return False
    if tag.name in UNWANTED_TAGS or (tag.name == "header" and not in_article):
        return True
    return bool(tag.names) and bool(UNWANTED_NAMES.search(RELATED_NAMES.sub("", tag.names)))


def blocks(page: str) -> list[Block]:
    """Blocks of text outside the unwanted parts, with references decoded and white space joined."""
    tags = _tags(page)
    ends = _ends(tags)
    starts = _article_starts(tags)
    first_start, starts = starts[0] if starts else -1, set(starts)
    found, parts = [], []
    linked = at = place = 0
    article_end = -1
    in_link = heading = False

    def read(upto: int) -> None:
        nonlocal linked
        if upto > place:
            part = html.unescape(page[place:upto])
            parts.append(part)
            linked += in_link and len(" ".join(part.split()))

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, linked, heading, at <= article_end))
        parts.clear()
        linked = 0

    while at < len(tags):
        tag = tags[at]
        read(tag.start)
        place = tag.end
        if tag.name in BLOCK_TAGS:
            finish()
            heading = tag.name in HEADINGS and not tag.closes
        elif tag.name == "br":
            parts.append(" ")
        elif tag.name == "a":
            in_link = not tag.closes
        # What is never closed is left to the text rules, and so is what the article itself lies in.
        end = ends.get(at, at)
        # Some pages lie in one form as a whole.
        wraps = at < first_start < end or (tag.name == "form" and 2 * (tags[end].start - tag.end) > len(page))
        if _unwanted(tag, at <= article_end) and not wraps:
            at = end
            place = tags[at].end
        elif at in starts:
            article_end = max(article_end, ends.get(at, len(tags)))
        at += 1
    # What follows the last tag; a page may end anywhere.
    read(len(page))
    finish()
    return found


def stop_word_share(text: str) -> float:
    words = [word.strip("#*$%&|<>.,;:!?()\"'") for word in text.lower().split()]
    return sum(map(FREQUENT.__contains__, words)) / len(words)


def first_pass(found: list[Block]) -> list[bool | None]:
    """Whether each block is text of the article; None where it is too short or doubtful to tell."""
    verdicts, run = [], 0
    for block in found:
        run = run + 1 if block.is_link else 0
        if block.is_link:
            verdict = None if block.in_article else False
            if run == MENU_LINKS:
                verdicts[1 - run:] = [False] * (run - 1)
            if run >= MENU_LINKS:
                verdict = False
        elif len(block.text) < SHORT:
            verdict = None
        else:
            share = stop_word_share(block.text)
            if share >= PROSE or (share >= SOME_PROSE and len(block.text) >= LONG):
                verdict = True
            else:
                verdict = None if block.in_article or share >= SOME_PROSE else False
        verdicts.append(verdict)
    return verdicts


def second_pass(found: list[Block], verdicts: list[bool | None]) -> list[bool]:
    """Undecided blocks take the verdict of the nearest decided one.

    At equal distance a heading follows what comes after it, and other blocks what comes before. Where
    nothing is decided, all is text. A menu inside an article decides nothing about the blocks beside it.
    """
    judged = [None if verdict is False and block.in_article else verdict for block, verdict in zip(found, verdicts)]

    def nearest(order: range) -> list[tuple[int, bool | None]]:
        distance, last, steps = len(found), None, [(0, None)] * len(found)
        for at in order:
            distance, last = (0, judged[at]) if judged[at] is not None else (distance + 1, last)
            steps[at] = distance, last
        return steps

    result = []
    for block, verdict, before, after in zip(
            found, verdicts, nearest(range(len(found))), nearest(range(len(found) - 1, -1, -1))):
        if verdict is None:
            first, second = (after, before) if block.heading else (before, after)
            nearer = second if first[1] is None or (second[1] is not None and second[0] < first[0]) else first
            verdict = nearer[1] is not False
        result.append(verdict)
    return result


def main_text(page: str) -> str:
    """The article text of a page, a line for each block."""
    found = blocks(page)
    if any(block.in_article for block in found):
        found = [block for block in found if block.in_article]
    return "\n".join(block.text for block, keep in zip(found, second_pass(found, first_pass(found))) if keep)


def extracted(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text`` and its number of code points in ``n_chars``.

    The column ``html`` goes, and so do columns named like the new ones. A null or empty page has an empty text, and
    repeated rows stay repeated. Pages are read one by one and whole.
    """
    kept = [field for field in pages.schema.fields if field.name not in ("html", "text", "n_chars")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*(field.name for field in kept), "text", "n_chars"])

    schema = pages.select(*(field.name for field in kept), F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select(*(field.name for field in kept), "html").mapInArrow(read, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(tables.read(spark, data_dir, "pages").select("page_id", "url", "html"))
