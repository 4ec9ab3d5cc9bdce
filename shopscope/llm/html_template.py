"""Main text of web pages by deducing the template of their host.

Tokens are the elements of a page, each known by its place, and the blocks of text in
them. Tokens that occur equally often on each page of a host share an occurrence vector
and form an equivalence class. A class is valid if it is found on enough different pages
and holds an element, so that its texts come with the page's frame and not by chance.
Valid classes make up the template; classes on fewer pages nest in the gaps of those on
more. The text of the template is left out, such as a notice that stands in every
article, and so are gaps filled with links alone. The other gaps are slots that hold the
pages' own text.

Not every slot belongs to the article: adverts differ from page to page too. Tags and
class names tell which slots do, and stand alone where a host has too few pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.text import read_table
from shopscope.session import write_once

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|button)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|$)"
    r"|<[!?/][^>]*(?:>|$)",
    re.IGNORECASE | re.DOTALL,
)
_LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"[\x20\x09-\x0D]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
# Elements whose end tag may be missing: a new one closes the last.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ASIDE_ELEMENTS = frozenset("nav header footer aside form dialog menu head figure".split())
_COMMENT_WORDS = frozenset("comment comments discussion disqus replies reply responses".split())
# Words of class, id and role that mark parts outside the article.
_ASIDE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies disclaimer footer form gdpr header login menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion recommended related search share sharing sidebar signup "
    "social sponsor sponsored subscribe teaser teasers toolbar widget".split()
)
# Words that say where or what a part is, but not whether it belongs to the article.
_NEUTRAL_WORDS = frozenset("area article block bottom box container entry item left list main page post right section site top wrapper".split())
# A name such as has-sidebar or comments-closed tells the state of an element, not what it is.
_STATE = re.compile(r"^(?:has|is|no|with|without)-|-(?:closed|count|disabled|enabled|off|on|open)$")


class Element(NamedTuple):
    parent: int
    place: int  # hash of the elements around it and its own name and classes
    article: int  # the outermost article around it, or -1
    main: int
    by_tag: bool  # its tag says that it lies outside the article
    by_label: bool  # its class, id or role does
    certain: bool  # its label says nothing else
    is_heading: bool


class Block(NamedTuple):
    element: int
    text: str
    linked: int  # characters in links


@lru_cache(maxsize=50_000)
def _described(name: str, attributes: str) -> tuple[str, frozenset[str], frozenset[str]]:
    """An element's name with its classes, the words that mark it as lying outside the
    article, and those of them that still count if it is an article itself."""
    token, found, sure = [name], set(), set()
    for kind, *values in _LABEL.findall(attributes) if "=" in attributes else ():
        value = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", "".join(values)).lower().replace("_", "-")
        for label in [value] if kind.lower() == "id" else value.split():
            words = re.findall(r"[a-z]+", label)
            if kind.lower() == "class":
                token += words
            if _STATE.search(label):
                continue
            marked = _ASIDE_WORDS.intersection(words)
            # Ids are often made from headings, so a word among others says nothing.
            if marked.union(_NEUTRAL_WORDS).issuperset(words):
                sure |= marked
            elif kind.lower() == "id":
                continue
            found |= marked
    return ".".join(token), frozenset(found), frozenset(sure)


def parse_page(source: str | None) -> tuple[list[Element], list[int], list[Block]]:
    """The elements of a page in order, for each the number of the first one after it,
    and the blocks of text. Takes time in proportion to the page, however deep it is."""
    source = source or ""
    elements = [Element(-1, 0, -1, -1, False, False, False, False)]
    ends = [0]
    names, stack = [""], [0]
    depths: dict[str, list[int]] = defaultdict(list)
    blocks: list[Block] = []
    pieces: list[str] = []
    linked = links = position = 0

    def flush() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip(" ")
        pieces.clear()
        if text:
            blocks.append(Block(stack[-1], text, min(linked, len(text))))

    def close(depth: int) -> None:
        while len(stack) > depth:
            depths[names.pop()].pop()
            ends[stack.pop()] = len(elements)

    for markup in _MARKUP.finditer(source):
        if markup.start() > position:
            pieces.append(source[position : markup.start()])
            linked += links and markup.start() - position
        position = markup.end()
        name = markup["name"] and markup["name"].lower()
        if not name:
            continue
        if name == "a":
            links = 0 if markup["close"] else 1
        if name == "br":
            pieces.append(" ")
        if name in _INLINE:
            continue
        flush()
        linked = 0
        if markup["close"]:
            if depths[name]:
                close(depths[name][-1])
        elif name not in _VOID:
            if names[-1] in _SELF_CLOSING and (name == names[-1] or names[-1] == "p"):
                close(len(stack) - 1)
            above = elements[stack[-1]]
            number = len(elements)
            token, found, sure = _described(name, markup["attributes"])
            article = number if name == "article" and above.article < 0 else above.article
            main = number if name == "main" and above.main < 0 else above.main
            inside = article >= 0 or main >= 0
            if name in ("html", "body") or name in _HEADINGS:
                found = frozenset()
            elif name in ("article", "main"):
                found = sure
            elif inside:
                found -= {"header"}
            by_tag = name in _ASIDE_ELEMENTS and not (inside and name in ("header", "figure"))
            place = xxhash.xxh64_intdigest(token, above.place)
            elements.append(Element(stack[-1], place, article, main, by_tag, bool(found), bool(found & (sure | _COMMENT_WORDS)), name in _HEADINGS))
            ends.append(0)
            depths[name].append(len(stack))
            names.append(name)
            stack.append(number)
    pieces.append(source[position:])
    flush()
    for number in stack:
        ends[number] = len(elements)
    return elements, ends, blocks


def article_blocks(source: str | None) -> tuple[list[Element], list[Block], bool]:
    """The elements, the blocks that tags and labels count to the article, and whether
    they stand in an article element."""
    elements, ends, blocks = parse_page(source)
    sizes = [0] * (len(elements) + 1)
    for block in blocks:
        sizes[block.element + 1] += len(block.text)
    before = list(accumulate(sizes))

    def outside(parent: int) -> list[bool]:
        """Whether each element lies outside the article. Labels of ``parent``, those
        around it, and uncertain ones of elements with most of the page's text describe its layout."""
        found = [False]
        for number, element in enumerate(elements[1:], 1):
            layout = number <= parent < ends[number] or (not element.certain and 2 * (before[ends[number]] - before[number]) > before[-1])
            found.append(found[element.parent] or element.by_tag or (element.by_label and not layout))
        return found

    aside = outside(-1)
    for kind in ("article", "main"):
        held = {number for block in blocks if (number := getattr(elements[block.element], kind)) >= 0}
        held = {number for number in held if not elements[number].by_label}
        if held:
            first, last = min(held), max(held)
            parent = elements[last].parent
            while not parent <= elements[first].parent < ends[parent]:
                parent = elements[parent].parent
            inner = sum(len(block.text) for block in blocks if getattr(elements[block.element], kind) in held)
            outer = sum(len(block.text) for block in blocks if not aside[block.element] and not parent <= block.element < ends[parent])
            # With more text elsewhere, only comments or teasers are articles.
            if outer < inner:
                aside = outside(parent)
            break
    left = [block for block in blocks if not aside[block.element]]
    within = [block for block in left if max(elements[block.element].article, elements[block.element].main) >= 0]
    return elements, within or left, bool(within)


def _hashed(text: str, seed: int = 0) -> int:
    # Spark's integers have a sign.
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed) - 2**63


def _known_as(elements: list[Element], block: Block) -> int:
    """The token of a block's text in its place."""
    return _hashed(block.text, elements[block.element].place)


_TOKEN_COLUMNS = ["host", "token", "is_text", "page", "n", "chars", "linked", "blocks"]


def page_tokens(source: str | None) -> Iterator[tuple]:
    """(token, is_text, page, n, chars, linked, blocks) of each token of a page. Token 0
    is the page itself. Pages with equal articles count as the same page.

    Headings in an article title its parts, so they are never template text.
    """
    elements, blocks, in_article = article_blocks(source)
    page = _hashed("\n".join(block.text for block in blocks)) >> 24
    yield 0, False, page, 1, sum(len(block.text) for block in blocks), 0, len(blocks)
    texts: Counter[int] = Counter()
    sizes: dict[int, int] = {}
    filled: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for block in blocks:
        if not (in_article and elements[block.element].is_heading):
            token = _known_as(elements, block)
            texts[token] += 1
            sizes[token] = len(block.text)
        if not in_article:
            place = filled[elements[block.element].place]
            place[0] += len(block.text)
            place[1] += block.linked
    for place, n in Counter(element.place for element in elements[1:]).items():
        yield place - 2**63, False, page, n, *filled.get(place, (0, 0)), 0
    for token, n in texts.items():
        yield token, True, page, n, sizes[token], 0, 0


def host_templates(pages: DataFrame, host: str, html_col: str, min_pages: int = 5) -> DataFrame:
    """(host, left_out): for each host the tokens of its template's texts, and those of
    places that hold links rather than text.

    Spark adds up the occurrence vector of each token as a sum of page hashes, so no
    task sees all pages of a host. ``min_pages`` is a fixed number: a notice of one
    section counts on a large host as on a small one.
    """

    def tokens_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(name, *token) for name, source in zip(batch["host"], batch["html"]) for token in page_tokens(source)]
            yield pd.DataFrame(rows, columns=_TOKEN_COLUMNS)

    found = pages.select(F.col(host).alias("host"), F.col(html_col).alias("html")).mapInPandas(
        tokens_of, "host string, token long, is_text boolean, page long, n long, chars long, linked long, blocks long"
    )
    # Equal pages first become one.
    once = found.groupBy("host", "token", "is_text", "page", "n", "chars", "linked", "blocks").agg(F.lit(1).alias("one"))
    tokens = (
        once.groupBy("host", "token", "is_text")
        .agg(
            F.sum(F.col("page").cast("decimal(20,0)") * F.col("n")).alias("vector"),
            F.count("*").alias("n_pages"),
            *[F.sum(c).alias(c) for c in ("chars", "linked", "blocks")],
        )
        .where(F.col("n_pages") >= min_pages)
    )
    tokens = write_once(tokens, "template-tokens")
    frame = tokens.where("not is_text")
    whole = frame.where("token = 0").select("host", (F.col("chars") / F.col("n_pages")).alias("page_chars"), (F.col("blocks") / F.col("n_pages")).alias("page_blocks"))
    classes = (
        tokens.where("is_text")
        .join(frame.select("host", "vector").distinct(), ["host", "vector"])
        .groupBy("host", "vector")
        .agg(F.collect_list("token").alias("texts"), F.sum(F.col("chars") / F.col("n_pages")).alias("class_chars"))
        .join(whole, "host")
        # Where nearly all text is the same, the pages are versions of one article.
        .where((2 * F.col("class_chars") <= F.col("page_chars")) | (2 * F.size("texts") <= F.col("page_blocks")))
    )
    links = frame.where(2 * F.col("linked") > F.col("chars")).select("host", F.array("token").alias("texts"))
    templates = classes.select("host", "texts").unionByName(links).groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("left_out"))
    # Written, so that Spark knows its size: mostly it's small enough to broadcast,
    # and otherwise the join can split the pages of a large host.
    return write_once(templates, "templates")


def main_text(source: str | None, left_out: frozenset[int] = frozenset()) -> str:
    """The article of a page: its blocks in order, one to a line, without those of the template."""
    elements, blocks, _ = article_blocks(source)
    return "\n".join(
        block.text for block in blocks
        if not left_out or (_known_as(elements, block) not in left_out and elements[block.element].place - 2**63 not in left_out)
    )


def extract_articles(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", output: str = "article"
) -> DataFrame:
    """``pages`` with the main text of each in ``output``.

    A null or empty page has an empty text. Pages without a host share a template.
    Repeated rows get equal texts. Other columns pass through; a column already
    named ``output`` is replaced.
    """
    host, owner, left_out = "__host", "__template_host", "__left_out"
    name = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    hosted = pages.withColumn(host, name)
    templates = host_templates(hosted, host, html_col).select(F.col("host").alias(owner), F.col("left_out").alias(left_out))

    @F.pandas_udf("string")
    def extract(sources: pd.Series, tokens: pd.Series) -> pd.Series:
        return pd.Series(
            [main_text(source, frozenset(() if out is None else out.tolist())) for source, out in zip(sources, tokens)], dtype=object
        )

    return (
        hosted.join(templates, F.col(host) == F.col(owner), "left")
        .withColumn(output, extract.asNondeterministic()(F.col(html_col), F.col(left_out)))
        .drop(host, owner, left_out)
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_articles(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))
