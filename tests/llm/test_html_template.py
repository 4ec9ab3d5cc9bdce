"""Articles of made-up pages, and the template against a plain deduction of its classes."""

import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopscope.llm.html_template import article_blocks, extract_articles, host_templates, main_text, page_tokens

STORY = "It was a long story, told in more than a few words."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<article><h2 id='related-work'>Related</h2><p>{STORY}</p><h2 id=social-impact>Impact</h2></article>", f"Related\n{STORY}\nImpact"),
        (f"<div><p>{STORY}</p></div><article class='teaser'><p>{STORY} {STORY} Read on!</p></article>", STORY),
        (f"<article><p>{STORY}</p><section class=responses><p>Nice!</p></section></article>", STORY),
        (f"<article class='post category-social comments-open'><p>{STORY}</p></article>", STORY),
        (f"<form id=page><div class='content share-box'><p>{STORY}</p></div></form>", ""),
        (f"<main><div class='story-widget'><p>{STORY}</p></div><div class=widget>More</div></main>", STORY),
        (f"<p>{STORY}</p><div id='cookie-notice'>Accept</div><div id=comments><p>{STORY}</p><p>{STORY}</p></div>", STORY),
        (f"<main><p>{STORY}<article class=comment>Nice!</article></main><p>Skip</p>", STORY),
    ],
)
def test_tags_and_labels(page, text):
    assert main_text(page) == text


def test_broken_pages_take_time_in_proportion():
    start = time.perf_counter()
    for tag in ("<div>x", "<article>x", "<div class=menu>x", "<p><div>x</i></b>"):
        assert main_text(tag * 100_000) is not None
    assert time.perf_counter() - start < 20


def numbered(template, count=8):
    return [template.format(i, i * "very ") for i in range(count)]


HOSTS = {
    # A house notice in every article, with and without an element of its own.
    "one": numbered("<article><h1>Story {0}</h1><p>It is {1}long</p><div class=boilerplate>Our terms apply</div><h2>Sources</h2><p>Paper {0}</p></article>"),
    "two": numbered("<article><p>News {0}</p><p>Subscribe today</p><p>More {0}</p><p>And {1}so on</p></article>"),
    # Said on many pages, but not as part of their frame.
    "three": numbered("<article><p>News {0}</p><p>{1}so</p></article>") + numbered("<article><p>Right.</p><p>Other {0}</p><p>{1}on</p></article>", 6),
    # Versions of one article.
    "four": numbered("<article><p>" + STORY + "</p><p>Second part</p><p>Third part</p><p>Version {0}</p></article>"),
    # One section of a large host has a notice.
    "five": numbered("<article><p>Page {0}</p><p>{1}plain</p></article>", 90)
    + numbered("<article><p>Item {0}</p><p>{1}sold</p><div class=terms>No returns</div></article>", 6),
    "six": numbered("<article><p>Only {0}</p><p>Too few pages</p></article>", 3),
    "seven": ["<article><p>Copied</p><p>Again</p></article>"] * 9,
}
LEFT_OUT = {"Our terms apply", "Subscribe today", "No returns"}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(f"http://{host}/{i}", page) for host, own in HOSTS.items() for i, page in enumerate(own)]
    return spark.createDataFrame(rows, "url string, html string").withColumn("host", F.regexp_extract("url", "//([^/]*)", 1))


def test_the_template_decides_within_articles(pages):
    for row in extract_articles(pages).collect():
        own = [block.text for block in article_blocks(row["html"])[1]]
        assert row["article"].split("\n") == [text for text in own if text not in LEFT_OUT]


def plain_template(sources, min_pages=5):
    """Texts whose occurrence vector is also that of an element, page by page."""
    vectors, sizes, totals = defaultdict(dict), {}, {}
    for source in sources:
        for token, is_text, page, n, chars, _, blocks in page_tokens(source):
            vectors[token, is_text][page] = n
            sizes[token] = chars
            if token == 0:
                totals[page] = (chars, blocks)
    classes = defaultdict(list)
    for (token, is_text), vector in vectors.items():
        if len(vector) >= min_pages:
            classes[frozenset(vector.items())].append((token, is_text))
    chars, blocks = (sum(total) / len(totals) for total in zip(*totals.values()))
    found = set()
    for members in classes.values():
        texts = [token for token, is_text in members if is_text]
        if len(texts) < len(members) and (2 * sum(sizes[t] for t in texts) <= chars or 2 * len(texts) <= blocks):
            found.update(texts)
    return found


def test_classes_equal_a_plain_deduction(pages):
    found = {row["host"]: set(row["left_out"]) for row in host_templates(pages, "host", "html").collect()}
    plain = {host: plain_template(own) for host, own in HOSTS.items()}
    assert {host: tokens for host, tokens in found.items() if tokens} == {host: tokens for host, tokens in plain.items() if tokens}
    assert Counter(map(len, found.values()))[1] == 3
