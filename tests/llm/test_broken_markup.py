"""Main text of pages with markup that browsers accept, made up for the tests."""

from __future__ import annotations

import time

import pytest

from tessera.llm import html_text

PARAGRAPHS = ["The first paragraph tells at some length what the article is about, and why.", "The second one goes on with details that a reader would miss.",
              "The third paragraph ends the article with a thought, and it isn't short either."]


@pytest.mark.parametrize("tag", ["<p data-x=it's>", '<p class="a"">', "<p title=5\">", "<p '>", '<p class = "a" \'b>', "<p x='a>b'>", "<p a=b=c'>", "<p a= >", "<p =>"])
def test_stray_quotes_in_tags(tag):
    page = f"<html><body><article><h1>A title of the page</h1>{''.join(tag + t + '</p>' for t in PARAGRAPHS)}</article><footer><a href=/>Imprint</a></footer></body></html>"
    assert html_text.main_texts([page], html_text.fit_extractor())[0] == "\n\n".join(["A title of the page", *PARAGRAPHS])


def test_tag_without_an_end():
    """A tag that never ends takes no longer than others."""
    began = time.time()
    html_text.parse("<p " + "a='b' = " * 20_000)
    html_text.parse("<svg " + 'a="b" ' * 20_000 + "/>text")
    assert time.time() - began < 5


def test_page_with_very_many_paragraphs():
    page = "<body><article>" + "".join(f"<p>Paragraph number {i} has a few words of its own.</p>" for i in range(40_000)) + "</article></body>"
    model, began = html_text.fit_extractor(), time.time()
    text = html_text.main_texts([page], model)[0]
    assert time.time() - began < 30 and text.count("\n\n") == 39_999


def test_pages_without_text_and_repeated_rows(spark):
    page = f"<body><article>{''.join(f'<p>{t}</p>' for t in PARAGRAPHS)}</article></body>"
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (None, "u", ""), (3, "u", "<body></body>")]
    got = html_text.extract_main_text(spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")).collect()
    text = "\n\n".join(PARAGRAPHS)
    assert sorted(map(tuple, got), key=str) == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "u", "", 0), (3, "u", "", 0)], key=str)
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
