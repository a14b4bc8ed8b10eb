"""Main text of pages that break the rules of HTML."""

import time

import pytest

from schemefit.llm import html_text

STORY = "It was a day in the park when all of us had been there to see what they would do with it. " * 3
STORY = STORY.strip()
MENU = "<a href=1>Home</a> <a href=2>News</a>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><meta charset=utf-8><title>T</title><body><p>{STORY}</p></html>",
        f"<head><link rel=x><p>{STORY}</p>",
        f"<body><form action=x><div>{MENU}</div><article><p>{STORY}</p></article></form></body>",
        f"<body><form action=x><div>{MENU}</div><div><p>{STORY}</p></div></form><form>Your name</form></body>",
        f"<body><nav><ul><li>{MENU}</ul><article><p>{STORY}</p></article></body>",
        f"<body><nav><ul><li>{MENU}</ul><div><p>{STORY}</p></div></body>",
        f'<article><p title=5">{STORY}</p></article>',
        f'<article><p class="a"">{STORY}</p></article>',
        f"<article><p title='a > b'>{STORY}</p></article><footer>{STORY}</footer>",
    ],
)
def test_the_article_is_found(page):
    assert html_text.extract(page) == STORY


@pytest.mark.parametrize("opening", ["<h1><a href=x>Title</h1>", "<p><a href=x>Title</p>", "<ul><li><a href=x>Title<li></ul>"])
def test_a_link_ends_with_its_block(opening):
    assert html_text.extract(f"<article>{opening}<p>{STORY}</p></article>").endswith(STORY)
    assert html_text.extract(f"<article><p>{STORY}</p></article><a href=x><div>{STORY}</div></a>") == STORY


@pytest.mark.parametrize(
    "piece", ["<a ", "<script ", "</ ", '<a href="', "<a x='", "<a = ", "<div>", "</div>", "<div class=ad>", "<article>x", "<nav>", "<form>", "<p><a>", "<!", "=\"'<"]
)
def test_broken_pages_take_little_time(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    html_text.extract(page + "</x>" * 1000)
    assert time.process_time() - start < 8  # about one second on a free machine; quadratic work takes minutes
