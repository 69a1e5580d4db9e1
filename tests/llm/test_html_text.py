"""Tests for main text extraction on synthetic pages with various layouts."""

import html
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kelvinlake.llm.html_text import main_text, smooth, split_threshold
from kelvinlake.llm.jobs import page_main_text
from tests.llm.support import random_text, read_rows
from tests.support import collect_sorted_tuples

BLOCKS = [
    "The headline",
    random_text(1, 60),
    "Yes.",
    "A subheading",
    random_text(2, 45),
    "one",
    "two",
    "End.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "<p>{}</p><p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *BLOCKS[1:]
)
ARTICLE = HEADLINE + BODY
LINKS = "<ul>" + '<li><a href="/">Another page</a></li>' * 6 + "</ul>"
BOILERPLATE = f"<p>{random_text(3, 150)}</p>"
COMMENT_THREAD = f"<div><b>A reader</b>{BOILERPLATE}</div>" * 5
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>"
    f"<article>{ARTICLE}</article><aside>{BOILERPLATE}</aside></main><footer>{BOILERPLATE}</footer>",
    "named": f'<div id="cookieNotice">{BOILERPLATE}</div><div class="post">{ARTICLE}</div>'
    f'<div class="user-comments"><article>{BOILERPLATE}</article></div>',
    "nameless": f"<div><div>{LINKS}</div><div><b>Buy</b> <i>now</i></div></div><div>{ARTICLE}</div>"
    f"<div>{LINKS}<div><span>©</span> <span>2025</span></div></div>",
    "nameless comments": f"<div>{BOILERPLATE}</div><div><div>{ARTICLE}</div><div>{COMMENT_THREAD}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td><b>Offer</b></table>",
    "flat": f"<body><div>Log in</div>{LINKS}{ARTICLE}{LINKS}<div>Imprint</div></body>",
    "form around all": f"<form><nav>{LINKS}</nav><div>{ARTICLE}</div></form>",
    "misleading wrapper": f'<div class="has-sidebar"><main>{ARTICLE}</main><aside>{BOILERPLATE}</div>',
    "headline apart": f'<div><div>{HEADLINE}</div><div class="text">{BODY}</div></div>{LINKS}',
    "wrapper without h1": f'<div class="sidebar-left"><nav>{LINKS}</nav>'
    f"<div>{ARTICLE.replace('h1', 'h3')}</div></div>",
    "in parts": f"<div><section>{ARTICLE.replace('<h2>', '</section><section><h2>')}</div>",
    "nameless parts": f"<div>{HEADLINE}<div>{BODY.replace('<h2>', '</div><div><h2>')}</div></div>",
    "article header": f"<article><header>{HEADLINE}</header><div>{BODY}</div></article>",
    "clutter within": f'<article>{HEADLINE}<div class="ad">{BOILERPLATE}</div><script>"<p>x"</script>'
    f"{BODY}<form><p>Sign up</p></form><p hidden>Secret</p><!-- <p>x</p> -->{LINKS}</article>",
    "inline clutter": f'<article>{HEADLINE} <span class="share">Share this</span><amp-ad>Buy'
    f'</amp-ad>{BODY.replace("Yes.", "Yes.<ins class=adsbygoogle>Buy</ins>")}'
    f'<cookie-banner>{BOILERPLATE}</cookie-banner><div aria-label="Advertisement">Buy</div></article>',
    "comments within": f'<article>{ARTICLE}<div itemprop="comment">{BOILERPLATE}</div>'
    f"<section><h3>5 Comments</h3>{COMMENT_THREAD}</section></article>",
    "topics as names": '<article class="post category-social tag-ads" aria-label="The far side">'
    f'{ARTICLE.replace("h1>", "h3>").replace("<h2>", "<h2 id=side-effects>")}</article><p>About',
    "wrapper beside text": f'<div class="content-sidebar-wrap"><div>{ARTICLE.replace("h1", "h3")}'
    '</div><div class="sidebar"><p>Aside</p></div></div><p>Imprint</p>',
    "long sidebar": f'<div>{ARTICLE}</div><div id="sidebar"><nav>{LINKS}</nav>{BOILERPLATE * 3}</div>',
}
HTML_FRAGMENTS = (
    "<p>|</p>|<div hidden>|</div>|<a>|<li>|<![x|<!--|<|>|&#x|word |<nav>|<h1>|<td>|<tr>|<script>|"
    "</body>|<br/>|<main>|<article>|<section>|</section>|<div class=ad>|<b class=ad>|</b>|<a b='"
).split("|")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<html><head><title>Site</title></head>{LAYOUTS[layout]}"
    assert main_text(page).split("\n") == BLOCKS


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> Caf&eacute; &amp;amp;\n\t<b>bo</b>ld&nbsp;<a href=x>link</a> &#8364;<br>next</p>"
    assert main_text(page) == "Café &amp; bold link €\nnext"


@pytest.mark.parametrize(
    "page", [None, "", "<html></html>", LINKS, f"<footer>{BOILERPLATE}</footer>"]
)
def test_page_without_article_returns_empty_text(page):
    assert main_text(page) == ""


def test_does_not_truncate_plain_deeply_nested_or_long_pages():
    assert main_text("plain text") == "plain text"
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert (
        main_text("<article>" + "<p>A line of text.</p>" * 20_000).count("\n") == 19_999
    )


def test_decodes_very_long_numeric_character_references():
    out_of_range, zero_padded = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    assert (
        main_text(f'<p title="{out_of_range}">{out_of_range} {zero_padded}')
        == "\N{REPLACEMENT CHARACTER} A"
    )


def test_boilerplate_class_names_do_not_remove_words_from_running_text():
    page = '<div>See <a class="related">this</a> now.<pre>x <i class="comment"># why</i></pre>'
    assert main_text(page) == "See this now.\nx # why"


@pytest.mark.parametrize("unfinished", ['<a href="', "<a ", "<!--", "</", "<?", "<!"])
def test_drops_unterminated_markup_in_linear_time(unfinished):
    start_time = time.process_time()
    assert (
        main_text("<p>The text, 1 < 2.</p>" + unfinished * 100_000)
        == "The text, 1 < 2."
    )
    assert time.process_time() - start_time < 5


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_malformed_markup_yields_trimmed_nonempty_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line == line.strip() != "" for line in text.splitlines())


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    smoothed = smooth(np.array([0, 0, 0, 9.0, 0, 0, 0]), 1.0)
    assert (
        smoothed.sum() == pytest.approx(9) and smoothed[2] == smoothed[4] < smoothed[3]
    )
    assert split_threshold(np.array([1, 9, 0, 2, 8, 1, 11.0])) == 8


def test_job_extracts_article_from_each_page(spark, medium_fleet):
    expected = []
    for page in read_rows(medium_fleet, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_main_text(spark, medium_fleet)) == sorted(
        expected
    )
