"""Tests for main text extraction. All inline pages are synthetic, some deliberately malformed."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorlake.llm import html_text
from tenorlake.llm.dom import parse_page
from tenorlake.llm.html_text import (
    extract_main_text,
    parse_main_text,
    compute_node_stats,
)
from tenorlake.llm.page_hints import extract_page_hints
from tenorlake.llm.queries import page_texts
from tests.llm.samples import generate_text, read_parquet_rows, table

RNG = random.Random(11)
TITLE = "A title"
BLOCKS = [generate_text(RNG, num_words) for num_words in (60, 2, 90, 45, 70)]
ARTICLE = "\n\n".join([TITLE, *BLOCKS])
HEAD = "<head><title>Site</title><style>p{}</style><script>let end = '</p>'</script></head>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(RNG, 3)}</a>' for n in range(12))
    + "</ul>"
)
NOTICE = generate_text(RNG, 25)
MARKUP_PATTERN = r"</?(p|a href|b|div|li|td|tr|svg|br|h1)/?>|[x &<]|<!\[?"


def wrap_in_tags(texts, tag="p"):
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


def make_comments_html(count):
    comments = [
        f'<a href="/u">name</a><p>{generate_text(RNG, 50)}</p>' for _ in range(count)
    ]
    return wrap_in_tags(comments, "div")


H1 = f"<h1>{TITLE}</h1>"
BODY = wrap_in_tags(BLOCKS)
FIRST = wrap_in_tags(BLOCKS[:3])
REST = wrap_in_tags(BLOCKS[3:])
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header>"
    f"<main><article><header>{H1}</header>"
    f"{FIRST}<aside>{NOTICE}</aside>{REST}<footer>{NOTICE}</footer></article>"
    f'<section id="comments">{make_comments_html(30)}</section></main><footer>{NOTICE}</footer>',
    "classes": '<div class="page has-sidebar">'
    f'<div id="cookieNotice"><p>{NOTICE}</div><div class="c">'
    f'{H1}{FIRST}<div class="ad-slot">{NOTICE}</div>{REST}</div><div class="sidebar">{BODY}</div>',
    "no hints": f"<div>{LINKS}</div><div><p>{NOTICE}</p></div><div><div>{H1}{BODY}</div>"
    f"<div><h3>Replies</h3>{make_comments_html(8)}</div></div><div>{NOTICE}</div><p>{NOTICE}</p>",
    "title outside": f"<div>{LINKS}</div><div>{H1}<div>{BODY}</div><h3>More</h3>{LINKS}</div>",
    "split": f'<div>{LINKS}</div><div>{H1}<div class="t">{FIRST}</div><div>{LINKS}</div>'
    f'<div class="t">{REST}</div></div><div>{NOTICE}</div>',
    "sections": f"{LINKS}<div>{H1}<p>{BLOCKS[0]}<section>{wrap_in_tags(BLOCKS[1:4])}</section>"
    f"<section><p>{BLOCKS[4]}</section></div>",
    "table": f"<table><tr><td colspan=3>{NOTICE}<tr><td>{LINKS}<td>{H1}{BODY}<td>{NOTICE}</table>",
    "divs as paragraphs": f"<div>{LINKS}</div><div>{H1}{wrap_in_tags(BLOCKS, 'div')}</div>",
    "line breaks": f"<div>{LINKS}</div><div>{H1}{'<br> <br>'.join(BLOCKS)}</div>"
    f"<div>{NOTICE}</div>",
    "form around all": f"<form><div>{LINKS}</div><div>{H1}{BODY}</div><button>Send</button></form>",
    "links inside": f"<div>{H1}{FIRST}{LINKS}{REST}<form><p>{NOTICE}<input></form></div>",
    "boxed title": f"{LINKS}<div><div>{H1}</div><div>{BODY}</div><div>{make_comments_html(20)}</div></div>",
    "nested articles": f"<article>{H1}{BODY}<div><a href=/>Share</a></div><article>{NOTICE}",
    "flat": f"{LINKS}{H1}{BODY}<div hidden><p>{NOTICE}</div>",
    "deep": "<div>" * 5_000 + H1 + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        parse_main_text(f"<!DOCTYPE html><html>{HEAD}<body>{LAYOUTS[layout]}")
        == ARTICLE
    )


def test_prefers_short_article_over_longer_unlabeled_comments():
    page = f"<div>{LINKS}</div><div>{H1}<div><p>{BLOCKS[0]}</div><div>{make_comments_html(5)}</div></div>"
    assert parse_main_text(page) == f"{TITLE}\n\n{BLOCKS[0]}"


def test_extracts_article_without_headline_by_text_density():
    page = f"<div>{LINKS}</div><div>{NOTICE}</div><div>{BODY}</div><div>{make_comments_html(3)}</div>"
    assert parse_main_text(page) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    "box", ["<article>{}", "<article><div>{}</div>", "<div>{}</div>"]
)
def test_keeps_prose_next_to_long_link_list(box):
    page = box.format(f"{H1}<p>{BLOCKS[0]}</p>{LINKS * 8}")
    assert parse_main_text(page) == f"{TITLE}\n\n{BLOCKS[0]}"


@pytest.mark.parametrize("box", ["{}", "<div>{}</div>"])
@pytest.mark.parametrize("start", ["<div>", '<div class="t">'])
def test_keeps_short_closing_section_after_ad(box, start):
    closing = generate_text(random.Random(12), 20)
    sections = f'{start}{H1}{BODY}</div><div class="ad">{NOTICE}</div>{start}<p>{closing}</p></div>'
    assert (
        parse_main_text(f"<div>{LINKS}</div>{box.format(sections)}")
        == f"{ARTICLE}\n\n{closing}"
    )


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize("words", [3, 40, 900])
@pytest.mark.parametrize(
    "name", ["discussion", "related-work", "side-effects", "cookie-dough"]
)
def test_keeps_prose_section_with_boilerplate_like_id(box, words, name):
    text = generate_text(random.Random(13), words)
    section = f'<section id="{name}"><h2>Part</h2><p>{text}</p></section>'
    page = f"<div>{LINKS}</div><{box}>{H1}{BODY}{section}</{box}><div>{NOTICE}</div>"
    assert parse_main_text(page) == f"{ARTICLE}\n\nPart\n\n{text}"


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap"><div>{}</div><div class="sidebar">{}</div></div>',
        '<article class="post comments-open">{}</article><div id="comments"><p>{}</div>',
        "<form><div>{}</div><form><p>{}</p></form></form>",
    ],
)
def test_boilerplate_hints_do_not_remove_article_ancestors(wrapper):
    wrapped = wrapper.format(f"<h2>{TITLE}</h2>{BODY}", NOTICE)
    assert (
        parse_main_text(f"<div>{LINKS}</div>{wrapped}<div><p>{NOTICE}</div>") == ARTICLE
    )


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    "inset",
    [
        "<div><p>Half price on all shoes, today only! <a href=/buy>Shop now</a></p></div>",
        "<div>Try <a href=/buy>our new app</a> for free</div>",
        f"<div><p>Advertisement<p>{NOTICE}</div>",
        f"<div>{make_comments_html(3)}</div>",
        f"<div><h3>2 Comments</h3><p>{NOTICE}<p>{NOTICE}</div>",
        f'<div class="comment-list">{BODY}</div>',
        f"<h3>Read on</h3>{LINKS.replace('</a>', '</a> (12)')}",
    ],
    ids=lambda markup: markup[:30],
)
def test_removes_ads_and_comments_inside_and_next_to_article(box, inset):
    for suffix in (f"{inset}</{box}>", f"</{box}>{inset}"):
        assert (
            parse_main_text(f"<div>{LINKS}</div><div><{box}>{H1}{BODY}{suffix}</div>")
            == ARTICLE
        )


@pytest.mark.parametrize("box, line", [("article", "p"), ("div", "p"), ("div", "div")])
def test_keeps_sentence_with_high_link_density(box, line):
    sentence = (
        "See <a href=/1>the first long report</a> and <a href=/2>its long sequel</a>."
    )
    page = f"<div>{LINKS}</div><{box}>{H1}{wrap_in_tags([*BLOCKS, sentence], line)}</{box}>"
    assert (
        parse_main_text(page)
        == f"{ARTICLE}\n\nSee the first long report and its long sequel."
    )


def test_keeps_single_word_section():
    page = f'<div>{LINKS}</div><div class="t">{H1}{BODY}</div><div class="t"><p>End.</p></div>'
    assert parse_main_text(page) == f"{ARTICLE}\n\nEnd."


def test_prefers_article_over_hundreds_of_labeled_comments():
    assert (
        parse_main_text(
            f'<div>{H1}{BODY}</div><div id="comments">{make_comments_html(500)}</div>'
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a \n\t&nbsp;b&amp;lt;&#233;&#x1F642;&copy; </p>", "a b&lt;é🙂©"),
        (
            "<p>un<b>break</b><i>able</i> <a href=x>link</a> and<br>on",
            "unbreakable link and on",
        ),
        ("<p><b>open<br><p>next</b></p></p><!-- <p>no -->", "open\n\nnext"),
        ("<ul><li>one<li>two<ul><li>three</ul></ul>", "one\n\ntwo\n\nthree"),
        (
            "<p>a<span style='display: none'>b</span><svg><text>c</text></svg>d<![odd]>",
            "ad",
        ),
        (
            f"<nav>{LINKS}</nav><article><p>I</p></article><footer>{NOTICE}</footer>",
            "I",
        ),
        (f"<nav>{LINKS}</nav><div>{LINKS}</div><footer>{NOTICE}</footer>", ""),
        ("just text, 1 < 2", "just text, 1 < 2"),
    ],
)
def test_text_extraction_rules(page, text):
    assert parse_main_text(page) == text


def test_composite_density_matches_worked_example():
    nodes = parse_page(
        f"<div><p>{'x' * 80}</p><p>{'y' * 10}<a href=/>{'z' * 10}</a></p></div>"
    )
    _, container, plain, _, linked, _ = compute_node_stats(
        nodes, extract_page_hints(nodes)
    ).values()
    assert (container.chars, container.tags, container.link_chars, container.links) == (
        100,
        3,
        10,
        1,
    )
    assert plain.density == pytest.approx(
        80 * math.log(80, math.log(0.1 * 80 + math.e))
    )
    assert linked.density == pytest.approx(
        20 * math.log(2, math.log(20 + 0.1 * 20 + math.e))
    )
    assert container.density_sum == plain.density + linked.density


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.from_regex(MARKUP_PATTERN, fullmatch=True)))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = parse_main_text("".join(fragments))
    assert all(
        block and block == " ".join(block.split())
        for block in text.split("\n\n")
        if text
    )


def test_handles_edge_case_rows_and_preserves_schema(spark):
    paragraphs = [generate_text(RNG, 20) for _ in range(5_000)]
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, wrap_in_tags(paragraphs)),
    ]
    pages_df = table(spark, "page_id long, html string", rows).withColumnRenamed(
        "size", "text"
    )
    result_df = extract_main_text(pages_df)
    assert result_df.dtypes == pages_df.dtypes
    assert [row.text for row in result_df.collect()] == [
        "",
        "",
        "a",
        "a",
        "\n\n".join(paragraphs),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_returns_text_blocks_of_each_article_element(spark, medium_dir):
    expected = []
    for page in read_parquet_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(page_texts(spark, medium_dir).collect()) == sorted(expected)


def test_query_relies_on_text_density_for_pages_without_hints(
    spark, tmp_path, monkeypatch
):
    teasers = wrap_in_tags(
        [f"Also <a href=/{n}>{generate_text(RNG, 6)}</a>" for n in range(9)]
    )
    ad = "<div><p>Half price today: <a href=/buy>shop now</a></div>"
    pages = [
        f"<section>{teasers}</section><div>{BODY}</div>",
        f"<div>{LINKS}</div><article>{FIRST}{ad}{REST}</article>",
    ]
    pages_df = table(
        spark,
        "page_id long, url string, html string",
        [(1, None, page) for page in pages],
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    def matches_expected_text() -> list[bool]:
        return [
            row.text == "\n\n".join(BLOCKS)
            for row in page_texts(spark, tmp_path).collect()
        ]

    assert matches_expected_text() == [True, True]
    monkeypatch.setattr(html_text, "_composite_density", lambda node, body: 1.0)
    assert matches_expected_text() == [False, False]
