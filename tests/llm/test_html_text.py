"""Tests for extracting the main text from HTML. The pages built here are synthetic."""

import html
import re
from random import Random

import pytest

from clicktally.llm import queries
from clicktally.llm.corpus import read_table
from clicktally.llm.html_text import select_dense_lines, extract_main_text, strip_markup
from tests.llm.by_hand import table
from tests.support.compare import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST = ("The first paragraph goes on. " * 8).strip()
SECOND = ("The second one does too. " * 8).strip()
LINKS = "".join(
    f'<li><a href="/{number}">Another section of this site</a>' for number in range(12)
)
ARTICLE = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
NOTICE = "This site keeps small files on your device. " * 4
REMARK = "I read this and have views of my own. " * 6

LAYOUTS = {
    "unmarked": f"<div><ul>{LINKS}</ul></div><div><div>Sign in</div></div><div><div><h1>Title</h1><p>{FIRST}</p>"
    f"<p>Yes.</p><p>{SECOND}</p></div></div><div><div>All rights reserved</div></div>",
    "named": f'<body class="menu-open"><div id="cookieNotice">{SECOND}</div><div class="post has-sidebar"><h2>Title'
    f'</h2><p>{FIRST}<p class="ad">Buy<p>Yes.<p>{SECOND}</div><div class="user-comments"><p>{FIRST}</div>',
    "semantic": f"<header>{FIRST}</header><div>{SECOND}</div><article><h1>Title</h1><p>{FIRST}</p><div><div><aside>"
    f"{FIRST}</aside></div></div><p>Yes.</p><form><p>Mail</form><p>{SECOND}<section id=comments><article>{FIRST}"
    f"</article></section></article><div><article>Read also</article></div><footer>{FIRST}",
    "in a layout": f'<div class="page-with-sidebar"><p>Title<p>{FIRST}<p>Yes.<p>{SECOND}<p class=sidebar>{FIRST}</div>',
    "in one form": f"<form><nav>{LINKS}</nav><article>Title<p>{FIRST}<p>Yes.<p hidden>No.<p>{SECOND}</article></form>",
    "scripted": f'<title>Site</title><script>s="</p><p>{FIRST}"</script><style>p{{}}</style><!-- <p>{FIRST} -->'
    f'<H1 title="a>b">Ti<i>tle</I></H1><p><b>{FIRST}<br><p>\n Yes. </span><p>{SECOND}',
    "with meaningless names": f"<div class=a><p>{NOTICE}</div><div class=b>{ARTICLE}</div><div class=c>"
    f"{f'<p><b>Reader</b> {REMARK}' * 5}</div><div class=d><h3>About</h3><p>{NOTICE}</div><div>{NOTICE}</div>",
    "before many comments": f"<div>{ARTICLE}</div><div>{f'<div><h4>Reader</h4><p>{REMARK}</div>' * 40}</div>",
    "in a table": f"<table><tr><td colspan=3>{NOTICE}<tr><td><ul>{LINKS}</ul><td>{ARTICLE}<td>{REMARK}</table>",
    "of divisions": f"<div>{NOTICE}</div><div><div class=a>Title</div><div class=b>{FIRST}</div><div><p>Yes.</p></div>"
    f"<div class=c>{SECOND}</div></div><div>{REMARK}</div>",
    "of line breaks": f"<div>{NOTICE}</div><div><b>Title</b><br><br>{FIRST}<br/> <br/>Yes.<br><br><br>{SECOND}</div>",
    "with its headline apart": f"<p>{NOTICE}<div><h1>Title</h1><div><p>{FIRST}<p>Yes.<p>{SECOND}</div><p>Tags</div>",
    "with its own header": f'<header><h1>Site</h1></header><article><header class="entry-header"><h1>Title</h1>'
    f"</header><p>{FIRST}<p>Yes.<p>{SECOND}<footer>Filed under news</footer></article>",
    "in sections": f"<div><h1>Title</h1><section><p>{FIRST}<p>Yes.</section><p>{SECOND}</div><p>{NOTICE}",
    "flat": f"<p>Welcome<ul>{LINKS}</ul><h1>Title</h1><p>{FIRST}<ul>{LINKS}</ul><p>Yes.<p>{SECOND}<ul>{LINKS}</ul>Bye",
}


def _extract_main_text(page: str) -> list[str]:
    return select_dense_lines(strip_markup(page), window=3, surge=80, share=0.25)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert _extract_main_text(LAYOUTS[layout]) == ["Title", FIRST, "Yes.", SECOND]


def test_decodes_entities_once_and_collapses_whitespace():
    page = f"<p>a&amp;lt;b &lt;i&gt;&nbsp;&#x1F600;\n\tc<br>d <a href=x>e</a> &#{'9' * 5_000};"
    assert _extract_main_text(page) == ["a&lt;b <i> 😀 c d e \N{REPLACEMENT CHARACTER}"]


def test_nested_container_does_not_truncate_article():
    page = f"<div>{ARTICLE}<div class=note><p>Note<p>Mind this.</div><p>The end.</div><p>{NOTICE}"
    assert _extract_main_text(page) == [
        "Title",
        FIRST,
        "Yes.",
        SECOND,
        "Note",
        "Mind this.",
        "The end.",
    ]


@pytest.mark.parametrize("tag", ["div", "main"])
@pytest.mark.parametrize("teaser", ["Read also", REMARK], ids=["short", "dense"])
def test_prefers_main_content_over_teaser_in_article_element(tag, teaser):
    main_html = f"<{tag}>{ARTICLE}</{tag}>"
    teaser_html = f"<div><article>{teaser}</article></div>"
    assert (
        _extract_main_text(main_html + teaser_html)
        == _extract_main_text(teaser_html + main_html)
        == ["Title", FIRST, "Yes.", SECOND]
    )


def test_prefers_dense_region_in_article_element():
    assert _extract_main_text(
        f"<p>{FIRST}</p><article><p>{SECOND}</article><p>{NOTICE}"
    ) == [SECOND]
    assert _extract_main_text(
        f"<h1>The site</h1><p>{NOTICE}<article>{ARTICLE}</article>"
    ) == ["Title", FIRST, "Yes.", SECOND]


@pytest.mark.parametrize(
    "box", ["<section id=s{}>{}</section>", "<div class=part id=s{}>{}</div>"]
)
@pytest.mark.parametrize("closing", [["End", SECOND], [SECOND]], ids=["headed", "bare"])
def test_keeps_sections_of_very_different_lengths(box, closing):
    sections = [["Opening", SECOND], ["Middle", *[FIRST] * 20], closing]
    page = "".join(
        box.format(index, "<p>" + "<p>".join(blocks))
        for index, blocks in enumerate(sections)
    )
    assert _extract_main_text(f"<div>{page}</div><p>{NOTICE}") == [
        block for blocks in sections for block in blocks
    ]


def test_keeps_small_dense_container_at_end_of_long_article():
    page = f"<div>{f'<p>{FIRST}' * 20}<div class=closing><h2>End</h2><p>{SECOND}</div></div><p>{NOTICE}"
    assert _extract_main_text(page) == [*[FIRST] * 20, "End", SECOND]


def test_keeps_all_regions_of_equal_weight():
    assert _extract_main_text(f"<div><div>{FIRST}</div></div>" * 2) == [FIRST, FIRST]


def test_malformed_html_does_not_raise():
    assert _extract_main_text("<p>a<![unknown]> b<![ 1 ]> c<![if IE]>") == ["a b c"]
    fragments = "<div> </div> <p> <td> <article> <h1> <br> <script> <!-- --> <![ ]]> <? <! < > &# &#xD800; word".split()
    for seed in range(2_000):
        assert all(
            block.encode()
            for block in _extract_main_text(
                "".join(Random(seed).choices(fragments, k=seed % 30))
            )
        )


def test_query_returns_article_text_blocks(spark, text_dir):
    expected = []
    for page in read_table(spark, text_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        texts = [
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, texts))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, text_dir), expected)


def test_edge_case_rows(spark):
    long_page = "<p><b>word" * 50_000
    nested_page = "<div>" * 20_000 + "deep"
    pages = {
        None: "",
        "": "",
        "<": "<",
        f"<ul>{LINKS}": "",
        nested_page: "deep",
        long_page: "\n\n".join(["word"] * 50_000),
    }
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    expected = [(page_id, None, text) for page_id, text in enumerate(pages.values())]
    duplicates = [(9, "url", "Hi")] * 2
    assert_rows_equal(
        extract_main_text(
            table(spark, [*rows, *duplicates, (None, "", "Hi")], PAGES_SCHEMA)
        ),
        expected + duplicates,
    )


def test_empty_input(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).isEmpty()
