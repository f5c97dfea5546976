"""Main texts of pages built in common ways. All pages are made up for the tests."""

import pytest

from heatline.llm import pages

P = [f"Paragraph {k} of the text tells at some length what happened on that day, who saw it, and what was written about it in the years that followed." for k in range(4)]
BODY = "".join(f"<p>{p}</p>" for p in P)
LONG = "I read this with great interest, and I would like to add a few things that the author has left out. " * 4
MENU = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/b">All articles</a></li></ul>'
FOOT = '<div class="footer"><p>Copyright of the publisher, all rights are with the authors of this page.</p></div>'


@pytest.mark.parametrize(("page", "want"), [
    (f'<body>{MENU}<div id="content">{BODY}</div>{FOOT}</body>', P),
    (f'<body>{MENU}<div id="content"><h1>A title</h1>{BODY}</div><div class="sidebar"><p>{LONG}</p></div>{FOOT}</body>', ["A title", *P]),
    (f'<body><div class="site has-sidebar">{MENU}<article>{BODY}</article>{FOOT}</div></body>', P),
    (f'<body><div class="with-social">{MENU}<article>{BODY}</article></div>{FOOT}</body>', P),
    (f'<body><div class="sidebar-left">{MENU}<article>{BODY}</article></div>{FOOT}</body>', P),
    (f'<body><form id="page">{MENU}<article>{BODY}</article>{FOOT}</form></body>', P),
    (f'<body><form id="page"><div>{BODY}</div>{FOOT}</form></body>', P),
    (f'<body><article><h1><a href="/1">A linked title</a></h1>{BODY}</article></body>', ["A linked title", *P]),
    (f'<body><article>{BODY}<ul><li><a href="/s">First source</a></li><li><a href="/t">Second source</a></li></ul></article></body>', [*P, "First source", "Second source"]),
    (f'<body><main>{BODY}<div class="comments"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div></main></body>', P),
    (f'<body><main><div class="cookie-notice"><p>{LONG}</p></div>{BODY}<aside>{LONG}</aside><div id="sidebar">{LONG}</div></main></body>', P),
    (f'<body><main>{BODY}<section class="comments"><article class="comment"><p>{LONG}</p></article></section></main></body>', P),
], ids=["no article", "no article, long sidebar", "has-sidebar", "with-social", "sidebar-left", "form around all", "form and no article",
        "linked title", "linked sources", "comments", "notice and sidebars", "comments as articles"])
def test_main_text_of(page, want):
    assert pages.main_text(page).split("\n\n") == want


def test_no_pages_and_repeated_ones(spark):
    schema = "page_id bigint, url string, html string, text string"
    assert pages.page_texts(spark.createDataFrame([], schema)).count() == 0
    html = f"<article>{BODY * 300}</article>"
    found = pages.page_texts(spark.createDataFrame([(1, "u", html, "x")] * 2, schema)).collect()
    assert [r.text for r in found] == ["\n\n".join(P * 300)] * 2
