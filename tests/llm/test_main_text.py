"""Made-up pages and the article that each of them holds."""

import pytest

from etalens.llm.main_text import extract_main_text, main_text

PROSE = ["The old harbour was rebuilt in two years by its own workers, and boats came back in spring.",
         "Most of the houses near the water have been painted since then, some of them more than once.",
         "A market is held there every week, and people from the villages around bring what they grow."]
ARTICLE = "".join(f"<p>{x}</p>" for x in PROSE)
MENU = "<ul class=menu><li><a href=/a>Start</a><li><a href=/b>News</a></ul>"
AROUND = (f"<nav>{MENU}</nav><div class='site-footer'>All rights reserved by nobody.</div>"
          "<div id=comment-list><p>I do not agree with a single word of this, and I never will.</p></div><div class='ad-slot-3'>Buy now</div>")


@pytest.mark.parametrize("page, blocks", [
    (f"<div class='post has-sidebar'>{ARTICLE}</div>", PROSE),
    (f"<main class=no-sidebar>{ARTICLE}</main>", PROSE),
    (f"<article class='social-history'>{ARTICLE}</article>", PROSE),
    (f"<article class='sponsored'>{ARTICLE}</article>", PROSE),
    (f"<div class='widget'>{ARTICLE}</div>", PROSE),
    (f"<article><section>{ARTICLE}</section><section><p>So it ends.</p></section></article>", [*PROSE, "So it ends."]),
    (f"<article>{ARTICLE}<h2>Sources</h2><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></article>", [*PROSE, "Sources", "One", "Two"]),
    (f"<div id=page><div>{ARTICLE}</div><div>17 boats</div></div>", [*PROSE, "17 boats"]),
    (f"<article>{ARTICLE}<p class=notice-period>Three months.</p><p class=notice>We use data.</p></article>", [*PROSE, "Three months."]),
    (f"<div>{MENU}</div><h1>Harbour</h1><div>{ARTICLE}</div><div><a href=1>Old</a> <a href=2>New</a></div>", ["Harbour", *PROSE]),
])
def test_the_article_is_kept_whole_and_nothing_else(page, blocks):
    for text in (page + AROUND, AROUND + page, f"<html><body><div><div>{page}</div>{AROUND}</div>"):
        assert main_text(text) == "\n\n".join(blocks)


def test_many_comments_are_no_article():
    comments = "".join(f"<div class=comment><p>{x}</p></div>" for x in PROSE * 5)
    assert main_text(f"<div>{ARTICLE}</div><div class=comments>{comments}</div>") == "\n\n".join(PROSE)


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "just text", "x"), (4, "<p>cut <b of", "x"), (4, "<div>" * 5000 + "deep", "x")], "page_id int, html string, text string")
    got = extract_main_text(pages, ["page_id", "text"]).collect()
    assert [tuple(r) for r in got] == [(1, "", 0), (2, "", 0), (3, "just text", 9), (4, "cut", 3), (4, "deep", 4)]
    assert extract_main_text(pages.limit(0)).count() == 0
