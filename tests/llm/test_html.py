"""Tests for main-text extraction from HTML. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest

from starhouse.llm.html.dom import parse_pages
from starhouse.llm.html.extraction import (
    decode_tree,
    extract_text,
    extract_main_texts,
    train_extractor,
)
from starhouse.llm.html.layouts import generate_synthetic_pages
from starhouse.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpora import add_conflicting_columns
from tests.support import create_df

FIRST_PARAGRAPH = "The harbour opened in spring, after nine years of work, and the first ferry left at dawn."
SECOND_PARAGRAPH = "Traders hope that the link will bring visitors, while others fear for the quiet bay."
ASIDE_TEXT = "I have lived here all my life, and I must say that nobody ever asked us about any of it. "
ARTICLE_HTML = f"<h1>New harbour</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport", "About")
)

LAYOUTS = {
    "semantic": f"""<header><h1>Daily Post</h1><nav><ul>{MENU_HTML}</ul></nav></header>
        <main><article>{ARTICLE_HTML}</article><aside><p>{ASIDE_TEXT}</p></aside></main>
        <footer>© Post</footer>""",
    "class names": f"""<div id="topMenu"><ul>{MENU_HTML}</ul></div><div class="cookie-bar">
        We use cookies.</div><div class="page has-sidebar"><div class="post-body">{ARTICLE_HTML}</div>
        <div class="sidebar"><h3>Popular</h3><p>{ASIDE_TEXT}</p></div></div>
        <div id="foot">Imprint</div>""",
    "no names": f"<div><ul>{MENU_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Copyright 2020</div>",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Contact</a></table>",
    "long comments": f"""<article>{ARTICLE_HTML}</article><section id="comments"><h2>9 comments</h2>
        {f'<article class="comment"><b>Sam</b><p>{ASIDE_TEXT * 3}</p></article>' * 9}</section>""",
    "clutter inside": f"""<article><h1>New harbour</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">{ASIDE_TEXT}</div>
        <p>{SECOND_PARAGRAPH}<p hidden>Never shown.</p><form><p>Get our letter</p><button>Go</button></form>
        <div class="comments"><p>{ASIDE_TEXT}</p></div><footer>Filed under ports</footer></article>""",
    "wrapped paragraphs": f"""<nav><ul>{MENU_HTML}</ul></nav><div><h1>New harbour</h1>
        <div><p>{FIRST_PARAGRAPH}</p></div><div><p>{SECOND_PARAGRAPH}</p></div></div><footer>{ASIDE_TEXT}</footer>""",
    "line breaks": f"<ul>{MENU_HTML}</ul><div><h1>New harbour</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div>",
    "page form": f"<form><nav><ul>{MENU_HTML}</ul></nav><div id=content>{ARTICLE_HTML}</div></form>",
    "bare": f"""<title>Tab</title><style>p{{}}</style>{ARTICLE_HTML}
        <script>w('<p>no</p>')</script><!-- c -->""",
}


@pytest.fixture(scope="module")
def model():
    return train_extractor()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(model, layout):
    assert extract_main_texts([LAYOUTS[layout]], model) == [
        f"New harbour\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


def test_exact_match_rate_on_held_out_layouts(model):
    pages, texts = zip(*generate_synthetic_pages(400, seed=1))
    assert np.mean(np.array(extract_main_texts(list(pages), model)) == texts) >= 0.9


def test_handles_html_entities_whitespace_and_inline_markup(model):
    page = """<article><h1>Fish &amp;\n chips</h1><p><b>Caf&eacute;</b> <i>au</i>&nbsp;lait&#33;
        <p>un<em>broken</em><br>line<br> <br>next &lt;p&gt;
        <ul><li>one<li><a href=/>two</a> too</ul>"""
    expected = "Fish & chips\nCafé au lait!\nunbroken line\nnext <p>\none\ntwo too"
    assert extract_main_texts([page], model) == [expected]


def test_handles_malformed_long_deeply_nested_and_duplicate_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{MENU_HTML}</ul></nav>", ""),
        (f"<article><p>{FIRST_PARAGRAPH}<![oops]></b></div><a href='", FIRST_PARAGRAPH),
        (
            f"<article><p>{FIRST_PARAGRAPH} &#{'9' * 5000};",
            f"{FIRST_PARAGRAPH} \N{REPLACEMENT CHARACTER}",
        ),
        (
            f"{'<div>' * 3000}<article>{ARTICLE_HTML}",
            f"New harbour\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        ),
        (
            f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}",
            "\n".join([FIRST_PARAGRAPH] * 20_000),
        ),
    ]
    rows = [(page_id, None, page) for page_id, (page, _) in enumerate(cases)] * 2
    pages = add_conflicting_columns(
        create_df(spark, CORPUS_SCHEMAS["pages"], rows), "text"
    )
    result = extract_text(pages, model).orderBy("page_id").collect()
    assert [row.text for row in result] == [text for _, text in cases for _ in range(2)]
    assert extract_text(pages.limit(0), model).collect() == []


def test_learns_site_specific_layout_from_labelled_pages(spark):
    page = (
        f"<article><p>{ASIDE_TEXT}</p></article><aside><p>{FIRST_PARAGRAPH}</p></aside>"
    )
    labelled = create_df(
        spark,
        "html STRING, text STRING",
        [(page, FIRST_PARAGRAPH)] * 30 + [(None, None)],
    )
    assert extract_main_texts(
        [page], train_extractor(labelled, made_up=0, trees=10)
    ) == [FIRST_PARAGRAPH]


def test_decode_tree_finds_highest_scoring_consistent_assignment():
    forest = parse_pages(["<div><p>a<p>b</div><div>c<p>d</div>"])
    assignments = np.array(list(product([False, True], repeat=len(forest.parent))))
    has_child = assignments[:, 1:] @ (
        forest.parent[1:, None] == np.arange(len(forest.parent))
    )
    consistent = ~assignments | assignments[:, forest.parent] & (
        has_child | forest.is_leaf()
    )
    feasible = assignments[consistent.all(axis=1)]
    for logits in np.random.default_rng(3).normal(size=(200, len(forest.parent))):
        assert (
            decode_tree(forest, logits) == feasible[(feasible @ logits).argmax()]
        ).all()
