"""Test the CRF against brute-force enumeration, and text extraction on unseen hand-written pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from linkwalk.llm import queries
from linkwalk.llm.html.blocks import extract_leaf_blocks
from linkwalk.llm.html.crf import ChainModel, pair_marginals
from linkwalk.llm.html.extraction import main_text, train_extractor
from tests import brute_force as plain
from tests.compare import assert_rows
from tests.llm.corpus import table

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower meadows lay under a sheet of brown water."
SECOND_PARAGRAPH = "Farmers moved their herds uphill while the council argued about who should mend the old dyke."
READER_COMMENT = "I have lived here for thirty years and never seen anything like it, what a sorry mess this is."
ARTICLE_HTML = f"<h1>Flood in the valley</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>Nobody was hurt.</p>"
NAV_LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a>'
LAYOUTS = {
    "semantic": f"<header><h1>Valley Post</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>'
    f"<aside><p>{READER_COMMENT}</p></aside><footer><p>&copy; Valley Post</p></footer>",
    "named": f'<div class="cookieNotice">{READER_COMMENT}</div><div id="topMenu">{NAV_LINKS}</div><div class="wrap">'
    f'<div class="post-body">{ARTICLE_HTML}</div><div class="user-comments"><p>{READER_COMMENT}</p><p>{READER_COMMENT * 3}</p></div>'
    f'<div class="right-sidebar"><p>{READER_COMMENT}</p></div></div><div class="page-footer">Valley Post</div>',
    "opaque": f'<div class="x1">{NAV_LINKS}</div><div class="x2">{ARTICLE_HTML}</div>'
    f'<div class="x3"><ul><li>{NAV_LINKS}</ul></div><div class="x4">Copyright Valley Post</div>',
    "table": f"<table><tr><td>{NAV_LINKS}<tr><td><ul><li>{NAV_LINKS}</ul><td>{ARTICLE_HTML}<tr><td>&copy; Post</table>",
    "insets": f"<article><header><h1>Flood in the valley</h1></header><p>{FIRST_PARAGRAPH}"
    '<div class="ad">Buy boots today.</div>'
    f"<p>{SECOND_PARAGRAPH}<form><label>Your address</label><input><button>Send</button></form><p>Nobody was hurt."
    f'<div class="comments"><p>{READER_COMMENT}</div></article>',
    "main only": f"<nav>{NAV_LINKS}</nav><main>{ARTICLE_HTML}</main><footer>{READER_COMMENT}</footer>",
    "wrapped in a form": f'<form id="page"><div id="nav">{NAV_LINKS}</div><div id="content">{ARTICLE_HTML}</div></form>',
    "misleading wrapper": f'<div class="has-sidebar"><article>{ARTICLE_HTML}</article><aside>{READER_COMMENT}</aside></div>',
    "bare": ARTICLE_HTML,
    "teasers": f'<article>{ARTICLE_HTML}<div class="xy-related-posts"><h3>More</h3><p>{NAV_LINKS}</div></article>',
    "anchored heading": f"<nav>{NAV_LINKS}</nav><main>{ARTICLE_HTML.replace('<h1', '<h1 id=cookie-dough')}</main>",
    **{
        f"class {names}": f'<nav>{NAV_LINKS}</nav><{tag} class="{names}">{ARTICLE_HTML}</{tag}><footer>{READER_COMMENT}'
        for tag, names in [
            ("article", "post tag-cookies"),
            ("div", "entry category-social-policy"),
        ]
    },
    **{
        f"sections {first} and {second}": f"<article><h1>Flood in the valley</h1><p>{FIRST_PARAGRAPH}</p>"
        f"<section {first}><p>{SECOND_PARAGRAPH}</p></section>"
        f"<section {second}><p>Nobody was hurt.</p></section></article>"
        for first, second in [
            ('id="discussion"', 'id="related-work"'),
            ('id="immune-response"', 'class="cookie-recipe"'),
            ('id="menu"', 'id="modal-verbs"'),
        ]
    },
    **{
        f"inline {name}": f"<article>{ARTICLE_HTML.replace(marker, boilerplate + marker)}</article>"
        for name, marker, boilerplate in [
            ("advert", "<p>Nobody", '<ins class="adsbygoogle">Buy boots today.</ins>'),
            (
                "advert slot",
                "<p>Nobody",
                '<div id="div-xyz-ad-12">Buy boots today.</div>',
            ),
            (
                "advert in a paragraph",
                "Nobody",
                f'<span class="advert">{READER_COMMENT}</span>',
            ),
            (
                "sharing",
                "<p>Nobody",
                '<span class="share-buttons"><b>Tell</b> your friends</span>',
            ),
        ]
    },
}


@pytest.fixture(scope="module")
def model(spark, supplied):
    return train_extractor(queries.read_table(spark, supplied, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert (
        main_text(LAYOUTS[layout], model)
        == f"Flood in the valley {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Nobody was hurt."
    )


def test_boilerplate_only_page_is_empty_and_large_article_is_not_truncated(model):
    template = f'<nav>{NAV_LINKS}</nav><div class="ad">{READER_COMMENT}</div><article>{{}}</article><footer>{READER_COMMENT}</footer>'
    assert main_text(template.format(""), model) == ""
    assert main_text(
        template.format(f"<p><b>{FIRST_PARAGRAPH}" * 20_000), model
    ) == " ".join([FIRST_PARAGRAPH] * 20_000)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d&amp;amp;&#233;&#x41;<p>e", ["ab c d&amp;éA", "e"]),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- c -->a<div>b</div>c',
            list("abc"),
        ),
        ('<p hidden>x<p>a<span style="display: none">y</span>b</i></div>', ["ab"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>1 < 2", ["a", "b", "c", "1 < 2"]),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";<![odd", ["deep �"]),
    ],
    ids=range(5),
)
def test_extracts_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_learns_site_specific_classes_from_sparse_manual_labels(spark):
    template = f'<div class="zork"{{}}><p>{FIRST_PARAGRAPH}</p></div><div class="quux"><p>{READER_COMMENT * 2}</p></div>{{}}'
    labelled_rows = [
        (n, None, template.format(' data-label="main"', f"<!-- {n} -->"))
        for n in range(30)
    ]
    unlabelled_df = spark.range(50_000).selectExpr(
        "id", "null", "concat('<p>', id, '</p>')"
    )
    extractor = train_extractor(
        table(spark, "pages", labelled_rows).union(unlabelled_df), n_layouts=50
    )
    assert main_text(template.format("", ""), extractor) == FIRST_PARAGRAPH


def test_extracts_articles_from_supplied_pages(spark, supplied):
    expected = []
    for page_id, url, page in plain.table(supplied, "pages"):
        text = " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, supplied), expected)


def test_handles_null_empty_and_duplicate_pages(spark, corpus, corpus_folder):
    assert_rows(
        queries.page_texts(spark, corpus_folder),
        [(*row[:2], "", 0) for row in corpus["pages"]],
    )


def test_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        emissions = rng.normal(size=6)
        transitions = rng.normal(size=(3, 2, 2))
        relations = rng.integers(0, 3, 6)
        potentials = transitions[relations] + emissions[:, None, None] * [0, 1]
        scores = {
            y: potentials[range(6), (0, *y[:-1]), y].sum()
            for y in product((0, 1), repeat=6)
        }
        model = ChainModel(
            dict(zip("abcdef", emissions.tolist(), strict=True)), transitions.tolist()
        )
        assert tuple(model.decode("abcdef", relations)) == max(scores, key=scores.get)
        expected = np.zeros((6, 2, 2))
        for labels, score in scores.items():
            expected[range(6), (0, *labels[:-1]), labels] += np.exp(score)
        assert pair_marginals(potentials[None], np.array([0]))[0] == pytest.approx(
            expected / expected[0].sum()
        )
