"""Tests for main-text extraction on synthetic HTML pages."""

import html
import random
import re
from itertools import product

import pytest

from feiralake.llm import queries
from feiralake.llm.main_text import (
    BlockModel,
    extract_main_text,
    fit_block_model,
    main_text,
)
from feiralake.llm.min_cut import minimum_cut
from tests.comparing import assert_rows_equal
from tests.llm.texts import TextGenerator

PROSE = TextGenerator()
BLOCKS = ["A title", PROSE.text(60), "Short.", PROSE.text(35), PROSE.text(50)]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BLOCKS[1:])
ARTICLE_HTML = TITLE + PARAGRAPHS
LINKS = "".join(f'<li><a href="/{n}">{PROSE.text(2)}</a>' for n in range(6))
BOILERPLATE_HTML = f"<p>{PROSE.text(40)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>
        <header>{TITLE}<p>By someone</p></header>{PARAGRAPHS}<footer>{BOILERPLATE_HTML}</footer></article>
        <section id="comments"><article>{BOILERPLATE_HTML * 9}</article></section></main>
        <aside>{BOILERPLATE_HTML}</aside>""",
    "classes": f"""<body class="sidebar"><div class="cookieBanner">{BOILERPLATE_HTML}</div>
        <div class="page has-sidebar"><div class="post tag-ads">{ARTICLE_HTML}</div>
        <div id="side-bar">{BOILERPLATE_HTML}</div></div><div class="comment">{BOILERPLATE_HTML}</div>""",
    "unmarked": f"""<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div>
        <div><div>{BOILERPLATE_HTML}</div><div>{BOILERPLATE_HTML}</div></div><div>All rights reserved.</div>""",
    "tables": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Made by hand</table>",
    "page in a form": f"<form><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div></form><form>{BOILERPLATE_HTML}</form>",
    "advert within": f"<article>{ARTICLE_HTML.replace('</p>', '</p><div class=ad>Buy it now</div>')}",
    "unclosed": f"<title>T</title><article>{ARTICLE_HTML.replace('</p>', '<b><br>')}</article><footer>F",
    "paragraphs as divs": f"<ul>{LINKS}</ul><div>{ARTICLE_HTML.replace('p>', 'div>')}</div>",
    "sections": f"""<main><article>{TITLE}<section><p>{BLOCKS[1]}</section><div><p>{BLOCKS[2]}</div>
        <div><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div></article><div><div>{BOILERPLATE_HTML}</div></div></main>""",
    "body in parts": f"""<div><h1>Site</h1></div><div class="x1">{TITLE}<p>{BLOCKS[1]}</div>
        <div class="x2">{BOILERPLATE_HTML}</div><div class="x1"><p>{"<p>".join(BLOCKS[2:])}</div>""",
    "unread": f"""<article><script>a = "</p>"</script><style>p {{}}</style><!-- {BOILERPLATE_HTML} -->{ARTICLE_HTML}
        <p hidden>{BOILERPLATE_HTML[3:]}<div style="display: none">{BOILERPLATE_HTML}</div><button>Share</button>""",
}


def test_minimum_cut_matches_brute_force_labelling():
    rng = random.Random(0)
    for _ in range(300):
        n_nodes = rng.randint(2, 8)
        unary_scores = [rng.randint(-6, 6) for _ in range(n_nodes)]
        edges = [
            (*rng.sample(range(n_nodes), 2), rng.randint(0, 4))
            for _ in range(n_nodes + 2)
        ]

        def compute_cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(unary_scores, labels)
                if (score > 0) != label
            )
            return unary_cost + sum(
                weight for a, b, weight in edges if labels[a] != labels[b]
            ), sum(labels)

        expected = min(product([False, True], repeat=n_nodes), key=compute_cost)
        assert tuple(minimum_cut(unary_scores, edges)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_prefers_short_article_over_longer_unmarked_comments():
    page = f"<article>{TITLE}<p>Short.</article><div>{f'<div>{BOILERPLATE_HTML}</div>' * 3}</div>"
    assert main_text(page) == "A title\n\nShort."


def test_smoothness_penalty_retains_link_inside_article():
    page = f'<article>{BOILERPLATE_HTML}<p><a href="/">the source</a></p>{BOILERPLATE_HTML}</article>'
    assert "the source" in main_text(page)
    assert "the source" not in main_text(page, BlockModel(adjacency=0, siblings=0))


def test_fitted_classifier_generalizes_to_unseen_layout(spark):
    without_title = "\n\n".join(BLOCKS[1:])
    held_out_page, *training_pages = LAYOUTS.values()
    rows = [(None, None), *((page, without_title) for page in training_pages)]
    model = fit_block_model(spark.createDataFrame(rows, "html string, text string"))
    assert main_text(held_out_page, model) == without_title


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<article><p> caf&eacute; &amp;amp;\n\t<i>cr</i>&#xE8;me<br>1 &lt; 2 </p></article>"
    assert main_text(page) == "café &amp; crème 1 < 2"


def test_handles_empty_malformed_and_large_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav></div></p><![x]>": "",
        "<p>R&D &#" + "9" * 5000 + ";" + "<a " * 50_000: "R&D \ufffd",
        "<div>" * 20_000 + BLOCKS[1]: BLOCKS[1],
        f"<article>{'<p>One more line.' * 20_000}": "\n\n".join(
            ["One more line."] * 20_000
        ),
    }
    pages_df = spark.createDataFrame(
        [(page, 1) for page in cases] * 2, "html string, text int"
    )
    assert_rows_equal(extract_main_text(pages_df), [*cases.items()] * 2)
    assert_rows_equal(extract_main_text(pages_df.limit(0)), [])


def test_extracts_articles_from_sample_pages(spark, marketplace):
    def extract_article(page):
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{marketplace}/pages.parquet").collect()
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in pages
    ]
    assert_rows_equal(queries.page_texts(spark, marketplace), expected)
