"""Test main-text extraction on pages with known article text. All pages, comments and adverts are synthetic."""

import html
import random
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from marketloom.llm import block_features, queries
from marketloom.llm.html_extraction import (
    BlockClassifier,
    extract_pages,
    train_block_classifier,
)
from marketloom.llm.min_cut import source_side
from tests.builders import make_df
from tests.compare import sample_data
from tests.llm.corpora import make_text, count_by

PAGES_SCHEMA = "page_id bigint, url string, html string"
ROLES = (
    "top",
    "menu",
    "notice",
    "article",
    "advert",
    "side",
    "comments",
    "comment",
    "foot",
)
# Opening tags for each markup style, one per page section in ROLES order.
STYLES = {
    "semantic": (
        "header",
        "nav",
        "dialog",
        "article",
        "aside",
        "aside",
        "section id=comments",
        "article",
        "footer",
    ),
    "classes": [
        f"div class='{name}'"
        for name in "masthead mainNav cookie-bar entry ad rail replies x foot".split()
    ],
    "bare": ["div"] * len(ROLES),
    "opaque": [f"div class=c{number}" for number in range(len(ROLES))],
}
main_text = BlockClassifier().main_text


def make_synthetic_page(style: str, seed: int) -> tuple[str, list[str]]:
    rng = random.Random(seed)
    tags = dict(zip(ROLES, STYLES[style]))

    def render_section(role, inner_html):
        return f"<{tags[role]}>{inner_html}</{tags[role].split()[0]}>\n"

    def random_text(min_words, max_words):
        return make_text(rng.randint(min_words, max_words), rng.getrandbits(30))

    def render_links(n_links, max_words):
        return (
            "<ul>"
            + "".join(
                f"<li><a href='/{n}'>{random_text(1, max_words)}</a>"
                for n in range(n_links)
            )
            + "</ul>"
        )

    block_tags = [
        "h1",
        "p",
        *rng.choices(["p", "p", "p", "h2", "blockquote"], k=rng.randint(0, 8)),
        "p",
    ]
    lines = [
        random_text(2, 7) if tag[0] == "h" else random_text(15, 90) + "."
        for tag in block_tags
    ]
    body = [
        f"<{tag}>{line.replace(' ka ', ' <a href=#>ka</a> ')}</{tag}>"
        for tag, line in zip(block_tags, lines)
    ]
    body.insert(2, render_section("advert", f"<a href='/buy'>{random_text(4, 12)}</a>"))
    comments = "".join(
        render_section(
            "comment", f"<h4>{random_text(1, 2)}</h4><p>{random_text(5, 60)}.</p>"
        )
        for _ in range(rng.randint(0, 12))
    )
    header = (
        render_section("top", random_text(1, 3))
        + render_section("menu", render_links(6, 2))
        + render_section("notice", f"We use cookies. {random_text(5, 20)}.")
    )
    sidebar = render_section(
        "side",
        f"<h3>{random_text(1, 2)}</h3>{render_links(5, 8)}<p>{random_text(5, 25)}.</p>",
    )
    content = render_section("article", "".join(body)) + render_section(
        "comments", comments
    )
    return (
        f"<html><body>{header}<div><div>{content}</div>{sidebar}</div>{render_section('foot', f'&copy; {random_text(3, 9)}')}",
        lines,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(st.tuples(*[st.integers(0, 6)] * 3), max_size=14),
)
def test_min_cut_minimizes_cost_then_source_side_size(node_scores, edges):
    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    assert tuple(source_side(node_scores, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


def test_neighbor_smoothing_keeps_block_rejected_by_classifier(monkeypatch):
    page = f"<div><p>{make_text(40, 1)}</p><p><a href=x>The study</a></p><p>{make_text(40, 2)}</p></div>"
    assert "The study" in main_text(page)
    monkeypatch.setattr(block_features, "NEIGHBOR_BOND", 0)
    assert "The study" not in main_text(page)


@pytest.fixture(scope="module")
def trained(spark):
    pages = make_df(
        PAGES_SCHEMA,
        [
            (seed, None, make_synthetic_page("semantic", seed)[0])
            for seed in range(1000, 1100)
        ],
    )
    return train_block_classifier(pages)


@pytest.mark.parametrize("style", STYLES)
def test_classifier_trained_on_semantic_markup_generalizes_to_all_styles(
    trained, style
):
    assert trained != BlockClassifier()
    pages = [make_synthetic_page(style, seed) for seed in range(200)]
    assert (
        sum(trained.main_text(page) == "\n".join(lines) for page, lines in pages) >= 190
    )


def test_ground_truth_can_override_prior(spark):
    rows = []
    for seed in range(30):
        lines = [make_text(40, seed), *(make_text(5, 100 * seed + i) for i in range(4))]
        items = "".join(f"<li><a href=x>{line}</a>" for line in lines[1:])
        rows.append(
            (
                seed,
                None,
                f"<nav><a href=x>Home</a></nav><div><p>{lines[0]}<ul>{items}",
                "\n".join(lines),
            )
        )
    (*_, page, expected), train_df = rows[0], make_df(
        f"{PAGES_SCHEMA}, truth string", rows[1:]
    )
    assert main_text(page) != expected
    assert (
        train_block_classifier(train_df, col("truth"), prior_strength=0.001).main_text(
            page
        )
        == expected
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        ("Just text, 1 < 2.", "Just text, 1 < 2."),
        (
            "<P>a&amp;b &lt;i&gt;&#233;&#x20AC;&nbsp;\n\t c&bogus;<BR>d</P>",
            "a&b <i>é€ c&bogus; d",
        ),
        ("<div>one<br>\n<br>two<hr>three</div>", "one\ntwo\nthree"),
        (
            "<article><p><b>un<i>clo</b>sed<p title='a>b'>next</i></span></article>",
            "unclosed\nnext",
        ),
        (
            "<title>T</title><script>x='</p><p>y'</script><style>p{}</style><!-- <p>z --><p>kept<![if x]>",
            "kept",
        ),
        (
            "<p>seen<span hidden>no</span><p style='DISPLAY: none'>no<p>too<svg/>!<button>Buy</button>",
            "seen\ntoo!",
        ),
        (
            "<main><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></main>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Text.",
            "Title\nText.",
        ),
        (
            f"<form><div class=has-sidebar><h1>Title</h1><p>{'word ' * 50}",
            "Title\n" + " ".join(["word"] * 50),
        ),
        (
            f"<div><p>{make_text(80, 1)}</div><article><h1>Brief</h1><p>Done.</article>",
            "Brief\nDone.",
        ),
        (
            "<nav>Home</nav><form>Name <input></form><footer>All that there is.</footer>",
            "",
        ),
        ("<p>cut <a href='x", "cut"),
    ],
    ids=range(12),
)
def test_handles_markup_edge_cases(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x</i>", "<a b='", "<!--", "<", "<li><a href=x>y</a>z", "&#1", "9"],
)
def test_parses_pathological_pages_in_linear_time(piece):
    assert main_text(
        f"<article><p>{make_text(30, 1)}</p>&#" + piece * 30_000
    ).startswith(make_text(30, 1))


def test_extracts_only_article_text_from_sample_pages(spark):
    def extract_article(page):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    data_dir = sample_data("sf0.1")
    pages = [
        (*row.values(),)
        for row in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    ]
    expected = Counter(
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    )
    assert count_by(queries.main_text_report(spark, data_dir)) == expected


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(make_text(20, seed) for seed in range(10_000))
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", "<p>😀")] * 2,
        (3, "u", long_text.replace("\n", "<p>")),
    ]
    pages = make_df(PAGES_SCHEMA, rows).withColumns(
        {name: lit(name) for name in ("text", "n_chars", "features", "count")}
    )
    expected = {
        (1, None, "", 0): 1,
        (2, "u", "", 0): 1,
        (None, "u", "😀", 1): 2,
        (3, "u", long_text, len(long_text)): 1,
    }
    assert count_by(extract_pages(pages, train_block_classifier(pages))) == expected
    assert (
        extract_pages(pages.limit(0), train_block_classifier(pages.limit(0))).collect()
        == []
    )
