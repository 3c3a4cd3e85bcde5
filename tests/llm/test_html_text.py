"""Test that HTML extraction returns the full article text without the surrounding boilerplate."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.corpus import read_corpus
from orderlake.llm.html_text import (
    find_best_region,
    extract_text,
    fit_weights,
    label_by_markup,
    main_text,
)
from orderlake.llm.html_tokens import LINK_WORDS, SIDE_WORDS, WORDS
from orderlake.schemas import BIGINT, STRING, columns
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.layouts import generate_random_page
from tests.llm.texts import PAGES_SCHEMA, generate_text

ARTICLE_TEXT = generate_text("story", 40)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Some link</a></li>" * 8 + "</ul>"


@pytest.fixture(scope="module")
def weights(spark, small_dir):
    return fit_weights(label_by_markup(read_corpus(spark, small_dir, "pages")))


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=20))
def test_best_region_is_maximum_subarray(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_best_region(scores)]) == max(sums)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><h1>A</h1><p>un<b>us</b>able<br>b &amp;&#32;\n c &lt;p&gt;</article>",
            "A unusable b & c <p>",
        ),
        (
            "<ARTICLE><p title='a > b'>1 < 2<script>x = '</article>'</script><!-- <p>c --></ARTICLE>",
            "1 < 2",
        ),
        (
            "<article><p>a</p><div class='ad-slot'><div>buy</div>now</div><aside>x</aside><p>b</p></article>",
            "a b",
        ),
        (
            "<article><p class=notice>x<p>a<form><input>x</form><table><tr><td>b<td>c</table></article>",
            "a b c",
        ),
        (
            f"<article><p>a</p></article><section id=comments><article><p>{ARTICLE_TEXT}</p></article></section>",
            "a",
        ),
        (
            f"<header>x</header><div class='has-sidebar'><p>{ARTICLE_TEXT}</p></div><footer>{ARTICLE_TEXT} x</footer>",
            ARTICLE_TEXT,
        ),
        (
            f"<div>Home</div><div><div><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p></div></div><div>Legal</div>",
            f"{ARTICLE_TEXT} {ARTICLE_TEXT}",
        ),
        (
            f"<form><nav>{NAV_LINKS_HTML}</nav><main><p>{ARTICLE_TEXT}</p><p hidden>x</p></main></form>",
            ARTICLE_TEXT,
        ),
        (
            "<div class='post-content comments-open'><p>a</p></div><div class='comment-body'>b c</div>",
            "a",
        ),
        ("<title>x</title><article><p>cut off <a href='", "cut off"),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
    ],
)
def test_extracts_expected_text_from_sample_pages(weights, page, text):
    assert main_text(page, weights) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div><p>{a}</p><div class=ad>buy</div><p>{b}</p></div>",
        "<main><p>{a}</p><div><img src=x></div><p>{b}</p></main>",
        "<div><div>{a}</div><div>{b}</div></div><div id=x>{short}</div>",
        "<div><p>{short}</p></div><div><p>{a}</p><p>{b}</p></div><div><div><p>{short}</p></div></div>",
        "<table><tr><td>{short}</td><td>{a}<br>{b}</td></tr><tr><td>{short}</td></tr></table>",
        "<div><p>{a}</p><table><tr><th>{b}</th></tr></table></div><div>{short}</div>",
        "<article><p>{a}</p>" + NAV_LINKS_HTML + "<p>{b}</p></article>",
        "</article><article><p>{a}</p><p>{b}</p></article><div><p>{long}</p></div>",
        "<div><h1>{a}</h1><div><p>{b}</p></div></div><div><p>{long}</p></div>",
        "<div><h1>Site</h1><p>Motto</p></div><div><p>{a}</p><p>{b}</p></div>",
    ],
)
def test_extracts_main_text_when_boilerplate_has_no_semantic_markup(weights, layout):
    texts = {
        name: generate_text(name, n_words)
        for name, n_words in {"a": 60, "b": 40, "short": 25, "long": 400}.items()
    }
    assert main_text(layout.format(**texts), weights) == "{a} {b}".format(**texts)


def test_generalizes_to_unseen_pages_in_varied_layouts(spark, weights):
    train_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(seed, "u", generate_random_page(seed)[0]) for seed in range(400)],
    )
    holdout_pages = [generate_random_page(seed) for seed in range(400, 1_000)]
    for fitted_weights in (weights, fit_weights(label_by_markup(train_df))):
        assert sum(
            main_text(page, fitted_weights) == text for page, text in holdout_pages
        ) >= 0.97 * len(holdout_pages)


def test_markup_label_offsets_are_in_code_points(spark):
    pages = [
        "\N{GRINNING FACE}" * 30 + "<article>a</article>b",
        "<article></article>" * 2,
        "<article>cut off",
        "none",
    ]
    ((page, start, end),) = collect_tuples(
        label_by_markup(
            create_df(spark, PAGES_SCHEMA, [(0, "u", page) for page in pages])
        )
    )
    assert page[start:end] == "article>a"


def test_learns_content_boundary_tags_from_labelled_pages(spark, weights):
    prefix = f"<div>{NAV_LINKS_HTML}</div><hr>"
    content = f"<p>{ARTICLE_TEXT}</p><div><div>The very end.</div></div>"
    page = f"{prefix}{content}<hr><p>All rights are reserved by us.</p>"
    schema = columns(html=STRING, content_start=BIGINT, content_end=BIGINT)
    fitted_weights = fit_weights(
        create_df(spark, schema, [(page, len(prefix), len(prefix + content))] * 20)
    )
    assert (
        main_text(page, fitted_weights)
        == f"{ARTICLE_TEXT} The very end."
        != main_text(page, weights)
    )
    assert all(
        (weight > 0) == (kind in (WORDS, LINK_WORDS, SIDE_WORDS))
        for kind, weight in fitted_weights.items()
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>x",
                "</",
                "<p",
                "<nav>",
                "</p>",
                "<main>",
                "<a ",
                "='",
                "&#",
                "9" * 5_000,
            ]
        )
    )
)
def test_returns_string_for_arbitrary_markup(weights, fragments):
    assert isinstance(main_text("".join(fragments), weights), str)


def test_page_texts_match_article_elements(spark, medium_dir):
    expected = []
    for page_id, url, page in collect_tuples(read_corpus(spark, medium_dir, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(collect_tuples(queries.page_texts(spark, medium_dir)), expected)


def test_edge_case_rows(spark, with_clashes):
    long_page = "<article>" + "<div><p>é\N{GRINNING FACE}" * 100_000 + "</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "plain"),
        *[(3, "u", "<p>a")] * 2,
        (4, "u", long_page),
    ]
    pages = with_clashes(create_df(spark, PAGES_SCHEMA, rows))
    actual = collect_tuples(
        extract_text(pages, fit_weights(label_by_markup(pages))), "page_id", "n_chars"
    )
    assert_same_rows(actual, [(1, 0), (2, 0), (None, 5), (3, 1), (3, 1), (4, 299_999)])


def test_empty_tables(spark):
    pages = create_df(spark, PAGES_SCHEMA, [])
    priors = fit_weights(label_by_markup(pages))
    assert extract_text(pages, priors).collect() == []
    assert main_text(f"<p>{ARTICLE_TEXT}</p>", priors) == ARTICLE_TEXT
