"""Test HTML parsing, the BiLSTM and main text extraction from unseen layouts. All pages are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from affinity.llm import lstm
from affinity.llm.corpus import Corpus
from affinity.llm.extraction import fit_labeller, extract_main_texts, with_main_text
from affinity.llm.html_blocks import ROLE_BITS, parse_blocks
from affinity.llm.jobs import extract_main_text
from tests.llm.samples import assert_columns_preserved, stored, with_conflicting_columns

TITLE = "River levels fall after a dry spring"
FIRST_PARAGRAPH = (
    "The river stood lower this May than in any year since records began, and the ferry that links the two halves of "
    "the town has been tied up for a fortnight while engineers wait for rain."
)
SECOND_PARAGRAPH = (
    "Farmers upstream say that they have already given up on a second cut of hay, although the water board insists "
    "that the reservoirs still hold enough to last until the end of the autumn."
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = "<ul><li><a href='/'>Front page</a><li><a href='/w'>Weather</a><li><a href='/s'>Sport</a></ul>"
COMMENT_HTML = "<p>I have lived by this river for forty years and never once seen the old bridge piers stand dry.</p>"
LAYOUTS = {
    "landmarks": f"""<header><h1>The Courier</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <aside><h2>Elsewhere</h2>{COMMENT_HTML}</aside></main><footer><p>Printed in town.</p></footer>""",
    "classes": f"""<div id="topNav">{MENU_HTML}</div><div class="cookie-banner"><p>This site stores cookies.</p></div>
        <div class="entry-content">{ARTICLE_HTML}</div><div class="sidebar">{COMMENT_HTML}</div><div id="footer">Imprint</div>""",
    "intrusions": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Boats for sale</div>
        <p>{SECOND_PARAGRAPH}</p><section id="comments"><h2>Readers write</h2><article>{COMMENT_HTML}</article>
        <form><label>Your name</label><textarea>Type here</textarea><button>Send</button></form></section></article>""",
    "nameless": f"""<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><a href="/p">Privacy</a> | <a href="/t">Terms</a></div>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return fit_labeller(Corpus(spark, small_dir).pages)


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e<p>&lt;f&gt; &amp;amp; &#233;&#x1F600;&nbsp;",
            ["a bc d e", "<f> &amp; é😀"],
        ),
        (
            "<title>t</title><SCRIPT>x='</p>'</SCRIPT ><style>p{}</style><!-- <p>c</p> -->a<hr>b",
            ["a", "b"],
        ),
        ("<div title='a>b' lang=it's>1 < 2</i></p>rest<a href=", ["1 < 2", "rest"]),
        (
            "<?xml?><!DOCTYPE html><svg/><svg><text>x</text></svg>a<select>b<script>never closed",
            ["ab"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>d<!-- never closed",
            ["a", "b", "c", "d"],
        ),
        pytest.param(
            f"&#xD800;&#{'9' * 5000};", ["\ufffd\ufffd"], id="impossible characters"
        ),
    ],
)
def test_parses_text_blocks(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


def test_block_paths_handle_unclosed_tags():
    article_block, footer_block = parse_blocks(
        "<article><p><b>one <a>link</article><div class='siteFooter'>two"
    )
    assert article_block.path & ROLE_BITS["article"] and article_block.link_share == 0.5
    assert (
        footer_block.path & sum(ROLE_BITS.values()) == ROLE_BITS["footer"]
        and footer_block.link_share == 0
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = lstm.BiLstm(
        *(weights.astype(np.float64) * 2 for weights in lstm.BiLstm.random(4, 3, rng))
    )
    features = rng.normal(size=(9, 4))
    lengths = np.array([3, 0, 5, 1])
    labels = rng.random(9) < 0.5

    def loss_at(weights, index, value):
        weights[index] = value
        logits = model.logits(features, lengths)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for weights, gradients in zip(model, model.gradient(features, lengths, labels)):
        for index, value in np.ndenumerate(weights.copy()):
            loss_delta = loss_at(weights, index, value + 1e-6) - loss_at(
                weights, index, value
            )
            assert gradients[index] == pytest.approx(loss_delta / 1e-6, abs=1e-5)


def test_learns_long_range_dependencies_in_both_directions():
    rng = np.random.default_rng(0)
    sequences = [
        np.float32(rng.random((rng.integers(5, 25), 2)) < 0.1) for _ in range(600)
    ]
    labels = [
        (sequence[:, 0].cumsum() > 0) & (sequence[::-1, 1].cumsum()[::-1] > 0)
        for sequence in sequences
    ]
    model = lstm.train(sequences[:500], labels[:500], width=8, steps=250)
    logits = model.logits(
        np.vstack(sequences[500:]),
        np.array([len(sequence) for sequence in sequences[500:]]),
    )
    assert ((logits > 0) == np.concatenate(labels[500:])).mean() > 0.98


@pytest.mark.parametrize("layout", LAYOUTS)
def test_unseen_layouts(labeller, layout):
    assert extract_main_texts([f"<html><body>{LAYOUTS[layout]}"], labeller) == [
        f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ]


def test_edge_case_rows(spark, labeller):
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU_HTML}</nav>", ""),
        (4, "<div>" * 20_000 + "<a " * 20_000, ""),
        *[
            (
                None,
                "<article><p>Short 😀 &amp; sweet.</p></article>",
                "Short 😀 & sweet.",
            )
        ]
        * 2,
        (
            5,
            f"<article>{f'<p>{FIRST_PARAGRAPH}' * 5000}</article><footer>Imprint</footer>",
            "\n\n".join([FIRST_PARAGRAPH] * 5000),
        ),
    ]
    pages_df = spark.createDataFrame(
        [(*row[:2], "theirs") for row in rows], "page_id long, html string, text string"
    )
    extracted_df = with_main_text(with_conflicting_columns(pages_df), labeller)
    actual = extracted_df.select("page_id", "text", "n_chars").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, text, len(text)) for page_id, _, text in rows
    )
    assert_columns_preserved(extracted_df, ["text", "n_chars"])


def test_empty_table(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert (
        with_main_text(pages_df, fit_labeller(pages_df, composed_pages=5)).collect()
        == []
    )


def test_job_extracts_articles_from_unseen_pages(spark, large_dir):
    def extract_article(page):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )

    actual = {
        row.page_id: row.text for row in extract_main_text(spark, large_dir).collect()
    }
    assert actual == {
        row["page_id"]: extract_article(row["html"])
        for row in stored(large_dir, "pages")
    }
