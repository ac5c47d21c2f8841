"""Tests for main-text extraction on hand-written pages, layouts unseen in training, and the supplied pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.support import evaluate_on_texts, random_text
from vulnlake.llm import jobs
from vulnlake.llm.dom import DomForest
from vulnlake.llm.main_text import MainTextModel, select_optimal_nodes
from vulnlake.llm.page_layouts import generate_pages

A, B, C, NOISE = (
    random_text(seed, num_words)
    for seed, num_words in ((1, 45), (2, 70), (3, 4), (4, 60))
)
LINKS = '<a href="/">Home</a> | <a href="/n">News</a> | <a href="/c">Contact us</a>'
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
# Synthetic pages that all contain the same article: "Title" followed by paragraphs A, B and C.
PAGES = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header><h1>Title</h1></header>{BODY}"
    f"<footer>Filed under news</footer></article><section id=comments><h2>2 replies</h2><article><p>{NOISE}</article>"
    f"<article><p>{NOISE} {NOISE} {NOISE}</article></section></main><aside><p>{NOISE}</aside><footer>{NOISE}</footer>",
    f'<div id="cookieBar"><p>{NOISE}<button>OK</button></div><div class="top-menu">{LINKS}</div><div id="wrap">'
    f'<div class="post"><h1>Title</h1><div class="entry-content"><p>{A}<div class="ad-slot">{NOISE}</div><p>{B}<p>{C}'
    f'</div></div><div class="comment-list"><div class="text">{NOISE} {NOISE} {NOISE}</div></div></div>',
    f"<div class=a1>{LINKS}</div><div class=b2><div class=c3><h1>Title</h1>{BODY}</div><div class=d4><h3>More</h3>"
    f"<ul><li>{LINKS}<li>{LINKS}</ul></div></div><div class=e5><div class=f><b>ann</b><p>{NOISE}</p></div>"
    f"<div class=f><b>bob</b><p>{NOISE}</p></div></div><div class=g6>&copy; Example</div>",
    f"<table><tr><td>{LINKS}<tr><td>{LINKS}<td><h1>Title</h1>{A}<br><br>{B}<br>{C}<tr><td>&copy; 2020</table>",
    f'<BODY class="has-sidebar"><FORM id=page><DIV role=navigation>{LINKS}</DIV><DIV role=main><H1>Title</H1>{BODY}'
    f'<p style="display: none">{NOISE}</p></DIV><DIV role=contentinfo>{NOISE}</DIV></FORM>',
    f"<title>Site</title><script>if (a<b) x='</p>{NOISE}'</script><!-- <p>{NOISE} --><h1 title='a>b'>Title</h1>{BODY}",
    f"<article><h1>Title</h1><section><p>{A}</p></section><form><label>Your mail</label><p>{NOISE}</form><section>"
    f'<blockquote><p>{B}</blockquote><ul><li>{C}</ul></section><div class="share">{LINKS}</div></article>',
]


@pytest.fixture(scope="module")
def model(spark):
    return MainTextModel.fit(generate_pages(spark))


def test_extracts_article_regardless_of_markup(spark, model):
    assert evaluate_on_texts(spark, PAGES, model.extract) == [
        f"Title\n{A}\n{B}\n{C}"
    ] * len(PAGES)


def test_handles_edge_case_pages(spark, model):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{A}</footer>": "",
        A: A,
        "<article><p>1 < 2 &amp;&#x20AC; &lt;b&gt;\n\t un<b>bro</b>ken&nbsp;<i hidden>no</i>!<p": (
            "1 < 2 &€ <b> unbroken\xa0!"
        ),
        "<article>" + f"<p>{C}" * 20_000: "\n".join([C] * 20_000),
        "<div>" * 20_000 + BODY: f"{A}\n{B}\n{C}",
    }
    assert evaluate_on_texts(spark, list(cases), model.extract) == list(cases.values())


def test_generalizes_to_unseen_layouts(spark, model):
    pages = [
        row.html for row in generate_pages(spark, 300, first_seed=1_000_000).collect()
    ]
    forests = [DomForest.of([page]) for page in pages]
    expected = [
        b"\n".join(text for node, text in f.texts.items() if f.marks[node]).decode()
        for f in forests
    ]
    actual = evaluate_on_texts(
        spark, [re.sub(' data-main="."', "", page) for page in pages], model.extract
    )
    assert (
        np.mean(
            [text == expected_text for text, expected_text in zip(actual, expected)]
        )
        >= 0.9
    )


def test_node_selection_is_optimal_under_parent_constraint():
    parents = np.array([-1, 0, 1, 1, 0, 4, 5, -1])
    candidates = [np.array(mask) for mask in product([False, True], repeat=8)]
    candidates = [
        mask for mask in candidates if (mask <= (mask[parents] | (parents < 0))).all()
    ]
    for margins in np.random.default_rng(0).normal(size=(100, 8)):
        assert (
            select_optimal_nodes(parents, margins) == max(candidates, key=margins.dot)
        ).all()


def test_extracts_articles_from_supplied_pages(supplied):
    actual = {
        row["page_id"]: (row["text"], row["n_chars"])
        for row in supplied.rows(jobs.page_main_text)
    }
    for page in supplied.table("pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        article = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert actual[page["page_id"]] == (article, len(article))
