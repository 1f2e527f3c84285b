"""Test main-text extraction on held-out pages. All pages are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comanda.llm.web.dom import parse_page
from comanda.llm.web.extraction import (
    decode,
    extract_main_text,
    fit_content_model,
    extract_batch_texts,
)
from comanda.llm.web.features import Forest
from comanda.llm.web.layouts import generate_page, generate_synthetic_pages
from tests.llm.corpus import to_sorted_tuples, get_physical_plan, generate_text

# Placeholders: {a} long article block, {h} short article block, {b} boilerplate text, {m} menu.
LAYOUTS = [
    "<nav>{m}</nav><div class=ad>{b}</div><article><h1>{h}</h1><p><b>{a}<br><p>{a}</p></article>"
    "<footer>{b}</footer>",
    "<header><h1>Site</h1>{m}</header><main><article><h2>{h}</h2><p>{a}<ul><li>{h}<li>{h}</ul>"
    "<aside>{b}</aside><blockquote>{a}</blockquote></article><section id=comments><article><p>{b}"
    "<p>{b}</article><article><p>{b}</article></section></main><footer><p>{b}</footer>",
    "<div id=top>{m}</div><div class=cookie-bar><p>{b}<button>OK</button></div><div id=wrap>"
    "<div class=sidebar><h3>About</h3><p>{b}</div><div class=post><h1>{h}</h1><div>{a}</div>"
    "<div class='ad-slot'>{b}</div><div>{a}</div></div><div class=userComments><div>{b}</div>"
    "<div>{b}</div><form><label>Name<input></label><textarea>{b}</textarea></form></div></div>",
    "<table><tr><td>{m}<td><h1>{h}</h1><p>{a}<p>{a}<p>{a}<td>{m}</table><div class=foot>{b}</div>",
    "<div class=x1>{m}</div><div class=x2><div class=x3><h1>{h}</h1><p>{a}</p><p>{a}</p><p>{h}</p>"
    "<p>{a}</p></div><div class=x4>{m}</div></div><div class=x5>{m} All rights reserved</div>",
    "<form id=page><div class=menu>{m}</div><div id=content><h1>{h}</h1><p>{a}<p>{a}</div></form>",
    "<h1>{h}</h1><p>{a}</p><table><tr><td>{h}<td>{h}</table><pre>{a}</pre>",
    "<article><header><h1>{h}</h1></header><section><p>{a}</section><form><p>{b}<input></form>"
    "<section><h2>{h}</h2><p>{a}</section><footer>{b}</footer></article>",
    "<div role=banner>{b}</div><div role=navigation>{m}</div><div role=main><p>{a}<p>{a}</div>"
    "<div role=complementary><p>{b}</div><div role=contentinfo>{b}</div>",
    "<div class='page with-sidebar'><div class=top-menu>{m}</div><div class=article-body><p>{a}"
    "<p>{h}<p class=ad>{b}<p>{a}</div><div><div class=widget>{m}</div><p class=promo>{b}</div>",
    "<div class=q1>{m}</div><div class=q2><p>{a}<p>{a}<p>{a}<p>{a}<p>{a}</div><div class=q3>"
    "<h3>Replies</h3><div><a>one</a><p>{b}</div><div><a>two</a><p>{b}</div></div><div>(c) x</div>",
    "<div id=topnav>{m}</div><div id=maincontent><h1>{h}</h1><p>{a}<div class=adbox>{b}</div><p>{a}"
    "</div><div id=leftsidebar><p>{b}<p>{b}</div><div id=usercomments><p>{b}<p>{b}<p>{b}</div>",
    "<nav>{m}</nav><main><article><h1>{h}</h1><p>{a}<p><a href=x>{h}</a><p>{a}</article><section>"
    "<h2>Comments</h2><p>{b}<p>{b}</section></main><footer>{b}</footer>",
    "<div class=notice>{b}</div><div class='post header-large comments-open'><h1>{h}</h1><p>{a}"
    "<p>{a}</div><div class=sidebar>{b}</div>",
    "<p>{a}</p>",
    "{a}",
    "<nav>{m}</nav><footer>{b}</footer>",
]
TAG_SOUP = [
    *(
        f"<{slash}{tag}>"
        for tag in "a b br div li p svg table td ul".split()
        for slash in ("", "/")
    ),
    *(
        "<p hidden>",
        "<b hidden>",
        "<script>",
        "</script>",
        "<!--",
        "-->",
        "<",
        "&#",
        "7",
        "x ",
    ),
]


def render_layout(layout: str, rng: random.Random) -> tuple[str, str]:
    article_blocks = []

    class PlaceholderValues(dict):
        def __missing__(self, placeholder: str) -> str:
            if placeholder == "m":
                links = "".join(
                    f"<li><a href=/>{generate_text(rng, 1)}</a>" for _ in range(5)
                )
                return f"<ul>{links}</ul>"
            text = generate_text(
                rng, rng.randint(2, 8) if placeholder == "h" else rng.randint(12, 90)
            )
            article_blocks.extend([text] * (placeholder != "b"))
            return text

    return layout.format_map(PlaceholderValues()), "\n\n".join(article_blocks)


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x1F600; &copy &bogus;",
            ["a &lt; b é😀 © &bogus;"],
        ),
        (
            "<p> one\n\t<b>t</b>wo<br>three </p>tail<hr>end",
            ["one two three", "tail", "end"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->d',
            ["d"],
        ),
        ("<br>one<br>two<br/> <BR><br>three<br>", ["one two", "three"]),
        ("<a title='1 > 0' href=x>in</a> 1 < 2 <3", ["in 1 < 2 <3"]),
        ("<P HIDDEN>no<P>yes<span style='display: none'>no</span>", ["yes"]),
        ("<p>a<svg><path/><text>no</text></svg>b<select><option>no</select>c", ["abc"]),
        ("<b><div>a</b>b</div>c</div></span>d", ["ab", "cd"]),
        ("\ufeff<!DOCTYPE html><?xml?>text<div class='cut", ["text"]),
        ("kept<!-- never closed <p>lost", ["kept"]),
    ],
)
def test_parse_page_extracts_visible_text_blocks(html, blocks):
    assert [text for text in parse_page(html).texts if text] == blocks


def test_parses_character_references_with_any_number_of_digits():
    page = parse_page(
        f"a&#{'9' * 5000};b&#{'0' * 5000}65;&#{'0' * 5000};&#x{'0' * 5000}42;"
    )
    assert page.texts[-1] == "a\ufffdbA\ufffdB"


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TAG_SOUP), max_size=25))
def test_malformed_html_parses_to_valid_tree(fragments):
    page = parse_page("".join(fragments))
    assert all(parent < node for node, parent in enumerate(page.parents) if node)
    assert not any(page.texts[parent] for parent in page.parents)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["<div>", "</div>", "x", "<p>y"]), max_size=7),
    st.randoms(),
)
def test_decode_finds_highest_scoring_valid_mask(fragments, rng):
    forest = Forest.of([parse_page("".join(fragments))])
    scores = np.array([rng.randint(-3, 3) for _ in forest.parents], float)

    def is_valid_mask(mask: np.ndarray) -> bool:
        has_selected_child = forest.over_children(mask.astype(int)) > 0
        return (
            mask <= mask[forest.parents] & (has_selected_child | (forest.chars > 0))
        ).all()

    valid_masks = filter(
        is_valid_mask, map(np.array, product([False, True], repeat=len(scores)))
    )
    decoded_mask = decode(forest, scores)
    assert is_valid_mask(decoded_mask) and scores[decoded_mask].sum() == max(
        scores[mask].sum() for mask in valid_masks
    )


def test_precision_and_recall_on_held_out_generated_pages(model):
    pages, articles = zip(*(generate_page(f"held out {i}") for i in range(400)))
    actual_blocks = [
        set(text.split("\n\n")) for text in extract_batch_texts(pages, model)
    ]
    expected_blocks = [set(text.split("\n\n")) for text in articles]
    true_positives = sum(len(a & b) for a, b in zip(actual_blocks, expected_blocks))
    assert true_positives >= 0.98 * max(
        sum(map(len, actual_blocks)), sum(map(len, expected_blocks))
    )


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_articles_from_handwritten_layouts(model, layout):
    pages, articles = zip(
        *(render_layout(LAYOUTS[layout], random.Random(seed)) for seed in range(40))
    )
    assert (
        sum(a == b for a, b in zip(extract_batch_texts(pages, model), articles)) >= 38
    )


def test_handles_edge_case_long_and_duplicate_pages(spark, model):
    paragraphs = [f"{generate_text(random.Random(n), 30)} {n}" for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<<<" * 50_000 + "<a b='" * 50_000, "<<<" * 50_000),
        (f"<p>{paragraphs[0]}<script>" + "</script " * 500_000, paragraphs[0]),
        ("<div>" * 5000 + f"<p>{paragraphs[0]}", paragraphs[0]),
        (f"<article><p>{'<p>'.join(paragraphs)}</article>", "\n\n".join(paragraphs)),
        *[render_layout(LAYOUTS[0], random.Random(0))] * 2,
    ]
    pages_df = spark.createDataFrame(
        [(html, 7) for html, _ in cases], "html string, text int"
    )
    extracted_df = extract_main_text(pages_df, model)
    assert to_sorted_tuples(extracted_df) == to_sorted_tuples(
        cases
    ) and "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_training_without_text_raises(spark):
    with pytest.raises(ValueError, match="no text"):
        fit_content_model(
            spark.createDataFrame([(None, None)], "html string, text string")
        )
