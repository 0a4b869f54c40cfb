"""Tests for leaf block parsing, the BiLSTM labeller, and main text extraction on unseen pages."""

import html
import re

import numpy as np
import pandas as pd
import pytest

from farelens.llm.bilstm import Batch, BiLstm
from farelens.llm.html_blocks import extract_leaf_blocks, markup_labels
from farelens.llm.html_extraction import extract_main_text, fit_block_labeller
from farelens.llm.queries import main_texts
from farelens.llm.tables import read_table
from tests.llm.corpus import TextGenerator
from tests.support import dense
from tests.support.compare import assert_same_rows

# Synthetic page layout that does not appear in the sample tables.
NEWS_PAGE = """<html><body class="has-sidebar">
<div id="cookieBar"><p>This site stores cookies.</p></div>
<div class="site-header"><a href="/">Daily</a>
  <ul class="menu"><li><a>News</a><li><a>Sport</a></ul></div>
<div class="wrap"><div class="story-body"><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div>
  <div id="comments"><h3>2 comments</h3>
    <div><div>ann</div><p>{4}</p></div><div><div>bo</div><p>{5}</p></div></div>
  <div class="sidebar"><h3>Popular</h3><ul><li><a>{6}</a></li></ul></div></div>
<div class="footer">&copy; Daily | <a>Contact</a></div></body></html>"""


@pytest.fixture(scope="module")
def labeller(spark, datasets):
    return fit_block_labeller(read_table(spark, datasets["small"], "pages"))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a &amp;  b&#233;\n<b>c</b>d<p>e<br>f", ["a & bé cd", "e", "f"]),
        (
            '<script>x = "</p>";</script><style>p {}</style><!-- <p>no --><title>t</title>y',
            ["y"],
        ),
        (
            "<p>one<script>two</script> three</p></div></p><div hidden>no</div>",
            ["one three"],
        ),
        ("<![if x]>a < b<![strange[ c ]]>", ["a < b"]),
        ("<P title='a>b' STYLE=\"display: none\">no</P><svg/>yes<!-- open", ["yes"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        (
            "<p>a <span class=ad>b <span>c</span> d</span> e<i hidden>f</i>",
            ["c", "b d", "a e"],
        ),
        ("<p>a<ins class=ad>b<p>c <img class=ad>d", ["b", "a", "c d"]),
        ("<pre><i class=comment>a</i>b", ["ab"]),
    ],
)
def test_extracts_leaf_block_text(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@pytest.mark.parametrize(
    "junk", ["<a ", "<!--", '<p a="', "</", "<script>", '<a b=">" ']
)
def test_unclosed_markup_is_parsed_in_linear_time(junk):
    page = f"<p>kept &#{'0' * 5000}65; &#{'9' * 5000};{junk * 200_000}"
    assert [block.text for block in extract_leaf_blocks(page)] == ["kept A \ufffd"]


def test_random_tag_nesting_does_not_drop_or_duplicate_words():
    tags = "p /p span /span /a div /div li br h3 /h3 td tr b main /main".split()
    tags += ["span class=ad", "a class=share", "ins class=ad/", 'span class="ad"/']
    text_gen = TextGenerator(0)
    for i in range(5000):
        words = text_gen.words(i % 12)
        page = "".join(
            f" {word} <{text_gen.choice(tags)}><{text_gen.choice(tags)}>"
            for word in words
        )
        assert sorted(
            " ".join(block.text for block in extract_leaf_blocks(page)).split()
        ) == sorted(words)


def test_markup_labels_are_set_only_where_markup_is_informative():
    page = (
        "<form><nav>a</nav><article><header><h1>b</h1>c</header><p>d<div class=ad>e</div>"
        "</article></form><p>f</p>"
    )
    assert markup_labels(extract_leaf_blocks(page)) == [0, 1, 0, 1, 0, 0]
    assert np.isnan(
        markup_labels(extract_leaf_blocks("<nav>a</nav><p>b</p>"))
    ).tolist() == [False, True]


@pytest.mark.parametrize(
    "rest, labels",
    [
        ("<h3>3 Comments</h3><p>b", [0, 0]),
        ("<div><h2>Kommentare</h2><p>b</div><p>c", [0, 0, 1]),
        ("<h2>Comments</h2><p>b", [1, 1]),
        ("<div><h2>Response</h2><p>b</div>", [1, 1]),
    ],
)
def test_detects_comment_thread_from_heading(rest, labels):
    assert markup_labels(extract_leaf_blocks(f"<main><p>a</p>{rest}</main>")) == [
        1,
        *labels,
    ]


def test_trailing_slash_in_unquoted_attribute_does_not_self_close_element():
    blocks = extract_leaf_blocks(
        "<a href=/news/>News</a><article><div class=ad data-slot=/top/>Buy</div>"
        '<div class="ad"/><div class=ad /><svg width=3/><p>Text</article>'
    )
    assert [(b.text, b.linked) for b in blocks] == [
        ("News", 4),
        ("Buy", 0),
        ("Text", 0),
    ]
    assert markup_labels(blocks) == [0, 0, 1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = BiLstm(4, embedding=3, hidden=2, dtype=float)
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1])
    batch = Batch(np.array([0, 2, 2, 7, 8]), rng.normal(size=(8, 4)), labels)

    def compute_loss() -> float:
        probs = model.predict(batch.offsets, model.embed(batch.features))
        return -np.nanmean(labels * np.log(probs) + (1 - labels) * np.log(1 - probs))

    for name, gradient in model.gradients(batch).items():
        weights = model.weights[name]
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            loss_plus = compute_loss()
            weights[index] -= 2e-6
            loss_minus = compute_loss()
            weights[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-7
            )


def test_predictions_match_reference_forward_pass():
    rng = np.random.default_rng(3)
    model = BiLstm(4, embedding=3, hidden=2, dtype=float)
    weights = model.weights = {
        k: rng.normal(size=v.shape) for k, v in model.weights.items()
    }
    offsets = np.array([0, 3, 3, 4, 11])
    features = rng.normal(size=(11, 4))

    def sigmoid(values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-values))

    def run_lstm(rows: np.ndarray, direction: int) -> np.ndarray:
        hidden = np.zeros(2)
        cell = np.zeros(2)
        logits = []
        for row in np.tanh(rows @ weights["embed"]):
            gates = (
                row @ weights["input"][direction]
                + hidden @ weights["recurrent"][direction]
            )
            in_gate, forget_gate, out_gate, candidate = np.split(
                gates + weights["gate_bias"][direction, 0], 4
            )
            cell = sigmoid(forget_gate) * cell + sigmoid(in_gate) * np.tanh(candidate)
            hidden = sigmoid(out_gate) * np.tanh(cell)
            logits.append(hidden @ weights["output"][direction, :, 0])
        return np.array(logits)

    pages = np.split(features, offsets[1:-1])
    logits = np.concatenate(
        [run_lstm(page, 0) + run_lstm(page[::-1], 1)[::-1] for page in pages]
    )
    expected = sigmoid(logits + weights["output_bias"])
    assert model.predict(offsets, model.embed(features)) == pytest.approx(expected)


def test_bilstm_uses_bidirectional_context():
    rng = np.random.default_rng(2)

    def make_span_batch() -> Batch:
        first, last = np.sort(rng.integers(0, 12, (2, 40, 1)), axis=0)
        position = np.arange(12)
        features = np.dstack(
            [position == first, position == last, position + first >= 0]
        )
        in_span = (position >= first) & (position <= last)
        return Batch(
            12 * np.arange(41),
            features.reshape(-1, 3).astype("f4"),
            1.0 * in_span.ravel(),
        )

    model, holdout = BiLstm(3), make_span_batch()
    model.train(iter(make_span_batch, None), steps=150)
    probs = model.predict(holdout.offsets, model.embed(holdout.features))
    assert ((probs > 0.5) == holdout.labels).all()


def test_extracts_exact_article_text_from_unseen_sample_pages(
    spark, datasets, labeller
):
    pages = extract_main_text(
        read_table(spark, datasets["medium"], "pages"), labeller
    ).toPandas()
    for page in pages.itertuples():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        assert (page.text, page.n_chars) == (expected, len(expected))


@pytest.mark.parametrize("named, least", [(True, 1.0), (False, 0.8)])
def test_generalises_to_unseen_layout_with_and_without_class_names(
    table, labeller, named, least
):
    text_gen = TextGenerator(4)
    layout = NEWS_PAGE if named else re.sub(r' (class|id)="[^"]*"', "", NEWS_PAGE)
    page_parts = [
        [f"{text_gen.line(n)}." for n in (6, 60, 9, 45, 25, 12, 7)] for _ in range(40)
    ]
    rows = [(layout.format(*parts), "\n".join(parts[:4])) for parts in page_parts]
    pages_df = table(rows, "html STRING, want STRING")
    assert extract_main_text(pages_df, labeller).where(
        "text = want"
    ).count() >= least * len(page_parts)


def test_excludes_inline_ads_and_unmarked_comment_threads(spark, datasets, tmp_path):
    thread = "<div id=talk><h3>3 Comments</h3><div><p>{4}</p></div><div><p>{5}</p></div></div>"
    layouts = [
        '<article><h1>{0}</h1><p>{1} <span class="ad">{4}</span> {2}</p><p>{3}</p></article>',
        '<article><h1>{0}</h1><p>{1} {2}</p><ins class="advert">{4}</ins><p>{3}</p></article>',
        "<article><h1>{0}</h1><p>{1}<span hidden>{4}</span> {2}</p><p>{3}</p></article>",
        "<main><article><h1>{0}</h1><p>{1} {2}</p><p>{3}</p></article>"
        + thread
        + "</main>",
        "<main><h1>{0}</h1><p>{1} {2}</p><p>{3}</p>" + thread + "</main>",
    ]
    text_gen = TextGenerator(5)
    pages = []
    expected = []
    for i, layout in enumerate(layouts * 20, 1):
        parts = [
            f"{text_gen.line(text_gen.randint(4, max_words))}."
            for max_words in (9, 40, 40, 80, 30, 60)
        ]
        pages.append((-i, "<nav><a>Home</a></nav>" + layout.format(*parts)))
        expected.append((-i, "{}\n{} {}\n{}".format(*parts)))
    synthetic_pages = pd.DataFrame(pages, columns=["page_id", "html"])
    sample_pages = dense.load(datasets["small"], "pages")
    pd.concat([sample_pages, synthetic_pages]).to_parquet(tmp_path / "pages.parquet")
    texts_df = main_texts(spark, str(tmp_path)).where("page_id < 0")
    assert_same_rows(texts_df.select("page_id", "text"), expected)


def test_edge_case_pages_with_labeller_fitted_on_empty_table(table):
    untrained_labeller = fit_block_labeller(table([], "html STRING"))
    assert extract_main_text(table([], "html STRING"), untrained_labeller).isEmpty()
    sentence = "A plain sentence that stands in the middle of an article."
    long_page = f"<nav><a>Home</a></nav><article>{f'<p>{sentence}' * 20_000}</article>"
    nested_page = (
        "".join(f"<box-{depth}>" for depth in range(50_000)) + f"<article><p>{sentence}"
    )
    expected = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("<p> </p><img>", ""),
        (nested_page, sentence),
    ]
    expected.append((long_page, "\n".join([sentence] * 20_000)))
    pages_df = table([row[:1] for row in expected], "html STRING")
    extracted_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text", "2 AS n_chars"), untrained_labeller
    )
    assert_same_rows(extracted_df, [(page, text, len(text)) for page, text in expected])
