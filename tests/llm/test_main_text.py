"""Main text of web pages: reading broken markup, and accuracy on layouts that training did not see.

All pages are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplytics.llm import main_text
from shoplytics.llm.block_labeller import BlockLabeller, features
from shoplytics.llm.html_blocks import Block, read_blocks
from shoplytics.llm.page_layouts import MARK, composed_page

STORY = ["The ferry left at nine.", "Nobody had seen the keeper since Tuesday, and the lamp was out.", "We rowed back against the tide."]
PAGE = (
    '<html><head><title>Ferry</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'
    '<div class="cookie-notice">We use cookies. <button>Accept</button></div><article><h1>The ferry &amp; the lamp</h1>'
    f"<p>{STORY[0]}\n <i>{STORY[1]}</i></p><div class=\"ad\">Buy a lamp today.</div><p>{STORY[2]}</p></article>"
    '<aside class="sidebar"><p>More stories from the harbour.</p></aside><section class="comments"><p>I was there and saw it.</p></section>'
    "<footer>&copy; Harbour News</footer></body></html>"
)
TEXT = f"The ferry & the lamp\n{STORY[0]} {STORY[1]}\n{STORY[2]}"


@pytest.fixture(scope="module")
def sentences():
    draw = random.Random(1)
    word = lambda: "".join(draw.choices(["th", "er", "on", "an", "re", "é", "st"], k=draw.randint(1, 4)))
    return [" ".join(word() for _ in range(draw.randint(2, 15))).capitalize() + "." for _ in range(400)]


def test_blocks_keep_text_and_path():
    blocks = read_blocks('<body><div id="top-Menu" class=x>a&nbsp;&lt;b<br>c <b>d</b>e<p>f<p>g<table><tr><td>1<td>2</table><script>if(a<b)</script>z</div>')
    assert [b.text for b in blocks] == ["a <b c de", "f", "g", "1", "2", "z"]
    assert blocks[0].path == ("body", "div top menu x") and blocks[2].path == ("body", "div top menu x", "p")
    assert read_blocks('<a href="/">news</a> today') == [Block((), "news today", 4)]


@pytest.mark.parametrize("html, texts", [
    ("", []), ("plain", ["plain"]), ("<p>one</b></i> two", ["one two"]), ("<p>one<!-- cut off", ["one"]), ('<p>one<a class="x', ["one"]),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>", ["a", "b", "c"]), ("a < b & c", ["a < b & c"]), ("<script>x", []), ("</p></div>x", ["x"]),
])
def test_broken_markup(html, texts):
    assert [b.text for b in read_blocks(html)] == texts


def test_gradients_match_small_changes():
    draw = np.random.default_rng(0)
    pages = [(draw.random((n, features([Block((), "x", 0)]).shape[1])), draw.integers(0, 2, n).astype(float)) for n in (3, 5)]
    model = BlockLabeller.fit(pages, rounds=1, size=3)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    x, mask, y = np.zeros((5, 2, pages[0][0].shape[1])), np.zeros((5, 2, 1)), np.zeros((5, 2, 1))
    for i, (rows, labels) in enumerate(pages):
        x[: len(rows), i], mask[: len(rows), i], y[: len(rows), i, 0] = rows, 1, labels

    def loss():
        chance = model._run(np.tanh(x @ model.weights["read"]), mask)[0]
        return -(mask * np.log(np.where(y > 0, chance, 1 - chance))).sum() / mask.sum()

    for name, slope in model._gradients(x, mask, y).items():
        weights = model.weights[name]
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = weights[at]
        weights[at] = before + 1e-3
        above = loss()
        weights[at] = before - 1e-3
        below = loss()
        weights[at] = before
        assert (above - below) / 2e-3 == pytest.approx(slope[at], rel=0.05, abs=1e-5)


def test_main_text_on_unseen_layouts(spark, sentences):
    training = [f"<article>{''.join(f'<p>{s}</p>' for s in sentences[i : i + 20])}</article>" for i in range(0, 400, 20)]
    labeller = main_text.fit_labeller(spark.createDataFrame([(h,) for h in training], "html string"))
    pages = [composed_page(sentences, seed) for seed in range(10_000, 10_300)]
    wanted = ["\n".join(b.text.replace(MARK, "") for b in read_blocks(p) if MARK in b.text) for p in pages]
    rows = [(i, p.replace(MARK, ""), "old") for i, p in enumerate(pages)]
    long_page = "<article>" + "<p>The tide came in.</p>" * 20_000 + "</article>"
    odd = [(900, None, None), (901, "", ""), (902, "<nav></nav>", None), (903, PAGE, None), (903, PAGE, None), (904, long_page, None)]
    table = spark.createDataFrame(rows + odd, "page_id long, html string, text string").repartition(4)
    found = main_text.main_text(table, labeller).collect()
    got = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) + len(odd)
    assert np.mean([got[i] == text for i, text in enumerate(wanted)]) > 0.9
    assert got[900] == got[901] == got[902] == "" and got[903] == TEXT
    assert got[904].count("\n") == 19_999
    assert main_text.main_text(table.limit(0), labeller).isEmpty()
