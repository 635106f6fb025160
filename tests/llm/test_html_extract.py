import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import html_extract, jobs
from claimlens.llm.html_blocks import text_blocks
from claimlens.llm.html_extract import INPUTS, BlockLabeller, fit, main_text, main_texts, padded


def page(i, container="article"):
    """A page made up for the test."""
    words = f"Sentence number {i} tells about things. " * (1 + i % 5)
    return (f"<html><head><title>T{i}</title><script>var t='</p>'</script></head><body><nav><ul><li><a>Home</a><li><a>News</a></ul></nav>"
            f"<{container}><h1>Title {i}</h1><p>{words}<p>More &amp; more<br>{words}</{container.split()[0]}><footer>&copy; us</footer></body>")


@pytest.fixture(scope="module")
def model():
    return fit([page(i) for i in range(60)], epochs=15)


@pytest.mark.parametrize("html, texts", [
    (None, []), ("", []), ("plain", ["plain"]), ("<p>a&nbsp; b\n c<br>d</p>e", ["a b c d", "e"]), ("<p>one<p>two<ul><li>x<li>y</ul>", ["one", "two", "x", "y"]),
    ("<!-- <p>no</p> --><style>p{}</style><a title='>'>in</a>line &lt;b&gt;", ["inline <b>"]), ("<script>never closed <p>x", []), ("a < b </unknown> c", ["a < b c"]),
    ('<p>one</p><svg class="i"/><p>two</p>', ["one", "two"]), ("<p>one</p><svg-icon name=i></svg-icon><p>two</p>", ["one", "two"]),
    ("<p>one<svg/>two<svg title='a>b' /> three<svg><text>no</text></svg></p><p>four", ["onetwo three", "four"]),
    ("<p title=it's>one</p><p>don't stop</p><p>two</p>", ["one", "don't stop", "two"]), ("<p 'a b'>one<p a = 'x>y' b>two", ["one", "two"])])
def test_blocks(html, texts):
    assert [b.text for b in text_blocks(html)] == texts


def test_missing_end_tags_end_with_their_parent():
    blocks = text_blocks("<article><p><b>one<p>two</article><footer>three")
    assert [b.path for b in blocks] == [("article", "p", "b"), ("article", "p"), ("footer",)]


def test_gradients_match_differences():
    rng, model = np.random.default_rng(0), BlockLabeller()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, mask = padded([rng.normal(size=(n, INPUTS)).astype(np.float32) / 8 for n in (4, 2)])
    truth = (rng.random(mask.shape) > 0.5).astype(float)

    def loss():
        p = model.probabilities(x, mask)
        return float(-(mask * (truth * np.log(p) + (1 - truth) * np.log(1 - p))).sum() / mask.sum())

    for name, slope in model.gradients(x, mask, truth).items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight = model.weights[name]
        weight[place] += 0.01
        above = loss()
        weight[place] -= 0.02
        assert (above - loss()) / 0.02 == pytest.approx(slope[place], rel=0.03)
        weight[place] += 0.01


def test_articles_are_found_without_furniture(model):
    for container in ("article", 'div class="content"', "main"):
        texts = main_texts([page(i, container) for i in range(100, 120)], model)
        for i, text in enumerate(texts, 100):
            words = f"Sentence number {i} tells about things. " * (1 + i % 5)
            assert text == f"Title {i}\n\n{words.strip()}\n\nMore & more {words.strip()}"


def test_deep_pages_take_linear_time_and_memory(model):
    html = "".join(f"<div class=c{i}>word {i}." for i in range(50_000)) + "</b>" * 50_000
    tracemalloc.start()
    began = time.time()
    assert len(text_blocks(html)) == 50_000
    assert time.time() - began < 30 and tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_tables_without_marked_articles_lose_their_furniture_too(spark):
    pages = [page(i, 'div class="content"') for i in range(3)]
    labeller = html_extract.labeller_for(spark.createDataFrame([(p,) for p in pages], "html string"))
    for text in main_texts(pages, labeller):
        assert "Sentence number" in text and "Home" not in text and "us" not in text.split()


def test_probabilities_equal_those_of_a_plain_lstm(model):
    def step(way, x, h, c):
        n = len(h)
        gates = x @ model.weights[f"{way}_in"] + h @ model.weights[f"{way}_own"]
        i, f, o, g = gates[:n], gates[n:2 * n] + 1, gates[2 * n:3 * n], gates[3 * n:]
        c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
        return np.tanh(c) / (1 + np.exp(-o)), c

    vectors = [html_extract.block_vectors(text_blocks(page(i))) for i in (3, 4)]
    got = model.probabilities(*padded(vectors))
    for row, x in zip(got, vectors):
        states = {}
        for way, order in (("forward", range(len(x))), ("back", reversed(range(len(x))))):
            h = c = np.zeros(html_extract.HIDDEN)
            for t in order:
                h, c = step(way, x[t], h, c)
                states[way, t] = h
        out = [np.concatenate([states["forward", t], states["back", t]]) @ model.weights["out"][:-1] + model.weights["out"][-1] for t in range(len(x))]
        assert np.allclose(row[:len(x)], 1 / (1 + np.exp(-np.array(out))), atol=1e-5)


def test_copies_of_a_page_are_learned_from_once(spark, monkeypatch):
    monkeypatch.setattr(html_extract, "fit", sorted)
    pages = spark.createDataFrame([(page(i % 5 if i < 10 else 0),) for i in range(200)], "html string")
    assert html_extract.labeller_for(pages, most_pages=5) == sorted(page(i) for i in range(5))


def test_odd_rows(spark, model):
    pages = [(None,), ("",), ("<nav>menu</nav>",), (page(7),), (page(7),), ("<article>" + "<p>A long page has many words.</p>" * 20_000 + "</article>",)]
    texts = [r.t for r in spark.createDataFrame(pages, "html string").select(main_text(F.col("html"), model).alias("t")).collect()]
    assert texts[:3] == ["", "", ""] and texts[3] == texts[4] != ""
    assert texts[5].count("\n\n") == 19_999


def test_the_job_agrees_with_marked_up_articles(spark, sf_small):
    pages = {r.page_id: r for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    rows = jobs.page_texts(spark, sf_small).collect()
    assert len(rows) == len(pages)
    for r in rows:
        assert r.text == "\n\n".join(b.text for b in text_blocks(pages[r.page_id].html) if b.marked)
        assert (r.url, r.n_chars) == (pages[r.page_id].url, len(r.text))
