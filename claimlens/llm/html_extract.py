"""Main-text extraction with a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM reads a vector of each block's tag path and hashed words, so
that the blocks before and after one count as well, and says which blocks belong to the article.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.html_blocks import PLACES, Block, element, names_in, text_blocks

WORDS, HIDDEN = 32, 16
INPUTS = PLACES + WORDS + 3

#: Places for furniture that training pages are varied with: outside the article, and inside it.
OUTSIDE = ("header", "header/p", "header/h1", "nav/ul/li/a", "aside/p", "aside/h3", "div sidebar/p", "div sidebar/ul/li/a", "div menu/ul/li/a",
           "form/label", "form/button", "form/p", "div ad", "div advert/p", "div cookie notice/p", "div banner", "div comments/p",
           "section comments/div comment/p", "ol comments/li comment/p", "div related/ul/li/a", "div newsletter/p", "footer/p", "footer",
           "div popup/p", "div notice", "div breadcrumb/a", "div promo/p")
INSIDE = ("aside/p", "div ad", "div share/a", "div comments/p", "section comments/div comment/p", "form/label", "div related/ul/li/a", "footer/p",
          "div newsletter/p", "nav/a", "div notice/p")
_PLAIN_WORDS = ("the a one this that and of in on with from people town river house road work day year old new small large good first came went "
                "said made found gave took about after before under over often never more").split()
CONTAINERS = ("article", "main", "main/article", "div content", "div post", "section entry", "div article content", "div main", "div story")


#: Training pages have no deeper elements, and there are at least so many of them.
DEEPEST, LEAST_PAGES = 100, 60


@lru_cache(maxsize=20_000)
def path_places(places: int, tag: str) -> np.ndarray:
    """Inputs that the elements around a block switch on: the names in them, and the innermost tag."""
    places |= 1 << crc32(f"<{tag}".encode()) % PLACES
    return np.flatnonzero([places >> i & 1 for i in range(PLACES)])


def block_vectors(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, (inside, text) in zip(out, blocks):
        row[path_places(inside.places, inside.tag) if inside else path_places(0, "")] = 1
        words = text.encode("utf-8", "replace").split()
        row[PLACES:PLACES + WORDS] = np.bincount([crc32(w) % WORDS for w in words], minlength=WORDS) / max(1, len(words)) ** 0.5 / 4
        row[-3:] = np.log1p(len(words)) / 5, text[-1:] in ".!?", 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with a logistic output, for batches of padded sequences."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.weights = {"out": rng.normal(0, 0.2, 2 * HIDDEN + 1).astype(np.float32)}
        for way in ("forward", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{way}_own"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction over ``x`` (pages, blocks, inputs); padding leaves the state as it is."""
        pages, steps, _ = x.shape
        inner = (x.reshape(-1, INPUTS) @ self.weights[f"{way}_in"]).reshape(pages, steps, -1)
        h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
        states, tape = np.zeros((pages, steps, HIDDEN), np.float32), []
        for t in range(steps) if way == "forward" else range(steps - 1, -1, -1):
            gates = inner[:, t] + h @ self.weights[f"{way}_own"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN:]), mask[:, t, None]
            new = f * c + i * g
            tape.append((t, h, c, i, f, o, g, new))
            c, h = m * new + (1 - m) * c, m * o * np.tanh(new) + (1 - m) * h
            states[:, t] = h
        return states, tape

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(way, x, mask)[0] for way in ("forward", "back")], axis=2)
        return _sigmoid(states @ self.weights["out"][:-1] + self.weights["out"][-1])

    def gradients(self, x: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by backpropagation through time."""
        runs = {way: self._run(way, x, mask) for way in ("forward", "back")}
        states = np.concatenate([s for s, _ in runs.values()], axis=2)
        out = self.weights["out"]
        off = (_sigmoid(states @ out[:-1] + out[-1]) - truth) * mask / mask.sum()
        found = {"out": np.append(np.einsum("pt,pth->h", off, states), off.sum())}
        for k, (way, (_, tape)) in enumerate(runs.items()):
            from_out = off[:, :, None] * out[k * HIDDEN:(k + 1) * HIDDEN]
            own, d_inner = self.weights[f"{way}_own"], np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            d_own, dh, dc = np.zeros_like(own), 0.0, 0.0
            for t, h, c, i, f, o, g, new in reversed(tape):
                m, dh = mask[:, t, None], dh + from_out[:, t]
                bent = np.tanh(new)
                d_new = m * (dc + dh * o * (1 - bent ** 2))
                gates = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), m * dh * bent * o * (1 - o), d_new * i * (1 - g ** 2)], axis=1)
                d_inner[:, t] = gates
                d_own += h.T @ gates
                dh, dc = (1 - m) * dh + gates @ own.T, (1 - m) * dc + d_new * f
            found[f"{way}_in"] = x.reshape(-1, INPUTS).T @ d_inner.reshape(-1, 4 * HIDDEN)
            found[f"{way}_own"] = d_own
        return found


def padded(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, vectors))
    x, mask = np.zeros((len(vectors), longest, INPUTS), np.float32), np.zeros((len(vectors), longest), np.float32)
    for i, v in enumerate(vectors):
        x[i, :len(v)], mask[i, :len(v)] = v, 1
    return x, mask


def varied(blocks: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A training page made from a marked-up one: its article in one of several containers, among furniture of many kinds.

    Texts come from the page itself, so that only place and markup tell the classes apart."""
    article = [b for b in blocks if b.marked]
    container = tuple(CONTAINERS[rng.integers(len(CONTAINERS))].split("/"))
    other = [b for b in blocks if not b.marked] or article
    if rng.random() < 0.2:  # long articles, which few pages have
        article = article * int(rng.integers(2, 40))

    def furniture(places: tuple[str, ...], base: tuple[str, ...], most: int) -> Iterator[tuple[Block, bool]]:
        for place in rng.choice(places, rng.integers(0, most + 1)):
            for _ in range(rng.integers(1, 4)):
                source = other if rng.random() < 0.5 else article
                yield Block(element((*base, *place.split("/"))), source[rng.integers(len(source))].text), False

    rows = [(Block(element(("html", "head", "title")), article[0].text), False)] if rng.random() < 0.8 else []
    rows += furniture(OUTSIDE, ("html", "body"), 4)
    for b in article:
        path = b.path
        start = next(i for i, part in enumerate(path) if names_in(part)[2])
        rows.append((Block(element(("html", "body", *container, *path[start + 1:])), b.text), True))
        if rng.random() < 0.05:
            rows += furniture(INSIDE, ("html", "body", *container), 1)
    rows += furniture(INSIDE, ("html", "body", *container), 1)
    rows += furniture(OUTSIDE, ("html", "body"), 4)
    return [b for b, _ in rows], [m for _, m in rows]


def made_up_page(rng: np.random.Generator) -> str:
    """A page with an article of simple sentences, for tables in which too few pages name theirs."""
    def sentences(most: int) -> str:
        return " ".join(" ".join(rng.choice(_PLAIN_WORDS, rng.integers(4, 16))).capitalize() + "." for _ in range(rng.integers(1, most + 1)))

    def words() -> str:
        return " ".join(rng.choice(_PLAIN_WORDS, rng.integers(1, 4))).title()

    links = "".join(f"<li><a>{words()}</a></li>" for _ in range(rng.integers(2, 8)))
    text = "".join(f"<p>{sentences(6)}</p>" for _ in range(rng.integers(1, 9)))
    return f"<html><body><nav><ul>{links}</ul></nav><article><h1>{words()}</h1>{text}</article><footer><p>{sentences(1)}</p></footer></body></html>"


def fit(pages: list[str], epochs: int = 12, batch: int = 32, most_blocks: int = 80, rate: float = 0.01, seed: int = 5) -> BlockLabeller:
    """Learn from pages whose markup names the article, and from made-up ones where there are too few; each epoch sees the
    pages and varied copies of them.

    Training sequences are cut to ``most_blocks`` blocks at a random place.  Uses Adam."""
    rng, model = np.random.default_rng(seed), BlockLabeller(seed)
    parsed = [p for p in map(text_blocks, pages) if any(b.marked for b in p) and all(b.inside is None or b.inside.depth <= DEEPEST for b in p)]
    parsed += [text_blocks(made_up_page(rng)) for _ in range(LEAST_PAGES - len(parsed))]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    step = 0
    for _ in range(epochs):
        made = [varied(p, rng) for p in parsed] + [(p, [bool(b.marked) for b in p]) for p in parsed]
        for chosen in np.array_split(rng.permutation(len(made)), -(-len(made) // batch)):
            cut = []
            for blocks, truth in (made[i] for i in chosen):
                start = rng.integers(0, max(1, len(blocks) - most_blocks + 1))
                cut.append((block_vectors(blocks[start:start + most_blocks]), truth[start:start + most_blocks]))
            x, mask = padded([v for v, _ in cut])
            truth = np.zeros(mask.shape, np.float32)
            for row, (_, t) in zip(truth, cut):
                row[:len(t)] = t
            step += 1
            for name, slope in model.gradients(x, mask, truth).items():
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                model.weights[name] -= (rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def main_texts(pages: list[str | None], model: BlockLabeller, together: int = 20_000) -> list[str]:
    """The main text of each page: its article blocks, joined by two line breaks.

    Pages run through the network in groups of similar length with at most ``together`` blocks, padding included, unless one page has more."""
    parsed = [text_blocks(p) for p in pages]
    out, group = [""] * len(pages), []

    def label() -> None:
        x, mask = padded([block_vectors(parsed[i]) for i in group])
        for i, chances in zip(group, model.probabilities(x, mask)):
            out[i] = "\n\n".join(b.text for b, p in zip(parsed[i], chances) if p >= 0.5)

    for i in sorted((i for i, blocks in enumerate(parsed) if blocks), key=lambda i: len(parsed[i])):
        if group and (len(group) + 1) * len(parsed[i]) > together:
            label()
            group = []
        group.append(i)
    if group:
        label()
    return out


def labeller_for(pages: DataFrame, html_col: str = "html", most_pages: int = 300) -> BlockLabeller:
    """Fit on at most ``most_pages`` different pages with an article or main element, chosen by a hash of the page.

    A table may have none: the labeller then learns from made-up pages alone."""
    marked = pages.select(F.col(html_col).alias("html")).where(F.col(html_col).rlike("(?i)<(article|main)[ >]"))
    hashed = marked.withColumn("_hash", F.xxhash64("html"))
    chosen = hashed.select("_hash").distinct().orderBy("_hash").limit(most_pages)
    pages = hashed.join(F.broadcast(chosen), "_hash", "left_semi").dropDuplicates(["_hash"])
    return fit([r.html for r in pages.orderBy("_hash").collect()])


def main_text(html: Column, model: BlockLabeller) -> Column:
    """The main text of a page; empty for a null or empty page and for one without an article block.

    Each page is judged by itself, so repeated rows get equal texts and no other column matters."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([t for i in range(0, len(pages), 500) for t in main_texts(pages.iloc[i:i + 500].tolist(), model)], dtype=object)

    return extract(html)
