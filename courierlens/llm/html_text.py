"""Main-text extraction: a bidirectional LSTM labels the blocks of each page as article or not."""

from __future__ import annotations

import random
from collections.abc import Iterator
from html import escape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.html_blocks import Block, blocks
from courierlens.llm.shingles import WordHasher

PATH_SIZE, WORD_SIZE, SHAPE_SIZE, HIDDEN = 256, 16, 6, 24
INPUT = PATH_SIZE + WORD_SIZE + SHAPE_SIZE
#: Pages whose texts fill the training pages, and the number of training pages.
SAMPLE_PAGES, TRAINING_PAGES = 200, 900
EPOCHS, BATCH = 8, 32

#: Elements that hold an article, as tag and class.
ARTICLES = ["article", "article post", "main", "main content", "div post content", "div entry content",
            "div article body", "section story", "div content", "div main text", "div article", "div"]
#: Elements that hold something else, by where they stand.
BEFORE = ["nav", "nav menu", "ul menu", "div navbar", "div nav", "div breadcrumbs", "header", "header site header",
          "div header", "div masthead", "div topbar", "div banner", "div ad", "div ads", "div advert",
          "div advertisement", "div cookie notice", "div cookie consent", "div notice", "div alert", "div gdpr banner",
          "div search", "aside", "aside sidebar", "div sidebar", "div skip links", "div login"]
WITHIN = ["div ad", "div ads", "div advertisement", "div sponsored", "div promo", "aside", "aside related",
          "div related", "div share", "div social share", "div newsletter signup", "div subscribe", "div ad slot"]
AFTER = ["footer", "footer site footer", "div footer", "div bottom", "div copyright", "aside", "aside sidebar",
         "div sidebar", "div widget", "div related posts", "div recommended", "div popular", "div more stories",
         "section comments", "div comments", "div comment", "ol comment list", "ul comments", "div responses",
         "div disqus thread", "div reader comments", "div ad", "div ads", "div sponsored", "div cookie notice",
         "div modal popup", "div newsletter", "div pagination", "div tags", "div legal", "div notice", "nav", "nav pager"]
NEUTRAL = ["wrapper", "row", "col", "container", "inner", "box", "page", "site", "grid", "block", "x", "layout"]


#: Marks the article's texts in a training page while it is cut into blocks.
MARK = "\ue000"


def _element(rng: random.Random, kind: str, inner: str) -> str:
    tag, *names = kind.split()
    attribute = rng.choice(["class", "class", "id"])
    joined = rng.choice(["-", " ", "_"]).join(names)
    return f'<{tag} {attribute}="{joined}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>"


def _other(rng: random.Random, kind: str, texts: list[str]) -> str:
    """Something that isn't the article: a list of links, or text as long as an article's."""
    picked = [escape(rng.choice(texts)) for _ in range(rng.randint(1, 7))]
    if "comment" in kind or "response" in kind or rng.random() < 0.4:
        shape = rng.choice(["<p>{}</p>", "<div>{}</div>", "{}", "<li>{}</li>", '<div class="comment"><p>{}</p></div>'])
        return _element(rng, kind, "".join(shape.format(t) for t in picked[:4]))
    items = "".join(f'<li><a href="/{i}">{" ".join(t.split()[:rng.randint(1, 4)])}</a></li>'
                    for i, t in enumerate(picked))
    return _element(rng, kind, f"<ul>{items}</ul>")


def training_page(rng: random.Random, texts: list[str]) -> tuple[list[Block], np.ndarray]:
    """A page made up of ``texts`` in a random layout, with 1 for each block of its article."""
    paragraphs = []
    for _ in range(rng.choice([1, 2, 4, 8, 12])):
        text = MARK + escape(rng.choice(texts))
        paragraphs.append(rng.choice(["<p>{}</p>"] * 5 + ["<p><b>{}<br>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>",
                                                          "<h2>{}</h2>", "<div>{}</div>"]).format(text))
        if rng.random() < 0.06:
            paragraphs.append(_other(rng, rng.choice(WITHIN), texts))
    title = f"<h1>{MARK}{escape(rng.choice(texts)[:80])}</h1>"
    body = rng.choice([title, f"<header>{title}</header>", ""]) + "".join(paragraphs)
    page = [_other(rng, kind, texts) for kind in rng.sample(BEFORE, rng.randint(0, 4))]
    page.append(_element(rng, rng.choice(ARTICLES), body))
    page += [_other(rng, kind, texts) for kind in rng.sample(AFTER, rng.randint(0, 5))]
    html = "".join(page)
    for _ in range(rng.randint(0, 2)):
        html = _element(rng, f"div {rng.choice(NEUTRAL)}", html)
    found = blocks(f"<html><body>{html}</body></html>")
    return ([b._replace(text=b.text.replace(MARK, "")) for b in found], np.array([MARK in b.text for b in found], float))


class Features:
    """Turns the blocks of pages into vectors of hashed element names, hashed words, and shape."""

    def __init__(self) -> None:
        self.hasher = WordHasher()
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def _path(self, path: tuple[str, ...]) -> np.ndarray:
        if path not in self.paths:
            if len(self.paths) > 20_000:
                self.paths.clear()
            row = np.zeros(PATH_SIZE, np.float32)
            row[[crc32(name.encode()) % PATH_SIZE for name in path]] = 1
            self.paths[path] = row
        return self.paths[path]

    def __call__(self, found: list[Block]) -> np.ndarray:
        words, offsets = self.hasher(pa.array([b.text for b in found], pa.large_string()))
        counts = np.diff(offsets)
        owner = np.repeat(np.arange(len(found)), counts)
        bags = np.bincount(owner * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64),
                           minlength=len(found) * WORD_SIZE).reshape(-1, WORD_SIZE) / np.maximum(counts, 1)[:, None]
        chars = np.array([len(b.text) for b in found])
        links = np.minimum(np.array([b.link_chars for b in found]) / np.maximum(chars, 1), 1)
        shape = np.stack([np.log1p(counts) / 4, np.log1p(chars) / 6, links, counts < 5, counts > 20, np.ones(len(found))], 1)
        return np.hstack([[self._path(b.path) for b in found], bags, shape]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Two LSTMs read a page's blocks forwards and backwards; their states together label each block."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.weights = [(rng.standard_normal(shape) * 0.1).astype(np.float32) for shape in (
            (INPUT, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (INPUT, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (2 * HIDDEN + 1,))]

    @staticmethod
    def _layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of each step and page, forwards and backwards, and which of them exist."""
        step, first = np.arange(lengths.max())[:, None], np.cumsum(lengths) - lengths
        there = step < lengths
        return np.where(there, first + step, 0), np.where(there, first + lengths - 1 - step, 0), there

    @staticmethod
    def _read(inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """States after each step; ``inputs`` has each step's weighted input."""
        h = c = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((*inputs.shape[:2], HIDDEN), np.float32), []
        for t, x in enumerate(inputs):
            gates = x + h @ recurrent
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before, h_before = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            states[t] = h
            kept.append((i, f, o, g, before, c, h_before))
        return states, kept

    @staticmethod
    def _gradients(d_states: np.ndarray, kept: list[tuple], recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients for each step's weighted input and for the recurrent weights."""
        d_inputs, d_recurrent = np.empty((*d_states.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(recurrent)
        d_h = d_c = np.zeros(d_states.shape[1:], np.float32)
        for t in range(len(kept) - 1, -1, -1):
            i, f, o, g, before, c, h_before = kept[t]
            d_h = d_h + d_states[t]
            tanh_c = np.tanh(c)
            d_c = d_c + d_h * o * (1 - tanh_c ** 2)
            d_gates = np.hstack([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * tanh_c * o * (1 - o),
                                 d_c * i * (1 - g ** 2)])
            d_inputs[t] = d_gates
            d_recurrent += h_before.T @ d_gates
            d_h, d_c = d_gates @ recurrent.T, d_c * f
        return d_inputs, d_recurrent

    def predict(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability that each block belongs to its page's article; ``lengths`` are blocks a page."""
        ahead, back, there = self._layout(lengths)
        out = np.full(len(rows), self.weights[4][-1])
        for order, k in ((ahead, 0), (back, 2)):
            states, _ = self._read((rows @ self.weights[k])[order], self.weights[k + 1])
            out[order[there]] += states[there] @ self.weights[4][k // 2 * HIDDEN:][:HIDDEN]
        return _sigmoid(out)

    def _step(self, rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy for all weights."""
        ahead, back, there = self._layout(lengths)
        read = [self._read((rows @ self.weights[k])[order], self.weights[k + 1]) for order, k in ((ahead, 0), (back, 2))]
        both = np.ones((len(rows), 2 * HIDDEN + 1), np.float32)
        both[ahead[there], :HIDDEN], both[back[there], HIDDEN:-1] = read[0][0][there], read[1][0][there]
        error = ((_sigmoid(both @ self.weights[4]) - labels) / len(rows)).astype(np.float32)
        out = []
        for (_, kept), order, k in ((read[0], ahead, 0), (read[1], back, 2)):
            d_states = np.where(there, error[order], 0)[:, :, None] * self.weights[4][k // 2 * HIDDEN:][:HIDDEN]
            d_inputs, d_recurrent = self._gradients(d_states.astype(np.float32), kept, self.weights[k + 1])
            out += [rows[order[there]].T @ d_inputs[there], d_recurrent]
        return [*out, both.T @ error]

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], seed: int = 7) -> BlockLabeller:
        """Train on (rows, labels) of pages with Adam."""
        rng = np.random.default_rng(seed)
        mean, spread, steps = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for epoch in range(EPOCHS):
            for batch in np.array_split(rng.permutation(len(pages)), -(-len(pages) // BATCH)):
                rows, labels = (np.concatenate([pages[k][part] for k in batch]) for part in (0, 1))
                found = self._step(rows, np.array([len(pages[k][0]) for k in batch]), labels)
                steps += 1
                for k, d in enumerate(found):
                    mean[k] = 0.9 * mean[k] + 0.1 * d
                    spread[k] = 0.99 * spread[k] + 0.01 * d * d
                    rate = 0.02 * 0.7 ** epoch
                    self.weights[k] = (self.weights[k] - rate * (mean[k] / (1 - 0.9 ** steps)) / (
                        np.sqrt(spread[k] / (1 - 0.99 ** steps)) + 1e-7)).astype(np.float32)
        return self


def train_labeller(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", seed: int = 7) -> BlockLabeller:
    """Train on made-up pages filled with the texts of ``SAMPLE_PAGES`` pages, those with the least hashes.

    The layouts give the labels, so no labelled pages are needed, and the words of the corpus are known.
    """
    sample = pages.where(F.col(html_col).isNotNull()).orderBy(F.xxhash64(id_col), html_col).select(html_col).limit(SAMPLE_PAGES)
    texts = [b.text[:1000] for row in sample.toLocalIterator() for b in blocks(row[0])] or ["text"]
    rng, features = random.Random(seed), Features()
    made = [training_page(rng, texts) for _ in range(TRAINING_PAGES)]
    return BlockLabeller(seed).fit([(features(found), labels) for found, labels in made])


def extract_text(pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """The main text of each whole page: id, url, ``text``, ``n_chars``.

    The blocks that the labeller gives to the article are joined in page order by line feeds. A page
    that is null, empty or without an article has an empty text. Repeated rows each come back.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = [blocks(html.as_py()) for html in part.column("html")]
                texts = [""] * len(found)
                filled = sorted((k for k, f in enumerate(found) if f), key=lambda k: len(found[k]))
                for low in range(0, len(filled), 50):
                    group = filled[low:low + 50]
                    lengths = np.array([len(found[k]) for k in group])
                    rows = features([b for k in group for b in found[k]])
                    chosen = np.split(labeller.predict(rows, lengths) >= 0.5, np.cumsum(lengths)[:-1])
                    for k, keep in zip(group, chosen, strict=True):
                        texts[k] = "\n".join(b.text for b, kept in zip(found[k], keep, strict=True) if kept)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"id {kind}, url string, text string, n_chars long").withColumnsRenamed(
        {"id": id_col, "url": url_col})
