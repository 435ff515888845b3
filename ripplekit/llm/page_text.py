"""Extract the main text of web pages with a recurrent labeller of their text blocks."""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.llm.wordhash import words
from ripplekit.session import table


def _skipped(names: str) -> str:
    return "|".join(rf"<{name}\b.*?(?:</{name}\s*>|\Z)" for name in names.split())


#: A head ends at its end tag or before the first thing that cannot stand in it.
_HEAD = rf"<head\b[^>]*+>(?:[\s\ufeff]|<!--.*?(?:-->|\Z)|{_skipped('script style template noscript title')}|</?(?:meta|link|base|html)\b[^>]*+>|<[!?][^>]*+>)*+(?:</head\s*>)?"

#: An svg ends at its own tag if that closes itself, else at its end tag or before a tag that only stands in HTML.
_SVG = rf"<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>(?:(?<=/>)|(?:{_skipped('foreignObject')}|{_skipped('svg')}|.)*?(?:</svg\s*>|(?=</?(?:body|div|p|h[1-6]|ul|ol|li|dl|table|blockquote|pre|article|section|main|nav|header|footer|aside)\b)|\Z))"

_TAG = re.compile(_HEAD + "|" + _SVG + r"|<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|head)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*\Z", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY_BLOCK = frozenset(("p",))
_SAME_LEVEL = frozenset("li dt dd tr td th option".split())

_PATH, _WORDS = 256, 32
_INPUTS = _PATH + _WORDS + 3
_HIDDEN = 16


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Text blocks of a page in order: the names on the way to each, its text, and its characters inside links.

    A block is the text between two tags that are not inline. Comments,
    scripts, styles and the page's head are left out, and a tag or comment that
    is cut off ends the page. Names are those of tags, classes, ids and roles.
    """
    found, stack, parts, linked, at = [], [("", ())], [], 0, 0

    def close() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append((tuple(n for _, names in stack for n in names), text, linked))
        parts, linked = [], 0

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) if stack[-1][0] == "a" else 0
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br" or name == "img":
                parts.append(" ")
            elif name == "a" and not tag[2]:
                stack.append(("a", ()))
            elif name == "a" and stack[-1][0] == "a":
                stack.pop()
            continue
        close()
        if stack[-1][0] == "a":
            stack.pop()
        if tag[2]:
            if any(open_name == name for open_name, _ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if stack[-1][0] in _CLOSED_BY_BLOCK or (name in _SAME_LEVEL and stack[-1][0] == name):
            stack.pop()
        if name not in _VOID:
            given = " ".join(filter(None, (v for m in _NAMES.findall(tag[4]) for v in m))).lower() if tag[4] else ""
            stack.append((name, (f"<{name}>", *_NAME_WORD.findall(given))))
    if at < len(page):
        parts.append(page[at:])
    close()
    return found


def _features(pages: list[list[tuple[tuple[str, ...], str, int]]]) -> np.ndarray:
    """One vector per block: hashed names on its path, hashed words, and what its length and links are like."""
    leaves = [b for page in pages for b in page]
    out = np.zeros((len(leaves), _INPUTS), np.float32)
    known: dict[tuple[str, ...], list[int]] = {}
    for row, (path, text, linked) in enumerate(leaves):
        cells = known.get(path)
        if cells is None:
            cells = known[path] = [zlib.crc32(n.encode()) % _PATH for n in path]
        out[row, cells] = 1
        out[row, -3:] = min(len(text), 1000) / 300, linked / (len(text) + 1), text[-1] in ".!?…\"”"
    if leaves:
        hashes, bounds = words(pa.array([b[1] for b in leaves], pa.large_string()))
        count = np.diff(bounds)
        rows = np.repeat(np.arange(len(leaves)), count)
        bag = np.bincount(rows * _WORDS + (hashes % np.uint64(_WORDS)).astype(np.int64), minlength=len(leaves) * _WORDS).reshape(-1, _WORDS)
        out[:, _PATH : _PATH + _WORDS] = bag / np.maximum(count, 1)[:, None]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM that tells for every block of a page whether it belongs to the main text."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        scaled = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {f"{kind}{way}": value for way in "fb" for kind, value in (("x", scaled(_INPUTS, 4 * _HIDDEN)), ("h", scaled(_HIDDEN, 4 * _HIDDEN)), ("c", np.zeros(4 * _HIDDEN, np.float32)))}
        self.weights |= {"out": scaled(2 * _HIDDEN), "own": np.zeros(_INPUTS, np.float32), "bias": np.zeros(1, np.float32)}

    def _run(self, inputs: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each step (step, page, unit) and what the way back needs."""
        drive = inputs @ self.weights["x" + way] + self.weights["c" + way]
        h = c = np.zeros((inputs.shape[1], _HIDDEN), np.float32)
        states, tape = np.empty((*inputs.shape[:2], _HIDDEN), np.float32), []
        for step, given in enumerate(drive):
            gates = given + h @ self.weights["h" + way]
            i, f, o = (_sigmoid(gates[:, k * _HIDDEN : (k + 1) * _HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * _HIDDEN :])
            tape.append((h, c, i, f, o, g))
            c = f * c + i * g
            h = o * np.tanh(c)
            states[step] = h
        return states, tape

    def __call__(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability for each block; ``inputs`` is (step, page, feature), padded at the end."""
        return _sigmoid(self._both(inputs, lengths)[0])

    def _both(self, inputs: np.ndarray, lengths: np.ndarray):
        steps = np.arange(len(inputs))[:, None]
        turned = np.where(steps < lengths, lengths - 1 - steps, steps)
        pages = np.arange(inputs.shape[1])
        forward, tape_f = self._run(inputs, "f")
        backward, tape_b = self._run(inputs[turned, pages], "b")
        states = np.concatenate([forward, backward[turned, pages]], axis=2)
        return states @ self.weights["out"] + inputs @ self.weights["own"] + self.weights["bias"], states, turned, tape_f, tape_b

    def gradients(self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all blocks, by backpropagation through time."""
        raw, states, turned, tape_f, tape_b = self._both(inputs, lengths)
        real = np.arange(len(inputs))[:, None] < lengths
        error = np.where(real, _sigmoid(raw) - labels, 0).astype(np.float32) / real.sum()
        grads = {"out": np.einsum("sp,spu->u", error, states), "own": error.ravel() @ inputs.reshape(-1, _INPUTS), "bias": error.sum(keepdims=True)[0]}
        pushed = error[:, :, None] * self.weights["out"]
        pages = np.arange(inputs.shape[1])
        for way, given, tape, push in (("f", inputs, tape_f, pushed[:, :, :_HIDDEN]), ("b", inputs[turned, pages], tape_b, pushed[turned, pages][:, :, _HIDDEN:])):
            dh = dc = np.zeros((inputs.shape[1], _HIDDEN), np.float32)
            back = np.empty((*inputs.shape[:2], 4 * _HIDDEN), np.float32)
            grads["h" + way] = np.zeros_like(self.weights["h" + way])
            for step in range(len(inputs) - 1, -1, -1):
                h, c, i, f, o, g = tape[step]
                level = np.tanh(f * c + i * g)
                dh = dh + push[step]
                dc = dc + dh * o * (1 - level**2)
                back[step] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * level * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                grads["h" + way] += h.T @ back[step]
                dh, dc = back[step] @ self.weights["h" + way].T, dc * f
            grads["x" + way] = given.reshape(-1, _INPUTS).T @ back.reshape(-1, 4 * _HIDDEN)
            grads["c" + way] = back.sum(axis=(0, 1))
        return grads


#: Names that page templates give to the parts of a page.
_MAIN = ("<article>", "<main>", '<div class="content">', '<div class="post-content">', '<div class="entry-content">', '<div id="article-body">', '<div class="story">', '<section class="article">', '<div class="post">', '<div role="main">', '<div class="text">', '<div id="main-content">')
_ASIDE = {
    "menu": ("<nav>", '<div class="menu">', '<ul class="nav">', '<div id="navigation">', '<div class="breadcrumb">', '<div class="topbar">', '<div role="navigation">'),
    "header": ("<header>", '<div class="header">', '<div id="masthead">', '<div class="site-header">', '<div role="banner">'),
    "footer": ("<footer>", '<div class="footer">', '<div id="footer">', '<div class="copyright">', '<div class="site-footer">'),
    "sidebar": ("<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">', '<div class="related">', '<div class="recommended">', '<section class="most-read">', '<div class="tags">', '<div class="share">', '<div class="author-box">'),
    "notice": ('<div class="cookie-notice">', '<div class="notice">', '<div id="consent">', '<div class="alert">', '<div class="newsletter">', '<div class="popup">', '<div class="subscribe">', '<div class="paywall">', '<div class="cookie-banner">'),
    "advert": ('<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="banner">', '<div class="sponsored">', '<div class="promo">', '<aside class="ad">', '<div class="ad-slot">'),
    "form": ("<form>", '<form class="search">', '<form id="login">', '<form class="contact-form">'),
    "comments": ('<div class="comments">', '<section id="comments">', '<div class="comment">', '<ol class="comment-list">', '<div id="disqus">', '<div class="discussion">', '<section class="comments">', '<div class="replies">'),
}


def _template_page(rng: random.Random) -> str:
    """A made-up page for training. Blocks of its main text begin with the character U+0001."""
    word = lambda: "".join(rng.choice(("ta", "re", "on", "is", "el", "um", "ki", "so", "än", "é", "da", "th")) for _ in range(rng.randint(1, 4)))
    sentence = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))).capitalize() + rng.choice((".", ".", ".", "", "!"))
    end = lambda opening: f"</{re.match(r'<(\w+)', opening)[1]}>"

    def side(kind: str) -> str:
        opening = rng.choice(_ASIDE[kind])
        if kind == "menu" or (kind in ("header", "footer", "sidebar") and rng.random() < 0.4):
            inner = "<ul>" + "".join(f'<li><a href="/{word()}">{sentence(1, 3)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"
        elif kind == "form":
            inner = "".join(f"<label>{sentence(1, 3)}</label><input>" for _ in range(rng.randint(1, 4))) + f"<p>{sentence(3, 20)}</p><button>{word()}</button>"
        elif kind == "comments":
            inner = f"<h3>{sentence(1, 3)}</h3>" + "".join(f'<div class="{rng.choice(("comment", "reply", "comment-body"))}"><p>{sentence(3, rng.choice((60, 60, 200)))}</p></div>' for _ in range(rng.randint(1, 6)))
        else:
            inner = rng.choice(("{}", "<p>{}</p>", "<h3>{}</h3><p>{}</p>", "<div>{}</div>")).replace("{}", sentence(3, 40))
        return opening + inner + end(opening)

    def main() -> str:
        opening, inner = rng.choice(_MAIN) if rng.random() < 0.7 else "<article>", []
        if rng.random() < 0.8:
            title = f"<h1>\x01{sentence(2, 12)}</h1>"
            inner.append(f"<header>{title}</header>" if rng.random() < 0.2 else title)
        for _ in range(rng.choice((1, 2, 4, 8, 16))):
            kind = rng.random()
            if kind < 0.7:
                inner.append(rng.choice(("<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<div>{}</div>")).format("\x01" + sentence(1, rng.choice((2, 12, 80, 400)))))
            elif kind < 0.8:
                inner.append(f"<h2>\x01{sentence(1, 8)}</h2>")
            elif kind < 0.9:
                inner.append("<ul>" + "".join(f"<li>\x01{sentence(2, 15)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>")
            elif kind < 0.95:
                inner.append(f"<blockquote><p>\x01{sentence(5, 40)}</p></blockquote>")
            else:
                inner.append(side(rng.choice(("advert", "sidebar", "notice", "form", "comments"))))
        return opening + "".join(inner) + end(opening)

    some = lambda *kinds: "".join(side(k) for k in kinds if rng.random() < 0.55)
    page = some("notice", "header", "menu", "advert", "form") + main() + some("advert", "comments", "form", "sidebar", "notice", "footer")
    return f"<body>{page}</body>" if rng.random() < 0.7 else f'<body><div class="{rng.choice(("wrapper", "container", "page", "site"))}">{page}</div></body>'


def _padded(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Arrange the blocks of all pages as (step, page, feature)."""
    out = np.zeros((int(lengths.max()), len(lengths), features.shape[1]), np.float32)
    page = np.repeat(np.arange(len(lengths)), lengths)
    out[np.arange(len(features)) - np.repeat(np.cumsum(lengths) - lengths, lengths), page] = features
    return out


def train_labeller(pages: int = 1600, passes: int = 5, seed: int = 0) -> BlockLabeller:
    """Train a labeller on pages made from templates, the same for equal arguments (Adam, 32 pages a step)."""
    rng, model = random.Random(seed), BlockLabeller(seed)
    made = []
    for _ in range(pages):
        found = blocks(_template_page(rng))
        if found:
            leaves = [(path, text.lstrip("\x01") or " ", linked) for path, text, linked in found]
            made.append((_features([leaves]), np.array([[text.startswith("\x01")] for _, text, _ in found], np.float32)))
    mean, square, step = {k: 0.0 for k in model.weights}, {k: 0.0 for k in model.weights}, 0
    for turn in range(passes):
        rate = 0.01 * 0.6**turn
        rng.shuffle(made)
        for start in range(0, len(made), 32):
            group = made[start : start + 32]
            lengths, step = np.array([len(m[0]) for m in group]), step + 1
            labels = _padded(np.concatenate([m[1] for m in group]), lengths)[:, :, 0]
            for key, slope in model.gradients(_padded(np.concatenate([m[0] for m in group]), lengths), lengths, labels).items():
                mean[key] = 0.9 * mean[key] + 0.1 * slope
                square[key] = 0.99 * square[key] + 0.01 * slope**2
                model.weights[key] = (model.weights[key] - rate * (mean[key] / (1 - 0.9**step)) / (np.sqrt(square[key] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def main_text(pages: list[str], model: BlockLabeller) -> list[str]:
    """The blocks of each page that the model takes for main text, one to a line."""
    found = [blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if found[k]), key=lambda k: len(found[k]))
    while order:
        # Pages of like length go together, in steps of bounded size.
        longest, group = len(found[order[-1]]), []
        while order and len(group) < max(1, 8192 // longest) and 2 * len(found[order[-1]]) >= longest:
            group.append(order.pop())
        lengths = np.array([len(found[k]) for k in group])
        keep = model(_padded(_features([found[k] for k in group]), lengths), lengths) >= 0.5
        for column, k in enumerate(group):
            texts[k] = "\n".join(text for (_, text, _), kept in zip(found[k], keep[:, column], strict=False) if kept)
    return texts


def extract_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """Main text of every page (``page_id``, ``url``, ``html``).

    Each page is cut into text blocks, and a bidirectional LSTM reads the
    vectors of all blocks in order before it labels them, so a block is judged
    by its surroundings as well as by its path and words. Without ``model``,
    one is trained.

    Returns one row per input row: ``page_id``, ``url``, ``text``. White space
    in a block becomes one space, and blocks are joined by line breaks. Null and
    empty pages, and pages without main text, give an empty text. Other columns
    are ignored.
    """
    model = model or train_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = main_text([page or "" for page in part.column("html").to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages`` and its length."""
    return extract_text(table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
