"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks, each with the tags around it.  The field
weighs features of a block's tags and text together with the label of the block
before; Viterbi decoding picks the likeliest sequence of labels, and the blocks
labelled as main text are the result.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.words import Memo

_SKIPPED = {"script", "style", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button", "title"}
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_NAME = re.compile(r"[a-z]+")
_SYMBOLS = re.compile("[©®]")


# Elements that a start tag closes if their end tag was left out, and those that it does not look beyond.
_CELLS, _GROUPS = {"td", "th"}, {"thead", "tbody", "tfoot"}
_IMPLIED = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "td": _CELLS, "th": _CELLS, "tr": {"tr"}, **dict.fromkeys(_GROUPS, _GROUPS),
}
_PASSED = _INLINE | {"address", "div", "p"}


class Place(NamedTuple):
    """An open tag, with the names of all block tags around its text and the innermost of them."""

    tag: str
    names: frozenset[str]
    leaf: str


@dataclass
class Block:
    """A run of text without block tags inside, and its place in the page."""

    place: Place
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Blocks(HTMLParser):
    """Cuts a page into its leaf blocks, in page order.

    Tags share the names of the tags around them, so deep nesting does not make
    every block copy its whole path.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Place] = [Place("", frozenset(), "")]
        self.count: Counter[str] = Counter()
        self.skipped = 0
        self.blocks: list[Block] = []
        self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self.fresh = True
        if tag == "p" and self.count["p"]:
            self._close("p")
        if tag in _IMPLIED:
            self._close_implied(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID:
            around = self.open[-1]
            if tag in _INLINE:
                self.open.append(Place(tag, around.names, around.leaf))
            else:
                own = _NAME.findall(" ".join([tag, *(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))]))
                self.open.append(Place(tag, around.names if around.names.issuperset(own) else around.names.union(own), tag))
            self.count[tag] += 1
            self.skipped += tag in _SKIPPED

    def handle_startendtag(self, tag, attrs):
        if tag in _VOID:
            self.handle_starttag(tag, attrs)

    def _close(self, tag):
        closed = None
        while closed != tag:
            closed = self.open.pop().tag
            self.count[closed] -= 1
            self.skipped -= closed in _SKIPPED

    def _close_implied(self, tag):
        ends = _IMPLIED[tag]
        if not any(self.count[t] for t in ends):
            return
        in_table = tag not in ("li", "dt", "dd")
        for place in reversed(self.open):
            if place.tag in ends:
                return self._close(place.tag)
            if place.tag == "table" or tag in _CELLS and place.tag == "tr" or not in_table and place.tag not in _PASSED:
                return

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.fresh = True
        if self.count[tag]:
            self._close(tag)

    def handle_data(self, data):
        if self.skipped:
            return
        if self.fresh and data.strip():
            self.blocks.append(Block(self.open[-1]))
            self.fresh = False
        if not self.fresh:
            self.blocks[-1].parts.append(data)
            if self.count["a"]:
                self.blocks[-1].linked += len(data.strip())


def leaf_blocks(html: str | None) -> list[Block]:
    """The leaf blocks with text of a whole page; none for a null or empty one."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return [b for b in parser.blocks if b.text]


@lru_cache(1 << 14)
def _around(names: frozenset[str], leaf: str) -> tuple[str, ...]:
    """Features of the tags around a block."""
    return (*sorted(f"in {name}" for name in names), f"leaf {leaf}")


def describe(blocks: list[Block]) -> list[tuple[str, ...]]:
    """Features of each block: the tags and names around it, and the shape of its text."""
    return [
        (
            *_around(block.place.names, block.place.leaf),
            f"words {min(7, (block.text.count(' ') + 1).bit_length())}",
            f"linked {min(3, 4 * block.linked // len(block.text))}",
            f"sentence {block.text[-1] in '.!?:;'}",
            f"symbol {bool(_SYMBOLS.search(block.text))}",
            "first" if i == 0 else "last" if i == len(blocks) - 1 else "inner",
        )
        for i, block in enumerate(blocks)
    ]


def _logsum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


class BlockField(Memo):
    """A linear-chain conditional random field with two labels: 1 for main text, 0 for the rest.

    As a mapping it gives the two scores that a block's features add.
    """

    def __init__(self):
        super().__init__()
        self.numbers: dict[str, int] = {}
        self.weights = np.zeros((0, 2))
        self.steps = np.zeros((2, 2))

    def _scores(self, features: list[tuple[str, ...]]) -> np.ndarray:
        rows = [[self.numbers[f] for f in found if f in self.numbers] for found in features]
        return np.array([self.weights[r].sum(axis=0) for r in rows])

    def compute(self, key: tuple[str, ...]) -> list[float]:
        return self._scores([key])[0].tolist()

    def fit(self, pages: list[tuple[list[tuple[str, ...]], list[int]]], passes: int = 6, rate: float = 0.2, decay: float = 1e-4) -> BlockField:
        """Climb the likelihood of the labels, page by page, by the forward-backward algorithm."""
        for features, _ in pages:
            for found in features:
                for f in found:
                    self.numbers.setdefault(f, len(self.numbers))
        self.weights = np.zeros((len(self.numbers), 2))
        squares, step_squares = np.full_like(self.weights, 1e-6), np.full((2, 2), 1e-6)
        order = random.Random(0)
        for _ in range(passes):
            for features, labels in order.sample(pages, len(pages)):
                scores, n = self._scores(features), len(labels)
                forward, backward = scores.copy(), np.zeros((n, 2))
                for i in range(1, n):
                    forward[i] += _logsum(forward[i - 1][:, None] + self.steps, 0)
                for i in range(n - 2, -1, -1):
                    backward[i] = _logsum(self.steps + scores[i + 1] + backward[i + 1], 1)
                total = _logsum(forward[-1], 0)
                error = np.eye(2)[labels] - np.exp(forward + backward - total)
                slope = np.zeros_like(self.steps)
                for i in range(1, n):
                    slope[labels[i - 1], labels[i]] += 1
                    slope -= np.exp(forward[i - 1][:, None] + self.steps + scores[i] + backward[i] - total)
                for found, e in zip(features, error):
                    rows = [self.numbers[f] for f in found]
                    change = e - decay * self.weights[rows]
                    squares[rows] += change**2
                    self.weights[rows] += rate * change / np.sqrt(squares[rows])
                step_squares += slope**2
                self.steps += rate * slope / np.sqrt(step_squares)
        return self

    def label(self, features: list[tuple[str, ...]]) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi decoding."""
        if not features:
            return []
        scores = [self[found] for found in features]
        steps = self.steps.tolist()
        best, back = scores[0], []
        for score in scores[1:]:
            came = [0 if best[0] + steps[0][j] >= best[1] + steps[1][j] else 1 for j in (0, 1)]
            best = [best[came[j]] + steps[came[j]][j] + score[j] for j in (0, 1)]
            back.append(came)
        labels = [0 if best[0] >= best[1] else 1]
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        """The main text of a whole page, its blocks two line ends apart; empty if it has none."""
        blocks = leaf_blocks(html)
        return "\n\n".join(b.text for b, label in zip(blocks, self.label(describe(blocks))) if label)


_MAIN = ["article", "main", "section", *(f'div class="{c}"' for c in "content post entry story article-body post-content text".split()), 'div id="content"', 'div role="main"', "div"]
_REST = [
    ("nav", "links"), ("header", "short"), ("footer", "short"), ("aside", "short"), ("aside", "links"), ("form", "short"),
    *((f'div class="{c}"', "links") for c in "menu navigation breadcrumb related share social tags pager sidebar widget".split()),
    *((f'div class="{c}"', "short") for c in "ad ads advert banner sponsored promo cookie notice consent newsletter subscribe login search copyright footer header alert".split()),
    *((f'{tag} class="{c}"', "prose") for tag, c in (("div", "comments"), ("section", "comments"), ("div", "comment"), ("ul", "comment-list"), ("div", "replies"), ("div", "ad"), ("div", "sidebar"), ("div", "notice"))),
    ('div id="comments"', "prose"), ("aside", "prose"), ("footer", "prose"),
]


def labelled_pages(count: int, seed: int = 0) -> list[tuple[str, list[int]]]:
    """Pages written from common layouts, with the label of each of their leaf blocks.

    The words are random letters: layouts and the shape of texts carry over to
    other pages, words would not.
    """
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9)))
    words = lambda low, high: " ".join(word() for _ in range(draw.randint(low, high)))
    sentence = lambda low, high: words(low, high).capitalize() + "."
    close = lambda opening: f"</{opening.split()[0]}>"

    def rest(labels: list[int], pool: list[tuple[str, str]]) -> str:
        opening, kind = draw.choice(pool)
        n = draw.randint(1, 5) if kind != "short" else draw.randint(1, 2)
        labels += [0] * n
        if kind == "links":
            inner = "<ul>" + "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(n)) + "</ul>"
        elif kind == "short":
            inner = "".join(f"<div>{draw.choice(['', '© ', ''])}{words(1, 12)}{draw.choice(['', '.'])}</div>" for _ in range(n))
        else:
            inner = "".join(f"<p>{sentence(3, 60)}</p>" for _ in range(n))
        return f"<{opening}>{inner}{close(opening)}"

    def page() -> tuple[str, list[int]]:
        labels: list[int] = []
        body = "".join(rest(labels, _REST) for _ in range(draw.randint(0, 4)))
        opening = draw.choice(_MAIN)
        body += f"<{opening}>"
        if draw.random() < 0.8:
            body += f"<h1>{words(2, 12)}</h1>"
            labels.append(1)
        for _ in range(draw.randint(1, 12)):
            tag = draw.choice(["p"] * 8 + ["h2", "blockquote", "li", "pre", "td"])
            body += f"<{tag}>{words(1, 8) if tag == 'h2' else sentence(1, 150)}</{tag}>"
            labels.append(1)
            if draw.random() < 0.05:
                body += rest(labels, _REST)
        body += close(opening)
        body += "".join(rest(labels, _REST) for _ in range(draw.randint(0, 4)))
        return f"<html><head><title>{words(2, 8)}</title></head><body>{body}</body></html>", labels

    return [page() for _ in range(count)]


def train_field(pages: list[tuple[str, list[int]]]) -> BlockField:
    """Fit the field on pages given with a label for each leaf block."""
    return BlockField().fit([(describe(leaf_blocks(html)), labels) for html, labels in pages])


def extract_text(pages: DataFrame, model: BlockField) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each whole page.

    One row per input row; text is empty for a page without main text or a null
    one.  Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(shared.value.main_text)

    return pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
