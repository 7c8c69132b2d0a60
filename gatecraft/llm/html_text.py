"""Extract the main text of web pages with a conditional random field.

A page is read as a sequence of text blocks. Each block is described by the
elements around it (their tags and the words of their class and id) and by its
text. Elements that hold most of the page are told apart from those nearer to it. A linear-chain model, trained on labelled pages, decides for the whole
sequence at once which blocks are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gatecraft.llm.common import whole_text
from gatecraft.llm.labelled_pages import AROUND_NAMES, AROUND_TAGS, MARK, labelled_pages

# Elements within a line of text. All others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first ends an open element of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|iframe|svg|select|button|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)(?:>|\Z)""",
    re.S | re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.I)
AROUND = frozenset({*(f"in:{t}" for t in AROUND_TAGS), *(f"name:{n}" for n in AROUND_NAMES)})
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An element is page-wide if it holds this share of the text, with or without the page's headline.
WIDE_WITH_HEADLINE = 0.5
WIDE = 0.9


@dataclass
class TextBlock:
    """A piece of text, the features of the elements around it, and whether it is marked as main text."""

    text: str
    features: list[str]
    main: bool


@dataclass
class Element:
    """An element with the features of its tag and names, the size of its text and whether it has a headline."""

    tag: str
    names: list[str]
    main: bool
    size: int = 0
    headline: bool = False


def blocks(page: str) -> list[TextBlock]:
    """The page's text blocks in order, with character references decoded and white space made single."""
    read: list[tuple[str, set[str], list[Element]]] = []
    stack: list[Element] = []
    text: list[str] = []
    linked = 0
    in_link = False

    def end() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            n, share = joined.count(" ") + 1, linked / len(joined)
            found = {"own:" + (stack[-1].tag if stack else "")}
            found.add("links:" + ("most" if share > 0.6 else "some" if share > 0.1 else "few"))
            found.add("words:" + ("1" if n < 3 else "3" if n < 10 else "10" if n < 30 else "30"))
            found.add("stop" if joined[-1] in ".!?" else "open")
            for element in stack:
                element.size += len(joined)
            read.append((joined, found, stack.copy()))
        linked = 0

    at = 0
    for piece in PIECE.finditer(page):
        text.append(page[at:piece.start()])
        linked += in_link * (piece.start() - at)
        at = piece.end()
        tag = (piece[3] or "").lower()
        if tag == "a":
            in_link = not piece[2]
        if tag == "br":
            text.append(" ")
        if not tag or tag in INLINE:
            continue
        end()
        if piece[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        # A paragraph ends where the next block begins.
        if stack and (stack[-1].tag == "p" or stack[-1].tag in CLOSES.get(tag, ())):
            stack.pop()
        if tag == "h1":
            for element in stack:
                element.headline = True
        if tag not in VOID:
            names = [f"in:{tag}"]
            for match in NAMES.finditer(piece[4]):
                names += [f"name:{w.lower()}" for w in NAME_WORD.findall(match[1] or match[2] or match[3] or "")]
            stack.append(Element(tag, names, MARK in piece[4]))
    text.append(page[at:])
    end()
    size = sum(len(joined) for joined, _, _ in read)
    out = []
    for joined, found, elements in read:
        near: set[str] = set()
        for e in elements:
            if e.size >= (WIDE_WITH_HEADLINE if e.headline else WIDE) * size:
                found.update(f"page:{name}" for name in e.names)
            else:
                near.update(e.names)
        found |= near
        found.add("around" if near & AROUND else "inside")
        out.append(TextBlock(joined, sorted(found), any(e.main for e in elements)))
    return out


@dataclass(frozen=True)
class Model:
    """Weights of the features for "main text", of the first label and of the steps between labels."""

    weights: dict[str, float]
    first: np.ndarray
    steps: np.ndarray

    def labels(self, page: list[TextBlock]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (aa, ab), (ba, bb) = self.steps.tolist()
        no, yes = self.first.tolist()
        back = []
        for i, block in enumerate(page):
            if i:
                back.append((no + aa < yes + ba, no + ab < yes + bb))
                no, yes = max(no + aa, yes + ba), max(no + ab, yes + bb)
            yes += sum(self.weights.get(f, 0.0) for f in block.features)
        label = yes > no
        out = [label]
        for step in reversed(back):
            label = step[label]
            out.append(label)
        return out[::-1]


def train(pages: Iterable[str], rounds: int = 200, penalty: float = 0.01, rate: float = 1.0) -> Model:
    """Fit the model to labelled pages by gradient steps on their log likelihood."""
    read = [b for b in map(blocks, pages) if b]
    names = sorted({f for page in read for b in page for f in b.features})
    at = {f: i for i, f in enumerate(names)}
    longest = max(map(len, read))
    x = np.zeros((len(read), longest, len(names)), np.float32)
    y, there = np.zeros((len(read), longest), int), np.zeros((len(read), longest), bool)
    for i, page in enumerate(read):
        for j, b in enumerate(page):
            x[i, j, [at[f] for f in b.features]] = 1
            y[i, j], there[i, j] = b.main, True
    both = there[:, 1:]
    w, first, steps = np.zeros(len(names)), np.zeros(2), np.zeros((2, 2))
    speed = [np.full_like(p, 1e-6) for p in (w, first, steps)]
    for _ in range(rounds):
        own = np.stack([np.zeros(y.shape), x @ w], -1)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = first + own[:, 0]
        for t in range(1, longest):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, 1) + own[:, t]
            ahead[:, t] = np.where(there[:, t, None], new, ahead[:, t - 1])
        total = np.logaddexp.reduce(ahead[:, -1], 1)
        for t in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(steps + (own[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(there[:, t + 1, None], new, 0)
        p = np.exp(ahead + behind - total[:, None, None]) * there[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :]
                      - total[:, None, None, None]) * both[..., None, None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
        slopes = (np.einsum("ijk,ij->k", x, (y - p[..., 1]) * there) - penalty * w,
                  np.bincount(y[:, 0], minlength=2) - p[:, 0].sum(0) - penalty * first,
                  seen - pair.sum((0, 1)) - penalty * steps)
        for value, slope, past in zip((w, first, steps), slopes, speed):
            past += slope ** 2
            value += rate * slope / np.sqrt(past)
    return Model(dict(zip(names, w.tolist())), first, steps)


def main_text(page: str, model: Model) -> str:
    """The main text: its blocks in page order, with an empty line between them."""
    found = blocks(page)
    return "\n\n".join(b.text for b, main in zip(found, model.labels(found)) if main) if found else ""


def main_text_column(html: str | Column, model: Model | None = None) -> Column:
    """``main_text`` of a column of pages; a null page has an empty text.

    Without a model, one is trained on the pages of ``labelled_pages``.
    """
    fitted = model or train(labelled_pages())

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, fitted) for p in pages], dtype=object)

    return of(whole_text(html))
