"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is cut into blocks of text that no block-level tag interrupts.  Each block is described by
the tags, classes, ids and roles it lies in and by the look of its text; the field weighs these
together with the labels of neighbouring blocks.  It is trained on labelled pages, and the likeliest
labels of a whole page are found by the Viterbi algorithm."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vivarium.llm.page_examples import labelled_pages

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^\"'<>]++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"  # closes itself
    r"|<(script|style|noscript|template|svg|title|textarea|iframe|select)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^\"'<>]++|\"[^\"]*+\"|'[^']*+')*+)/?>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)[^<>]*>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_TEXT = re.compile(r">([^<]*[^<\s])")
_PART = re.compile(r"[a-z]+", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Place:
    """An open element: the names that it adds to those of the elements around it."""

    __slots__ = ("around", "own", "score")

    def __init__(self, around: Place | None, own: tuple[str, ...]):
        self.around, self.own, self.score = around, own, None

    def path(self) -> list[Place]:
        """This element and those around it, innermost first."""
        path = [self]
        while path[-1].around:
            path.append(path[-1].around)
        return path


def leaf_blocks(page: str) -> list[tuple[str, Place, float]]:
    """The blocks of a page in order: text with single spaces and decoded references, the element it
    lies in, and the share of it inside links."""
    blocks: list[tuple[str, Place, float]] = []
    stack: list[tuple[str, Place]] = [("", Place(None, ()))]
    known: set[str] = set()  # names of all open elements
    pieces: list[str] = []
    linked, links, at = 0, 0, 0
    open_tags: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((text, stack[-1][1], min(1.0, linked / len(text))))
            pieces.clear()
        linked = 0

    def leave() -> str:
        name, place = stack.pop()
        known.difference_update(place.own)
        open_tags[name] -= 1
        if not open_tags[name]:
            del open_tags[name]
        return name

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            pieces.append(page[at : tag.start()])
            linked += links and tag.start() - at
        at = tag.end()
        name = (tag[3] or tag[6] or "").lower()
        if not name:
            continue
        ends = bool(tag[2] or tag[5])
        if name in _INLINE:
            if name == "a":
                links = int(not ends)
            continue
        close()
        if ends:
            if name in open_tags:
                while leave() != name:
                    pass
        elif name not in _EMPTY:
            if stack[-1][0] == "p" or name in ("li", "td", "tr") and stack[-1][0] == name:
                leave()
            names = [f"<{name}>"]
            for value in _NAMES.findall(tag[4] or ""):
                names += [f".{part.lower()}" for part in _PART.findall(value)]
            own = tuple(part for part in dict.fromkeys(names) if part not in known)
            known.update(own)
            open_tags[name] += 1
            stack.append((name, Place(stack[-1][1], own)))
    pieces.append(page[at:])
    close()
    return blocks


def _looks(text: str, share: float) -> list[str]:
    return [
        f"size{min(len(text).bit_length(), 10)}", f"links{round(share * 3)}", f"stop{text[-1] in '.!?:'}",
        f"mark{'©' in text[:40]}", "any",
    ]


class BlockField:
    """Weights of features for the label "main text", and of the four pairs of neighbouring labels."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.pairs = np.zeros((2, 2))

    def fit(self, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 40, penalty: float = 0.02) -> BlockField:
        """Maximise the conditional likelihood of the labels by adaptive gradient steps."""
        names = {f: k for k, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in b}))}
        coded = [([np.array([names[f] for f in b]) for b in blocks], np.array(labels)) for blocks, labels in pages]
        w, seen, pair_seen = np.zeros(len(names)), np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
        for _ in range(rounds):
            slope, pair_slope = -penalty * w, -penalty * self.pairs
            for blocks, labels in coded:
                node = np.zeros((len(blocks), 2))
                node[:, 1] = [w[b].sum() for b in blocks]
                forward, backward = node.copy(), np.zeros_like(node)
                for k in range(1, len(blocks)):
                    forward[k] += np.logaddexp(*(forward[k - 1][:, None] + self.pairs))
                    backward[-k - 1] = np.logaddexp(*(self.pairs + node[-k] + backward[-k]).T)
                total = np.logaddexp(*forward[-1])
                error = labels - np.exp(forward[:, 1] + backward[:, 1] - total)
                for b, e in zip(blocks, error):
                    slope[b] += e
                for k in range(1, len(blocks)):
                    pair_slope[labels[k - 1], labels[k]] += 1
                    pair_slope -= np.exp(forward[k - 1][:, None] + self.pairs + node[k] + backward[k] - total)
            seen += slope**2
            pair_seen += pair_slope**2
            w += 0.5 * slope / np.sqrt(seen)
            self.pairs += 0.5 * pair_slope / np.sqrt(pair_seen)
        self.weights = dict(zip(names, w.tolist()))
        return self

    def _score(self, place: Place) -> float:
        """Sum of the weights of all names around a block; each element is summed once."""
        new, around = [], place
        while around and around.score is None:
            new.append(around)
            around = around.around
        total = around.score if around else 0.0
        for around in reversed(new):
            around.score = total = total + sum(self.weights.get(name, 0.0) for name in around.own)
        return total

    def decode(self, blocks: list[tuple[str, Place, float]]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        (stay, enter), (leave, go_on) = self.pairs.tolist()
        outside, inside, steps = 0.0, 0.0, []
        for k, (text, place, share) in enumerate(blocks):
            score = self._score(place) + sum(self.weights.get(f, 0.0) for f in _looks(text, share))
            if k:
                steps.append((inside + leave > outside + stay, inside + go_on >= outside + enter))
                outside, inside = max(outside + stay, inside + leave), max(outside + enter, inside + go_on)
            inside += score
        label = inside > outside
        labels = [label]
        for step in reversed(steps):
            label = step[label]
            labels.append(label)
        return labels[::-1][: len(blocks)]


def fit_field(pages: list[list[tuple[str, int]]] | None = None) -> BlockField:
    """Train on pages given as (html, label) pieces; without any, on the examples of this package."""
    ready = []
    for page in pages or labelled_pages():
        # A control character in front of each text tells which kind of piece a block came from.
        marked = "".join(_TEXT.sub(lambda m, k=label: f">{chr(1 + k)}{m[1]}", ">" + part)[1:] for part, label in page)
        blocks = leaf_blocks(marked)
        labels = [int(chr(2) in text) for text, _, _ in blocks]
        clean = [
            (text.replace(chr(1), "").replace(chr(2), "") or " ", [name for around in place.path() for name in around.own], share)
            for text, place, share in blocks
        ]
        if blocks:
            ready.append(([[*names, *_looks(text, share)] for text, names, share in clean], labels))
    return BlockField().fit(ready)


def main_text(page: str, field: BlockField) -> str:
    blocks = leaf_blocks(page)
    return " ".join(text for (text, _, _), keep in zip(blocks, field.decode(blocks)) if keep)


def extract_main_text(pages: DataFrame, field: BlockField, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page: its blocks in order with one space between.

    Null and empty pages, and pages without main text, give an empty text.  A column of that name is
    replaced; repeated rows stay."""
    pages = pages.drop("text")
    column, names = pages.columns.index(html_col), [*pages.columns, "text"]
    shared = pages.sparkSession.sparkContext.broadcast(field)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", shared.value) for page in batch[column]]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names)

    return pages.mapInArrow(extract, T.StructType([*pages.schema, T.StructField("text", T.StringType())]))
