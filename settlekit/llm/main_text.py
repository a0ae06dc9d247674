"""The main text of web pages, by a conditional random field over their blocks.

A page is cut into leaf blocks: runs of text between the tags of block elements. Each has
features from its ancestors' tags, classes and ids and from its text. A linear-chain
conditional random field, trained on labelled pages, weighs them together with the label of
the block before, and the Viterbi path says which blocks are the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.labelled_pages import labelled_pages
from settlekit.llm.storage import map_batches

#: Elements without an end tag, elements inside a line of text, and elements whose content is never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: The first are plain text up to their own end tag, the others hold elements, also of their own kind.
HIDDEN_TEXT = "script|style|noscript|iframe|textarea|title"
HIDDEN_TREES = frozenset("svg template object".split())
#: A start tag of these ends an open element of the same group.
ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}
#: Start tags of these end an open paragraph.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main menu nav ol p pre section table ul".split())

ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN_TEXT})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({ATTRIBUTES})>|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
#: What matters inside a hidden tree: its own tags, but not those in comments, scripts and styles.
TREE_TAG = {tree: re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)|<(/?){tree}(?![a-zA-Z0-9:-])({ATTRIBUTES})>", re.S | re.I)
    for tree in HIDDEN_TREES}
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[a-z]+")


def _names(attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return ()
    return tuple(f".{w}" for m in NAMES.finditer(attributes) for w in WORD.findall("".join(x or "" for x in m.groups()).lower()))


def _end_of_tree(page: str, tree: str, at: int) -> int:
    """Where the hidden element ends whose start tag ends at ``at``; an unclosed one ends with the page."""
    depth = 1
    for match in TREE_TAG[tree].finditer(page, at):
        _, ends, attributes = match.groups()
        if ends:
            depth -= 1
        elif attributes is not None and not attributes.endswith("/"):
            depth += 1
        if not depth:
            return match.end()
    return len(page)


def blocks(page: str) -> list[tuple[str, tuple[str, ...], int]]:
    """The leaf blocks of a page in order: text, names of the ancestors, and characters inside links.

    Character references are decoded, runs of white space are one space. Unclosed and stray tags are
    read as browsers do in the common cases; a tag that the page's end cuts off is markup, not text.
    """
    out: list[tuple[str, tuple[str, ...], int]] = []
    open_tags: list[str] = []
    names: list[tuple[str, ...]] = []
    words: list[str] = []
    linked, links, done = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        if words:
            text = "".join(words)
            if "&" in text:
                text = html.unescape(text)
            if text := " ".join(text.split()):
                out.append((text, tuple(x for level in names for x in level), linked))
            words.clear()
        linked = 0

    def close(at: int) -> None:
        nonlocal links
        links -= open_tags[at:].count("a")
        del open_tags[at:], names[at:]

    while match := TAG.search(page, done):
        if match.start() > done:
            words.append(page[done : match.start()])
            if links:
                linked += match.start() - done
        done = match.end()
        _, ends, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in HIDDEN_TREES:
            if not ends and not attributes.endswith("/"):
                done = _end_of_tree(page, tag, done)
            continue
        if tag not in INLINE:
            flush()
        if ends:
            if tag in open_tags:
                close(len(open_tags) - 1 - open_tags[::-1].index(tag))
            continue
        if tag in ENDS_P and "p" in open_tags:
            close(len(open_tags) - 1 - open_tags[::-1].index("p"))
        elif tag in ENDS:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i] in ENDS[tag]:
                    close(i)
                    break
                if open_tags[i] in ("ul", "ol", "dl", "table", "select"):
                    break
        if tag not in VOID and not attributes.endswith("/"):
            open_tags.append(tag)
            names.append((tag, *_names(attributes)))
            links += tag == "a"
    words.append(page[done:])
    flush()
    return out


def block_features(text: str, ancestors: tuple[str, ...], linked: int) -> list[str]:
    """What the model sees of a block."""
    share = linked / len(text)
    found = set(ancestors)
    found.add(f"last:{next((a for a in reversed(ancestors) if a[0] != '.'), '')}")
    found.add(f"length:{min(len(text), 400).bit_length()}")
    found.add(f"links:{0 if share < 0.2 else 1 if share < 0.7 else 2}")
    found.add("ends" if text[-1] in ".!?:\"'" else "open")
    if text[0] in "©" or "©" in text[:40]:
        found.add("copyright")
    return list(found)


@dataclass
class BlockModel:
    """Weights of features for label 1 (main text) against 0, and of each label after each."""

    weights: dict[str, float]
    start: float
    steps: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, page: list[tuple[str, tuple[str, ...], int]]) -> list[int]:
        """The most probable labels of all blocks together (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps
        get, back, zero, one = self.weights.get, [], 0.0, self.start
        for i, block in enumerate(page):
            score = sum(get(f, 0.0) for f in block_features(*block))
            if i:
                to_zero, to_one = zero + s00 < one + s10, zero + s01 < one + s11
                back.append((to_zero, to_one))
                zero, one = (one + s10 if to_zero else zero + s00), (one + s11 if to_one else zero + s01)
            one += score
        path = [int(one > zero)]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1] if page else []


def train(pages: list[tuple[str, list[int]]], rounds: int = 300, penalty: float = 0.02) -> BlockModel:
    """Fit the field to pages with a label for each block, by gradient ascent on the conditional likelihood."""
    rows = [([block_features(*b) for b in blocks(page)], labels) for page, labels in pages]
    names = sorted({f for row, _ in rows for block in row for f in block})
    number = {f: i for i, f in enumerate(names)}
    longest, n = max(len(labels) for _, labels in rows), len(rows)
    x = np.zeros((n, longest, len(names)), np.float32)
    y, mask = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (row, labels) in enumerate(rows):
        if len(row) != len(labels):
            raise ValueError("a page needs one label for each block")
        for j, (block, label) in enumerate(zip(row, labels)):
            x[i, j, [number[f] for f in block]] = 1
            y[i, j], mask[i, j] = label, True
    flat = x.reshape(-1, len(names))
    pairs = mask[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    theta = np.zeros(len(names) + 5)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        unary = np.zeros((n, longest, 2))
        unary[:, :, 1] = (flat @ theta[: len(names)].astype(np.float32)).reshape(n, longest)
        unary[:, 0, 1] += theta[-5]
        trans = theta[-4:].reshape(2, 2)
        forward, backward = unary.copy(), np.zeros_like(unary)
        for j in range(1, longest):
            forward[:, j] += np.logaddexp(forward[:, j - 1, :1] + trans[0], forward[:, j - 1, 1:] + trans[1])
        for j in range(longest - 2, -1, -1):
            ahead = backward[:, j + 1] + unary[:, j + 1]
            new = np.logaddexp(ahead[:, :1] + trans[:, 0], ahead[:, 1:] + trans[:, 1])
            backward[:, j] = np.where(mask[:, j + 1, None], new, 0)
        both = forward + backward
        total = np.logaddexp(both[:, :, 0], both[:, :, 1])
        one = np.exp(both[:, :, 1] - total)
        off = np.where(mask, y - one, 0)
        edge = np.exp(forward[:, :-1, :, None] + trans + (unary + backward)[:, 1:, None, :] - total[:, 1:, None, None])
        gradient = np.concatenate([off.reshape(-1).astype(np.float32) @ flat, [off[:, 0].sum()],
                                   (seen - (edge * pairs[:, :, None, None]).sum(axis=(0, 1))).reshape(-1)]) / n
        gradient -= penalty * theta / n
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    trans = theta[-4:].reshape(2, 2).tolist()
    return BlockModel(dict(zip(names, theta.tolist())), float(theta[-5]), (tuple(trans[0]), tuple(trans[1])))


@lru_cache(1)
def default_model() -> BlockModel:
    """The model of the built-in labelled pages."""
    return train(labelled_pages())


def _extracted(model: BlockModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("html"):
                found = blocks(page.as_py() or "")
                texts.append(" ".join(b[0] for b, label in zip(found, model.labels(found)) if label))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return extract


def extract_main_text(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    ``text`` joins the blocks of the article by a space. A null or empty page, and one without an
    article, has an empty text. Repeated rows are extracted alike; other columns are ignored.
    """
    kind = {f.name: f.dataType.simpleString() for f in pages.schema}
    return map_batches(pages.select("page_id", "url", F.col("html").cast("string").alias("html")),
                       _extracted(model or default_model()),
                       f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars long")
