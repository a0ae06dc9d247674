"""Runs of words that repeat with a period, such as a menu or a sentence pasted again and again.

Suffixes of a text that share their first words lie side by side in its suffix array, as an LCP
interval; its depth is the number of words they share. A square is a passage that occurs twice in
a row. If its halves have the interval's depth and the text goes on otherwise behind it, its two
halves start suffixes in different children of the interval. So the suffixes of all children but
the largest look up, in the inverse suffix array, whether their neighbours at one depth to either
side belong to the interval too. No tree is built. Such a square ends a run, and rotating it to
the left finds where the run starts.

Only runs of at least four periods count, so suffixes are sorted only as far as four of them agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.storage import map_batches
from settlekit.llm.text_batches import pieces, slices

#: The least length of a run, in periods and in words.
LEAST_PERIODS, LEAST_WORDS = 4, 6

RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(starts of suffixes in their order, labels of all places by their next 1, 2, 4, ... words).

    ``words`` has equal numbers below its length for equal words. Places with equal labels are
    followed by equal words. Suffixes that agree with fewer than ``LEAST_PERIODS`` - 1 others in
    the first words are left out, or in any order, from there on.
    """
    n = len(words)
    starts = np.flatnonzero(np.bincount(words, minlength=1)[words] >= LEAST_PERIODS)
    starts = starts[np.argsort(words[starts], kind="stable")]
    label = np.arange(n, 2 * n + 1)  # unlike all others, and one for the end of the text
    key, places, step, levels = words[starts], np.arange(len(starts)), 1, []
    while len(places):
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        size = np.diff(np.append(first, len(key)))
        label[starts[places]] = np.repeat(places[first], size)
        levels.append(label.astype(np.int32))
        few = np.repeat(size < LEAST_PERIODS, size)
        label[starts[places[few]]] = places[few]  # from now on each has its own
        places = places[~few]
        at = starts[places]
        key = label[at] * (2 * n + 1) + label[np.minimum(at + step, n)]
        order = np.argsort(key, kind="stable")
        starts[places], key, step = at[order], key[order], 2 * step
    return starts, levels


def shared_words(starts: np.ndarray, levels: list[np.ndarray]) -> list[int]:
    """How many first words each suffix shares with the one before it in order."""
    a, b = starts[:-1].copy(), starts[1:].copy()
    for level in reversed(range(len(levels))):
        same = levels[level][a] == levels[level][b]
        a[same] += 1 << level
        b[same] += 1 << level
    return (b - starts[1:]).tolist()


def smaller_children(shared: list[int]) -> np.ndarray:
    """All children but the largest of each LCP interval of ``LEAST_PERIODS`` suffixes or more.

    Rows hold the child's first place in the suffix array, its end, those of the interval, and its depth.
    """
    found, stack = [], []
    for at, depth in enumerate(chain(shared, [0]), 1):
        first = at - 1
        while stack and stack[-1][1] > depth:
            first, above, splits = stack.pop()
            if at - first >= LEAST_PERIODS:
                bounds = [first, *splits, at]
                children = sorted(zip(bounds, bounds[1:]), key=lambda c: c[0] - c[1])
                found += [(a, b, first, at, above) for a, b in children[1:]]
        if depth and stack and stack[-1][1] == depth:
            stack[-1][2].append(at)
        elif depth:
            stack.append((first, depth, [at]))
    return np.array(found, np.int64).reshape(-1, 5)


def last_squares(n: int, starts: np.ndarray, children: np.ndarray) -> list[tuple[int, int]]:
    """(end, period) of the squares that end a repetition of ``LEAST_PERIODS`` periods, in this order."""
    size = children[:, 1] - children[:, 0]
    row = np.repeat(np.arange(len(children)), size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + children[row, 0]
    place = np.full(n + 1, -1)
    place[starts] = np.arange(len(starts))

    def inside(position: np.ndarray, row: np.ndarray, low: int) -> np.ndarray:
        """Whether suffixes lie between the places that columns ``low`` and ``low`` + 1 of their rows name."""
        p = np.where((position >= 0) & (position <= n), place[np.minimum(position, n)], -1)
        return (p >= children[row, low]) & (p < children[row, low + 1])

    suffix, depth, found = starts[at], children[row, 4], []
    for other, start in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
        hit = np.flatnonzero(inside(other, row, 2))
        hit = hit[~inside(other[hit], row[hit], 0)]
        for copies in range(1, LEAST_PERIODS - 1):
            hit = hit[inside(start[hit] - copies * depth[hit], row[hit], 2)]
        found.append(np.stack([start[hit] + 2 * depth[hit], depth[hit]], axis=1))
    return list(map(tuple, np.unique(np.concatenate(found), axis=0).tolist()))


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is a stretch of words with a smallest period, at least ``LEAST_PERIODS`` times as long
    and of ``LEAST_WORDS`` words or more, that no neighbouring word extends.
    """
    starts, levels = suffix_order(words)
    if not len(starts):
        return []
    runs, longest = [], {}  # longest: where the longest run with a certain end starts
    for end, period in last_squares(len(words), starts, smaller_children(shared_words(starts, levels))):
        start = end - LEAST_PERIODS * period
        if longest.get(end, end) <= start:
            continue  # the period is a multiple of that run's
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        if end - start >= LEAST_WORDS:
            runs.append((start, end - start, period))
            longest[end] = start
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repeats(text: str) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words without what repeats the first period of a run, joined by spaces."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__  # words are numbered as they come
    words = np.concatenate([np.zeros(0, np.int64), *(
        np.array(list(map(numbers.__getitem__, piece.encode().split())), np.int64) for piece in pieces(text))])
    runs, repeats = runs_of(words), np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeats[start + period] += 1
        repeats[start + length] -= 1
    kept = words[np.cumsum(repeats[:-1]) == 0]
    return runs, b" ".join(map(list(numbers).__getitem__, kept.tolist())).decode()


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        for part in slices(batch, "text"):
            rows = [without_repeats(t or "") for t in part.column("text").to_pylist()]
            runs = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in rows]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(runs, kind), pa.array([t for _, t in rows], pa.string())],
                                             ["doc_id", "runs", "text"])


def collapsed_documents(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` its doc_id, the ``runs`` of its text and the ``text`` with each run cut to one period.

    Words are what lies between ASCII white space, numbered from 0; the new text has one space
    between two words. Null and empty texts have no runs and give an empty text. Repeated rows
    stay, other columns are ignored, and an empty table gives an empty one.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.selectExpr("doc_id", "CAST(text AS string) AS text"), _collapsed,
                       f"doc_id {kind}, runs {RUNS}, text string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the shortest period. The
    digest of the runs covers a line ``start,length,period`` for each.
    """
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period AS periods, -r.start AS start, -r.period AS period, r.length AS length)))")
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return (collapsed_documents(documents).withColumn("best", best)
            .selectExpr("doc_id", "CAST(size(runs) AS long) AS n_runs", "-best.start AS start", "best.length AS length",
                        "-best.period AS period", "1000 * best.length DIV -best.period AS exponent_milli",
                        f"sha2({lines}, 256) AS runs_sha256", "sha2(text, 256) AS collapsed_sha256"))
