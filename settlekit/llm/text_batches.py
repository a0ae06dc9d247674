"""Texts of Arrow batches as byte arrays, for numpy work over many documents at once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = re.compile(r"[\t-\r ]")
#: Bytes of text handled at once. A longer document is a slice of its own.
SLICE_BYTES = 1 << 19


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts take about ``limit`` bytes."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters that end at ASCII white space, so that no word is cut."""
    first = 0
    while first < len(text):
        end = _SPACE.search(text, first + size) if first + size < len(text) else None
        last = end.start() if end else len(text)
        yield text[first:last]
        first = last


def spans(first: int, last: int, size: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """The places from ``first`` to ``last`` in runs, for work whose arrays would grow with a long text."""
    for a in range(first, last, size):
        yield a, min(a + size, last)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts, with the end last. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit numbers (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: ASCII white space.
SPACE_BYTES = (9, 10, 11, 12, 13, 32)


@lru_cache(2)
def _word_bytes(exact: bool) -> np.ndarray:
    """A random number for each byte that words consist of, 0 for all others.

    ``exact`` words are runs of anything but white space. Otherwise they are runs of ASCII letters
    and digits, in either case, and of all bytes beyond ASCII.
    """
    table = mixed_bits(np.arange(256, dtype=np.uint64)) | np.uint64(1)
    if exact:
        table[list(SPACE_BYTES)] = 0
    else:
        table[65:91] = table[97:123]
        table[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return table


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x2545F4914F6CDD1D
    inverse = pow(base, -1, 1 << 64)
    factors = np.full((2, n), 1, np.uint64)
    factors[:, 1:] = np.array([[base], [inverse]], np.uint64)
    return tuple(np.cumprod(factors, axis=1))


def word_hashes(data: np.ndarray, offsets: np.ndarray, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (see ``_word_bytes``), and the number of the text that it is in.

    The bytes are worked through in pieces that end between words, so the memory needed grows with the number of words.
    """
    hashes, starts, first = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while first < len(data):
        last = _word_end(data, first + SLICE_BYTES, exact)
        edges = offsets[np.searchsorted(offsets, first, side="right") : np.searchsorted(offsets, last)]
        found = _piece_hashes(data[first:last], edges - first, exact)
        hashes.append(found[0])
        starts.append(found[1] + first)
        first = last
    return np.concatenate(hashes), np.searchsorted(offsets, np.concatenate(starts), side="right") - 1


def _word_end(data: np.ndarray, place: int, exact: bool) -> int:
    """The first place from ``place`` on that is in no word, or the end."""
    for a, b in spans(place, len(data), 4096):
        outside = _word_bytes(exact)[data[a:b]] == 0
        if outside.any():
            return a + int(outside.argmax())
    return len(data)


def _piece_hashes(data: np.ndarray, edges: np.ndarray, exact: bool) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and first places of the words in ``data``, where other texts begin at ``edges``."""
    values = _word_bytes(exact)[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]  # a word ends with its text
    starts = np.flatnonzero(begins)
    # Sums of value * base^position between two places, moved to position 0.
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[: len(data)])])
    bounds = np.append(starts, len(data))
    return mixed_bits((sums[bounds[1:]] - sums[bounds[:-1]]) * down[starts]), starts


def shingles(hashes: np.ndarray, text_of: np.ndarray, n_texts: int, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``length`` words and its text; a text of fewer words, but not none, is one shingle."""
    count = np.bincount(text_of, minlength=n_texts)
    ends = np.cumsum(count)
    firsts = ends - count
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    values, keep = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), bool)
    for a, b in spans(0, len(hashes)):
        place, value = np.arange(a, b), values[a:b]
        left = ends[text_of[a:b]] - place
        for i in range(length):
            value = mixed_bits(value ^ np.where(left > i, padded[a + i : b + i], np.uint64(i)))
        values[a:b], keep[a:b] = value, (left >= length) | (place == firsts[text_of[a:b]])
    return values[keep], text_of[keep]
