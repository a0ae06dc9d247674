"""Texts to subword ids and back by byte pair encoding, as a vocabulary file of the tokenizers library says.

A word is a row of parts, and beside it a row with the rank of the merge at each boundary between
two parts. Its least rank is looked for again and again: that boundary is deleted and the ranks
on both sides are looked up anew. Words are short, so scanning a contiguous row beats any
cleverer structure, and numpy does it for thousands of words at once. Words of very many parts
go through a heap instead. Ids are written as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from settlekit.llm.storage import map_batches
from settlekit.llm.text_batches import pieces, slices

#: A worker remembers the ids of words up to so many characters, and of about so many words (100 MB).
REMEMBERED_LENGTH, REMEMBERED_WORDS = 40, 500_000
#: Parts of a word from which a heap finds the next merge sooner than a scan.
MANY_PARTS = 64
#: The rank of a boundary that can't be deleted.
NONE = np.int32(2**31 - 1)

#: White space as the tokenizers library sees it; Python's ``split`` would also take U+001C to U+001F.
_WORDS = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


class Vocabulary:
    """What a vocabulary file says: tokens, merges, and how the library cleans and splits a text.

    The file has to describe BPE with a word-end suffix that never joins words across white space,
    and have no decoder; others raise a ValueError.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or config["decoder"]:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends and without a decoder")
        self.word_end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        tokenizer = Tokenizer.from_file(path)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str

        added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.added = {content: np.array([i], "<u4").tobytes() for content, i in added.items()}
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})")
        self.tokens = [""] * (max([*self.ids.values(), *added.values()]) + 1)
        for token, i in [*self.ids.items(), *added.items()]:
            self.tokens[i] = token

        pairs = np.array([[self.ids[a], self.ids[b], self.ids[a + b]] for a, b in model["merges"]], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self._rank_of = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = np.append(keys[self._rank_of], -1)
        self._rank_of = np.append(self._rank_of, NONE)
        self.merged = pairs[:, 2].astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each two tokens, or NONE."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._keys[:-1], keys)
        return np.where(self._keys[at] == keys, self._rank_of[at], NONE)

    def first_parts(self, word: str) -> list[int]:
        """The tokens of the single characters of a word, the last one with the word end."""
        return [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.word_end]]


def merge_by_scanning(parts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge the parts of many words, one word in each row. Rows are filled up with -1, and the last column holds nothing else."""
    ranks, column = vocabulary.ranks(parts[:, :-1], parts[:, 1:]), np.arange(parts.shape[1])
    out, live = parts.copy(), np.arange(len(parts))
    while len(live):
        row, at = np.arange(len(live)), ranks.argmin(axis=1)
        least = ranks[row, at]
        if least.max() == NONE:  # some words are done
            done, more = least == NONE, least < NONE
            out[live[done]] = parts[done]
            live, parts, ranks = live[more], parts[more], ranks[more]
            continue
        behind = column > at[:, None]
        parts = np.where(behind, np.pad(parts[:, 1:], ((0, 0), (0, 1)), constant_values=-1), parts)
        ranks = np.where(behind[:, 1:], np.pad(ranks[:, 1:], ((0, 0), (0, 1)), constant_values=NONE), ranks)
        parts[row, at] = vocabulary.merged[least]
        # Before the first part and after the last one is a -1, which merges with nothing.
        ranks[row, at] = vocabulary.ranks(parts[row, at], parts[row, at + 1])
        ranks[row, at - 1] = vocabulary.ranks(parts[row, at - 1], parts[row, at])
    return out


def merge_by_heap(parts: list[int], vocabulary: Vocabulary) -> list[int]:
    """The same for one word, in n log n steps for n parts."""
    parts, after, before = [*parts, -1], [*range(1, len(parts) + 1), -1], [*range(-1, len(parts))]
    ranks = vocabulary.ranks(np.array(parts[:-1]), np.array(parts[1:]))
    heap = [(int(ranks[i]), i, parts[i], parts[i + 1]) for i in np.flatnonzero(ranks < NONE).tolist()]
    heapq.heapify(heap)
    while heap:
        rank, i, left, right = heapq.heappop(heap)
        if parts[i] != left or parts[j := after[i]] != right:
            continue  # one of the two has been merged since
        parts[i], parts[j] = int(vocabulary.merged[rank]), -1
        after[i] = after[j]
        before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] >= 0:
                new = int(vocabulary.ranks(np.int64(parts[k]), np.int64(parts[after[k]])))
                if new < NONE:
                    heapq.heappush(heap, (new, k, parts[k], parts[after[k]]))
    return [p for p in parts if p >= 0]


def encode_words(words: list[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """The ids of words as the vocabulary splits them off."""
    found, by_length = {}, {}
    for word in words:
        by_length.setdefault(-(-len(word) // 4), []).append(word)
    for group in by_length.values():
        rows = list(map(vocabulary.first_parts, group))
        width = max(map(len, rows)) + 1
        if width > MANY_PARTS:
            found |= {w: np.array(merge_by_heap(r, vocabulary), "<u4").tobytes() for w, r in zip(group, rows)}
            continue
        merged = merge_by_scanning(np.array([r + [-1] * (width - len(r)) for r in rows], np.int32), vocabulary)
        sizes, data = 4 * (merged >= 0).sum(axis=1), merged.astype("<u4").tobytes()
        found |= {w: data[i : i + n] for w, i, n in zip(group, range(0, len(data), 4 * width), sizes.tolist())}
    return found


class Encoder:
    """From texts to ids. It remembers the ids of strings between white space."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def _encoded(self, strings: list[str]) -> dict[str, bytes]:
        """The ids of strings without white space."""
        v, found = self.vocabulary, {}
        named = [s for s in strings if v.added_pattern.search(s)]
        if named:  # tokens by name, and what lies between them
            parts = {s: [x for x in v.added_pattern.split(s) if x] for s in named}
            between = self._encoded(list({x for p in parts.values() for x in p if x not in v.added}))
            found = {s: b"".join(v.added.get(x) or between[x] for x in p) for s, p in parts.items()}
        plain = [s for s in strings if s not in found]
        # All of them are cleaned and split at once. The space between two stays one.
        text = v.normalize(" ".join(plain))
        words = v.split(text)
        ids = encode_words(list({w for w, _ in words}), v)
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
        owner = np.searchsorted(spaces, np.array([at for _, (at, _) in words], np.int64))
        ends = np.searchsorted(owner, np.arange(len(plain)), side="right").tolist()
        values = [ids[w] for w, _ in words]
        return found | {s: b"".join(values[a:b]) for s, a, b in zip(plain, [0, *ends], ends)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        strings = [_WORDS.findall(t) if _SEPARATORS.search(t) else t.split() for t in texts]
        new = [s for s in set(chain.from_iterable(strings)) if s not in self.known]
        self.known.update(self._encoded(new))
        ids = [b"".join(map(self.known.__getitem__, x)) for x in strings]
        for long in (s for s in new if len(s) > REMEMBERED_LENGTH):
            del self.known[long]
        return ids


def decode(ids: bytes, vocabulary: Vocabulary) -> str:
    """The tokens of ``ids`` with a space between each two, which is how a vocabulary without a decoder reads."""
    return " ".join(map(vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def vocabulary_of(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(1)
def encoder_of(path: str) -> Encoder:
    """The encoder of a vocabulary file. A worker keeps it, and what it remembers, for its next tasks."""
    return Encoder(vocabulary_of(path))


def _encoded(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(path)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                if len(texts) == 1:  # perhaps a very long one
                    ids = [b"".join(encoder.encode([piece])[0] for piece in pieces(texts[0]))]
                else:
                    ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return encode


def encoded_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per row of ``documents`` its doc_id and ``ids``, those of its whole text.

    A null text counts as empty and has no ids. The name of an added token in a text becomes that
    token. Repeated rows stay, other columns are ignored, and an empty table gives an empty one.
    ``vocabulary_path`` is a file that every executor can open.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.selectExpr("doc_id", "CAST(text AS string) AS text"),
                       _encoded(vocabulary_path), f"doc_id {kind}, ids binary")


def _decoded(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(path)
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = pa.array([decode(x or b"", vocabulary) for x in part.column("ids").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return read


def decoded_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per row of ``encoded`` (see ``encoded_documents``) its doc_id, its ids and the ``text`` that they read as.

    Null or no ids read as an empty text.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", "ids"), _decoded(vocabulary_path), f"doc_id {kind}, ids binary, text string")


def encoding_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document n_tokens, and SHA-256 digests of its ids and of what they are decoded to."""
    texts = decoded_documents(encoded_documents(documents, vocabulary_path), vocabulary_path)
    return texts.selectExpr("doc_id", "CAST(octet_length(ids) / 4 AS long) AS n_tokens", "sha2(ids, 256) AS ids_sha256",
                            "sha2(text, 256) AS decoded_sha256")
