"""Token ids of documents in compressed shards.

A shard is a row of a Parquet table: the ids of consecutive documents, compressed by
Re-Pair. Frequent pairs of neighbouring ids are replaced by new symbols, again and again,
and the shard keeps a rule for each new symbol. Pairs never span two documents, so any
document, or any range of its ids, can be read without expanding the rest of the shard.

Columns of a shard: part and chunk (its place in the order), doc_ids, symbol_ends (where each
document's symbols end), token_ends (the same in ids), n_terminals, rules (pairs of symbols,
the first of which is symbol n_terminals), lengths (ids that each rule expands to) and
symbols. All but doc_ids are little-endian integers, symbols of 2 bytes if they fit.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from settlekit.llm.storage import map_batches
from settlekit.llm.text_batches import SPACE_BYTES, slices, text_bytes

END_ID = 2
#: A shard closes after the document that brings it to so many ids.
SHARD_IDS = 1 << 21
#: Each round replaces the most frequent pairs at once, until none occurs often enough to pay for its rule.
PAIRS_PER_ROUND, LEAST_COUNT = 3000, 12
#: So many symbols fit 2 bytes. One more would widen all others, which costs more than further rules save.
SHORT_SYMBOLS = 1 << 16
#: Pieces of text whose ids a worker remembers, about 65 MB. It keeps them after its task, beside whatever runs next.
REMEMBERED_PIECES = 400_000
#: Bytes of text encoded at once. Each distinct piece in them is looked up once.
ENCODED_BYTES = 1 << 22

SHARDS = ("part int, chunk int, doc_ids array<long>, symbol_ends binary, token_ends binary, "
          "n_terminals int, rules binary, lengths binary, symbols binary")


# --- tokenizing --------------------------------------------------------------------------

LETTER, DIGIT, SIGN, SPACE, OTHER, UNSURE = range(6)


@lru_cache(1)
def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, np.uint8)
    for b in range(128):
        kinds[b] = LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else SIGN
    kinds[list(SPACE_BYTES)] = SPACE
    kinds[[*range(28, 32), 0xC2, 0xE1, 0xE2, 0xE3]] = UNSURE  # characters that begin so may be white space
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start in UTF-8 texts that begin at ``offsets``, with the end last.

    A byte-level tokenizer splits a text into words before it merges anything. Pieces start only
    where it splits whatever stands around: between ASCII letters, digits and signs, before white space, and after a
    single line break. A space belongs to the word behind it, and an apostrophe may.
    """
    kinds = _byte_kinds()[data]
    for i in (1, 2):  # the later bytes of characters that may be white space
        begins = np.flatnonzero(data[:-i] >= (0xC2 if i == 1 else 0xE1)) if len(data) > i else np.zeros(0, np.int64)
        kinds[begins[_byte_kinds()[data[begins]] == UNSURE] + i] = UNSURE
    left, right = kinds[:-1], kinds[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (left != right) & (left < SPACE) & (right < SPACE) & ((data[:-1] != 39) | (right != LETTER))
    cut[1:-1] |= (right == SPACE) & (left != SPACE) & (left != UNSURE)
    alone = np.flatnonzero((left == SPACE) & (right != SPACE) & (right != UNSURE) & (data[:-1] != 32))
    cut[alone[cut[alone]] + 1] = True
    cut[offsets] = True
    return np.flatnonzero(cut)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[i]`` to ``starts[i] + lengths[i]`` for each i in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@lru_cache(1)
def _byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from U+0100 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in seen else next(others)) for b in range(256))


def is_word(piece: bytes) -> bool:
    """Whether a piece is one run of Latin, Greek or Cyrillic letters, with a space before it or none.

    No tokenizer splits it further. Later alphabets are left out, as libraries may disagree on what is a letter there.
    """
    word = piece[piece[:1] == b" ":]
    return word.isalpha() or (not word.isascii() and max(word) < 0xD4 and word.decode().isalpha())


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths.sum())), lengths


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    The library encodes each distinct piece of the texts (see ``piece_starts``) once, and its ids are
    remembered. Texts with added tokens in them are encoded whole, and so are all texts if the file
    normalizes them or splits them in another way.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.n_terminals = self.tokenizer.get_vocab_size()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        splitter = self.tokenizer.pre_tokenizer
        rules = json.loads(splitter.__getstate__()) if splitter else {}
        self.by_piece = (self.tokenizer.normalizer is None and rules.get("type") == "ByteLevel"
                         and rules.get("use_regex", True) and not rules["add_prefix_space"])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(1 << 20, np.uint32), np.zeros(REMEMBERED_PIECES + 1, np.int64)
        self.again = np.zeros(REMEMBERED_PIECES + 1, bool)  # pieces that occurred again since they were remembered

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        return _joined([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that are words (see ``is_word``). They only need to be merged."""
        merge, letters = self.tokenizer.model.tokenize, _byte_letters()
        spelt = b"\n".join(words).decode("latin-1").translate(letters).split(letters[10]) if words else []
        return _joined([[token.id for token in merge(w)] for w in spelt])

    def _ids(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered pieces in a row, and how many each has."""
        lengths = self.ends[places + 1] - self.ends[places]
        return self.ids[ragged(self.ends[places], lengths)], lengths

    def _remember(self, pieces: list[bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        n = len(self.known)
        first = self.ends[n]
        if first + len(ids) > len(self.ids):
            self.ids = np.append(self.ids[:first], np.zeros(first + 2 * len(ids), np.uint32))
        self.ids[first : first + len(ids)] = ids
        if n + len(pieces) >= len(self.ends):
            self.ends = np.append(self.ends, np.zeros(len(pieces), np.int64))
            self.again = np.append(self.again, np.zeros(len(pieces), bool))
        self.ends[n + 1 : n + 1 + len(pieces)] = first + np.cumsum(lengths)
        self.known.update(zip(pieces, range(n, n + len(pieces))))

    def _keep_recurring(self) -> None:
        """Forget the pieces that did not occur again."""
        pieces = [p for p, again in zip(self.known, self.again.tolist()) if again]
        found = self._ids(np.flatnonzero(self.again))
        self._forget()
        self._remember(pieces, *found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has. A null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.full(len(texts), not self.by_piece)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if whole.all():
            return self._whole(texts.to_pylist())
        if whole.any():
            runs = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
            parts = [self._whole(run.to_pylist()) if whole[a] else self.encode(run)
                     for a, b in zip(runs, np.append(runs[1:], len(whole))) for run in [texts.slice(a, b - a)]]
            return tuple(map(np.concatenate, zip(*parts)))
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = piece_starts(data, offsets)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_PIECES:
            self._keep_recurring()
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        self.again[place[place >= 0]] = True
        missing = np.flatnonzero(place < 0)
        new = [distinct[i] for i in missing.tolist()]
        words = [p for p in new if is_word(p)]
        self._remember(words, *self._words(words))
        others = [p for p in new if not is_word(p)]
        self._remember(others, *self._whole([p.decode() for p in others]))
        place[missing] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        ids, lengths = self._ids(place[pieces.indices.to_numpy()])
        return ids, np.diff(np.append(0, np.cumsum(lengths))[np.searchsorted(starts, offsets)])


@lru_cache(1)
def text_encoder(path: str) -> TextEncoder:
    """A worker keeps the encoder, and what it remembers, for its next tasks."""
    return TextEncoder(path)


# --- Re-Pair -----------------------------------------------------------------------------

def compress(ids: np.ndarray, ends: np.ndarray, n_terminals: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, their document ends, rules) of ``ids`` with documents that end at ``ends``."""
    short = n_terminals < SHORT_SYMBOLS
    kind, bits = (np.uint32, 16) if short else (np.uint64, 32)  # of a pair, and of a symbol in it
    across = np.iinfo(kind).max  # a pair of two documents; no symbol is that large
    symbols, rules = ids.astype(kind), [np.zeros((0, 2), np.int64)]
    ends, top = ends.copy(), n_terminals
    while len(symbols) > 1:
        most = min(PAIRS_PER_ROUND, SHORT_SYMBOLS - top) if short else PAIRS_PER_ROUND
        if not most:
            break
        pair = (symbols[:-1] << kind(bits)) | symbols[1:]
        pair[ends[(ends > 0) & (ends < len(symbols))] - 1] = across
        ordered = np.sort(pair)
        at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        count = np.diff(np.append(at, len(ordered)))
        often = np.flatnonzero(count >= LEAST_COUNT)
        found, count = ordered[at[often]], count[often]
        found, count = found[found != across], count[found != across]
        if not len(found):
            break
        if len(found) > most:
            found = found[np.argsort(-count, kind="stable")[:most]]
        chosen = np.sort(found).astype(np.int64)
        rule_pairs = np.stack([chosen >> bits, chosen & ((1 << bits) - 1)], axis=1)
        # A table of rules by the numbers of their first and second symbols, 0 for symbols in no rule.
        first, second = np.zeros((2, top), np.int32)
        (a, row), (b, column) = (np.unique(x, return_inverse=True) for x in rule_pairs.T)
        first[a], second[b] = np.arange(1, len(a) + 1) * (len(b) + 1), np.arange(1, len(b) + 1)
        table = np.zeros((len(a) + 1) * (len(b) + 1), np.int16)
        table[(row + 1) * (len(b) + 1) + column + 1] = np.arange(1, len(chosen) + 1)
        rule = table[first[symbols[:-1]] + second[symbols[1:]]]
        rule[pair == across] = 0
        match = np.flatnonzero(rule)
        # Of matches that overlap, every second one counts, from the left.
        run = np.append(True, np.diff(match) > 1)[: len(match)]
        place = np.arange(len(match)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        match = match[place % 2 == 0]
        symbols[match] = top - 1 + rule[match].astype(np.int64)
        keep = np.ones(len(symbols), bool)
        keep[match + 1] = False
        ends = ends - np.searchsorted(match + 1, ends)
        symbols = symbols[keep]
        rules.append(rule_pairs)
        top += len(chosen)
    return symbols, ends, np.concatenate(rules)


def expansion_lengths(rules: np.ndarray, n_terminals: int) -> np.ndarray:
    """How many ids each rule stands for. Rules only name earlier symbols."""
    lengths = np.zeros(len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[i] = (1 if a < n_terminals else lengths[a - n_terminals]) + (1 if b < n_terminals else lengths[b - n_terminals])
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, n_terminals: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    # Each distinct symbol is expanded once, and then copied to where it occurs.
    used = np.zeros(n_terminals + len(rules), bool)
    used[symbols] = True
    distinct = np.flatnonzero(used)
    size = np.ones(len(used), np.int64)
    size[n_terminals:] = lengths
    starts = np.zeros(len(used), np.int64)
    starts[distinct] = np.cumsum(size[distinct]) - size[distinct]
    ids = distinct
    while len(large := np.flatnonzero(ids >= n_terminals)):
        times = np.ones(len(ids), np.int64)
        times[large] = 2
        at = np.cumsum(times) - times
        out = np.repeat(ids, times)
        pairs = rules[ids[large] - n_terminals]
        out[at[large]], out[at[large] + 1] = pairs[:, 0], pairs[:, 1]
        ids = out
    return ids.astype(np.uint32)[ragged(starts[symbols], size[symbols])]


def id_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, n_terminals: int,
             first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of what ``symbols`` stand for; only the symbols around them are expanded."""
    size = np.ones(len(symbols), np.int64)
    large = symbols >= n_terminals
    size[large] = lengths[symbols[large].astype(np.int64) - n_terminals]
    ends = np.cumsum(size)
    a, b = np.searchsorted(ends, first, side="right"), np.searchsorted(ends, last, side="left") + 1
    start = ends[a - 1] if a else 0
    return expand(symbols[a:b], rules, lengths, n_terminals)[first - start : last - start]


# --- files -------------------------------------------------------------------------------

def _shard(part: int, chunk: int, doc_ids: list, ids: list[np.ndarray], lengths: list[np.ndarray],
           n_terminals: int) -> pa.RecordBatch:
    token_ends = np.cumsum(np.concatenate(lengths))
    symbols, ends, rules = compress(np.concatenate(ids), token_ends, n_terminals)
    kind = "<u2" if n_terminals + len(rules) <= SHORT_SYMBOLS else "<u4"
    binary = [x.astype(t).tobytes() for x, t in (
        (ends, "<i8"), (token_ends, "<i8"), (rules, "<u4"), (expansion_lengths(rules, n_terminals), "<i8"), (symbols, kind))]
    columns = [pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
               pa.array([binary[0]]), pa.array([binary[1]]), pa.array([n_terminals], pa.int32()),
               *(pa.array([x]) for x in binary[2:])]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in SHARDS.split(", ")])


def _shards(tokenizer_path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = text_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        doc_ids, ids, lengths, size = [], [], [], 0
        for batch in batches:
            for rows in slices(batch, "text", ENCODED_BYTES):
                found, length = encoder.encode(rows.column("text"))
                found = np.insert(found, np.cumsum(length), end_id)
                ends, first = np.append(0, np.cumsum(length + 1)), 0
                while first < len(length):
                    last = min(int(np.searchsorted(ends, ends[first] + SHARD_IDS - size)), len(length))
                    doc_ids += rows.column("doc_id")[first:last].to_pylist()
                    ids.append(found[ends[first] : ends[last]])
                    lengths.append(length[first:last] + 1)
                    size += ends[last] - ends[first]
                    if size >= SHARD_IDS:
                        yield _shard(part, chunk, doc_ids, ids, lengths, encoder.n_terminals)
                        doc_ids, ids, lengths, size, chunk = [], [], [], 0, chunk + 1
                    first = last
        if ids:
            yield _shard(part, chunk, doc_ids, ids, lengths, encoder.n_terminals)

    return write


def write_token_shards(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write the ids of all texts in ascending order of doc_id, each followed by ``end_id``, to a new folder.

    A null text is empty and has only its end. Documents without an id come first, and those
    with equal ids are ordered by their texts. Other columns are ignored. ``tokenizer_path``
    is a byte-level BPE file of the tokenizers library that every executor can open.
    """
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text")))
    (map_batches(ordered, _shards(tokenizer_path, end_id), SHARDS)
     .write.option("compression", "zstd").parquet(path))


def _documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in range(batch.num_rows):
            row = {name: batch.column(i)[shard].as_py() for i, name in enumerate(batch.schema.names)}
            kind = "<u2" if row["n_terminals"] + len(row["rules"]) // 8 <= SHORT_SYMBOLS else "<u4"
            rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
            ids = expand(np.frombuffer(row["symbols"], kind), rules, np.frombuffer(row["lengths"], "<i8"),
                         row["n_terminals"]).astype("<u4")
            ends = np.frombuffer(row["token_ends"], "<i8")
            starts = np.append(0, ends[:-1])
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * n, pa.int32()), pa.array([row["chunk"]] * n, pa.int32()),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts),
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                ["part", "chunk", "doc_id", "at", "n_tokens", "ids_crc32"])


def token_shard_index(spark: SparkSession, path: str) -> DataFrame:
    """Read shards back: per document doc_id, start (ids before it in all shards), n_tokens and ids_crc32."""
    shards = spark.read.schema(SHARDS).parquet(path)
    documents = map_batches(
        shards, _documents_of, "part int, chunk int, doc_id long, at long, n_tokens long, ids_crc32 long")
    # The last value of token_ends, 8 bytes from its end. A row for each shard of two million ids.
    last = F.concat(*(F.substring("token_ends", -i, 1) for i in range(1, 9)))
    sizes = shards.select(F.col("part").alias("p"), F.col("chunk").alias("c"),
                          F.conv(F.hex(last), 16, 10).cast("long").alias("ids"))
    before = W.orderBy("p", "c").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("p", "c", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return (documents.join(starts, (F.col("part") == F.col("p")) & (F.col("chunk") == F.col("c")))
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))
