"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

1. One pass over the texts makes a fingerprint of each document's words and a BagMinHash
   signature of its multiset of five-word shingles.
2. Documents with equal fingerprints are one class at once, whatever their number.
3. Signatures are cut into bands. In every bucket of equal bands the members are compared
   with one centre, and the overlap of the multisets is verified from the texts.
4. Linked documents form groups (connected components). Documents in buckets that still hold
   several groups get a longer signature with more selective bands, which takes apart the
   crowds that only share a common passage. There, too, members meet their centre first, and
   then, block by block, all members of other groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.storage import map_batches, stored
from settlekit.llm.text_batches import mixed_bits, shingles, slices, spans, text_bytes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands and their rows, for all documents and then for those in crowded buckets. At similarity 0.8 a
#: pair shares none of 16 bands of 4 with a probability of 0.0002, and none of 40 bands of 8 with 0.0006.
LEVELS = ((16, 4), (40, 8))


#: Document ids that may go to every executor, about 100 MB there; more are joined by a shuffle.
IDS_PER_BROADCAST = 2_000_000
#: Members of a bucket that are compared at once.
BLOCK_MEMBERS = 128


# --- signatures --------------------------------------------------------------------------

def _exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)


def bag_min_hash(shingle: np.ndarray, text_of: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """BagMinHash signatures (texts x size) of multisets of shingles.

    Weights are counts, so the levels of the discretisation are 1, 2, 3, ... Every element
    has a Poisson process over the levels (0, 1], (1, 2], (2, 4], (4, 8], ..., whose points
    come in rising order; a point falls on a random level of its interval and counts if the
    element's weight reaches that level. A register keeps its first point. Points beyond the
    time at which all registers of a text are filled are never made, which leaves a few
    points for each element of a long text. The share of equal registers of two texts is an
    unbiased estimate of their weighted Jaccard similarity. A text without shingles gets zeros.
    """
    signature = np.zeros((n_texts, size), np.uint64)
    if not len(shingle):
        return signature
    order = np.lexsort((shingle, text_of))
    shingle, text_of = shingle[order], text_of[order]
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (text_of[1:] != text_of[:-1]))
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, len(shingle)))
    total = np.bincount(text_of, minlength=n_texts)
    shingle, text_of = shingle[at], text_of[at]

    todo, spread = total > 0, np.log(size) + 3.0
    while todo.any():
        limit = spread * size / np.maximum(total, 1)
        first = np.full(n_texts * size, np.inf)
        owner = np.zeros(n_texts * size, np.uint64)
        for a, b in spans(0, len(shingle)):
            part = np.flatnonzero(todo[text_of[a:b]]) + a
            if len(part):
                _draw_points(shingle[part], text_of[part], weight[part], limit, size, first, owner)
        filled = np.isfinite(first).reshape(n_texts, size).all(axis=1) & todo
        signature[filled] = owner.reshape(n_texts, size)[filled]
        todo &= ~filled
        spread *= 2
    return signature


def _draw_points(shingle: np.ndarray, text_of: np.ndarray, weight: np.ndarray, limit: np.ndarray, size: int,
                 first: np.ndarray, owner: np.ndarray) -> None:
    """Put the points that some elements have before their text's ``limit`` into its registers: times in ``first``, points in ``owner``."""
    # One process for each element and interval (low, low + width] that its weight reaches into.
    levels = [0, *(1 << i for i in range(int(weight.max() - 1).bit_length()))]
    member = [np.flatnonzero(weight > low) for low in levels]
    low = np.repeat(levels, [len(m) for m in member])
    member = np.concatenate(member)
    width = np.maximum(low, 1)
    seed = mixed_bits(shingle[member] ^ mixed_bits(low.astype(np.uint64)))
    text_of, weight = text_of[member], weight[member]
    running, time, made = np.arange(len(member)), np.zeros(len(member)), 0
    while len(running):
        # Few processes go on for long: make more of their points at once.
        steps = min(64, max(1, 20_000 // len(running)))
        number = np.arange(made, made + steps, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        bits = mixed_bits(seed[running, None] + number)
        gap = _exponential(bits) / width[running, None]
        gap[:, 0] += time
        times = np.cumsum(gap, axis=1)
        row, column = np.nonzero(times < limit[text_of[running], None])
        process, point = running[row], mixed_bits(bits[row, column])
        level = low[process] + 1 + ((point >> np.uint64(32)) % width[process].astype(np.uint64)).astype(np.int64)
        hit = level <= weight[process]
        register = (text_of[process] * size + (point % np.uint64(size)).astype(np.int64))[hit]
        when, point = times[row, column][hit], point[hit]
        np.minimum.at(first, register, when)
        best = first[register] == when
        owner[register[best]] = point[best]
        alive = times[:, -1] < limit[text_of[running]]
        running, time, made = running[alive], times[alive, -1], made + steps


def _elements(shingle: np.ndarray, text_of: np.ndarray, n_texts: int) -> list[bytes]:
    """Each text's multiset as a set of 32-bit hashes: of each shingle together with how often it came before."""
    order = np.lexsort((shingle, text_of))
    shingle, text_of = shingle[order], text_of[order]
    first = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (text_of[1:] != text_of[:-1]))[: len(shingle)])
    earlier = np.arange(len(shingle)) - np.repeat(first, np.diff(np.append(first, len(shingle))))
    hashes = (mixed_bits(shingle ^ mixed_bits(earlier.astype(np.uint64))) >> np.uint64(32)).astype(np.uint32)
    ends = np.searchsorted(text_of, np.arange(n_texts + 1))
    return [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


def _fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Of each text the number of words and two hashes of their sequence; and the shingles of all texts."""
    n, (words, text_of) = len(texts), word_hashes(*text_bytes(texts))
    count = np.bincount(text_of, minlength=n)
    firsts, prints = np.cumsum(count) - count, np.zeros((2, n), np.uint64)
    for a, b in spans(0, len(words)):
        place = np.arange(a, b) - firsts[text_of[a:b]]
        for salt in (0, 1):
            np.add.at(prints[salt], text_of[a:b], mixed_bits(words[a:b] ^ mixed_bits((place * 2 + salt).astype(np.uint64))))
    return count, prints, shingles(words, text_of, n, SHINGLE_WORDS)


def _signed(bands: int, rows: int, with_elements: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                count, prints, found = _fingerprints(part.column("text"))
                registers = bag_min_hash(*found, n, bands * rows)
                band = np.zeros((n, bands), np.uint64)
                for i in range(rows):
                    band = mixed_bits(band ^ registers.reshape(n, bands, rows)[:, :, i])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count), *(pa.array(p.view(np.int64)) for p in prints),
                     pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands),
                                              pa.array(band.view(np.int64).reshape(-1))),
                     pa.array(_elements(*found, n) if with_elements else [b""] * n, pa.binary())],
                    ["doc_id", "n_words", "print_a", "print_b", "bands", "elements"])

    return sign


def signatures(texts: DataFrame, bands: int, rows: int, with_elements: bool = False) -> DataFrame:
    """doc_id, n_words, a 128-bit fingerprint of the word sequence (print_a, print_b), the band keys and, if asked for, the elements of the multiset."""
    return map_batches(texts, _signed(bands, rows, with_elements),
                       "doc_id long, n_words long, print_a long, print_b long, bands array<long>, elements binary")


# --- verification ------------------------------------------------------------------------

def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of the shingle multisets of text and other."""
    for batch in batches:
        for part in slices(batch, "text"):
            n, keys = part.num_rows, []
            for column in ("text", "other"):
                value, pair = shingles(*word_hashes(*text_bytes(part.column(column))), n, SHINGLE_WORDS)
                keys.append(_counted(pair, value))
            (pair_a, value_a, count_a), (pair_b, value_b, count_b) = keys
            pair, value = np.concatenate([pair_a, pair_b]), np.concatenate([value_a, value_b])
            count, order = np.concatenate([count_a, count_b]), np.lexsort((value, pair))
            pair, value, count = pair[order], value[order], count[order]
            both = np.flatnonzero((pair[1:] == pair[:-1]) & (value[1:] == value[:-1]))
            common = np.bincount(pair[both], np.minimum(count[both], count[both + 1]), n)
            total = np.bincount(pair, count, n)
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(common / np.maximum(total - common, 1))],
                ["a", "b", "similarity"])


def _counted(pair: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((value, pair))
    pair, value = pair[order], value[order]
    at = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (value[1:] != value[:-1]))[: len(pair)])
    return pair[at], value[at], np.diff(np.append(at, len(pair)))


def texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is in ``ids``. Few enough ids go to the texts, so that these aren't shuffled."""
    ids = stored(ids.distinct())
    return texts.join(F.broadcast(ids) if ids.count() <= IDS_PER_BROADCAST else ids, "doc_id", "left_semi")


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) of document ids whose texts reach the similarity."""
    pairs = stored(pairs)
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), texts)
    # Both joins sit right on their shuffles, so that adaptive execution can split a document with many pairs.
    one = pairs.join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
    two = one.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
    return (map_batches(two.select("a", "b", "text", "other"), _overlaps, "a long, b long, similarity double")
            .where(F.col("similarity") >= threshold).select("a", "b"))


# --- groups ------------------------------------------------------------------------------

def connected_groups(links: DataFrame) -> DataFrame:
    """(doc_id, group) for every document in ``links`` (a, b): group is the smallest id it is linked to by any path.

    Each round links neighbours to the smallest id around, first those above a document,
    then those below, until the links are stars. The rounds grow with the logarithm of the
    number of documents.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == state or not sums[0]:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("group")).union(
                links.select("b", "b").distinct())
        state = sums
        # Every link has a > b, so the smallest id around a document is below it or the document itself.
        around = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("b").alias("b")))).alias("l"))
        least = around.groupBy("l.a").agg(F.min("l.b").alias("m"))
        upper = links.select(F.col("b").alias("c"), F.col("a").alias("above")).join(least, F.col("c") == F.col("a")).select(
            F.col("above").alias("a"), F.col("m").alias("b"))
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(lower.union(least).distinct())


def _alike(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of a member of ``few`` and one of ``many``, of different groups, that reach the similarity."""
    def side(block: pa.StructArray) -> tuple[np.ndarray, ...]:
        heads, groups, elements = (block.field(k) for k in range(3))
        elements = elements.to_pylist()
        return (heads.to_numpy(), groups.to_numpy(), np.array([len(x) // 4 for x in elements]),
                np.frombuffer(b"".join(elements), np.uint32))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                head_a, group_a, size_a, a = side(batch.column("few")[i].values)
                head_b, group_b, size_b, b = side(batch.column("many")[i].values)
                known = np.unique(a)
                a, at = np.searchsorted(known, a), np.minimum(np.searchsorted(known, b), len(known) - 1)
                at[known[at] != b] = len(known)  # never marked
                starts, ends, marked = np.cumsum(size_b) - size_b, np.cumsum(size_a), np.zeros(len(known) + 1, np.int32)
                found_a, found_b = [], []
                for j in range(len(head_a)):
                    own = a[ends[j] - size_a[j] : ends[j]]
                    marked[own] = 1
                    common = np.add.reduceat(marked[at], starts)
                    marked[own] = 0
                    hit = (common >= threshold * (size_a[j] + size_b - common)) & (group_b != group_a[j])
                    found_b.append(head_b[hit])
                    found_a.append(np.full(hit.sum(), head_a[j]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (found_a, found_b)], ["a", "b"])

    return compare


def pairs_in_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of one bucket but different groups that reach the similarity, up to collisions of 32-bit hashes.

    ``members`` has bucket, head, group and elements. In each bucket, the members outside its largest
    group are compared with all members, block by block, so that no row is made for a mere comparison.
    """
    counts = members.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.sum("n").alias("all"),
                                         F.max("n").alias("most"))
    sized = members.join(sizes, "bucket")

    def blocks(rows: DataFrame, n: Column, name: str) -> DataFrame:
        number = F.pmod(F.xxhash64("head"), F.ceil(n / BLOCK_MEMBERS))
        return rows.groupBy("bucket", number.alias(f"{name}_no")).agg(F.collect_list(F.struct("head", "group", "elements")).alias(name))

    few = blocks(sized.where("group <> main"), F.col("all") - F.col("most"), "few")
    pairs = few.join(blocks(sized, F.col("all"), "many"), "bucket").select("few", "many")
    return map_batches(pairs, _alike(threshold), "a long, b long")


def _with_centres(members: DataFrame) -> DataFrame:
    """Buckets of at least two ``members`` (head, bands, group): bucket, head, group, centre and centre_group.

    The centre is the member with the most company in all its buckets. That finds the text
    that others were copied from: its copies are less like each other than like it.
    """
    buckets = stored(members.select("head", "group", F.posexplode("bands").alias("band", "key"))
                     .select("head", "group", F.xxhash64("band", "key").alias("bucket")))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    company = stored(buckets.join(sizes, "bucket"))
    company = company.join(company.groupBy("head").agg(F.sum("n").alias("company")), "head")
    first = F.max_by(F.struct("head", "group"), F.struct("company", -F.col("head")))
    centres = company.groupBy("bucket").agg(first.alias("c")).select(
        "bucket", F.col("c.head").alias("centre"), F.col("c.group").alias("centre_group"))
    return stored(company.select("bucket", "head", "group").join(centres, "bucket"))


def near_duplicate_groups(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id) for every row of ``documents`` (doc_id, text): group_id is the smallest doc_id of its group.

    Documents are linked if their multisets of five-word shingles reach the weighted Jaccard
    similarity ``threshold``; a text of one to four words is one shingle. Equal word sequences
    are always linked. Texts without words (null, empty, only punctuation) are each a group of
    their own, and so are rows without a doc_id, whose group_id is null. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(signatures(texts, *LEVELS[0]))
    has_words = signed.where("n_words > 0 AND doc_id IS NOT NULL")
    classes = stored(has_words.groupBy("print_a", "print_b").agg(
        F.min("doc_id").alias("head"), F.min_by("bands", "doc_id").alias("bands")))

    ordered = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links, members = None, classes.select("head", "bands")
    for level, (bands, rows) in enumerate(LEVELS):
        if level:
            crowd = texts_of(members.select(F.col("head").alias("doc_id")), texts)
            signed_again = stored(signatures(crowd, bands, rows, with_elements=True))
            elements = signed_again.select(F.col("doc_id").alias("head"), "elements")
            members = signed_again.select(F.col("doc_id").alias("head"), "bands").join(groups, "head", "left")
        else:
            members = members.withColumn("group", F.lit(None).cast("long"))
        buckets = _with_centres(members)
        stars = (buckets.where(~F.coalesce(F.col("group") == F.col("centre_group"), F.col("head") == F.col("centre")))
                 .select(*ordered("head", "centre")).distinct())
        similar = similar_pairs(stars, texts, threshold)
        groups = stored(connected_groups(similar if links is None else links.union(similar)).withColumnRenamed("doc_id", "head"))
        links = groups.select(F.col("head").alias("a"), F.col("group").alias("b"))  # says the same in fewer rows
        # What a centre didn't link may still be linked to another member.
        placed = buckets.select("bucket", "head").join(groups, "head", "left").withColumn("group", F.coalesce("group", "head"))
        still_open = (placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                      .where("low < high").select("bucket"))
        members = stored(placed.join(still_open, "bucket"))
    across = pairs_in_buckets(members.join(elements, "head"), threshold).select(*ordered("a", "b")).distinct()
    groups = connected_groups(links.union(similar_pairs(across, texts, threshold)))

    heads = classes.select("print_a", "print_b", "head").join(
        groups, F.col("head") == F.col("doc_id"), "left").select(
        "print_a", "print_b", F.coalesce("group", "head").alias("group_id"))
    grouped = has_words.select("doc_id", "print_a", "print_b").join(heads, ["print_a", "print_b"])
    alone = signed.where("n_words = 0 OR doc_id IS NULL").select("doc_id", F.col("doc_id").alias("group_id"))
    return grouped.select("doc_id", "group_id").union(alone)


def first_of_each_group(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``documents`` without near duplicates: of each group the row with the smallest doc_id stays.

    Of rows with equal doc_id in a group all stay or go together. Rows without a doc_id stay.
    """
    copies = near_duplicate_groups(documents, threshold).where("doc_id <> group_id").select(F.col("doc_id").alias("copy_id"))
    return documents.alias("d").join(copies.alias("c"), F.col("d.doc_id") == F.col("c.copy_id"), "left_anti")
