"""Quality rules for documents: plain counts, and how far a text is from its language.

One pass over the texts makes the counts and two histograms per document, of classes of
characters and of common words. Their sums over all documents of a language are the
references, and a document fails if its Jensen-Shannon distance to its language is far above
that of texts of the same language and of about its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from settlekit.llm.storage import map_batches, stored
from settlekit.llm.text_batches import SPACE_BYTES, mixed_bits, slices, spans, text_bytes, word_hashes

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
#: Texts with fewer words (for common words) or characters (for classes) aren't held to the references.
LEAST_WORDS_COMPARED, LEAST_CHARS_COMPARED = 50, 100
DISTANCES = ("class_distance", "word_distance")
#: A distance may be so many deviations above the median. A deviation is at least this share of the median,
#: as numbers, names and addresses in good texts move them further than chance.
MOST_DEVIATIONS, LEAST_DEVIATION = 4, 0.15
#: Fewer different texts don't show how distances spread.
LEAST_TEXTS = 20
#: The limits of languages that have fewer at every length.
RARE_LANGUAGE_LIMITS = {"class_distance": 0.28, "word_distance": 0.5}

#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it as was with be by on not he his are this at from or have an they which one you "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec son "
    "el los y se las por con una su para es del lo como más o pero sus ha me si sin sobre este ya entre cuando").split()
#: Lower case, upper case, digits, white space, sentence marks, other signs, beyond ASCII.
CLASSES = 7


def _class_of_bytes() -> np.ndarray:
    kinds = np.full(256, 5, np.int64)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 0, 1, 2, 6
    kinds[list(SPACE_BYTES)] = 3
    kinds[list(b".,;:!?'\"()-")] = 4
    return kinds


def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    words = sorted(set(COMMON_WORDS))
    data, offsets = text_bytes(pa.array(words))
    hashes, _ = word_hashes(data, offsets)
    order = np.argsort(hashes)
    return hashes[order], order


def repeated_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its words, and those inside five-word windows that occur in it more than once."""
    n = len(offsets) - 1
    words, text_of = word_hashes(data, offsets, exact=True)
    count = np.bincount(text_of, minlength=n)
    window = np.flatnonzero(np.repeat(np.cumsum(count), count) - np.arange(len(words)) >= WINDOW_WORDS)
    values = np.zeros(len(window), np.uint64)
    for a, b in spans(0, len(window)):
        value = values[a:b]
        for i in range(WINDOW_WORDS):
            value = mixed_bits(value ^ words[window[a:b] + i])
        values[a:b] = value ^ mixed_bits(text_of[window[a:b]].astype(np.uint64))  # windows of different texts differ
    order = np.argsort(values)
    values = values[order]
    same = values[1:] == values[:-1]
    again = window[order[np.append(same, False) | np.append(False, same)]] if len(window) else window
    change = np.zeros(len(words) + WINDOW_WORDS + 1, np.int64)
    change[again] += 1
    change[again + WINDOW_WORDS] -= 1
    return count, np.bincount(text_of[np.cumsum(change)[: len(words)] > 0], minlength=n)


def byte_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each of the 256 bytes occurs in each text."""
    counts = np.zeros((len(offsets) - 1, 256), np.int64)
    for i, row in enumerate(counts):
        for a, b in spans(offsets[i], offsets[i + 1]):
            row += np.bincount(data[a:b], minlength=256)
    return counts


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds, symbols = _class_of_bytes(), np.isin(np.arange(256), list(SYMBOLS))
    common, number = _common_hashes()
    begins = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a character
    visible = begins & (kinds != 3)
    for batch in batches:
        for part in slices(batch, "text"):
            n, (data, offsets) = part.num_rows, text_bytes(part.column("text"))
            found = byte_counts(data, offsets)
            per_text = lambda flags: found[:, flags].sum(axis=1)
            n_words, n_repeat = repeated_words(data, offsets)
            classes = np.stack([per_text(begins & (kinds == k)) for k in range(CLASSES)], axis=1)
            words, text_of = word_hashes(data, offsets)
            at = np.minimum(np.searchsorted(common, words), len(common) - 1)
            column = np.where(common[at] == words, number[at], len(common))
            width = len(common) + 1
            counts = np.bincount(text_of * width + column, minlength=n * width)
            lines = np.zeros(n, np.int64)
            for i in range(n):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                if b"\n" in text:
                    with_word = [x for x in text.split(b"\n") if x.strip()]
                    lines[i] = len(with_word) - len(set(with_word))
            lists = lambda x, k: pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * k),
                                                          pa.array(x.reshape(-1).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), pa.array(n_words.astype(np.int64)),
                 *(pa.array(x.astype(np.int64)) for x in (per_text(visible), per_text(symbols), lines, n_repeat)),
                 lists(classes, CLASSES), lists(counts, width)],
                ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common"])


def measure(documents: DataFrame) -> DataFrame:
    """The counts and histograms of every row of ``documents`` (doc_id, text, lang)."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(
        documents.select("doc_id", F.col("lang").cast("string").alias("lang"), "text"), _measured,
        f"doc_id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, classes array<long>, common array<long>")


def shares(counts: Column) -> Column:
    """A histogram as shares of its sum."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (0 to 1) of two distributions."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """Per language the share of each class and common word, over all its documents. A null language is one of its own."""
    total = lambda name, n: F.array(*(F.sum(F.get(F.col(name), i)) for i in range(n)))
    sums = measured.groupBy("lang").agg(total("classes", CLASSES).alias("c"),
                                        total("common", len(set(COMMON_WORDS)) + 1).alias("w"))
    return sums.select(F.col("lang").alias("of_lang"), shares(F.col("c")).alias("lang_classes"), shares(F.col("w")).alias("lang_common"))


def distance_limits(compared: DataFrame) -> DataFrame:
    """Per language and length of ``compared`` (lang, length, DISTANCES): the largest distances of a document that is kept.

    The lower half of the distances gives their deviation, since bad texts only widen the upper one, and copies
    count once. A length with few texts has the limits of the next shorter one that has enough, or else of the next longer.
    """
    def limit(name: str) -> Column:
        quarter, half = (F.get(F.percentile_approx(name, [0.25, 0.5], 10_000), i) for i in (0, 1))
        deviation = F.greatest((half - quarter) / 0.6745, half * LEAST_DEVIATION)  # a normal spread has its quartile there
        return F.when(F.count(name) >= LEAST_TEXTS, half + MOST_DEVIATIONS * deviation)

    limits = (compared.select("lang", "length", *DISTANCES).distinct()
              .groupBy("lang", "length").agg(*(limit(name).alias(name) for name in DISTANCES)))
    by_length = W.partitionBy("lang").orderBy("length")
    shorter, longer = by_length.rowsBetween(W.unboundedPreceding, 0), by_length.rowsBetween(0, W.unboundedFollowing)
    return limits.select(F.col("lang").alias("of_lang"), F.col("length").alias("of_length"), *(
        F.coalesce(F.last(name, True).over(shorter), F.first(name, True).over(longer), F.lit(RARE_LANGUAGE_LIMITS[name]))
        .alias(f"most_{name}") for name in DISTANCES))


def quality_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text, lang): its counts and whether the rules keep it.

    base_failed: fewer than 10 words, or over a fifth of them in repeated five-word windows.
    A document is kept if it isn't base_failed and neither histogram is further from its language than
    ``distance_limits`` allows; short texts aren't compared. A null or empty text has no words and fails.
    """
    measured = stored(measure(documents))
    # One row for each language, of which there are at most some thousands.
    compared = measured.join(F.broadcast(language_references(measured)), F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    by_class = F.when(F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x) >= LEAST_CHARS_COMPARED,
                      jensen_shannon(shares(F.col("classes")), F.col("lang_classes")))
    by_word = F.when(F.col("n_words") >= LEAST_WORDS_COMPARED,
                     jensen_shannon(shares(F.col("common")), F.col("lang_common")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    distances = stored(compared.select(
        "doc_id", "lang", F.length(F.bin("n_words")).alias("length"), *counts, failed.alias("base_failed"),
        by_class.alias("class_distance"), by_word.alias("word_distance")))
    near = [F.coalesce(F.col(name) <= F.col(f"most_{name}"), F.lit(True)) for name in DISTANCES]
    return (distances.join(F.broadcast(distance_limits(distances)),
                           F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("length") == F.col("of_length")), "left")
            .select("doc_id", *counts, "base_failed", (~F.col("base_failed") & near[0] & near[1]).alias("kept"), *DISTANCES))
