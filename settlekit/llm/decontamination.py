"""Finding and removing benchmark passages in training documents.

Every benchmark item is cut into windows of ten consecutive words (an item with
fewer words is one window). The windows are a broadcast hash table; the documents
are scanned once, hashing the same windows of their own words, and each hash match
is verified word by word. Documents are never shuffled with their texts: only one
row per document and one per verified match reach the final aggregation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Windows in one broadcast table, about 150 MB with their words. A larger set of
#: windows is split evenly into several tables, and the documents are scanned once for each.
WINDOWS_PER_BROADCAST = 1_000_000

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_ANY_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; the quick path serves texts that are all ASCII."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column) -> Column:
    """The normalised words of a text; a null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per distinct window: its hash, its length, its words and the items that hold it.

    Items without words have no window, and items without an id cannot be named, so both are left out.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    return (items.where(F.col("item").isNotNull() & (F.size("w") > 0))
            .withColumn("at", F.explode(starts))
            .select("item", F.slice("w", F.col("at"), F.lit(window_words)).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .select(F.xxhash64("window").alias("window_hash"), F.size("window").alias("window_len"), "window", "items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its words, the words inside benchmark windows, and the items found.

    Columns: doc_id, text_hash, n_words, n_hit, spans (merged word ranges, 1-based,
    end included) and items (sorted ids as strings). Rows equal in doc_id and text are
    one document. A null or empty text has no words and no hits. An empty benchmark
    gives no hits. Other columns of the inputs are ignored, whatever their names.
    """
    windows = benchmark_windows(benchmark, window_words)
    # At most window_words different lengths, and one count.
    lengths = sorted(r[0] for r in windows.select("window_len").distinct().collect())
    blocks = max(1, -(-windows.count() // WINDOWS_PER_BROADCAST))

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    found = None
    for block in range(blocks):
        table = windows if blocks == 1 else windows.where(F.pmod("window_hash", F.lit(blocks)) == block)
        matches = _scan(texts, F.broadcast(table), lengths or [window_words])
        found = matches if found is None else found.unionByName(matches)
    covered = F.aggregate(
        F.col("spans"), F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return (found.groupBy("doc_id", "text_hash")
            .agg(F.max("n_words").alias("n_words"),
                 F.array_sort(F.collect_set("span")).alias("found"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumn("spans", _merged(F.col("found")))
            .select("doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words"),
                    covered.alias("n_hit"), "spans", "items"))


def _scan(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """A row without a span for each document, and one for each verified window in it."""
    size = F.size("words")
    # Binding the words to a lambda variable evaluates them once for all windows of a document.
    hashes = F.transform(
        F.array(F.filter("words", lambda w: w != "")),
        lambda ws: F.transform(
            F.sequence(F.lit(0), F.greatest(size - F.col("len") + 1, F.lit(0))),
            lambda i: F.when(i > 0, F.xxhash64(F.slice(ws, i, F.col("len"))))))[0]
    at = (texts.withColumn("len", F.explode(F.array(*map(F.lit, lengths))))
          .select("doc_id", "text_hash", "words", "len", size.alias("n_words"), hashes.alias("hashes"))
          .select("doc_id", "text_hash", "words", "len", "n_words", F.posexplode("hashes").alias("first", "hash")))
    same = ((F.col("hash") == F.col("window_hash")) & (F.col("len") == F.col("window_len"))
            & (F.slice("words", F.greatest(F.col("first"), F.lit(1)), F.col("len")) == F.col("window")))
    return (at.join(windows, same, "left")
            .where((F.col("first") == 0) | F.col("window").isNotNull())
            .select("doc_id", "text_hash", "n_words", "items",
                    F.when(F.col("first") > 0, F.struct("first", (F.col("first") + F.col("len") - 1).alias("last")))
                    .alias("span")))


def _merged(found: Column) -> Column:
    """Sorted ranges with overlapping and adjacent ones joined."""
    kind = "array<struct<first:int,last:int>>"
    joined = F.aggregate(
        found,
        F.struct(F.array().cast(kind).alias("done"), F.lit(None).cast("int").alias("first"),
                 F.lit(None).cast("int").alias("last")),
        lambda acc, s: F.when(
            s["first"] <= acc["last"] + 1,
            F.struct(acc["done"].alias("done"), acc["first"].alias("first"),
                     F.greatest(acc["last"], s["last"]).alias("last")),
        ).otherwise(F.struct(
            F.when(acc["first"].isNull(), acc["done"]).otherwise(
                F.concat(acc["done"], F.array(F.struct(acc["first"].alias("first"), acc["last"].alias("last")))))
            .alias("done"), s["first"].alias("first"), s["last"].alias("last"))))
    return F.when(F.size(found) == 0, F.array().cast(kind)).otherwise(
        F.transform(F.array(joined), lambda acc: F.concat(
            acc["done"], F.array(F.struct(acc["first"].alias("first"), acc["last"].alias("last")))))[0])


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, contaminated words, and how many and which benchmark items occur in it."""
    return find_contamination(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def remove_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    hits = find_contamination(documents, benchmark).where("n_hit > 0")
    return documents.alias("d").join(hits.alias("h"), _same_document(), "left_anti")


def remove_spans(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the words of benchmark windows cut from their texts.

    A cut word goes together with the punctuation and white space before it.
    """
    hits = find_contamination(documents, benchmark).where("n_hit > 0")
    pieces = F.regexp_extract_all(F.col("d.text"), F.lit(NOT_ANY_WORD + ANY_WORD), F.lit(0))
    clean = F.filter(pieces, lambda _, i: ~F.exists(
        F.col("h.spans"), lambda s: (i + 1 >= s["first"]) & (i + 1 <= s["last"])))
    rest = F.regexp_extract(F.col("d.text"), NOT_ANY_WORD + r"\z", 0)
    text = F.when(F.col("h.n_hit").isNull(), F.col("d.text")).otherwise(F.concat(F.array_join(clean, ""), rest))
    return documents.alias("d").join(hits.alias("h"), _same_document(), "left").select(
        *(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns))


def _same_document() -> Column:
    return F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64("d.text") == F.col("h.text_hash"))
