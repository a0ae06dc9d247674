"""Mixing the documents of many sources to target weights.

Each source is a stream of words, its documents in pseudorandom order, cut into
blocks of fixed length. Every source gets as many output slots as its target needs.
Its slots fall on output shards at random, so that a source's counts over the
shards are a multinomial draw whose total is exact. A slot takes the block that a
pseudorandom permutation of the source's block numbers gives it, and slots and blocks
are joined by source and block number. A source whose target exceeds its size starts
a second pass with another permutation, so no block is taken a third time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from settlekit.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
#: Sources in order of their names take these weights in turn.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024
SHARD_SLOTS = 1024
#: Documents that one window partition lays out.
DOCUMENTS_PER_BUCKET = 20_000
#: Slots that one row spreads out into.
SLOTS_PER_ROW = 4096
#: Primes near 10^9: each permutes the block numbers of a source that it doesn't divide.
MULTIPLIERS = (1_000_000_007, 1_000_000_009, 1_000_000_021, 1_000_000_033, 1_000_000_087, 1_000_000_093)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The words each source should give: columns source, source_size and target.

    ``sizes`` has a row per source with its number of words. The mix holds ``share``
    times all words, split by weight; no target exceeds ``most_repeats`` times its
    source, and what is cut off there is split among the others by weight again.
    Sources run by the code points of their names, null last. A source without words gets 0.
    """
    # A row per source: small enough for windows over the whole table.
    by_name, everything = W.orderBy(F.col("source").asc_nulls_last()), W.partitionBy()
    fills_up = W.orderBy("level", F.col("source").asc_nulls_last())
    before = fills_up.rowsBetween(W.unboundedPreceding, -1)
    weighed = (sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)),
                                                (F.row_number().over(by_name) - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
               .withColumn("level", F.col("most") / F.col("weight")))
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # Sources fill up in the order of most / weight; the first that doesn't sets the level of the rest.
    leveled = (weighed.withColumn("own", left / open_weight).withColumn("at", F.row_number().over(fills_up))
               .withColumn("common", F.min_by("own", F.when(F.col("level") > F.col("own"), F.col("at"))).over(everything)))
    return leveled.select("source", "source_size", F.coalesce(
        F.least("most", F.col("weight") * F.col("common")), F.col("most")).alias("target"))


class Mix:
    """A mix of ``documents`` (doc_id, text, source; other columns are ignored).

    Reruns over the same rows give the same mix. Null texts and texts without words
    are never taken; a null source is a source of its own; rows with equal doc_id
    count as separate documents.
    """

    def __init__(self, documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0):
        self.block_words, self.seed = block_words, seed
        sized = stored(documents.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"),
            F.xxhash64(F.lit(seed), "doc_id").alias("spread")))
        buckets = 1 + sized.count() // DOCUMENTS_PER_BUCKET
        sized = sized.withColumn("bucket", F.pmod("spread", F.lit(buckets)))
        totals = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        self.sources = stored(source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size"))))
        earlier = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
        offsets = totals.select(F.col("source").alias("of"), F.col("bucket").alias("in"),
                                F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
        inside = (W.partitionBy("source", "bucket").orderBy("spread", "doc_id", "text_hash")
                  .rowsBetween(W.unboundedPreceding, -1))
        #: Every document with the place of its first word in its source's stream.
        self.documents = (
            sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
            .select("doc_id", "source", "size", "text_hash", (F.col("offset") + F.col("before")).alias("start")))

    def slots(self) -> DataFrame:
        """The output in order of shard and slot_no, with the block that each slot takes and how much of it."""
        blocks = F.ceil(F.col("source_size") / self.block_words).cast("long")
        plan = (self.sources.where("source_size > 0")
                .withColumn("goal", F.least(F.round("target").cast("long"), F.col("source_size") * MOST_REPEATS))
                .withColumn("blocks", blocks)
                .withColumn("rest", F.col("goal") % F.col("source_size"))
                .withColumn("full", ((F.col("goal") - F.col("rest")) / F.col("source_size")).cast("long"))
                .withColumn("n_slots", F.col("full") * F.col("blocks")
                            + F.ceil(F.col("rest") / self.block_words).cast("long"))
                .withColumn("shards", 1 + F.floor(F.sum("n_slots").over(W.partitionBy()) / SHARD_SLOTS)))
        row = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_slots") - 1) / SLOTS_PER_ROW))
        last = F.least(F.col("n_slots"), (F.col("row") + 1) * SLOTS_PER_ROW) - 1
        slots = (plan.where("n_slots > 0").withColumn("row", F.explode(row)).repartition("source", "row")
                 .withColumn("slot_no", F.explode(F.sequence(F.col("row") * SLOTS_PER_ROW, last)))
                 .withColumn("pass", F.floor(F.col("slot_no") / F.col("blocks")))
                 .withColumn("turn", F.col("slot_no") % F.col("blocks")))
        # turn -> (turn * m + m - 1) mod blocks permutes the numbers and leaves the last one, the short block, last.
        drawn = F.pmod(F.xxhash64(F.lit(self.seed), "source", "pass"), F.lit(len(MULTIPLIERS)))
        usable = F.filter(F.array(*(F.lit(m).cast("long") for m in MULTIPLIERS)), lambda m: m % F.col("blocks") != 0)
        factor = F.when(F.col("blocks") == 1, F.lit(1).cast("long")).otherwise(
            F.get(usable, (drawn % F.size(usable)).cast("int"))) % F.col("blocks")
        length = F.when(F.col("pass") < F.col("full"), F.lit(self.block_words)).otherwise(
            F.least(F.lit(self.block_words), F.col("rest") - F.col("turn") * self.block_words))
        return (slots.withColumn("factor", factor)
                .withColumn("block", (F.col("turn") * F.col("factor") + F.col("factor") - 1 + F.col("blocks"))
                            % F.col("blocks"))
                .select("source", "pass", "slot_no", "block", length.alias("length"),
                        F.pmod(F.xxhash64(F.lit(self.seed + 1), "source", "slot_no"), F.col("shards")).alias("shard")))

    def pieces(self) -> DataFrame:
        """The words the mix takes: a row for each run of a document's words in each output slot.

        Columns: shard, slot_no, at (the run's place in its slot), source, start (names
        the document within its source), doc_id, text_hash, size, pass, first (the run's
        first word in the document, from 0) and words (its length).
        """
        end, long = F.col("start") + F.col("size"), F.lit(self.block_words)
        parts = (self.documents.where("size > 0")
                 .withColumn("piece", F.explode(F.sequence(
                     F.floor(F.col("start") / long), F.floor((end - 1) / long))))
                 .withColumn("from", F.greatest(F.col("start"), F.col("piece") * long))
                 .withColumn("to", F.least(end, (F.col("piece") + 1) * long))
                 .withColumn("at", F.col("from") - F.col("piece") * long))
        taken = F.least(F.col("to") - F.col("from"), F.col("s.length") - F.col("at"))
        return (parts.alias("p").join(self.slots().alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))
                                      & (F.col("piece") == F.col("s.block")))
                .select("s.shard", "s.slot_no", "at", "p.source", "start", "doc_id", "text_hash", "size", "s.pass",
                        (F.col("from") - F.col("start")).alias("first"), taken.alias("words"))
                .where("words > 0"))

    def report(self) -> DataFrame:
        """Per document: its size, its source's size and target, and the words the mix takes of it."""
        taken = self.pieces().groupBy("source", "start").agg(F.sum("words").alias("taken"))
        # start alone doesn't name a document without words: it shares the place of the next one.
        same = F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.start") == F.col("t.start"))
        return (self.documents.alias("d").join(taken.alias("t"), same & (F.col("d.size") > 0), "left")
                .join(self.sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
                .select("d.doc_id", "d.size", "s.source_size", "s.target",
                        F.coalesce("t.taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix as documents: a row for each pass in which a document is taken, with all its columns.

    A document that a pass takes whole keeps its text; of one taken in part, the text is
    the words taken, in order, each with the white space before it. A column n_chars
    follows the text.
    """
    runs = (Mix(documents, block_words, seed).pieces()
            .groupBy("source", "start", "doc_id", "text_hash", "size", "pass")
            .agg(F.sum("words").alias("words"), F.array_sort(F.collect_list(F.struct("first", "words"))).alias("runs")))
    word = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
    cut = F.array_join(F.transform(
        F.array(F.regexp_extract_all(F.col("d.text"), F.lit(word), F.lit(0))),
        lambda ws: F.flatten(F.transform("m.runs", lambda r: F.slice(
            ws, (r["first"] + 1).cast("int"), r["words"].cast("int")))))[0], "")
    text = F.when(F.col("m.words") == F.col("m.size"), F.col("d.text")).otherwise(cut)
    # Equal rows are one row here, as each of them has runs of its own.
    one = documents.withColumn("text", F.col("text")).dropDuplicates(["doc_id", "source", "text"])
    mixed = one.alias("d").join(runs.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))
                                & F.col("d.source").eqNullSafe(F.col("m.source"))
                                & (F.xxhash64("d.text") == F.col("m.text_hash")))
    kept = [text.alias(c) if c == "text" else F.length(text).cast(documents.schema[c].dataType).alias(c)
            if c == "n_chars" else F.col(f"d.`{c}`") for c in documents.columns]
    return mixed.select(*kept)
