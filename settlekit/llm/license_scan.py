"""Licences named or quoted in documents.

The passages of a document are compared with licence templates by the Dice coefficient of
their sets of word bigrams. Passages are its lines and paragraphs, and runs of words anywhere
in it, so a licence is found inside a sentence or a comment header too. Only documents that
hold enough bigrams of a template can have a passage like it, and only they are cut into
passages. Two sets can only reach a coefficient if their sizes are close, so a passage meets
just the templates of fitting sizes, in an equi-join on the number of its bigrams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.decontamination import words_of
from settlekit.llm.license_templates import LICENSE_TEXTS

LEAST_DICE = 0.85


def all_bigrams(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words in order; a single word is a pair with nothing."""
    return F.transform(
        F.array(F.filter(words, lambda w: w != "")),
        lambda ws: F.transform(F.sequence(F.lit(1), F.greatest(F.size(ws) - 1, F.lit(1))),
                               lambda i: F.xxhash64(F.slice(ws, i, F.lit(2)))))[0]


def bigrams(words: Column) -> Column:
    """The distinct ones of ``all_bigrams``."""
    return F.array_distinct(all_bigrams(words))


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: license_id and text."""
    return spark.createDataFrame(LICENSE_TEXTS, "license_id string, text string")


def template_sizes(templates: DataFrame, least: float = LEAST_DICE) -> DataFrame:
    """A row for each template and number of bigrams that a passage like it can have.

    Dice = 2 * common / (a + b) and common <= min(a, b), so least * b / (2 - least) <= a <= b * (2 - least) / least.
    """
    sized = (templates.select("license_id", words_of(F.col("text")).alias("w")).where(F.size("w") > 0)
             .select("license_id", bigrams(F.col("w")).alias("template")).withColumn("b", F.size("template")))
    # Rounding outwards by a little: the coefficient itself decides.
    low, high = F.ceil(F.col("b") * (least / (2 - least)) - 1e-9), F.floor(F.col("b") * ((2 - least) / least) + 1e-9)
    return sized.select("license_id", "template", "b", F.explode(F.sequence(low.cast("int"), high.cast("int"))).alias("n"))


def template_list(templates: DataFrame, least: float = LEAST_DICE) -> DataFrame:
    """One row: all templates as ``known`` (grams, need, longest), their bigrams as ``known_grams``, and whether one is a single word.

    A passage like a template has at least ``need`` of its bigrams, since Dice = 2 * common / (a + b) and
    common <= a. ``longest`` is how many bigrams in a row may make up a passage, repeated ones included.
    """
    grams = (templates.select(words_of(F.col("text")).alias("w")).where(F.size("w") > 0)
             .select(F.size("w").alias("n_words"), all_bigrams(F.col("w")).alias("row"), bigrams(F.col("w")).alias("grams")))
    return grams.agg(
        F.collect_set(F.struct(
            "grams", F.ceil(F.size("grams") * (least / (2 - least)) - 1e-9).cast("int").alias("need"),
            F.floor(F.size("row") * ((2 - least) / least) + 1e-9).cast("int").alias("longest"))).alias("known"),
        F.array_distinct(F.flatten(F.collect_list("grams"))).alias("known_grams"),
        F.coalesce(F.max(F.col("n_words") == 1), F.lit(False)).alias("single"))


def passages_like(row: Column, template: Column, least: float) -> Column:
    """The bigrams of the runs in ``row`` that reach the coefficient with ``template``: for each start, the nearest run.

    A run of the largest coefficient begins and ends with bigrams of the template, so only those are tried.
    """
    def nearest(at: Column, k: Column) -> Column:
        def compared(end: Column) -> Column:
            run = F.array_distinct(F.slice(row, F.get(at, k), end - F.get(at, k) + 1))
            common = F.size(F.array_intersect(run, template["grams"]))
            return F.struct((2 * common / (F.size(run) + F.size(template["grams"]))).alias("dice"), run.alias("run"))

        ends = F.filter(F.slice(at, k + template["need"], template["longest"]),
                        lambda end: end - F.get(at, k) < template["longest"])
        return F.array_max(F.transform(ends, compared))

    places = F.filter(F.transform(row, lambda gram, i: F.when(F.array_contains(template["grams"], gram), i + 1)),
                      lambda i: i.isNotNull())
    runs = F.flatten(F.transform(F.array(places), lambda at: F.transform(
        F.filter(F.transform(at, lambda _, k: k),
                 lambda k: F.get(at, k + template["need"] - 1) - F.get(at, k) < template["longest"]),
        lambda k: nearest(at, k))))
    return F.transform(F.filter(runs, lambda r: r["dice"] >= least), lambda r: r["run"])


def find_licenses(documents: DataFrame, templates: DataFrame, least: float = LEAST_DICE) -> DataFrame:
    """One row per document (doc_id, text): doc_id, text_hash, found (sorted ids of the licence nearest to each passage) and best_dice (0 if none).

    Passages are the lines, the paragraphs between blank lines, the whole text, and the runs of words that
    are nearest to a template, whatever signs stand between the words. Null and empty texts hold no licence.
    Rows equal in doc_id and text are one document. Other columns are ignored.
    ``templates`` (license_id, text) goes to every executor: a list of licences, not a corpus.
    """
    t = F.col("text")
    passages = F.array_distinct(F.concat(
        F.split(t, "\n"), F.when(t.contains("\n\n"), F.split(t, r"\n\s*\n")).otherwise(F.array()), F.array(t)))
    read = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
            .select("*", words_of(t).alias("words"))
            .select("*", F.when(F.size("words") > 0, all_bigrams(F.col("words"))).otherwise(F.array().cast("array<bigint>")).alias("row"))
            .crossJoin(F.broadcast(template_list(templates, least))))
    # A line can be like a template of one word, which is a pair with nothing and not among the bigrams of a longer text.
    alone = F.when(F.col("single"), F.transform("words", lambda w: F.xxhash64(F.array(w)))).otherwise(F.array().cast("array<bigint>"))
    shared = read.select("doc_id", "text_hash", "text", "row", "known", F.array_intersect(
        F.concat("row", alone), "known_grams").alias("shared"))
    close = shared.select("doc_id", "text_hash", "text", "row", F.filter(
        "known", lambda k: (F.size("shared") >= k["need"]) & (F.size(F.array_intersect("shared", k["grams"])) >= k["need"])).alias("close"))
    cut = F.concat(
        F.transform(F.filter(F.transform(passages, words_of), lambda ws: F.size(ws) > 0), bigrams),
        F.flatten(F.transform("close", lambda k: passages_like(F.col("row"), k, least))))
    lines = (close.select("doc_id", "text_hash", F.explode_outer(F.when(F.size("close") > 0, cut)).alias("grams"))
             .withColumn("n", F.size("grams")))
    common = F.size(F.array_intersect("grams", "template"))
    found = (lines.join(F.broadcast(template_sizes(templates, least)), "n", "left")
            .withColumn("dice", F.when(F.col("license_id").isNotNull(), 2 * common / (F.col("n") + F.col("b"))))
            .withColumn("hit", F.col("dice") >= least)
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_set(F.when(F.col("hit"), F.struct(
                F.xxhash64("grams").alias("passage"), "dice", "license_id"))).alias("hits")))
    # Licences quote each other: of those that a passage is like, the nearest counts.
    best = F.filter("hits", lambda h: ~F.exists(
        "hits", lambda other: (other["passage"] == h["passage"]) & (other["dice"] > h["dice"])))
    return found.select("doc_id", "text_hash",
                        F.array_sort(F.array_distinct(F.transform(best, lambda h: h["license_id"]))).alias("found"),
                        F.coalesce(F.array_max(F.transform("hits", lambda h: h["dice"])), F.lit(0.0)).alias("best_dice"))


def license_report(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Per document: how many licences it names or quotes, which, and the best coefficient."""
    return find_licenses(documents, templates).select(
        "doc_id", F.size("found").cast("long").alias("n_licenses"), F.array_join("found", ",").alias("licenses"), "best_dice")
