"""Secrets in documents: single patterns, and credentials in several parts.

Assigned passwords and tokens, access key ids and long hexadecimal strings are reported
wherever they stand. A bare 40-character string or an endpoint is only a weak candidate:
most are harmless. It is reported if complementary parts of a credential stand close by,
which an interval join of the parts of each document finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from settlekit.llm.storage import stored

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
#: Long runs only: the same spans as HEX with a length check, without stopping at every short run.
LONG_HEX = r"[0-9a-f]{32,}"
#: It may follow "=", as in env files; after it, "=" would be the padding of longer data.
SECRET_KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"https?://[A-Za-z0-9.-]+[A-Za-z0-9](?::[0-9]+)?(?:/[A-Za-z0-9._~/-]*)?"
#: Parts of one credential start at most so many characters from each other.
SCOPE_CHARS = 300
#: Spans that start at the same place run in this order.
KINDS = ("assign", "access", "hex", "secret_key", "endpoint")
_ASSIGN, _ACCESS, _HEX, _SECRET_KEY, _ENDPOINT = range(5)
DOCUMENT = ("doc_id", "text_hash")


def matches(text: Column, pattern: str, rank: int, worth_looking: Column, value_group: int = 0, least_chars: int = 1) -> Column:
    """All matches, leftmost and not overlapping, as (rank, place, gap, chars, counts).

    ``place`` numbers the matches of a pattern and ``gap`` is how many characters lie between one and the
    one before it, so that adding up gaps and lengths says where a match is. It counts if its group is long enough.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("chars"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)), F.length).alias("value"))
    rows = F.transform(F.filter(found, lambda m: m["chars"].isNotNull()), lambda m, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("place"), m["gap"].alias("gap"), m["chars"].alias("chars"), (m["value"] >= least_chars).alias("counts")))
    return F.when(worth_looking, rows).otherwise(F.array().cast("array<struct<rank:int,place:int,gap:int,chars:int,counts:boolean>>"))


def find_parts(documents: DataFrame) -> DataFrame:
    """A row (doc_id, text_hash, start, rank, end) for each part of a credential, and one without a span for each document."""
    text = F.coalesce("text", F.lit(""))
    t = F.col("text")
    strong = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text")).select(
        *DOCUMENT, "text",
        F.concat(matches(t, ASSIGN, _ASSIGN, (t.contains("=") | t.contains(":")) & t.rlike(ASSIGN), 2, 8),
                 matches(t, ACCESS, _ACCESS, t.contains("AKIA"), 0, 16),
                 matches(t, LONG_HEX, _HEX, t.rlike(LONG_HEX), 0, 32)).alias("strong"))
    # Weak parts only matter in documents with a strong one.
    some = F.size("strong") > 0
    found = strong.select(*DOCUMENT, F.inline_outer(F.concat(
        "strong", matches(t, SECRET_KEY, _SECRET_KEY, some), matches(t, ENDPOINT, _ENDPOINT, some & t.contains("://")))))
    each = found.repartition(*DOCUMENT).dropDuplicates([*DOCUMENT, "rank", "place"])  # repeated rows are one document
    end = F.sum(F.col("gap") + F.col("chars")).over(W.partitionBy(*DOCUMENT, "rank").orderBy("place")).cast("int")
    placed = each.withColumn("end", end).select(
        *DOCUMENT, (F.col("end") - F.col("chars")).alias("start"), "rank", "end", F.coalesce("counts", F.lit(True)).alias("counts"))
    # A document all of whose matches are too short still has its row.
    return placed.select(*DOCUMENT, *(F.when(F.col("counts"), F.col(c)).alias(c) for c in ("start", "rank", "end")))


def link_parts(parts: DataFrame) -> DataFrame:
    """The weak parts that complementary ones make a credential, each with those ``partners``.

    An interval join: parts meet if they start within ``SCOPE_CHARS`` of each other. Both are dealt by
    blocks of that many characters, a weak part to the blocks on both sides of its own as well, so the work
    grows with the number of parts however many a document has.
    """
    block = F.floor(F.col("start") / SCOPE_CHARS)
    others = parts.where(F.col("rank").isNotNull() & (F.col("rank") != _HEX)).select(
        *(F.col(c).alias(f"of_{c}") for c in DOCUMENT), block.alias("of_block"), F.struct("start", "rank", "end").alias("partner"))
    weak = parts.where(F.col("rank") >= _SECRET_KEY).withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
    near = (F.col("block") == F.col("of_block")) & (F.abs(F.col("start") - F.col("partner.start")) <= SCOPE_CHARS) & (
        F.col("partner.rank") != F.col("rank"))
    pairs = weak.join(others, F.col("doc_id").eqNullSafe(F.col("of_doc_id")) & (F.col("text_hash") == F.col("of_text_hash")) & near)
    has = {kind: F.max(F.col("partner.rank") == i).alias(kind) for i, kind in enumerate(KINDS)}
    linked = F.expr(f"rank = {_SECRET_KEY} AND (access OR (assign AND endpoint)) OR rank = {_ENDPOINT} AND secret_key AND (access OR assign)")
    return (pairs.groupBy(*DOCUMENT, "start", "rank", "end").agg(*has.values(), F.sort_array(F.collect_list("partner")).alias("partners"))
            .where(linked).select(*DOCUMENT, "start", "rank", "end", "partners"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, text_hash, base (spans of single patterns) and linked.

    ``linked`` are the weak candidates near complementary parts: a bare 40-character string
    next to an access key id, or next to an endpoint with an assigned secret; an endpoint next
    to an access key id or assigned secret together with such a string. Spans are (start, rank
    in KINDS, end), in characters from 0, end exclusive; linked ones also have the ``partners``
    that they belong to. Null and empty texts have none. Rows equal in doc_id and text are one
    document. Other columns are ignored.
    """
    parts = stored(find_parts(documents))
    rows = (parts.where(F.col("rank").isNull() | (F.col("rank") < _SECRET_KEY))
            .unionByName(parts.where(F.col("rank") >= _SECRET_KEY).select(*DOCUMENT), allowMissingColumns=True)
            .unionByName(link_parts(parts), allowMissingColumns=True))
    return rows.groupBy(*DOCUMENT).agg(
        F.sort_array(F.collect_list(F.when(F.col("rank") < _SECRET_KEY, F.struct("start", "rank", "end")))).alias("base"),
        F.sort_array(F.collect_list(F.when(F.col("rank") >= _SECRET_KEY, F.struct("start", "rank", "end", "partners")))).alias("linked"))


def written(found: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets each single pattern found, a digest of their spans, all spans, and linked ones with their partners."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    plain = F.transform("linked", lambda s: F.struct(s["start"], s["rank"], s["end"]))
    links = F.array_join(F.transform("linked", lambda s: F.concat(written(F.array(s)), F.lit(" with "), written(s["partners"]))), "; ")
    return find_secrets(documents).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]), F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.sort_array(F.concat("base", plain))).alias("spans"), links.alias("links"))
