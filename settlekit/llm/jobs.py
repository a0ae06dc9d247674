"""Corpus jobs over a folder of Parquet tables.

``documents`` holds doc_id, text, lang, source and n_chars; ``benchmark`` item_id and
text; ``labels`` doc_id and quality; ``pages`` page_id, url and html. Every job takes
(spark, folder) and covers whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from settlekit.llm import (
    byte_pairs,
    decontamination,
    license_scan,
    main_text,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secret_scan,
    source_mixing,
    token_files,
)
from settlekit.llm.storage import read_table
from settlekit.session import run_folder


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    return decontamination.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return source_mixing.Mix(read_table(spark, folder, "documents")).report()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that aren't held out."""
    documents = read_table(spark, folder, "documents")
    model = quality_classifier.train(documents, read_table(spark, folder, "labels"))
    return quality_classifier.score_documents(documents, model)


def token_files_index(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed shards and read them back, per document.

    The tokenizer is byte_bpe_50k.json in ``tokenizer_folder`` (default: the folder that TOKENIZER_DIR names).
    """
    path = run_folder(spark, "token-shards")
    token_files.write_token_shards(
        read_table(spark, folder, "documents"), path,
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.token_shard_index(spark, path)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and parts of credentials in every document."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetition in every document, and whether the quality rules keep it."""
    return quality_rules.quality_report(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_scan.license_report(read_table(spark, folder, "documents"), license_scan.license_templates(spark))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def encoded_texts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of the subword ids of every document and of what they are decoded to.

    The vocabulary is word_bpe_49k.json in ``tokenizer_folder`` (default: the folder that TOKENIZER_DIR names).
    """
    return byte_pairs.encoding_digests(read_table(spark, folder, "documents"),
                                       os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
