"""From raw documents to token files: the stages of a training corpus, one after the other.

Each stage takes (spark, docs, sf_dir), works on everything the one before it kept, and
returns a DataFrame. ``run`` writes the result of each stage as Parquet in the shared
checkpoint folder and reads it again, so a lost executor never sends the work further
back than to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from settlekit.llm import decontamination, near_duplicates, quality_classifier, source_mixing, token_files
from settlekit.llm.storage import read_table
from settlekit.session import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return quality_classifier.accepted_documents(docs, quality_classifier.train(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.first_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a passage of the benchmark."""
    return decontamination.remove_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them; the text of one taken in part is that part."""
    return source_mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all texts in compressed shards; returns where each document lies in them."""
    path = run_folder(spark, "token-shards")
    token_files.write_token_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.token_shard_index(spark, path)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
