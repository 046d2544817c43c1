"""From raw documents to token ids for training, in five steps.

``run`` applies the steps in order. Each is written to the session's shared
folder and read again by the next, so a lost executor costs one step at most.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smallarea.llm.byte_pairs import RANKS_FILE, encode_documents, read_ranks
from smallarea.llm.languages import keep_known_languages
from smallarea.llm.mixing import mix_documents
from smallarea.llm.repeated_text import remove_repeats
from smallarea.llm.similar_hashes import keep_one_of_each_group
from smallarea.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that occur elsewhere out of the texts; characters cut in half go as well."""
    left = remove_repeats(docs)
    text = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    return left.withColumn("text", whole).withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source has its share."""
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts."""
    return encode_documents(docs, read_ranks(Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


STAGES = [
    ("known languages", known_languages),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that remain."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        step(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
