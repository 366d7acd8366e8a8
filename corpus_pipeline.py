"""From raw documents to token files: the stages of preparing a training corpus.

Each stage takes (spark, docs, data_dir) and works on all that the stage before kept; its result is written as Parquet
and read again before the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from docsift.llm.decontamination import without_benchmark_text
from docsift.llm.jobs import fold, table
from docsift.llm.mixing import mixed_documents
from docsift.llm.simhash import without_near_duplicates
from docsift.llm.storage import stored, work_folder
from docsift.llm.token_files import read_token_files, write_token_files
from docsift.llm.toxicity import train


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier finds toxic go."""
    return train(docs, table(spark, data_dir, "labels"), ~fold(5, 0)).below(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays."""
    return without_near_duplicates(docs, shingle=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return without_benchmark_text(docs, table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeat or go so that the sources get their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix as token files; returns each document's place, length and checksum in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, tokenizer, work_folder(spark, "tokens")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
