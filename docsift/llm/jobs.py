"""Ready-to-run jobs over the tables documents, labels, benchmark and pages of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from docsift.llm.decontamination import benchmark_matches
from docsift.llm.exact_dedup import exact_duplicates
from docsift.llm.hard_negatives import mine_hard_negatives
from docsift.llm.language_model import score_texts
from docsift.llm.mixing import mix_sources
from docsift.llm.periodic_runs import collapse_runs
from docsift.llm.secret_scan import find_secrets
from docsift.llm.simhash import near_duplicates
from docsift.llm.storage import work_folder
from docsift.llm.substring_dedup import remove_repeated_passages
from docsift.llm.token_files import read_token_files, write_token_files
from docsift.llm.toxicity import train
from docsift.llm.warc import read_archives, write_archives


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(of: int, number: int) -> Column:
    """Whether a document belongs to that fold; the CRC-32 of its id decides."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == number, F.lit(False))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages that an earlier one holds, as length and digest."""
    left = remove_repeated_passages(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def token_output(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids and return each document's place, length and checksum from the files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(table(spark, data_dir, "documents"), tokenizer,
                                              work_folder(spark, "tokens")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str, findings: DataFrame) -> DataFrame:
    """Probable secrets in all documents, by what labelled findings teach."""
    return find_secrets(table(spark, data_dir, "documents"), findings, F.col("source"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of each document under a model of six sevenths of them."""
    return score_texts(table(spark, data_dir, "documents"), fold(7, 2))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy of its text that stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document; a fifth of the labels is left out of training to measure the classifier on."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(5, 0)
    scores = train(docs, table(spark, data_dir, "labels"), ~held_out).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and return what the archives hold of each, read back through their index."""
    files = write_archives(table(spark, data_dir, "pages"), work_folder(spark, "warc"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def byte_pair_ids(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode all documents by the merge ranks of a vocabulary, decode the ids again, and return digests of both."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as lines:
        ranks = read_ranks(lines)
    both = decode_ids(encode_texts(table(spark, data_dir, "documents"), ranks), ranks)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
                       F.sha2("bytes", 256).alias("decoded_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest run, and digests of all runs and of the text without repetitions."""
    found = collapse_runs(docs)
    # The greatest length comes first, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    written = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    runs = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"),
                        F.sha2(written, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("best.col2"), F.col("best.length"), -F.col("best.col3")
    return runs.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                       F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector, searched among all of them."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
