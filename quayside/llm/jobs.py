"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    extraction,
    licences,
    line_dedup,
    mixing,
    neighbours,
    packing,
    periodic_runs,
    quality,
    sequences,
    similarity,
    token_counts,
    web_archive,
)
from quayside.llm.token_ids import vocabulary
from quayside.session import new_run_dir
from quayside.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences, and read each document's tokens back."""
    folder = os.path.join(new_run_dir(spark, "token_sequences"), "files")
    shards = sequences.write_sequences(read(spark, data_dir, "documents"), folder, vocabulary("word_bpe_49k.json"), end_id=2,
                                       by_word=True)
    return sequences.read_documents(shards, folder).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), by_word=True)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure and judge every document."""
    return quality.judge_documents(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes into a mix of all sources by weight."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).drop("source")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, and read the records back from the packages."""
    folder = os.path.join(new_run_dir(spark, "page_archives"), "packages")
    pages = read(spark, data_dir, "pages")
    packages = web_archive.write_packages(pages, folder)
    return web_archive.read_packages(packages, folder, pages.schema["page_id"].dataType)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return similarity.similar_documents(read(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are licence texts, and which licences their lines name."""
    return licences.find_licences(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_pages(read(spark, data_dir, "pages"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that five documents or more share from all but the last; the rest as a digest."""
    kept = line_dedup.drop_shared_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "shared_by")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: how many, the strongest, and digests of all and of what collapsing leaves."""
    found, strongest = periodic_runs.collapse_runs(docs), F.col("strongest")
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.floor(1000 * strongest.length / strongest.period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
