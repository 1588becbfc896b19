"""Jobs over the tables documents, pages, embeddings, benchmark and labels of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.backoff_lm import score_documents
from viewlens.llm.collocations import mine_collocations
from viewlens.llm.decontaminate import benchmark_overlaps
from viewlens.llm.html_text import extract_main_text
from viewlens.llm.licenses import detect_licenses, license_summary
from viewlens.llm.line_templates import drop_recurring_lines
from viewlens.llm.nearest import nearest_neighbours
from viewlens.llm.ngram_join import near_duplicates
from viewlens.llm.sentencepiece_lattice import Vocabulary, decode, encode
from viewlens.llm.source_mix import mix_sources
from viewlens.llm.toxicity import score_toxicity
from viewlens.llm.url_rules import judge_urls

#: The tokenizer's file in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 85 % of their four-word shingles in common."""
    return near_duplicates(_table(spark, folder, "documents"), n=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of benchmark items that documents contain, replaced words tolerated."""
    return benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words, licence phrases and licence labels of every document."""
    return license_summary(detect_licenses(_table(spark, folder, "documents")))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines and sentences that an earlier document already holds."""
    return drop_recurring_lines(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which site rule."""
    return judge_urls(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside of the held-out fold."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's wording is, by n-gram counts of all the others."""
    return score_documents(_table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    vocabulary = Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}")
    return decode(encode(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text"), vocabulary)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from each document, with sources weighing 5, 2 and 1 in turn."""
    return mix_sources(_table(spark, folder, "documents")).withColumn("taken", F.col("copies") * F.col("size"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return mine_collocations(_table(spark, folder, "documents"))
