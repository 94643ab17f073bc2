"""From raw documents to token ids: one corpus-preparation job in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all rows that the one
before it kept, and returns the columns of ``docs`` (the last adds the token
ids). Between stages the documents are written as Parquet, so a stopped or
partly lost run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm import bpe, language_id
from sprintlens.llm.common import free_name
from sprintlens.llm.decontamination import benchmark_matches
from sprintlens.llm.exact_dedup import exact_duplicates
from sprintlens.llm.minhash import near_duplicates
from sprintlens.session import stored
from sprintlens.sources.tables import read_table


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, null matching null."""
    wanted = free_name(docs)
    ids = ids.select(F.col("doc_id").alias(wanted))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(wanted)), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language of the corpus.

    Texts without letters go, and so do texts that no language's context trees
    code any shorter than chance. Where no document names its language, every
    text with letters stays.
    """
    trees = spark.sparkContext.broadcast(language_id.train(docs))
    return docs.where(language_id.in_known_language(F.col("text"), trees))


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of every group of equal texts, and repeated rows once."""
    return with_ids(docs, exact_duplicates(docs).where("kept")).distinct()


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return with_ids(docs, near_duplicates(docs).where("kept"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a benchmark passage."""
    found = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return with_ids(docs, found.where("n_hit = 0"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, which are decoded again to prove them, and their number."""
    return bpe.tokenize_documents(docs, bpe.default_ranks())


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_each_text),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", free_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
