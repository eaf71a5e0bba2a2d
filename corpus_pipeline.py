"""From raw documents to token files: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.decontamination import decontaminate
from lexitally.llm.documents import read_documents
from lexitally.llm.jaccard_join import one_of_each_component
from lexitally.llm.mixing import mix_sources
from lexitally.llm.token_blocks import tokenize_and_check
from lexitally.llm.toxicity import THRESHOLD, learned_toxicity
from lexitally.session import fresh_dir, stored_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject.

    Texts that are NULL or have no word stay, and so does everything if the labels teach nothing.
    """
    scores = learned_toxicity(docs, read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    toxic = scores.where(F.col("score") >= THRESHOLD).select(F.xxhash64("doc_id", "text_hash").alias("key")).distinct()
    # Stored first, so that texts are not shuffled, or held in memory, while others are scored.
    toxic = stored_table(toxic, "toxic-documents")
    # Hashes depend on the type, and scores carry doc_id as bigint.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("key"))
    return rows.join(toxic, "key", "left_anti").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80 % similarity of five-word shingles."""
    return one_of_each_component(docs, size=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that all sources weigh the same, in random order."""
    return mix_sources(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place and checksum of each document in the token files, written in the order of `docs`."""
    return tokenize_and_check(docs, by_id=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", balance_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each result is written to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = fresh_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
