"""Mixing sources to target weights by repeating or leaving out documents at random."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.documents import read_documents
from lexitally.session import fresh_dir

# A Poisson count with a large mean is the sum of independent ones with means up to 16;
# for those, 96 terms of the distribution reach past the 53 bits of a uniform number.
MAX_MEAN = 16
TERMS = 96


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(source, draws, cdf): how often a document of each source is repeated on average.

    The mean is weight x all documents / documents of the source, so that the mixed corpus
    is as large as the input.  Without `weights`, all sources weigh the same.  A source that
    `weights` leaves out gets no documents; documents without a source form one of their own
    (None in `weights`).
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "source-sizes")
    docs.groupBy("source").agg(F.count("*").alias("documents")).coalesce(1).write.parquet(path)
    # A stored table has a known size: Spark broadcasts it only if it is small.
    sizes = spark.read.parquet(path)
    if weights is None:
        weight = F.lit(1.0)
        total, all_weights = sizes.agg(F.sum("documents"), F.count("*")).first()
    else:
        if any(w < 0 for w in weights.values()) or not any(weights.values()):
            raise ValueError("weights must not be negative, and one must be positive")
        given = spark.createDataFrame(list(weights.items()), "name string, weight double")
        sizes = sizes.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name")))
        weight = F.col("weight")
        total, all_weights = sizes.agg(F.sum("documents"), F.sum("weight")).first()
        total = docs.count() if total else total
    mean = weight * F.lit(float(total or 0)) / F.lit(float(all_weights or 1)) / F.col("documents")
    each = F.struct(F.exp(-F.col("mean")).alias("p"), F.array(F.exp(-F.col("mean"))).alias("cdf"))

    def next_term(so_far, k):
        p = so_far["p"] * F.col("mean") / k
        return F.struct(p.alias("p"), F.array_append(so_far["cdf"], F.element_at(so_far["cdf"], -1) + p).alias("cdf"))

    return (
        sizes.select("source", mean.alias("whole"))
        .select("source", F.ceil(F.col("whole") / MAX_MEAN).cast("int").alias("draws"), "whole")
        .where("draws > 0")
        .select("source", "draws", (F.col("whole") / F.col("draws")).alias("mean"))
        .select("source", "draws", F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), each, next_term)["cdf"].alias("cdf"))
    )


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """`docs` with each row repeated 0, 1, 2 ... times, in random order.

    The count inverts a Poisson distribution with the source's mean at a uniform number made
    from a hash of (seed, doc_id, text), so a rerun repeats the same documents; rows equal in
    both are repeated alike.  All columns of `docs` stay as they are.
    """
    rates = repetition_rates(docs, weights).select(F.struct("*").alias("rate"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("h"))
    rated = rows.join(rates, F.col("row.source").eqNullSafe(F.col("rate.source")))

    def draw(count, i):
        uniform = F.shiftrightunsigned(F.xxhash64(F.col("h"), i), 11) / F.lit(2.0**53)
        return count + F.size(F.filter(F.col("rate.cdf"), lambda c: c <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("rate.draws")), F.lit(0), draw)
    repeated = (
        rated.select("row", "h", copies.alias("copies"))
        .where("copies > 0")
        .select("row", "h", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row", F.xxhash64("h", "copy", F.lit(seed)).alias("place"))
    )
    return repeated.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that every source has the same expected number of them."""
    return mix_sources(read_documents(spark, folder))
