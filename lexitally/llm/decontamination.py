"""Finding benchmark passages in training text, also where a few words were changed.

Words are hashed under masks: from each word on, the words at a few fixed places.  However the
changed words lie in a passage, as long as no more are changed than the rule allows, one mask
fits somewhere between them.  A benchmark hash that a document has too proposes an alignment,
which is then compared word by word.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.documents import keyed_texts, read_documents, same_document
from lexitally.session import fresh_dir

# Items of fewer words must agree in all of them, to tell a copy from chance.
SHORT = 12
# Items of fewer words still, such as "Yes", occur in any text: only a text of nothing else is a copy.
PHRASE = 4
WINDOW, MIN_SHARE = 20, 0.8
# These fit between the changed words of any passage under WINDOW and MIN_SHARE.
MASKS = [(0, 1, 2, 4, 5, 6), (0, 1, 4, 7, 9, 10), (0, 1, 3, 7, 8, 10)]
# Benchmark hashes are broadcast in blocks of this many 16-byte rows, about 30 MB in memory.
BLOCK_ROWS = 500_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def masks_for(window: int, min_share: float) -> list[tuple[int, ...]]:
    """Masks of which one fits between the changed words of any passage that the rule allows."""
    if window == WINDOW and min_share >= MIN_SHARE:
        return MASKS
    # k changed words leave k + 1 runs, so one run has at least that part of the others.
    runs = []
    for size in range(min(SHORT, window), window + 1):
        same = max(math.ceil(min_share * size), 1)
        runs.append(-(-same // (size - same + 1)))
    return [tuple(range(min(runs)))]


def masked_runs(rows: DataFrame, masks: list[tuple[int, ...]], *keys: str) -> DataFrame:
    """(keys, start, hash): a hash for each mask and each place in the array column `words` where it fits.

    Shifted copies of the word hashes are zipped and exploded into rows, where the masks are
    hashed as plain columns.
    """
    hashed = rows.where(F.size("words") > 0).select(*keys, F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    places = sorted({place for mask in masks for place in mask})
    shifted = [F.slice("words", place + 1, F.size("words")).alias(f"w{place}") for place in places]
    runs = hashed.select(*keys, F.posexplode(F.arrays_zip(*shifted)).alias("start", "run"))
    # Past the end of the text the shifted copies are NULL.
    hashes = [
        F.when(F.col(f"run.w{mask[-1]}").isNotNull(), F.xxhash64(F.lit(sum(1 << place for place in mask)), *[F.col(f"run.w{place}") for place in mask]))
        for mask in masks
    ]
    return runs.select(*keys, "start", F.explode(F.array(*hashes)).alias("hash")).where("hash IS NOT NULL")


def tiny_texts(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, start, hash) of the rows with fewer than PHRASE words: one hash, of the whole text."""
    tiny = rows.where((F.size("words") > 0) & (F.size("words") < PHRASE))
    return tiny.select(*keys, F.lit(0).alias("start"), F.xxhash64(F.lit(-1), "words").alias("hash"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, text_hash, item_id, matched, item_words) for each document that holds a passage of an item.

    A document is contaminated if, in some alignment with an item, `min_share` of the words
    agree in a stretch of `window` words (of the whole item, if that is shorter).  `matched`
    counts the agreeing words of the best alignment.  Of an item of fewer than SHORT words, all
    words must agree; one of fewer than PHRASE words must be the whole document.

    Texts and items that are NULL or have no word match nothing.  Repeated documents, and documents
    with the same doc_id and text, share one row for each item.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", words_of(F.col("text")).alias("item")).where(F.size("item") > 0)
    path = fresh_dir(spark, "benchmark-runs")
    masks = masks_for(window, min_share)
    item_words = items.withColumnRenamed("item", "words")
    # A short item has one hash, of all its words.
    found_lengths = sorted(r["length"] for r in items.where(F.size("item") < SHORT).select(F.size("item").alias("length")).distinct().collect())
    lengths = [length for length in found_lengths if length >= PHRASE]
    short = [masked_runs(item_words.where(F.size("words") == length), [tuple(range(length))], "item_id") for length in lengths]
    runs = reduce(DataFrame.unionAll, short, masked_runs(item_words.where(F.size("words") >= SHORT), masks, "item_id"))
    masks = list(dict.fromkeys(masks + [tuple(range(length)) for length in lengths]))
    any_tiny = lengths != found_lengths
    if any_tiny:
        runs = runs.unionAll(tiny_texts(item_words, "item_id"))
    runs.groupBy("hash").agg(F.count("*").alias("uses")).select("hash").write.parquet(path)
    hashes = spark.read.parquet(path)
    blocks = -(-hashes.count() // BLOCK_ROWS)
    if not blocks:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, text_hash bigint, item_id bigint, matched int, item_words int")

    texts = keyed_texts(docs)
    document_words = texts.select("doc_id", "text_hash", words_of(F.col("text")).alias("words"))
    document_runs = masked_runs(document_words, masks, "doc_id", "text_hash")
    if any_tiny:
        document_runs = document_runs.unionAll(tiny_texts(document_words, "doc_id", "text_hash"))
    # Each block of benchmark hashes meets all documents; what is broadcast never exceeds a block.
    found = [
        document_runs.join(F.broadcast(hashes.where(F.pmod("hash", F.lit(blocks)) == block)), "hash") for block in range(blocks)
    ]
    hits = reduce(DataFrame.unionAll, found)
    alignments = hits.join(runs.withColumnRenamed("start", "item_start"), "hash").select(
        "doc_id", "text_hash", "item_id", (F.col("start") - F.col("item_start")).alias("shift")
    ).distinct()
    candidates = alignments.join(items, "item_id")
    pairs = texts.select("doc_id", "text_hash", words_of(F.col("text")).alias("words"))
    aligned = pairs.join(candidates, same_document(pairs, candidates)).select(
        pairs["doc_id"], pairs["text_hash"], "item_id", F.size("item").alias("item_words"),
        F.transform("item", lambda word, i: F.when(F.get("words", i + F.col("shift")) == word, 1).otherwise(0)).alias("same"),
    )
    stretch = F.least(F.lit(window), F.size("same"))

    def agrees(start: Column) -> Column:
        matches = F.aggregate(F.slice("same", start + 1, stretch), F.lit(0), lambda a, b: a + b)
        return matches >= F.when(F.size("same") < SHORT, F.size("same")).otherwise(min_share * stretch)

    return (
        aligned.where(F.exists(F.sequence(F.lit(0), F.size("same") - stretch), agrees))
        .select("doc_id", "text_hash", "item_id", "item_words", F.aggregate("same", F.lit(0), lambda a, b: a + b).alias("matched"))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max("matched").alias("matched"), F.first("item_words").alias("item_words"))
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` without a benchmark passage, with all their columns."""
    hits = benchmark_hits(docs, benchmark, **settings).select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return rows.join(hits, same_document(rows, hits), "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and how many words agree."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return benchmark_hits(read_documents(spark, folder), benchmark).drop("text_hash")
