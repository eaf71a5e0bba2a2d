"""Rules that tell running text from junk by counting characters, lines and words.

A few counts reject texts outright.  The others are compared with how their language is usually
written: the Jensen-Shannon distance of a text's character classes, and of its most common words,
to those of all texts in that language.  Everything is native column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.documents import WHITE_SPACE, read_documents
from lexitally.session import fresh_dir, reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
UPPER_CASE, DIGITS, MARKS_AND_SYMBOLS = r"\p{Lu}", r"\p{Nd}", r"[!-/:-@\[-`{-~]"
WINDOW, LEAST_WORDS, REPEATED_PERCENT = 5, 10, 20
# The common words of a language, and how many are looked at to find them.
COMMON_WORDS, CANDIDATES = 50, 100
# A language needs this share of all words to have a reference, so there are at most 1,000 of them.
LEAST_SHARE = 0.001
TRACKED_WORDS = 10_000
# Short texts differ from any reference by chance: they need this many words to be compared.
WORDS_FOR_CLASSES, WORDS_FOR_COMMON = 50, 80
FARTHEST_CLASSES = 0.2
# The distance that chance adds to common words falls with the root of a text's length.
FARTHEST_COMMON, BY_CHANCE = 0.15, 2.0


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, computing the value once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of `window` words that the array holds twice or more."""

    def covered(places: Column) -> Column:
        following = F.transform(places, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(places, k + 1) - p, F.lit(window))))
        return F.aggregate(following, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def repeated(runs: Column) -> Column:
        def again(sorted_runs: Column) -> Column:
            same = F.filter(
                sorted_runs,
                lambda run, k: (run["hash"] == F.get(sorted_runs, k + 1)["hash"])
                | F.when(k > 0, run["hash"] == F.get(sorted_runs, F.greatest(k - 1, F.lit(0)))["hash"]),
            )
            return _with(F.sort_array(F.transform(same, lambda run: run["place"])), covered)

        placed = F.transform(runs, lambda h, k: F.struct(h.alias("hash"), k.alias("place")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("bigint")).otherwise(_with(F.sort_array(placed), again))

    def runs_of(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (window - 1))
        return F.when(F.size(w) > window, _with(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, F.lit(window)))), repeated))

    return F.coalesce(_with(words, runs_of), F.lit(0).cast("bigint"))


def described_texts(docs: DataFrame, candidates: list[str]) -> DataFrame:
    """Counts of each text, its character classes, and how often it uses each of the candidate words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")

    def about(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            _with(F.filter(words, lambda word: word.isin(candidates)), uses).alias("common"),
        )

    def uses(words: Column) -> Column:
        return F.transform(
            F.array_distinct(words), lambda word: F.struct(word.alias("word"), (F.size(words) - F.size(F.array_remove(words, word))).alias("uses"))
        )

    patterns = {"upper": UPPER_CASE, "digits": DIGITS, "marks": MARKS_AND_SYMBOLS, "n_symbols": SYMBOLS}
    counted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", text.alias("text")).select(
        "doc_id", "lang",
        _with(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), about).alias("words"),
        *[F.regexp_count("text", F.lit(pattern)).cast("bigint").alias(name) for name, pattern in patterns.items()],
        _with(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("bigint").alias("n_dup_lines"),
    )
    others = F.greatest(F.col("words.word_chars") - F.col("upper") - F.col("digits") - F.col("marks"), F.lit(0))
    classes = F.array("upper", "digits", F.col("marks") - F.col("n_symbols"), "n_symbols", others)
    return counted.select("doc_id", "lang", "words.*", "n_symbols", "n_dup_lines", classes.alias("classes"))


def candidate_words(docs: DataFrame) -> list[str]:
    """The most frequent words of every common language: at most 1,000 languages with 100 words each."""
    words = docs.where("lang IS NOT NULL").select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    found = reliable_checkpoint(words.groupBy("lang").agg(
        F.count("*").alias("words"), F.expr(f"approx_top_k(word, {CANDIDATES}, {TRACKED_WORDS})").alias("top")
    ))
    every = found.agg(F.sum("words")).first()[0] or 0
    top = found.where(F.col("words") >= LEAST_SHARE * every).select(F.explode("top.item").alias("word")).distinct()
    return [row["word"] for row in top.where(F.col("word").rlike(r"^\p{L}+$")).orderBy("word").collect()]


def references(described: DataFrame) -> DataFrame:
    """(lang, references): shares of character classes and common words; a NULL language has those of all.

    A class has the median share of a language's texts, which junk texts hardly move.
    """
    known = described.where("lang IS NOT NULL")
    characters = sum(F.get("classes", F.lit(i)) for i in range(5))
    medians = [F.percentile_approx(F.get("classes", F.lit(i)) / F.nullif(characters, F.lit(0)), 0.5).alias(f"c{i}") for i in range(5)]
    every = known.agg(F.sum("n_words")).first()[0] or 0
    sums = known.groupBy("lang").agg(F.sum("n_words").alias("words"), *medians).where(F.col("words") >= max(LEAST_SHARE * every, 1))
    counts = known.select("lang", F.explode("common").alias("c")).groupBy("lang", "c.word").agg(F.sum("c.uses").alias("uses"))
    # At most as many rows as there are candidates.
    most = F.slice(F.sort_array(F.collect_list(F.struct("uses", "word")), asc=False), 1, COMMON_WORDS)
    common = counts.groupBy("lang").agg(most.alias("most"))
    all_shares = sum(F.col(f"c{i}") for i in range(5))
    each = sums.join(common, "lang").select(
        "lang",
        F.struct(
            F.array(*[F.col(f"c{i}") / all_shares for i in range(5)]).alias("classes"),
            F.map_from_entries(F.transform("most", lambda m: F.struct(m["word"], m["uses"] / F.col("words")))).alias("common"),
        ).alias("reference"),
    )
    together = each.agg(F.collect_list("reference").alias("references")).select(F.lit(None).cast("string").alias("lang"), "references")
    return each.select("lang", F.array("reference").alias("references")).unionByName(together)


def _divergence(p: Column, q: Column) -> Column:
    """What one class with shares p and q adds to the Jensen-Shannon divergence, in bits."""
    def half(a: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (p + q))).otherwise(0.0)

    return (half(p) + half(q)) / 2


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def class_distance(classes: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance (0 to 1) of character counts to a reference's shares."""
    characters = F.aggregate(classes, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return F.sqrt(F.greatest(_total(F.zip_with(classes, reference["classes"], lambda n, q: _divergence(n / characters, q))), F.lit(0.0)))


def common_word_distance(common: Column, words: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance (0 to 1) of word counts to a reference's; all other words are one class."""
    shares = F.transform(common, lambda c: F.struct((c["uses"] / words).alias("p"), F.coalesce(F.try_element_at(reference["common"], c["word"]), F.lit(0.0)).alias("q")))

    def distance(known: Column) -> Column:
        p, q = _total(F.transform(known, lambda s: s["p"])), _total(F.transform(known, lambda s: s["q"]))
        all_q = _total(F.map_values(reference["common"]))
        rest = _divergence(F.greatest(1 - p, F.lit(0.0)), F.greatest(1 - all_q, F.lit(0.0)))
        # A common word that the text lacks adds half its share.
        return F.sqrt(F.greatest(_total(F.transform(known, lambda s: _divergence(s["p"], s["q"]))) + (all_q - q) / 2 + rest, F.lit(0.0)))

    return _with(F.filter(shares, lambda s: s["q"] > 0), distance)


def text_quality(docs: DataFrame) -> DataFrame:
    """Counts of each text and whether it is kept, one row for each row of `docs`.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    class_distance, common_word_distance).  A text fails with fewer than 10 words, or when over 20 % of
    them lie in repeated runs of five.  Others are dropped if they are far from their language's
    reference.  Short texts have no distance, and neither have those in a language too rare for a
    reference; texts without a language are held against the nearest one.  NULL counts as empty.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "described-texts")
    described_texts(docs, candidate_words(docs)).write.parquet(path)
    described = spark.read.parquet(path)
    known = F.broadcast(references(described).withColumnRenamed("lang", "known"))
    rows = described.join(known, F.col("lang").eqNullSafe(F.col("known")), "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))

    def nearest(distance: Callable[[Column], Column], least_words: int) -> Column:
        return F.when(F.col("n_words") >= least_words, F.array_min(F.transform("references", distance)))

    measured = rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        nearest(lambda r: class_distance(F.col("classes"), r), WORDS_FOR_CLASSES).alias("class_distance"),
        nearest(lambda r: common_word_distance(F.col("common"), F.col("n_words"), r), WORDS_FOR_COMMON).alias("common_word_distance"),
    )
    far = F.coalesce(F.col("class_distance") > FARTHEST_CLASSES, F.lit(False)) | F.coalesce(
        F.col("common_word_distance") > FARTHEST_COMMON + BY_CHANCE / F.sqrt("n_words"), F.lit(False)
    )
    return measured.select(*measured.columns[:7], (~F.col("base_failed") & ~far).alias("kept"), "class_distance", "common_word_distance")


def document_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rules applied to all documents."""
    return text_quality(read_documents(spark, folder))
