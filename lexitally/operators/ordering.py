"""Operators that depend on corpus order: running totals, shards, first appearance, prior maxima.

Corpus order sorts rows by (file_id, line_no, line_id); equal keys are identical copies.
Rows are grouped into blocks of `BLOCK_LINES` consecutive line numbers of one file.  The
block table has one row per block, with its totals, the totals of all blocks before it,
and its index in corpus order.  It is computed from a narrow scan and stored, so the
questions below read it once:

- a row's running group (such as its 512 MiB shard) comes straight from its block when
  the block lies inside one group; only blocks that straddle a group boundary (at most
  one per boundary) order their own rows with a window;
- running offsets for every row, when a job needs them, come from a window inside each
  block added to the block's start.

First appearances are looked up after counting, and only for words that can rank.

No task holds more than one block of lines, so a file holding a third of the corpus is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lexitally.functions.text import prepare_text, split_words
from lexitally.operators.ranking import top_k
from lexitally.operators.tokens import explode_words
from lexitally.session import stored_table

CORPUS_ORDER = ("file_id", "line_no", "line_id")
BLOCK_LINES = 1 << 16


def with_block(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add `_blk`, the block of the row's line number (floor division, also below zero)."""
    size = F.lit(int(block_lines)).cast("long")
    return lines.withColumn("_blk", ((F.col("line_no") - F.pmod(F.col("line_no"), size)) / size).cast("long"))


def block_table(keyed: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """One stored row per block of `keyed` (which has `_blk`).

    For each column in `sums`: its total in the block and `_start_<col>`, its total over all
    earlier blocks.  `_block_idx` numbers blocks 0, 1, ... in corpus order.

    The running sums have two levels: blocks are dealt into ranges of consecutive ones, each
    range's start comes from the totals of those before it (one row per range), and every range
    sums its own blocks.  A corpus of very many small files has as many blocks.
    """
    blocks = keyed.groupBy("file_id", "_blk").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).cast("long").alias(c) for c in sums]
    )
    ranges = stored_table(
        blocks.repartitionByRange("file_id", "_blk").withColumn("_range", F.spark_partition_id()), "corpus-blocks"
    )
    counted = ranges.withColumn("_one", F.lit(1).cast("long"))
    columns = {"_one": "_block_idx", **{c: f"_start_{c}" for c in sums}}

    def before(window: WindowSpec, column: str) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = counted.groupBy("_range").agg(*[F.sum(c).alias(c) for c in columns])
    starts = totals.select("_range", *[before(Window.orderBy("_range"), c).alias(f"_from_{c}") for c in columns])
    within = Window.partitionBy("_range").orderBy("file_id", "_blk")
    placed = counted.join(starts, "_range").select(
        *blocks.columns, *[(F.col(f"_from_{c}") + before(within, c)).cast("long").alias(name) for c, name in columns.items()]
    )
    return stored_table(placed, "corpus-order")


def line_key(block_lines: int = BLOCK_LINES) -> Column:
    """A bigint that sorts lines in corpus order (ties only between rows of one line number)."""
    return F.col("_block_idx") * F.lit(int(block_lines)) + F.pmod(F.col("line_no"), F.lit(int(block_lines)))


def with_corpus_offsets(
    lines: DataFrame,
    weights: Column | dict[str, Column],
    *,
    out: str = "offset",
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Add, per weight, the sum of that weight over all rows before this one in corpus order.

    `weights` is one column (the result is named `out`) or a dict of result name to column.
    Every row is ordered by a window inside its block, so the rows move once.
    """
    if not isinstance(weights, dict):
        weights = {out: weights}
    names = list(weights)
    keyed = lines
    for i, name in enumerate(names):
        keyed = keyed.withColumn(f"_w{i}", weights[name].cast("long"))
    keyed = with_block(keyed, block_lines)
    sums = [f"_w{i}" for i in range(len(names))]
    starts = block_table(keyed.select("file_id", "_blk", *sums), sums).select(
        "file_id", "_blk", *[f"_start_{c}" for c in sums]
    )
    within = Window.partitionBy("file_id", "_blk").orderBy("line_no", "line_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = keyed.join(starts, ["file_id", "_blk"])
    for i, name in enumerate(names):
        joined = joined.withColumn(
            name, (F.col(f"_start__w{i}") + F.coalesce(F.sum(f"_w{i}").over(within), F.lit(0))).cast("long")
        )
    return joined.drop(*sums, *[f"_start_{c}" for c in sums], "_blk")


def with_running_groups(
    lines: DataFrame,
    weight: Column,
    size: int,
    *,
    out: str = "group",
    key: str | None = None,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Add `out` = (total `weight` of all earlier rows in corpus order) div `size`.

    A block whose rows all fall in one group takes that group from the block table; only
    the rows of blocks straddling a boundary are ordered with a window.  With `key`, also add
    a bigint that sorts rows in corpus order (see `line_key`).
    """
    keyed = with_block(lines.withColumn("_w", weight.cast("long")), block_lines)
    blocks = block_table(keyed.select("file_id", "_blk", "_w"), ["_w"]).select(
        "file_id",
        "_blk",
        "_block_idx",
        F.col("_start__w").alias("_bs"),
        F.expr(f"_start__w div {int(size)}").alias("_g0"),
        F.expr(f"(_start__w + greatest(_w - 1, 0)) div {int(size)}").alias("_g1"),
    )

    def rows_of(chosen: DataFrame) -> DataFrame:
        joined = keyed.join(chosen, ["file_id", "_blk"])
        return joined.withColumn(key, line_key(block_lines)) if key else joined

    helpers = ["_w", "_blk", "_block_idx", "_bs", "_g0", "_g1"]
    straddling = blocks.where("_g0 != _g1")
    inside = rows_of(blocks.where("_g0 = _g1")).withColumn(out, F.col("_g0")).drop(*helpers)
    if straddling.isEmpty():
        return inside
    within = Window.partitionBy("file_id", "_blk").orderBy("line_no", "line_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.col("_bs") + F.coalesce(F.sum("_w").over(within), F.lit(0))
    across = rows_of(straddling).withColumn("_off", offset).withColumn(out, F.expr(f"_off div {int(size)}"))
    return inside.unionByName(across.drop("_off", *helpers))


def count_with_first_file(words: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """One row per word: cnt = occurrences, first_file = the first file_id that holds it."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"), F.min("file_id").alias("first_file"))


def top_k_first_seen(counts: DataFrame, lines: DataFrame, k: int) -> DataFrame:
    """Rank 1..K of (word, cnt, first_file) by count, ties by first appearance in corpus order.

    `lines` are those that the lower-cased words were counted in.  Positions are looked up only for
    words that can still rank: those not behind the K-th in count and first file.  Their first line
    comes from their first files alone, and their place in it from that line.
    """
    if k <= 0:
        return top_k(counts.select("word", "cnt"), k)
    # Each task passes on its own K best and those tied with the last of them.
    place = F.rank().over(Window.orderBy(F.desc("cnt"), "first_file"))
    able = stored_table(counts.select("word", "cnt", "first_file", place.alias("place")).where(F.col("place") <= k), "ranked-words")
    held = lines.join(able.select(F.col("first_file").alias("file_id")).distinct(), "file_id", "left_semi")
    first_lines = (
        explode_words(held, keep=["file_id", "line_no"])
        .join(able.select("word", F.col("first_file").alias("file_id")), ["word", "file_id"])
        .groupBy("word", "file_id").agg(F.min("line_no").alias("line_no"))
    )
    first_lines = stored_table(first_lines, "first-lines")
    at = F.array_position(split_words(prepare_text("text")), F.col("word")).alias("at")
    places = lines.join(first_lines, ["file_id", "line_no"]).select("word", "line_no", "line_id", at).where("at > 0")
    # Copies of a line collapse in each task before the first of its line ids is taken.
    firsts = places.groupBy("word", "line_no", "line_id").agg(F.min("at").alias("at")).groupBy("word").agg(
        F.min(F.struct("line_no", "line_id", "at")).alias("seen")
    )
    return top_k(able.join(firsts, "word"), k, order=[F.desc("cnt"), F.asc("first_file"), F.asc("seen")])


def with_prior_max(
    lines: DataFrame, value: str, *, out: str = "prior_max", block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Add `out` = the largest `value` among rows of the same file with a smaller line_no."""
    keyed = with_block(lines, block_lines)
    blocks = keyed.groupBy("file_id", "_blk").agg(F.max(value).alias("_bmax"))
    earlier_blocks = Window.partitionBy("file_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file_id", "_blk", F.max("_bmax").over(earlier_blocks).alias("_before"))
    earlier_lines = Window.partitionBy("file_id", "_blk").orderBy("line_no").rangeBetween(
        Window.unboundedPreceding, -1
    )
    joined = keyed.join(before, ["file_id", "_blk"])
    return joined.withColumn(out, F.greatest(F.col("_before"), F.max(value).over(earlier_lines))).drop(
        "_blk", "_before"
    )
