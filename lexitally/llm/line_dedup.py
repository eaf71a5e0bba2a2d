"""Removing lines that many documents share: menus, licence headers, share buttons.

Only line hashes are sorted and counted.  What returns to the documents is a bitmap of the
lines to keep, so the text itself moves once, for the final join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.documents import WHITE_SPACE, keyed_texts, read_documents, same_document

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BITS = 64


def lines_of(text: Column) -> Column:
    """The lines of a text; NULL and empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased.

    lower() does the same as the letter-by-letter translation on pure ASCII, only faster.
    """
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """(doc_id, text_hash, keep_bits) for each document that loses lines.

    A line goes if its key has at least `min_chars` code points and is found in at least
    `min_documents` documents; with `keep_first`, its first line by (doc_id, text_hash,
    line number) stays.  `keep_bits` maps a block of 64 lines to the bits of the lines that
    stay; blocks that lose nothing are left out.  Rows equal in doc_id and text count as one
    document.
    """
    document = ["doc_id", "text_hash"]
    lines = keyed_texts(docs).select(*document, F.posexplode(lines_of(F.col("text"))).alias("line_no", "line"))
    key = line_key(F.col("line"))
    hashed = lines.select(*document, "line_no", key.alias("key")).where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), *document, "line_no"
    )
    # Ranges of (hash, document) cut a very common line over several partitions.
    ranged = hashed.repartitionByRange("h1", "h2", *document)
    in_document = Window.partitionBy("h1", "h2", *document).orderBy("line_no")
    streamed = ranged.withColumn("nth", F.row_number().over(in_document))
    firsts = streamed.where("nth = 1")
    found = [F.count("*").alias("documents")]
    if keep_first:
        found.append(F.min(F.struct(*document, "line_no")).alias("first"))
    common = firsts.groupBy("h1", "h2").agg(*found).where(F.col("documents") >= min_documents)
    dropped = streamed.join(common, ["h1", "h2"])
    if keep_first:
        dropped = dropped.where(~F.struct(*document, "line_no").eqNullSafe(F.col("first")))
    block, bit = F.expr(f"line_no div {BITS}").cast("int"), F.expr(f"shiftleft(1L, line_no % {BITS})")
    return (
        dropped.groupBy(*document, block.alias("block"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy(*document)
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep_bits"))
    )


def drop_common_lines(docs: DataFrame, **settings) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_text), one row for each row of `docs`.

    `settings` are those of `keep_bitmaps`.  If all lines go, kept_text is empty.
    """
    texts, bitmaps = keyed_texts(docs), keep_bitmaps(docs, **settings)
    joined = texts.join(bitmaps, same_document(texts, bitmaps), "left").select(
        texts["doc_id"], lines_of(texts["text"]).alias("lines"), "keep_bits"
    )
    stays = F.filter(
        "lines",
        lambda line, i: F.coalesce(
            F.getbit(F.try_element_at("keep_bits", F.floor(i / BITS).cast("int")), i % BITS), F.lit(1)
        )
        == 1,
    )
    kept = joined.select("doc_id", "lines", F.when(F.col("keep_bits").isNull(), F.col("lines")).otherwise(stays).alias("kept"))
    return kept.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"),
    )


def line_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines found in 10 or more documents, as a SHA-256."""
    kept = drop_common_lines(read_documents(spark, folder), min_documents=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no
  FROM documents),
keys AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
common AS (
  SELECT key FROM keys WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE common.key IS NULL), '')) AS kept_sha256
FROM keys LEFT JOIN common USING (key)
GROUP BY doc_id
"""
