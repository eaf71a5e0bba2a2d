"""Token ids in bit-packed blocks.

A token file set is a folder of Parquet files whose rows are blocks of whole documents in
ascending doc_id order:

    part, block    position of the block: range partition, then number within it
    width          bits of each id: enough for the largest id of the vocabulary
    doc_ids, ends  the block's documents, and where each one's ids end within the block
    packed         the ids, `width` bits each, lowest bit first
    n_tokens       ids in the block

One id is found without unpacking the rest: it starts at bit `width * position` of `packed`.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.documents import read_documents
from lexitally.llm.words import chunks
from lexitally.session import fresh_dir

BLOCK_TOKENS = 1 << 20
BLOCKS = "part int, block bigint, width int, doc_ids array<bigint>, ends array<bigint>, packed binary, n_tokens bigint"
# Words kept with their ids in each Python worker: about 250 MB.
CACHED_WORDS = 1_200_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """`width` bits of each id, lowest bit first, without gaps."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids `start` to `stop` of a packed block, reading only their bytes."""
    if width in (8, 16, 32):
        size = width // 8
        return np.frombuffer(packed, f"<u{size}", stop - start, start * size).astype(np.uint32)
    first = start * width // 8
    raw = np.frombuffer(packed, np.uint8, -(-stop * width // 8) - first, first)
    bits = np.unpackbits(raw, bitorder="little")[start * width - first * 8 :][: (stop - start) * width]
    return (bits.reshape(-1, width).astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


class TextEncoder:
    """Encodes texts; where the tokenizer allows it, through a cache of words.

    A vocabulary with word ends drops white space and never joins text across it, so the ids
    of a text are those of its words in turn, and a corpus repeats most of its words.  Other
    tokenizers get the whole text.
    """

    _loaded: dict[str, TextEncoder] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.by_words = bool(suffix) and self._ids("ab cd\nef") == self._ids("ab") + self._ids("cd") + self._ids("ef")
        # Whether marks after a letter are tokens of their own, and capital letters count as small ones.
        self.marks_apart = self._ids("ab.,") == self._ids("ab") + self._ids(".,")
        self.lowers = self._ids("AB") == self._ids("ab")
        added = [re.escape(token["content"].lower()) for token in json.loads(definition).get("added_tokens", [])]
        self.added = "|".join(added)
        self.known: dict[str, bytes] = {}
        if suffix:
            self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    @classmethod
    def of(cls, definition: str) -> TextEncoder:
        """The worker's encoder for this tokenizer: the cache outlives a task."""
        if definition not in cls._loaded:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cls._loaded[definition] = cls(definition)
        return cls._loaded[definition]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as little-endian 32-bit integers; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        # A text that may hold one of the vocabulary's added tokens, such as an end mark, is no row of words.
        if not self.by_words or (self.added and pc.any(pc.match_substring_regex(texts, self.added, ignore_case=True)).as_py()):
            yield from (np.frombuffer(self._ids(text.as_py()), "<u4") for text in texts)
            return
        spaced = pc.replace_substring(pc.ascii_lower(texts) if self.lowers else texts, "\n", " ")
        if self.marks_apart:
            spaced = pc.replace_substring_regex(spaced, "([A-Za-z])([.,;:!?]+)", r"\1 \2")
        words = pc.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()
        known = self._words(coded.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(known), "<u4")
        length = np.fromiter(map(len, known), np.int64, len(known)) // 4
        first = np.cumsum(length) - length
        code = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(length[code])])
        # Each id's place among those of the distinct words.
        place = np.arange(ends[-1]) + np.repeat(first[code] - ends[:-1], length[code])
        cuts = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        yield from np.split(ids[place], cuts[1:-1])

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from the cache or encoded now."""
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) + len(missing) > CACHED_WORDS:
            self.known.clear()
        new = [words[i] for i in missing]
        for i, ids in zip(missing, self._encoded(new)):
            self.known[words[i]] = found[i] = ids
        return found

    def _encoded(self, words: list[str]) -> Iterator[bytes]:
        """One call for many words is cheaper; their ids are told apart by the word ends."""
        letters = [word for word in words if word.isalpha()]
        ids = np.frombuffer(self._ids(" ".join(letters)), "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        coded, cuts, n = ids.tobytes(), [0, *(ends * 4).tolist()], 0
        together = len(ends) == len(letters)
        for word in words:
            if together and word.isalpha():
                yield coded[cuts[n] : cuts[n + 1]]
                n += 1
            else:
                yield self._ids(word)


def _encode_blocks(definition: str, width: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = TextEncoder.of(definition), 0
        part, doc_ids, ends, coded, size = None, [], [], [], 0

        def block() -> pa.RecordBatch:
            row = {"part": part, "block": number, "width": width, "doc_ids": doc_ids, "ends": ends,
                   "packed": pack(np.frombuffer(b"".join(coded), "<u4"), width), "n_tokens": size}
            types = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for piece in (piece for batch in batches for piece in chunks(batch)):
            ids = encoder.encode(piece.column("text"))
            for doc_id, part, text_ids in zip(piece.column("doc_id").to_pylist(), piece.column("part").to_pylist(), ids):
                coded += text_ids.tobytes(), end
                size += len(text_ids) + 1
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= BLOCK_TOKENS:
                    yield block()
                    number += 1
                    doc_ids, ends, coded, size = [], [], [], 0
        if doc_ids:
            yield block()

    return encode


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1, *, by_id: bool = True) -> None:
    """Write the ids of every text, each followed by `end_id`, to a new folder `path`.

    Documents go by ascending doc_id, or with `by_id=False` as they come, which keeps shuffled ones apart.
    NULL and empty texts have the end id alone.  Rows without a doc_id come first; rows that
    share a doc_id are ordered by a hash of their text.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id, 1).bit_length()
    order = ["doc_id", "text_hash"]
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order) if by_id else texts
    ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        _encode_blocks(definition, width, end_id), BLOCKS
    ).write.parquet(path)


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, block, start): how many ids all blocks before hold.

    The running sum over the whole set is taken over one total for each range partition; within
    those, blocks are summed in parallel.
    """
    blocks = spark.read.parquet(path).select("part", "block", "n_tokens")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("in_part_start"))
    return sizes.join(starts, "part").select("part", "block", (F.col("part_start") + F.col("in_part_start")).alias("start"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's place in its block, its number of ids and their checksum."""
    for batch in batches:
        for row in batch.to_pylist():
            cuts = [0, *row["ends"]]
            ids = [unpack(row["packed"], row["width"], a, b) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"]] * len(ids), pa.int32()),
                    pa.array([row["block"]] * len(ids), pa.int64()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(cuts[:-1], pa.int64()),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                ],
                ["part", "block", "doc_id", "place", "n_tokens", "ids_crc32"],
            )


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in a token file set."""
    columns = spark.read.parquet(path).select("part", "block", "width", "doc_ids", "ends", "packed")
    digests = columns.mapInArrow(_digests, "part int, block bigint, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint")
    return digests.join(block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all documents, write them as packed blocks and read back each one's place and checksum.

    The default tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    return tokenize_and_check(read_documents(spark, folder), tokenizer_file)


def tokenize_and_check(docs: DataFrame, tokenizer_file: str | None = None, *, by_id: bool = True) -> DataFrame:
    """Write the token files of `docs` to the shared folder and return what reading them gives."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "tokens")
    write_tokens(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, by_id=by_id)
    return token_digests(spark, path)
