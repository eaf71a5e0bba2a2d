"""Documents linked by the Jaccard similarity of their word shingles.

Two sets that are similar enough share an element among the first few of each, whatever the
order of elements, provided it is the same for all sets.  Rare shingles come first here.

Documents with equal sets are one member, and members with equal first shingles and size are
one group; only groups meet.  First every group is compared with one centre for each shingle
that it shares, which already joins most copies.  What is still apart is compared with several
centres for each shingle, which joins large clusters whose members are similar enough to some of
the others only.  Then any two groups that share enough first shingles and are still in
different components are compared too, and so are members of one group, so that no link between
components is missed.

Texts are moved only for pairs whose sketches allow a link.  A sketch has one bit for each slot
that an odd number of shingles fall into, so two sketches differ in no more bits than the sets
differ in shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.components import connected_components
from lexitally.llm.documents import read_documents
from lexitally.llm.words import BASE, LOWER, SECOND_BASE, Words, chunks, mix, range_hashes
from lexitally.session import fresh_dir

# Frequencies are kept for hashed words and, after them, for hashed shingles: 1.5 MB in all.
WORD_SLOTS, SHINGLE_SLOTS = 1 << 16, 1 << 17
# 64-bit numbers in a sketch; the first four bits of a shingle's hash choose one.
SKETCH = 16
# First shingles meet by 40 bits of their hashes; a chance meeting only costs a comparison.
LEAD_SHIFT = 24
CENTRES = 16


class ShingleSets:
    """The distinct shingles of texts: doc and hash, in order of both, and one place of each."""

    def __init__(self, texts: pa.Array, size: int):
        words = self.words = Words(texts)
        self.word_hashes = words.hashes(LOWER[words.data])
        count = np.diff(words.first)
        # A text of fewer words has one shingle: all of them.
        start = np.arange(len(words.doc))
        start = start[start - words.first[words.doc] <= np.maximum(count - size, 0)[words.doc]]
        end = np.minimum(start + size, words.first[words.doc[start] + 1])
        hashes = range_hashes(self.word_hashes, start, end)
        order = np.lexsort((hashes, words.doc[start]))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(words.doc[start][order]) != 0) | (np.diff(hashes[order]) != 0)
        at = order[new]
        self.start, self.end, self.hash, self.doc = start[at], end[at], hashes[at], words.doc[start[at]]
        self.count = np.bincount(self.doc, minlength=len(texts))

    def sketches(self) -> np.ndarray:
        """SKETCH numbers for each text: the bits of slots with an odd number of shingles."""
        bits = np.uint64(1) << (self.hash >> np.uint64(54) & np.uint64(63))
        odd = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(bits)])
        # Hashes are in order, so the shingles of one number follow one another.
        number = self.doc * SKETCH + (self.hash >> np.uint64(60)).astype(np.int64)
        edges = np.searchsorted(number, np.arange(len(self.count) * SKETCH + 1))
        return odd[edges[1:]] ^ odd[edges[:-1]]


def _frequencies(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_SLOTS + SHINGLE_SLOTS, np.int64)
        for batch in batches:
            for part in chunks(batch):
                sets = ShingleSets(part.column("text"), size)
                total[:WORD_SLOTS] += np.bincount((sets.word_hashes % np.uint64(WORD_SLOTS)).astype(np.int64), minlength=WORD_SLOTS)
                total[WORD_SLOTS:] += np.bincount((sets.hash % np.uint64(SHINGLE_SLOTS)).astype(np.int64), minlength=SHINGLE_SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["slot", "uses"])

    return count


def _describe(size: int, percent: int, frequencies):
    """Per document: set size, two hashes of the whole set, its sketch and its first shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = frequencies.value
        # Multiples of 1/1024 add up without error, so a shingle has the same rank in every text.
        by_word = np.rint(1024 * np.log2(np.maximum(uses[:WORD_SLOTS], 1) / max(uses[:WORD_SLOTS].sum(), 1))) / 1024
        spare = uses[WORD_SLOTS:] - 2 * np.median(uses[WORD_SLOTS:])
        for batch in batches:
            for part in chunks(batch):
                sets = ShingleSets(part.column("text"), size)
                # Expected uses from its words, or those its slot has beyond the usual number.
                sums = np.concatenate([[0], np.cumsum(by_word[(sets.word_hashes % np.uint64(WORD_SLOTS)).astype(np.int64)])])
                expected = sums[sets.end] - sums[sets.start] + np.log2(max(uses[:WORD_SLOTS].sum(), 1))
                seen = np.log2(np.maximum(spare[(sets.hash % np.uint64(SHINGLE_SLOTS)).astype(np.int64)], 1))
                rank = np.maximum(np.maximum(expected, seen), 0).astype(np.int8)
                order = np.lexsort((sets.hash, rank, sets.doc))
                first = np.cumsum(sets.count) - sets.count
                nth = np.arange(len(order)) - first[sets.doc]
                wanted = sets.count - -(-percent * sets.count // 100) + 1
                lead = order[nth < wanted[sets.doc]]
                leads = np.concatenate([[0], np.cumsum(np.where(sets.count > 0, wanted, 0))])
                whole = []
                for base in (BASE, SECOND_BASE):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets.hash + np.uint64(base)), dtype=np.uint64)])
                    whole.append(pa.array((sums[first + sets.count] - sums[first]).view(np.int64)))
                numbers = pa.array(np.arange(part.num_rows + 1) * SKETCH, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("document"), pa.array(sets.count.astype(np.int64)), *whole,
                     pa.ListArray.from_arrays(numbers, pa.array(sets.sketches().view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(leads, pa.int32()), pa.array((sets.hash[lead] >> np.uint64(LEAD_SHIFT)).view(np.int64)))],
                    ["doc_id", "document", "n_shingles", "set1", "set2", "sketch", "lead"],
                )

    return describe


def _verify(size: int, percent: int):
    """Pairs of texts that are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text_a"):
                a, b = (ShingleSets(part.column(c), size) for c in ("text_a", "text_b"))
                doc, hashes = np.concatenate([a.doc, b.doc]), np.concatenate([a.hash, b.hash])
                order = np.lexsort((hashes, doc))
                doc, hashes = doc[order], hashes[order]
                both = np.bincount(doc[1:][(np.diff(doc) == 0) & (np.diff(hashes) == 0)], minlength=part.num_rows)
                linked = pa.array((both > 0) & (100 * both >= percent * (a.count + b.count - both)))
                yield pa.RecordBatch.from_arrays([part.column(c).filter(linked) for c in ("a", "b")], ["a", "b"])

    return verify


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _near(a: str, b: str, percent: int) -> str:
    """Whether sets of these sizes can be linked."""
    return f"100 * {a} >= {percent} * {b} AND 100 * {b} >= {percent} * {a}"


def _needed(percent: int) -> Column:
    """The first shingles that linked sets of n_shingles_a and n_shingles_b share at least.

    Beyond its first shingles, a set has less than `percent` % of itself to share.  The rest of
    the overlap that a link needs must be among the first ones.
    """
    later = f"ceil({percent} * greatest(n_shingles_a, n_shingles_b) / 100) - 1"
    return F.expr(f"cast(ceil({percent} * (n_shingles_a + n_shingles_b) / {100 + percent}) - ({later}) as int)")


def _unsettled(rows: DataFrame, key: str) -> DataFrame:
    """Rows with a key that several components have; `uses` is the number of rows with that key."""
    split = rows.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("uses"))
    return rows.drop("uses").join(split.where("low != high").select(key, "uses"), key)


def _apart(rows: DataFrame, key: str) -> DataFrame:
    """Pairs of rows with the same key whose members are in different components."""
    left, right = (rows.select(key, *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != key]) for side in "ab")
    return left.join(right, key).where("member_a < member_b AND component_a != component_b")


def _sharing_enough(meetings: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members in different components and groups that may share enough first shingles.

    `meetings` has a row (shingle, own, member, n_shingles, component) for each first shingle of
    each member, `own` being its group.  Every pair that shares enough of them is found, some
    pairs more than once.
    """
    # Each member's shingles in one order for all, rare ones first.  A pair is found at the first
    # shingle that it shares: both have enough left from there on, and different ones before it.
    # So members that share a few common shingles only, or very many, make few rows.
    backwards = Window.partitionBy("member").orderBy(F.desc("uses"), F.desc("shingle"))
    ranked = _unsettled(meetings, "shingle").select(
        "shingle", "own", "member", "n_shingles", "component",
        F.row_number().over(backwards).alias("left"), F.lead("shingle").over(backwards).alias("before"),
    )
    return (
        _apart(_stored(ranked, "shingle-meetings"), "shingle")
        .where(F.expr(f"own_a != own_b AND {_near('n_shingles_a', 'n_shingles_b', percent)} AND coalesce(before_a != before_b, true)"))
        .where(F.least("left_a", "left_b") >= _needed(percent))
        .select(F.col("member_a").alias("a"), F.col("member_b").alias("b"))
    )


def similarity_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, document, n_shingles, component_id), one row for each row of `docs`.

    Documents are linked when the intersection of their sets of `size`-word shingles, with A-Z
    in lower case, is at least `percent` % of the union.  `component_id` is the smallest doc_id
    that links lead to.  A text without words has no shingles and no links.  `document` is a
    hash of (doc_id, text), which tells apart rows that share a doc_id.
    """
    return _components(docs, size, percent).drop("component")


def _components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The columns of similarity_components and `component`, a key that no two components share."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("document"), "text")
    slots = texts.select("text").mapInArrow(_frequencies(size), "slot int, uses bigint").groupBy("slot").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.zeros(WORD_SLOTS + SHINGLE_SLOTS, np.int64)
    uses[slots["slot"].to_numpy()] = slots["uses"].to_numpy()
    described = _stored(
        texts.mapInArrow(
            _describe(size, percent, spark.sparkContext.broadcast(uses)),
            "doc_id bigint, document bigint, n_shingles bigint, set1 bigint, set2 bigint, sketch array<bigint>, lead array<bigint>",
        ),
        "shingle-sets",
    )
    with_words = described.where("n_shingles > 0").withColumn("group", F.xxhash64("n_shingles", "lead"))
    same_set = ["n_shingles", "set1", "set2"]
    # One member for each distinct set, one group for each (first shingles, size).  A group goes
    # by its least member.
    members = _stored(
        with_words.groupBy(*same_set)
        .agg(F.min("document").alias("member"), F.min("doc_id").alias("doc_id"), F.first("group").alias("group"), F.first("sketch").alias("sketch")),
        "shingle-members",
    )
    groups = _stored(with_words.groupBy("group", "n_shingles").agg(F.min("document").alias("member"), F.first("lead").alias("lead")), "shingle-groups")
    meetings = groups.select("member", "n_shingles", F.explode("lead").alias("shingle"))
    shared = meetings.groupBy("shingle").agg(F.count("*").alias("groups")).where("groups > 1").select("shingle")
    meetings = _stored(meetings.join(shared, "shingle"), "shingle-meetings")

    needed = _needed(percent)
    differing = "aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (total, x) -> total + x)"

    def side(name: str) -> DataFrame:
        return members.select(F.col("member").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are links.  Only texts whose sketches allow one are moved."""
        possible = pairs.join(side("a"), "a").join(side("b"), "b").where(f"{100 + percent} * {differing} <= {100 - percent} * (n_a + n_b)")
        pairs = _stored(possible.select("a", "b"), "shingle-pairs")
        involved = pairs.select(F.explode(F.array("a", "b")).alias("member")).distinct()
        known = _stored(
            texts.join(involved, texts["document"] == involved["member"]).groupBy("member").agg(F.first("text").alias("text")), "shingle-texts"
        )
        with_a = pairs.join(known.select(F.col("member").alias("a"), F.col("text").alias("text_a")), "a")
        with_both = with_a.join(known.select(F.col("member").alias("b"), F.col("text").alias("text_b")), "b")
        return with_both.select("a", "b", "text_a", "text_b").mapInArrow(_verify(size, percent), "a bigint, b bigint")

    def placed(rows: DataFrame, joined: DataFrame) -> DataFrame:
        return rows.join(joined, rows["member"] == joined["node"], "left").withColumn("component", F.coalesce("component", "member")).drop("node")

    centre = meetings.groupBy("shingle").agg(F.min(F.struct(F.xxhash64("member").alias("h"), "member", "n_shingles")).alias("c"))
    to_centre = meetings.join(centre, "shingle").where(F.expr(f"member != c.member AND {_near('n_shingles', 'c.n_shingles', percent)}")).select(
        F.col("member").alias("a"), F.col("c.member").alias("b"), F.col("n_shingles").alias("n_shingles_a"), F.col("c.n_shingles").alias("n_shingles_b")
    )
    # A shingle's centre has the least hash, so copies meet the same one at most of their shingles.
    # Who meets it at fewer than half of those needed is left to the pair join.
    near_centre = to_centre.groupBy("a", "b", needed.alias("needed")).agg(F.count("*").alias("shared")).where("2 * shared >= needed")
    # Groups of several members stand for all of them when they meet others.
    everyone = members.select("group", "member", "n_shingles").join(groups.select("group", F.col("member").alias("own")), "group").drop("group")
    in_group = everyone.select(F.col("member").alias("a"), F.col("own").alias("b")).where("a != b")
    first_pairs = _stored(near_centre.select("a", "b").unionByName(in_group).distinct(), "shingle-pairs")
    links = _stored(verified(first_pairs), "shingle-links")
    joined = connected_components(links)

    met = meetings.select("shingle", F.col("member").alias("own")).join(everyone, "own")
    open_meetings = _stored(_unsettled(placed(met, joined), "shingle"), "shingle-meetings")
    order = F.xxhash64("member")
    centres = open_meetings.groupBy("shingle", F.pmod(order, F.lit(CENTRES))).agg(F.min(F.struct(order.alias("h"), "member", "n_shingles", "component")).alias("c"))
    to_centres = (
        open_meetings.join(centres.select("shingle", "c"), "shingle")
        .where(F.expr(f"component != c.component AND {_near('n_shingles', 'c.n_shingles', percent)}"))
        .select(
            F.least("member", "c.member").alias("a"), F.greatest("member", "c.member").alias("b"),
            F.col("n_shingles").alias("n_shingles_a"), F.col("c.n_shingles").alias("n_shingles_b"),
        )
        .groupBy("a", "b").agg(F.min(needed).alias("needed"), F.count("*").alias("shared")).where("2 * shared >= needed")
    )
    more_pairs = _stored(to_centres.select("a", "b"), "shingle-pairs")
    links = _stored(links.unionByName(verified(more_pairs)), "shingle-links")
    joined = connected_components(links)

    meeting = placed(open_meetings.drop("component"), joined)
    # Members of one group share all first shingles, also those that no other group has.
    within = _apart(_unsettled(placed(everyone, joined), "own"), "own").select(F.col("member_a").alias("a"), F.col("member_b").alias("b"))
    rest = _sharing_enough(meeting, percent).distinct()
    compared = first_pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).unionByName(more_pairs)
    missing = _stored(rest.unionByName(within).join(compared, ["a", "b"], "left_anti"), "shingle-pairs")
    joined = connected_components(links.unionByName(verified(missing)))

    placed_members = placed(members.select(*same_set, "member", "doc_id"), joined)
    smallest = placed_members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component_of = placed_members.join(smallest, "component").select(*same_set, "component", "component_id")
    return described.join(component_of, same_set, "left").select(
        "doc_id", "document", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_component(docs: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` without all but one document of each component, with all their columns.

    The document with the component's id stays; of rows that share that id, the one with the
    least text hash, and of wholly repeated rows one.
    """
    found = _components(docs, **settings).where("n_shingles > 0")
    keep = found.groupBy("component").agg(F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("document"))).alias("keep"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("document"))
    kept = found.join(keep, F.col("document") == F.col("keep"), "left_anti").select("document").distinct()
    return rows.join(kept, "document", "left_anti").dropDuplicates(["document"]).select("row.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of each document under 85 % similarity of four-word shingles."""
    return similarity_components(read_documents(spark, folder), size=4, percent=85).drop("document")
