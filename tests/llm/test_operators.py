"""Each operator against a plain version of itself, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexitally.llm import decontamination, exact_dedup, golomb, jaccard_join, line_dedup, mixing, substring_dedup, token_blocks
from lexitally.llm.recurrent import RecurrentNetwork, sigmoid

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# `row`, `text_hash` and the rest clash with names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, row int, text_hash int, document int, place int"


def random_text(seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in random.integers(0, 10_000, words))


LONG = random_text(1, 60)
TEXTS = [
    None, "", " \n\t ", "One two", "one TWO", LONG, LONG, LONG.replace(" ", "\n", 5), random_text(2, 40) + " " + LONG,
    random_text(3, 300), "a\nb\n\nA \n a", "é É\nmenu", " Menu\nx", "menu", LONG + " end", "ab " * 50,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "s" if i % 3 else None, i, i, i, i) for i, text in enumerate(TEXTS)]
    rows += [(None, "no id", None, None, 0, 0, 0, 0), rows[5], rows[5]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_golomb_round_trip():
    random = np.random.default_rng(0)
    for n in (0, 1, 2, 1000):
        numbers = np.unique(random.integers(0, 2**64, n, dtype=np.uint64))
        assert (golomb.decode(golomb.encode(numbers)) == numbers).all()


def test_exact_groups(docs):
    groups = {}
    for doc_id, text in texts_of(docs):
        groups.setdefault("".join(WORD.findall(text)), []).append((-len(text), doc_id is None, doc_id))
    expected = []
    for doc_id, text in texts_of(docs):
        bare = "".join(WORD.findall(text))
        best = min(groups[bare])
        expected.append((doc_id, best[2], len(groups[bare]), (-len(text), doc_id) == (best[0], best[2]), hashlib.sha256(bare.encode()).hexdigest()))
    assert in_order(exact_dedup.exact_groups(docs).collect()) == in_order(expected)


def test_repeated_passages(docs):
    window = 10
    texts = [(doc_id, WORD.findall(text)) for doc_id, text in texts_of(docs)]
    seen = Counter(tuple(w[i : i + window]) for _, w in texts for i in range(len(w) - window + 1))
    expected = []
    for doc_id, words in texts:
        gone = {i + j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(window)}
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert in_order(substring_dedup.drop_repeated_passages(docs, window).collect()) == in_order(expected)


def test_common_minimisers_travel_alone():
    import pyarrow as pa

    texts = pa.array([LONG])
    whole = substring_dedup.Cuts(texts, 35, np.zeros(0, np.uint64))
    cuts = substring_dedup.Cuts(texts, 35, whole.key)
    assert len(whole.first) < len(cuts.first) == 26 and (cuts.last - cuts.first == 34).all()


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines(docs, keep_first):
    found, expected = {}, []
    rows = sorted({(-1 if i is None else i, t) for i, t in texts_of(docs)})
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    for doc_id, text in rows:
        for n, line in enumerate(text.split("\n")):
            found.setdefault(key(line), []).append((doc_id, n))
    for doc_id, text in texts_of(docs):
        lines = text.split("\n")
        common = lambda n, line: key(line) and len({d for d, _ in found[key(line)]}) >= 3 and not (
            keep_first and found[key(line)][0] == (doc_id, n))
        kept = [line for n, line in enumerate(lines) if not common(n, line)]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = line_dedup.drop_common_lines(docs, min_documents=3, keep_first=keep_first)
    assert in_order(got.collect()) == in_order(expected)


def test_similar_documents_and_one_of_each(docs):
    texts = texts_of(docs)
    sets = []
    for _, text in texts:
        words = WORD.findall(text.lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    smallest = {c: min((texts[i][0] for i in range(len(sets)) if component[i] == c and texts[i][0] is not None), default=None) for c in component}
    expected = [(doc_id, len(s), smallest[c]) for (doc_id, _), s, c in zip(texts, sets, component)]
    got = jaccard_join.similarity_components(docs).drop("document").collect()
    assert in_order(got) == in_order(expected)
    kept = jaccard_join.one_of_each_component(docs)
    assert kept.columns == docs.columns
    linked = {e[2] for e in expected if e[1] and e[2] is not None}
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(linked | {0, 1, 2, None})


def test_copies_with_one_replaced_word(spark):
    texts = [random_text(1000 + i, 100).split() for i in range(1500)]
    for i in range(300):
        copy = list(texts[i])
        copy[-1 if i % 2 else 7 * i % 100] = "replaced"
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similarity_components(docs).collect()}
    assert found == {i: i - 1500 if i >= 1500 else i for i in range(1800)}


def test_members_of_a_group_that_differ_from_its_first(spark):
    texts = [random_text(3000 + i, 100) for i in range(2000)]
    for i in range(300):
        words = random_text(6000 + i, 23).split()
        texts += [" ".join(words[:-1] + ["a"]), " ".join(words[:-1] + ["b"]), " ".join(words[:-2] + ["c", "d"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similarity_components(docs, size=4, percent=85).collect()}
    assert found == {i: i - 1 if i >= 2000 and (i - 2000) % 3 == 1 else i for i in range(2900)}


def test_a_large_cluster_of_loosely_linked_copies(spark, monkeypatch):
    """Copies of one text that are similar enough to some of the others only need few comparisons."""
    random, texts = np.random.default_rng(4), []
    for i in range(240):
        words = [f"w{k}" for k in range(150)]
        for place in random.choice(16, 2, replace=False):
            words[place] = f"changed{i}at{place}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    pairs, stored = [], jaccard_join._stored

    def counted(df, name):
        out = stored(df, name)
        if name == "shingle-pairs":
            pairs.append(out.count())
        return out

    monkeypatch.setattr(jaccard_join, "_stored", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similarity_components(docs, size=4, percent=85).collect()}
    assert found == dict(enumerate(component))
    assert max(pairs) < len(texts) * (len(texts) - 1) / 2 / 4


def test_pairs_that_share_enough_first_shingles_make_few_rows(spark):
    """Members with some common shingles only, or with nearly all, do not make a row for each that a pair shares."""
    random, sets = np.random.default_rng(5), []
    for i in range(150):
        sets.append({*range(6), *(1000 + 100 * i + k for k in range(10))})
    for i in range(30):
        sets.append({*range(100 + i % 3, 114), *random.choice(range(200, 204), 2, replace=False).tolist()})
    sizes = [100 + i % 4 for i in range(len(sets))]
    rows = [(shingle, i, i, sizes[i], i // 2) for i, shingles in enumerate(sets) for shingle in shingles]
    meetings = spark.createDataFrame(rows, "shingle bigint, own bigint, member bigint, n_shingles bigint, component bigint")
    found = [tuple(r) for r in jaccard_join._sharing_enough(meetings, 85).collect()]
    shared = {(a, b): len(sets[a] & sets[b]) for a, b in itertools.combinations(range(len(sets)), 2) if a // 2 != b // 2}
    needed = {(a, b): math.ceil(85 * (sizes[a] + sizes[b]) / 185) - math.ceil(85 * max(sizes[a], sizes[b]) / 100) + 1 for a, b in shared}
    enough = {pair for pair in shared if shared[pair] >= needed[pair] > 0}
    assert enough and enough <= set(found)
    assert len(found) < sum(shared.values()) / 20


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    texts = [random_text(1, 300), random_text(1, 280), random_text(2, 40), "", "one"]
    sets = jaccard_join.ShingleSets(pa.array(texts), 4)
    sketches = sets.sketches().reshape(len(texts), -1)
    hashes = [set(sets.hash[sets.doc == i].tolist()) for i in range(len(texts))]
    for a, b in itertools.combinations(range(len(texts)), 2):
        bits = int(np.bitwise_count(sketches[a] ^ sketches[b]).sum())
        apart = len(hashes[a] ^ hashes[b])
        assert bits <= apart and (apart - bits) % 2 == 0 and bits > 0


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rows = [(None, random_text(11, 30)), (None, random_text(12, 30)), (5, random_text(13, 30)), (5, random_text(14, 30))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert in_order(jaccard_join.one_of_each_component(docs).collect()) == in_order(rows)


def test_decontamination(spark, docs):
    words = LONG.split()
    words[20] = "changed"
    items = [(7, " ".join(words[:40])), (8, None), (9, "short item"), (10, random_text(99, 30))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.benchmark_hits(docs, benchmark).collect()
    holders = {i for i, text in enumerate(TEXTS) if text and LONG[:100] in text.replace("\n", " ")}
    assert {(r["doc_id"], r["item_id"], r["matched"], r["item_words"]) for r in found} == {(i, 7, 39, 40) for i in holders}
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    assert Counter(r["doc_id"] for r in clean.collect()) == Counter([*(set(range(len(TEXTS))) - holders), None])


@pytest.mark.parametrize("window, share", [(20, 0.8), (20, 0.9), (10, 0.8), (16, 0.7)])
def test_a_mask_fits_between_any_changed_words(window, share):
    masks = decontamination.masks_for(window, share)
    for size in range(min(decontamination.SHORT, window), window + 1):
        changes = max(k for k in range(size) if size - k >= share * size)
        fits = [sum(1 << place + start for place in mask) for mask in masks for start in range(size - mask[-1])]
        for changed in itertools.combinations(range(size), changes):
            bits = sum(1 << place for place in changed)
            assert any(not bits & fit for fit in fits), (size, changed)


def test_scattered_changes_and_short_items(spark):
    passages = [random_text(200 + i, 12 + i % 9).split() for i in range(180)]
    texts = []
    for i, words in enumerate(passages):
        changes = len(words) - int(np.ceil(0.8 * len(words)))
        changed = set(np.random.default_rng(i).choice(len(words), changes, replace=False))
        texts.append((i, "before " + " ".join("changed" if n in changed else w for n, w in enumerate(words)) + " after"))
    texts += [(1000, "it says: Four words, no more!"), (1001, "four words no less"), (1002, "one"), (1003, "no words"), (1005, "one of many"), (1006, None)]
    items = [(i, " ".join(words)) for i, words in enumerate(passages)] + [(1000, "four words no more"), (1002, "One"), (1004, "...")]
    docs, benchmark = spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert found == {(i, i) for i in [*range(180), 1000, 1002]}


def test_mixing_reaches_the_weights(spark):
    rows = [(i, f"text {i}", "en", "big" if i % 10 else None, i, 0, 0, 0) for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, {"big": 1.0, None: 3.0})
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(5000, rel=0.06) and counts[None] == pytest.approx(15000, rel=0.06)
    times = Counter(r["count"] for r in mixed.where("source = 'big'").groupBy("doc_id").count().collect())
    mean = 5000 / 18000
    assert times[1] == pytest.approx(18000 * mean * np.exp(-mean), rel=0.08)
    assert mixing.mix_sources(docs, {"big": 1.0}).where("source is null").count() == 0


@pytest.mark.parametrize("width", [1, 7, 8, 15, 16, 17, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1000, dtype=np.uint64).astype(np.uint32)
    packed = token_blocks.pack(ids, width)
    assert len(packed) == -(-1000 * width // 8)
    assert (token_blocks.unpack(packed, width, 0, 1000) == ids).all()
    assert (token_blocks.unpack(packed, width, 333, 777) == ids[333:777]).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files(docs, name):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, expected, start = Tokenizer.from_file(file), [], 0
    for doc_id, text in sorted(texts_of(docs), key=lambda r: -1 if r[0] is None else r[0]):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert in_order(token_blocks.tokenize_and_check(docs, file).collect()) == in_order(expected)


def test_empty_table(spark, nothing):
    assert exact_dedup.exact_groups(nothing).count() == 0
    assert substring_dedup.drop_repeated_passages(nothing).count() == 0
    assert line_dedup.drop_common_lines(nothing).count() == 0
    assert jaccard_join.one_of_each_component(nothing).count() == 0
    assert mixing.mix_sources(nothing).count() == 0
    assert token_blocks.tokenize_and_check(nothing).count() == 0
    benchmark = spark.createDataFrame([(1, LONG)], "item_id bigint, text string")
    assert decontamination.decontaminate(nothing, benchmark).count() == 0


def test_recurrent_gradient():
    random = np.random.default_rng(0)
    network = RecurrentNetwork(inputs=2, hidden=3)
    x, real = random.standard_normal((5, 2, 4)), np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    y = np.array([1, 0, 1, 0])
    loss = lambda: np.log1p(np.exp(-(2 * y - 1) * network.forward(x, real)[0])).sum()
    logits, kept = network.forward(x, real, keep=True)
    for name, slope in network.gradient(kept, sigmoid(logits) - y).items():
        weight, place = network.weights[name], (0,) * network.weights[name].ndim
        before = weight[place]
        weight[place] = before + 1e-2
        high = loss()
        weight[place] = before - 1e-2
        low = loss()
        weight[place] = before
        assert slope[place] == pytest.approx((high - low) / 2e-2, rel=0.02, abs=1e-3), name


def test_ids_in_many_scripts():
    """The cache of words gives the library's ids, also where normalising turns a letter into two."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as definition:
        encoder = token_blocks.TextEncoder(definition.read())
    random = np.random.default_rng(3)
    letters = list("aBc\u0130\u0131\u00c9.,;:!?|' \n\t12\u03a3\u03c2\u00df\ufb01\u01c5\u0995\u09af\u09af\u09bc\u0915\u0958\u093c\u6f22\u0439<>\u0301\u0307\u200b\u2003\u212b")
    texts = ["".join(random.choice(letters, n % 25)) for n in range(4000)]
    texts += ["TAR\u0130H\u0130.", "<|endoftext|>.", "x<|startoftext|> y", "<|ENDOFTEXT|>", None, ""]
    for some in (texts[:-6], texts):
        found = encoder.encode(pa.array(some))
        assert [list(ids) for ids in found] == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in some]


def test_token_files_in_the_given_order(spark, docs):
    """Copies of a document that come apart stay apart."""
    texts = [(i % 7, f"text {i % 7}") for i in range(70)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1)
    found = token_blocks.tokenize_and_check(rows, by_id=False).orderBy("start").collect()
    assert [row["doc_id"] for row in found] == [doc_id for doc_id, _ in texts]
