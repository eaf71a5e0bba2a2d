"""Known values of the shared `documents` corpus with the built-in stop list."""

from __future__ import annotations

import pytest
from conftest import data_folder
from pyspark.sql import functions as F

from lexitally.functions.text import fold_case, split_words
from lexitally.plans.words import top_words
from lexitally.sources.stopwords import builtin_stop_words
from lexitally.sources.tables import text_table

KNOWN = {
    "sf0.001": (79_047, 26_244, [("de", 890), ("|", 691), ("der", 497)]),
    "sf0.01": (390_171, 86_461, [("de", 5120), ("|", 4807), ("la", 2767)]),
}


@pytest.mark.parametrize("scale", sorted(KNOWN))
def test_documents_known_values(spark, scale):
    tokens, distinct, first_three = KNOWN[scale]
    docs = text_table(spark, data_folder(scale), "documents")
    words = docs.select(F.explode(split_words(fold_case("text"))).alias("word"))
    stats = words.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("word").alias("d")).first()
    assert (stats.n, stats.d) == (tokens, distinct)
    best = top_words(docs, builtin_stop_words(spark), 3).orderBy("rank").collect()
    assert [(r.word, r.cnt) for r in best] == first_three
