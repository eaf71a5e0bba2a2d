"""The corpus-wide experiments against their expected-result SQL, and their stored files."""

from __future__ import annotations

import pytest
from conftest import rows, sql_rows

from lexitally.plans import experiments as E

RANKED = [
    ("top100_words", E.TOP100_WORDS_SQL),
    ("top10_words", E.TOP10_WORDS_SQL),
    ("top100_long_words", E.TOP100_LONG_WORDS_SQL),
    ("top100_normalized_words", E.TOP100_NORMALIZED_WORDS_SQL),
    ("top100_normalized_long_words", E.TOP100_NORMALIZED_LONG_WORDS_SQL),
]


@pytest.mark.parametrize("name,sql", RANKED, ids=[n for n, _ in RANKED])
def test_ranked_lists_match_sql(spark, folder, duck, name, sql):
    got = getattr(E, name)(spark, folder)
    assert got.columns == ["rank", "word", "cnt"]
    assert rows(got) == sql_rows(duck, sql)


def test_ranked_list_file_is_word_tab_count_in_rank_order(spark, folder, out_dir):
    E.top10_words(spark, folder, out_dir=out_dir)
    lines = [r.value for r in spark.read.text(out_dir).collect()]
    ranked = E.top10_words(spark, folder).orderBy("rank").collect()
    assert lines == [f"{r.word}\t{r.cnt}" for r in ranked]
