"""DataFrame operators: tokens, stop words, counts, rankings, corpus order and sketches."""

from lexitally.operators.counts import count_words, merge_count_tables, sum_counts
from lexitally.operators.ordering import (
    CORPUS_ORDER,
    block_table,
    count_with_first_file,
    line_key,
    top_k_first_seen,
    with_block,
    with_corpus_offsets,
    with_prior_max,
    with_running_groups,
)
from lexitally.operators.ranking import by_count_then_word, top_k, top_k_per_group
from lexitally.operators.sketches import heavy_hitters
from lexitally.operators.stopwords import (
    cap_stopwords,
    drop_stopwords,
    drop_stopwords_folded,
    flag_stopwords,
)
from lexitally.operators.tokens import drop_lone_apostrophe, explode_words, longer_than

__all__ = [
    "CORPUS_ORDER",
    "block_table",
    "by_count_then_word",
    "cap_stopwords",
    "count_with_first_file",
    "count_words",
    "drop_lone_apostrophe",
    "drop_stopwords",
    "drop_stopwords_folded",
    "explode_words",
    "flag_stopwords",
    "heavy_hitters",
    "line_key",
    "longer_than",
    "merge_count_tables",
    "sum_counts",
    "top_k",
    "top_k_first_seen",
    "top_k_per_group",
    "with_block",
    "with_corpus_offsets",
    "with_prior_max",
    "with_running_groups",
]
